"""The transaction history file: comma-separated, seven fields, no quoting.

Field order in the file is card_id, member_id, amount, postcode, pos_id,
transaction_dt, status (postcode before pos_id, unlike the message).  Ids,
postcodes, times and status are text exactly as written: leading zeros and
leading spaces survive, nothing is trimmed.  Empty fields read as NULL, and a
non-numeric amount reads as NULL rather than failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscreen.schemas import TXN_HISTORY

CSV_OPTIONS = {
    "sep": ",",
    "header": "false",
    # No quoting or escaping: every comma separates fields.
    "quote": "\u0000",
    "escape": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "mode": "PERMISSIVE",
}


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """History rows of a CSV file or folder with the declared seven-column schema."""
    return spark.read.schema(TXN_HISTORY).options(**CSV_OPTIONS).csv(path)


def history_csv_lines(history: DataFrame) -> DataFrame:
    """One text line per history row in the file layout (NULL written as an empty field)."""
    fields = [F.coalesce(F.col(f.name).cast("string"), F.lit("")) for f in TXN_HISTORY.fields]
    return history.select(F.concat_ws(",", *fields).alias("value"))


def load_history_table(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Load the history file into the table at ``table_path``, replacing its earlier contents.

    The table is written as Parquet so that later steps prune columns and
    push filters; loading the same file twice leaves one copy.
    """
    read_history_csv(spark, csv_path).write.mode("overwrite").parquet(table_path)
    return spark.read.schema(TXN_HISTORY).parquet(table_path)
