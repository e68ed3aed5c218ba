"""Writers of scored transactions and of derived tables."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscreen.functions.jsoncodec import encode_txn_json

KEY_COLUMNS = ["topic", "kafka_partition", "kafka_offset"]


def console_line() -> Column:
    """``cardnumber <card> :status :  <status>``, NULLs written as the text null."""
    return F.concat(
        F.lit("cardnumber "),
        F.coalesce(F.col("card_id"), F.lit("null")),
        F.lit(" :status :  "),
        F.coalesce(F.col("status"), F.lit("null")),
    )


def console_lines(scored: DataFrame) -> DataFrame:
    return scored.select(*KEY_COLUMNS, console_line().alias("line"))


def json_lines(scored: DataFrame) -> DataFrame:
    return scored.select(*KEY_COLUMNS, encode_txn_json().alias("json"))


def _print_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            # One write for all lines, so that tasks printing side by side do not break each other's.
            sys.stdout.write("\n".join(batch.column(0).to_pylist()) + "\n")
        yield batch.slice(0, 0)


def print_lines(scored: DataFrame) -> None:
    """Print one console line per scored transaction, on the executors that hold them."""
    scored.select(console_line().alias("line")).mapInArrow(_print_batches, "line string").write.format("noop").mode("overwrite").save()


def write_batch_folder(scored: DataFrame, output_root: str, batch_id: int) -> str:
    """Write one micro-batch's scored rows as JSON lines into ``<root>/batch_id=<n>``.

    The folder is overwritten, so a retried micro-batch leaves one copy.
    """
    path = f"{output_root.rstrip('/')}/batch_id={batch_id}"
    scored.select(encode_txn_json().alias("value")).write.mode("overwrite").text(path)
    return path


def read_batch_folders(spark: SparkSession, output_root: str) -> DataFrame:
    """Every JSON line written under ``output_root`` by ``write_batch_folder``."""
    return spark.read.text(f"{output_root.rstrip('/')}/batch_id=*").select(F.col("value").alias("json"))


def materialize_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Drop table ``name`` and recreate it at ``location`` from ``df``; return the new table.

    Running it again on the same input gives the same table, never twice the rows.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(name)
    return spark.table(name)


def preview(df: DataFrame, order: list[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows by ``order``: a top-k per task, then a merge of k rows per task."""
    return df.orderBy(*order).limit(n)
