"""Reading the raw tables of a folder with declared schemas.

Every table is one Parquet file ``<folder>/<name>.parquet``.  Schemas are
declared, never inferred, so a drifting file fails loudly instead of
silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardscreen.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table of ``folder`` (txn_history, history_loads, txn_messages, card_member, member_score, zip_lines)."""
    if name not in TABLES:
        raise KeyError(f"unknown table {name!r}; known: {sorted(TABLES)}")
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))
