"""Imports of the card master and of card scores from a relational database.

Both are plain Spark JDBC reads.  The card master is read in parallel ranges
of a numeric partition column; the score import hands a join query to the
source database, so only matching rows travel.  Connection details are
always supplied by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

def import_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Whole table, read as ``num_partitions`` ranges of ``partition_column`` in parallel.

    The ranges only split the read: rows outside [lower_bound, upper_bound)
    still land in the first or last range, so every row arrives exactly once.
    """
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )


def import_jdbc_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of a query that the source database runs."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
