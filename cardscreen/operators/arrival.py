"""Arrival numbering of broker records.

``seq`` is a record's 1-based position when all records are ordered by
broker time, topic, partition and offset.  A global ``row_number()`` would
pull every record into one task, so the numbering is done as Spark does
``zipWithIndex``: range-partition and sort on the order key, checkpoint to
fix the partitions, count rows per partition (one small row per partition),
and add each partition's offset to the rows' positions inside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardscreen.session import checkpoint_root
from cardscreen.settings import ARRIVAL_ORDER

KEY_COLUMNS = ["topic", "kafka_partition", "kafka_offset"]


def arrival_sequence(messages: DataFrame) -> DataFrame:
    """topic, kafka_partition, kafka_offset, seq for every record."""
    checkpoint_root(messages.sparkSession)
    order = list(ARRIVAL_ORDER)
    ranged = (
        messages.select(*order)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # Rows of a partition are numbered consecutively from (part << 33) by monotonically_increasing_id.
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    # One row per partition: small by construction.
    return ranged.join(F.broadcast(offsets), "_part").select(
        *KEY_COLUMNS, (F.coalesce(F.col("_before"), F.lit(0)) + local + 1).alias("seq")
    )
