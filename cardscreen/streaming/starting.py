"""Starting a stream with a number of state partitions of its own."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start_with_partitions(spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None, settings: dict[str, str] | None = None) -> StreamingQuery:
    """Start ``writer``; a new checkpoint gets ``state_partitions``, and one that holds progress keeps those it has.

    Spark takes the number from ``spark.sql.shuffle.partitions``.  It and further session
    ``settings`` hold for the stream alone and are put back afterwards.
    """
    wanted = dict(settings or {})
    if state_partitions is not None:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)
