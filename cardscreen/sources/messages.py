"""Broker records of the transaction topics.

A record is (topic, kafka_partition, kafka_offset, kafka_ts, msg_key, value).
Arrival order is broker time, then topic, partition and offset; it is the
order in which a card's transactions are scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Records per micro-batch across all topic partitions, unless the caller says otherwise.
DEFAULT_MAX_OFFSETS_PER_TRIGGER = 1_000_000

RECORD_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value"]


def kafka_records(raw: DataFrame) -> DataFrame:
    """Project a Kafka source's rows onto the record columns."""
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka_stream(
    spark: SparkSession,
    brokers: str,
    topics: str,
    run_id: str,
    group_prefix: str = "cardscreen",
    max_offsets_per_trigger: int | None = DEFAULT_MAX_OFFSETS_PER_TRIGGER,
) -> DataFrame:
    """Streaming records of a comma-separated topic list, from the earliest offset.

    Each run subscribes under its own consumer group prefix, so a new run id
    replays the topics; a restarted query resumes from its checkpoint.
    ``max_offsets_per_trigger`` bounds each micro-batch.  It is bounded by
    default: a replay from the earliest offset would otherwise arrive as one
    micro-batch holding the whole topic, and with it a busy card's entire
    history in one state group.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topics)
        .option("startingOffsets", "earliest")
        .option("groupIdPrefix", f"{group_prefix}-{run_id}")
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return kafka_records(reader.load())


def read_record_stream(
    spark: SparkSession, folder: str, schema, max_files_per_trigger: int = 1
) -> DataFrame:
    """Streaming records from Parquet files landing in ``folder`` (offline stand-in for Kafka)."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .parquet(folder)
    )
