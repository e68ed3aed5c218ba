"""Matching broker records with their history entries while both arrive.

An entry books a record if their card, amount, terminal, postcode and time text are equal
and it was booked within MATCH_WITHIN after the record reached the broker.  The result
has every matching pair, every record that was never booked and every entry that never
passed the broker.

Both streams carry a watermark on their own arrival time.  A record waits for MATCH_WITHIN
past it and is then given out alone and forgotten, so the state holds a few days of traffic
whatever the streams' age.  Spark moves on with the slower of the two watermarks: neither
stream loses rows because the other one is ahead.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardscreen.functions.jsoncodec import decode_txn_json
from cardscreen.streaming.starting import start_with_partitions

MATCH_WITHIN = "3 days"
#: How far arrival times may run out of order within one stream.
DISORDER = "1 hour"
SAME = ["card_id", "amount", "pos_id", "postcode", "transaction_dt"]

_RESULT = "topic string, kafka_partition int, kafka_offset long, entry_no long, card_id string, status string"


def _lacks_field(side: str) -> Column:
    """The side's name if a compared field is NULL, else "".  A stream's state takes NULLs for equal, and this keeps them apart."""
    return F.when(reduce(or_, [F.col(c).isNull() for c in SAME]), side).otherwise("")


def match_history(records: DataFrame, entries: DataFrame, within: str = MATCH_WITHIN, disorder: str = DISORDER) -> DataFrame:
    """topic, kafka_partition, kafka_offset, entry_no, card_id and status of pairs, lone records and lone entries.

    ``records`` are broker records, ``entries`` history entries (entry_no, booked_ts and
    the history's columns), both streams or both tables.  Redelivered records and repeated
    entries pair with each of their partners; a malformed record matches nothing.
    """
    decoded = decode_txn_json(records.withWatermark("kafka_ts", disorder), "value", keep=["topic", "kafka_partition", "kafka_offset", "kafka_ts"])
    decoded = decoded.withColumn("record_lacks", _lacks_field("record"))
    booked = entries.withWatermark("booked_ts", disorder).withColumn("entry_lacks", _lacks_field("entry"))
    booked = booked.select("entry_no", "booked_ts", "status", "entry_lacks", *[F.col(c).alias(f"booked_{c}") for c in SAME])
    matches = F.col("record_lacks") == F.col("entry_lacks")
    matches &= (F.col("booked_ts") >= F.col("kafka_ts")) & (F.col("booked_ts") <= F.col("kafka_ts") + F.expr(f"INTERVAL {within}"))
    for column in SAME:
        matches &= F.col(column) == F.col(f"booked_{column}")
    joined = decoded.join(booked, matches, "full_outer")
    lone_entry = F.col("kafka_ts").isNull()
    card_id = F.when(lone_entry, F.col("booked_card_id")).otherwise(F.col("card_id"))
    return joined.select("topic", "kafka_partition", "kafka_offset", "entry_no", card_id.alias("card_id"), "status")


def start_history_match(
    records: DataFrame, entries: DataFrame, output: str, checkpoint: str, available_now: bool = False, state_partitions: int | None = None
) -> StreamingQuery:
    """Write the matches of two streams to ``output``; a query started again on its checkpoint goes on where it stopped.

    Every micro-batch opens four stores in each of its state partitions, so a stream of
    moderate traffic does best with a few per core.
    """
    writer = match_history(records, entries).writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return start_with_partitions(records.sparkSession, writer.trigger(availableNow=True) if available_now else writer, state_partitions)


def read_history_match(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(_RESULT).parquet(output)
