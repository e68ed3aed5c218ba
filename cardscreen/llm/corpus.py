"""Reading corpus tables, splitting rows for held-out checks, and slicing Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscreen.session import scratch_path, ship_package

#: Text bytes that a Python task handles at once.
SLICE_BYTES = 8 << 20


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``<folder>/<name>.parquet``; also readies the Python workers for this package."""
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_remainder(column: str, modulus: int) -> Column:
    """CRC-32 of the id written as text, modulo ``modulus``; NULL for a NULL id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under the shared checkpoint folder and read back.

    Every later use reads the same rows, whichever executors are lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_in_parts(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, with the columns part and place that tell its rows apart.

    The table is bucketed by part, which is what each task wrote.  So ``without_rows``
    finds the rows where they lie and moves none of them.
    """
    # With fewer buckets than shuffle partitions, Spark would rather shuffle the rows.
    parts = max(df.rdd.getNumPartitions(), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = df.withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id() - F.shiftleft(F.col("part").cast("long"), 33))
    path = scratch_path(df.sparkSession, name)
    table = re.sub(r"\W", "_", path.rsplit("/", 1)[-1])
    placed.write.bucketBy(parts, "part").format("parquet").option("compression", "zstd").option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def without_rows(rows: DataFrame, others: DataFrame) -> DataFrame:
    """``rows`` of ``stored_in_parts`` but those in ``others`` (part, place), which travel as one bit each."""
    bits = others.groupBy("part", F.bitmap_bucket_number("place").alias("chunk")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    marks = bits.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("chunk", "bits"))).alias("marks"))
    bit = F.bitmap_bit_position("place")
    byte = F.conv(F.hex(F.substring(F.element_at("marks", F.bitmap_bucket_number("place")), (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(marks.hint("shuffle_hash"), "part", "left").where(F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 0, F.lit(True)))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches' rows in order, cut so that a slice's texts hold about SLICE_BYTES at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        step = max(1, int(batch.num_rows * SLICE_BYTES / max(texts.nbytes, 1)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)
