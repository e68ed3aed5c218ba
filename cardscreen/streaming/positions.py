"""Keeping card positions current from the scoring stream.

Two keyed tables follow the stream:

* the card lookup, whose last genuine position advances with every genuine
  verdict (score, holder and UCL never change here);
* the last-seen table, one row per card with its last-arrived position
  among transactions that got a verdict, genuine or not.

Both are immutable snapshots named after the last micro-batch they cover
(``snapshot-b<batch>-<id>``).  A publish starts from the newest snapshot,
applies the scored rows of the micro-batches after it, and writes a new
snapshot; it never rewrites the snapshot it reads.  Because batches follow
arrival order and each update keeps a card's last row in arrival order,
every snapshot reflects a prefix of the stream.  Publishing every
``every`` micro-batches bounds the rewrite cost of a table that grows with
the number of cards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardscreen.operators import lookup as lk
from cardscreen.operators.scoring import SCORED_SCHEMA
from cardscreen.schemas import LOOKUP

LAST_SEEN = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("transaction_dt", T.StringType()),
    ]
)


def _list_snapshots(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        p = status.getPath()
        name = p.getName()
        if status.isDirectory() and name.startswith("snapshot-b") and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            found.append((int(name.split("-")[1][1:]), f"{root.rstrip('/')}/{name}"))
    return sorted(found)


def latest_position_snapshot(spark: SparkSession, root: str, before_batch: int | None = None) -> tuple[int, str] | None:
    snaps = [s for s in _list_snapshots(spark, root) if before_batch is None or s[0] < before_batch]
    return snaps[-1] if snaps else None


class PositionPublisher:
    """foreachBatch hook that publishes the lookup or the last-seen table as snapshots.

    kind="lookup": advance ``base_lookup`` (a snapshot path) with genuine rows.
    kind="last_seen": upsert each card's last-arrived verdict row.
    """

    def __init__(self, kind: str, root: str, base_lookup: str | None = None, every: int = 1):
        if kind not in ("lookup", "last_seen"):
            raise ValueError(kind)
        if kind == "lookup" and base_lookup is None:
            raise ValueError("lookup publishing needs a base lookup snapshot")
        self.kind = kind
        self.root = root.rstrip("/")
        self.base_lookup = base_lookup
        self.every = max(1, every)

    def __call__(self, spark: SparkSession, batch_id: int, output_root: str) -> None:
        if (batch_id + 1) % self.every == 0:
            self.publish(spark, batch_id, output_root)

    def _scored_between(self, spark: SparkSession, output_root: str, after: int, upto: int) -> DataFrame:
        """Scored rows of the micro-batches after ``after``; earlier folders are not even listed."""
        hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        root = f"{output_root.rstrip('/')}/scored"
        fs = hadoop_path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        folders = [f"{root}/batch_id={b}" for b in range(after + 1, upto + 1)]
        written = [f for f in folders if fs.exists(hadoop_path(f))]
        if not written:
            return spark.createDataFrame([], SCORED_SCHEMA)
        return spark.read.schema(SCORED_SCHEMA).parquet(*written)

    def publish(self, spark: SparkSession, upto_batch: int, output_root: str) -> str:
        prev = latest_position_snapshot(spark, self.root, before_batch=upto_batch)
        after = prev[0] if prev else -1
        scored = self._scored_between(spark, output_root, after, upto_batch)
        if self.kind == "lookup":
            base = lk.read_snapshot(spark, prev[1] if prev else self.base_lookup, LOOKUP)
            new = lk.advance_lookup(base, scored)
        else:
            updates = lk.card_last_seen(scored)
            if prev:
                base = spark.read.schema(LAST_SEEN).parquet(prev[1])
                new = lk.upsert(base, updates, {"postcode": "postcode", "transaction_dt": "transaction_dt"})
            else:
                new = updates
        path = f"{self.root}/snapshot-b{upto_batch:09d}-{uuid.uuid4().hex[:8]}"
        new.write.mode("errorifexists").parquet(path)
        return path

    def latest(self, spark: SparkSession) -> DataFrame | None:
        snap = latest_position_snapshot(spark, self.root)
        if snap is None:
            return None
        schema = LOOKUP if self.kind == "lookup" else LAST_SEEN
        return spark.read.schema(schema).parquet(snap[1])
