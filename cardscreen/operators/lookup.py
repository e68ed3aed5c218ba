"""The card lookup: one row per card with holder, score, last position and UCL.

The lookup is assembled from three loads that land on the same card key
(card master, card scores, card profiles) and is then kept current by
upserts: a profile refresh republishes position and UCL, and scoring
advances the position of cards with genuine transactions.

Lookups are immutable Parquet snapshots.  An upsert never rewrites the
snapshot it reads; it writes a new one (``write_snapshot``), so a running
reader keeps a consistent view and a failed write leaves the old snapshot
intact.

Combining loads is a union followed by one aggregate on ``card_id`` instead
of a chain of full outer joins: a single shuffle with map-side partial
aggregation, whatever the number of sources.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardscreen.schemas import LOOKUP, LOOKUP_COLUMNS
from cardscreen.settings import ARRIVAL_ORDER, GENUINE

_TYPES = {f.name: f.dataType for f in LOOKUP.fields}

# Optional lookup column naming the profile publish that last set a card's position.
PROFILE_VERSION = "profile_version"

# Column that spreads cards over the groups in which a scoring stream keeps their positions.
# Each group costs a call per micro-batch, about as long as a thousand records take.
CARD_GROUP = "card_id_group"
CARD_GROUPS = 256
#: Half a cent: limits are whole cents, so any smaller difference is one of binary fractions.
UCL_TOLERANCE = 0.005


def _typed_null(name: str) -> Column:
    return F.lit(None).cast(_TYPES[name]).alias(name)


def card_score_join(cards: DataFrame, scores: DataFrame) -> DataFrame:
    """card_id, member_id, score for every card row whose member has a score row.

    An inner equi-join on the member id as exact text; NULL ids never match
    and repeated card rows give repeated output rows.
    """
    return cards.select("card_id", "member_id").join(
        scores.select("member_id", "score"), on="member_id", how="inner"
    ).select("card_id", "member_id", "score")


def combine_on_card(parts: list[DataFrame]) -> DataFrame:
    """Merge partial lookup rows keyed by card_id; each column takes its non-null value.

    Every input carries a subset of the lookup columns, and for each card at
    most one input provides a given column, so max() picks that value.
    """
    aligned = []
    for part in parts:
        cols = [F.col(c).cast(_TYPES[c]).alias(c) if c in part.columns else _typed_null(c) for c in LOOKUP_COLUMNS]
        aligned.append(part.select(*cols))
    merged = aligned[0]
    for part in aligned[1:]:
        merged = merged.unionByName(part)
    return merged.groupBy("card_id").agg(*[F.max(c).alias(c) for c in LOOKUP_COLUMNS[1:]])


def member_lookup(cards: DataFrame, card_scores: DataFrame) -> DataFrame:
    """card_id, holder_id, score: one row per card of the card master.

    ``card_scores`` are (card_id, member_id, score) rows of the join the
    source runs; repeated card rows count once.
    """
    holders = cards.select("card_id", F.col("member_id").alias("holder_id"))
    scored = card_scores.select("card_id", "score")
    return combine_on_card([holders, scored]).select("card_id", "holder_id", "score")


def assemble_lookup(cards: DataFrame, card_scores: DataFrame, profile: DataFrame) -> DataFrame:
    """The full lookup from card master, card scores and card profiles."""
    holders = cards.select("card_id", F.col("member_id").alias("holder_id"))
    scored = card_scores.select("card_id", "score")
    positions = profile.select(
        "card_id",
        F.col("postcode").alias("last_postcode"),
        F.col("transaction_dt").alias("last_transaction_dt"),
        F.col("ucl").cast("double").alias("ucl"),
    )
    return combine_on_card([holders, scored, positions])


def upsert(base: DataFrame, updates: DataFrame, columns: dict[str, str], key: str = "card_id") -> DataFrame:
    """Set ``columns`` (lookup column -> update column) of keyed rows, creating new keys.

    An updated column takes the update's value when it is not NULL and
    keeps the base value otherwise; all other columns keep the base value
    (NULL for new keys).  ``updates`` must hold at most one row per key.
    Applying the same updates twice gives the same table.
    """
    upd = updates.select(F.col(key).alias("_k"), *[F.col(src).alias(f"_u_{dst}") for dst, src in columns.items()])
    joined = base.join(upd, base[key] == upd["_k"], "full")
    out = []
    for c in base.columns:
        if c == key:
            out.append(F.coalesce(base[key], F.col("_k")).alias(key))
        elif c in columns:
            out.append(F.coalesce(F.col(f"_u_{c}"), base[c]).cast(base.schema[c].dataType).alias(c))
        else:
            out.append(base[c])
    return joined.select(*out)


def publish_profile(lookup: DataFrame, profile: DataFrame) -> DataFrame:
    """Write each profile's postcode, time and UCL into the lookup; everything else survives."""
    updates = profile.select(
        "card_id",
        F.col("postcode").alias("last_postcode"),
        F.col("transaction_dt").alias("last_transaction_dt"),
        F.col("ucl").cast("double").alias("ucl"),
    )
    base = lookup
    for c in LOOKUP_COLUMNS:
        if c not in base.columns:
            base = base.withColumn(c, F.lit(None).cast(_TYPES[c]))
    base = base.select(*LOOKUP_COLUMNS)
    return upsert(
        base,
        updates,
        {"last_postcode": "last_postcode", "last_transaction_dt": "last_transaction_dt", "ucl": "ucl"},
    )


def changed_profiles(lookup: DataFrame, profile: DataFrame) -> DataFrame:
    """card_id, last_postcode, last_transaction_dt and ucl of the cards that publishing ``profile`` would change.

    A NULL in a profile keeps the lookup's value.  Limits that differ by no more
    than ``UCL_TOLERANCE`` are equal.
    """
    base = lookup.select(F.col("card_id").alias("_card"), F.col("last_postcode").alias("_pc"), F.col("last_transaction_dt").alias("_dt"), F.col("ucl").alias("_ucl"))
    merged = profile.join(base, F.col("card_id") == F.col("_card"), "left").select(
        "card_id",
        F.coalesce("postcode", "_pc").alias("last_postcode"),
        F.coalesce("transaction_dt", "_dt").alias("last_transaction_dt"),
        F.coalesce(F.col("ucl").cast("double"), "_ucl").alias("ucl"),
        "_card", "_pc", "_dt", "_ucl",
    )
    moved = ~F.col("last_postcode").eqNullSafe(F.col("_pc")) | ~F.col("last_transaction_dt").eqNullSafe(F.col("_dt"))
    same_limit = F.coalesce(F.abs(F.col("ucl") - F.col("_ucl")) <= UCL_TOLERANCE, F.col("ucl").eqNullSafe(F.col("_ucl")))
    return merged.where(F.col("_card").isNull() | moved | ~same_limit).drop("_card", "_pc", "_dt", "_ucl")


def stamp_profile_version(lookup: DataFrame, profile: DataFrame, version: str) -> DataFrame:
    """Publish ``profile`` into ``lookup`` and mark the cards it touched with ``version``.

    A running scoring stream compares this mark with the one its state was
    seeded from and reseeds a card whose profile was republished.
    """
    published = publish_profile(lookup.select(*LOOKUP_COLUMNS), profile)
    touched = profile.select(F.col("card_id").alias("_tc"), F.lit(version).alias("_tv"))
    previous = (
        lookup.select(F.col("card_id").alias("_pc"), F.col(PROFILE_VERSION).alias("_pv"))
        if PROFILE_VERSION in lookup.columns
        else None
    )
    out = published.join(touched, published["card_id"] == touched["_tc"], "left")
    if previous is not None:
        out = out.join(previous, out["card_id"] == previous["_pc"], "left")
        version_col = F.coalesce(F.col("_tv"), F.col("_pv"))
    else:
        version_col = F.col("_tv")
    return out.select(*LOOKUP_COLUMNS, version_col.alias(PROFILE_VERSION))


def _arrival_struct() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def last_positions(scored: DataFrame, condition: Column) -> DataFrame:
    """card_id, postcode, transaction_dt of each card's last row in arrival order among ``condition`` rows.

    A max_by aggregate: partial aggregation keeps one row per card per task
    before the shuffle, so a very busy card costs nothing extra.
    """
    pos = F.struct(F.col("postcode"), F.col("transaction_dt"))
    agg = scored.where(condition).groupBy("card_id").agg(F.max_by(pos, _arrival_struct()).alias("_p"))
    return agg.select("card_id", F.col("_p.postcode").alias("postcode"), F.col("_p.transaction_dt").alias("transaction_dt"))


def card_last_seen(scored: DataFrame) -> DataFrame:
    """Each card's last-arrived postcode and time among rows with a verdict, whatever it is."""
    return last_positions(scored, F.col("status").isNotNull())


def advance_lookup(lookup: DataFrame, scored: DataFrame) -> DataFrame:
    """Move each card's position to its last genuine scored transaction; other columns stay."""
    genuine = last_positions(scored, F.col("status") == GENUINE)
    return upsert(
        lookup.select(*LOOKUP_COLUMNS),
        genuine,
        {"last_postcode": "postcode", "last_transaction_dt": "transaction_dt"},
    )


def upsert_last_seen(lookup: DataFrame, last_seen: DataFrame) -> DataFrame:
    """Set last_postcode and last_transaction_dt from last-seen rows."""
    return upsert(
        lookup.select(*LOOKUP_COLUMNS),
        last_seen,
        {"last_postcode": "postcode", "last_transaction_dt": "transaction_dt"},
    )


def lookup_get(card_ids: DataFrame, lookup: DataFrame, id_col: str = "card_id") -> DataFrame:
    """The typed record of each requested card id; a miss gives the id with NULL fields."""
    ids = card_ids.select(F.col(id_col).alias("card_id")).where(F.col("card_id").isNotNull()).distinct()
    return ids.join(lookup.select(*LOOKUP_COLUMNS), "card_id", "left").select(*LOOKUP_COLUMNS)


def lookup_profile_view(lookup: DataFrame) -> DataFrame:
    """The four-column profile view: card_id, postcode, transaction_dt, ucl."""
    return lookup.select(
        "card_id",
        F.col("last_postcode").alias("postcode"),
        F.col("last_transaction_dt").alias("transaction_dt"),
        F.col("ucl"),
    )


def new_snapshot_path(root: str) -> str:
    """A fresh snapshot folder under ``root``; names sort by creation time."""
    return f"{root.rstrip('/')}/snapshot-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new snapshot folder under ``root`` and return its path."""
    path = new_snapshot_path(root)
    df.write.mode("errorifexists").parquet(path)
    return path


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType = LOOKUP) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def card_group() -> Column:
    """The group, of CARD_GROUPS, whose state holds the card's position in a scoring stream."""
    return F.pmod(F.hash("card_id"), F.lit(CARD_GROUPS))


def write_bucketed_lookup(df: DataFrame, name: str, location: str, buckets: int) -> DataFrame:
    """Write a lookup snapshot as table ``name`` bucketed and sorted by its cards' groups; return the table.

    A scoring stream whose state has ``buckets`` partitions joins such a
    table without shuffling it: only the stream is shuffled, once, by card group.
    Give every snapshot its own name and location; an earlier table of the
    same name is dropped from the catalog first (its files stay).
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    (
        df.withColumn(CARD_GROUP, card_group())
        .write.bucketBy(buckets, CARD_GROUP)
        .sortBy(CARD_GROUP, "card_id")
        .format("parquet")
        .option("path", location)
        .saveAsTable(name)
    )
    return spark.table(name)


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete snapshot under ``root`` (one with a _SUCCESS marker)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    names = []
    for status in fs.listStatus(path):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith("snapshot-") and fs.exists(
            jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")
        ):
            names.append(p.getName())
    return f"{root.rstrip('/')}/{max(names)}" if names else None
