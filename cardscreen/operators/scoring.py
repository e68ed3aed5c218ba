"""Scoring a backlog of transactions in arrival order.

The verdict of a transaction can depend on the card's position (its last
genuine postcode and time), and the position moves only on genuine
transactions.  Scoring is therefore a fold over each card's transactions in
arrival order; a window ``lag()`` would compare with rejected transactions
too and give wrong verdicts.

Messages and the lookup travel together: each card's lookup row (holder,
score, limit, starting position) is unioned with the decoded messages and
sorted in front of them, so one shuffle brings a card's lookup and its
messages to the same task; a separate lookup join would shuffle the
messages a second time.  The rule cascade (``rules`` states the same cases
as column expressions for the stateless verdict) runs inside the fold.  The
fold is exact and balanced:

* the rows are range-partitioned on (card_id, lookup first, arrival order),
  so a card with a third of all rows spans many tasks instead of one;
* the partitioned rows are checkpointed, which fixes the chunks for the
  passes below and cuts the lineage;
* a chunk whose first card continues from the previous chunk needs that
  card's lookup fields and position at the boundary.  The lookup fields of
  such spanning cards are read directly (one row per boundary); entry
  positions are found by a fixed-point iteration that only folds the rows
  of spanning cards: start from a guess (the last dated row of the previous
  chunk), fold each chunk from its entry, take the exit positions as the
  next entries, and stop when nothing changes. A chunk in which no verdict of
  the card depends on its position hands its entry on without another pass.
  After k iterations the first k other chunks of every card are exact, so it
  always terminates; as the position resynchronises at the first genuine
  transaction of a chunk, it usually stops after one;
* a final pass folds every chunk from its exact entry and emits the rows.

Inside a task the fold streams Arrow batches and carries the position
across them (Arrow in, Arrow out, untouched columns passed through), so
memory stays bounded however busy a card is.  Only the boundary summaries
(one row per chunk) reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardscreen.functions.geo import KM_PER_DEGREE
from cardscreen.functions.timeparse import epoch_seconds
from cardscreen.operators.rules import decode_messages
from cardscreen.schemas import LOOKUP_COLUMNS, TXN_FIELDS
from cardscreen.session import checkpoint_root, partitioned, ship_package
from cardscreen.settings import (
    BAD_TIMESTAMP,
    DEFAULT_SETTINGS,
    FRAUDULENT,
    GENUINE,
    LOW_SCORE,
    MALFORMED,
    MISSING_SCORE,
    NO_HISTORY,
    OK,
    SPEED,
    UNKNOWN_CARD,
    UNKNOWN_POSTCODE,
    ScreeningSettings,
)

# Verdict of each reason.
STATUS_OF = {
    MALFORMED: None,
    UNKNOWN_CARD: GENUINE,
    MISSING_SCORE: None,
    LOW_SCORE: FRAUDULENT,
    UNKNOWN_POSTCODE: None,
    BAD_TIMESTAMP: None,
    NO_HISTORY: GENUINE,
    SPEED: FRAUDULENT,
    OK: GENUINE,
}

SORT_COLUMNS = ["card_id", "_kind", "kafka_ts", "topic", "kafka_partition", "kafka_offset"]

# Columns of the fold's input: messages (_kind 1) and lookup rows (_kind 0) together.
UNION_COLUMNS = [
    "card_id",
    "_kind",
    "topic",
    "kafka_partition",
    "kafka_offset",
    "kafka_ts",
    "member_id",
    "amount",
    "pos_id",
    "postcode",
    "transaction_dt",
    "malformed",
    "lat",
    "lon",
    "epoch_s",
    "holder_id",
    "score",
    "ucl",
    "last_postcode",
    "last_transaction_dt",
    "prev_lat",
    "prev_lon",
    "last_epoch_s",
]

SCORED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("member_id", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("pos_id", T.StringType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("transaction_dt", T.StringType()),
        T.StructField("ucl", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("prev_postcode", T.StringType()),
        T.StructField("prev_transaction_dt", T.StringType()),
        T.StructField("km", T.DoubleType()),
        T.StructField("elapsed_s", T.LongType()),
    ]
)
SCORED_INTERNAL = [f.name for f in SCORED_SCHEMA.fields]

EXIT_SCHEMA = T.StructType(
    [
        T.StructField("_chunk", T.IntegerType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("has_info", T.BooleanType()),
        T.StructField("holder_id", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("ucl", T.DoubleType()),
        T.StructField("info_postcode", T.StringType()),
        T.StructField("info_dt", T.StringType()),
        T.StructField("has_position", T.BooleanType()),
        T.StructField("usable", T.BooleanType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("epoch_s", T.LongType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("transaction_dt", T.StringType()),
        T.StructField("hands_on", T.BooleanType()),
    ]
)

# A position: (usable, lat, lon, epoch_s, postcode text, time text).
Position = tuple


def seed_position(lat, lon, epoch, postcode, dt) -> Position:
    usable = lat is not None and lon is not None and epoch is not None
    return (usable, lat, lon, epoch, postcode, dt)


def step(position: Position, lat: float, lon: float, epoch: int, max_speed: float, mod60: bool):
    """One transaction against a position: (reason, km, elapsed_s, advances)."""
    usable, plat, plon, pepoch = position[0], position[1], position[2], position[3]
    if not usable:
        return NO_HISTORY, None, None, True
    p1 = math.radians(plat)
    p2 = math.radians(lat)
    c = math.sin(p1) * math.sin(p2) + math.cos(p1) * math.cos(p2) * math.cos(math.radians(plon - lon))
    c = 1.0 if c > 1.0 else (-1.0 if c < -1.0 else c)
    km = math.degrees(math.acos(c)) * KM_PER_DEGREE
    elapsed = epoch - pepoch
    checked = elapsed
    if mod60:
        checked = int(math.copysign(abs(elapsed) % 60, elapsed)) if elapsed != 0 else 0
    if checked > 0 and km / checked > max_speed:
        return SPEED, km, elapsed, False
    return OK, km, elapsed, True


def _cascade(malformed, card, postcode, dt, info, lat, lon, epoch, min_score):
    """Reason of a message that the position does not decide, or None."""
    if malformed or card is None or postcode is None or dt is None:
        return MALFORMED
    if info is None or info[0] is None:
        return UNKNOWN_CARD
    if info[1] is None:
        return MISSING_SCORE
    if info[1] < min_score:
        return LOW_SCORE
    if lat is None or lon is None:
        return UNKNOWN_POSTCODE
    if epoch is None:
        return BAD_TIMESTAMP
    return None


def fold_batches(
    batches: Iterator[pa.RecordBatch],
    entries: dict,
    settings: ScreeningSettings,
    emit_rows: bool,
) -> Iterator[pa.RecordBatch]:
    """Fold sorted rows of one task, Arrow batch by Arrow batch.

    Rows arrive sorted by card, then the card's lookup row (``_kind`` 0)
    before its messages (``_kind`` 1) in arrival order.  The lookup row sets
    the card's holder, score, limit and starting position; a segment that
    continues a card from the previous chunk starts from
    ``entries[(chunk, card)]`` instead.  With ``emit_rows`` the scored
    messages are yielded (their other columns pass through as Arrow arrays);
    otherwise one exit per card segment: lookup fields, position, and whether the
    segment hands on any position that it is entered with.
    """
    max_speed = float(settings.max_speed_kmps)
    mod60 = settings.elapsed_mode == "mod60"
    min_score = settings.min_score
    cur_key = None
    info = None
    position = None
    hands_on = True
    exits = []
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        col = batch.column
        idx = {name: i for i, name in enumerate(batch.schema.names)}

        def values(name):
            return col(idx[name]).to_pylist()

        chunks, cards, kinds = values("_chunk"), values("card_id"), values("_kind")
        lats, lons, epochs = values("lat"), values("lon"), values("epoch_s")
        pcs, dts, malformed = values("postcode"), values("transaction_dt"), values("malformed")
        holders, scores, ucls = values("holder_id"), values("score"), values("ucl")
        last_pcs, last_dts = values("last_postcode"), values("last_transaction_dt")
        prev_lats, prev_lons, last_epochs = values("prev_lat"), values("prev_lon"), values("last_epoch_s")
        kept = []
        reasons, kms, elapsed, prev_pc, prev_dt, limits = [], [], [], [], [], []
        for i in range(n):
            key = (chunks[i], cards[i])
            if key != cur_key:
                if cur_key is not None and not emit_rows:
                    exits.append((cur_key, info, position, hands_on))
                cur_key = key
                hands_on = True
                entry = entries.get(key)
                info, position = entry if entry is not None else (None, None)
            if kinds[i] == 0:
                hands_on = False
                info = (holders[i], scores[i], ucls[i], last_pcs[i], last_dts[i])
                position = seed_position(prev_lats[i], prev_lons[i], last_epochs[i], last_pcs[i], last_dts[i])
                continue
            reason = _cascade(malformed[i], cards[i], pcs[i], dts[i], info, lats[i], lons[i], epochs[i], min_score)
            km = gap = None
            if reason is not None:
                # Decided without the position: the lookup's position is reported, nothing moves.
                shown_pc, shown_dt = (info[3], info[4]) if info is not None else (None, None)
            else:
                hands_on = False
                shown_pc, shown_dt = position[4], position[5]
                reason, km, gap, advances = step(position, lats[i], lons[i], epochs[i], max_speed, mod60)
                if advances:
                    position = (True, lats[i], lons[i], epochs[i], pcs[i], dts[i])
            if emit_rows:
                kept.append(i)
                reasons.append(reason)
                kms.append(km)
                elapsed.append(gap)
                prev_pc.append(shown_pc)
                prev_dt.append(shown_dt)
                limits.append(info[2] if info is not None else None)
        if emit_rows and kept:
            take = pa.array(kept, pa.int64())
            computed = {
                "ucl": pa.array(limits, pa.float64()),
                "status": pa.array([STATUS_OF[r] for r in reasons], pa.string()),
                "reason": pa.array(reasons, pa.string()),
                "prev_postcode": pa.array(prev_pc, pa.string()),
                "prev_transaction_dt": pa.array(prev_dt, pa.string()),
                "km": pa.array(kms, pa.float64()),
                "elapsed_s": pa.array(elapsed, pa.int64()),
            }
            arrays = [computed[c] if c in computed else col(idx[c]).take(take) for c in SCORED_INTERNAL]
            yield pa.RecordBatch.from_arrays(arrays, names=SCORED_INTERNAL)
    if not emit_rows:
        if cur_key is not None:
            exits.append((cur_key, info, position, hands_on))
        if exits:
            yield _exit_batch(exits)


def _exit_batch(exits) -> pa.RecordBatch:
    """One row per card segment: its chunk, card, lookup fields and final position."""

    def part(which: int, k: int) -> list:
        return [None if e[which] is None else e[which][k] for e in exits]

    return pa.RecordBatch.from_arrays(
        [
            pa.array([e[0][0] for e in exits], pa.int32()),
            pa.array([e[0][1] for e in exits], pa.string()),
            pa.array([e[1] is not None for e in exits], pa.bool_()),
            pa.array(part(1, 0), pa.string()),
            pa.array(part(1, 1), pa.int32()),
            pa.array(part(1, 2), pa.float64()),
            pa.array(part(1, 3), pa.string()),
            pa.array(part(1, 4), pa.string()),
            pa.array([e[2] is not None for e in exits], pa.bool_()),
            pa.array(part(2, 0), pa.bool_()),
            pa.array(part(2, 1), pa.float64()),
            pa.array(part(2, 2), pa.float64()),
            pa.array(part(2, 3), pa.int64()),
            pa.array(part(2, 4), pa.string()),
            pa.array(part(2, 5), pa.string()),
            pa.array([e[3] for e in exits], pa.bool_()),
        ],
        names=[f.name for f in EXIT_SCHEMA.fields],
    )


def _fold(df: DataFrame, entries: dict, settings: ScreeningSettings, emit_rows: bool) -> DataFrame:
    ship_package(df.sparkSession)

    def run(batches):
        return fold_batches(batches, entries, settings, emit_rows)

    return df.mapInArrow(run, SCORED_SCHEMA if emit_rows else EXIT_SCHEMA)


def _exit_of_row(r):
    info = (r["holder_id"], r["score"], r["ucl"], r["info_postcode"], r["info_dt"]) if r["has_info"] else None
    epoch = r["epoch_s"]
    position = (
        (r["usable"], r["lat"], r["lon"], None if epoch is None else int(epoch), r["postcode"], r["transaction_dt"])
        if r["has_position"]
        else None
    )
    return info, position


def _boundary_entries(ranged: DataFrame, settings: ScreeningSettings) -> dict:
    """Exact entries (lookup fields and position) of card segments that continue from the previous chunk."""
    tail_row = F.struct(*[F.col(c) for c in ["lat", "lon", "epoch_s", "postcode", "transaction_dt"]])
    order = F.struct(*[F.col(c) for c in SORT_COLUMNS])
    usable = (F.col("_kind") == 1) & F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("epoch_s").isNotNull()
    bounds = (
        ranged.groupBy("_chunk")
        .agg(
            F.min("card_id").alias("first"),
            F.max("card_id").alias("last"),
            F.max_by(tail_row, F.when(usable, order)).alias("tail"),
        )
        .collect()
    )
    bounds.sort(key=lambda r: r["_chunk"])
    # Continuation segments: (chunk, card) -> the same card's segment in the chunk just before.
    previous_segment = {}
    tails = {}
    for before, after in zip(bounds, bounds[1:]):
        # Rows without a card id are all malformed and need no position.
        if before["last"] is not None and before["last"] == after["first"]:
            previous_segment[(after["_chunk"], after["first"])] = (before["_chunk"], before["last"])
            tails[(after["_chunk"], after["first"])] = before["tail"]
    if not previous_segment:
        return {}
    spanning = sorted({card for _, card in previous_segment})
    # Lookup fields of the spanning cards: at most one row per chunk boundary.
    infos = {
        r["card_id"]: r
        for r in ranged.where((F.col("_kind") == 0) & F.col("card_id").isin(spanning))
        .select("card_id", "holder_id", "score", "ucl", "last_postcode", "last_transaction_dt", "prev_lat", "prev_lon", "last_epoch_s")
        .collect()
    }
    entries = {}
    for seg, tail in tails.items():
        r = infos.get(seg[1])
        info = (r["holder_id"], r["score"], r["ucl"], r["last_postcode"], r["last_transaction_dt"]) if r else None
        if tail is not None:
            guess = (True, tail["lat"], tail["lon"], int(tail["epoch_s"]), tail["postcode"], tail["transaction_dt"])
        elif r is not None:
            guess = seed_position(r["prev_lat"], r["prev_lon"], r["last_epoch_s"], r["last_postcode"], r["last_transaction_dt"])
        else:
            guess = None
        entries[seg] = (info, guess)
    followed = set(previous_segment.values())
    pending, exits, hands_on, kept = followed, {}, set(), False
    rows = ranged.where(F.col("card_id").isin(spanning))
    while True:
        for r in _fold(rows.where(F.col("_chunk").isin(sorted({chunk for chunk, _ in pending}))), entries, settings, emit_rows=False).collect():
            key = (r["_chunk"], r["card_id"])
            if key in pending:
                exits[key] = _exit_of_row(r)
                if r["hands_on"]:
                    hands_on.add(key)
        changed = set()
        for seg in sorted(previous_segment):  # in chunk order, so that an entry is handed on as far as it goes
            before = previous_segment[seg]
            entry = entries[before] if before in hands_on and before in entries else exits[before]
            if entries.get(seg) != entry:
                entries[seg] = entry
                changed.add(seg)
        # Only segments whose entry moved can change their exit.
        pending = (changed & followed) - hands_on
        if not pending:
            return entries
        if not kept:
            # Later passes read the rows of spanning cards alone.
            rows, kept = rows.checkpoint(), True


def fold_input(
    messages: DataFrame,
    lookup: DataFrame,
    coordinates: DataFrame,
    settings: ScreeningSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Decoded messages and lookup rows in one frame, ready to be partitioned by card together.

    Each card's lookup row (``_kind`` 0) carries its holder, score, limit and
    starting position with coordinates; messages (``_kind`` 1) carry their
    own coordinates and parsed time.  Both sides only meet the small
    postcode dimension, so they reach the fold's single shuffle unshuffled.
    """
    return decoded_fold_input(decode_messages(messages), lookup, coordinates, settings)


def decoded_fold_input(decoded: DataFrame, lookup: DataFrame, coordinates: DataFrame, settings: ScreeningSettings = DEFAULT_SETTINGS) -> DataFrame:
    """``fold_input`` for transactions that are decoded already."""
    cur = coordinates.select(F.col("postcode").alias("_pc"), "lat", "lon")
    msgs = decoded.join(cur, decoded["postcode"] == cur["_pc"], "left").drop("_pc")
    msgs = msgs.withColumn("epoch_s", epoch_seconds(F.col("transaction_dt"), settings)).withColumn("_kind", F.lit(1))
    prev = coordinates.select(F.col("postcode").alias("_pc"), F.col("lat").alias("prev_lat"), F.col("lon").alias("prev_lon"))
    rec = lookup.select(*LOOKUP_COLUMNS)
    seeds = rec.join(prev, rec["last_postcode"] == prev["_pc"], "left").drop("_pc")
    seeds = seeds.withColumn("last_epoch_s", epoch_seconds(F.col("last_transaction_dt"), settings)).withColumn("_kind", F.lit(0))
    return msgs.unionByName(seeds, allowMissingColumns=True).select(*UNION_COLUMNS)


def fold_in_arrival_order(union: DataFrame, settings: ScreeningSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Scored messages of a ``fold_input`` frame.

    Messages and lookup rows are range-partitioned and checkpointed together
    (one shuffle); the frame is persisted while it is counted and the range
    partitioner samples it, so decoding runs once.  Large tables get more chunks,
    not larger ones.
    """
    spark = union.sparkSession
    checkpoint_root(spark)
    upstream = union.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranged = (
            partitioned(upstream, upstream.count(), SORT_COLUMNS, by_range=True)
            .sortWithinPartitions(*SORT_COLUMNS)
            .withColumn("_chunk", F.spark_partition_id())
            .checkpoint(eager=True)
        )
    finally:
        upstream.unpersist()
    entries = _boundary_entries(ranged, settings)
    return _fold(ranged, entries, settings, emit_rows=True)


def score_backlog(
    messages: DataFrame,
    lookup: DataFrame,
    coordinates: DataFrame,
    settings: ScreeningSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Scored rows (internal columns) of every broker record, each card in arrival order."""
    return fold_in_arrival_order(fold_input(messages, lookup, coordinates, settings), settings)


def replay_history(history: DataFrame, members: DataFrame, coordinates: DataFrame, settings: ScreeningSettings = DEFAULT_SETTINGS) -> DataFrame:
    """History rows scored as if they arrived in order of their time, each card starting without a position.

    ``members`` has card_id, holder_id and score.  Rows of one second go by
    postcode.  ``topic`` carries the recorded status behind the postcode; its place
    there changes no verdict, as rows equal in time and postcode are alike.
    """
    arrived = F.timestamp_seconds(F.coalesce(epoch_seconds(F.col("transaction_dt"), settings), F.lit(0)))
    records = history.select(
        F.concat_ws("\u0000", F.coalesce("postcode", F.lit("")), F.coalesce("status", F.lit(""))).alias("topic"),
        F.lit(0).alias("kafka_partition"),
        F.lit(0).cast("long").alias("kafka_offset"),
        arrived.alias("kafka_ts"),
        *TXN_FIELDS,
        F.lit(False).alias("malformed"),
    )
    unseen = {c: F.lit(None).cast("string") for c in ("last_postcode", "last_transaction_dt")} | {"ucl": F.lit(None).cast("double")}
    scored = fold_in_arrival_order(decoded_fold_input(records, members.withColumns(unseen), coordinates, settings), settings)
    return scored.withColumn("recorded", F.substring_index("topic", "\u0000", -1))
