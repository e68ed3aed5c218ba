"""The scoring stream equals the backlog scoring, across micro-batches and restarts."""

import json
import os

from pyspark.sql import functions as F

import fixtures
from cardscreen.operators.lookup import CARD_GROUPS, advance_lookup, card_last_seen, write_snapshot
from cardscreen.operators.rules import decode_messages
from cardscreen.operators.scoring import score_backlog
from cardscreen.schemas import LOOKUP, SCORED_COLUMNS, TXN_MESSAGES
from cardscreen.sinks.outputs import read_batch_folders
from cardscreen.sources.messages import read_record_stream
from cardscreen.streaming.positions import PositionPublisher
from cardscreen.streaming.scoring import CARDLESS_OFFSETS, _with_group_keys, read_scored, read_scored_view, score_stream, start_scoring_stream


def _stage(messages, folder, parts, start=0):
    """Write records as one file per slice of arrival order, oldest file first."""
    rows = sorted(messages.collect(), key=lambda r: (r["kafka_ts"], r["topic"], r["kafka_partition"], r["kafka_offset"]))
    size = -(-len(rows) // parts)
    spark = messages.sparkSession
    for k in range(parts):
        chunk = rows[k * size : (k + 1) * size]
        if not chunk:
            continue
        target = os.path.join(folder, f"part-{start + k:05d}")
        spark.createDataFrame(chunk, TXN_MESSAGES).coalesce(1).write.parquet(target)
        for name in os.listdir(target):
            if name.endswith(".parquet"):
                os.utime(os.path.join(target, name), (1_000_000 + start + k, 1_000_000 + start + k))
    return start + parts


def _run(spark, folder, lookup, coords, out, ckpt, **kw):
    stream = read_record_stream(spark, os.path.join(folder, "part-*", "*.parquet"), TXN_MESSAGES, 1)
    q = start_scoring_stream(stream, lookup, coords, out, ckpt, available_now=True, print_console=False, **kw)
    q.awaitTermination()
    return q


def _rows(df):
    return sorted(tuple(r) for r in df.select(*SCORED_COLUMNS).collect())


def test_stream_equals_batch(spark, tmp_path):
    messages, lookup, coords = fixtures.scoring_inputs(spark)
    _stage(messages, str(tmp_path / "in"), 5)
    _run(spark, str(tmp_path / "in"), lookup, coords, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert _rows(read_scored_view(spark, str(tmp_path / "out"))) == _rows(score_backlog(messages, lookup, coords))
    json_lines = read_batch_folders(spark, str(tmp_path / "out" / "json")).collect()
    assert len(json_lines) == messages.count()
    assert all(set(json.loads(r["json"])) == {"card_id", "member_id", "amount", "pos_id", "postcode", "transaction_dt", "status"} for r in json_lines)


def test_records_without_card_spread_over_groups(spark, tmp_path):
    """Made-up records without a card id keep their fields, get no verdict, and do not share one group."""
    messages, lookup, coords = fixtures.scoring_inputs(spark)
    cardless = json.dumps({"card_id": None, "member_id": "1", "amount": 1, "pos_id": "1", "postcode": "10001", "transaction_dt": "10-01-2024 12:00:00"})
    values = F.when(F.col("id") % 2 == 0, F.lit(cardless)).when(F.col("id") % 3 == 0, F.lit("not JSON"))
    extra = spark.range(5000).select(
        F.lit("pos-txn").alias("topic"), F.lit(7).alias("kafka_partition"), F.col("id").alias("kafka_offset"),
        F.lit(fixtures.ARRIVAL_BASE).alias("kafka_ts"), F.lit(None).cast("string").alias("msg_key"), values.alias("value"),
    )
    messages = messages.unionByName(extra)
    keys = _with_group_keys(decode_messages(messages)).where("_cardless").groupBy("card_id").count().collect()
    assert len(keys) == 5 and max(k["count"] for k in keys) <= CARDLESS_OFFSETS
    _stage(messages, str(tmp_path / "in"), 2)
    _run(spark, str(tmp_path / "in"), lookup, coords, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    streamed, batch = read_scored(spark, str(tmp_path / "out")), score_backlog(messages, lookup, coords)
    assert streamed.where("kafka_partition = 7 AND card_id IS NULL AND reason = 'malformed' AND status IS NULL").count() == 5000
    assert sorted(map(str, streamed.drop("km").collect())) == sorted(map(str, batch.select(streamed.columns).drop("km").collect()))


def test_records_keep_their_types_through_the_state(spark, tmp_path):
    """No record is turned into text for the state function, and a long amount next to an empty one stays exact."""
    messages, lookup, coords = fixtures.scoring_inputs(spark)
    card = lookup.where("holder_id IS NOT NULL").first()["card_id"]
    # Made-up records, the first with an amount that no double holds.
    amounts = [2**53 + 1, None]
    values = [json.dumps({"card_id": card, "member_id": "1", "amount": a, "pos_id": "1", "postcode": "10001", "transaction_dt": "10-01-2024 12:00:00"}) for a in amounts]
    when = messages.first()["kafka_ts"]
    records = spark.createDataFrame([("pos-txn", 0, 10_000 + i, when, None, v) for i, v in enumerate(values)], TXN_MESSAGES)
    _stage(records, str(tmp_path / "in"), 1)
    stream = read_record_stream(spark, str(tmp_path / "in" / "part-*" / "*.parquet"), TXN_MESSAGES, 1)
    assert "to_json" not in score_stream(stream, lookup, coords)._jdf.queryExecution().analyzed().toString()
    _run(spark, str(tmp_path / "in"), lookup, coords, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    scored = read_scored(spark, str(tmp_path / "out")).orderBy("kafka_offset").collect()
    assert [r["amount"] for r in scored] == amounts


def test_restart_resumes_state(spark, tmp_path):
    messages, lookup, coords = fixtures.scoring_inputs(spark)
    cut = messages.agg(F.percentile_approx("kafka_offset", 0.5)).first()[0]
    folder = str(tmp_path / "in")
    nxt = _stage(messages.where(F.col("kafka_offset") <= cut), folder, 2)
    _run(spark, folder, lookup, coords, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    _stage(messages.where(F.col("kafka_offset") > cut), folder, 2, start=nxt)
    _run(spark, folder, lookup, coords, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert _rows(read_scored_view(spark, str(tmp_path / "out"))) == _rows(score_backlog(messages, lookup, coords))
    # A new checkpoint replays everything into its own output.
    _run(spark, folder, lookup, coords, str(tmp_path / "replay"), str(tmp_path / "ckpt2"))
    assert _rows(read_scored_view(spark, str(tmp_path / "replay"))) == _rows(score_backlog(messages, lookup, coords))


def test_cards_share_state_groups(spark, tmp_path):
    """3,000 made-up cards with two records each: far fewer calls of the fold, and each card keeps its own position."""
    value = F.to_json(F.struct(
        F.col("card").alias("card_id"), F.lit("1").alias("member_id"), F.lit(1).alias("amount"), F.lit("1").alias("pos_id"),
        F.when((F.col("id") >= 3000) & (F.col("id") % 2 == 0), "10003").otherwise("10001").alias("postcode"),
        F.when(F.col("id") < 3000, "10-01-2024 12:00:00").otherwise("10-01-2024 12:00:10").alias("transaction_dt"),
    ))
    cards = spark.range(6000).withColumn("card", (900000000000000 + F.col("id") % 3000).cast("string"))
    messages = cards.select(
        F.lit("pos-txn").alias("topic"), F.lit(0).alias("kafka_partition"), F.col("id").alias("kafka_offset"),
        F.timestamp_seconds(1704888000 + F.col("id")).alias("kafka_ts"), F.col("card").alias("msg_key"), value.alias("value"),
    )
    lookup = cards.where("id < 3000").select(F.col("card").alias("card_id"), F.lit("1").alias("holder_id"), F.lit(500).alias("score"))
    lookup = spark.createDataFrame([], LOOKUP).unionByName(lookup, allowMissingColumns=True)
    coords = spark.createDataFrame([("10001", 40.0, -75.0), ("10003", 10.0, -75.0)], "postcode string, lat double, lon double")
    _stage(messages, str(tmp_path / "in"), 2)
    query = _run(spark, str(tmp_path / "in"), lookup, coords, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= CARD_GROUPS <= 256
    reasons = {(r["reason"], r["count"]) for r in read_scored(spark, str(tmp_path / "out")).groupBy("reason").count().collect()}
    assert reasons == {("no_history", 3000), ("ok", 1500), ("speed", 1500)}


def test_published_positions(spark, tmp_path):
    messages, lookup, coords = fixtures.scoring_inputs(spark)
    base = write_snapshot(lookup, str(tmp_path / "lookup"))
    lookup_pub = PositionPublisher("lookup", str(tmp_path / "pub"), base_lookup=base, every=2)
    seen_pub = PositionPublisher("last_seen", str(tmp_path / "seen"))

    def both(spark_, batch_id, out):
        lookup_pub(spark_, batch_id, out)
        seen_pub(spark_, batch_id, out)

    folder = str(tmp_path / "in")
    _stage(messages, folder, 4)
    out = str(tmp_path / "out")
    q = _run(spark, folder, spark.read.schema(LOOKUP).parquet(base), coords, out, str(tmp_path / "ckpt"), on_batch=both)
    last = q.lastProgress["batchId"]
    if (last + 1) % 2:
        lookup_pub.publish(spark, last, out)
    batch_scored = score_backlog(messages, lookup, coords)
    expected_lookup = sorted(tuple(r) for r in advance_lookup(lookup, batch_scored).collect())
    assert sorted(tuple(r) for r in lookup_pub.latest(spark).collect()) == expected_lookup
    expected_seen = sorted(tuple(r) for r in card_last_seen(batch_scored).collect())
    assert sorted(tuple(r) for r in seen_pub.latest(spark).collect()) == expected_seen
    assert read_scored(spark, out).count() == messages.count()


def test_republished_profile_reseeds_card(spark, tmp_path):
    from cardscreen.operators.lookup import PROFILE_VERSION, stamp_profile_version

    # One made-up card: seeded at A, then A 10 s later; the second half comes after a refresh.
    cases = [("reseed", 500, ("A", 0), [("A", 10), ("C", 30)], ["ok", "ok"], ["ok", "ok"])]
    messages, lookup, coords = fixtures.scoring_inputs(spark, cases)
    v1 = lookup.withColumn(PROFILE_VERSION, F.lit("v1"))
    profile = spark.createDataFrame(
        [(fixtures.card_of(0), 1.0, fixtures.code("C"), fixtures.time_text(20))],
        "card_id string, ucl double, postcode string, transaction_dt string",
    )
    results = {}
    for label, version in (("same", "v1"), ("new", "v2")):
        folder = str(tmp_path / label / "in")
        nxt = _stage(messages.where(F.col("kafka_offset") == 0), folder, 1)
        out, ckpt = str(tmp_path / label / "out"), str(tmp_path / label / "ckpt")
        _run(spark, folder, v1, coords, out, ckpt)
        republished = stamp_profile_version(v1, profile, version)
        _stage(messages.where(F.col("kafka_offset") == 1), folder, 1, start=nxt)
        _run(spark, folder, republished, coords, out, ckpt)
        results[label] = {r["kafka_offset"]: r["reason"] for r in read_scored_view(spark, out).collect()}
    # Same version: the state wins and C is too far from A.  New version: reseeded at C.
    assert results["same"] == {0: "ok", 1: "speed"}
    assert results["new"] == {0: "ok", 1: "ok"}


def test_stream_orders_topics_by_code_point(spark, tmp_path):
    """Two made-up topics where one name is a prefix of the other, at the same broker time."""
    import datetime as dt

    from cardscreen.schemas import LOOKUP

    card = "900000000000555"
    when = dt.datetime(2024, 1, 12)
    rows = []
    # Arrival order is "pos" before "pos-txn": the far-away row in "pos" comes first.
    for topic, pc, t in [("pos-txn", "10001", "10-01-2024 12:00:20"), ("pos", "10003", "10-01-2024 12:00:10")]:
        value = json.dumps({"card_id": card, "member_id": "1", "amount": 1, "pos_id": "1", "postcode": pc, "transaction_dt": t})
        rows.append((topic, 0, 0, when, card, value))
    messages = spark.createDataFrame(rows, TXN_MESSAGES)
    lookup = spark.createDataFrame([(card, "1", 500, "10001", "10-01-2024 12:00:00", None)], LOOKUP)
    coords = spark.createDataFrame([("10001", 40.0, -75.0), ("10003", 10.0, -75.0)], "postcode string, lat double, lon double")
    folder = str(tmp_path / "in")
    _stage(messages, folder, 1)
    _run(spark, folder, lookup, coords, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    streamed = {r["topic"]: r["reason"] for r in read_scored_view(spark, str(tmp_path / "out")).collect()}
    batch = {r["topic"]: r["reason"] for r in score_backlog(messages, lookup, coords).collect()}
    assert streamed == batch == {"pos": "speed", "pos-txn": "ok"}


def test_large_lookup_join_shares_the_state_partitioning(spark, tmp_path):
    """With the lookup too large to broadcast, the stream is shuffled once, by card."""
    messages, lookup, coords = fixtures.scoring_inputs(spark)
    path = str(tmp_path / "lookup")
    lookup.write.parquet(path)
    folder = str(tmp_path / "in")
    _stage(messages, folder, 1)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        q = _run(spark, folder, spark.read.parquet(path), coords, str(tmp_path / "out"), str(tmp_path / "ckpt"))
        plan = q._jsq.explainInternal(False)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 2 and all("card_id" in line for line in shuffles), shuffles
    assert "REQUIRED_BY_STATEFUL_OPERATOR" not in plan
    assert _rows(read_scored_view(spark, str(tmp_path / "out"))) == _rows(score_backlog(messages, lookup, coords))


def test_bucketed_lookup_is_not_shuffled(spark, tmp_path):
    from cardscreen.operators.lookup import write_bucketed_lookup

    messages, lookup, coords = fixtures.scoring_inputs(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = write_bucketed_lookup(lookup, "lookup_bucketed_test", str(tmp_path / "lookup"), partitions)
    folder = str(tmp_path / "in")
    _stage(messages, folder, 2)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        q = _run(spark, folder, table, coords, str(tmp_path / "out"), str(tmp_path / "ckpt"))
        plan = q._jsq.explainInternal(False)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1, shuffles
    assert _rows(read_scored_view(spark, str(tmp_path / "out"))) == _rows(score_backlog(messages, lookup, coords))
