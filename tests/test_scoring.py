"""Backlog scoring: hand-built edge cases and an independent brute-force fold."""

import math

import pytest
from pyspark.sql import functions as F

import fixtures
from cardscreen.operators.rules import position_free_reason, screening_frame, stateless_verdict
from cardscreen.operators.scoring import score_backlog
from cardscreen.plans import jobs
from cardscreen.settings import DEFAULT_SETTINGS


@pytest.mark.parametrize("mode", ["total", "mod60"])
def test_hand_cases(spark, mode):
    messages, lookup, coords = fixtures.scoring_inputs(spark)
    settings = DEFAULT_SETTINGS.with_elapsed(mode)
    rows = score_backlog(messages, lookup, coords, settings).collect()
    got = {r["kafka_offset"]: r["reason"] for r in rows}
    expected = fixtures.expected_reasons(mode)
    wrong = {k: (expected[k][0], got.get(k), expected[k][1]) for k in expected if got.get(k) != expected[k][1]}
    assert not wrong, wrong
    assert len(rows) == len(expected)


def test_status_follows_reason(spark):
    messages, lookup, coords = fixtures.scoring_inputs(spark)
    rows = score_backlog(messages, lookup, coords).collect()
    labels = {"ok": "Genuine", "no_history": "Genuine", "unknown_card": "Genuine", "speed": "Fraudulent", "low_score": "Fraudulent"}
    for r in rows:
        assert r["status"] == labels.get(r["reason"]), r


def test_amount_never_changes_a_verdict(spark):
    small = fixtures.scoring_inputs(spark, amount=1)
    huge = fixtures.scoring_inputs(spark, amount=10**15)
    a = {r["kafka_offset"]: r["reason"] for r in score_backlog(*small).collect()}
    b = {r["kafka_offset"]: r["reason"] for r in score_backlog(*huge).collect()}
    assert a == b


def test_stateless_verdict_agrees_on_first_rows(spark):
    messages, lookup, coords = fixtures.scoring_inputs(spark)
    screen = screening_frame(messages, lookup, coords)
    stateless = {r["kafka_offset"]: r["reason"] for r in stateless_verdict(screen).collect()}
    folded = score_backlog(messages, lookup, coords).collect()
    first = {}
    for r in sorted(folded, key=lambda r: r["kafka_offset"]):
        first.setdefault(r["card_id"], r)
    for r in first.values():
        assert stateless[r["kafka_offset"]] == r["reason"]


def _km(lat1, lon1, lat2, lon2):
    # Law of cosines in degrees of arc, 60 nautical miles per degree.
    a = math.radians(lat1)
    b = math.radians(lat2)
    c = math.sin(a) * math.sin(b) + math.cos(a) * math.cos(b) * math.cos(math.radians(lon1 - lon2))
    return math.degrees(math.acos(max(-1.0, min(1.0, c)))) * 60 * 1.1515 * 1.609344


def _brute_force(pdf, mode):
    """Reasons by walking each card's rows in arrival order with a plain loop."""
    out = {}
    position = {}
    pdf = pdf.sort_values(["kafka_ts", "topic", "kafka_partition", "kafka_offset"])

    def known(v):
        return v is not None and not (isinstance(v, float) and math.isnan(v))

    for r in pdf.itertuples(index=False):
        key = (r.topic, r.kafka_partition, r.kafka_offset)
        if known(r.pre):
            out[key] = r.pre
            continue
        if r.card_id not in position:
            ok = known(r.prev_lat) and known(r.prev_lon) and known(r.last_epoch_s)
            position[r.card_id] = (r.prev_lat, r.prev_lon, r.last_epoch_s) if ok else None
        pos = position[r.card_id]
        if pos is None:
            out[key] = "no_history"
            position[r.card_id] = (r.lat, r.lon, r.epoch_s)
            continue
        gap = int(r.epoch_s) - int(pos[2])
        if mode == "mod60":
            gap = int(math.copysign(abs(gap) % 60, gap))
        km = _km(pos[0], pos[1], r.lat, r.lon)
        if gap > 0 and km / gap > 0.25:
            out[key] = "speed"
        else:
            out[key] = "ok"
            position[r.card_id] = (r.lat, r.lon, r.epoch_s)
    return out


@pytest.mark.parametrize("mode", ["total", "mod60"])
def test_matches_brute_force_with_many_chunks(spark, sf01, mode):
    settings = DEFAULT_SETTINGS.with_elapsed(mode)
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    # Many small chunks: the busiest card spans a dozen of them.
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r["topic"], r["kafka_partition"], r["kafka_offset"]): r["reason"] for r in jobs.scored(spark, sf01, settings).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old_coalesce)
    screen = jobs.screen(spark, sf01, settings).withColumn("pre", position_free_reason(settings)).toPandas()
    expected = _brute_force(screen, mode)
    assert len(got) == len(expected) == jobs.messages(spark, sf01).count()
    wrong = [k for k in expected if got[k] != expected[k]]
    assert not wrong, wrong[:5]


def test_odd_rows_score_every_record_once(spark, odd):
    rows = jobs.sequential_scoring(spark, odd).collect()
    keys = [(r["topic"], r["kafka_partition"], r["kafka_offset"]) for r in rows]
    assert len(keys) == len(set(keys)) == jobs.messages(spark, odd).count()
    assert all(r["reason"] is not None for r in rows)


def test_result_does_not_depend_on_partitioning(spark, sf001):
    base = {tuple(r) for r in jobs.sequential_scoring(spark, sf001).collect()}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = {tuple(r) for r in jobs.sequential_scoring(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert base == other


def test_removing_a_fraudulent_row_changes_no_other_verdict(spark):
    messages, lookup, coords = fixtures.scoring_inputs(spark)
    rows = score_backlog(messages, lookup, coords).collect()
    fraud = [r["kafka_offset"] for r in rows if r["reason"] == "speed"]
    before = {r["kafka_offset"]: r["reason"] for r in rows}
    after = {
        r["kafka_offset"]: r["reason"]
        for r in score_backlog(messages.where(F.col("kafka_offset") != fraud[0]), lookup, coords).collect()
    }
    before.pop(fraud[0])
    assert before == after


def test_busy_card_with_many_rejections_across_chunks(spark):
    """One made-up card hops between far-apart postcodes every few seconds, so many
    rows are rejected and a chunk's last row is often not the position the next
    chunk starts from; the fold must still equal a plain sequential walk."""
    import datetime as dt
    import json
    import random

    from cardscreen.schemas import LOOKUP, TXN_MESSAGES

    rng = random.Random(7)
    places = {"10001": (40.0, -75.0), "10002": (40.01, -75.0), "10003": (10.0, -75.0), "10004": (-30.0, 140.0)}
    base = dt.datetime(2024, 3, 1)
    rows = []
    t = 0
    for i in range(3000):
        t += rng.choice([1, 5, 30, 600, 7200])
        when = base + dt.timedelta(seconds=t + rng.choice([0, 0, 0, -90]))
        value = json.dumps(
            {
                "card_id": "900000000000777" if i % 10 else f"9000000000008{i % 7:02d}",
                "member_id": "000000000000777",
                "amount": i,
                "pos_id": "600000000000001",
                "postcode": rng.choice(list(places)),
                "transaction_dt": when.strftime("%d-%m-%Y %H:%M:%S"),
            }
        )
        rows.append(("pos-txn", i % 4, i, base + dt.timedelta(seconds=t), None, value))
    messages = spark.createDataFrame(rows, TXN_MESSAGES)
    cards = ["900000000000777"] + [f"9000000000008{k:02d}" for k in range(7)]
    lookup = spark.createDataFrame([(c, "000000000000777", 700, "10001", "01-03-2024 00:00:00", 1.0) for c in cards], LOOKUP)
    coords = spark.createDataFrame([(k, *v) for k, v in places.items()], "postcode string, lat double, lon double")

    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r["kafka_offset"]: r["reason"] for r in score_backlog(messages, lookup, coords).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old_coalesce)
    screen = screening_frame(messages, lookup, coords).withColumn("pre", position_free_reason()).toPandas()
    expected = {k[2]: v for k, v in _brute_force(screen, "total").items()}
    assert got == expected
    assert sum(1 for v in got.values() if v == "speed") > 300


def test_many_records_without_card_id(spark):
    """Made-up broken messages fill several chunks before any card's rows."""
    import datetime as dt

    from cardscreen.schemas import TXN_MESSAGES

    messages, lookup, coords = fixtures.scoring_inputs(spark)
    broken = spark.createDataFrame(
        [("ecom-txn", 0, i, dt.datetime(2024, 1, 11) + dt.timedelta(seconds=i), None, '{"amount":1}') for i in range(400)],
        TXN_MESSAGES,
    )
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = score_backlog(messages.unionByName(broken), lookup, coords).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old_coalesce)
    assert sum(1 for r in rows if r["reason"] == "malformed") == 400
    got = {r["kafka_offset"]: r["reason"] for r in rows if r["topic"] == "pos-txn"}
    assert got == {k: v[1] for k, v in fixtures.expected_reasons("total").items()}


@pytest.mark.parametrize("score", [100, None])
def test_passes_do_not_grow_with_chunks_when_a_card_never_moves(spark, monkeypatch, score):
    """A made-up busy card whose verdicts never depend on its position is folded in as many passes at 8 chunks as at 24."""
    import datetime as dt
    import json

    from cardscreen.operators import scoring
    from cardscreen.schemas import LOOKUP, TXN_MESSAGES

    start = dt.datetime(2024, 3, 1)
    value = json.dumps({"card_id": "900000000000777", "amount": 1, "postcode": "10001", "transaction_dt": "01-03-2024 00:00:00"})
    messages = spark.createDataFrame([("pos-txn", 0, i, start + dt.timedelta(seconds=i), None, value) for i in range(600)], TXN_MESSAGES)
    lookup = spark.createDataFrame([("900000000000777", "1", score, "10001", "01-03-2024 00:00:00", 1.0)], LOOKUP)
    coords = spark.createDataFrame([("10001", 40.0, -75.0)], "postcode string, lat double, lon double")
    passes = []
    fold = scoring._fold
    monkeypatch.setattr(scoring, "_fold", lambda df, entries, settings, emit_rows: passes.append(emit_rows) or fold(df, entries, settings, emit_rows))
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    counts = []
    try:
        for chunks in (8, 24):
            spark.conf.set("spark.sql.shuffle.partitions", str(chunks))
            passes.clear()
            rows = score_backlog(messages, lookup, coords).collect()
            assert {r["reason"] for r in rows} == {"low_score" if score else "missing_score"} and len(rows) == 600
            counts.append(len(passes))
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert counts == [2, 2]
