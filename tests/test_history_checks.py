"""Jobs that set scored transactions and card history against each other; all rows here are made up."""

import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

import fixtures
from cardscreen import session
from cardscreen.functions.timeparse import epoch_seconds
from cardscreen.operators import lookup as lk
from cardscreen.operators import profile as pf
from cardscreen.operators import reports as rp
from cardscreen.operators.scoring import replay_history, score_backlog
from cardscreen.schemas import LOOKUP, TXN_HISTORY

DAY = 86_400


def test_compromise_points_match_all_pairs(spark):
    rng = random.Random(2)
    marks = ["GENUINE", "genuine", "FRAUD", "Fraud", " FRAUD", None]
    rows = [
        (f"c{rng.randrange(12)}", "m", 1, "10001", rng.choice(["p1", "p2", "p3", "P1", None]), fixtures.time_text(rng.choice([0, 30 * DAY, rng.randrange(400 * DAY)])), rng.choice(marks))
        for _ in range(300)
    ]
    rows += [("edge", "m", 1, None, "p8", fixtures.time_text(0), "GENUINE"), ("edge", "m", 1, None, None, fixtures.time_text(30 * DAY), "FRAUD")]
    rows += [("late", "m", 1, None, "p9", fixtures.time_text(0), "GENUINE"), ("late", "m", 1, None, None, fixtures.time_text(30 * DAY + 1), "FRAUD")]
    rows += [("same", "m", 1, None, "p9", fixtures.time_text(0), "GENUINE"), ("same", "m", 1, None, None, fixtures.time_text(0), "FRAUD"), ("x", "m", 1, None, "p7", "bad", "GENUINE")]
    history = spark.createDataFrame(rows + rows[:20], TXN_HISTORY)
    timed = history.select("*", epoch_seconds(F.col("transaction_dt")).alias("at")).where("at IS NOT NULL").collect()
    cards, hits = defaultdict(set), defaultdict(set)
    for use in timed:
        if use.pos_id and (use.status or "").upper() == "GENUINE":
            cards[use.pos_id].add(use.card_id)
            if any(f.card_id == use.card_id and (f.status or "").upper() == "FRAUD" and 1 <= f.at - use.at <= 30 * DAY for f in timed):
                hits[use.pos_id].add(use.card_id)
    found = {r.pos_id: (r.n_cards, r.n_hit, r.hit_share) for r in rp.compromise_points(history).collect()}
    assert found == {p: (len(c), len(hits[p]), len(hits[p]) / len(c)) for p, c in cards.items()}
    assert found["p8"] == (1, 1, 1.0) and found["p9"] == (2, 0, 0.0)


def test_backtest_replays_by_time_and_postcode(spark):
    _, _, coords = fixtures.scoring_inputs(spark)
    rows = [
        ("a", "1", 1, fixtures.code("A"), "p", fixtures.time_text(0), "GENUINE"),
        ("a", "1", 1, fixtures.code("C"), "p", fixtures.time_text(10), "Fraud"),  # too far in 10 s
        ("a", "1", 1, fixtures.code("A"), "p", fixtures.time_text(20), "fraud "),
        ("a", "1", 1, None, "p", fixtures.time_text(20), "GENUINE"),
        ("a", "1", 1, fixtures.code("A"), "p", "bad", None),
        ("b", "2", 1, fixtures.code("A"), "p", fixtures.time_text(0), "FRAUD"),
        ("c", "3", 1, fixtures.code("A"), "p", fixtures.time_text(0), "GENUINE"),
    ]
    members = spark.createDataFrame([("a", "1", 500), ("b", "2", 100)], "card_id string, holder_id string, score int")
    expected = {
        ("GENUINE", "Genuine", "ok"): 1, ("FRAUD", "Fraudulent", "speed"): 1, (None, "Genuine", "ok"): 1, ("GENUINE", None, "malformed"): 1,
        (None, None, "bad_timestamp"): 1, ("FRAUD", "Fraudulent", "low_score"): 1, ("GENUINE", "Genuine", "unknown_card"): 1,
    }
    for order in (rows, rows[::-1]):
        counts = rp.backtest(replay_history(spark.createDataFrame(order, TXN_HISTORY), members, coords)).collect()
        assert {(r.recorded, r.status, r.reason): r.n for r in counts} == expected


def test_scored_transactions_enter_history_and_profiles_once(spark):
    messages, lookup, coords = fixtures.scoring_inputs(spark)
    again = messages.withColumn("kafka_offset", F.col("kafka_offset") + 1000).withColumn("kafka_ts", F.expr("kafka_ts + INTERVAL 1 DAY"))
    scored = score_backlog(messages.unionByName(again), lookup, coords)
    first = scored.where("kafka_offset < 1000 AND status IS NOT NULL")
    known = [(fixtures.card_of(0), None, None, None, None, None, "x")] * 2
    history = spark.createDataFrame(known, TXN_HISTORY)
    new = pf.append_scored(history, scored).collect()
    marks = {"Genuine": "GENUINE", "Fraudulent": "FRAUD"}
    expected = [(r.card_id, r.member_id, r.amount, r.postcode, r.pos_id, r.transaction_dt, marks[r.status]) for r in first.collect()]
    assert sorted(map(str, map(tuple, new))) == sorted(map(str, {*expected, known[0]}))
    twice = pf.append_scored(spark.createDataFrame(new, TXN_HISTORY), scored)
    assert twice.count() == len(new)

    profile = pf.card_profile(spark.createDataFrame(new, TXN_HISTORY))
    changed = lk.changed_profiles(lookup, profile)
    published = lk.publish_profile(lookup, profile)
    put_in = lk.upsert(lookup, changed, {c: c for c in changed.columns[1:]})
    assert changed.count() > 0 and sorted(map(str, put_in.collect())) == sorted(map(str, published.collect()))
    assert lk.changed_profiles(published, profile).count() == 0


def test_a_limit_that_moves_by_one_cent_is_a_change(spark):
    lookup = spark.createDataFrame([("moved", "h", 500, "1", "t", 10.01), ("same", "h", 500, "1", "t", 10.01)], LOOKUP)
    profile = spark.createDataFrame([("moved", Decimal("10.02"), "1", "t"), ("same", Decimal("10.01"), "1", "t")], "card_id string, ucl decimal(12,2), postcode string, transaction_dt string")
    assert [(r.card_id, r.ucl) for r in lk.changed_profiles(lookup, profile).collect()] == [("moved", 10.02)]


def test_appending_moves_the_history_once(spark):
    history = spark.createDataFrame([("card", None, 1, None, None, None, "x")], TXN_HISTORY)
    messages, lookup, coords = fixtures.scoring_inputs(spark)
    plan = pf.append_scored(history, score_backlog(messages, lookup, coords))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_large_tables_are_scored_in_more_chunks(spark, monkeypatch):
    messages, lookup, coords = fixtures.scoring_inputs(spark)
    expected = score_backlog(messages, lookup, coords)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 3)
    found = score_backlog(messages, lookup, coords)
    assert found.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
