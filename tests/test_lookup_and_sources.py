"""Lookup upserts, postcode parsing, the history CSV round trip and arrival numbering.

All rows here are made up for the test.
"""

from pyspark.sql import functions as F

from _compare import assert_same_rows
from cardscreen.operators import lookup as lk
from cardscreen.operators.arrival import arrival_sequence
from cardscreen.plans import jobs
from cardscreen.schemas import LOOKUP
from cardscreen.sinks.outputs import materialize_table, preview
from cardscreen.sources.history import history_csv_lines, load_history_table
from cardscreen.sources.postcodes import dedup_postcodes, parse_postcode_lines, read_postcode_file


def test_upsert_sets_only_given_columns_and_is_idempotent(spark):
    base = spark.createDataFrame(
        [("c1", "m1", 300, "10001", "01-01-2024 00:00:00", 5.0), ("c2", "m2", 100, None, None, None)], LOOKUP
    )
    updates = spark.createDataFrame([("c1", "20002", None), ("c3", "30003", "03-01-2024 00:00:00")], "card_id string, postcode string, transaction_dt string")
    once = lk.upsert_last_seen(base, updates)
    twice = lk.upsert_last_seen(once, updates)
    expected = [
        ("c1", "m1", 300, "20002", "01-01-2024 00:00:00", 5.0),
        ("c2", "m2", 100, None, None, None),
        ("c3", None, None, "30003", "03-01-2024 00:00:00", None),
    ]
    assert_same_rows(once.collect(), expected)
    assert_same_rows(twice.collect(), expected)


def test_member_lookup_keeps_cards_without_scores(spark):
    cards = spark.createDataFrame(
        [("c1", "m1"), ("c1", "m1"), ("c2", None), ("c3", "m3"), ("c4", "0004")], "card_id string, member_id string"
    )
    scores = spark.createDataFrame([("m1", 250), ("m3", None), ("4", 900), ("m9", 10)], "member_id string, score int")
    got = lk.member_lookup(cards, lk.card_score_join(cards, scores)).collect()
    assert_same_rows(got, [("c1", "m1", 250), ("c2", None, None), ("c3", "m3", None), ("c4", "0004", None)])


def test_snapshots_never_overwrite(spark, tmp_path):
    df = spark.createDataFrame([("c1", "m1", 1, None, None, None)], LOOKUP)
    root = str(tmp_path / "lookup")
    a = lk.write_snapshot(df, root)
    b = lk.write_snapshot(df, root)
    assert a != b
    assert lk.latest_snapshot(spark, root) in (a, b)


def test_postcode_lines(spark):
    lines = [
        (1, "zip,lat,lon,city,state,pos_code"),
        (2, "10001,40.0,-75.0,Alpha,North,100000000000001"),
        (3, "10002,n/a,-75.0,Beta,North,100000000000002"),
        (4, "10003;10.0;-75.0"),
        (5, ""),
        (6, "10004,40.5"),
        (7, "10001,41.0,-76.0,Alpha,North,100000000000001"),
        (8, "01234,-1,2.5,Gamma,South,7,extra"),
    ]
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    parsed = parse_postcode_lines(df)
    assert [r["line_no"] for r in parsed.orderBy("line_no").collect()] == [2, 7, 8]
    dedup = {r["postcode"]: (r["lat"], r["lon"]) for r in dedup_postcodes(parsed).collect()}
    assert dedup == {"10001": (41.0, -76.0), "01234": (-1.0, 2.5)}


def test_postcode_file_last_line_wins(spark, tmp_path):
    path = tmp_path / "zip.csv"
    path.write_text("zip,lat,lon,city,state,pos\n10001,40.0,-75.0,A,B,1\n10002,1,2,C,D,2\n10001,41.0,-75.0,A,B,1\n")
    parsed = parse_postcode_lines(read_postcode_file(spark, str(path)), order_col="line_order")
    got = {r["postcode"]: r["lat"] for r in dedup_postcodes(parsed, order_col="line_order").collect()}
    assert got == {"10001": 41.0, "10002": 1.0}


def test_history_csv_round_trip(spark, tmp_path, sf001):
    history = jobs.history(spark, sf001)
    csv = str(tmp_path / "csv")
    history_csv_lines(history).write.text(csv)
    table = str(tmp_path / "table")
    load_history_table(spark, csv, table)
    loaded = load_history_table(spark, csv, table)
    expected = history.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if dict(history.dtypes)[c] == "string" else F.col(c) for c in history.columns])
    assert_same_rows(loaded.collect(), expected.collect())


def test_history_csv_keeps_text_as_written(spark, tmp_path):
    path = tmp_path / "h.csv"
    path.write_text("0123,000042, 7,01234, 600, 01-01-2024 00:00:00, GENUINE\nc2,,x,,,,\n")
    got = load_history_table(spark, str(path), str(tmp_path / "t")).collect()
    assert_same_rows(
        got,
        [("0123", "000042", None, "01234", " 600", " 01-01-2024 00:00:00", " GENUINE"), ("c2", None, None, None, None, None, None)],
    )


def test_arrival_sequence_matches_sort(spark, sf001):
    msgs = jobs.messages(spark, sf001)
    got = {(r[0], r[1], r[2]): r[3] for r in arrival_sequence(msgs).collect()}
    ordered = sorted(msgs.collect(), key=lambda r: (r["kafka_ts"], r["topic"], r["kafka_partition"], r["kafka_offset"]))
    expected = {(r["topic"], r["kafka_partition"], r["kafka_offset"]): i + 1 for i, r in enumerate(ordered)}
    assert got == expected


def test_materialize_replaces_table(spark, tmp_path):
    df = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    location = str(tmp_path / "t")
    materialize_table(df, "t_replace", location)
    again = materialize_table(df, "t_replace", location)
    assert sorted(r["x"] for r in again.collect()) == [1, 1, 2]


def test_preview_takes_smallest_keys(spark):
    df = spark.createDataFrame([(i % 3, 100 - i) for i in range(40)], "a int, b int")
    got = [tuple(r) for r in preview(df, ["a", "b"], 10).collect()]
    assert got == sorted(tuple(r) for r in df.collect())[:10]


def test_refresh_publish_and_advance_are_idempotent(spark, sf001):
    first = sorted(tuple(r) for r in jobs.card_profile_refresh(spark, sf001).collect())
    second = sorted(tuple(r) for r in jobs.card_profile_refresh(spark, sf001).collect())
    assert first == second

    lookup = jobs.assembled_lookup(spark, sf001)
    profile = jobs.card_profile(spark, sf001)
    once = lk.publish_profile(lookup, profile)
    assert sorted(tuple(r) for r in lk.publish_profile(once, profile).collect()) == sorted(tuple(r) for r in once.collect())

    scored = jobs.scored(spark, sf001)
    advanced = lk.advance_lookup(lookup, scored)
    again = lk.advance_lookup(advanced, scored)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in advanced.collect())


def test_arrival_sequence_with_many_partitions(spark, sf001):
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sorted(r["seq"] for r in arrival_sequence(jobs.messages(spark, sf001)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old_coalesce)
    assert got == list(range(1, len(got) + 1))
