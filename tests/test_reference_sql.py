"""Spark jobs against the reference SQL, over the sf0.001 tables and the odd-rows tables."""

import duckdb
import pytest

from _compare import assert_same_rows
from cardscreen.plans import jobs
from cardscreen.plans.reference_sql import reference_sql

TABLES = ["txn_history", "txn_messages", "card_member", "member_score", "zip_lines"]

# Jobs whose result is stated by a reference SQL file, and the tolerance of float columns.
CHECKED = {
    "genuine_history_filter": 0,
    "history_quarantine": 0,
    "txn_time_parse": 0,
    "txn_recency_rank": 0,
    "recent_genuine_topk": 0,
    "latest_genuine_txn": 0,
    "card_amount_stats": 1e-6,
    "card_ucl": 0.011,
    "card_profile": 0.011,
    "table_materialize": 0,
    "postcode_csv_scan": 1e-9,
    "postcode_dedup": 1e-9,
    "card_score_join": 0,
    "member_lookup_ingest": 0,
    "lookup_assemble": 0.011,
    "lookup_scan": 0.011,
    "profile_publish": 0.011,
    "card_profile_refresh": 0.011,
    "table_preview": 0,
    "txn_arrival_sequence": 0,
    "postcode_drift_report": 1e-3,
}


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_recency_rank_with_busy_card_split(spark, sf01):
    """The busiest card spans many range partitions; ranks must still match."""
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = jobs.txn_recency_rank(spark, sf01).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old_coalesce)
    expected = _duck(sf01).execute(reference_sql()["txn_recency_rank"]).fetchall()
    assert_same_rows(got, expected)
