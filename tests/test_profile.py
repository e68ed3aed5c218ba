"""Card profiles on hand-built history (all values made up for the test)."""

import decimal

from cardscreen.operators.profile import amount_stats, card_profile, latest_genuine_txn, recent_genuine_topk
from cardscreen.schemas import TXN_HISTORY


def _history(spark, rows):
    full = [(c, "000000000000001", amt, pc, "600000000000001", t, st) for c, amt, pc, t, st in rows]
    return spark.createDataFrame(full, TXN_HISTORY)


def _profile(spark, rows):
    return {r["card_id"]: r for r in card_profile(_history(spark, rows)).collect()}


def test_single_row_gives_zero_std(spark):
    p = _profile(spark, [("c1", 500, "10001", "01-01-2024 00:00:00", "GENUINE")])
    assert p["c1"]["ucl"] == decimal.Decimal("500.00")


def test_population_std(spark):
    h = _history(spark, [("c1", 100, "10001", "01-01-2024 00:00:00", "GENUINE"), ("c1", 300, "10001", "02-01-2024 00:00:00", "Genuine")])
    s = amount_stats(recent_genuine_topk(h)).first()
    assert (s["mov_avg"], s["std"]) == (200.0, 100.0)
    assert card_profile(h).first()["ucl"] == decimal.Decimal("500.00")


def test_newer_fraud_changes_nothing(spark):
    rows = [("c1", 100, "10001", "01-01-2024 00:00:00", "GENUINE"), ("c1", 300, "10002", "02-01-2024 00:00:00", "genuine")]
    a = _profile(spark, rows)["c1"]
    b = _profile(spark, rows + [("c1", 9999, "10003", "03-01-2024 00:00:00", "FRAUD")])["c1"]
    assert a == b
    assert a["postcode"] == "10002"


def test_nine_ranks(spark):
    rows = [("c1", 100 * k, "10001", f"{k:02d}-01-2024 00:00:00", "GENUINE") for k in range(1, 13)]
    p = _profile(spark, rows)["c1"]
    assert p["ucl"] == decimal.Decimal("1574.60")


def test_ties_keep_extra_rows(spark):
    rows = [("c1", 100 * k, "10001", f"{k:02d}-01-2024 00:00:00", "GENUINE") for k in range(1, 13)]
    rows[3] = ("c1", 400, "10001", "03-01-2024 00:00:00", "GENUINE")
    h = _history(spark, rows)
    assert recent_genuine_topk(h).count() == 10
    assert card_profile(h).first()["ucl"] == decimal.Decimal("1611.68")


def test_dates_across_months(spark):
    h = _history(spark, [("c1", 1, "10001", "31-12-2023 00:00:00", "GENUINE"), ("c1", 2, "10002", "01-01-2024 00:00:00", "GENUINE")])
    ranks = {r["transaction_dt"]: r["rank"] for r in recent_genuine_topk(h).collect()}
    assert ranks == {"01-01-2024 00:00:00": 1, "31-12-2023 00:00:00": 2}


def test_tied_newest_rows_pick_greatest_postcode(spark):
    rows = [("c1", 1, "10001", "05-01-2024 00:00:00", "GENUINE"), ("c1", 2, "10002", "05-01-2024 00:00:00", "GENUINE")]
    h = _history(spark, rows)
    assert latest_genuine_txn(h).count() == 2
    assert card_profile(h).first()["postcode"] == "10002"


def test_null_postcode_comes_last(spark):
    rows = [("c1", 1, None, "05-01-2024 00:00:00", "GENUINE"), ("c1", 2, "10001", "05-01-2024 00:00:00", "GENUINE")]
    assert _profile(spark, rows)["c1"]["postcode"] == "10001"


def test_only_fraud_or_undated_gives_no_row(spark):
    rows = [("c1", 1, "10001", "05-01-2024 00:00:00", "FRAUD"), ("c2", 1, "10001", "5-1-2024 00:00:00", "GENUINE"), ("c3", 1, "10001", "05-01-2024 00:00:00", " GENUINE")]
    assert _profile(spark, rows) == {}


def test_ucl_overflow_is_null(spark):
    p = _profile(spark, [("c1", 10**13, "10001", "01-01-2024 00:00:00", "GENUINE")])
    assert p["c1"]["ucl"] is None
