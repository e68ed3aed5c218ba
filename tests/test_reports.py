"""Reports over scored transactions, checked against plain pandas over the audit rows."""

import datetime as dt

from cardscreen.operators import reports
from cardscreen.plans import jobs


def test_velocity_report_matches_audit(spark, sf001):
    scored = jobs.scored(spark, sf001)
    got = {(r["card_id"], r["day"]): (r["n_checked"], r["n_speed"], r["max_kmps"]) for r in reports.velocity_report(scored).collect()}
    audit = reports.scoring_audit(scored).toPandas()
    scored_dt = {(r["topic"], r["kafka_partition"], r["kafka_offset"]): r["transaction_dt"] for r in scored.collect()}
    expected = {}
    for r in audit.itertuples(index=False):
        day = dt.datetime.strptime(scored_dt[(r.topic, r.kafka_partition, r.kafka_offset)], "%d-%m-%Y %H:%M:%S").date()
        n, s, m = expected.get((r.card_id, day), (0, 0, None))
        k = r.kmps if r.kmps == r.kmps else None
        expected[(r.card_id, day)] = (n + 1, s + (r.reason == "speed"), m if k is None else (k if m is None else max(m, k)))
    assert got.keys() == expected.keys()
    for key, (n, s, m) in expected.items():
        gn, gs, gm = got[key]
        assert (gn, gs) == (n, s)
        assert (gm is None and m is None) or abs(gm - m) < 1e-9


def test_terminal_fraud_rate_matches_rows(spark, sf001):
    scored = jobs.scored(spark, sf001)
    got = {(r["pos_id"], r["day"]): (r["n_scored"], r["n_fraudulent"], r["fraud_share"]) for r in reports.terminal_fraud_rate(scored).collect()}
    expected = {}
    for r in scored.collect():
        if r["status"] is None:
            continue
        try:
            day = dt.datetime.strptime(r["transaction_dt"], "%d-%m-%Y %H:%M:%S").date()
        except ValueError:
            day = None
        if day is not None and r["transaction_dt"] != day.strftime("%d-%m-%Y") + r["transaction_dt"][10:]:
            day = None
        n, f = expected.get((r["pos_id"], day), (0, 0))
        expected[(r["pos_id"], day)] = (n + 1, f + (r["status"] == "Fraudulent"))
    assert got.keys() == expected.keys()
    for key, (n, f) in expected.items():
        assert got[key][:2] == (n, f)
        assert abs(got[key][2] - f / n) < 1e-12


def test_scoring_laws_on_backlog(spark, sf01):
    scored = jobs.scored(spark, sf01)
    audit = reports.scoring_audit(scored).collect()
    assert audit
    for r in audit:
        fast = r["kmps"] is not None and r["kmps"] > 0.25
        assert (r["reason"] == "speed") == fast, r
    late = reports.late_events(scored).collect()
    assert late
    assert all(r["status"] == "Genuine" and r["reason"] == "ok" and r["elapsed_s"] <= 0 for r in late)
    # A late row becomes the card's position: the next checked row of that card is compared with it.
    rows = sorted(
        (r for r in scored.collect() if r["reason"] in ("speed", "ok", "no_history")),
        key=lambda r: (r["card_id"], r["kafka_ts"], r["topic"], r["kafka_partition"], r["kafka_offset"]),
    )
    late_keys = {(r["topic"], r["kafka_partition"], r["kafka_offset"]) for r in late}
    for before, after in zip(rows, rows[1:]):
        if before["card_id"] == after["card_id"] and (before["topic"], before["kafka_partition"], before["kafka_offset"]) in late_keys:
            assert (after["prev_postcode"], after["prev_transaction_dt"]) == (before["postcode"], before["transaction_dt"])


def test_mod60_changes_only_position_checked_rows(spark, sf001):
    total = {tuple(r[:3]): r for r in jobs.sequential_scoring(spark, sf001).collect()}
    mod60 = {tuple(r[:3]): r for r in jobs.sequential_scoring_mod60(spark, sf001).collect()}
    assert total.keys() == mod60.keys()
    checked = {"speed", "ok", "no_history"}
    for key, a in total.items():
        b = mod60[key]
        assert a[:9] == b[:9]
        if a["reason"] not in checked or b["reason"] not in checked:
            assert (a["status"], a["reason"]) == (b["status"], b["reason"])


def test_lookup_get_misses_give_empty_fields(spark):
    from cardscreen.operators.lookup import lookup_get
    from cardscreen.schemas import LOOKUP

    # Made-up card ids.
    lookup = spark.createDataFrame([("c1", "m1", 300, "10001", "01-01-2024 00:00:00", 5.0)], LOOKUP)
    ids = spark.createDataFrame([("c1",), ("c1",), ("c9",), (None,)], "card_id string")
    got = sorted((tuple(r) for r in lookup_get(ids, lookup).collect()), key=lambda r: r[0])
    assert got == [("c1", "m1", 300, "10001", "01-01-2024 00:00:00", 5.0), ("c9", None, None, None, None, None)]


def test_quarantine_holds_exactly_the_malformed_records(spark, odd):
    quarantined = {tuple(r[:3]) for r in jobs.message_quarantine(spark, odd).collect()}
    malformed = {tuple(r[:3]) for r in jobs.sequential_scoring(spark, odd).collect() if r["reason"] == "malformed"}
    assert quarantined == malformed
    assert quarantined


def test_last_seen_and_advance_follow_arrival_order(spark, sf001):
    scored = jobs.scored(spark, sf001).collect()
    order = sorted(scored, key=lambda r: (r["kafka_ts"], r["topic"], r["kafka_partition"], r["kafka_offset"]))
    seen, genuine = {}, {}
    for r in order:
        if r["status"] is not None:
            seen[r["card_id"]] = (r["postcode"], r["transaction_dt"])
        if r["status"] == "Genuine":
            genuine[r["card_id"]] = (r["postcode"], r["transaction_dt"])
    got_seen = {r["card_id"]: (r["postcode"], r["transaction_dt"]) for r in jobs.card_last_seen(spark, sf001).collect()}
    assert got_seen == seen
    advanced = {r["card_id"]: (r["last_postcode"], r["last_transaction_dt"]) for r in jobs.lookup_advance(spark, sf001).collect()}
    for card, position in genuine.items():
        assert advanced[card] == position
