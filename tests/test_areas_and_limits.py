"""Positions of unlisted postcodes, fraud areas and quantile limits against plain versions."""

from __future__ import annotations

import math
import random
from collections import Counter

from cardscreen.operators import quantile_limits as ql
from cardscreen.operators.areas import CELL_SIZES, fallback_positions, fraud_hot_spots
from cardscreen.schemas import TXN_HISTORY

PLACES = "postcode string, lat double, lon double"


def test_longest_shared_beginning(spark):
    known = [("01001", 1.0, 2.0), ("01002", 3.0, 4.0), ("0100", 8.0, 0.0), ("é12", 5.0, 5.0), ("ab", 9.0, 9.0), ("", 7.0, 7.0)]
    used = ["01001", "01009", "010", "0", "01001x", "é9", "e9", "AB", " ab", "", None, "01009", "01002777777"]
    found = fallback_positions(spark.createDataFrame([(u,) for u in used], "postcode string"), spark.createDataFrame(known, PLACES)).collect()
    expected = {}
    for postcode in {u for u in used if u is not None} - {k[0] for k in known}:
        expected[postcode] = (None, 0, None, None)
        for size in range(1, len(postcode) + 1):
            like = [k for k in known if k[0].startswith(postcode[:size])]
            if like:
                expected[postcode] = (postcode[:size], len(like), sum(k[1] for k in like) / len(like), sum(k[2] for k in like) / len(like))
    assert len(found) == len(expected)
    assert {r.postcode: tuple(r)[1:] for r in found} == expected


def test_no_known_postcodes(spark):
    (row,) = fallback_positions(spark.createDataFrame([("1",)], "postcode string"), spark.createDataFrame([], PLACES)).collect()
    assert tuple(row) == ("1", None, 0, None, None)


def test_hot_spots_equal_a_full_scan(spark):
    rng = random.Random(4)
    places = [(f"{i:05d}", rng.uniform(-3, 3), rng.uniform(-3, 3)) for i in range(60)] + [("edge", 90.0, 180.0), ("off", 90.5, 0.0), ("beside", 89.0, 179.9)]
    statuses = ["GENUINE"] * 6 + ["genuine", "Fraud", "FRAUD", " FRAUD", None]
    rows = [("c", "m", 1, rng.choice([*places, ("nowhere",)])[0], "p", None, rng.choice(statuses)) for _ in range(1500)]
    found = fraud_hot_spots(spark.createDataFrame(rows, TXN_HISTORY), spark.createDataFrame(places, PLACES)).collect()

    position = {code: (lat, lon) for code, lat, lon in places if abs(lat) <= 90}
    expected = {}
    for size in CELL_SIZES:
        n, f = Counter(), Counter()
        for row in rows:
            mark = (row[6] or "").upper()
            if mark in ("GENUINE", "FRAUD") and row[3] in position:
                cell = tuple(math.floor(x / size) for x in position[row[3]])
                n[cell] += 1
                f[cell] += mark == "FRAUD"
        for a, b in list(n):
            around = [(a + i, b + j) for i in (-1, 0, 1) for j in (-1, 0, 1) if i or j]
            n2, f2 = sum(n[c] for c in around), sum(f[c] for c in around)
            if n2 and f[a, b] * n2 > f2 * n[a, b]:
                share = (f[a, b] + f2) / (n[a, b] + n2)
                evidence = sum(x * math.log(x / (share * y)) for x, y in ((f[a, b], n[a, b]), (f2, n2)) if x)
                expected[size, a, b] = (n[a, b], f[a, b], n2, f2, evidence)
    assert {tuple(r)[:3] for r in found} == set(expected) and len(found) == len(expected) > 20
    for row in found:
        n, f, n2, f2, evidence = expected[tuple(row)[:3]]
        assert tuple(row)[3:7] == (n, f, n2, f2)
        assert abs(row.evidence - evidence) < 1e-6


def test_limits_stay_near_the_quantile_over_many_refreshes(spark):
    rng = random.Random(8)
    cards = {"one": 1, "two": 2, "hundred": 100, "busy": 30_000, "only old": 50}
    rows = [(card, "m", rng.choice([rng.randint(1, 1000), int(rng.paretovariate(1) * 1000)]), "1", "p", None, "Genuine") for card, count in cards.items() for _ in range(count)]
    ignored = [("one", "m", 10**15, "1", "p", None, "FRAUD"), ("two", "m", None, "1", "p", None, "GENUINE"), ("never", "m", 5, "1", "p", None, None)]
    old = [r for r in rows if r[0] == "only old"]
    parts = [old + rows[:1], *([r for r in rows[1:] if r[0] != "only old"][k::4] for k in range(4))]
    sketches = None
    for part in parts:
        new = ql.amount_sketches(spark.createDataFrame(part + ignored, TXN_HISTORY))
        sketches = new if sketches is None else ql.merge_sketches(sketches, new)
        sketches = spark.createDataFrame(sketches.collect(), "card_id string, n long, sketch binary")
    found = {r.card_id: r for r in ql.quantile_limits(sketches).collect()}
    assert found.keys() == cards.keys()
    for card, count in cards.items():
        amounts = sorted(r[2] for r in rows if r[0] == card)
        assert found[card].n == count
        places = [i for i, a in enumerate(amounts, 1) if a == found[card].amount_limit]
        assert min(abs(i - 0.99 * count) for i in places) <= max(1, 0.005 * count)
