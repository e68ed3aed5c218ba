"""Spending shifts and past limits against plain loops, with busy cards cut into small pieces."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest

from cardscreen import session
from cardscreen.operators import profile as pf
from cardscreen.operators.pieces import split_busy_cards
from cardscreen.operators.spending import limit_backtest, spending_shifts
from cardscreen.schemas import TXN_HISTORY

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def made_up_history(seed: int, rows: int = 900) -> list[tuple]:
    """Rows of five cards, the first very busy, with shifts of level, ties, repeats, NULLs and broken times."""
    rng = random.Random(seed)
    out = []
    for i in range(rows):
        card = rng.choice(["busy"] * 8 + ["a", "b", "c", "never genuine"])
        at = START + dt.timedelta(seconds=rng.choice([i // 2, i * 50, i * 50 + 1]))
        text = at.strftime("%d-%m-%Y %H:%M:%S") if rng.random() > 0.03 else rng.choice([None, "2024-01-01", ""])
        amount = None if rng.random() < 0.04 else rng.randint(1, 30) + (40 if i // 60 % 3 == 0 else 0)
        status = "FRAUD" if card == "never genuine" else rng.choice(["GENUINE", "genuine", "Genuine", "FRAUD", None, " GENUINE"])
        out.append((card, "m", amount, "10001", "p", text, status))
    return out + out[:20]


def seconds_of(text: str | None) -> int | None:
    try:
        return int(dt.datetime.strptime(text, "%d-%m-%Y %H:%M:%S").replace(tzinfo=dt.timezone.utc).timestamp())
    except (TypeError, ValueError):
        return None


def plain_shifts(rows: list[tuple]) -> set[tuple]:
    cards: dict[str, list] = {}
    for card, _, amount, _, _, text, status in rows:
        if (status or "").upper() == "GENUINE" and amount is not None and seconds_of(text) is not None:
            cards.setdefault(card, []).append((seconds_of(text), amount))
    found = set()
    for card, spent in cards.items():
        level = statistics.median(a for _, a in spent)
        for direction, sign in (("up", 1), ("down", -1)):
            total, run, noticed = 0, [], None
            for at, amount in [*sorted(spent), (None, level)]:
                total = 0 if at is None else max(0, total + (1 if sign * (amount - level) > 0 else -2))
                if total:
                    run.append(at)
                    noticed = at if noticed is None and total >= 12 else noticed
                else:
                    if noticed is not None:
                        found.add((card, direction, run[0], noticed, run[-1], len(run)))
                    run, noticed = [], None
    return found


@pytest.mark.parametrize("piece_rows", [7, 60, 10_000])
def test_shifts_equal_a_plain_loop(spark, piece_rows):
    rows = made_up_history(piece_rows)
    found = spending_shifts(spark.createDataFrame(rows, TXN_HISTORY).repartition(5), piece_rows).selectExpr(
        "card_id", "direction", "unix_seconds(started_ts)", "unix_seconds(noticed_ts)", "unix_seconds(ended_ts)", "n_rows"
    ).collect()
    expected = plain_shifts(rows)
    assert expected
    assert len(found) == len(expected)
    assert {tuple(r) for r in found} == expected


def plain_limit(earlier: list[tuple[int, int | None]]) -> Decimal | None:
    newest = [a for at, a in earlier if sum(other > at for other, _ in earlier) < 9 and a is not None]
    if not newest:
        return None
    return Decimal(str(statistics.fmean(newest) + 3 * statistics.pstdev(newest)))


@pytest.mark.parametrize("piece_rows", [7, 60, 10_000])
def test_past_limits_equal_a_plain_loop(spark, piece_rows):
    rows = made_up_history(piece_rows + 1, 500)
    found = limit_backtest(spark.createDataFrame(rows, TXN_HISTORY).repartition(5), piece_rows=piece_rows).collect()
    dated = [(card, text, amount, status, seconds_of(text)) for card, _, amount, _, _, text, status in rows if seconds_of(text) is not None]
    def key(r):
        return tuple(map(str, r[:4]))

    assert sorted(map(key, found)) == sorted(map(key, dated))
    limits = {}
    for card, text, _, _, at in dated:
        limits[card, text] = plain_limit([(t, a) for c, _, a, s, t in dated if c == card and t < at and (s or "").upper() == "GENUINE"])
    for row in found:
        expected = limits[row.card_id, row.transaction_dt]
        assert (row.ucl is None) == (expected is None)
        if expected is not None:
            assert abs(row.ucl - expected) <= Decimal("0.0051")
        assert row.above_ucl == (None if row.ucl is None or row.amount is None else row.amount > row.ucl)


def test_last_limit_is_the_profile_limit(spark):
    """A row far in the future is held against the limit of the card's profile."""
    rows = [("x", None, a, "1", "p", f"01-02-2024 10:00:{i:02d}", "GENUINE") for i, a in enumerate([5, 900, 7, 3, 8, 8, 6, 4, 4, 2, 61])]
    history = spark.createDataFrame(rows, TXN_HISTORY)
    later = spark.createDataFrame([("x", None, 1, "1", "p", "01-01-2030 00:00:00", "FRAUD")], TXN_HISTORY)
    (profile,) = pf.card_profile(history).collect()
    (row,) = limit_backtest(history.unionAll(later)).where("status = 'FRAUD'").collect()
    assert row.ucl == profile.ucl


def test_pieces_follow_time(spark):
    rows = [("busy", i * 10 // 10) for i in range(1000)] + [("busy", 10**11), ("busy", -(10**10)), ("quiet", 5)]
    pieces = split_busy_cards(spark.createDataFrame(rows, "card_id string, at long"), 50).orderBy("at").collect()
    assert {r.piece for r in pieces if r.card_id == "quiet"} == {0}
    busy = [r.piece for r in pieces if r.card_id == "busy"]
    assert busy == sorted(busy)
    assert max(busy.count(p) for p in set(busy)) < 150


def test_empty_history(spark):
    nothing = spark.createDataFrame([], TXN_HISTORY)
    assert spending_shifts(nothing).collect() == []
    assert limit_backtest(nothing).collect() == []


def test_past_limits_of_a_large_history_take_more_tasks(spark, monkeypatch):
    history = spark.createDataFrame(made_up_history(3, 500), TXN_HISTORY)
    expected = limit_backtest(history).collect()
    monkeypatch.setattr(session, "ROWS_PER_TASK", 20)
    found = limit_backtest(history)
    tasks = -(-history.count() // 20)
    assert tasks > 8 and f", {tasks}), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, found.collect())) == sorted(map(str, expected))
