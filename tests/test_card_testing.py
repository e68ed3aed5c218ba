"""Bursts of small amounts before a large one: hand-built sessions, and a plain search with busy cards in small pieces."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cardscreen.operators.card_testing import card_testing_bursts
from cardscreen.schemas import TXN_HISTORY

START = dt.datetime(2024, 3, 1)


def rows_of(card: str, spent: list[tuple[int, int | None]]) -> list[tuple]:
    """Made-up history rows from (seconds after START, amount)."""
    return [(card, "m", amount, "10001", "p", (START + dt.timedelta(seconds=at)).strftime("%d-%m-%Y %H:%M:%S"), "FRAUD") for at, amount in spent]


def found_in(spark, rows: list[tuple], piece_rows: int = 10_000) -> list[tuple]:
    zero = int(START.replace(tzinfo=dt.timezone.utc).timestamp())
    found = card_testing_bursts(spark.createDataFrame(rows, TXN_HISTORY).repartition(3), piece_rows)
    columns = found.selectExpr("card_id", f"unix_seconds(large_ts) - {zero}", "amount", "n_small", "small_total", f"unix_seconds(first_ts) - {zero}")
    return sorted(tuple(r) for r in columns.collect())


def test_edges_of_sessions_and_amounts(spark):
    rows = [
        *rows_of("exact gap", [(0, 1), (600, 2), (1200, 3), (1800, 30)]),
        *rows_of("gap too long", [(0, 1), (600, 2), (1201, 3), (1801, 30)]),
        *rows_of("too few", [(0, 1), (1, 2), (2, 30)]),
        *rows_of("not small enough", [(0, 1), (1, 2), (2, 4), (3, 39)]),
        *rows_of("interrupted", [(0, 1), (1, 50), (2, 1), (3, 2), (4, 3), (5, 400), (6, 8)]),
        *rows_of("twice", [(0, 1), (1, 1), (2, 1), (2, 10), (3, 2), (4, 1000)]),
        *rows_of("nothing spent", [(0, 0), (1, None), (2, -5), (3, 1000)]),
    ]
    expected = [
        ("exact gap", 1800, 30, 3, 6, 0),
        ("interrupted", 5, 400, 3, 6, 2),
        ("twice", 2, 10, 3, 3, 0),
        ("twice", 4, 1000, 5, 15, 0),
    ]
    # 50 is not small beside 400, and sending everything again changes nothing.
    assert found_in(spark, rows) == expected
    assert found_in(spark, rows + rows) == expected


def plain_search(rows: list[tuple]) -> list[tuple]:
    cards: dict[str, list] = {}
    for card, _, amount, _, _, text, _ in set(rows):
        if amount and amount > 0:
            cards.setdefault(card, []).append((int((dt.datetime.strptime(text, "%d-%m-%Y %H:%M:%S") - START).total_seconds()), amount))
    found = []
    for card, spent in cards.items():
        spent.sort()
        for i, (at, amount) in enumerate(spent):
            j = i
            while j and spent[j][0] - spent[j - 1][0] <= 600 and 10 * spent[j - 1][1] <= amount:
                j -= 1
            if i - j >= 3:
                found.append((card, at, amount, i - j, sum(a for _, a in spent[j:i]), spent[j][0]))
    return sorted(found)


@pytest.mark.parametrize("piece_rows", [5, 40, 10_000])
def test_bursts_equal_a_plain_search(spark, piece_rows):
    rng = random.Random(piece_rows)
    at, rows = 0, []
    for _ in range(700):
        at += rng.choice([0, 1, 30, 300, 600, 601]) if rng.random() < 0.3 else 20
        rows += rows_of(rng.choice(["busy"] * 6 + ["quiet"]), [(at, rng.choice([1, 1, 2, 3, 9, 25, 90, 1000, 99999]))])
    expected = plain_search(rows)
    assert len(expected) > 20
    assert found_in(spark, rows, piece_rows) == expected
