"""Terminals compared pair by pair, and their fraud risk against a dense solution; all rows are made up."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from cardscreen.operators.terminals import terminal_overlap, terminal_risk_spread
from cardscreen.schemas import TXN_HISTORY


def _rows(uses):
    return [(card, None, 1, None, terminal, None, status) for card, terminal, status in uses]


def _terminals_with_copies(rng):
    """Terminals of 1 to 40 cards; some are copies of others with a few cards changed, and one card is seen almost everywhere."""
    cards = [f"c{i}" for i in range(300)]
    seen = {f"t{i}": set(rng.sample(cards, rng.choice([1, 2, 3, 5, 12, 40]))) for i in range(90)}
    for i in range(90, 150):
        other = sorted(seen[f"t{rng.randrange(90)}"])
        seen[f"t{i}"] = set(rng.sample(other, max(1, len(other) * rng.randint(4, 10) // 10))) | set(rng.sample(cards, rng.randint(0, 3)))
    for name in rng.sample(sorted(seen), 120):
        seen[name].add("everywhere")
    return seen | {"only it": {"everywhere"}, "it alone": {"everywhere"}, "it and one": {"everywhere", "c1"}, "": {"c1"}}


@pytest.mark.parametrize("seed", [1, 2])
def test_overlap_equals_comparing_all_pairs(spark, seed):
    seen = _terminals_with_copies(random.Random(seed))
    uses = [(card, terminal, None) for terminal, cards in seen.items() for card in cards]
    rows = _rows(uses + uses[::3] + [("c1", None, "FRAUD")])
    expected = set()
    for a, b in combinations(sorted(seen), 2):
        both = len(seen[a] & seen[b])
        if 2 * both >= len(seen[a] | seen[b]):
            expected.add((a, b, len(seen[a]), len(seen[b]), both, both / len(seen[a] | seen[b])))
    found = [tuple(r) for r in terminal_overlap(spark.createDataFrame(rows, TXN_HISTORY)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 50


def test_risk_equals_the_dense_solution(spark):
    rng = random.Random(3)
    uses = [(f"c{rng.randrange(60)}", f"t{int(rng.paretovariate(0.7)) % 40}", rng.choice(["GENUINE"] * 9 + ["fraud", None])) for _ in range(500)]
    # A group of its own, a card whose fraud has no terminal, and a card without fraud.
    uses += [("x", "far", "Fraud"), ("x", "farther", "GENUINE"), ("y", "far", "GENUINE"), ("y", None, "FRAUD"), ("z", "clean", " FRAUD")]
    uses += [("w", "out of reach", None), ("w", None, "FRAUD"), *[(f"chain{i}", f"link{i + k}", "FRAUD" if i + k == 0 else None) for i in range(4) for k in (0, 1)]]
    uses += [(f"chain{i}", None, "FRAUD") for i in range(4)]
    bad = {card for card, _, status in uses if (status or "").upper() == "FRAUD"}
    links = sorted({(card, terminal) for card, terminal, _ in uses if terminal and card in bad})
    frauds = {(card, terminal) for card, terminal, status in uses if terminal and (status or "").upper() == "FRAUD"}
    cards, terminals = sorted({c for c, _ in links}), sorted({t for _, t in links})
    matrix = np.zeros((len(terminals), len(cards)))
    for card, terminal in links:
        matrix[terminals.index(terminal), cards.index(card)] = 1
    start = np.array([sum(t == terminal for _, t in frauds) for terminal in terminals]) / len(frauds)
    hand_on = (matrix / matrix.sum(axis=0)) @ (matrix / matrix.sum(axis=1, keepdims=True)).T
    expected = np.linalg.solve(np.eye(len(terminals)) - 0.85 * hand_on, 0.15 * start)

    found = {r.pos_id: r for r in terminal_risk_spread(spark.createDataFrame(_rows(uses + uses[::2]), TXN_HISTORY)).collect()}
    assert sorted(found) == terminals
    assert [found[t].n_cards for t in terminals] == matrix.sum(axis=1).tolist()
    assert np.allclose([found[t].risk for t in terminals], expected, rtol=1e-3, atol=0)
    assert abs(sum(r.risk for r in found.values()) - 1) < 1e-9


def test_without_rows_or_fraud(spark):
    for rows in ([], _rows([("c", "t", "GENUINE"), ("c", None, "FRAUD")])):
        history = spark.createDataFrame(rows, TXN_HISTORY)
        assert terminal_overlap(history).collect() == [] == terminal_risk_spread(history).collect()
