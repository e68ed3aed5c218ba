"""Each screening rule on its own, on the first transaction of hand-built cases that it gives a row for."""

import pytest

import fixtures
from cardscreen.operators import rules

CASES = {name: (score, seed, txns[0]) for name, score, seed, txns, *_ in fixtures.SCORING_CASES}


@pytest.fixture(scope="module")
def first(spark):
    """Rows of a rule's output by case name, for each card's first transaction."""
    screen = rules.screening_frame(*fixtures.scoring_inputs(spark)).persist()

    def of(rule):
        rows = sorted(rule(screen).collect(), key=lambda r: r["kafka_offset"], reverse=True)
        by_card = {r["card_id"]: r for r in rows}
        return {name: by_card[fixtures.card_of(i)] for i, name in enumerate(CASES) if fixtures.card_of(i) in by_card}

    yield of
    screen.unpersist()


def test_known_card_gate(first):
    assert {n for n, r in first(rules.known_card).items() if not r["known"]} == {"unknown_card"}


def test_low_score_is_below_the_limit(first):
    rows = first(rules.low_score)
    assert (rows["score_below_limit"]["low_score"], rows["score_at_limit"]["low_score"], rows["no_score"]["low_score"]) == (True, False, None)


def test_travel_speed(first):
    rows = first(rules.travel_speed)
    assert (rows["just_too_fast"]["too_fast"], rows["just_slow_enough"]["too_fast"]) == (True, False)
    assert rows["just_too_fast"]["km"] == pytest.approx(111.190, abs=1e-3)


def test_elapsed_seconds_keep_their_sign(first):
    rows = first(rules.elapsed_seconds)
    shown = {n: (rows[n]["elapsed_s"], rows[n]["elapsed_mod60_s"]) for n in ("whole_minute", "just_too_fast", "late_row_moves_position")}
    assert shown == {"whole_minute": (60, 0), "just_too_fast": (444, 24), "late_row_moves_position": (-70, -10)}


def test_enriched_records_keep_cards_without_a_lookup_row(first):
    rows = first(rules.enriched_view)
    assert rows["score_below_limit"]["score"] == 199 and rows["score_below_limit"]["last_postcode"] == "10001"
    assert rows["unknown_card"]["score"] is None and rows["unknown_card"]["holder_id"] is None


def test_postcode_pairs(first):
    rows = first(rules.postcode_pairs)
    pair = rows["just_too_fast"]
    assert (pair["prev_lat"], pair["prev_lon"], pair["lat"], pair["lon"]) == (40.0, -75.0, 41.0, -75.0)
    assert rows["unknown_postcode"]["lat"] is None and rows["unknown_postcode"]["prev_lat"] == 40.0
