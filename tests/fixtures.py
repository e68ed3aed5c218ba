"""Small hand-built inputs shared by the tests.

All card numbers, member ids, postcodes and messages here are made up for
the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from cardscreen.schemas import LOOKUP, TXN_MESSAGES

# Made-up postcodes with coordinates; "Z" has none.
POSTCODES = {"A": ("10001", 40.0, -75.0), "B": ("10002", 41.0, -75.0), "C": ("10003", 10.0, -75.0), "E": ("10004", 40.0, -74.0)}
UNKNOWN_POSTCODE = "99999"

BASE = dt.datetime(2024, 1, 10, 12, 0, 0)
ARRIVAL_BASE = dt.datetime(2024, 1, 12, 0, 0, 0)


def code(p: str) -> str:
    return POSTCODES[p][0] if p in POSTCODES else UNKNOWN_POSTCODE


def time_text(offset) -> str:
    if isinstance(offset, str):
        return offset
    return (BASE + dt.timedelta(seconds=offset)).strftime("%d-%m-%Y %H:%M:%S")


# (name, score, seed (postcode, seconds) or None, transactions, reasons with the whole gap, reasons modulo 60)
# score "none" means a holder without a score row; "nocard" means the card is missing from the lookup.
SCORING_CASES = [
    ("score_below_limit", 199, ("A", 0), [("A", 10)], ["low_score"], ["low_score"]),
    ("score_at_limit", 200, ("A", 0), [("A", 10)], ["ok"], ["ok"]),
    ("just_too_fast", 500, ("A", 0), [("B", 444)], ["speed"], ["speed"]),
    ("just_slow_enough", 500, ("A", 0), [("B", 445)], ["ok"], ["speed"]),
    ("whole_minute", 500, ("A", 0), [("C", 60)], ["speed"], ["ok"]),
    ("fraud_does_not_advance", 500, ("A", 0), [("C", 10), ("C", 20), ("A", 30)], ["speed", "speed", "ok"], ["speed", "speed", "ok"]),
    ("genuine_advances", 500, ("A", 0), [("B", 3600), ("A", 3610)], ["ok", "speed"], ["ok", "speed"]),
    ("same_second", 500, ("A", 0), [("C", 0)], ["ok"], ["ok"]),
    ("late_row_moves_position", 500, ("A", 0), [("C", -70), ("A", 10)], ["ok", "speed"], ["ok", "speed"]),
    ("new_card", 500, None, [("A", 0), ("C", 10)], ["no_history", "speed"], ["no_history", "speed"]),
    ("seed_without_coordinates", 500, ("Z", 0), [("A", 10), ("C", 20)], ["no_history", "speed"], ["no_history", "speed"]),
    ("unknown_postcode", 500, ("A", 0), [("Z", 10), ("A", 20)], ["unknown_postcode", "ok"], ["unknown_postcode", "ok"]),
    ("low_score_comes_first", 100, ("A", 0), [("Z", 10)], ["low_score"], ["low_score"]),
    ("bad_time", 500, ("A", 0), [("C", "31-02-2024 00:00:00"), ("A", 20)], ["bad_timestamp", "ok"], ["bad_timestamp", "ok"]),
    ("no_score", "none", ("A", 0), [("A", 10)], ["missing_score"], ["missing_score"]),
    ("unknown_card", "nocard", None, [("A", 0), ("C", 10)], ["unknown_card", "unknown_card"], ["unknown_card", "unknown_card"]),
]


def card_of(i: int) -> str:
    return f"{900000000000100 + i}"


def scoring_inputs(spark, cases=SCORING_CASES, amount=1_000_000):
    """(messages, lookup, coordinates) DataFrames of the scoring cases; arrival follows list order per card."""
    lookup_rows = []
    message_rows = []
    offset = 0
    for i, (name, score, seed, txns, _, _) in enumerate(cases):
        card = card_of(i)
        if score != "nocard":
            lookup_rows.append(
                (
                    card,
                    f"{i:015d}",
                    None if score == "none" else score,
                    code(seed[0]) if seed else None,
                    time_text(seed[1]) if seed else None,
                    # A tiny limit: amounts far above it must not change any verdict.
                    1.0,
                )
            )
        for j, (pc, t) in enumerate(txns):
            value = json.dumps(
                {
                    "card_id": card,
                    "member_id": f"{i:015d}",
                    "amount": amount,
                    "pos_id": "600000000000001",
                    "postcode": code(pc),
                    "transaction_dt": time_text(t),
                }
            )
            arrival = ARRIVAL_BASE + dt.timedelta(seconds=100 * i + j)
            message_rows.append(("pos-txn", i % 3, offset, arrival, card, value))
            offset += 1
    messages = spark.createDataFrame(message_rows, TXN_MESSAGES)
    lookup = spark.createDataFrame(lookup_rows, LOOKUP)
    coords = spark.createDataFrame([(c, lat, lon) for c, lat, lon in POSTCODES.values()], "postcode string, lat double, lon double")
    return messages, lookup, coords


def expected_reasons(mode: str, cases=SCORING_CASES) -> dict:
    out = {}
    offset = 0
    for name, _, _, txns, total, mod60 in cases:
        for j in range(len(txns)):
            out[offset] = (name, (total if mode == "total" else mod60)[j])
            offset += 1
    return out
