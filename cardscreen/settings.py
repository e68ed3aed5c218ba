"""Thresholds and formats shared by every job."""

from __future__ import annotations

from dataclasses import dataclass

# Verdict labels written on scored transactions.
GENUINE = "Genuine"
FRAUDULENT = "Fraudulent"

# Reasons attached to scored transactions, in the order the cascade tests them.
MALFORMED = "malformed"
UNKNOWN_CARD = "unknown_card"
MISSING_SCORE = "missing_score"
LOW_SCORE = "low_score"
UNKNOWN_POSTCODE = "unknown_postcode"
BAD_TIMESTAMP = "bad_timestamp"
NO_HISTORY = "no_history"
SPEED = "speed"
OK = "ok"

# Arrival order of broker records: broker time first, then the record's address.
ARRIVAL_ORDER = ("kafka_ts", "topic", "kafka_partition", "kafka_offset")
RECORD_KEY = ("topic", "kafka_partition", "kafka_offset")


@dataclass(frozen=True)
class ScreeningSettings:
    """Parameters of profiling and scoring.

    max_speed_kmps: a card moving faster than this between two transactions
        is flagged.
    min_score: holders scoring strictly below this are flagged.
    max_rank: the profile keeps history rows ranked 1..max_rank per card.
    sigmas: the spending limit is mean + sigmas * population std.
    time_pattern: the only accepted time text layout (day first, UTC).
    elapsed_mode: "total" compares distance with the whole time gap;
        "mod60" keeps only the seconds part of the gap (sign kept), a legacy
        rule under which whole minutes never count as travel time.
    """

    max_speed_kmps: float = 0.25
    min_score: int = 200
    max_rank: int = 9
    sigmas: int = 3
    time_pattern: str = "dd-MM-yyyy HH:mm:ss"
    time_regex: str = r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}\z"
    elapsed_mode: str = "total"

    def with_elapsed(self, mode: str) -> "ScreeningSettings":
        if mode not in ("total", "mod60"):
            raise ValueError(f"elapsed_mode must be 'total' or 'mod60', not {mode!r}")
        return ScreeningSettings(
            self.max_speed_kmps,
            self.min_score,
            self.max_rank,
            self.sigmas,
            self.time_pattern,
            self.time_regex,
            mode,
        )


DEFAULT_SETTINGS = ScreeningSettings()
