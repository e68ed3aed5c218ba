"""Strict parsing of transaction time text.

A time text is accepted only when it is exactly ``dd-MM-yyyy HH:mm:ss``
(two-digit day and month, four-digit year, 24-hour clock) and names a real
calendar date; the value is read as UTC.  Everything else, including
impossible dates such as 31 February, unpadded fields, other separators and
surrounding white space, gives NULL rather than an error or a rolled-over
date.  Times are read as UTC whatever the session time zone: once the
layout is checked, the fields sit at fixed positions and the instant is
assembled with ``try_make_timestamp(..., "UTC")``, which rejects impossible
dates as a strict parser would.  A seconds field of 60 is rejected
explicitly (a strict parser does not accept leap seconds).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardscreen.settings import DEFAULT_SETTINGS, ScreeningSettings


def _field(c: Column, start: int, length: int) -> Column:
    return F.substring(c, start, length).try_cast("int")


def parse_txn_time(text: Column | str, settings: ScreeningSettings = DEFAULT_SETTINGS) -> Column:
    """Timestamp of a time text, NULL unless the text is strictly well formed."""
    c = F.col(text) if isinstance(text, str) else text
    if settings.time_pattern != DEFAULT_SETTINGS.time_pattern:
        # Another layout: Spark's strict pattern parser, in the session time zone.
        return F.when(c.rlike(settings.time_regex), F.try_to_timestamp(c, F.lit(settings.time_pattern)))
    day, month, year = _field(c, 1, 2), _field(c, 4, 2), _field(c, 7, 4)
    hour, minute, second = _field(c, 12, 2), _field(c, 15, 2), _field(c, 18, 2)
    assembled = F.try_make_timestamp(year, month, day, hour, minute, second, F.lit("UTC"))
    return F.when(c.rlike(settings.time_regex) & (second < 60), assembled)


def epoch_seconds(text: Column | str, settings: ScreeningSettings = DEFAULT_SETTINGS) -> Column:
    """Seconds since 1970-01-01 00:00:00 UTC of a time text, NULL when it does not parse."""
    return F.unix_seconds(parse_txn_time(text, settings))
