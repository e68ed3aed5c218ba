"""Cards being tried out: several small amounts in quick succession, then a large one.

A card's rows are read once in order of time.  Of the rows before a large one, only those
matter that no later row exceeds: they decide where its run of small amounts begins.
This short list also passes from one piece of a busy card to the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscreen.functions.timeparse import epoch_seconds
from cardscreen.operators.pieces import PIECE_ROWS, split_busy_cards
from cardscreen.session import checkpoint_root, ship_package

MAX_GAP_S = 600
#: A small amount is at most the large one divided by this.
RATIO = 10
MIN_SMALL = 3

_STATE = "first_at long, last_at long, broken boolean, n long, total long, peaks array<struct<amount: long, n: long, total: long, next_at: long>>"
_FOUND = "card_id string, large_at long, amount long, n_small long, small_total long, first_at long"


@dataclass
class Session:
    """What a card's open session has to remember.

    ``peaks`` are the rows that no later row reaches, greatest first: [amount, rows and
    total up to it, time of the row after it].  ``broken`` tells whether an earlier
    session has ended since the start.
    """

    first_at: int | None = None
    last_at: int | None = None
    broken: bool = False
    n: int = 0
    total: int = 0
    peaks: list[list] = field(default_factory=list)

    def add(self, at: int, amount: int) -> tuple[int, int, int] | None:
        """Take the next row; rows, total and first time of the run of small amounts before it, if there is any."""
        if self.last_at is not None and at - self.last_at > MAX_GAP_S:
            self.first_at, self.broken, self.n, self.total, self.peaks = None, True, 0, 0, []
        if self.first_at is None:
            self.first_at = at
        peaks = self.peaks
        if peaks and peaks[-1][3] is None:
            peaks[-1][3] = at
        while peaks and peaks[-1][0] * RATIO <= amount:
            peaks.pop()
        _, n, total, first_at = peaks[-1] if peaks else (0, 0, 0, self.first_at)
        run = (self.n - n, self.total - total, first_at) if self.n > n else None
        while peaks and peaks[-1][0] <= amount:
            peaks.pop()
        self.last_at, self.n, self.total = at, self.n + 1, self.total + amount
        peaks.append([amount, self.n, self.total, None])
        return run

    def then(self, later: Session) -> Session:
        """The state after this one and the rows that led to ``later`` from an empty start."""
        if self.last_at is None or later.broken or later.first_at - self.last_at > MAX_GAP_S:
            return later
        peaks = [[*p[:3], later.first_at if p[3] is None else p[3]] for p in self.peaks if p[0] > later.peaks[0][0]]
        peaks += [[amount, self.n + n, self.total + total, next_at] for amount, n, total, next_at in later.peaks]
        return Session(self.first_at, later.last_at, self.broken, self.n + later.n, self.total + later.total, peaks)

    def row(self) -> dict:
        return {**vars(self), "peaks": [dict(zip(("amount", "n", "total", "next_at"), p)) for p in self.peaks]}


def session_from(row: dict | None) -> Session:
    return Session(**{**row, "peaks": [list(p.values()) for p in row["peaks"]]}) if row else Session()


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[tuple]]]:
    """Sorted rows (card_id, piece, at, amount, entry) as stretches of one card and piece; long ones come in parts."""
    for batch in batches:
        rows = list(zip(*[column.to_pylist() for column in batch.columns]))
        start = 0
        for end in range(1, len(rows) + 1):
            if end == len(rows) or rows[end][:2] != rows[start][:2]:
                yield rows[start][:2], rows[start:end]
                start = end


def _end_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state that each piece ends in from an empty start."""
    schema = pa.schema([("card_id", pa.string()), ("piece", pa.int64()), ("state", _STATE_TYPE)])
    current, session = None, Session()
    for place, rows in _groups(batches):
        if place != current:
            if current:
                yield pa.RecordBatch.from_pylist([dict(zip(("card_id", "piece"), current), state=session.row())], schema)
            current, session = place, Session()
        for row in rows:
            session.add(row[2], row[3])
    if current:
        yield pa.RecordBatch.from_pylist([dict(zip(("card_id", "piece"), current), state=session.row())], schema)


def _bursts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, session = None, Session()
    names = [part.split()[0] for part in _FOUND.split(", ")]
    schema = pa.schema([(name, pa.string() if name == "card_id" else pa.int64()) for name in names])
    for place, rows in _groups(batches):
        if place != current:
            current, session = place, Session()
        found = []
        for card_id, _, at, amount, entry in rows:
            if at is None:
                session = session_from(entry)
                continue
            run = session.add(at, amount)
            if run and run[0] >= MIN_SMALL:
                found.append((card_id, at, amount, *run))
        if found:
            yield pa.RecordBatch.from_pylist([dict(zip(names, f)) for f in found], schema)


_STATE_TYPE = pa.struct(
    [
        *((name, pa.int64()) for name in ("first_at", "last_at")),
        ("broken", pa.bool_()),
        *((name, pa.int64()) for name in ("n", "total")),
        ("peaks", pa.list_(pa.struct([(name, pa.int64()) for name in ("amount", "n", "total", "next_at")]))),
    ]
)


def _entry_states(card: pd.DataFrame) -> pd.DataFrame:
    """The state in which each piece of one card begins."""
    session, entries = Session(), []
    card = card.sort_values("piece")
    for state in card.state:
        entries.append(session.row())
        later = {**state, "peaks": [dict(p) for p in state["peaks"]]}
        session = session.then(session_from(later))
    return card[["card_id", "piece"]].assign(entry=entries)


def card_testing_bursts(transactions: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Large amounts that directly follow MIN_SMALL or more small ones within one session.

    ``transactions`` has the history's columns.  Rows without a time or a positive amount
    are left out, and equal rows count once.  A session ends where the next row comes
    more than MAX_GAP_S seconds later.  Returns card_id, large_ts, amount, n_small,
    small_total and first_ts, the time of the first small amount.
    """
    ship_package(transactions.sparkSession)
    checkpoint_root(transactions.sparkSession)
    dated = transactions.withColumn("at", epoch_seconds("transaction_dt")).where("at IS NOT NULL AND amount > 0").distinct()
    rows = split_busy_cards(dated.select("card_id", "at", "amount").checkpoint(), piece_rows)
    order = ["card_id", "piece", F.col("at").asc_nulls_first(), "amount"]

    def in_order(df: DataFrame) -> DataFrame:
        return df.repartition("card_id", "piece").sortWithinPartitions(*order)

    columns = ["card_id", "piece", "at", "amount"]
    ends = in_order(rows.where("busy").select(*columns)).mapInArrow(_end_states, f"card_id string, piece long, state struct<{_STATE}>")
    entries = ends.groupBy("card_id").applyInPandas(_entry_states, f"card_id string, piece long, entry struct<{_STATE}>")
    found = in_order(rows.select(*columns).unionByName(entries, allowMissingColumns=True)).mapInArrow(_bursts, _FOUND)
    times = {"large_ts": F.timestamp_seconds("large_at"), "first_ts": F.timestamp_seconds("first_at")}
    return found.withColumns(times).select("card_id", "large_ts", "amount", "n_small", "small_total", "first_ts")
