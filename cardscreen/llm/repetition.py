"""Runs of repeated words, found while a text is read word by word.

A run is a stretch of words that repeats with a period: words that far apart are equal.
``SquareCatcher`` reads words one at a time.  For every power of two it keeps catchers
over the blocks completed so far.  An appended word advances the names of all suffixes
whose length is a power of two; a suffix that equals a catcher shows a square, and
squares of one period merge into a run.  The work is logarithmic for each word.

Most texts hold no run at all.  ``suspects`` finds, from recurring windows of four
words, the few stretches in which a run can lie; the catcher reads only these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardscreen.llm.corpus import text_slices
from cardscreen.llm.word_batches import WordBatch, sorted_places

MIN_LENGTH = 6
#: Shorter runs may end before a catcher sees them.
MIN_PERIODS = 4

RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class SquareCatcher:
    """Reports the runs of at least MIN_LENGTH words and MIN_PERIODS periods as (start, length, period)."""

    def __init__(self) -> None:
        self.words: list[int] = []
        self.suffixes: list[list[int]] = [self.words]
        self.names: list[dict[tuple[int, int], int]] = [{}]
        self.catchers: list[dict[int, int]] = [{}]
        self.growing: list[tuple[int, int]] = []
        self.runs: list[tuple[int, int, int]] = []

    def append(self, word: int) -> None:
        words, end = self.words, len(self.words) + 1
        words.append(word)
        if self.growing:
            ended = [run for run in self.growing if words[end - 1 - run[1]] != word]
            if ended:
                self._report(ended, end - 1)
                self.growing = [run for run in self.growing if run not in ended]
        if end >= 1 << len(self.suffixes):
            self.suffixes.append([])
            self.names.append({})
            self.catchers.append({})
        name, length, half = word, 1, 0
        for level, (known, catchers) in enumerate(zip(self.names, self.catchers)):
            if level:
                half, length = length, 2 * length
                # The suffix list of a level starts with the suffix that ends at its length.
                pair = (self.suffixes[level - 1][end - length], name)
                name = known.setdefault(pair, len(known))
                self.suffixes[level].append(name)
            caught = catchers.get(name)
            if caught is not None and half < end - caught <= length:
                self._merge(end - caught, end - length)
            if not half or end % half == 0:
                catchers[name] = end

    def _merge(self, period: int, second: int) -> None:
        """A square: the words from ``second`` on equal those ``period`` words before.

        A growing run of the same period, or of one that divides it, holds it already.
        """
        start = second - period
        if any(period % known == 0 and begin <= start for begin, known in self.growing):
            return
        while start and self.words[start - 1] == self.words[start - 1 + period]:
            start -= 1
        self.growing.append((start, period))

    def _report(self, runs: list[tuple[int, int]], end: int) -> None:
        self.runs += [(start, end - start, q) for start, q in runs if end - start >= max(MIN_LENGTH, MIN_PERIODS * q)]

    def finish(self) -> list[tuple[int, int, int]]:
        """All runs, by start and period, once the text has ended."""
        self._report(self.growing, len(self.words))
        self.growing = []
        return sorted(self.runs, key=lambda run: (run[0], run[2]))


def suspects(batch: WordBatch) -> Iterator[tuple[int, int, int]]:
    """(text, from, to): every stretch of a batch's words that can hold a run, whole.

    Past its first period and three words, each window of four words in a run recurs
    one period later.  So a run of period q makes an unbroken row of at least 3q - 3
    recurring windows (two for q = 1), some of them q words apart at most.
    """
    places, names = batch.windows(4)
    order, names = sorted_places(names)
    again = np.flatnonzero(names[1:] == names[:-1])
    later, earlier = places[order[again + 1]], places[order[again]]
    by_place, later = sorted_places(later)
    gap = later - earlier[by_place]
    if not len(later):
        return
    breaks = np.flatnonzero((np.diff(later) != 1) | np.diff(batch.text_of[later]).astype(bool)) + 1
    rows = np.concatenate([[0], breaks])
    counts = np.diff(np.append(rows, len(later)))
    longest = counts // 3 + 1
    possible = (counts >= 2) & (np.minimum.reduceat(gap, rows) <= longest)
    if not possible.any():
        return
    head = later[rows[possible]]
    lows = np.maximum(batch.first[batch.text_of[head]], head - longest[possible])
    highs = head + counts[possible] + 3
    by_low = np.argsort(lows, kind="stable")
    lows, highs = lows[by_low], np.maximum.accumulate(highs[by_low])
    # Overlapping stretches are read together, so that none starts inside a run of another.
    apart = np.flatnonzero(lows[1:] >= highs[:-1]) + 1
    for low, high in zip(lows[np.append(0, apart)].tolist(), highs[np.append(apart - 1, -1)].tolist()):
        yield int(batch.text_of[low]), low, high


def runs_of(texts: pa.Array) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, as (start, length, period) in words."""
    batch = WordBatch(texts)
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    for text, low, high in suspects(batch):
        catcher = SquareCatcher()
        for word in batch.codes[low:high].tolist():
            catcher.append(word)
        shift = low - int(batch.first[text])
        found[text] += [(start + shift, length, period) for start, length, period in catcher.finish()]
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def collapsed(text: str | None, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of ``text`` joined by single spaces, without those that a run repeats after its first period."""
    words = (text or "").encode().split()
    if runs:
        keep = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return b" ".join(words)


def find_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs and collapsed_text for every row of ``docs`` (doc_id, text).

    ``runs`` lists start, length and period of each run in words, by start and period.
    A NULL or empty text has no runs and collapses to an empty text.  Repeated rows
    each give their row, other columns are left out, and an empty table gives no rows.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            runs = runs_of(part.column(1))
            rows = [[{"start": s, "length": n, "period": p} for s, n, p in r] for r in runs]
            texts = pa.array(map(collapsed, part.column(1).to_pylist(), runs), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, RUN_TYPE), texts], ["doc_id", "runs", "collapsed_text"])

    id_type = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed_text string")
