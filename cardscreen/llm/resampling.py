"""Drawing documents that look like a target collection, by importance weights.

Features are words and pairs of neighbouring words, hashed by CRC-32 into buckets.  A
bucket's gain compares how often the target and the documents fill it.  A document's
weight is the mean gain of its features; with Gumbel noise on top, the highest scores
are a sample without replacement in proportion to the weights.

Few features make up most of a text.  These, the head, are found by one pass over all
documents and broadcast: frequent words with the CRC state behind them, frequent pairs
with their bucket.  All others, the tail, take their CRC directly, a pair from the state
of its first word.  Both give the same exact buckets, so the head only saves time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardscreen.llm.corpus import stored, text_slices
from cardscreen.llm.word_batches import NOT_ALPHANUMERIC, WordBatch, sorted_places

BUCKETS = 10_000
#: Words and pairs in the broadcast head; the tail needs no limit.
HEAD_WORDS, HEAD_PAIRS = 20_000, 50_000
#: Words, and as many pairs, that one task keeps count of while it looks for frequent ones.
COUNTERS = 60_000
SHARE_PERCENT = 25
MIN_WORDS = 20
SEED = 7


@dataclass
class Head:
    """CRC states of frequent words, and buckets of frequent pairs by their words' numbers."""

    states: dict[bytes, int]
    numbers: dict[bytes, int]
    pairs: np.ndarray
    buckets: np.ndarray


def word_pairs(batch: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that another of the same text follows, and one number for each such pair."""
    places = np.flatnonzero(batch.text_of[1:] == batch.text_of[:-1])
    return places, batch.codes[places] * len(batch.dictionary) + batch.codes[places + 1]


def _unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different values, the place of each input value among them, and their counts."""
    order, values = sorted_places(values)
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    counts = np.diff(np.append(starts, len(values)))
    inverse = np.empty(len(values), dtype=np.int64)
    inverse[order] = np.repeat(np.arange(len(starts)), counts)
    return values[starts], inverse, counts


def _surplus(counts: np.ndarray, counters: int) -> np.ndarray:
    """``counts`` less the largest one that finds no counter, so that ``counters`` at most stay above 0.

    What is taken off never adds up to more than the total divided by ``counters``, so
    every feature that is more frequent keeps a count, however the texts are split.
    """
    return counts - np.partition(counts, -counters - 1)[-counters - 1] if len(counts) > counters else counts


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept: list[dict[bytes, int]] = [{}, {}]
    for part in text_slices(batches):
        batch = WordBatch(part.column(0), NOT_ALPHANUMERIC, lower=True)
        words, size = batch.dictionary.to_pylist(), len(batch.dictionary)
        for place, codes in enumerate((batch.codes, word_pairs(batch)[1])):
            features, _, counts = _unique(codes)
            counts = _surplus(counts, COUNTERS)
            features, counts = features[counts > 0].tolist(), counts[counts > 0].tolist()
            texts = [words[f // size] + b" " + words[f % size] for f in features] if place else [words[f] for f in features]
            known = kept[place]
            for text, count in zip(texts, counts):
                known[text] = known.get(text, 0) + count
            left = _surplus(np.fromiter(known.values(), np.int64, len(known)), COUNTERS)
            kept[place] = {text: count for text, count in zip(known, left.tolist()) if count > 0}
    for place, known in enumerate(kept):
        columns = [pa.array(known.keys(), pa.binary()), pa.array(known.values(), pa.int64()), pa.array([bool(place)] * len(known), pa.bool_())]
        yield pa.RecordBatch.from_arrays(columns, ["feature", "uses", "is_pair"])


def find_head(texts: DataFrame, words: int = HEAD_WORDS, pairs: int = HEAD_PAIRS) -> Head:
    """The frequent words and pairs of all ``texts`` (one column): those that make up over a ``words``-th or ``pairs``-th of all."""
    counted = texts.mapInArrow(_frequent, "feature binary, uses long, is_pair boolean").groupBy("is_pair", "feature").agg(F.sum("uses").alias("uses"))
    counted = stored(counted, "frequent-features")
    totals = {r.is_pair: r.uses for r in counted.groupBy("is_pair").agg(F.sum("uses").alias("uses")).collect()}

    def frequent(is_pair: bool, limit: int) -> list[bytes]:
        # No more than ``limit`` features can each make up that share of all uses.
        often = counted.where((F.col("is_pair") == is_pair) & (F.col("uses") * limit > totals.get(is_pair, 0)))
        return sorted(bytes(r.feature) for r in often.select("feature").collect())

    top, found = frequent(False, words), frequent(True, pairs)
    numbers = {word: i for i, word in enumerate(top)}
    keys = {}
    for pair in found:
        first, second = pair.split(b" ")
        if first in numbers and second in numbers:
            keys[numbers[first] * len(top) + numbers[second]] = crc32(pair) % BUCKETS
    ordered = sorted(keys)
    return Head({word: crc32(word) for word in top}, numbers, np.array(ordered, dtype=np.int64), np.array([keys[k] for k in ordered], dtype=np.int64))


def feature_buckets(texts: pa.Array, head: Head) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, the buckets of all features text by text, and where each text's features end."""
    batch = WordBatch(texts, NOT_ALPHANUMERIC, lower=True)
    words = batch.dictionary.to_pylist()
    states = [head.states[w] if w in head.states else crc32(w) for w in words]
    places, codes = word_pairs(batch)
    pairs, inverse, _ = _unique(codes)
    firsts, seconds = pairs // max(len(words), 1), pairs % max(len(words), 1)
    numbers = np.array([head.numbers.get(w, -1) for w in words], dtype=np.int64)
    keys = np.where((numbers[firsts] >= 0) & (numbers[seconds] >= 0), numbers[firsts] * len(head.numbers) + numbers[seconds], -1) if len(pairs) else pairs
    buckets = np.zeros(len(pairs), dtype=np.int64)
    known = np.zeros(len(pairs), dtype=bool)
    if len(head.pairs):
        at = np.minimum(np.searchsorted(head.pairs, keys), len(head.pairs) - 1)
        known = head.pairs[at] == keys
        buckets[known] = head.buckets[at[known]]
    behind = [b" " + w for w in words]
    tail = ~known
    buckets[tail] = np.array([crc32(behind[b], states[a]) for a, b in zip(firsts[tail].tolist(), seconds[tail].tolist())], dtype=np.int64) % BUCKETS

    # A word's bucket, then that of the pair it begins, if it begins one.
    both = np.full((len(batch.codes), 2), -1, dtype=np.int64)
    both[:, 0] = (np.array(states, dtype=np.int64) % BUCKETS)[batch.codes]
    both[places, 1] = buckets[inverse]
    n_words = np.diff(batch.first)
    return n_words, both[both >= 0].astype("<u2"), np.cumsum(2 * n_words - (n_words > 0))


def _featured(docs: DataFrame, head: Head, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, n_words, and the buckets of all features as 16-bit integers."""
    shared = docs.sparkSession.sparkContext.broadcast(head)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            n_words, buckets, ends = feature_buckets(part.column("text"), shared.value)
            offsets = np.append(0, 2 * ends).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(buckets)])
            yield pa.RecordBatch.from_arrays([*map(part.column, columns), pa.array(n_words, pa.int64()), packed], [*columns, "n_words", "buckets"])

    kept = [f"{f.name} {f.dataType.simpleString()}" for f in docs.select(columns).schema]
    return docs.select(*columns, F.col("text").cast("string")).mapInArrow(hashed, ", ".join([*kept, "n_words long, buckets binary"]))


def _integers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 16-bit integers of a binary column, and where each row's begin and end."""
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype="<u2", count=int(offsets[-1]) // 2)
    return data[offsets[0] // 2 :], (offsets - offsets[0]) // 2


def bucket_totals(featured: DataFrame) -> np.ndarray:
    """How many features of all rows fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                totals += np.bincount(_integers(batch.column(0))[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(totals)], ["bucket", "uses"])

    totals = np.zeros(BUCKETS, dtype=np.int64)
    for row in featured.select("buckets").mapInArrow(count, "bucket long, uses long").groupBy("bucket").agg(F.sum("uses").alias("uses")).collect():
        totals[row.bucket] = row.uses
    return totals


def bucket_gains(ours: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the documents."""
    s_all, t_all = int(ours.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + BUCKETS) / ((s + 1) * (t_all + BUCKETS)))) for s, t in zip(ours.tolist(), target.tolist())], dtype=np.int64)


def resample(docs: DataFrame, target: DataFrame, share_percent: int = SHARE_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """doc_id, n_features, weight, score and rank for every row of ``docs`` (doc_id, text).

    The ``share_percent`` % highest scores among documents of at least ``min_words``
    words are drawn and ranked from 1, ties going to the smaller doc_id; ``rank`` is
    NULL for all others.  ``target`` needs a column text.  A NULL text has no features
    and weight 0; a NULL doc_id draws its noise as an empty text and comes last among
    ties.  Repeated rows are drawn singly, other columns are left out, and an empty
    table gives no rows.
    """
    head = find_head(docs.select(F.col("text").cast("string")))
    featured = stored(_featured(docs, head, ["doc_id"]), "document-features")
    gains = bucket_gains(bucket_totals(featured), bucket_totals(_featured(target, head, [])))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                buckets, ends = _integers(batch.column(2))
                sums = np.diff(np.append(0, np.cumsum(gains[buckets]))[ends])
                features = np.diff(ends).astype(np.int64)
                columns = [pa.array(features), pa.array(sums // np.maximum(features, 1))]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["doc_id", "n_words", "n_features", "weight"])

    id_type = dict(docs.dtypes)["doc_id"]
    weighed = featured.select("doc_id", "n_words", "buckets").mapInArrow(weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    noise = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))
    scored = weighed.withColumn("score", F.col("weight") + gumbel).withColumn("short", F.col("n_words") < min_words)
    return _ranked(stored(scored, "document-weights"), share_percent)


def _ranked(scored: DataFrame, share_percent: int) -> DataFrame:
    """Number the rows in order of score over range partitions; only one row for each partition meets in one task."""
    order = ["short", F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    placed = scored.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(placed.withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()), "document-order")
    parts = placed.groupBy("part").agg(F.count("*").alias("rows"), F.min("place").alias("from"))
    earlier = F.coalesce(F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = parts.select("part", (earlier + 1 - F.col("from")).alias("shift"))
    drawn = share_percent * placed.where("NOT short").count() // 100
    rank = F.col("place") + F.col("shift")
    return placed.join(F.broadcast(offsets), "part").select("doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))
