"""Toxicity scores from the nearest labelled examples.

Examples are TF-IDF vectors over the words that tell toxic from clean texts, each
weighted by how far it moves the odds, so that an insult outweighs many words that are
only somewhat more frequent in toxic texts.  The
inverted index is cut into blocks of examples and keeps each word's largest weight
per block.  These bound the cosine of any example in a block, so a search reads
blocks in order of their bounds and stops, with the exact nearest examples, once no
other block can hold a nearer one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscreen.llm.corpus import stored, text_slices

#: Most labelled rows that the index holds; beyond it, rows are chosen by a hash of their id.
MAX_EXAMPLES = 20_000
#: Association that halves a word's weight; weaker words fade out rather than stop at a limit.
EVIDENCE = 30.0
#: Examples at the overall rate that each word's own rate is averaged with.
PRIOR = 10
NEIGHBOURS = 15
#: Votes for the overall rate, beside those of the neighbours.
DOUBT = 0.5
#: Examples in a block; the search is exact for any number.
BLOCK = 2048
TOXIC_FROM = 0.7

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def least_association(words: int) -> float:
    """Chi-squared (one degree of freedom) that chance alone reaches for one of so many words: words from there on are indexed."""
    return NormalDist().inv_cdf(1 - 0.5 / max(words, 2)) ** 2


class Postings:
    """Sparse weights by word and place, in order of the words; a word takes room only where it occurs."""

    __array_ufunc__ = None  # so that NumPy leaves products to __rmatmul__

    def __init__(self, words: np.ndarray, places: np.ndarray, weights: np.ndarray, size: int):
        self.words, self.places, self.weights, self.size = words, places, weights, size

    def __getitem__(self, columns: np.ndarray) -> Postings:
        """The postings of the words ``columns``, which are numbered anew in that order."""
        starts, ends = np.searchsorted(self.words, [columns, columns + 1])
        uses = ends - starts
        words = np.repeat(np.arange(len(columns)), uses)
        entries = np.arange(len(words)) + (starts - np.cumsum(uses) + uses)[words]
        return Postings(words, self.places[entries], self.weights[entries], self.size)

    def __rmatmul__(self, factors: np.ndarray) -> np.ndarray:
        """For each place the sum of its weights times their words' factors."""
        return np.bincount(self.places, factors[self.words] * self.weights, self.size)


def sorted_postings(words: np.ndarray, places: np.ndarray, weights: np.ndarray, size: int) -> Postings:
    order = np.argsort(words, kind="stable")
    return Postings(words[order], places[order], weights[order], size)


@dataclass
class ExampleIndex:
    """Block-max inverted index of labelled examples."""

    words: dict[str, int]
    idf: np.ndarray
    blocks: list[tuple[Postings, np.ndarray, np.ndarray]]  # weights by word and example, labels, ids
    largest: Postings  # by word and block
    base_rate: float

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Columns and unit-length TF-IDF weights of a text's indexed words."""
        columns = np.fromiter(sorted(counts), dtype=np.int64, count=len(counts))
        weights = (1 + np.log([counts[c] for c in columns.tolist()])) * self.idf[columns]
        return columns, weights / np.linalg.norm(weights)

    def nearest(self, columns: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cosines, labels and ids of the ``k`` nearest examples, nearest first; smaller ids win ties."""
        bounds = weights @ self.largest[columns]
        found = (np.empty(0), np.empty(0), np.empty(0, dtype=np.int64))
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(found[0]) == k and bounds[block] < found[0][-1] - 1e-9:
                break
            postings, labels, ids = self.blocks[block]
            cosines = weights @ postings[columns]
            least = max(np.partition(cosines, -k)[-k] if len(cosines) > k else 0, found[0][-1] if len(found[0]) == k else 0)
            near = np.flatnonzero((cosines > 0) & (cosines >= least - 2e-9))
            joined = [np.concatenate(pair) for pair in zip(found, (cosines[near], labels[near], ids[near]))]
            order = np.lexsort((joined[2], -joined[0].round(9)))[:k]
            found = tuple(column[order] for column in joined)
        return found

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """Chance that the text is toxic, and the ids of the examples it rests on.

        Neighbours vote with their squared cosine; DOUBT more votes have the examples'
        overall rate, which is also the score of a text without indexed words.
        """
        counts = Counter(self.words[w] for w in words_of(text) if w in self.words)
        if not counts:
            return self.base_rate, []
        cosines, labels, ids = self.nearest(*self.vector(counts))
        votes = cosines**2
        return float((votes @ labels + DOUBT * self.base_rate) / (votes.sum() + DOUBT)), ids.tolist()


def build_index(counted: Iterable[tuple[int, int, dict[str, int]]], frequencies: dict[str, int], examples: int, strengths: dict[str, float] | None = None) -> ExampleIndex:
    """Index of (id, label, word counts); ``frequencies``: in how many of the examples each indexed word is.

    ``strengths`` multiply the words' weights, by default all alike.
    """
    words = {w: i for i, w in enumerate(sorted(frequencies))}
    idf = np.log1p(examples / np.array([frequencies[w] for w in words])) if words else np.empty(0)
    if strengths:
        idf = idf * np.array([strengths[w] for w in words])
    none = np.empty(0, dtype=np.int64)
    index = ExampleIndex(words, idf, [], Postings(none, none, np.empty(0), 0), 0.0)
    rows, toxic = [], 0
    for doc_id, label, counts in counted:
        toxic += label
        if counts:
            rows.append((*index.vector({words[w]: n for w, n in counts.items()}), label, doc_id))
    index.base_rate = toxic / max(examples, 1)
    # Examples with the same leading words stand together, which keeps the bounds tight.
    rows.sort(key=lambda r: (r[0][np.argsort(-r[1], kind="stable")].astype(">u4").tobytes(), r[3]))
    largest = []
    for start in range(0, len(rows), BLOCK):
        part = rows[start : start + BLOCK]
        places = np.repeat(np.arange(len(part)), [len(r[0]) for r in part])
        postings = sorted_postings(np.concatenate([r[0] for r in part]), places, np.concatenate([r[1] for r in part]), len(part))
        used, first = np.unique(postings.words, return_index=True)
        largest.append((used, np.full(len(used), len(index.blocks)), np.maximum.reduceat(postings.weights, first)))
        index.blocks.append((postings, np.array([r[2] for r in part], dtype=float), np.array([r[3] for r in part], dtype=np.int64)))
    if largest:
        index.largest = sorted_postings(*map(np.concatenate, zip(*largest)), len(largest))
    return index


def fit(labelled: DataFrame, max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """Index of ``labelled`` (doc_id, text, toxic); rows without an id or a label of 0 or 1 are left out."""
    usable = labelled.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("toxic").cast("int"))
    share = min(1.0, max_examples / max(1, usable.count()))
    chosen = usable.where(F.xxhash64("doc_id") <= F.lit(min(2**63 - 1, int(-(2**63) + share * 2**64))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            counts = [Counter(words_of(t)) for t in part.column(1).to_pylist()]
            columns = [part.column(0), part.column(2), pa.array([list(c.items()) for c in counts], pa.map_(pa.string(), pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "toxic", "counts"])

    examples = stored(chosen.mapInArrow(count, "doc_id long, toxic int, counts map<string,int>"), "toxicity-examples")
    total, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    uses = examples.select("toxic", F.explode(F.map_keys("counts")).alias("word")).groupBy("word").agg(F.count("*").alias("all"), F.sum("toxic").alias("bad"))
    # Chi-squared of the two-by-two table of word and label.
    expected = F.col("all") * toxic / max(total, 1)
    spread = expected * (total - F.col("all")) / max(total, 1) * (total - toxic) / max(total, 1)
    association = F.try_divide((F.col("bad") - expected) ** 2, spread)
    uses = stored(uses.withColumn("association", association), "toxicity-words")
    strong = uses.where(F.col("association") >= least_association(uses.count()))
    found = strong.select("word", "all", "bad", "association").collect()
    frequencies = {row.word: row["all"] for row in found}
    strengths = {row.word: abs(math.log((row.bad + PRIOR * toxic / total) / (row["all"] - row.bad + PRIOR * (1 - toxic / total)) * (total - toxic) / toxic)) * row.association / (row.association + EVIDENCE) for row in found}

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "counts"):
            counts = [[(w, n) for w, n in c if w in frequencies] for c in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(counts, pa.map_(pa.string(), pa.int32()))], ["doc_id", "toxic", "counts"])

    table = examples.mapInArrow(indexed, examples.schema).toArrow()
    rows = (row for batch in table.to_batches(max_chunksize=1000) for row in zip(*[column.to_pylist() for column in batch.columns]))
    return build_index(((doc_id, label, dict(counts)) for doc_id, label, counts in rows), frequencies, total, strengths)


def score(docs: DataFrame, index: ExampleIndex, keep: list[str] | None = None) -> DataFrame:
    """Add score, predicted and evidence to ``docs`` (with a column text); columns with these names are replaced.

    ``keep`` names the columns of ``docs`` to return, by default all.
    ``predicted`` is 1 from TOXIC_FROM on; ``evidence`` has the ids of the nearest
    examples.  A NULL or empty text gets the examples' overall rate.
    """
    docs = docs.drop("score", "predicted", "evidence")
    keep = docs.columns if keep is None else keep
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            scores, evidence = zip(*map(shared.value.score, part.column("text").to_pylist()))
            columns = [pa.array(scores, pa.float64()), pa.array([int(s >= TOXIC_FROM) for s in scores], pa.int32()), pa.array(evidence, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*map(part.column, keep), *columns], [*keep, "score", "predicted", "evidence"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(keep).schema), "score double, predicted int, evidence array<long>"])
    return docs.mapInArrow(rate, schema)
