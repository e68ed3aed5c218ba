"""Language identification for texts that may mix languages.

Training counts hashed three-byte sequences per language over all labelled texts.
A text is then a mixture: each short stretch of it comes from one language, and
expectation-maximisation finds the languages' shares.  Sets of one, two and more
languages compete, up to all that were learned, and each further language must raise
the likelihood by more than a penalty that grows with the logarithm of the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscreen.llm.corpus import text_slices

UNKNOWN = "und"
GRAM_BITS = 14
#: Sequences in a stretch.
STRETCH = 24
PENALTY = 6.0
ROUNDS = 12

#: Lower-case letters and bytes of other alphabets stay; all else is a space.
_FOLDED = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint8)
_FOLDED[65:91] = np.arange(97, 123)


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed three-byte sequences of all texts, and where each text starts; sequences of white space or across texts are 0."""
    encoded = [b" " + (t or "").encode() + b" " for t in texts]
    letters = _FOLDED[np.frombuffer(b"".join(encoded) + b"  ", dtype=np.uint8)].astype(np.uint32)
    starts = np.cumsum([0] + [len(e) for e in encoded])
    packed = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    grams = (packed * np.uint32(2654435761) >> np.uint32(32 - GRAM_BITS)).astype(np.int32)
    grams[packed == 0x202020] = 0
    ends = starts[1:]
    grams[ends - 1] = 0
    grams[ends - 2] = 0
    return grams, starts


def count_grams(labelled: DataFrame) -> DataFrame:
    """lang, gram and uses over all rows of ``labelled`` (text, lang); each task adds up its own rows first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in text_slices(batches):
            grams, starts = _grams(part.column(0).to_pylist())
            for lang, start, end in zip(part.column(1).to_pylist(), starts[:-1], starts[1:]):
                total = totals.setdefault(lang, np.zeros(1 << GRAM_BITS, dtype=np.int64))
                if end - start > len(total) // 4:
                    total += np.bincount(grams[start:end], minlength=len(total))
                else:
                    np.add.at(total, grams[start:end], 1)
        for lang, total in totals.items():
            used = np.nonzero(total)[0]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used])], ["lang", "gram", "uses"])

    usable = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("text IS NOT NULL AND lang IS NOT NULL")
    return usable.mapInArrow(count, "lang string, gram int, uses long").groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))


def fit(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names and the log probability of every gram (row) in every language (column).

    The model has 2^GRAM_BITS rows whatever the corpus holds.  Grams are smoothed with
    the average of all languages.
    """
    counted = count_grams(labelled).groupBy("lang").agg(F.collect_list(F.struct("gram", "uses")).alias("grams")).orderBy("lang").collect()
    counts = np.zeros((1 << GRAM_BITS, len(counted)))
    for column, row in enumerate(counted):
        grams = np.array(row.grams, dtype=np.int64)
        counts[grams[:, 0], column] = grams[:, 1]
    counts[0] = 0
    average = (counts / np.maximum(counts.sum(axis=0), 1)).mean(axis=1, keepdims=True) + 1e-7 if counted else counts
    logs = np.log((counts + 1000 * average) / (counts.sum(axis=0) + 1000))
    logs[0] = 0
    return [row.lang for row in counted], logs.astype(np.float32)


def _shares(likelihood: np.ndarray, texts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation: shares of each text's columns, and its log likelihood.

    ``likelihood`` has a row per stretch, scaled to a maximum of 1; ``texts`` names
    each stretch's text and ``first`` each text's first stretch.
    """
    stretches = np.diff(np.append(first, len(texts)))[:, None]
    shares = np.full((len(first), likelihood.shape[1]), 1 / likelihood.shape[1])
    for _ in range(ROUNDS):
        joint = likelihood * shares[texts]
        joint /= joint.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(joint, first) / stretches + 1e-12
    return shares, np.add.reduceat(np.log((likelihood * shares[texts]).sum(axis=1)), first)


def language_sets(texts: list[str | None], logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text its languages (columns of ``logs``, largest share first, -1 for none) and their shares."""
    grams, starts = _grams(texts)
    counts = -(-np.diff(starts) // STRETCH)
    first = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(texts)), counts)
    cuts = starts[owner] + STRETCH * (np.arange(len(owner)) - first[owner])
    scores = np.stack([np.add.reduceat(column[grams], cuts) for column in logs.T], axis=1).astype(float)
    peak = scores.max(axis=1, keepdims=True)
    likelihood = np.exp(np.maximum(scores - peak, -60))

    width = logs.shape[1]
    everything, _ = _shares(likelihood, owner, first)
    order = np.argsort(-everything, axis=1, kind="stable")
    ranked = np.take_along_axis(likelihood, order[owner], axis=1)
    best = np.full(len(texts), -np.inf)
    shares = np.zeros((len(texts), width))
    for size in range(1, width + 1):
        penalty = PENALTY * size * np.log1p(counts)
        # No log likelihood is above 0, so where the penalty alone is too much, no larger set can win.
        open_texts = np.flatnonzero(-penalty > best)
        if not len(open_texts):
            break
        stretches = counts[open_texts]
        own = np.repeat(np.arange(len(open_texts)), stretches)
        found, fit_of = _shares(ranked[np.isin(owner, open_texts), :size], own, np.cumsum(stretches) - stretches)
        fit_of -= penalty[open_texts]
        better = fit_of > best[open_texts]
        best[open_texts[better]] = fit_of[better]
        shares[open_texts[better], :size] = found[better]
    by_share = np.argsort(-shares, axis=1, kind="stable")
    shares = np.take_along_axis(shares, by_share, axis=1)
    return np.where(shares > 0, np.take_along_axis(order, by_share, axis=1), -1), shares


def identify(docs: DataFrame, labelled: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add lang_pred, score and languages to ``docs``, learning from ``labelled`` (text, lang).

    ``keep`` names the columns of ``docs`` to return, by default all.
    ``lang_pred`` has the largest share of the text and ``score`` is that share;
    ``languages`` lists the whole set.  Texts that are NULL or have no letter are
    ``und`` with score 0, as is every text if nothing could be learned.  Columns of
    ``docs`` with the added names are replaced.
    """
    names, logs = fit(labelled)
    added = "lang_pred string, score double, languages array<string>"
    docs = docs.drop("lang_pred", "score", "languages")
    keep = docs.columns if keep is None else keep

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = part.column("text").to_pylist()
            if names:
                sets, shares = language_sets(texts, logs)
            else:
                sets, shares = np.full((len(texts), 1), -1), np.zeros((len(texts), 1))
            known = [any(map(str.isalpha, t or "")) and s[0] >= 0 for t, s in zip(texts, sets)]
            languages = [[names[k] for k in s if k >= 0] if ok else [] for s, ok in zip(sets, known)]
            columns = [
                pa.array([found[0] if found else UNKNOWN for found in languages], pa.string()),
                pa.array(np.where(known, np.minimum(shares[:, 0], 1.0), 0.0)),
                pa.array(languages, pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays([*map(part.column, keep), *columns], [*keep, "lang_pred", "score", "languages"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(keep).schema), added])
    return docs.mapInArrow(predict, schema)
