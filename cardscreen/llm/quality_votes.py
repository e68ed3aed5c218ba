"""Document quality by weak supervision.

Simple rules look at a text's shape; each votes for good or bad or abstains.  No rule
is trusted alone.  Expectation-maximisation over the votes of all documents estimates
how accurate each rule is on good and on bad documents, and the votes weighed by these
accuracies give each document's chance of being good.

Documents with the same votes are alike to the model, so it is fitted exactly on one
count for each pattern of votes; there are 3 ** len(RULES) patterns at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscreen.llm.corpus import stored, text_slices
from cardscreen.llm.word_batches import WordBatch, number

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
#: ASCII letters and all bytes of other characters.
LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
#: Bytes that start a character.
CHARACTERS = np.arange(256) & 0xC0 != 0x80
NOT_LINE_END = np.arange(256) != 0x0A

#: Words in a window; windows found twice or more make their words repeated.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
KEPT_FROM = 0.5

#: Measure, the range that speaks for a good text, the range that leaves the rule undecided.
#: Outside both the rule votes bad; an unknown measure abstains.
RULES = [
    ("symbols_per_word", (0, 0.05), (0, 0.3)),
    ("characters_per_word", (3, 9), (2, 14)),
    ("capital_share", (0, 0.2), (0, 0.5)),
    ("duplicate_line_share", (0, 0.1), (0, 0.4)),
    ("repeated_word_share", (0, 0.05), (0, 0.3)),
    ("lettered_word_share", (0.85, 1), (0.65, 1)),
    ("plain_word_share", (0.8, 1), (0.6, 1)),
    ("stutter_share", (0, 0.05), (0, 0.3)),
    ("commonest_word_share", (0, 0.15), (0, 0.35)),
    ("sentence_share", (0.01, 0.4), (0.002, 0.6)),
]
#: Steps of expectation-maximisation; later ones no longer move the estimates.
STEPS = 50
#: What counts of earlier documents each rule starts from: votes right and wrong on good and on bad ones.
PRIOR_GOOD, PRIOR_BAD = (19.0, 1.0), (3.0, 3.0)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(texts: pa.Array) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """COUNTS of each text, and the measures that RULES look at (NaN where they mean nothing)."""
    batch, rows = WordBatch(texts), len(texts)
    n_words = np.diff(batch.first)
    lettered, marks = batch.marks_in_words(LETTERS), batch.marks_in_words(CHARACTERS)

    places, names = batch.windows(WINDOW)
    often = places[np.bincount(names)[names] >= 2] if len(names) else places
    steps = np.zeros(len(batch.codes) + 1, dtype=np.int64)
    steps[often] += 1
    steps[often + WINDOW] -= 1
    repeated = batch.word_counts(np.cumsum(steps[:-1]) > 0)

    lines = WordBatch(texts, ~NOT_LINE_END)
    with_word = np.array([bool(line.split()) for line in lines.dictionary.to_pylist()], dtype=bool)[lines.codes] if len(lines.codes) else np.zeros(0, dtype=bool)
    n_lines = lines.word_counts(with_word)
    different = _different(lines.text_of[with_word], lines.codes[with_word], rows)[0]

    stutters = np.append(False, (batch.codes[1:] == batch.codes[:-1]) & (batch.text_of[1:] == batch.text_of[:-1]))[: len(batch.codes)]
    last = batch.bytes[batch.offsets[1:] - 1]
    sentences = batch.word_counts(np.isin(last, list(b".!?")))
    counts = dict(zip(COUNTS, (n_words, batch.word_counts(marks), batch.byte_counts(SYMBOLS), n_lines - different, repeated)))
    with np.errstate(divide="ignore", invalid="ignore"):
        measures = {
            "symbols_per_word": counts["n_symbols"] / n_words,
            "characters_per_word": counts["word_chars"] / n_words,
            "capital_share": batch.byte_counts(UPPER) / batch.word_counts(lettered),
            "duplicate_line_share": np.where(n_lines > 2, counts["n_dup_lines"] / n_lines, np.nan),
            "repeated_word_share": np.where(n_words >= 2 * WINDOW, repeated / n_words, np.nan),
            "lettered_word_share": batch.word_counts(lettered > 0) / n_words,
            # Letters with one mark at most, such as a comma.
            "plain_word_share": batch.word_counts((lettered > 0) & (np.diff(batch.offsets) <= lettered + 1)) / n_words,
            "stutter_share": np.where(n_words > 1, batch.word_counts(stutters) / n_words, np.nan),
            "commonest_word_share": np.where(n_words >= MIN_WORDS, _different(batch.text_of, batch.codes, rows)[1] / n_words, np.nan),
            "sentence_share": np.where(n_words >= 5 * MIN_WORDS, sentences / n_words, np.nan),
        }
    return counts, measures


def _different(text_of: np.ndarray, codes: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``rows`` texts, how many different codes it has and how often the commonest occurs."""
    names, size = number(codes * rows + text_of)
    uses, owner = np.bincount(names, minlength=size), np.zeros(size, dtype=np.int64)
    owner[names] = text_of
    commonest = np.zeros(rows, dtype=np.int64)
    np.maximum.at(commonest, owner, uses)
    return np.bincount(owner, minlength=rows), commonest


def vote(measures: dict[str, np.ndarray]) -> np.ndarray:
    """A pattern of votes for each text: one digit of base 3 for each rule, 0 abstains, 1 is bad, 2 is good."""
    pattern = 0
    for name, good, undecided in RULES:
        x = measures[name]
        votes = np.where((x >= good[0]) & (x <= good[1]), 2, np.where(np.isnan(x) | (x >= undecided[0]) & (x <= undecided[1]), 0, 1))
        pattern = pattern * 3 + votes
    return pattern


def chances(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each pattern, the chance that a document with these votes is good; ``counts`` documents have it."""
    votes = patterns[:, None] // 3 ** np.arange(len(RULES))[::-1] % 3
    bad, good = (votes == 1).astype(float), (votes == 2).astype(float)
    chance = np.where(bad.any(axis=1), 0.2, 0.9)
    for _ in range(STEPS):
        share = (chance @ counts + 9) / (counts.sum() + 10)
        likely = []
        for weight, (right, wrong), agree, differ in ((chance, PRIOR_GOOD, good, bad), (1 - chance, PRIOR_BAD, bad, good)):
            rights, wrongs = (weight * counts) @ agree + right, (weight * counts) @ differ + wrong
            likely.append(agree @ np.log(rights / (rights + wrongs)) + differ @ np.log(wrongs / (rights + wrongs)))
        chance = 1 / (1 + (1 - share) / share * np.exp(np.clip(likely[1] - likely[0], -700, 700)))
    return chance


def judge(docs: DataFrame) -> DataFrame:
    """doc_id, COUNTS, base_failed, quality and kept for every row of ``docs`` (doc_id, text).

    ``quality`` is the chance that the text is good; ``kept`` needs KEPT_FROM of it.
    Texts of fewer than MIN_WORDS words, or with over MAX_REPEATED_PERCENT % of their
    words in repeated windows, fail whatever the votes say; so do NULL and empty
    texts.  Repeated rows each give their row, other columns are left out, and an
    empty table gives no rows.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            counts, measures = measure(part.column(1))
            columns = [pa.array(c, pa.int64()) for c in (*counts.values(), vote(measures))]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", *COUNTS, "votes"])

    id_type = dict(docs.dtypes)["doc_id"]
    schema = ", ".join([f"doc_id {id_type}", *(f"{c} long" for c in [*COUNTS, "votes"])])
    seen = stored(docs.select("doc_id", F.col("text").cast("string")).mapInArrow(look, schema), "quality-votes")
    found = seen.groupBy("votes").count().toPandas()
    found["quality"] = chances(found.votes.to_numpy(np.int64), found["count"].to_numpy(float)) if len(found) else []
    learned = docs.sparkSession.createDataFrame(list(zip(found.votes.tolist(), found.quality.tolist())), "votes long, quality double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = seen.join(F.broadcast(learned), "votes").withColumn("base_failed", failed)
    return judged.select("doc_id", *COUNTS, "base_failed", "quality", (~F.col("base_failed") & (F.col("quality") >= KEPT_FROM)).alias("kept"))
