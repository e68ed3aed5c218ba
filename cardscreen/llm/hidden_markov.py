"""A hidden Markov language model, trained by Baum-Welch and scored exactly.

Words are drawn from latent states.  Each of the most frequent words has emission
probabilities of its own, and there are more such words in larger corpora.  All others
are emitted as classes of words with equal endings, and the word is then drawn from its
class in proportion to its count.

The vocabulary grows with the corpus, so it is never held by one task.  Each task
numbers the words of its own chunk of documents; the chunks' words meet their corpus
counts in a join, and the figures return to the chunk.  What is left of a document is
a short array of symbols, over which the training passes run.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardscreen.llm.corpus import stored, text_slices

STATES = 6
PASSES = 5
#: Words with emission probabilities of their own: the square root of the number of training tokens, and no fewer than this.
LEAST_FREQUENT_WORDS = 8000
ENDING_CLASSES = 2000
#: Stands behind each text; no word contains white space.
END = "\n"
#: Tokens that training handles as one sequence, and that a task handles at once.
STRETCH = 1024
BATCH_TOKENS = 1 << 21
#: Tokens after which a task begins a new chunk.
CHUNK_TOKENS = 1 << 22
#: The states start as groups of this many of the most frequent words, told apart by the most frequent neighbours.
GROUPED_WORDS = 2000
NEIGHBOURS = 64


@dataclass
class Model:
    """Probabilities of the first state, of state changes, and of each symbol (row) in each state (column)."""

    start: np.ndarray
    change: np.ndarray
    emit: np.ndarray

    @classmethod
    def from_counts(cls, start: np.ndarray, change: np.ndarray, emit: np.ndarray) -> Model:
        """Expected counts to probabilities.  The smoothing follows the states' total, so that no symbol is impossible."""
        overall = emit.sum(axis=1, keepdims=True) + 0.01
        emit = emit + 100 * overall / overall.sum()
        change = change + 0.1
        return cls((start + 0.1) / (start + 0.1).sum(), change / change.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def _time_steps(sequences: list[np.ndarray]) -> Iterator[np.ndarray]:
    """The symbols of all sequences at each time; ``sequences`` go from long to short, so the ended ones are the last."""
    lengths = np.array([len(s) for s in sequences])
    flat, first = np.concatenate(sequences), np.cumsum(lengths) - lengths
    running = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
    for time, count in enumerate(running):
        yield flat[first[:count] + time]


def log_likelihoods(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """Natural log probability of each non-empty sequence by the scaled forward recursion."""
    order = np.argsort([-len(s) for s in sequences], kind="stable")
    total, state = np.zeros(len(sequences)), None
    for symbols in _time_steps([sequences[i] for i in order]):
        state = model.start if state is None else state[: len(symbols)] @ model.change
        state = state * model.emit[symbols]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[: len(symbols)] += np.log(scale)
    out = np.empty(len(sequences))
    out[order] = total
    return out


def expected_counts(model: Model, sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected uses of first states, state changes and emissions in non-empty ``sequences`` (forward-backward)."""
    steps = list(_time_steps(sorted(sequences, key=len, reverse=True)))
    forward, scales, state = [], [], None
    for symbols in steps:
        state = model.start if state is None else state[: len(symbols)] @ model.change
        state = state * model.emit[symbols]
        scales.append(state.sum(axis=1, keepdims=True))
        state /= scales[-1]
        forward.append(state)
    change, uses = np.zeros_like(model.change), [None] * len(steps)
    backward = np.ones_like(forward[-1])
    for time in range(len(steps) - 1, -1, -1):
        if time < len(steps) - 1:
            ahead = backward * model.emit[steps[time + 1]] / scales[time + 1]
            change += forward[time][: len(ahead)].T @ ahead
            backward = np.ones_like(forward[time])
            backward[: len(ahead)] = ahead @ model.change.T
        uses[time] = forward[time] * backward
    symbols, uses = np.concatenate(steps), np.concatenate(uses)
    emit = np.stack([np.bincount(symbols, column, len(model.emit)) for column in uses.T], axis=1)
    return uses[: len(steps[0])].sum(axis=0), change * model.change, emit


def neighbour_counts(sequences: list[np.ndarray]) -> np.ndarray:
    """How often each of the GROUPED_WORDS stands before and after each neighbour; the last neighbour is any other symbol."""
    counts = np.zeros(GROUPED_WORDS * 2 * NEIGHBOURS, dtype=np.int64)
    flat = np.concatenate(sequences).astype(np.int64)
    inside = np.ones(len(flat), dtype=bool)
    inside[np.cumsum([len(s) for s in sequences]) - 1] = False
    before, after = flat[:-1][inside[:-1]], flat[1:][inside[:-1]]
    for side, (word, other) in enumerate(((before, after), (after, before))):
        grouped = word < GROUPED_WORDS
        cells = (2 * word[grouped] + side) * NEIGHBOURS + np.minimum(other[grouped], NEIGHBOURS - 1)
        counts += np.bincount(cells, minlength=len(counts))
    return counts


def starting_model(neighbours: np.ndarray, uses: np.ndarray, states: int = STATES) -> Model:
    """States that begin as groups of words with like neighbours, found by a mixture of neighbour distributions.

    ``neighbours`` are the summed ``neighbour_counts``, ``uses`` those of every symbol.  Symbols outside
    the groups begin with the same probability in every state.
    """
    rng = np.random.default_rng(5)
    counts = neighbours.reshape(GROUPED_WORDS, -1).astype(float)
    counts = counts[counts.any(axis=1)] if counts.any() else np.ones((states, counts.shape[1]))
    share = rng.dirichlet(np.ones(states), len(counts))
    likely = counts[rng.choice(len(counts), states, replace=len(counts) < states)].T
    overall = counts.sum(axis=0)[:, None] + 0.01
    for _ in range(50):
        likely = likely + 100 * overall / overall.sum()
        # Frequent words would be torn between no two groups; the square root keeps their evidence in bounds.
        weights = counts / np.sqrt(counts.sum(axis=1, keepdims=True))
        logs = weights @ np.log(likely / likely.sum(axis=0)) + np.log(share.mean(axis=0) + 1e-6)
        share = np.exp(logs - logs.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        likely = counts.T @ share
    emit = np.repeat(uses[:, None] / states, states, axis=1)
    grouped = np.flatnonzero(neighbours.reshape(GROUPED_WORDS, -1).any(axis=1))
    emit[grouped] = uses[grouped, None] * share[: len(grouped)]
    return Model.from_counts(np.ones(states), 1 + 4 * np.eye(states), emit)


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as numbers of their chunk's words, then a row for each of these words with its uses in training texts."""

    def rows(**columns) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        types = {"chunk": pa.int64(), "doc_id": pa.int64(), "train": pa.bool_(), "tokens": pa.binary(), "place": pa.int32(), "word": pa.string(), "uses": pa.int64()}
        return pa.RecordBatch.from_arrays([pa.array(columns.get(n, [None] * size), t) for n, t in types.items()], list(types))

    def words(chunk: int, numbers: dict, uses: np.ndarray) -> Iterator[pa.RecordBatch]:
        listed = list(numbers)
        for start in range(0, len(listed), 100_000):
            part = [w.decode() for w in listed[start : start + 100_000]]
            yield rows(chunk=[chunk] * len(part), place=range(start, start + len(part)), word=part, uses=uses[start : start + len(part)])

    numbers: dict[bytes, int] | None = None
    for part in text_slices(batches):
        if numbers is None:
            numbers, chunk, seen, uses = defaultdict(), uuid.uuid4().int >> 65, 0, np.zeros(0, dtype=np.int64)
            numbers.default_factory = numbers.__len__
        trains, found = part.column(2).to_pylist(), []
        for text in part.column(1).to_pylist():
            listed = (text or "").encode().lower().split()
            listed.append(END.encode())
            found.append(np.fromiter(map(numbers.__getitem__, listed), dtype=np.int32, count=len(listed)))
            seen += len(listed)
        learned = [f for f, train in zip(found, trains) if train]
        more = np.bincount(np.concatenate(learned), minlength=len(numbers)) if learned else np.zeros(len(numbers), dtype=np.int64)
        more[: len(uses)] += uses
        uses = more
        yield rows(chunk=[chunk] * len(found), doc_id=part.column(0), train=trains, tokens=[f.tobytes() for f in found])
        if seen >= CHUNK_TOKENS:
            yield from words(chunk, numbers, uses)
            numbers = None
    if numbers is not None:
        yield from words(chunk, numbers, uses)


def _ending_class(word: Column) -> Column:
    return (F.crc32(F.right(word, F.lit(3)).cast("binary")) % ENDING_CLASSES).cast("int")


def _symbols(documents: pa.Table, words: pa.Table, mass: int) -> pa.Table:
    """A chunk's documents as symbols, with the figures that depend on word counts; ``mass`` is what these add up to with one more for each word and for the unseen."""
    order = np.argsort(words["place"].to_numpy())
    symbol, count, inside = (words[name].to_numpy()[order] for name in ("symbol", "count", "inside"))
    symbol, known, base = symbol.astype(np.int32), count > 0, np.log10((count + 1) / mass)
    rows = []
    for doc_id, train, content in zip(*(documents[n].to_pylist() for n in ("doc_id", "train", "tokens"))):
        tokens = np.frombuffer(content, dtype=np.int32)
        rows.append((doc_id, train, symbol[tokens].tobytes(), len(tokens), int(known[tokens].sum()), base[tokens].sum(), inside[tokens].sum()))
    types = [pa.int64(), pa.bool_(), pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["doc_id", "train", "symbols", "n_tokens", "n_known", "base_score", "inside"])


def frequent_words(learned: DataFrame, most: int) -> DataFrame:
    """The ``most`` frequent words of ``learned`` (word, count) with their rank from 0; ties go by the word.

    The count that a frequent word needs is found from the number of words of each count.
    So tasks pass on words that have it, not each its own most frequent ones.
    """
    by_count = learned.groupBy("count").agg(F.count("*").alias("words"))
    higher = F.sum("words").over(Window.orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, -1))
    least = by_count.withColumn("higher", F.coalesce(higher, F.lit(0))).where(F.col("higher") < most).agg(F.coalesce(F.min("count"), F.lit(0))).first()[0]
    order = [F.desc("count"), F.col("word")]
    found = learned.where(F.col("count") >= least).select("word", "count").orderBy(*order).limit(most)
    return found.select("word", (F.row_number().over(Window.orderBy(*order)) - 1).alias("rank"))


def encode(docs: DataFrame) -> tuple[DataFrame, int, int]:
    """``docs`` (doc_id, text, train) as symbols, the number of training tokens, and that of symbols.

    Also gives n_tokens, n_known, base_score (every token on its own, one added to all
    counts) and inside (log10 probability of the words within their classes).
    """
    chunks = stored(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), "train").mapInArrow(
            _number_words, "chunk long, doc_id long, train boolean, tokens binary, place int, word string, uses long"
        ),
        "word-chunks",
    )
    # A word has one row per chunk.  One shuffle gives each of them the word's corpus count.
    same_word = Window.partitionBy("word")
    words = chunks.where("word IS NOT NULL").select(F.col("chunk").alias("of_chunk"), "place", "word", "uses")
    first = F.row_number().over(same_word.orderBy("of_chunk")) == 1
    words = stored(words.withColumn("count", F.sum("uses").over(same_word)).withColumn("first", first).drop("uses"), "word-counts")
    learned = words.where("first AND count > 0")
    tokens, vocabulary = learned.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()

    # Both tables below have at most as many rows as the model has symbols.
    own = max(LEAST_FREQUENT_WORDS, math.isqrt(tokens))
    frequent = F.broadcast(stored(frequent_words(learned, own), "frequent-words"))
    masses = learned.join(frequent, "word", "left_anti").groupBy(_ending_class(F.col("word")).alias("class")).agg(F.sum(F.col("count") + 1).alias("mass"))
    inside = F.when(F.col("rank").isNull(), F.log10((F.col("count") + 1) / (F.coalesce("mass", F.lit(0)) + 1))).otherwise(0.0)
    ranked = words.join(frequent, "word", "left").withColumn("class", _ending_class(F.col("word"))).join(F.broadcast(masses), "class", "left")
    looked_up = ranked.select("of_chunk", "place", F.coalesce("rank", F.col("class") + own).alias("symbol"), "count", inside.alias("inside"))
    documents = chunks.where("word IS NULL").select("chunk", "doc_id", "train", "tokens")

    def symbols(documents: pa.Table, words: pa.Table) -> pa.Table:
        return _symbols(documents, words, tokens + vocabulary + 1)

    encoded = documents.groupBy("chunk").cogroup(looked_up.groupBy("of_chunk")).applyInArrow(
        symbols, "doc_id long, train boolean, symbols binary, n_tokens long, n_known long, base_score double, inside double"
    )
    return stored(encoded, "symbols"), tokens, own + ENDING_CLASSES


def _batched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (symbols, ...) in batches of about BATCH_TOKENS tokens."""
    for batch in batches:
        if batch.num_rows:
            step = max(1, int(batch.num_rows * 2 * BATCH_TOKENS / max(batch.column(0).nbytes, 1)))
            yield from (batch.slice(start, step) for start in range(0, batch.num_rows, step))


def _sequences(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(s, dtype=np.int32) for s in batch.column(0).to_pylist()]


def _summed(rows: DataFrame, names: list[str]) -> list[tuple]:
    """(place, sums of ``names``) for each place."""
    return rows.groupBy("place").agg(*[F.sum(n).alias(n) for n in names]).collect()


def _first_model(learning: DataFrame, symbols: int, states: int) -> Model:
    """The starting model, from counts over all rows of ``learning``."""
    size = GROUPED_WORDS * 2 * NEIGHBOURS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + symbols, dtype=np.int64)
        for batch in _batched(batches):
            sequences = _sequences(batch)
            total[:size] += neighbour_counts(sequences)
            total[size:] += np.bincount(np.concatenate(sequences), minlength=symbols)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["place", "uses"])

    total = np.zeros(size + symbols)
    for place, uses in _summed(learning.mapInArrow(count, "place long, uses long"), ["uses"]):
        total[place] = uses
    return starting_model(total[:size], total[size:], states)


def train(encoded: DataFrame, symbols: int, states: int = STATES, passes: int = PASSES) -> Model:
    """Baum-Welch over all training rows of ``encoded``; each pass adds up expected counts across partitions.

    Documents are trained on in stretches of STRETCH tokens, all of them.  Only the
    model is held by the driver.  It has a few numbers for each of the ``symbols``.
    """
    sc = encoded.sparkSession.sparkContext
    learning = encoded.where("train").select("symbols")
    model = _first_model(learning, symbols, states)
    names = [f"state_{k}" for k in range(states)]
    for _ in range(passes):
        shared = sc.broadcast(model)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((symbols + states + 1, states))
            for batch in _batched(batches):
                stretches = [s[i : i + STRETCH] for s in _sequences(batch) for i in range(0, len(s), STRETCH)]
                start, change, emit = expected_counts(shared.value, stretches)
                total += np.concatenate([emit, change, start[None]])
            used = np.nonzero(total.any(axis=1))[0]
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *(pa.array(c) for c in total[used].T)], ["place", *names])

        counted = learning.mapInArrow(count, "place int, " + ", ".join(f"{n} double" for n in names))
        total = np.zeros((symbols + states + 1, states))
        for row in _summed(counted, names):
            total[row[0]] = row[1:]
        model = Model.from_counts(total[-1], total[symbols:-1], total[:symbols])
        shared.unpersist()
    return model


def score(docs: DataFrame, states: int = STATES, passes: int = PASSES) -> DataFrame:
    """Train on the rows of ``docs`` (doc_id, text, train) that ``train`` marks, and score all whole texts.

    Returns doc_id, train, n_tokens, n_known, train_tokens, base_score and score, the
    model's log10 probability of the text.  Tokens are words in lower case (A to Z)
    and one end per text, which is all that a NULL or empty text has.  All words that
    training has not seen share one place in their class.
    """
    encoded, tokens, symbols = encode(docs.withColumn("train", F.coalesce("train", F.lit(False))))
    shared = docs.sparkSession.sparkContext.broadcast(train(encoded, symbols, states, passes))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batched(batches):
            scores = log_likelihoods(shared.value, _sequences(batch)) / np.log(10) + batch.column(1).to_numpy()
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(scores)], [*batch.schema.names[2:], "score"])

    kept = encoded.select("symbols", "inside", "doc_id", "train", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score")
    return kept.mapInArrow(rate, "doc_id long, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
