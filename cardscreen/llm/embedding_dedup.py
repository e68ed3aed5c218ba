"""Near-duplicate embeddings by cross-polytope hashing.

Vectors are rotated by random signs and fast Hadamard transforms; the hash is the
axis that the rotated vector is closest to.  Each table joins several such hashes, and
a vector also goes to the buckets of its second-closest axes.  Vectors that share a
bucket are compared exactly, so hashing can only miss links, never add one.

Larger collections join more hashes, so that buckets stay small and the comparisons
grow in proportion to the vectors; more tables make up for it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscreen.llm.components import connected_components
from cardscreen.llm.corpus import stored

MIN_COSINE = 0.98
SEED = 17
#: Tables beyond the number of joined hashes; a pair at MIN_COSINE then shares a bucket in over 99.5 % of all cases.
SPARE_TABLES = 2
#: Vectors of a bucket that are compared with each other or with as many others at once.
BLOCK_ROWS = 512
#: Rows that wait for the end of their bucket before a batch is compared.
BATCH_ROWS = 8192


def _rotate(x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Three rounds of random signs and an unnormalised Hadamard transform; the width is a power of two."""
    width = x.shape[1]
    for _ in range(3):
        x = x * rng.choice([-1.0, 1.0], width)
        half = 1
        while half < width:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), width)
            half *= 2
    return x


def joined_hashes(vectors: int, length: int) -> int:
    """How many hashes a table joins so that it has several buckets for each of ``vectors``."""
    return max(2, math.ceil(math.log(4 * max(vectors, 1)) / math.log(2 * _width(length))))


def _width(length: int) -> int:
    return 1 << max(1, (length - 1).bit_length())


def bucket_keys(vectors: np.ndarray, joined: int = 2) -> np.ndarray:
    """Bucket keys of each row: for every table the closest axes of ``joined`` rotations, then each one replaced by its second-closest."""
    width = _width(vectors.shape[1])
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    rng, rows, keys = np.random.default_rng(SEED), np.arange(len(vectors)), []
    # Keys are odd multiples in 64 bits: equal axes give equal keys, others differ but for rare accidents, which cost a comparison only.
    factors = rng.integers(1, 2**62, (joined + SPARE_TABLES, joined + 1)) * 2 + 1
    with np.errstate(over="ignore"):
        for table in factors:
            first, second = np.full(len(vectors), table[-1]), []
            for factor in table[:-1]:
                rotated = _rotate(padded, rng)
                order = np.argpartition(-np.abs(rotated), 1, axis=1)[:, :2]
                size = np.abs(rotated[rows[:, None], order])
                order = np.where(size[:, :1] >= size[:, 1:], order, order[:, ::-1])
                axes = (2 * order + (rotated[rows[:, None], order] < 0)) * factor
                first = first + axes[:, 0]
                second.append(axes[:, 1] - axes[:, 0])
            keys += [first, *(first + step for step in second)]
    return np.stack(keys, axis=1)


def _unit(x: np.ndarray) -> np.ndarray:
    """Rows of length one; scaling by the largest component first keeps squares in range."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _linked_pairs(unit: np.ndarray, place: np.ndarray, own: np.ndarray, low: np.ndarray, high: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a batch that link: both in the same place, and in different blocks if the place is for two blocks."""
    starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    sizes = np.diff(np.append(starts, len(place)))
    found = []
    for start, size in zip(starts[sizes > 32].tolist(), sizes[sizes > 32].tolist()):
        rows = np.arange(start, start + size)
        left, right = rows[own[rows] == low[start]], rows[own[rows] == high[start]]
        linked = unit[left] @ unit[right].T >= min_cosine
        i, j = np.nonzero(np.triu(linked, 1) if low[start] == high[start] else linked)
        found.append((left[i], right[j]))
    # Small places are compared all at once: each row with the next one, the one after it, and so on.
    small = np.repeat(sizes <= 32, sizes)
    for step in range(1, min(32, len(place))):
        i = np.flatnonzero((place[step:] == place[:-step]) & small[step:])
        if not len(i):
            break
        i = i[(low[i] == high[i]) | (own[i] != own[i + step])]
        for part in np.array_split(i, len(i) // 50_000 + 1):
            near = part[np.einsum("ij,ij->i", unit[part], unit[part + step]) >= min_cosine]
            found.append((near, near + step))
    return tuple(np.concatenate([np.empty(0, dtype=np.int64), *side]) for side in zip(*found)) if found else (np.empty(0, dtype=np.int64),) * 2


def _compare(batch: pa.Table, min_cosine: float) -> pa.RecordBatch:
    """Links within the buckets of ``batch``, which has whole buckets.

    Returns, per row, its linked copies and the smallest id it is connected to here.  A
    pair that shares several buckets is counted in the first one only.
    """
    ids, own, low, high, copies, bucket = (batch[c].to_numpy() for c in ("id", "own", "low", "high", "copies", "bucket"))
    place, links, lowest = _places(batch), np.zeros(len(ids), dtype=np.int64), ids.copy()
    lengths = batch["length"].to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        part = batch.take(pa.array(rows)) if len(rows) < len(ids) else batch
        vectors, keys = (part[c].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1) for c in ("embedding", "keys"))
        i, j = _linked_pairs(_unit(vectors.astype(float)), place[rows], own[rows], low[rows], high[rows], min_cosine)
        for a, b in zip(np.array_split(i, len(i) // 50_000 + 1), np.array_split(j, len(j) // 50_000 + 1)):
            shared = np.where((keys[a][:, :, None] == keys[b][:, None, :]).any(axis=2), keys[a], np.iinfo(np.int64).max)
            first = shared.min(axis=1) == bucket[rows[a]]
            np.add.at(links, rows[a[first]], copies[rows[b[first]]])
            np.add.at(links, rows[b[first]], copies[rows[a[first]]])
        i, j, before = rows[i], rows[j], None
        while before is None or (lowest != before).any():
            before = lowest.copy()
            np.minimum.at(lowest, i, before[j])
            np.minimum.at(lowest, j, lowest[i])
    kept = np.flatnonzero((links > 0) | (lowest < ids))
    return pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (ids, links, lowest)], ["id", "links", "lowest"])


def _places(batch: pa.Table) -> np.ndarray:
    """A number for each stretch of rows with the same label, length, bucket and blocks."""
    new = np.zeros(batch.num_rows, dtype=bool)
    for column in ("label", "length", "bucket", "low", "high"):
        codes = batch[column].combine_chunks().dictionary_encode().indices.to_numpy()
        new[1:] |= codes[1:] != codes[:-1]
    return np.cumsum(new)


def _compare_sorted(batches: Iterator[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Compare rows that come sorted by bucket, many buckets at a time; the last one waits until it is whole."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= BATCH_ROWS:
            table = pa.Table.from_batches(waiting)
            place = _places(table)
            whole = int(np.searchsorted(place, place[-1]))
            if whole:
                yield _compare(table.slice(0, whole), min_cosine)
            waiting = table.slice(whole).combine_chunks().to_batches()
    if sum(b.num_rows for b in waiting):
        yield _compare(pa.Table.from_batches(waiting), min_cosine)


def near_duplicates(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``embeddings`` (vec_id, embedding, label).

    Vectors link if their labels are equal and their cosine is at least
    ``min_cosine``.  Vectors that are NULL, empty, zero or hold NULL or non-finite
    components, and those without a label, link with nothing; neither do vectors of
    different lengths.  Equal vectors are compared once and count with all copies.
    Rows that share a vec_id each count and give their own row; an empty table gives none.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding", "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    classes = stored(rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-classes")

    total, shortest = classes.agg(F.count("*"), F.coalesce(F.min(F.size("embedding")), F.lit(1))).first()
    joined = joined_hashes(total, shortest)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                keys = bucket_keys(np.asarray(part.column(1).flatten()).reshape(-1, length).astype(float), joined)
                rows = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel())
                yield pa.RecordBatch.from_arrays([*part.columns, rows], ["id", "embedding", "label", "copies", "keys"])

    types = dict(classes.dtypes)
    schema = f"id long, embedding {types['embedding']}, label {types['label']}, copies long, keys array<long>"
    vectors = stored(classes.select("id", "embedding", "label", "copies").mapInArrow(keyed, schema), "hashed-vectors")
    place = ["label", "length", "bucket"]
    filed = vectors.select("id", "label", F.size("embedding").alias("length"), F.explode(F.array_distinct("keys")).alias("bucket"))
    shared = filed.groupBy(*place).agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK_ROWS)
    members = filed.join(shared, place).withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    # Each block of a crowded bucket meets every other block in a task of its own.
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    members = members.select("id", *place, "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    order = [*place, "low", "high"]
    together = members.join(vectors.select("id", "embedding", "copies", "keys"), "id").repartition(*order).sortWithinPartitions(*order)
    found = stored(together.mapInArrow(lambda batches: _compare_sorted(batches, min_cosine), "id long, links long, lowest long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("lowest < id").select(F.col("id").alias("src"), F.col("lowest").alias("dst")))
    named = classes.join(links, "id", "left").join(components, "id", "left")
    named = named.select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    linked = rows.where(usable).join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionAll(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
