"""Near duplicates by SimHash, found with Golay-code fuzzy hashing.

A 64-bit fingerprint is cut into three segments.  Of two fingerprints that differ
in at most two bits, one segment is equal and the next one (in a circle) differs in
at most one bit.  So keys join an exact segment with a fuzzy hash of the next.

The fuzzy hash uses the perfect binary Golay code of length 23, in which each word
is within three bits of exactly one codeword.  A word is filed under its nearest
codeword.  A word that is three bits away is also looked up under the five
codewords four bits away, because one more bit can move it to any of these.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardscreen.llm.components import connected_components
from cardscreen.llm.corpus import stored, text_slices

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

CODE_LENGTH, CHECK_BITS = 23, 11
GENERATOR = 0b101011100011
#: Low bit and width of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
#: A key with more fingerprints than this is resolved without comparing pairs.
CROWD = 32


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as an unsigned integer; 0 for a text without words."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*[words[k:] for k in range(shingle_words)]))
    hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(s, HASH_SEED) for s in shingles]), dtype=np.uint8).reshape(-1, 8)
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[start : start + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def _remainders(words: np.ndarray) -> np.ndarray:
    """Each 23-bit word modulo the generator polynomial; equal for words that differ by a codeword."""
    rest = words.astype(np.int64)
    for bit in range(CODE_LENGTH - 1, CHECK_BITS - 1, -1):
        rest = rest ^ ((rest >> bit & 1) * (GENERATOR << (bit - CHECK_BITS)))
    return rest


@cache
def _error_patterns() -> np.ndarray:
    """For each remainder the changes that lead to its codewords: the nearest first, then those at four bits if that is at three; -1 fills up."""
    table = np.full((1 << CHECK_BITS, 6), -1, dtype=np.int64)
    used = np.zeros(1 << CHECK_BITS, dtype=int)
    nearest = np.zeros(1 << CHECK_BITS, dtype=int)
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(CODE_LENGTH), weight)])
        for pattern, rest in zip(patterns.tolist(), _remainders(patterns).tolist()):
            if weight < 4:
                nearest[rest] = weight
            if weight < 4 or nearest[rest] == 3:
                table[rest, used[rest]] = pattern
                used[rest] += 1
    return table


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of unsigned fingerprints: row number, key, and whether the fingerprint is filed under it (else only looked up)."""
    parts = [(fingerprints >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    rows, keys, filed = [], [], []
    for k, exact in enumerate(parts):
        fuzzy = parts[(k + 1) % len(parts)]
        patterns = _error_patterns()[_remainders(fuzzy)]
        row, column = np.nonzero(patterns >= 0)
        codeword = (fuzzy[row] ^ patterns[row, column]) >> CHECK_BITS
        rows.append(row)
        keys.append(k << 40 | exact[row] << 12 | codeword)
        filed.append(column == 0)
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(filed)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0)
        rows, keys, filed = golay_keys(prints.to_numpy(zero_copy_only=False).view(np.uint64))
        rows = pa.array(rows)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(filed), prints.take(rows), batch.column(1).take(rows)], ["key", "filed", "print", "id"])


def near_links(prints: DataFrame) -> DataFrame:
    """Links (src, dst) that connect all distinct ``print`` values within MAX_BITS of each other; ``prints`` has print and id.

    Fingerprints that share a key are joined and compared.  Under a crowded key, as
    with thousands of edited copies, pairs are not listed.  There, each fingerprint
    is grouped with those one bit away from a common word, at most 65 to a group:
    two fingerprints share such a word exactly if they differ in at most two bits.
    """
    keyed = prints.select("print", "id").mapInArrow(_keyed, "key long, filed boolean, print long, id long")
    filed = keyed.where("filed").withColumn("members", F.count("*").over(Window.partitionBy("key")))
    few = filed.where(F.col("members") <= CROWD).select("key", F.col("print").alias("other"), F.col("id").alias("src"))
    close = F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= MAX_BITS
    pairs = keyed.join(few, "key").where((F.col("print") < F.col("other")) & close).select("src", F.col("id").alias("dst"))

    crowded = keyed.groupBy("key").agg(F.count_if("filed").alias("members")).where(F.col("members") > CROWD).select("key")
    crowd = keyed.join(crowded, "key", "left_semi").select("print", "id").distinct()
    one_bit = [F.lit(0).cast("long")] + [F.shiftleft(F.lit(1).cast("long"), b) for b in range(64)]
    around = crowd.withColumn("word", F.explode(F.transform(F.array(*one_bit), lambda b: F.col("print").bitwiseXOR(b))))
    grouped = around.select(F.col("id").alias("src"), F.min("id").over(Window.partitionBy("word")).alias("dst"))
    return pairs.unionAll(grouped.where("src <> dst")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id for every row of ``docs`` (doc_id, text).

    Fingerprints link at ``max_bits`` or fewer differing bits, and a
    component is named by its smallest doc_id.  Texts with fewer words than a
    shingle are one shingle; texts without words, NULL included, have fingerprint
    zero and link like any other.  Repeated rows each come back.
    """
    if max_bits != MAX_BITS:
        raise ValueError(f"the keys are made for {MAX_BITS} bits")

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = np.array([fingerprint(t, shingle_words) for t in part.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.view(np.int64))], ["doc_id", "print"])

    rows = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(prints, "doc_id long, print long"), "fingerprints")
    classes = stored(rows.groupBy("print").agg(F.min("doc_id").alias("id")), "fingerprint-classes")
    groups = connected_components(near_links(classes)).withColumnRenamed("id", "_id")
    named = classes.join(groups, classes.id == groups._id, "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return rows.join(named, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
