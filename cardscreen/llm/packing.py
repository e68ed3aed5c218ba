"""Packing documents into training sequences by power-of-two decomposition.

A document's ids, closed by an end id, are cut into pieces whose lengths are
powers of two: as many of the longest as fit, then one for each binary digit
of the rest.  Every piece is a sequence of its own, so no sequence crosses
documents and none needs padding.  Batches are drawn from one length at a
time; ``sequence_id`` numbers the sequences so that equal lengths are adjacent.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscreen.llm.corpus import text_slices
from cardscreen.llm.tokens import encoder

MAX_TOKENS = 2048
END_ID = 1

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"


def binary_lengths(n: int, longest: int) -> list[int]:
    """Powers of two, longest first, that add up to ``n``; none exceeds ``longest``, itself a power of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(longest.bit_length() - 2, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer: str, max_tokens: int = MAX_TOKENS, end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """One row per sequence of ``docs`` (doc_id, text).

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset
    and, if asked for, ``ids`` (little-endian unsigned 32-bit integers).  A NULL
    or empty text is one sequence with the end id.  Repeated rows are packed
    once for each row.  An empty table gives no sequence.
    """
    if max_tokens < 1 or max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer)
        for part in text_slices(batches):
            rows: list[tuple] = []
            for doc_id, ids in zip(part.column(0).to_pylist(), tokens.encode(part.column(1).to_pylist())):
                ids += end
                start, total = 0, len(ids) // 4
                for length in binary_lengths(total, max_tokens):
                    piece = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, start, length, zlib.crc32(piece), total, piece if with_ids else None))
                    start += length
            types = [pa.int64()] * 5 + [pa.binary()]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, _PIECES)
    bucket = F.log2("length").cast("long")
    out = pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        # The length's exponent stands above Spark's row number, which takes 59 bits for up to 2^26 partitions.
        (F.shiftleft(bucket, 59) + F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        "ids",
    )
    return out if with_ids else out.drop("ids")


def write_by_length(sequences: DataFrame, path: str) -> None:
    """Write sequences into one folder per length, from which equal-length batches are read."""
    sequences.write.partitionBy("length").parquet(path)
