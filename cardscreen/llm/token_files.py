"""Token ids in seekable Zstandard files.

A file holds one independent Zstandard frame per document (its ids as
little-endian unsigned 32-bit integers), a skippable frame with the documents'
ids, and a seek table in the Zstandard seekable format: per frame its compressed
size, its content's size and the low half of the content's XXH64.  A reader
fetches the table and then only the frames it wants.

``manifest`` lists the files of finished tasks.  Files of lost or repeated
attempts have names of their own and are never listed.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardscreen.llm.corpus import SLICE_BYTES, text_slices
from cardscreen.llm.tokens import encoder

END_ID = 2
SKIPPABLE_MAGIC, TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
WITH_CHECKSUMS = 0x80
#: Documents that a reading task handles at once, unless they are long.
SLICE_DOCUMENTS = 10_000

_MANIFEST = "file string, first_doc_id long, documents long, tokens long"


def _checksum(content: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class TokenFileWriter:
    """Appends documents to one open binary stream; ``close`` adds the index and the seek table."""

    def __init__(self, stream, level: int = 1):
        import zstandard

        self.stream, self.packer = stream, zstandard.ZstdCompressor(level=level)
        self.doc_ids: list[int | None] = []
        self.table: list[bytes] = []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.packer.compress(ids)
        self.stream.write(frame)
        self.table.append(struct.pack("<III", len(frame), len(ids), _checksum(ids)))
        self.doc_ids.append(doc_id)
        self.tokens += len(ids) // 4

    def close(self) -> None:
        index = pa.array(self.doc_ids, pa.int64())
        valid = np.packbits(index.is_valid().to_numpy(zero_copy_only=False)).tobytes()
        content = index.fill_null(0).to_numpy().astype("<i8").tobytes() + valid
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(content)) + content)
        entries = [*self.table, struct.pack("<III", len(content) + 8, 0, _checksum(b""))]
        body = b"".join(entries) + struct.pack("<IBI", len(entries), WITH_CHECKSUMS, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", TABLE_MAGIC, len(body)) + body)
        self.stream.close()


class TokenFileReader:
    """Random access to the documents of one file through its seek table."""

    def __init__(self, file):
        import zstandard

        self.file, self.unpacker = file, zstandard.ZstdDecompressor()
        size = file.size()
        file.seek(size - 9)
        entries, flags, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE_MAGIC or flags != WITH_CHECKSUMS:
            raise ValueError("not a seekable token file")
        file.seek(size - 9 - 12 * entries)
        table = np.frombuffer(file.read(12 * entries), dtype="<u4").reshape(entries, 3)
        self.sizes, self.checksums = table[:-1, 1], table[:-1, 2]
        self.offsets = np.concatenate([[0], np.cumsum(table[:, 0], dtype=np.int64)])
        n = entries - 1
        file.seek(int(self.offsets[n]) + 8)
        index = file.read(int(table[-1, 0]) - 8)
        valid = np.unpackbits(np.frombuffer(index[8 * n :], dtype=np.uint8), count=n).astype(bool)
        self.doc_ids = pa.array(np.frombuffer(index[: 8 * n], dtype="<i8"), mask=~valid)

    def slices(self) -> Iterator[tuple[int, int]]:
        """First and last position (exclusive) of stretches of documents that hold about SLICE_BYTES of ids at most."""
        ends = np.cumsum(self.sizes, dtype=np.int64)
        first = 0
        while first < len(ends):
            last = int(np.searchsorted(ends, ends[first] - int(self.sizes[first]) + SLICE_BYTES, side="right"))
            last = min(max(last, first + 1), first + SLICE_DOCUMENTS)
            yield first, last
            first = last

    def read(self, position: int) -> bytes:
        """The ids of the document at ``position``; fails if their checksum does not hold."""
        self.file.seek(int(self.offsets[position]))
        frame = self.file.read(int(self.offsets[position + 1] - self.offsets[position]))
        ids = self.unpacker.decompress(frame, max_output_size=int(self.sizes[position]))
        if _checksum(ids) != self.checksums[position]:
            raise ValueError(f"checksum of frame {position} does not hold")
        return ids


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) and write them in ascending doc_id order below ``path``.

    ``path`` is a new folder that all executors reach, in any store that
    ``pyarrow.fs`` opens.  A NULL text is empty and a NULL id comes first.  Each
    task holds one slice of texts at a time and writes one file.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, out, file = encoder(tokenizer), None, ""
        for part in text_slices(batches):
            if out is None:
                fs, root = pyarrow.fs.FileSystem.from_uri(path)
                file = f"{uuid.uuid4().hex}.zst"
                out = TokenFileWriter(fs.open_output_stream(f"{root}/{file}", compression=None))
            for doc_id, ids in zip(part.column(0).to_pylist(), tokens.encode(part.column(1).to_pylist())):
                out.add(doc_id, ids + end)
        if out is not None:
            out.close()
            row = [[file], [out.doc_ids[0]], [len(out.doc_ids)], [out.tokens]]
            types = [pa.string()] + [pa.int64()] * 3
            names = ["file", "first_doc_id", "documents", "tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], names)

    fs, root = pyarrow.fs.FileSystem.from_uri(path)
    fs.create_dir(root, recursive=True)
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(write, _MANIFEST).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every document below ``path``: doc_id, start, n_tokens, ids_crc32 and, if asked for, ids.

    ``start`` counts the ids of all documents before it.
    """
    manifest = spark.read.schema(_MANIFEST).parquet(f"{path}/manifest")
    # One row per file: a single task can number them.
    before = Window.orderBy(F.col("first_doc_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(path)
        for batch in batches:
            for file, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with fs.open_input_file(f"{root}/{file}") as opened:
                    reader = TokenFileReader(opened)
                    for first, last in reader.slices():
                        doc_ids = reader.doc_ids.slice(first, last - first)
                        contents = [reader.read(position) for position in range(first, last)]
                        counts = np.array([len(c) // 4 for c in contents])
                        starts = start + np.cumsum(counts) - counts
                        start += int(counts.sum())
                        columns = [doc_ids, pa.array(starts), pa.array(counts), pa.array([zlib.crc32(c) for c in contents], pa.int64())]
                        columns.append(pa.array(contents if with_ids else [None] * len(contents), pa.binary()))
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    # A number of partitions keeps adaptive execution from reading all files in one task.
    spread = files.repartition(max(1, manifest.count()))
    out = spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
    return out if with_ids else out.drop("ids")
