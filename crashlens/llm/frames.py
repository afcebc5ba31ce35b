"""Token files that readers can open at any document.

A file holds the documents of one range of ``doc_id``, in ascending order:

* one independent zstandard frame per document with its token ids, little-endian;
* a skippable frame with the number of bytes of an id (2 or 4), then each document's id as a signed
  64-bit integer (the smallest one for NULL);
* a trailing seek table in the layout of the zstandard seekable format: a skippable frame with each frame's
  compressed size, size and checksum (the low 32 bits of its XXH64), then the number of frames,
  a descriptor byte and a magic number.

A reader takes the tables at the end of the file and decompresses only the documents asked for.

Tasks write under names of their own and report them; the ``manifest`` table beside the files lists those
of the tasks that succeeded. Files that a lost executor left behind are never read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.subwords import BatchFunction, texts_of

DOCUMENTS_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
NO_ID = -(1 << 63)
ENTRY = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
#: Bytes of token ids that a reading task passes on at a time.
READ_BYTES = 8_000_000


class ChecksumError(ValueError):
    """A frame's content does not match the checksum in the seek table."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Writes one file of documents to an open stream."""

    def __init__(self, stream, id_bytes: int, level: int = 3):
        self.stream, self.id_bytes = stream, id_bytes
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        data = ids if self.id_bytes == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()
        frame = self.compressor.compress(data)
        self.stream.write(frame)
        self.entries.append((len(frame), len(data), _checksum(data)))
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)

    def close(self) -> None:
        index = bytes([self.id_bytes]) + np.array(self.doc_ids, "<i8").tobytes()
        self.stream.write(struct.pack("<II", DOCUMENTS_MAGIC, len(index)) + index)
        table = np.array(self.entries, ENTRY).tobytes()
        footer = struct.pack("<IBI", len(self.entries), CHECKSUM_FLAG, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.stream.close()


class FrameReader:
    """Reads documents of one file, given open for random access."""

    def __init__(self, file):
        self.file = file
        end = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the file has no seek table")
        table = end - 9 - count * ENTRY.itemsize
        self.entries = np.frombuffer(file.read_at(count * ENTRY.itemsize, table), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["compressed"], dtype=np.int64)])
        index = file.read_at(1 + 8 * count, int(self.starts[-1]) + 8)
        self.id_bytes = index[0]
        self.doc_ids = np.frombuffer(index, "<i8", offset=1)
        self.decompressor = zstandard.ZstdDecompressor()

    def find(self, doc_id: int) -> list[int]:
        """The positions of a document's frames; more than one if the id was written repeatedly."""
        first, last = np.searchsorted(self.doc_ids, [doc_id, doc_id + 1])
        return list(range(first, last))

    def read(self, position: int) -> bytes:
        """The token ids in the frame at ``position``, four bytes each."""
        entry = self.entries[position]
        frame = self.file.read_at(int(entry["compressed"]), int(self.starts[position]))
        data = self.decompressor.decompress(frame, max_output_size=int(entry["size"]))
        if _checksum(data) != entry["checksum"]:
            raise ChecksumError(f"frame {position} is damaged")
        return data if self.id_bytes == 4 else np.frombuffer(data, "<u2").astype("<u4").tobytes()


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path)


def write_frames(
    tokens: DataFrame, folder: str, largest_id: int = (1 << 32) - 1, tokenize: BatchFunction | None = None
) -> None:
    """Writes ``(doc_id, token_ids)`` rows to files in the new ``folder``, which all executors must share.

    Each partition becomes one file, so ``tokens`` must be partitioned by ranges of ``doc_id`` and sorted by
    it within each (``repartitionByRange`` and ``sortWithinPartitions``). Ids take two bytes
    when ``largest_id`` allows it. With ``tokenize`` (see :func:`crashlens.llm.subwords.word_tokens`), ``tokens`` holds
    ``(doc_id, text)`` instead.

    NULL ids count as no tokens. A NULL ``doc_id`` comes first; repeated rows are all written. An empty input
    writes an empty manifest. Other columns are ignored.
    """
    id_bytes = 2 if largest_id < 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, name, total = None, f"{uuid.uuid4().hex}.zst", 0
        for batch in tokenize(batches) if tokenize else batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if writer is None:
                    system, path = _open(f"{folder}/{name}")
                    system.create_dir(path.rpartition("/")[0], recursive=True)
                    writer = FrameWriter(system.open_output_stream(path, compression=None), id_bytes)
                data = ids.as_py() or b""
                total += len(data) // 4
                writer.add(doc_id, data)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict(
                {"file": [name], "place": pa.array([TaskContext.get().partitionId()], pa.int64()),
                 "documents": pa.array([len(writer.doc_ids)], pa.int64()), "tokens": pa.array([total], pa.int64())}
            )

    rows = texts_of(tokens) if tokenize else tokens.select("doc_id", "token_ids")
    rows.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        write, "file string, place long, documents long, tokens long"
    ).write.parquet(f"{folder}/manifest")


def read_frames(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, token_ids)`` of every document in ``folder``.

    ``start`` is the number of tokens of all documents before it. Each file is read by one task.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = manifest.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                system, path = _open(f"{folder}/{name}")
                with system.open_input_file(path) as file:
                    yield from _rows(FrameReader(file), start)

    return files.repartition(max(1, manifest.count())).mapInArrow(read, "doc_id long, start long, token_ids binary")


def _rows(reader: FrameReader, start: int) -> Iterator[pa.RecordBatch]:
    def batch(rows: Iterable[tuple]) -> pa.RecordBatch:
        doc_ids, starts, ids = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())],
            names=["doc_id", "start", "token_ids"],
        )

    rows, size = [], 0
    for position, doc_id in enumerate(reader.doc_ids.tolist()):
        ids = reader.read(position)
        rows.append((None if doc_id == NO_ID else doc_id, start, ids))
        start += len(ids) // 4
        size += len(ids)
        if size >= READ_BYTES:
            yield batch(rows)
            rows, size = [], 0
    if rows:
        yield batch(rows)
