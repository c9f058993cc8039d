"""Token ids of documents in seekable zstandard files.

Each file holds one independent zstandard frame per document (its ids as
little-endian unsigned 32-bit integers), a frame with the document ids, and a
trailing seek table in the public seekable layout: for each frame its
compressed size, its size, and a checksum.  Any zstandard tool can unpack such
a file, and a reader that wants a few documents reads and unpacks only theirs.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsim.llm.tables import documents, fresh_folder, stored, texts
from reelsim.llm.tokens import ID_DTYPE, default_tokenizer, encoder, read_tokenizer

END_ID = 2
LEVEL = 3
ENCODED_AT_ONCE = 256

# The seekable layout's constants.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
WITH_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")

# Stands for a null document id in a file.
NO_ID = np.iinfo(np.int64).min

FILES = "part int, path string, n_docs bigint, n_tokens bigint"
FILES_ARROW = pa.schema(
    [("part", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]
)
CONTENTS = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes one file, document after document."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        system.create_dir(name.rsplit("/", 1)[0], recursive=True)
        self.file = system.open_output_stream(name, compression=None)
        self.zstd = zstandard.ZstdCompressor(level=LEVEL)
        self.entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int] = []
        self.n_tokens = 0

    def _frame(self, data: bytes) -> None:
        packed = self.zstd.compress(data)
        self.file.write(packed)
        self.entries.append((len(packed), len(data), _checksum(data)))

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._frame(ids)
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.n_tokens += len(ids) // ID_DTYPE.itemsize

    def close(self) -> None:
        self._frame(np.array(self.doc_ids, "<i8").tobytes())
        table = np.array(self.entries, ENTRY).tobytes()
        footer = FOOTER.pack(len(self.entries), WITH_CHECKSUMS, SEEKABLE_MAGIC)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)))
        self.file.write(table + footer)
        self.file.close()


class TokenFileReader:
    """Reads documents of one file by position or by id."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.path, self.file = path, system.open_input_file(name)
        end = self.file.size()
        n, _, magic = FOOTER.unpack(self.file.read_at(FOOTER.size, end - FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        at = end - FOOTER.size - n * ENTRY.itemsize
        self.entries = np.frombuffer(self.file.read_at(n * ENTRY.itemsize, at), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        self.zstd = zstandard.ZstdDecompressor()
        self.doc_ids = np.frombuffer(self._frame(n - 1), "<i8")

    def _frame(self, k: int) -> bytes:
        packed = self.file.read_at(int(self.entries["packed"][k]), int(self.starts[k]))
        data = self.zstd.decompress(packed)
        if _checksum(data) != self.entries["checksum"][k]:
            raise ValueError(f"frame {k} of {self.path} is damaged")
        return data

    def __iter__(self) -> Iterator[tuple[int | None, bytes]]:
        for k, doc_id in enumerate(self.doc_ids.tolist()):
            yield (None if doc_id == NO_ID else doc_id), self._frame(k)

    def documents(self, wanted: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
        """The ids of the wanted documents; no other frame is read."""
        for k in np.flatnonzero(np.isin(self.doc_ids, list(wanted))):
            yield int(self.doc_ids[k]), np.frombuffer(self._frame(k), ID_DTYPE)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID,
    order: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Encode every text and write the ids in ascending order of the columns
    ``order``.

    Returns one row per file.  Null texts count as empty and consist of the
    end id alone; rows that share a place are all written, ordered by text; nulls
    come first.  An attempt that is repeated writes a file of its own, and
    only files of finished attempts are listed.  No rows give no files."""
    tokenizer = read_tokenizer(tokenizer_path)
    end = np.array([end_id], ID_DTYPE).tobytes()

    def write(batches):
        encode, part = encoder(tokenizer).encode, TaskContext.get().partitionId()
        out, path = None, f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.zst"
        for batch in batches:
            for at in range(0, batch.num_rows, ENCODED_AT_ONCE):
                rows = batch.slice(at, ENCODED_AT_ONCE)
                out = out or TokenFileWriter(path)
                for doc_id, ids in zip(rows[0].to_pylist(), encode(rows[1].to_pylist())):
                    out.add(doc_id, ids + end)
        if out:
            out.close()
            row = {"part": part, "path": path, "n_docs": len(out.doc_ids), "n_tokens": out.n_tokens}
            yield pa.RecordBatch.from_pylist([row], FILES_ARROW)

    ordered = texts(docs, *order).repartitionByRange(*order).sortWithinPartitions(*order, "text")
    return stored(ordered.select("doc_id", "text").mapInArrow(write, FILES), "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the listed files: its id, the number of ids
    before it, its number of ids, and the CRC-32 of its ids.  Each file is
    read by one task; the running start needs only the list of files."""

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                start, found = row["base"], []
                for doc_id, ids in TokenFileReader(row["path"]):
                    n = len(ids) // ID_DTYPE.itemsize
                    found.append((doc_id, start, n, zlib.crc32(ids)))
                    start += n
                columns = [pa.array(column, pa.int64()) for column in zip(*found)]
                yield pa.RecordBatch.from_arrays(
                    columns, ["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    based = files.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return based.repartition(max(1, files.count())).mapInArrow(read, CONTENTS)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and account for them from the files."""
    folder = fresh_folder(spark, "token-files")
    files = write_token_files(documents(spark, tables_dir), folder, default_tokenizer())
    return read_token_files(files)
