"""Token ids of a corpus in binary files that give access to single documents.

A file is a sequence of zstandard frames, one per document, each with its own
checksum, in ascending order of document id.  Two skippable frames end it: the
documents' ids, and a seek table with every frame's compressed and decompressed
size and checksum (the layout of zstandard's seekable format).  A reader loads
the two tables and decompresses only the documents it wants.  Any zstandard
tool can also decompress the whole file.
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
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtrail.llm.tokens import token_ids
from logtrail.session import materialize

IDS_FRAME, SEEK_FRAME, SEEK_FOOTER = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_NO_ID = -(2**63)
_FILES = "file string, first_id bigint, last_id bigint, documents bigint, tokens bigint"
_DOCS = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = 0) -> DataFrame:
    """Write every text's ids, each followed by ``end_id``, and return the table of files.

    ``path`` is a folder that all executors reach, as a URI or absolute path.
    Null and empty texts have the end id alone; null document ids come first.
    Files get new names, so a task that is run again leaves an unused file
    behind rather than a broken one; the returned table lists those that count:
    ``file``, ``first_id``, ``last_id``, ``documents``, ``tokens`` and ``start``, the
    ids in all files before.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((d, t) for b in batches for d, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        first = next(rows, None)
        if first is None:
            return
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        name = f"{folder}/{uuid.uuid4().hex}.tokens.zst"
        found, tokens = [], 0
        packer = zstandard.ZstdCompressor(level=1, write_checksum=True)
        entries = []
        with store.open_output_stream(name, compression=None) as out:
            for doc, text in _chain(first, rows):
                ids = token_ids(text, tokenizer_file, end_id)
                frame = packer.compress(ids)
                out.write(frame)
                entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
                found.append(_NO_ID if doc is None else doc)
                tokens += len(ids) // 4
            listed = packer.compress(np.array(found, "<i8").tobytes())
            out.write(struct.pack("<II", IDS_FRAME, len(listed)) + listed)
            table = np.array(entries, _ENTRY).tobytes() + struct.pack("<IBI", len(entries), 0x80, SEEK_FOOTER)
            out.write(struct.pack("<II", SEEK_FRAME, len(table)) + table)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name]), *(pa.array([v], pa.int64()) for v in (found[0], found[-1], len(found), tokens))],
            names=["file", "first_id", "last_id", "documents", "tokens"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    files = materialize(texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(write, _FILES), "token-files")
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _chain(first: tuple, rest: Iterable[tuple]) -> Iterator[tuple]:
    yield first
    yield from rest


def read_token_files(spark: SparkSession, files: DataFrame, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """Documents from the files that ``write_token_files`` listed, all or those with the given ids.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers).  A frame that fails its
    checksum is an error.
    """
    wanted = None if doc_ids is None else np.array(sorted(set(doc_ids)), dtype=np.int64)
    if wanted is not None:
        files = files.filter(F.lit(False)) if not len(wanted) else files.filter(
            (F.col("last_id") >= int(wanted[0])) & (F.col("first_id") <= int(wanted[-1])))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(path)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_file(name) as source:
                    yield from _documents(source, start, wanted)

    spread = files.select("file", "start").repartition(spark.sparkContext.defaultParallelism * 4, "file")
    return spread.mapInArrow(read, _DOCS)


def _documents(source: pa.NativeFile, start: int, wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    ids, table = _tables(source)
    places = np.concatenate([[0], np.cumsum(table["packed"], dtype=np.int64)])
    starts = start + np.concatenate([[0], np.cumsum(table["size"] // 4, dtype=np.int64)])
    chosen = range(len(ids)) if wanted is None else np.flatnonzero(np.isin(ids, wanted))
    unpacker, rows, held = zstandard.ZstdDecompressor(), [], 0
    for i in chosen:
        if source.tell() != places[i]:
            source.seek(int(places[i]))
        tokens = unpacker.decompress(source.read(int(table["packed"][i])))
        if xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF != table["checksum"][i]:
            raise ValueError(f"document {ids[i]} fails its checksum")
        rows.append((None if ids[i] == _NO_ID else int(ids[i]), int(starts[i]), len(tokens) // 4, tokens))
        held += len(tokens)
        if held >= 8_000_000:
            yield _batch(rows)
            rows, held = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["doc_id", "start", "n_tokens", "ids"])


def _tables(source: pa.NativeFile) -> tuple[np.ndarray, np.ndarray]:
    """The document ids and the seek table at the file's end."""
    size = source.size()
    source.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEK_FOOTER:
        raise ValueError("not a token file, or cut short")
    seek = size - 9 - count * _ENTRY.itemsize
    source.seek(seek)
    table = np.frombuffer(source.read(count * _ENTRY.itemsize), _ENTRY)
    listed = int(table["packed"].sum(dtype=np.int64))
    source.seek(listed)
    magic, length = struct.unpack("<II", source.read(8))
    if magic != IDS_FRAME or listed + 8 + length != seek - 8:
        raise ValueError("the tables of the token file don't fit its frames")
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(source.read(length)), "<i8"), table


def tokens_crc32(ids: bytes) -> int:
    """Checksum of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids)
