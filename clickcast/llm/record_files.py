"""Token sequences as length-delimited binary records, with a separate offset index.

A record file holds frames back to back::

    uint32 payload bytes | masked CRC-32 of those 4 bytes | payload | masked CRC-32 of the payload

and a payload is one byte for the id width (2 or 4), one for whether the row has an id, the row's
id as int64, and the token ids; all numbers are little-endian. Widths follow the vocabulary size.
Checksums are rotated and offset ("masked"), so that a record that itself holds records stays safe.

Files are written by Spark tasks through ``pyarrow.fs`` to any store it knows. Every attempt
writes a file of its own name, and the index, an ordinary Parquet table, names only the files of
tasks that finished: what a lost executor leaves behind is never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcast.llm.tables import stored
from clickcast.llm.tokens import word_encoder
from clickcast.llm.words import text_chunks
from clickcast.session import work_folder

INDEX_SCHEMA = "part int, file string, offset long, bytes long, doc_id long"
RECORD_SCHEMA = "part int, file string, offset long, doc_id long, n_tokens long, ids binary"
#: Schemes of the paths that Spark and ``pyarrow.fs`` both know, with the latter's name for them.
STORES = {"file": "file", "hdfs": "hdfs", "viewfs": "viewfs", "s3": "s3", "s3a": "s3", "s3n": "s3", "gs": "gs"}
_HEAD = struct.Struct("<II")
_ROW = struct.Struct("<BBq")


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray, width: int) -> bytes:
    """One framed record."""
    payload = _ROW.pack(width, doc_id is not None, doc_id or 0) + ids.astype(f"<u{width}").tobytes()
    size = struct.pack("<I", len(payload))
    return size + struct.pack("<I", masked_crc(size)) + payload + struct.pack("<I", masked_crc(payload))


def parse_frame(data: bytes) -> tuple[int | None, np.ndarray]:
    """The id and token ids of one framed record; ValueError when a checksum disagrees."""
    size, check = _HEAD.unpack_from(data)
    payload = data[8:8 + size]
    if check != masked_crc(data[:4]) or data[8 + size:12 + size] != struct.pack("<I", masked_crc(payload)):
        raise ValueError("damaged record")
    width, has_id, doc_id = _ROW.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(payload, f"<u{width}", offset=_ROW.size)


def store_uri(path: str) -> str:
    """``path``, a URI or an absolute path as Spark knows it, as a URI that ``pyarrow.fs`` opens.

    ValueError for stores that tasks cannot write to, so that a job fails before its first task.
    """
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return f"file://{path}"
    if scheme not in STORES:
        raise ValueError(f"binary files cannot be written to {scheme}: folders; use one of {', '.join(STORES)}")
    return f"{STORES[scheme]}:{rest}"


def store_of(path: str):
    """The file system and the path in it that ``path`` names."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(store_uri(path))


def write_token_records(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode every whole text, end it with ``end_id``, write record files, return their index.

    Files follow ascending ``doc_id`` (nulls first): file order is ``part``, then ``offset``. Null
    texts count as empty and give a record with the end id alone. Repeated rows each get a record.
    """
    folder = folder or work_folder(docs.sparkSession, "token-records")
    store_uri(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        store, root = store_of(folder)
        store.create_dir(root)
        name, offset, out = f"part-{part:05d}-{uuid.uuid4().hex}.records", 0, None
        for chunk in text_chunks(batches):
            out = out or store.open_output_stream(f"{root}/{name}")
            ids, bounds = encoder.encode(chunk.column("text"))
            rows = chunk.column("doc_id").to_pylist()
            frames = [frame(row, np.append(ids[bounds[i]:bounds[i + 1]], end_id), width) for i, row in enumerate(rows)]
            sizes = np.fromiter(map(len, frames), np.int64, len(frames))
            out.write(b"".join(frames))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(rows), part, np.int32)), pa.array([name] * len(rows)),
                pa.array(offset + np.cumsum(sizes) - sizes), pa.array(sizes), chunk.column("doc_id"),
            ], names=["part", "file", "offset", "bytes", "doc_id"])
            offset += int(sizes.sum())
        if out:
            out.close()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id")
    index = ordered.sortWithinPartitions("doc_id").mapInArrow(write, INDEX_SCHEMA)
    return stored(index.withColumn("file", F.concat(F.lit(folder + "/"), "file")), "token-index")


def read_token_records(index: DataFrame) -> DataFrame:
    """The records that rows of an index point to, in the rows' order: any subset, any order."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opened, source = None, None
        for rows in frames:
            for at in range(0, len(rows), 500):
                some, records = rows.iloc[at:at + 500], []
                for file, offset, size in zip(some["file"], some["offset"], some["bytes"]):
                    if file != opened:
                        store, path = store_of(file)
                        opened, source = file, store.open_input_file(path)
                    records.append(parse_frame(source.read_at(size, offset)))
                yield pd.DataFrame({
                    "part": some["part"].to_numpy(), "file": some["file"].to_numpy(), "offset": some["offset"].to_numpy(),
                    "doc_id": pd.array([doc for doc, _ in records], dtype="Int64"),
                    "n_tokens": [len(ids) for _, ids in records],
                    "ids": [ids.astype("<u4").tobytes() for _, ids in records],
                })

    return index.select("part", "file", "offset", "bytes").mapInPandas(read, RECORD_SCHEMA)


def with_token_starts(records: DataFrame) -> DataFrame:
    """Add ``start``: the ids of all records before each one, over all files in order.

    Takes one sum per file first, so that only file totals (not rows) meet in one task.
    """
    totals = records.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("part").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    return (records.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .join(bases, "part").withColumn("start", F.col("base") + F.col("inside")).drop("base", "inside"))
