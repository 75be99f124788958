"""Web archives: WARC files of page captures and a globally ordered capture index.

Each writing task sorts its captures by URL key and time and writes one archive, a gzip member per
record. Reading an archive back gives its captures as a sorted run. The runs are dealt out by key
range, and each range merges its slices of all runs with a loser tree; the ranges in a row are the
histories of all URLs in order. Equal payloads are stored once: later captures become revisits.

Archives go through ``pyarrow.fs`` to any store it knows. The table of archives names only the
files of tasks that finished, so leftovers of lost executors are never read.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.llm.record_files import store_of, store_uri
from clickcast.llm.tables import stored
from clickcast.llm.words import text_chunks
from clickcast.session import work_folder

#: Smaller payloads are always stored in full.
LEAST_SHARED_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE_SCHEMA = ("url_key string, captured_at long, page_id long, payload_bytes long, payload_digest string, "
                  "record_type string, refers_to long, file string, offset long")


def url_key(url: Column) -> Column:
    """A URL as archives sort it: host labels from the top level down, then path and query, lower-case."""
    url = F.lower(F.coalesce(url, F.lit("")))
    host = F.regexp_replace(F.regexp_extract(url, r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)", 1), r"^www\d*\.", "")
    rest = F.regexp_extract(url, r"^(?:[a-z][a-z0-9+.-]*://[^/?#]*)?([^#]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def warc_record(row: dict) -> bytes:
    """One capture as a gzip member: a response with its payload, or a revisit without."""
    payload = (row["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["record_type"] == "revisit"
    block = http if revisit else http + payload
    time = datetime.fromtimestamp(row["captured_at"], timezone.utc)
    head = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": _name(row["page_id"]),
        "WARC-Date": f"{time:%Y-%m-%dT%H:%M:%SZ}", "WARC-Target-URI": quote(row["url"] or "", safe=":/?#[]@!$&'()*+,;=%"),
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}", "X-URL-Key": quote(row["url_key"], safe=":/?[]@!$&'()*+,;="),
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    if revisit:
        head |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _name(row["refers_to"])}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def read_records(data) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and blocks of an uncompressed archive stream."""
    while version := data.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        head = {}
        while line := data.readline().strip():
            name, _, value = line.decode().partition(":")
            head[name] = value.strip()
        yield head, data.read(int(head["Content-Length"]))
        data.read(4)


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` (``page_id, url, html, captured_at``, the last in seconds since 1970) as WARC
    files; returns ``file, records``. Null html counts as an empty payload.

    Of records with equal payloads of at least LEAST_SHARED_BYTES the one with the smallest
    ``page_id`` is the response and the others revisit it. Rows that repeat that id are all responses.
    """
    folder = folder or work_folder(pages.sparkSession, "archives")
    store_uri(folder)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"), F.col("captured_at").cast("long"),
        url_key(F.col("url")).alias("url_key"), F.sha2(html.cast("binary"), 256).alias("payload_digest"))
    shared = rows.where(F.octet_length("html") >= LEAST_SHARED_BYTES).groupBy("payload_digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to"))
    records = rows.join(stored(shared, "shared-payloads"), "payload_digest", "left").withColumns({
        "record_type": F.when(again, "revisit").otherwise("response"), "refers_to": F.when(again, F.col("refers_to"))})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = store_of(folder)
        store.create_dir(root)
        name, out, n = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz", None, 0
        for chunk in text_chunks(batches, "html"):
            out = out or store.open_output_stream(f"{root}/{name}", compression=None)
            for row in chunk.to_pylist():
                out.write(warc_record(row))
            n += chunk.num_rows
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([n])], names=["file", "records"])

    ordered = records.sortWithinPartitions("url_key", "captured_at", "page_id")
    return stored(ordered.mapInArrow(write, "file string, records long"), "archive-files")


def read_archives(files: DataFrame) -> DataFrame:
    """The captures of the archives in ``files`` (``file``), each archive's in its own order.

    Payload digests are worked out again from what is stored; ValueError if one disagrees.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for file in (file for batch in batches for file in batch["file"]):
            store, path = store_of(file)
            with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as data:
                rows = []
                for number, (head, block) in enumerate(read_records(data)):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
                    if head["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record {number} of {file}")
                    size = int(http.rpartition(b"Content-Length:")[2])
                    time = datetime.strptime(head["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc)
                    refers = head.get("WARC-Refers-To")
                    rows.append((head["X-URL-Key"], int(time.timestamp()), _page(head["WARC-Record-ID"]), size, digest,
                                 head["WARC-Type"], _page(refers) if refers else None, file, number))
                    if len(rows) == 5000:
                        yield _captures(rows)
                        rows = []
                yield _captures(rows)

    # a task per archive, however small the table that names them
    return files.select("file").repartition(max(1, files.count()), "file").mapInPandas(read, CAPTURE_SCHEMA)


def _captures(rows: list[tuple]) -> pd.DataFrame:
    names = [field.split()[0] for field in CAPTURE_SCHEMA.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})


def merge_runs(runs: list[list]) -> Iterator[tuple[int, int]]:
    """(run, place) of all items of the sorted ``runs`` in global order; ties go to the earlier run.

    A loser tree: each inner node remembers the run that lost there, so the next item replays one
    path from its leaf to the root.
    """
    k, places = len(runs), [0] * len(runs)
    done = (1,)  # after every key, which are wrapped as (0, key, run)
    heads = [(0, run[0], i) if run else done for i, run in enumerate(runs)]
    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if heads[a] <= heads[b] else (b, a)
    top = winners[1] if k > 1 else 0
    while k and heads[top] is not done:
        yield top, places[top]
        places[top] += 1
        run = runs[top]
        heads[top] = (0, run[places[top]], top) if places[top] < len(run) else done
        node = (top + k) // 2
        while node:
            if heads[losers[node]] < heads[top]:
                losers[node], top = top, losers[node]
            node //= 2


def merge_captures(captures: DataFrame) -> DataFrame:
    """All ``captures`` in global order of URL key, time and page: ``part``, then ``place``."""

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([_captures([]), *batches], ignore_index=True)
        keys = list(zip(rows["url_key"], rows["captured_at"], rows["page_id"].fillna(-1)))
        # a slice comes sorted, unless its run was read in parts; then sorting joins these
        runs = [sorted(own, key=keys.__getitem__) for own in rows.groupby("file").indices.values()]
        order = [runs[run][place] for run, place in merge_runs([[keys[i] for i in run] for run in runs])]
        merged = rows.iloc[order].assign(part=TaskContext.get().partitionId(), place=np.arange(len(order)))
        for at in range(0, len(merged), 10_000):
            yield merged.iloc[at:at + 10_000]

    ranges = captures.repartitionByRange("url_key", "captured_at", "page_id")
    return ranges.mapInPandas(merge, f"{CAPTURE_SCHEMA}, part int, place long")
