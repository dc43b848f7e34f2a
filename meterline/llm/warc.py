"""Write web pages to WARC archives and read them back in splits.

Archives are plain WARC 1.1. A page whose payload equals that of another page is stored once;
the others are ``revisit`` records that name it. To read one large archive with many tasks, each
task scans its own byte range for record heads and notes, for each, where the chain of record
lengths leaves the range. A text that merely looks like a record head inside a payload yields
such a note too, but no chain from the start of the file ever reaches it: pointer jumping over
the notes keeps only the true first record of each range, and reading starts there.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.storage import stored

MAGIC = b"WARC/1.1\r\n"
_AHEAD = 1 << 16  # bytes read beyond a split for its last record's head; longer heads are read on
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELD = re.compile(rb"([A-Za-z-]+): ?([^\r\n]*)\r\n")
_HEAD = re.compile(rb"WARC/1\.1\r\n((?:[A-Za-z-]+:[^\r\n]*+\r\n)++)\r\n")
_CUT_HEAD = re.compile(rb"WARC/1\.1\r\n(?:[A-Za-z-]+:[^\r\n]*+\r\n)*+(?:[A-Za-z-]*|[A-Za-z-]+:[^\r\n]*+\r?|\r)\Z")
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One record. With ``original`` it is a revisit, which keeps the payload's length and digest only."""
    fields = {
        "WARC-Type": "revisit" if original is not None else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url is not None else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Payload-Length": len(payload),
        "WARC-Refers-To": f"<urn:page:{original}>" if original is not None else None,
        "WARC-Profile": _SAME_PAYLOAD if original is not None else None,
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP if original is not None else _HTTP + payload
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return MAGIC + head.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"


def parse_head(data: bytes, at: int) -> tuple[dict[bytes, bytes], int, int] | None:
    """Fields, start of the block and start of the next record; None if no whole record head is there."""
    head = _HEAD.match(data, at)
    fields = dict(_FIELD.findall(head[1])) if head else {}
    length = fields.get(b"Content-Length", b"")
    return (fields, head.end(), head.end() + 4 + int(length)) if length.isdigit() and len(length) < 19 else None


def read_split(source: pa.NativeFile, begin: int, size: int) -> bytes:
    """``size`` bytes from ``begin`` on, and as much more as the last record head that starts there needs."""
    source.seek(begin)
    data = source.read(size + _AHEAD)
    while (last := data.rfind(MAGIC, 0, size + len(MAGIC) - 1)) >= 0 and _CUT_HEAD.match(data, last):
        more = source.read(len(data))
        if not more:
            break
        data += more
    return data


def exits(data: bytes, begin: int, size: int) -> list[tuple[int, int]]:
    """For each record head that starts in the first ``size`` bytes of ``data``: where its chain leaves them.

    ``data`` starts at ``begin`` of the file. Heads are followed from the last to the first, so
    each is looked at once. A chain that stops inside the range, at something that is no head, is dropped.
    """
    found: dict[int, int] = {}
    at = data.rfind(MAGIC, 0, size + len(MAGIC) - 1)
    while at >= 0:
        head = parse_head(data, at)
        if head and (head[2] >= size or head[2] in found):
            found[at] = found.get(head[2], begin + head[2])
        at = data.rfind(MAGIC, 0, at + len(MAGIC) - 1)
    return [(begin + k, v) for k, v in found.items()]


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 1000, file_bytes: int = 256 << 20,
                   captured: datetime | None = None) -> None:
    """One record per row of ``pages`` (page_id, url, html), in archives of about ``file_bytes``.

    The payload is the html in UTF-8, empty for null. Of equal payloads with ``min_bytes`` or more,
    the largest ``page_id`` (all rows that have it) is the response and the others revisit it; rows
    without page_id come last. ``captured`` is the records' date in UTC, by default the time of the
    call. ``folder`` is a URI that all executors share; its list of files
    names only those of task attempts that succeeded.
    """
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
            .withColumn("digest", F.sha1("payload")))
    repeated = (rows.where(F.length("payload") >= min_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1"))
    joined = rows.join(repeated.select("digest", "original"), "digest", "left").select(
        "page_id", "url", "payload", "digest", F.expr("IF(page_id <=> original, NULL, original)").alias("original"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        context, files, out, size = TaskContext.get(), [], None, 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name = f"pages-{context.partitionId():06d}-{len(files):04d}-{context.taskAttemptId()}.warc"
                    out, size = store.open_output_stream(f"{root}/{name}"), 0
                data = record(*row, date)
                out.write(data)
                size += len(data)
                if size >= file_bytes:
                    out.close()
                    files.append((name, size))
                    out = None
        if out is not None:
            out.close()
            files.append((name, size))
        yield pa.RecordBatch.from_pylist([{"name": n, "size": s} for n, s in files],
                                         pa.schema({"name": pa.string(), "size": pa.int64()}))

    joined.mapInArrow(run, "name string, size long").write.parquet(f"{folder}/files")


def record_starts(spark: SparkSession, folder: str, split_bytes: int) -> DataFrame:
    """``name`` and ``at``: the first true record of every split, and where a file's chain ends."""
    splits = (spark.read.parquet(f"{folder}/files").where("size > 0")
              .select("name", "size", F.explode(F.expr(f"sequence(0L, size - 1, {split_bytes}L)")).alias("begin")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                size = min(split_bytes, row["size"] - row["begin"])
                with store.open_input_file(f"{root}/{row['name']}") as source:
                    found = exits(read_split(source, row["begin"], size), row["begin"], size)
                yield pa.RecordBatch.from_arrays([pa.array([row["name"]] * len(found), pa.string()),
                                                  *(pa.array([f[k] for f in found], pa.int64()) for k in (0, 1))],
                                                 ["name", "at", "next"])

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    jumps = stored(splits.repartition(tasks, "name", "begin").mapInArrow(run, "name string, at long, next long"), f"{folder}/jumps-0")
    reached, known, step = splits.select("name", F.lit(0).cast("long").alias("at")).distinct(), 0, 0
    while True:
        step += 1
        further = reached.join(jumps, ["name", "at"]).select("name", F.col("next").alias("at"))
        reached = stored(reached.union(further).distinct(), f"{folder}/reached-{step}")
        if (count := reached.count()) == known:
            return reached
        known = count
        onward = jumps.select("name", F.col("at").alias("next"), F.col("next").alias("after"))
        jumps = stored(jumps.join(onward, ["name", "next"]).select("name", "at", F.col("after").alias("next")), f"{folder}/jumps-{step}")


def read_archives(spark: SparkSession, folder: str, split_bytes: int = 16 << 20) -> DataFrame:
    """Every record of the folder's archives, with payloads of responses and null payloads of revisits.

    The digest of a response is computed from what was read; a payload that differs from its
    stored digest stops the read.
    """
    starts = record_starts(spark, folder, split_bytes)
    number = re.compile(rb"urn:page:(-?\d+)")

    def page(value: bytes | None) -> int | None:
        found = number.search(value or b"")
        return int(found[1]) if found else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        names = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for row in batch.to_pylist():
                end, rows, held = (row["at"] // split_bytes + 1) * split_bytes, [], 0
                with store.open_input_file(f"{root}/{row['name']}") as source:
                    at, last = row["at"], source.size()
                    data, base = read_split(source, at, max(0, min(end, last) - at)), at
                    while at < min(end, last):
                        head = parse_head(data, at - base)
                        if head[2] > len(data):  # the last record reaches beyond the split
                            source.seek(at)
                            data, base = source.read(head[2] - (at - base)), at
                            head = parse_head(data, 0)
                        fields, block, after = head
                        kind = fields[b"WARC-Type"].decode()
                        payload = data[block + len(_HTTP):after - 4] if kind == "response" else None
                        digest = fields[b"WARC-Payload-Digest"].removeprefix(b"sha1:").decode()
                        if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"{row['name']}: damaged payload at {at}")
                        rows.append((page(fields[b"WARC-Record-ID"]), fields.get(b"WARC-Target-URI", b"").decode() or None, kind,
                                     page(fields.get(b"WARC-Refers-To")), int(fields[b"WARC-Payload-Length"]), digest, payload))
                        held += len(payload or b"")
                        at = base + after
                        if held > 8 << 20 or at >= min(end, last):
                            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], pa.schema(
                                [(n, pa.binary() if n == "payload" else pa.string() if n in ("url", "record_type", "payload_digest")
                                  else pa.int64()) for n in names]))
                            rows, held = [], 0

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return starts.repartition(tasks, "name", "at").mapInArrow(run, RECORDS)
