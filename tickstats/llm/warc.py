"""Web archives: writes pages as gzipped WARC records and reads archives in splits.

Every record is a gzip member of its own, so a reader can start at any of them.
Files are opened through pyarrow's file systems, so folders may be in any store that
driver and executors share."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GZIP_MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 20
#: A member whose first bytes don't unpack to this is no record.
FIRST_LINE = b"WARC/1."
PAYLOAD_TYPE = "application/http; msgtype=response"


def record_bytes(kind: str, record_id: str, uri: str, digest: str, length: int, payload: bytes, refers_to: str | None) -> bytes:
    """One gzipped record. A revisit carries no payload but names the response it repeats."""
    uri = " ".join(uri.split())
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <{record_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Payload-Length: {length}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = b"HTTP/1.1 200 OK\r\n\r\n" + (payload if kind == "response" else b"")
    lines += [f"Content-Type: {PAYLOAD_TYPE}", f"Content-Length: {len(body)}"]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def with_revisits(pages: DataFrame, id_column: str, url_column: str, payload_column: str, least: int = 1000) -> DataFrame:
    """page_id, url, payload, digest and refers_to: of equal payloads of `least` bytes
    or more, all but that of the largest id refer to it. Null texts are empty."""
    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(id_column).alias("page_id"), F.coalesce(F.col(url_column), F.lit("")).alias("url"), payload.alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    same = rows.filter(F.octet_length("payload") >= least).groupBy("digest")
    kept = same.agg(F.max("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    refers_to = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    return rows.join(kept, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    least: int = 1000,
) -> list[tuple[str, int]]:
    """Writes a record per page below `folder` (a URI) and returns each file's path and size.

    Each task writes one file under a name of its own attempt and returns it, so a retried or
    doubled task leaves at most an unlisted file. Repeated rows give repeated records; a
    null id is written as empty. An empty table gives no file."""
    rows = with_revisits(pages, id_column, url_column, payload_column, least)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        path = f"{root}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        out, size = None, 0
        name = lambda page: f"urn:page:{'' if page is None else page}"
        for batch in batches:
            for page, url, payload, digest, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                kind = "response" if first is None else "revisit"
                refers_to = None if first is None else name(first)
                record = record_bytes(kind, name(page), url, digest, len(payload), payload, refers_to)
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                out.write(record)
                size += len(record)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "size": [size]})

    return [tuple(row) for row in rows.mapInArrow(write, "path string, size long").collect()]


def members(file: pa.NativeFile, begin: int, end: int) -> Iterator[bytes]:
    """The records of a gzipped archive that start in bytes begin to end (exclusive).

    The gzip magic also occurs by chance inside compressed data, so a candidate counts only if
    it unpacks to the first line of a record. From there on, a record starts where the one
    before ends. The last record is read to its end, beyond `end`."""
    at = begin
    while at < end:
        at = _next_member(file, at, end)
        while at is not None and at < end:
            data, after = _unpack(file, at)
            if data is None:  # no record after all, or a damaged one: search on
                at += 1
                break
            yield data
            at = after
        if at is None:
            return


def _next_member(file: pa.NativeFile, at: int, end: int) -> int | None:
    while at < end:
        file.seek(at)
        window = file.read(CHUNK + len(GZIP_MAGIC) - 1)
        found = window.find(GZIP_MAGIC)
        while 0 <= found < min(CHUNK, end - at):
            if _starts_record(file, at + found):
                return at + found
            found = window.find(GZIP_MAGIC, found + 1)
        at += CHUNK
    return None


def _starts_record(file: pa.NativeFile, at: int) -> bool:
    file.seek(at)
    try:
        return zlib.decompressobj(31).decompress(file.read(512), len(FIRST_LINE)) == FIRST_LINE
    except zlib.error:
        return False


def _unpack(file: pa.NativeFile, at: int) -> tuple[bytes | None, int]:
    """The member at `at` and where it ends; None if it is no whole record."""
    file.seek(at)
    unpacker, parts, read = zlib.decompressobj(31), [], at
    try:
        while not unpacker.eof:
            block = file.read(1 << 16)
            if not block:
                return None, at
            read += len(block)
            parts.append(unpacker.decompress(block))
    except zlib.error:
        return None, at
    data = b"".join(parts)
    return (data if data.startswith(FIRST_LINE) else None), read - len(unpacker.unused_data)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """A record's header fields (names in lower case) and its payload, without HTTP headers."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    body = rest[: int(fields.get("content-length") or 0)]
    if fields.get("content-type", "").startswith("application/http"):
        body = body.partition(b"\r\n\r\n")[2]
    return fields, body


def read_archives(spark: SparkSession, folder: str, files: list[tuple[str, int]], split: int = 32 << 20) -> DataFrame:
    """One row per record of the files (path, size): record_id, record_type, uri, refers_to,
    payload, payload_bytes, payload_digest (SHA-1 in hex).

    Tasks read ranges of `split` bytes; a record belongs to the range in which it starts. For a revisit,
    length and digest are those it states of the payload that it leaves out. No files give no rows."""
    begins = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split).cast("long")))
    ranges = spark.createDataFrame(files, "path string, size long").filter("size > 0").withColumn("begin", begins)
    ranges = ranges.select("path", "begin", F.least(F.col("begin") + split, F.col("size")).alias("end"))
    rows = ranges.repartition(max(1, sum(-(-size // split) for _, size in files)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, begin, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with store.open_input_file(path) as file:
                    rows, held = [], 0
                    for fields, payload in map(parse_record, members(file, begin, end)):
                        rows.append(_row(fields, payload))
                        held += len(payload)
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, _RECORD)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD)

    return rows.mapInArrow(
        read,
        "record_id string, record_type string, uri string, refers_to string, payload binary, payload_bytes long, payload_digest string",
    )


_RECORD = pa.schema(
    [(name, pa.string()) for name in ("record_id", "record_type", "uri", "refers_to")]
    + [("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
)


def _row(fields: dict[str, str], payload: bytes) -> dict:
    kind = fields.get("warc-type")
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    revisit = kind == "revisit"
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": kind,
        "uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload": None if revisit else payload,
        "payload_bytes": int(fields.get("x-payload-length") or 0) if revisit else len(payload),
        "payload_digest": stated if revisit else hashlib.sha1(payload).hexdigest(),
    }
