"""Write pages as web archive records, and read archives back.

A page is stored as an HTTP response in chunked transfer coding. A response
longer than a segment goes to several records: the first holds its beginning, the
others name that record as their origin and number their part. A page whose
payload another page already holds becomes a revisit record without payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import work_path

SEGMENT_BYTES = 1 << 18
CHUNK_BYTES = 1 << 16
FILE_RECORDS = 2_000
EOL, RECORD_END = b"\r\n", "\r\n\r\n"

# What a record says about its page, and the part of a response it holds, if not all.
_READ = ("origin string, number int, total long, page_id long, record_type string, "
         "refers_to long, payload_bytes long, payload_digest string, complete boolean, part binary")
_COLUMNS = [c.split()[0] for c in _READ.split(", ")]
_PAGE = _COLUMNS[3:9]


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None, digest: str) -> str:
    return f"urn:page:{'' if page_id is None else page_id}:{digest}"


def _page_of(name: str) -> int | None:
    page_id = name.strip("<>").split(":")[2]
    return int(page_id) if page_id else None


def _record(headers: dict, block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()),
             f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + EOL + EOL + block


def encode_chunked(payload: bytes) -> bytes:
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def decode_chunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer coding; ValueError if it is cut short."""
    parts, at = [], 0
    while True:
        end = body.index(EOL, at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        if len(parts[-1]) != size:
            raise ValueError("a chunk is shorter than it says")
        at = end + 4 + size


def page_records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                 segment_bytes: int = SEGMENT_BYTES) -> list[bytes]:
    """The archive records of one page; ``refers_to`` names the page that holds its payload."""
    digest = _digest(payload)
    name = _name(page_id, digest)
    common = {"WARC-Target-URI": "".join((url or name).split()),
              "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        headers = {"WARC-Type": "revisit", "WARC-Record-ID": f"<{name}>", **common,
                   "WARC-Refers-To": f"<{_name(refers_to, digest)}>"}
        return [_record(headers, b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload))]
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + encode_chunked(payload)
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    records = []
    for number, part in enumerate(parts, 1):
        headers = {"WARC-Type": "response" if number == 1 else "continuation",
                   "WARC-Record-ID": f"<{name}>" if number == 1 else f"<{name}:{number}>", **common}
        if len(parts) > 1:
            headers["WARC-Segment-Number"] = number
        if number > 1:
            headers["WARC-Segment-Origin-ID"] = f"<{name}>"
        if 1 < number == len(parts):
            headers["WARC-Segment-Total-Length"] = len(block)
        records.append(_record(headers, part))
    return records


def parse_records(file):
    """Headers and block of each record in an open archive file."""
    while (line := file.readline()):
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record can't start with {line[:40]!r}")
        headers = {}
        while (line := file.readline().rstrip(EOL)):
            key, _, value = line.decode().partition(": ")
            headers[key] = value
        yield headers, file.read(int(headers["Content-Length"]))
        file.read(len(RECORD_END))


def _read_response(block: bytes, digest: str) -> tuple:
    """Payload length, digest and whether all fits; no length or digest if not."""
    head, _, body = block.partition(EOL + EOL)
    try:
        payload = decode_chunked(body) if b"chunked" in head.lower() else body
    except ValueError:
        return None, None, False
    return (len(payload), digest, True) if _digest(payload) == digest else (None, None, False)


def _read_record(headers: dict, block: bytes) -> tuple:
    name, digest = headers["WARC-Record-ID"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
    origin = headers.get("WARC-Segment-Origin-ID", name)
    number = int(headers.get("WARC-Segment-Number", 0))
    page_id = _page_of(origin)
    if headers["WARC-Type"] == "revisit":
        length = int(block.lower().split(b"content-length:")[1].split(EOL)[0])
        return (origin, 0, None, page_id, "revisit", _page_of(headers["WARC-Refers-To"]), length,
                digest, True, None)
    if number:
        total = headers.get("WARC-Segment-Total-Length")
        return (origin, number, int(total) if total else None, page_id, "response", None, None,
                digest, None, block)
    return (origin, 0, None, page_id, "response", None, *_read_response(block, digest), None)


def write_archives(pages: DataFrame, path: str, least_shared_bytes: int = 0,
                   segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``page_id``, ``url`` and ``html`` as gzipped archive files in ``path``.

    Of pages with equal payloads of at least ``least_shared_bytes``, the one with
    the smallest id holds the payload and the others refer to it. A null ``html``
    is an empty payload; other columns are ignored. A page without an id holds its
    own payload only where no page with an id does.
    """
    pages = (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                          F.coalesce(F.col("html").cast("binary"), F.lit("").cast("binary"))
                          .alias("payload"))
             .withColumn("sha1", F.sha1("payload")))
    # One id per payload is shuffled to find the first page, counted before the shuffle.
    first = (pages.where(F.octet_length("payload") >= least_shared_bytes)
             .groupBy("sha1").agg(F.min("page_id").alias("first_id")))
    later = F.col("page_id").isNull() | (F.col("page_id") > F.col("first_id"))
    joined = (pages.join(first, "sha1", "left")
              .select("page_id", "url", "payload", F.when(later, F.col("first_id")).alias("refers_to")))

    def write(batches):
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pydict({"record": page_records(
                    row["page_id"], row["url"], row["payload"], row["refers_to"], segment_bytes)})

    (joined.mapInArrow(write, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", RECORD_END).option("maxRecordsPerFile", FILE_RECORDS)
     .option("compression", "gzip").text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read archive files back: one row per page.

    Returns ``page_id``, ``record_type``, ``refers_to`` (the page that holds a
    revisit's payload), ``payload_bytes``, ``payload_digest`` and ``complete``.
    Parts of a response are put together in the order of their numbers. Where
    their total length, a chunk or the digest doesn't fit what the records say,
    ``complete`` is false and the length and digest are null. Records of the same
    page and payload count once.
    """
    schema = pa.schema([(c, {"string": pa.string(), "int": pa.int32(), "long": pa.int64(),
                             "boolean": pa.bool_(), "binary": pa.binary()}[t])
                        for c, t in (x.split() for x in _READ.split(", "))])

    def read(batches):
        for batch in batches:
            for content in batch["content"].to_pylist():
                rows, size = [], 0
                with gzip.open(io.BytesIO(content)) as file:
                    for headers, block in parse_records(file):
                        rows.append(dict(zip(_COLUMNS, _read_record(headers, block))))
                        size += len(rows[-1]["part"] or b"")
                        if size > 16 * SEGMENT_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    def assemble(batches):
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                parts = row.pop("parts")
                total = row.pop("total")
                if parts:
                    numbered = {p["number"]: p["part"] for p in parts}
                    block = b"".join(numbered[n] for n in sorted(numbered))
                    found = (None, None, False)
                    if len(block) == total and max(numbered) == len(numbered):
                        found = _read_response(block, row["payload_digest"])
                    row["payload_bytes"], row["payload_digest"], row["complete"] = found
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([schema.field(c) for c in _PAGE]))

    records = (spark.read.format("binaryFile").load(path).select("content")
               .mapInArrow(read, _READ))
    part = F.when(F.col("part").isNotNull(), F.struct("number", "part"))
    pages = (records.groupBy("origin")
             .agg(F.min_by(F.struct(*_PAGE), "number").alias("page"), F.max("total").alias("total"),
                  F.collect_list(part).alias("parts")))
    return pages.select("page.*", "total", "parts").mapInArrow(
        assemble, ", ".join(x for x in _READ.split(", ") if x.split()[0] in _PAGE))


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as archives in the shared work folder, and report what
    reading them back finds per page."""
    path = work_path(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest",
                                             "record_type", "refers_to", "complete")
