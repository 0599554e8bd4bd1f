"""Web pages to WARC archives and back.

The writer frames each payload as a chunked HTTP response, cuts long records into segments and
stores repeated payloads once. The reader puts segments together by their origin, checks the
total length and removes the chunk framing.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.llm.tables import mark_likely, without_ids
from kosha.session import stored

SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 8 << 10
RECORD_END = "\r\n\r\n"
RECORDS_PER_FILE = 20_000
BATCH_BYTES = 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RESPONSE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"

PARSED = (
    "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary, record string, segment int, total_length long, block binary"
)


def _cuts(data: bytes, size: int) -> Iterator[bytes]:
    """Parts of about ``size`` bytes that never end inside a UTF-8 character."""
    a = 0
    while a < len(data):
        b = min(a + size, len(data))
        while b < len(data) and data[b] & 0xC0 == 0x80:
            b += 1
        yield data[a:b]
        a = b


def frame(payload: bytes) -> bytes:
    """An HTTP response whose body is sent in chunks."""
    chunks = b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in _cuts(payload, CHUNK_BYTES))
    return RESPONSE + b"Transfer-Encoding: chunked\r\n\r\n" + chunks + b"0\r\n\r\n"


def unframe(block: bytes) -> bytes:
    """The body of an HTTP response, with the chunk framing removed."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def records(
    name: str, page_id: int | None, url: str, payload: bytes | None, size: int, digest: str, original: tuple[str, int] | None, date: str
) -> Iterator[bytes]:
    """The WARC records of one page: a response with its continuations, or a revisit.

    ``name`` is unique to the page's row; ``original`` has the name and page id a revisit refers
    to. A revisit needs only the ``size`` of its payload.
    """
    about = {
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c for c in url if c > " "),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": "" if page_id is None else str(page_id),
    }
    if original is not None:
        own = {"WARC-Type": "revisit", "WARC-Record-ID": f"<{name}>", "WARC-Refers-To": f"<{original[0]}>", "WARC-Profile": PROFILE}
        own["Refers-To-Page-ID"] = str(original[1])
        yield _record(own | about, RESPONSE + b"Content-Length: %d\r\n\r\n" % size)
        return
    block = frame(payload)
    parts = list(_cuts(block, SEGMENT_BYTES))
    for k, part in enumerate(parts, 1):
        own = {"WARC-Type": "response" if k == 1 else "continuation", "WARC-Record-ID": f"<{name}>" if k == 1 else f"<{name}:{k}>"}
        if len(parts) > 1:
            own["WARC-Segment-Number"] = str(k)
        if k > 1:
            own["WARC-Segment-Origin-ID"] = f"<{name}>"
            if k == len(parts):
                own["WARC-Segment-Total-Length"] = str(len(block))
        yield _record(own | about, part)


def _record(headers: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 1000, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as gzip-compressed WARC files under ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with the largest id
    is stored and the others refer to it. A null html is an empty payload, a null url an empty
    address; an empty table makes empty archives; other columns are ignored. Null and repeated ids are archived as they are, each row
    in records of its own.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    # Stored, because revisits name their original by its number, which must not change.
    rows = stored(
        pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"))
        .withColumns({"number": F.monotonically_increasing_id(), "size": F.octet_length("payload"), "digest": F.sha1("payload")}),
        "numbered-pages",
    )
    run = f"urn:page-record:{uuid.uuid4().hex}"
    long = rows.where(F.col("size") >= min_revisit_bytes).drop("payload")
    originals = stored(
        long.groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1 and original is not null")
        .select("digest", "original"),
        "page-originals",
    )
    # Payloads stay out of the search for revisits, so equal pages meet as short rows only.
    copies = stored(
        mark_likely(long, originals, "digest", "likely").where("likely").drop("likely").join(originals, "digest"), "page-copies"
    )
    targets = copies.where("page_id = original").groupBy("digest").agg(F.max("number").alias("original_number"))
    revisits = stored(copies.where("not page_id <=> original").join(targets, "digest"), "page-revisits")
    none = F.lit(None).cast("long")
    responses = without_ids(rows, revisits, "number").withColumns({"original": none, "original_number": none})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, held = [], 0
            columns = [batch.column(c) for c in ("number", "page_id", "url", "payload", "size", "digest", "original", "original_number")]
            for row in zip(*columns):
                number, page_id, url, payload, size, digest, original, at = (x.as_py() for x in row)
                first = None if original is None else (f"{run}:{at}", original)
                for record in records(f"{run}:{number}", page_id, url, payload, size, digest, first, date):
                    out.append(record)
                    held += len(record)
                if held > BATCH_BYTES:
                    yield pa.record_batch([pa.array(out, pa.binary())], ["record"])
                    out, held = [], 0
            yield pa.record_batch([pa.array(out, pa.binary())], ["record"])

    # Every record ends with two line ends, which is what the text writer puts after each row.
    (
        responses.unionByName(revisits.withColumn("payload", F.lit(None).cast("binary")))
        .mapInArrow(write, "record binary")
        .select(F.col("record").cast("string"))
        .write.option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def parse_archive(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of each record of a gzip-compressed WARC file."""
    with gzip.open(io.BytesIO(archive)) as f:
        while line := f.readline():
            if not line.strip():
                continue
            headers = {}
            while (line := f.readline()).strip():
                key, _, value = line.decode().partition(":")
                headers[key.lower()] = value.strip()
            yield headers, f.read(int(headers["content-length"]))


def _parsed(headers: dict[str, str], block: bytes) -> tuple:
    page_id = int(headers["page-id"]) if headers["page-id"] else None
    record = headers.get("warc-segment-origin-id") or headers["warc-record-id"]
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    if headers["warc-type"] == "revisit":
        size = int(block.lower().partition(b"content-length:")[2].split()[0])
        return page_id, "revisit", int(headers["refers-to-page-id"]), size, digest, None, record, None, None, None
    if "warc-segment-number" in headers:
        total = headers.get("warc-segment-total-length")
        segment = int(headers["warc-segment-number"])
        return page_id, "response", None, None, digest, None, record, segment, int(total) if total else None, block
    payload = unframe(block)
    return page_id, "response", None, len(payload), hashlib.sha1(payload).hexdigest(), payload, record, None, None, None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files back into pages.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1 of the payload),
    ``record_type`` (response or revisit), ``refers_to`` and ``payload`` (null for revisits,
    whose length and digest are those of the page they refer to). A record whose segments do
    not add up to the stated total length, or are not numbered without gaps, has a null
    payload, length and digest.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64())]
            + [("payload_digest", pa.string()), ("payload", pa.binary()), ("record", pa.string()), ("segment", pa.int32())]
            + [("total_length", pa.int64()), ("block", pa.binary())]
        )
        for batch in batches:
            for archive in batch.column("content"):
                out, size = [], 0
                for headers, block in parse_archive(archive.as_py()):
                    out.append(_parsed(headers, block))
                    size += len(block)
                    if size > BATCH_BYTES:
                        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                        out, size = [], 0
                if out:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    def join_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for total, segments in zip(batch.column("total_length").to_pylist(), batch.column("segments")):
                segments = segments.as_py()
                block = b"".join(s["block"] for s in segments)
                whole = [s["segment"] for s in segments] == list(range(1, len(segments) + 1)) and len(block) == total
                payloads.append(unframe(block) if whole else None)
            yield pa.record_batch([batch.column("page_id"), pa.array(payloads, pa.binary())], ["page_id", "payload"])

    parsed = spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, PARSED)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    joined = (
        parsed.where("segment is not null")
        .groupBy("record")
        .agg(F.first("page_id").alias("page_id"), F.max("total_length").alias("total_length"), F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("segments"))
        .mapInArrow(join_segments, "page_id long, payload binary")
        .withColumns(
            {
                "payload_bytes": F.octet_length("payload").cast("long"),
                "payload_digest": F.sha1("payload"),
                "record_type": F.lit("response"),
                "refers_to": F.lit(None).cast("long"),
            }
        )
    )
    return parsed.where("segment is null").select(columns).unionByName(joined.select(columns))
