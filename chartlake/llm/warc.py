"""Web archives (WARC 1.1): write pages, read them back whole.

Writing: each page becomes a record with its payload in chunked transfer
framing. A payload met before, of at least ``MIN_REVISIT_BYTES``, is not stored
again: its record is a ``revisit`` that refers to the page with the smallest
id. Blocks longer than ``SEGMENT_BYTES`` are cut into a first record and
``continuation`` records.

Reading: continuation records are grouped by the record they continue, put in
order of segment number and checked against the stated total length; then the
transfer framing is taken off. Archives are read record by record, so a file
may be of any size. The writer never lets a record's first line occur inside a
payload: it ends a chunk in the middle of it.

Defined results: NULL html is an empty payload, stored as a response; a NULL
url gives a record without target; repeated rows each get a record, all of the
smallest id being responses; a record whose segments are missing or too short
has a NULL payload and ``complete`` false; columns other than ``page_id``,
``url`` and ``html`` are not stored; an empty table gives an empty archive.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.common import read_table
from chartlake.workspace import new_work_dir

MIN_REVISIT_BYTES = 100
SEGMENT_BYTES = 1 << 14
CHUNK_BYTES = 1 << 12
FIRST_LINE = b"WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
WARC_DATE = "2024-01-01T00:00:00Z"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
CHUNKED = b"Transfer-Encoding: chunked\r\n"
CONTROL = re.compile(r"[\x00-\x20\x7f]")


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing, with no record's first line left whole."""
    cuts = {*range(0, len(payload), CHUNK_BYTES), len(payload)}
    at = payload.find(FIRST_LINE)
    while at >= 0:
        cuts.add(at + 4)
        at = payload.find(FIRST_LINE, at + 1)
    edges = sorted(cuts)
    parts = [b"%x\r\n%b\r\n" % (b - a, payload[a:b]) for a, b in zip(edges, edges[1:])]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes | None:
    """The payload behind chunked transfer framing; ``None`` where the framing breaks off."""
    parts, at = [], 0
    while True:
        line_end = framed.find(b"\r\n", at)
        if line_end < 0:
            return None
        size = int(framed[at:line_end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        start = line_end + 2
        if len(framed) < start + size + 2:
            return None
        parts.append(framed[start : start + size])
        at = start + size + 2


def _record(kind: str, record_id: str, block: bytes, fields: dict[str, object]) -> bytes:
    named = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{record_id}>", "WARC-Date": WARC_DATE, **fields}
    lines = [f"{name}: {value}\r\n" for name, value in named.items() if value is not None]
    head = "".join(lines).encode("utf-8", "replace")
    return FIRST_LINE + head + b"Content-Length: %d\r\n\r\n" % len(block) + block


def page_records(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None) -> list[bytes]:
    """The records of one page: a revisit, or a response and its continuations."""
    fields = {
        "WARC-Target-URI": CONTROL.sub(lambda c: f"%{ord(c[0]):02X}", url) if url else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": page_id,
    }
    first_id = str(uuid.uuid4())
    if original is not None:
        fields |= {"WARC-Refers-To-Page": original, "WARC-Payload-Length": len(payload)}
        return [_record("revisit", first_id, HTTP_HEAD + b"\r\n", fields)]
    block = HTTP_HEAD + CHUNKED + b"\r\n" + chunked(payload)
    pieces = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    if len(pieces) == 1:
        return [_record("response", first_id, block, fields)]
    records = [_record("response", first_id, pieces[0], {**fields, "WARC-Segment-Number": 1})]
    for number, piece in enumerate(pieces[1:], 2):
        total = len(block) if number == len(pieces) else None
        continued = {"WARC-Segment-Number": number, "WARC-Segment-Origin-ID": f"<urn:uuid:{first_id}>",
                     "WARC-Segment-Total-Length": total}
        records.append(_record("continuation", str(uuid.uuid4()), piece, continued))
    return records


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (``page_id, url, html``) as gzipped WARC files into the new folder ``path``."""
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    keyed = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("n"))
    keyed = keyed.where(F.col("n") >= MIN_REVISIT_BYTES).drop("n").distinct()
    firsts = keyed.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("pages")).where("pages > 1")
    # Only digests and ids are grouped; html is moved once, by page id, which no page shares.
    revisits = keyed.join(firsts, "digest").where("page_id != original").select(
        F.col("page_id").alias("_id"), F.col("digest").alias("_digest"), "original"
    )
    planned = rows.join(
        revisits.hint("shuffle_hash"), (F.col("page_id") == F.col("_id")) & (F.col("digest") == F.col("_digest")), "left"
    ).select("page_id", "url", F.col("html").cast("binary").alias("payload"), "digest", "original")

    # Arrow columns keep every 64-bit id as it is, also beside NULL.
    def recorded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            records = [r for row in rows for r in page_records(*row)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    records = planned.mapInArrow(recorded, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


FIELDS = "record_id string, record_type string, page_id long, refers_to long, digest string, stated_bytes long"
RECORD_SCHEMA = f"{FIELDS}, origin string, segment int, total long, block binary"


def _parsed(data: bytes) -> tuple | None:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n") if ": " in line)
    number = lambda name: int(fields[name]) if name in fields else None
    length = number("Content-Length")
    if length is None:
        return None
    record_id = fields.get("WARC-Record-ID")
    return (
        record_id, fields.get("WARC-Type"), number("WARC-Page-ID"), number("WARC-Refers-To-Page"),
        fields.get("WARC-Payload-Digest", "").removeprefix("sha256:") or None, number("WARC-Payload-Length"),
        fields.get("WARC-Segment-Origin-ID", record_id), number("WARC-Segment-Number"),
        number("WARC-Segment-Total-Length"), rest[:length],
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path`` as stored, segments apart."""
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [pa.field(name, kinds[kind]) for name, kind in (f.split() for f in RECORD_SCHEMA.split(", "))]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [r for data in batch["data"].to_pylist() if data and (r := _parsed(data))]
            columns = [pa.array(column, field.type) for column, field in zip(zip(*found), fields)]
            if found:
                yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(fields))

    pieces = spark.read.option("lineSep", FIRST_LINE.decode()).text(path).select(F.col("value").cast("binary").alias("data"))
    return pieces.mapInArrow(parse, RECORD_SCHEMA)


def _payload(segments: list[dict], total: int | None) -> bytes | None:
    """Join segments in order, check them, and take off HTTP head and framing."""
    segments = sorted(segments, key=lambda s: s["segment"])
    block = b"".join(s["block"] for s in segments)
    if [s["segment"] for s in segments] != list(range(1, len(segments) + 1)) or total != len(block):
        return None
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if CHUNKED.strip().lower() in head.lower() else body


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Pages of the archives in ``path``, segments joined and framing taken off.

    Returns ``page_id, record_type, refers_to, digest, stated_bytes, payload,
    complete``; a revisit has no payload of its own, only its stated size.
    """
    records = read_records(spark, path)
    single = records.where("segment is null").select(
        "record_type", "page_id", "refers_to", "digest", "stated_bytes",
        F.array(F.struct(F.lit(1).alias("segment"), "block")).alias("segments"), F.octet_length("block").cast("long").alias("total"),
    )
    # A group holds the segments of one record only.
    first = lambda name: F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name)
    joined = records.where("segment is not null").groupBy("origin").agg(
        first("record_type"), first("page_id"), first("refers_to"), first("digest"), first("stated_bytes"),
        F.collect_list(F.struct("segment", "block")).alias("segments"), F.max("total").alias("total"),
    ).drop("origin")

    @F.pandas_udf("binary")
    def payload(segments: pd.Series, totals: pd.Series) -> pd.Series:
        return pd.Series([_payload(list(s), None if pd.isna(t) else int(t)) for s, t in zip(segments, totals)], dtype=object)

    stored = single.unionByName(joined).withColumn("payload", payload("segments", "total"))
    return stored.select(
        "page_id", "record_type", "refers_to", "digest", "stated_bytes",
        F.when(F.col("record_type") != "revisit", F.col("payload")).alias("payload"),
        F.col("payload").isNotNull().alias("complete"),
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as archives, read them back, and report each page's record.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to,
    complete``; size and digest of a response are those of the payload read.
    """
    path = new_work_dir(spark, "warc")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    revisit = F.col("record_type") == "revisit"
    return read_pages(spark, path).select(
        "page_id",
        F.when(revisit, F.col("stated_bytes")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.col("digest")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type", "refers_to", "complete",
    )
