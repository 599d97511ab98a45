"""Web archives (WARC): writing pages as records and reading them back.

Archives are written and read with Spark's text source, one record per "line";
the version line that starts each record separates them. So no
archive is held in memory, and uncompressed ones are split over tasks. Payloads use chunked
transfer framing, whose breaks keep a version line out of every block.
Blocks longer than a limit are written as segments and put together again.
Archives of version 1.1 are written; those of version 1.0 can be read as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from daybook.sources.store import checkpointed, landed, new_work_dir
from daybook.sources.tables import read_table

VERSION = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_TYPES = ("response", "revisit")
# Where the id of a page stands; it need not be unique, as record ids are.
PAGE_FIELD = "Page-ID"
_RECORD = "record_id string, page string, record_type string, url string, refers_to string, payload_digest string, origin_id string, segment int, total_length bigint, block binary, complete boolean"
_RECORD_TYPES = [pa.string(), pa.string(), pa.string(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.binary(), pa.bool_()]
_RECORD_NAMES = [f.split()[0] for f in _RECORD.split(", ")]


def chunked(payload: bytes, size: int = 8192) -> bytes:
    """``payload`` in chunked transfer framing, with a break inside whatever reads like the start of a record."""
    parts = []
    for piece in _split_marks(payload):
        parts += [piece[k : k + size] for k in range(0, len(piece), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def _split_marks(payload: bytes) -> Iterator[bytes]:
    start = 0
    while (at := payload.find(b"WARC/1.1", start)) >= 0:
        yield payload[start : at + 4]
        start = at + 4
    yield payload[start:]


def dechunked(body: bytes) -> bytes | None:
    """The payload of a body in chunked transfer framing; None if it is broken or cut short."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(parts)
        at = end + 2 + size
        if size < 0 or body[at : at + 2] != b"\r\n":
            return None
        parts.append(body[end + 2 : at])
        at += 2
    return None


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"{VERSION}{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def _one_line(value: str | None) -> str | None:
    """A header value; a space at its end, which readers strip, keeps it from reading like a version line."""
    return None if value is None else " ".join(value.split()) + " " * value.rstrip().endswith(VERSION.strip())


def _records(batches: Iterator[pa.RecordBatch], date: str, segment_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for page, record, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
            revisit = refers_to is not None
            head = {"WARC-Type": _TYPES[revisit], "WARC-Record-ID": f"<urn:page:{record}>", "WARC-Date": date, "WARC-Target-URI": _one_line(url), "WARC-Payload-Digest": f"sha256:{digest}", PAGE_FIELD: _one_line(page)}
            if revisit:
                head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                out.append(_record(head, b""))
                continue
            head["Content-Type"] = "application/http;msgtype=response"
            block = _HTTP_HEAD + chunked(payload)
            segments = [block[k : k + segment_bytes] for k in range(0, len(block), segment_bytes)]
            if len(segments) > 1:
                head["WARC-Segment-Number"] = 1
            out.append(_record(head, segments[0]))
            for k, segment in enumerate(segments[1:], 2):
                more = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{record}:{k}>", "WARC-Date": date, "WARC-Segment-Origin-ID": head["WARC-Record-ID"], "WARC-Segment-Number": k}
                out.append(_record(more | ({"WARC-Segment-Total-Length": len(block)} if k == len(segments) else {}), segment))
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", min_revisit_bytes: int = 100, segment_bytes: int = 1 << 15, date: str | None = None) -> None:
    """Write one record per page to new gzip archives in the folder ``path``.

    Of equal payloads of at least ``min_revisit_bytes`` bytes, that with the
    smallest id is stored and the others refer to it. A null payload is empty.
    Pages may repeat an id or have none: records are told apart by id, address
    and payload, and rows equal in all three are written as often as they are
    there, none as a reference to another. Other columns are left out.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).cast("string").alias("url"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    rows = rows.withColumn("record", F.lower(F.lpad(F.hex(F.xxhash64(F.col("page").isNull(), "page", F.col("url").isNull(), "url", "digest")), 16, "0")))
    large = F.octet_length("payload") >= min_revisit_bytes
    first = F.min(F.struct(F.col("page").isNull().alias("no_id"), "page", "record"))["record"]
    stored = rows.where(large).groupBy("digest").agg(first.alias("stored"), F.count(F.lit(1)).alias("copies")).where("copies > 1").select("digest", "stored")
    refers_to = F.when(large & (F.col("stored") != F.col("record")), F.col("stored"))
    # A written table has a known size: a small one is sent to all tasks, and no payload moves.
    joined = rows.join(landed(stored, "stored-payloads"), "digest", "left")
    records = joined.select(F.col("page").cast("string").alias("page"), "record", "url", F.when(refers_to.isNull(), F.col("payload")).alias("payload"), "digest", refers_to.alias("refers_to"))
    written = records.mapInArrow(lambda batches: _records(batches, date, segment_bytes), "record binary")
    written.select(F.col("record").cast("string")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def _parsed(record: bytes) -> tuple:
    if record.startswith(b"WARC/"):
        raise ValueError("archives of different WARC versions lie in one folder; read those of each version by themselves")
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n"):
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    number = lambda name: int(v) if (v := fields.get(name, "")).isdigit() else None
    length = number("content-length")
    block = rest[:length]
    return (
        fields.get("warc-record-id"), fields.get(PAGE_FIELD.lower()), fields.get("warc-type"), fields.get("warc-target-uri"), fields.get("warc-refers-to"), fields.get("warc-payload-digest"),
        fields.get("warc-segment-origin-id"), number("warc-segment-number"), number("warc-segment-total-length"), block, length is not None and len(block) == length,
    )


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_parsed(r) for r in batch.column(0).to_pylist() if r.strip()]
        columns = list(zip(*rows)) or [()] * len(_RECORD_NAMES)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _RECORD_TYPES)], _RECORD_NAMES)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of uncompressed or compressed archives as they are stored; ``complete``: the block has its stated length.

    All archives in ``path`` must have the version of the first.
    """
    first = spark.read.option("lineSep", "\r\n").text(path).first()
    version = first[0] + "\r\n" if first and first[0].startswith("WARC/") else VERSION
    lines = spark.read.option("lineSep", version).text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(_parse, _RECORD)


def _payloads(blocks: pa.Array) -> pa.Array:
    out = []
    for block in blocks.to_pylist():
        head, _, body = (block or b"").partition(b"\r\n\r\n")
        framed = b"transfer-encoding: chunked" in head.lower()
        out.append(None if block is None else dechunked(body) if framed else body)
    return pa.array(out, pa.binary())


def payload_of(block: Column | str) -> Column:
    """The payload of an HTTP response, without transfer framing; null where the framing is broken."""
    return arrow_udf(_payloads, "binary")(block)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Responses and revisits, segments put together: record_id, page, record_type, url, refers_to, payload_digest, payload.

    Segments are ordered by number. The payload is null for revisits, and for
    responses with a missing segment, a wrong total length or broken framing.
    ``page`` is the id that the page was written with. A segmented record that
    is there several times, with one record id, gives as many rows.
    """
    records = read_records(spark, path)
    whole = records.where(F.col("segment").isNull()).withColumn("block", F.when(F.col("complete"), F.col("block")))
    parts = records.where(F.col("segment").isNotNull()).groupBy(F.coalesce("origin_id", "record_id").alias("record_id")).agg(
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("page", "record_type", "url", "refers_to", "payload_digest")],
        F.max("total_length").alias("total_length"),
        F.bool_and("complete").alias("complete"),
        F.array_sort(F.collect_set(F.struct("segment", "block"))).alias("parts"),
        F.count_if(F.col("segment") == 1).cast("int").alias("copies"),
    )
    joined = F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["block"]))
    right = F.col("complete") & (F.octet_length(joined) == F.col("total_length")) & (F.array_max("parts")["segment"] == F.size("parts"))
    fields = ["record_id", "page", "record_type", "url", "refers_to", "payload_digest"]
    found = whole.select(*fields, "block").unionByName(parts.select(*fields, F.when(right, joined).alias("block"), F.explode(F.array_repeat(F.lit(0), F.greatest("copies", F.lit(1))))).drop("col"))
    response = F.when(F.col("record_type") == "response", F.col("block"))
    return found.where(F.col("record_type").isin(*_TYPES)).select(*fields, payload_of(response).alias("payload"))


def archived_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives in the shared work folder and list what is read back from them."""
    path = new_work_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    found = read_archives(spark, path)
    records = checkpointed(found.select(F.col("page").cast("bigint").alias("page_id"), "record_id", "record_type", F.col("refers_to").alias("stored_id"), F.octet_length("payload").cast("bigint").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    responses = records.where("record_type = 'response'")
    # A revisit has the payload of the record that it refers to.
    stored = responses.select(F.col("record_id").alias("stored_id"), F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").dropDuplicates(["stored_id"])
    revisits = records.where("record_type = 'revisit'").select("page_id", "record_type", "stored_id").join(stored, "stored_id", "left")
    return responses.select(*columns, F.lit(None).cast("bigint").alias("refers_to")).unionByName(revisits.select(*columns, "refers_to"))
