"""Write web pages to WARC archives and read archives back.

A page becomes an HTTP response in chunked transfer framing. A response longer
than ``SEGMENT_BYTES`` is cut into segments: the first record, and continuation
records that name it as their origin. Of pages with equal content one is
stored; the others are short records that point to it. Reading groups
continuation records by their origin, orders them by segment number, checks the
total length and takes the chunked framing off.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import arrow_column

SEGMENT_BYTES, CHUNK_BYTES = 32_768, 8_192
RECORDS_PER_FILE = 1_000
"""With segments of 32 KB, a file stays under 33 MB, which a task can read whole."""

_LINE = "\r\n"
_RECORD = "type string, id string, uri string, digest string, refers_to string, origin string, segment int, total long, block binary"
_HEADERS = {
    "type": b"warc-type",
    "id": b"warc-record-id",
    "uri": b"warc-target-uri",
    "digest": b"warc-payload-digest",
    "refers_to": b"warc-refers-to",
    "origin": b"warc-segment-origin-id",
    "segment": b"warc-segment-number",
    "total": b"warc-segment-total-length",
}


def base32_sha1(data: Column | str) -> Column:
    """The SHA-1 of binary data in upper-case base32, as archives write digests."""
    digest = F.sha1(data)
    fives = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _pieces(data: str, size: int) -> str:
    """SQL for the consecutive parts of binary data."""
    return f"transform(sequence(0, greatest(0, (octet_length({data}) - 1) div {size})), i -> substring({data}, i * {size} + 1, {size}))"


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write every page to gzip-compressed WARC files under ``path``, which must not exist yet.

    The page with the smallest id of those with equal content is stored as a
    response. A null page is an empty one; a null address is written as such.
    The record id ends in the page's id.
    """
    page = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), F.encode(F.coalesce(html_col, F.lit("")), "UTF-8").alias("body"))
    page = page.withColumn("digest", base32_sha1("body"))
    stored = page.groupBy("digest").agg(F.min("page").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n")
    page = page.join(stored, "digest", "left").withColumn("again", F.coalesce(F.col("page") != F.col("stored"), F.lit(False)))

    text = lambda value: F.encode(value, "UTF-8")
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}"))
    framed = F.expr(f"transform(filter({_pieces('body', CHUNK_BYTES)}, c -> octet_length(c) > 0), c -> concat(encode(concat(lower(hex(octet_length(c))), '\\r\\n'), 'UTF-8'), c, encode('\\r\\n', 'UTF-8')))")
    chunked = F.aggregate(framed, F.encode(F.lit(""), "UTF-8"), lambda all_, one: F.concat(all_, one))
    response = F.concat(text(F.concat(head, F.lit(f"Transfer-Encoding: chunked{_LINE * 2}"))), chunked, text(F.lit(f"0{_LINE * 2}")))
    pointer = text(F.concat(head, F.lit("Content-Length: "), F.octet_length("body").cast("string"), F.lit(_LINE * 2)))
    page = page.withColumn("block", F.when(F.col("again"), pointer).otherwise(response)).drop("body")
    part = page.withColumn("whole", F.octet_length("block")).select("*", F.posexplode(F.expr(_pieces("block", SEGMENT_BYTES))).alias("at", "part")).drop("block")

    field = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit(_LINE))
    some = lambda condition, value: F.when(condition, value).otherwise("")
    record_id = lambda page, at=None: F.concat(F.lit("<urn:page:"), page.cast("string"), *([some(at > 0, F.concat(F.lit(":"), at + 1))] if at is not None else []), F.lit(">"))
    first, many = F.col("at") == 0, F.col("whole") > SEGMENT_BYTES
    last = many & ((F.col("at") + 1) * SEGMENT_BYTES >= F.col("whole"))
    kind = F.when(~first, "continuation").when(F.col("again"), "revisit").otherwise("response")
    header = F.concat(
        F.lit(f"WARC/1.1{_LINE}"),
        field("WARC-Type", kind),
        field("WARC-Record-ID", record_id(F.col("page"), F.col("at"))),
        field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        some(F.col("url").isNotNull(), field("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20"))),
        some(first, F.concat(field("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")), field("Content-Type", F.lit("application/http; msgtype=response")))),
        some(F.col("again"), F.concat(field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")), field("WARC-Refers-To", record_id(F.col("stored"))))),
        some(many, field("WARC-Segment-Number", (F.col("at") + 1).cast("string"))),
        some(~first, field("WARC-Segment-Origin-ID", record_id(F.col("page")))),
        some(last, field("WARC-Segment-Total-Length", F.col("whole").cast("string"))),
        field("Content-Length", F.octet_length("part").cast("string")),
        F.lit(_LINE),
    )
    # A text file of these values with this separator is a WARC file; the cast keeps every byte.
    records = part.select(F.concat(text(header), F.col("part")).cast("string").alias("value"))
    records.write.option("lineSep", _LINE * 2).option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(path)


def parse_records(archive: bytes) -> Iterator[dict]:
    """The records of an archive, by the length that each states."""
    at = 0
    while (at := archive.find(b"WARC/", at)) >= 0:
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].split(b"\r\n")[1:]
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(b":") for line in lines)}
        at = end + 4 + int(fields[b"content-length"])
        record = {name: fields[key].decode("utf-8", "replace") if key in fields else None for name, key in _HEADERS.items()}
        record |= {name: int(record[name]) if record[name] else None for name in ("segment", "total")}
        yield record | {"block": archive[end + 4 : at]}


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"segment": pa.int32(), "total": pa.int64(), "block": pa.binary()}
    schema = pa.schema([(name, kinds.get(name, pa.string())) for name in (*_HEADERS, "block")])
    for batch in batches:
        for archive in batch.column(0):
            rows, size = [], 0
            content = archive.as_py()
            for record in parse_records(gzip.decompress(content) if content.startswith(b"\x1f\x8b") else content):
                rows.append(record)
                size += len(record["block"])
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def http_payload(block: bytes) -> bytes:
    """The body of an HTTP response, chunked transfer framing taken off."""
    head, _, body = block.partition(b"\r\n\r\n")
    if not re.search(rb"(?im)^transfer-encoding:.*\bchunked\s*$", head):
        return body
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _payload(blocks: pa.Array) -> pa.Array:
    return pa.array([http_payload(block.as_py()) if block.is_valid else None for block in blocks], pa.binary())


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit: ``type``, ``id``, ``uri``, ``digest``, ``refers_to``, ``block``, ``payload``, ``complete``.

    ``block`` is the record's content with its segments put together. It and
    ``payload`` are null, and ``complete`` false, where segments are missing or
    their length is not the stated total. A revisit's payload is empty; its
    block holds the HTTP header, which states the length of the page. A folder
    without records gives no rows.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    records = files.mapInArrow(_records, _RECORD)
    single = records.where("segment is null")
    # Groups are the segments of one record; all other records stay where they are.
    segments = records.where("segment is not null").withColumn("id", F.coalesce("origin", "id"))
    first = lambda name: F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name)
    joined = segments.groupBy("id").agg(
        *map(first, ("type", "uri", "digest", "refers_to")),
        F.max("total").alias("total"),
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"),
    )
    whole = F.aggregate("parts", F.encode(F.lit(""), "UTF-8"), lambda all_, one: F.concat(all_, one["block"]))
    joined = joined.withColumn("whole", whole).withColumn("complete", F.expr("type is not null and octet_length(whole) <=> total and parts[size(parts) - 1].segment = size(parts)"))
    columns = ["type", "id", "uri", "digest", "refers_to"]
    found = single.select(*columns, "block", F.lit(True).alias("complete")).union(
        joined.select(*columns, F.when(F.col("complete"), F.col("whole")).alias("block"), "complete")
    )
    return found.select(*columns, "block", arrow_column(_payload, "binary", "block").alias("payload"), "complete")
