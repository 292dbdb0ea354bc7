"""Web archives: pages written as WARC files, and read back with segmented records reassembled.

Long records are written in segments. The reader groups continuation records by the record they began with, orders them
by segment number, checks the total length and undoes the chunked transfer framing of the HTTP message.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.components import stored

SEGMENT_CHARS = 32_768
FILE_RECORDS = 1_000
REVISIT_BYTES = 1_000
PREFIX = "urn:page:"
RECORD = "record_id string, type string, uri string, digest string, segment int, origin string, total long, block binary"
CRLF = "\r\n"


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value; line breaks in a value become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit(CRLF)), F.lit(""))


def write_archive(pages: DataFrame, path: str, segment_chars: int = SEGMENT_CHARS) -> None:
    """Write each page (page_id, url, html) as one WARC record, in gzip files of bounded record counts below ``path``.

    Of pages with equal html of at least 1000 bytes, the one with the largest id is a response and the others are
    revisits of it, which a reader finds by the payload digest. Null html is an empty payload. Every row becomes a record
    with an id of its own, so repeated rows stay apart; ids may be null.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("bytes"))
    first = rows.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(first.drop("n"), "digest", "left")
    revisit = (F.col("bytes") >= REVISIT_BYTES) & F.col("kept").isNotNull() & ~F.col("kept").eqNullSafe(F.col("page_id"))
    chunk = F.when(F.col("bytes") > 0, F.concat(F.lower(F.hex("bytes")), F.lit(CRLF), "html", F.lit(CRLF))).otherwise("")
    message = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Transfer-Encoding: chunked{CRLF}{CRLF}"), chunk, F.lit(f"0{CRLF}{CRLF}"))
    rows = rows.withColumn("revisit", revisit).withColumn("message", F.when(F.col("revisit"), "").otherwise(message))
    blocks = F.when(F.length("message") > segment_chars, F.regexp_extract_all("message", F.lit(f"(?s).{{1,{segment_chars}}}"), F.lit(0))).otherwise(F.array("message"))
    own = F.concat(F.lit(PREFIX), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"), F.expr("uuid()"))
    rows = rows.select("url", "digest", "revisit", F.octet_length("message").alias("total"), blocks.alias("blocks"), own.alias("own"))
    rows = rows.select("*", F.size("blocks").alias("segments"), F.posexplode("blocks").alias("k", "block")).withColumn("k", F.col("k") + 1)
    whole, first_one, own, block = F.col("segments") == 1, F.col("k") == 1, F.col("own"), F.col("block")
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _header("WARC-Type", F.when(~first_one, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit("<"), own, F.when(first_one, "").otherwise(F.concat(F.lit(":"), F.col("k").cast("string"))), F.lit(">"))),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.when(first_one, F.concat(F.lit("sha1:"), "digest"))),
        _header("WARC-Profile", F.when(F.col("revisit"), F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _header("WARC-Segment-Number", F.when(~whole, F.col("k"))),
        _header("WARC-Segment-Origin-ID", F.when(~first_one, F.concat(F.lit("<"), own, F.lit(">")))),
        _header("WARC-Segment-Total-Length", F.when(~whole & (F.col("k") == F.col("segments")), F.col("total"))),
        _header("Content-Type", F.when(first_one, F.lit("application/http; msgtype=response"))),
        _header("Content-Length", F.octet_length(block)),
        F.lit(CRLF),
        block,
    )
    # A record ends with two line ends, which the text writer puts behind every row.
    rows.select(record).write.option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def parse_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, with lower-case names, and block of each record of an uncompressed archive."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while line := file.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        size = int(headers["content-length"])
        block = file.read(size)
        if len(block) != size:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        yield headers, block


def unchunk(message: bytes) -> bytes:
    """The payload of an HTTP message, its chunked framing undone."""
    head, _, body = message.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bare = lambda v: v and v.strip("<>")
    number = lambda v: v and int(v)
    schema = pa.schema([(n, {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in RECORD.split(", "))])
    for batch in batches:
        for content in batch.column("content"):
            rows = []
            for h, block in parse_records(gzip.open(io.BytesIO(content.as_py()))):
                get = lambda name: h.get(f"warc-{name}")
                rows.append((bare(get("record-id")), get("type"), get("target-uri"), get("payload-digest"),
                             number(get("segment-number")), bare(get("segment-origin-id")), number(get("segment-total-length")), block))
                if len(rows) == 100:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Rows (record_id, type, uri, digest, payload) of the archives below a folder; revisits have no payload.

    A record whose segments are missing or don't add up to its total length fails the read.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return reassembled(files.mapInArrow(_records, RECORD))


def reassembled(records: DataFrame) -> DataFrame:
    """Whole records with their payload from single records and segments.

    The input is read twice, which costs less than another copy of the pages on disk.
    """
    keep = ["record_id", "type", "uri", "digest"]
    single = records.where("segment IS NULL").select(*keep, F.array("block").alias("blocks"))
    parts = records.where("segment IS NOT NULL").withColumn("origin", F.coalesce("origin", "record_id"))
    first = F.struct(*keep)
    joined = parts.groupBy("origin").agg(
        F.min_by(first, "segment").alias("first"),
        F.max("total").alias("total"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
    )
    blocks = F.transform("parts", lambda p: p["block"])
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + F.octet_length(p["block"]))
    whole = (length == F.col("total")) & (F.element_at("parts", -1)["segment"] == F.size("parts"))
    fault = F.raise_error(F.concat(F.lit("incomplete record "), "origin")).cast("array<binary>")
    joined = joined.select("first.*", F.when(whole, blocks).otherwise(fault).alias("blocks"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            messages = (b"".join(blocks.as_py()) for blocks in batch.column("blocks"))
            payloads = [unchunk(m) if m else None for m in messages]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(payloads, pa.binary())], names=[*keep, "payload"])

    return single.union(joined).mapInArrow(decode, ", ".join(f"{c} string" for c in keep) + ", payload binary")


def payload_digests(records: DataFrame) -> DataFrame:
    """Rows (page_id, payload_bytes, payload_digest, record_type, refers_to), one for each record.

    Revisits get the figures of the response with their payload digest, and refer to its page.
    """
    page = F.nullif(F.split_part("record_id", F.lit(":"), F.lit(PREFIX.count(":") + 1)), F.lit("")).cast("long")
    figures = F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")
    found = stored(records.select(page.alias("page_id"), *figures, F.col("type").alias("record_type"), F.substring_index("digest", ":", -1).alias("named")), "digests")
    responses = found.where("record_type = 'response'").drop("named").withColumn("refers_to", F.lit(None).cast("long"))
    full = responses.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("payload_digest", "payload_bytes").agg(F.max("page_id").alias("refers_to"))
    revisits = found.where("record_type = 'revisit'").select("page_id", "record_type", F.col("named").alias("payload_digest")).join(full, "payload_digest")
    return responses.unionByName(revisits)
