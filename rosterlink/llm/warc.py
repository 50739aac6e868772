"""Write pages as deduplicated WARC archives and read such archives back.

Of pages with the same payload one is archived as a response; the others
become revisit records that name it and carry no payload. Only digests and
keys are compared to find them. Archives are gzip files of WARC 1.1 records,
written by Spark's text writer, so any storage that Spark knows can hold
them. The reader streams records by their stated length, whatever their
payload contains, and takes other archives of HTTP responses too.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.llm.joins import stored_keys

MIN_SHARED_BYTES = 100
RECORD_END = "\r\n\r\n"
KEY_HEADER = "WARC-X-Page-Key"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_BATCH = 256


def _record_id(row: Column, digest: Column) -> Column:
    """A URN made from the row and its payload, so a retried task writes the same one."""
    h = F.md5(F.concat_ws(":", row.cast("string"), digest))
    parts = [F.substring(h, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """One header line; nothing for a null value. Line breaks are percent-encoded."""
    clean = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n"))).otherwise("")


def write_archives(pages: DataFrame, path: str, key: str, url: str = "url", payload: str = "html") -> None:
    """Archive every row of ``pages`` below a new ``path``.

    Of rows with equal payloads of at least 100 bytes, that with the
    smallest key is the response (null keys last; of rows with one key, the
    first read), and the others revisit it. Shorter payloads are all
    responses. A null payload is empty. A null key or URL has no header.
    """
    body = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    rows = pages.select(
        F.col(key).alias("key"), F.col(url).cast("string").alias("url"), body.alias("body"),
        F.octet_length(body).alias("size"), F.sha2(body, 256).alias("digest"),
        F.monotonically_increasing_id().alias("row"))
    order = F.struct(F.col("key").isNull().alias("none"), "key", "row", "url")
    shared = rows.filter(F.col("size") >= MIN_SHARED_BYTES).groupBy("digest") \
        .agg(F.min(order).alias("original"), F.count("*").alias("n")).filter("n > 1") \
        .select(F.col("digest").alias("shared"), "original")
    shared = stored_keys(shared, "archives")
    found = rows.join(shared, F.col("digest") == F.col("shared"), "left")
    revisits = F.coalesce(F.col("original.row") != F.col("row"), F.lit(False))
    now = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(RECORD_END))
    content = F.when(revisits, F.lit("")).otherwise(F.col("body"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _record_id(F.col("row"), F.col("digest"))),
        _header("WARC-Date", now), _header("WARC-Target-URI", F.col("url")),
        _header(KEY_HEADER, F.col("key").cast("string")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _header("WARC-Profile", F.when(revisits, PROFILE)),
        _header("WARC-Refers-To", F.when(revisits, _record_id(F.col("original.row"), F.col("digest")))),
        _header("WARC-Refers-To-Target-URI", F.when(revisits, F.col("original.url"))),
        _header("WARC-Refers-To-Date", F.when(revisits, now)),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", (F.octet_length(http) + F.octet_length(content)).cast("string")))
    found.select(F.concat(head, F.lit("\r\n"), http, content).alias("record")) \
        .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def _headers(lines: BinaryIO) -> dict[str, str]:
    """Header lines up to the next empty line, names in lower case."""
    found = {}
    while (line := lines.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of every record; the payload of an HTTP block is its body."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = _headers(archive)
        size = int(headers["content-length"])
        block = archive.read(size)
        if len(block) < size:
            raise ValueError(f"archive ends inside record {headers.get('warc-record-id')}")
        if headers.get("content-type", "").startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        yield headers, block


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per response or revisit record, as written: a revisit has an empty payload.

    ``record_id, record_type, key, url, refers_to_id, stated_digest,
    payload_bytes, payload_digest`` and, if asked for, ``payload``. An
    archive must fit in memory compressed; its records are read one by one.
    """
    names = ("record_id", "record_type", "key", "url", "refers_to_id", "stated_digest", "payload_bytes",
             "payload_digest", "payload")
    fields = ("warc-record-id", "warc-type", KEY_HEADER.lower(), "warc-target-uri", "warc-refers-to",
              "warc-payload-digest")
    kinds = [*[pa.string()] * 6, pa.int64(), pa.string(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                raw = io.BufferedReader(io.BytesIO(content.as_buffer()))
                archive = gzip.GzipFile(fileobj=raw) if raw.peek(2)[:2] == b"\x1f\x8b" else raw
                rows = []
                for headers, payload in records(archive):
                    if headers.get("warc-type") not in ("response", "revisit"):
                        continue
                    rows.append((*map(headers.get, fields), len(payload),
                                 hashlib.sha256(payload).hexdigest(), payload if payloads else None))
                    if len(rows) == RECORDS_PER_BATCH:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(
        run, "record_id string, record_type string, key string, url string, refers_to_id string, "
             "stated_digest string, payload_bytes long, payload_digest string, payload binary")


def resolve_revisits(archived: DataFrame) -> DataFrame:
    """``key, url, record_type, refers_to, payload_bytes, payload_digest`` of every record.

    A revisit gets the size and digest of the payload of the response it
    names, and that response's key as ``refers_to``. All are null if the
    archives lack that response.
    """
    originals = archived.filter("record_type = 'response'").select(
        F.col("record_id").alias("original_id"), F.col("key").alias("original_key"),
        F.col("payload_bytes").alias("original_bytes"), F.col("payload_digest").alias("original_digest"))
    revisit = F.col("record_type") == "revisit"
    return archived.join(originals, F.col("refers_to_id") == F.col("original_id"), "left").select(
        "key", "url", "record_type", F.col("original_key").alias("refers_to"),
        F.when(revisit, F.col("original_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("original_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"))
