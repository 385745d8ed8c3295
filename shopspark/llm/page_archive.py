"""A web archive that stores every payload once.

An archive is a folder with two tables:

* ``payloads`` - the bytes of each distinct payload under its SHA-256 digest;
* ``records``  - one row per page with its exact WARC/1.1 and HTTP header
  block and the digest of its payload.

Of the pages with equal payloads, the one with the smallest id is a
``response``; the others are ``revisit`` records that refer to it.  Joining the
tables on the digest gives every original record back.  Digests are verified:
rows merged under one digest must agree in length and SHA-1, and reading
recomputes the SHA-256 of the stored bytes.

Defined results: a null page is an empty payload; a null url gives an empty
target; null ids come after all others; of rows repeated with one id exactly
one is the response; an empty table gives an empty archive.  Columns other than
``page_id``, ``url`` and ``html`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.llm import tables
from shopspark.sources import store

# Payloads shorter than this are never written as revisits.
MIN_REVISIT_BYTES = 0
CRAWLED_AT = "2025-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32: every five hexadecimal digits make four characters."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _checked(condition: Column, value: Column, message: str) -> Column:
    return F.when(condition, value).otherwise(F.raise_error(F.lit(message)))


def _lines(*lines: str | Column) -> Column:
    return F.concat(*[part for line in lines for part in (line if isinstance(line, Column) else F.lit(line), F.lit("\r\n"))])


def _record_id(entry: str, digest: str) -> Column:
    """A UUID made of the payload digest and the record's number."""
    h = F.md5(F.concat_ws("/", digest, entry).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES, crawled_at: str = CRAWLED_AT) -> None:
    """Write the archive of ``pages`` (page_id, url, html) to the new folder ``path``."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    entries = tables.save(
        keyed.select(
            "page_id", "url", "digest", F.length("payload").cast("long").alias("bytes"), base32_sha1(F.col("payload")).alias("sha1"),
            F.monotonically_increasing_id().alias("entry"),
        ),
        "archive_entries",
    )
    first = entries.groupBy("digest").agg(
        F.min(F.struct(F.col("page_id").isNull().alias("unknown"), "page_id", "entry", "url")).alias("first"),
        F.min("bytes").alias("least"), F.max("bytes").alias("most"), F.min("sha1").alias("one"), F.max("sha1").alias("other"),
    )
    first = first.select("digest", _checked(F.expr("least = most AND one = other"), F.col("first"), "payloads with one digest differ").alias("first"))
    revisit = (F.col("entry") != F.col("first.entry")) & (F.col("bytes") >= min_revisit_bytes)
    http = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", F.concat(F.lit("Content-Length: "), "bytes"), "")
    block = F.length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    header = F.concat(
        _lines(
            "WARC/1.1",
            F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
            F.concat(F.lit("WARC-Record-ID: "), _record_id("entry", "digest")),
            F.lit(f"WARC-Date: {crawled_at}"),
            F.concat(F.lit("WARC-Target-URI: "), F.coalesce("url", F.lit(""))),
            F.concat(F.lit("WARC-Payload-Digest: sha1:"), "sha1"),
        ),
        F.when(
            revisit,
            _lines(
                F.lit(f"WARC-Profile: {_PROFILE}"),
                F.concat(F.lit("WARC-Refers-To: "), _record_id("first.entry", "digest")),
                F.concat(F.lit("WARC-Refers-To-Target-URI: "), F.coalesce("first.url", F.lit(""))),
            ),
        ).otherwise(""),
        _lines("Content-Type: application/http;msgtype=response", F.concat(F.lit("Content-Length: "), block), ""),
        http,
    )
    store.materialize(
        entries.join(first, "digest").select("page_id", F.when(revisit, F.col("first.page_id")).alias("refers_to"), "digest", header.alias("header")),
        f"{path}/records",
    )
    store.materialize(keyed.groupBy("digest").agg(F.first("payload").alias("payload")), f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: page_id, record_type, refers_to, header,
    payload, payload_bytes, payload_digest, and ``record``, its exact WARC bytes."""
    stored = spark.read.parquet(f"{path}/payloads")
    payload = _checked(F.sha2("payload", 256) == F.col("digest"), F.col("payload"), "a stored payload does not match its digest")
    payloads = stored.select("digest", payload.alias("payload")).select(
        "digest", "payload", F.length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest")
    )
    kind = F.regexp_extract("header", r"\r\nWARC-Type: (\w+)\r\n", 1)
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return (
        spark.read.parquet(f"{path}/records")
        .withColumn("record_type", kind)
        .join(payloads, "digest")
        .withColumn("record", F.concat(F.col("header").cast("binary"), body, F.lit(b"\r\n\r\n")))
        .drop("digest")
    )


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, then list the records found in the archive."""
    path = store.work_root(spark, "page_archive")
    write_archive(tables.read(spark, root, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
