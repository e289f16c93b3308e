"""Content-addressed WARC archive.

Payload bytes are stored once, under their SHA-256 digest; the exact header of
every record is stored apart and names the digest. Original records come back by
joining the two. Stored bytes are checked against their digest when read.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import shared_folder

#: Payloads of fewer bytes are no reason for a revisit record.
LEAST_SHARED_BYTES = 1000
_END = "\r\n"


def _uuid(page_id: Column) -> Column:
    digest = F.sha2(F.concat(F.lit("record:"), F.coalesce(page_id.cast("string"), F.lit(""))), 256)
    return F.concat_ws("-", *(F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))))


def _header(page_id: Column, url: Column, sha1: Column, size: Column, response: Column, date: str) -> Column:
    """Header lines of a response record, or of a revisit record if another page has the response."""
    revisit = response.isNotNull() & ~response.eqNullSafe(page_id)
    one_line = F.regexp_replace(F.coalesce(url, F.lit("")), "[\\r\\n]", " ")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), _uuid(page_id), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), one_line),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), sha1),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:uuid:"), _uuid(response), F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(size)),
    ]
    return F.concat(F.concat_ws(_END, *lines), F.lit(_END * 2))


def write_archive(pages: DataFrame, path: str, captured: datetime | None = None) -> None:
    """Write ``(page_id, url, html)`` rows as WARC records under ``path``, a folder not yet there.

    ``payloads`` holds each distinct payload once, ``headers`` one row per page.
    Of pages with equal payloads of at least 1000 bytes, the one with the largest
    page_id gets the response record and the others revisit it; a NULL html is an
    empty payload. A page_id given twice with one payload is written twice alike.
    A page without an id always has a response record. ``captured`` is the time
    in WARC-Date, with its zone; by default it is now.
    """
    date = (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    (rows.groupBy("digest").agg(F.max("page_id").alias("newest"), F.first("payload").alias("payload"))
     .select("digest", "newest", F.sha1("payload").alias("sha1"),
             F.octet_length("payload").cast("long").alias("size"), "payload")
     .write.parquet(f"{path}/payloads"))
    stored = (pages.sparkSession.read.parquet(f"{path}/payloads")
              .where(F.col("size") >= LEAST_SHARED_BYTES).select("digest", "newest"))
    (rows.select("page_id", "url", "digest", F.sha1("payload").alias("sha1"),
                 F.octet_length("payload").cast("long").alias("size"))
     .join(stored, "digest", "left")
     .select("page_id", "digest",
             _header(F.col("page_id"), F.col("url"), F.col("sha1"), F.col("size"),
                     F.when(F.col("page_id").isNotNull(), F.col("newest")), date).alias("header"))
     .write.parquet(f"{path}/headers"))


def _checked_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Stored payloads; reading one whose bytes no longer give its digest is an error."""
    return (spark.read.parquet(f"{path}/payloads")
            .withColumn("payload", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
                        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest")))))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``page_id``, the whole WARC ``record`` as bytes, and the full ``payload`` also for revisits."""
    revisit = F.col("header").contains("WARC-Type: revisit")
    body = F.when(revisit, F.lit("").cast("binary")).otherwise(F.col("payload"))
    return (spark.read.parquet(f"{path}/headers").join(_checked_payloads(spark, path), "digest")
            .select("page_id", F.concat(F.col("header").cast("binary"), body,
                                        F.lit(_END * 2).cast("binary")).alias("record"), "payload"))


def _line(header: Column, name: str) -> Column:
    """The value of a header line; NULL without such a line."""
    value = F.regexp_extract(header, f"\\r\\n{name}: ([^\\r]*)", 1)
    return F.when(value != "", value)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """What the rebuilt records say: their type, the page that a revisit refers to, and their full payload's size
    and SHA-1."""
    header = F.substring_index(F.col("record").cast("string"), _END * 2, 1)
    records = read_records(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), _line(header, "WARC-Type").alias("record_type"),
        _line(header, "WARC-Refers-To").alias("record_id"))
    pages = (spark.read.parquet(f"{path}/headers").where("page_id IS NOT NULL")
             .select(_line(F.col("header"), "WARC-Record-ID").alias("record_id"), F.col("page_id").alias("refers_to"))
             .distinct())
    return records.join(pages, "record_id", "left").drop("record_id")


def export_files(spark: SparkSession, path: str, target: str) -> None:
    """Write the archive's records as plain WARC files in the folder ``target``."""
    whole = F.col("record").cast("string")
    (read_records(spark, path).select(F.expr("substring(record, 1, length(record) - 4)").alias("record"))
     .select(whole).write.option("lineSep", _END * 2).text(target))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page of the ``pages`` table and read the records back."""
    from uuid import uuid4
    path = f"{shared_folder(spark)}/web-archive-{uuid4().hex}"
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_index(spark, path)
