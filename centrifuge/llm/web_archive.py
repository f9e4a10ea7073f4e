"""A content-addressed web archive.

Payload bytes are stored once, under a strong digest.  Record headers are stored as
they are, one row per record, with the digest of their payload.  A join brings the
original records back, byte for byte.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

CRLF = "\r\n"
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


@dataclass(frozen=True)
class Archive:
    """The two tables of an archive: ``records`` and ``payloads``, both keyed by ``content``."""

    folder: str

    def records(self, spark: SparkSession) -> DataFrame:
        """``page_id, url, header, content``: exact header bytes and the key of the payload."""
        return spark.read.parquet(f"{self.folder}/records")

    def payloads(self, spark: SparkSession) -> DataFrame:
        """``content, payload``: every payload once."""
        return spark.read.parquet(f"{self.folder}/payloads")


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary data in upper-case base 32, as WARC headers write it."""
    digest = F.sha1(data)
    parts = (F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8))
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def page_records(pages: DataFrame, min_revisit_bytes: int = 0, written_at: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """One WARC record per page: ``page_id, url, header, content`` and ``stores``, whether the payload is new.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    smallest ``page_id`` is a response and the others are revisits that refer to it.  A null
    ``html`` is an empty payload, a null ``url`` an empty target.  Rows that share a
    ``page_id`` become one record each.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    page = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.octet_length(payload).cast("bigint").alias("size"),
                        base32_sha1(payload).alias("digest"), F.sha2(payload, 256).alias("content"))
    first = page.groupBy("content").agg(F.min("page_id").alias("first_id"), F.min_by("url", F.struct("page_id", "url")).alias("first_url"))
    page = page.join(first, "content")
    revisit = (F.col("size") >= min_revisit_bytes) & (F.col("page_id") > F.col("first_id"))
    record_id = lambda number: F.concat(F.lit("<urn:page:"), number.cast("string"), F.lit(">"))
    lines = [
        F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), F.coalesce(record_id(F.col("page_id")), F.lit("<urn:page:none>"))),
        F.lit(f"WARC-Date: {written_at}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("first_id")))),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To-Target-URI: "), F.regexp_replace("first_url", r"[\r\n]", ""))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("size")).cast("string")),
    ]
    header = F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF + CRLF)).cast("binary")
    return page.select("page_id", "url", header.alias("header"), "content")


def write_archive(pages: DataFrame, folder: str, **options) -> Archive:
    """Archive ``pages`` in a new folder: exact headers in one table, every distinct payload once in the other."""
    page_records(pages, **options).write.parquet(f"{folder}/records")
    page = pages.select(F.coalesce("page_id", F.lit(2**63 - 1)).alias("number"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    page = page.withColumn("content", F.sha2("payload", 256))
    keepers = page.groupBy("content").agg(F.min("number").alias("number"))
    stored = page.join(keepers, ["content", "number"], "left_semi").dropDuplicates(["content", "number"])
    stored.select("content", "payload").write.parquet(f"{folder}/payloads")
    return Archive(folder)


def read_records(spark: SparkSession, archive: Archive) -> DataFrame:
    """The original records ``page_id, url, header, payload``, each payload checked against its key.

    A revisit comes with the payload that it refers to.  Altered payload bytes raise an error.
    """
    payloads = archive.payloads(spark)
    sound = F.when(F.sha2("payload", 256) == F.col("content"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("payload does not match its digest: "), F.col("content"))))
    checked = payloads.select("content", sound.alias("payload"))
    return archive.records(spark).join(checked, "content").select("page_id", "url", "header", "payload")


def header_field(header: Column, name: str) -> Column:
    """The value of a named field in header bytes, or null where the field is missing."""
    found = F.regexp_extract(F.decode(header, "UTF-8"), f"(?m)^{name}: ([^\\r\\n]*)", 1)
    return F.when(found != "", found)


def export_warc(spark: SparkSession, archive: Archive, folder: str) -> None:
    """Write the archive as WARC files: header, stored payload and the closing line breaks of every record."""
    records = read_records(spark, archive)
    stored = F.when(header_field(F.col("header"), "WARC-Type") == "response", F.decode("payload", "UTF-8")).otherwise("")
    records.select(F.concat(F.decode("header", "UTF-8"), stored)).write.option("lineSep", CRLF + CRLF).text(folder)
