"""A web archive that stores every payload once.

An archive has two Parquet tables. ``payloads`` holds the bytes of each
distinct payload under its SHA-256 digest. ``headers`` holds the exact header
of each WARC record and the digest of its payload. Reading joins the two, so
the original record is header, empty line and payload, byte for byte. Each
payload is hashed again when it is read; one that no longer fits its digest
stops the job.

``export_files`` writes the records as standard WARC/1.1 files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm.storage import new_folder

NEWLINE = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SMALLEST_REVISIT = 100


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null. Line breaks in a value become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit(NEWLINE)), F.lit(""))


def page_records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """A WARC record for each page: ``page_id``, ``header``, ``payload`` and its ``digest``.

    The payload is the page's ``html`` in UTF-8; a null one is empty. Of the
    pages with the same payload of at least 100 bytes, that with the smallest
    ``page_id`` is a response and the others are revisits that refer to it.
    Smaller payloads are always responses, and so are rows that repeat the
    response's ``page_id``.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"), F.length(payload).alias("size")
    )
    first = (
        rows.where(F.col("size") >= SMALLEST_REVISIT).groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("uses"))
        .where("uses > 1").select(F.col("digest").alias("_digest"), "first_id")
    )
    rows = rows.join(first, F.col("digest") == F.col("_digest"), "left")
    revisit = F.col("_digest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    header = F.concat(
        F.lit(f"WARC/1.1{NEWLINE}"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _field("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        _field("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first_id").cast("string"), F.lit(">")))),
        _field("Content-Type", F.lit("text/html; charset=utf-8")),
        _field("Content-Length", F.when(revisit, 0).otherwise(F.col("size"))),
    )
    return rows.select("page_id", header.cast("binary").alias("header"), "payload", "digest")


def store(records: DataFrame, folder: str) -> None:
    """Writes ``records`` (``header``, ``payload``, ``digest``) as a new archive in ``folder``."""
    records.select("header", "digest").write.option("compression", "zstd").parquet(f"{folder}/headers")
    (
        records.select("digest", "payload").dropDuplicates(["digest"])
        .write.option("compression", "zstd").parquet(f"{folder}/payloads")
    )


def load(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive: ``header``, ``payload`` and ``digest``, as they were stored."""
    checked = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("payload doesn't fit its digest "), "digest")).cast("binary")
    )
    payloads = spark.read.parquet(f"{folder}/payloads").select("digest", checked.alias("payload"))
    return spark.read.parquet(f"{folder}/headers").join(payloads, "digest").select("header", "payload", "digest")


def header_field(name: str) -> Column:
    """The value of a field in a record's ``header``, null where the header lacks it."""
    value = F.regexp_extract(F.col("header").cast("string"), rf"(?m)^{name}: (.*)$", 1)
    return F.when(value != "", value)


def export_files(records: DataFrame, folder: str, compression: str = "gzip") -> None:
    """Writes ``records`` as WARC files. A revisit has its header only, as the standard lays down."""
    body = F.when(header_field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    record = F.concat("header", F.lit(NEWLINE.encode()), body).cast("string")
    records.select(record).write.option("lineSep", NEWLINE * 2).option("compression", compression).text(folder)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page, then lists the records that the archive gives back."""
    archive = new_folder(spark, "archive")
    store(page_records(spark.read.parquet(f"{folder}/pages.parquet")), archive)
    number = lambda name: F.regexp_extract(header_field(name), r"<urn:page:(-?\d+)>", 1)
    as_id = lambda column: F.when(column != "", column).cast("long")
    return load(spark, archive).select(
        as_id(number("WARC-Record-ID")).alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        as_id(number("WARC-Refers-To")).alias("refers_to"),
        header_field("WARC-Target-URI").alias("url"),
    )
