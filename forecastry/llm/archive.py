"""A content-addressed archive of web records.

The archive is two tables: ``payloads`` holds the bytes of every distinct
payload once, under its SHA-256 digest, and ``records`` holds the exact WARC
header of every record with the digest that its payload has.  A join of both,
which verifies each payload against its digest, gives back the original records.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
#: What a revisit has in common with the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def page_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 100,
                  captured: datetime | None = None) -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in the new folder ``path``.

    Of the records with equal payloads of at least ``min_revisit_bytes``, that
    with the smallest ``page_id`` is the response and the others revisit it;
    shorter ones are responses all.  ``captured``, by default now, is the date of
    all records; a time without zone counts as UTC.  A null ``html`` is an empty payload, and a
    null ``url`` gives a header without target; line breaks in it are encoded.
    """
    captured = captured or datetime.now(UTC)
    date = (captured.astimezone(UTC) if captured.tzinfo else captured).strftime("%Y-%m-%dT%H:%M:%SZ")
    whole = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    whole = whole.withColumn("digest", F.sha2("payload", 256))
    (whole.groupBy("digest").agg(F.min_by("payload", "page_id").alias("payload"), F.min("page_id").alias("first"))
     .write.parquet(f"{path}/payloads"))
    firsts = pages.sparkSession.read.parquet(f"{path}/payloads").select("digest", "first")
    size = F.col("bytes")
    again = (size >= min_revisit_bytes) & (F.col("page_id") != F.col("first"))
    uri = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = F.concat_ws(
        END, F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), page_uri(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.when(again, f"WARC-Profile: {SAME_PAYLOAD}"),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), page_uri(F.col("first")))),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.concat(F.lit("Content-Length: "), F.when(again, 0).otherwise(size).cast("string")), F.lit(""), F.lit(""))
    (whole.select("page_id", "url", "digest", F.octet_length("payload").alias("bytes")).join(firsts, "digest")
     .select("page_id", "digest", header.alias("header")).write.parquet(f"{path}/records"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``(header, payload, digest)`` of every record, with its full payload.

    A payload that does not have its digest, or is missing, raises an error.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))).alias("payload"))
    return (spark.read.parquet(f"{path}/records").join(payloads, "digest", "left")
            .select("header", F.coalesce("payload", F.raise_error(F.concat(F.lit("missing payload "), F.col("digest"))))
                    .alias("payload"), "digest"))


def warc_records(archive: DataFrame) -> DataFrame:
    """The records of :func:`read_archive` as WARC bytes; revisits have an empty block."""
    block = F.when(header_field("WARC-Type") == "revisit", F.encode(F.lit(""), "UTF-8")).otherwise(F.col("payload"))
    return archive.select(F.concat(F.encode("header", "UTF-8"), block, F.encode(F.lit(END * 2), "UTF-8")).alias("record"))


def header_field(name: str) -> Column:
    """A field of the column ``header``, null where the header lacks it."""
    found = F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)


def record_report(archive: DataFrame) -> DataFrame:
    """Page id, payload size and digest, type and target of revisits, from what was read back."""
    number = r"<urn:page:(-?[0-9]+)>"
    return archive.select(
        F.regexp_extract(header_field("WARC-Record-ID"), number, 1).cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        F.regexp_extract(header_field("WARC-Refers-To"), number, 1).cast("long").alias("refers_to"))
