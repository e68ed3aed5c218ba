"""A content-addressed web archive.

An archive is a folder with two tables.  ``payloads`` holds the bytes of every
distinct payload once, under its SHA-256.  ``headers`` holds the exact header
block of every WARC record with the SHA-256 of its payload.  Joining the two
gives back the original records, which can be exported as standard WARC files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
#: What the WARC standard calls a record that only names an earlier one with the same payload.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEX_BASE32, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(content: Column) -> Column:
    """Upper-case base32 of the SHA-1: each five hexadecimal digits are four base32 digits."""
    digest = F.sha1(content)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), HEX_BASE32, BASE32)


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _record_header(date: str) -> Column:
    """WARC and HTTP header block of a row with page_id, url, payload_bytes, payload_digest and first_id."""
    revisit = ~F.col("page_id").eqNullSafe(F.col("first_id"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}"),
        _field("Content-Type", F.lit("text/html; charset=utf-8")),
        _field("Content-Length", F.col("payload_bytes").cast("string")),
        F.lit(CRLF),
    )
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _urn(F.col("page_id"))),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, F.concat(_field("WARC-Refers-To", _urn(F.col("first_id"))), _field("WARC-Profile", F.lit(SAME_PAYLOAD)))).otherwise(""),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", length.cast("string")),
        F.lit(CRLF),
        http,
    )


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``pages`` (page_id, url, html) in the new folder ``path``.

    The payload is the html in UTF-8; NULL is empty.  Of equal payloads the
    record with the smallest page_id is a response and the others are revisits
    of it; rows that repeat that page_id are responses too.  Payloads that share
    a SHA-256 must share their length and SHA-1 too, or the job fails.  No pages
    make an archive without records.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.encode(F.col("html").cast("string"), "UTF-8"), F.lit(b""))
    records = pages.select("page_id", F.col("url").cast("string"), payload.alias("payload"))
    records = records.withColumn("payload_key", F.sha2("payload", 256))
    also = F.struct(F.octet_length("payload"), F.sha1("payload"))
    distinct = records.groupBy("payload_key").agg(F.min("payload").alias("payload"), F.min(also).alias("least"), F.max(also).alias("most"), F.min("page_id").alias("first_id"))
    same = F.when(F.col("least") == F.col("most"), F.col("payload")).otherwise(F.raise_error("two payloads share a digest").cast("binary"))
    distinct.select("payload_key", "first_id", same.alias("payload")).write.parquet(f"{path}/payloads")

    firsts = spark.read.parquet(f"{path}/payloads").select("payload_key", "first_id")
    described = records.select("page_id", "url", "payload_key", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    described.join(firsts, "payload_key").select("page_id", "payload_key", _record_header(date).alias("header")).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive with its full payload, revisits included.

    Returns page_id, header, payload, payload_bytes, payload_digest,
    record_type and refers_to.  The payload's bytes are checked against their SHA-256,
    and its length and SHA-1 against those that each record's header states; a
    difference fails the job.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    intact = F.when(F.sha2("payload", 256) == F.col("payload_key"), F.col("payload")).otherwise(F.raise_error("a payload is damaged").cast("binary"))
    payloads = payloads.select("payload_key", intact.alias("bytes")).withColumn("payload_digest", base32_sha1(F.col("bytes")))
    stated = [F.regexp_extract("header", pattern, 1) for pattern in (r"\r\nWARC-Payload-Digest: sha1:(\w+)\r\n", r"\r\nContent-Length: (\d+)\r\n\r\n$")]
    matches = (stated[0] == F.col("payload_digest")) & (stated[1] == F.octet_length("bytes").cast("string"))
    payload = F.when(matches, F.col("bytes")).otherwise(F.raise_error("a header does not describe its payload").cast("binary"))
    refers_to = F.regexp_extract("header", r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>\r\n", 1)
    records = spark.read.parquet(f"{path}/headers").join(payloads, "payload_key").withColumn("payload", payload)
    return records.select(
        "page_id", "header", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest",
        F.regexp_extract("header", r"\r\nWARC-Type: (\w+)\r\n", 1).alias("record_type"),
        F.when(refers_to != "", refers_to).cast("long").alias("refers_to"),
    )


def export_warc(spark: SparkSession, archive: str, path: str) -> None:
    """Write the archive's records as standard ``.warc`` text files below ``path``; revisits carry no payload."""
    payload = F.when(F.col("record_type") == "response", F.decode("payload", "UTF-8")).otherwise("")
    records = read_archive(spark, archive).select(F.concat("header", payload).alias("value"))
    records.write.option("lineSep", CRLF * 2).text(path)
