"""A content-addressed archive of WARC records.

Payload bytes are stored once, under their SHA-256 digest. Every record keeps its exact header, with the address
of its payload beside it, in a table of its own. Joining both gives back the original records; reading
only headers or digests never moves a payload.

    <path>/headers    record_id, address, header (the WARC header block, exact)
    <path>/payloads   address, payload
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import stage, table_at
from strata.session import new_job_folder

LEAST_REVISIT_BYTES = 1000
RECORD_DATE = "1970-01-01T00:00:00Z"
LINE = "\r\n"


def _record_name(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), record_id.cast("string"), F.lit(">"))


def _header(date: str) -> Column:
    """The header block of one record, up to and with the empty line that ends it.

    Line ends within a url would end its header line, so they are percent-encoded.
    """
    revisit = F.col("refers_to").isNotNull()
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    lines = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_name(F.col("record_id"))), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url), F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Refers-To: "), _record_name(F.col("refers_to"))), F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("size")).cast("string")),
    ]
    return F.concat(F.concat_ws(LINE, *lines), F.lit(LINE + LINE))


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                  date: str = RECORD_DATE) -> None:
    """Write one record per row of ``pages`` below ``path``, which must not exist yet.

    Of rows with equal payloads of 1,000 bytes or more, the one with the largest id is the response and the others
    revisit it; smaller payloads are responses each. A null payload is empty, a null url leaves out its header
    line. Row ids must be unique. An empty table gives empty archives.
    """
    bodies = pages.select(F.col(id_col).cast("long").alias("record_id"), F.col(url_col).alias("url"),
                          F.coalesce(F.col(body_col), F.lit("")).cast("binary").alias("payload"))
    digests = stage(bodies.select("record_id", "url", F.sha2("payload", 256).alias("address"), F.sha1("payload").alias("sha1"),
                                  F.octet_length("payload").cast("long").alias("size")), "digests")
    # Only payloads that recur are joined back, so most rows keep their place.
    copied = stage(digests.groupBy("address").agg(F.max("record_id").alias("last_id"), F.count("*").alias("copies")).where(
        "copies > 1").select("address", "last_id"), "copied")
    records = digests.join(copied, "address", "left").withColumn("refers_to", F.when(
        (F.col("size") >= LEAST_REVISIT_BYTES) & (F.col("last_id") != F.col("record_id")), F.col("last_id")))
    records.select("record_id", "address", _header(date).alias("header")).write.option("compression", "zstd").parquet(
        f"{path}/headers")
    spare = stage(records.where("last_id != record_id").select("record_id"), "spare")
    bodies.join(spare, "record_id", "left_anti").select(F.sha2("payload", 256).alias("address"), "payload").write.option(
        "compression", "zstd").parquet(f"{path}/payloads")


def header_field(name: str) -> Column:
    """The value of a header line, null if the record has none."""
    found = F.regexp_extract("header", f"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of an archive, each with its full payload, also for revisits.

    ``record_id``, ``header``, ``payload``, and from the stored bytes ``payload_bytes``, ``payload_digest`` (SHA-1)
    and ``intact``, whether they still match their address. These are computed where the payload lies: unless
    ``payload`` itself is selected, only digests take part in the join.
    """
    headers = spark.read.schema("record_id long, address string, header string").parquet(f"{path}/headers")
    payloads = spark.read.schema("address string, payload binary").parquet(f"{path}/payloads").select(
        "address", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), (F.sha2("payload", 256) == F.col("address")).alias("intact"))
    return headers.join(payloads, "address").drop("address")


def original_records(spark: SparkSession, path: str) -> DataFrame:
    """``record_id`` and ``record``, the exact bytes of every WARC record: header, content and two line ends."""
    content = F.when(header_field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return read_archive(spark, path).select(
        "record_id", F.concat(F.col("header").cast("binary"), content, F.lit((LINE + LINE).encode())).alias("record"))


def export_warc(spark: SparkSession, path: str, target: str) -> None:
    """Write an archive of UTF-8 payloads as gzipped WARC files for other tools, many records to a file."""
    original_records(spark, path).select(F.expr("CAST(substring(record, 1, octet_length(record) - 4) AS STRING)")).write.option(
        "lineSep", LINE + LINE).option("compression", "gzip").text(target)


def archived_pages_at(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages below the shared folder, read the archive back and report every record."""
    path = new_job_folder(spark, "archive")
    write_archive(table_at(spark, base, "pages"), path)
    return read_archive(spark, path).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest",
        header_field("WARC-Type").alias("record_type"),
        F.regexp_extract(header_field("WARC-Refers-To"), r"(-?\d+)>$", 1).cast("long").alias("refers_to"), "intact")


ARCHIVED_PAGES_SQL = """
WITH p AS (SELECT page_id, encode(coalesce(html, '')) AS body FROM pages),
     q AS (SELECT page_id, body, octet_length(body) AS size, max(page_id) OVER (PARTITION BY body) AS last_id FROM p)
SELECT page_id, size AS payload_bytes, sha1(body) AS payload_digest,
       CASE WHEN size >= 1000 AND last_id <> page_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN size >= 1000 AND last_id <> page_id THEN last_id END AS refers_to, true AS intact
FROM q
"""
