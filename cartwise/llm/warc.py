"""Web archives that store each payload once.

An archive is a folder with two tables. `headers` has the exact header of every
WARC record; `payloads` has each distinct payload under its SHA-256. Records with
a payload that an earlier one holds are revisits. A record is put together again
by joining its header with its payload, and every payload is checked against its
digest when it is read.

Both tables are written through Spark. `write_warc_files` turns an archive into
ordinary WARC files for other tools.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.session import scratch_path

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CRAWLED = "2026-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base 32, as WARC headers give it: eight digits for every five bytes."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _record_id(page_id: Column, copy: Column) -> Column:
    """A URN made from the page's id and, for repeated rows, the number of the copy."""
    digest = F.sha1(F.concat_ws("/", F.coalesce(page_id.cast("string"), F.lit("none")), copy).cast("binary"))
    parts = [F.substring(digest, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("urn:uuid:"), F.concat_ws("-", *parts))


def write_archive(pages: DataFrame, path: str, date: str = CRAWLED) -> None:
    """Archives every row of pages (page_id, url, html) under path.

    A null html is an empty payload and a null url an empty one. Of equal
    payloads the one with the smallest page_id is the response. Repeated rows
    are records of their own, and all but the first are revisits.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ").alias("url"),
                        payload.alias("payload"))
    known = rows.select("page_id", "url", F.sha2("payload", 256).alias("address"),
                        base32_sha1(F.col("payload")).alias("digest"), F.length("payload").alias("length"))
    counted = known.groupBy("page_id", "url", "address", "digest", "length").agg(F.count("*").alias("n"))
    copies = counted.select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))).alias("copy"))
    # Null ids come last, so that a page without an id is a response only if no other can be.
    order = F.struct(F.col("page_id").isNull().alias("unknown"), "page_id", "url")
    first = counted.groupBy("address").agg(F.min(order).alias("first"))
    named = copies.join(first, "address")
    response = (order == F.col("first")) & (F.col("copy") == 1)
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(response, "response").otherwise("revisit")),
        line("WARC-Record-ID", F.concat(F.lit("<"), _record_id(F.col("page_id"), F.concat_ws("/", "url", "copy")), F.lit(">"))),
        line("WARC-Date", F.lit(date)), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(response, "").otherwise(F.concat(
            line("WARC-Profile", F.lit(REVISIT_PROFILE)),
            line("WARC-Refers-To", F.concat(F.lit("<"), _record_id(
                F.col("first.page_id"), F.concat_ws("/", "first.url", F.lit(1))), F.lit(">"))))),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(response, F.col("length")).otherwise(0)), F.lit("\r\n"))
    named.select("page_id", "address", F.when(~response, F.col("first.page_id")).alias("refers_to"),
                 header.cast("binary").alias("header")).write.parquet(f"{path}/headers")
    # Aggregates keep one payload of each address before the shuffle, so copies hardly travel.
    stored = rows.select(F.sha2("payload", 256).alias("address"), "payload")
    stored.dropDuplicates(["address"]).write.parquet(f"{path}/payloads")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """(address, payload); a payload that doesn't match its address stops the job."""
    stored = spark.read.parquet(f"{path}/payloads")
    sound = F.sha2("payload", 256) == F.col("address")
    return stored.select("address", F.when(sound, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("address"))).cast("binary")).alias("payload"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, refers_to, header, payload) of every record, revisits with the payload they refer to."""
    return spark.read.parquet(f"{path}/headers").join(read_payloads(spark, path), "address").drop("address")


def write_warc_files(spark: SparkSession, archive: str, path: str) -> None:
    """Writes the archive's records as WARC files, compressed with gzip.

    Two line ends close a record, so the text writer's separator does that.
    """
    headers = spark.read.parquet(f"{archive}/headers")
    body = F.when(F.col("refers_to").isNull() & F.col("header").cast("string").contains("WARC-Type: response"),
                  F.col("payload").cast("string")).otherwise("")
    records = headers.join(read_payloads(spark, archive), "address")
    records.select(F.concat(F.col("header").cast("string"), body)).write.option("lineSep", "\r\n\r\n").option(
        "compression", "gzip").text(path)


def describe_archive(spark: SparkSession, path: str) -> DataFrame:
    """Per record: payload size and digest, both from the stored payload, and what its header says."""
    payloads = read_payloads(spark, path).select(
        "address", F.length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"))
    kind = F.regexp_extract(F.col("header").cast("string"), r"\nWARC-Type: (\w+)", 1)
    return spark.read.parquet(f"{path}/headers").join(payloads, "address").select(
        "page_id", "payload_bytes", "payload_digest", kind.alias("record_type"), "refers_to")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives the whole pages table and reads the archive back."""
    path = scratch_path(spark, "web-archive")
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return describe_archive(spark, path)
