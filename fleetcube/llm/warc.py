"""WARC archives in which equal payloads are stored once.

Only headers are shuffled to find equal payloads: page ids and lengths, grouped
by payload digest.  The page with the smallest id keeps its payload in a
response record; the others become revisit records that refer to it.  Archives
are written and read by Spark, so they can lie in any store it reaches.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcube.llm.scratch import shared_path
from fleetcube.llm.words import read_table

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: str) -> Column:
    """A UUID made from the page id, the same whenever a task runs again."""
    return F.regexp_replace(F.md5(F.concat(F.lit("page "), F.col(page_id).cast("string"))),
                            "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def find_revisits(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """``page_id`` and ``original`` of every page whose payload a page with a smaller id holds too.

    Payloads under ``min_bytes`` bytes never count as revisits.
    """
    headers = (pages.select("page_id", F.coalesce("html", F.lit("")).alias("payload"))
               .where(F.octet_length("payload") >= min_bytes).select("page_id", F.sha2("payload", 256).alias("digest")))
    originals = (headers.groupBy("digest").agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") > 1).drop("n"))
    return headers.join(originals, "digest").where(F.col("page_id") != F.col("original")).select("page_id", "original")


def write_archives(pages: DataFrame, path: str, min_bytes: int = 100, records_per_file: int = 20_000) -> None:
    """Write a WARC 1.1 record per page to gzip-compressed archives in the new folder ``path``.

    ``pages`` has a unique ``page_id``, ``url`` and ``html``; other columns are
    ignored.  The payload is the html in UTF-8, empty for null.  A null url is
    written as ``urn:page:`` and the page id; line breaks in urls are removed.
    """
    revisits = find_revisits(pages, min_bytes).withColumnRenamed("page_id", "_page")
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"))
    is_revisit = F.col("original").isNotNull()
    block = F.when(is_revisit, http).otherwise(F.concat(http, payload))
    fields = [
        ("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id("page_id")),
        ("WARC-Date", F.lit(now)),
        ("WARC-Target-URI", F.coalesce(F.regexp_replace("url", r"[\r\n]+", ""), F.concat(F.lit("urn:page:"), F.col("page_id").cast("string")))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.sha2(payload, 256))),
        ("WARC-Profile", F.when(is_revisit, _PROFILE)),
        ("WARC-Refers-To", F.when(is_revisit, _record_id("original"))),
        ("Page-ID", F.col("page_id").cast("string")),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields])
    (pages.join(revisits, F.col("page_id") == F.col("_page"), "left")
     .select(F.concat(header, F.lit("\r\n\r\n"), block).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path))


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and HTTP payload of each record of an open archive, one at a time."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"not a WARC record: {line[:40]!r}")
            continue
        fields = {}
        while (line := archive.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8").partition(":")
            fields[name] = value.strip()
        block = archive.read(int(fields["Content-Length"]))
        yield fields, block.partition(b"\r\n\r\n")[2]


def _headers(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for content in frame["content"]:
            rows = []
            with gzip.open(io.BytesIO(content)) as archive:
                for fields, payload in parse_records(archive):
                    kind = fields["WARC-Type"]
                    digest = hashlib.sha256(payload).hexdigest() if kind == "response" else None
                    if digest and fields["WARC-Payload-Digest"] != f"sha256:{digest}":
                        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
                    rows.append((int(fields["Page-ID"]), fields["WARC-Record-ID"], kind, fields.get("WARC-Refers-To"), digest, len(payload)))
            yield pd.DataFrame(rows, columns=["page_id", "record_id", "record_type", "refers_to", "digest", "bytes"])


def resolve_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read archives back: one row per record, revisits joined to the response they refer to.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to`` (page id of the response, null for responses).  Every
    payload is checked against its digest.
    """
    if spark.read.format("binaryFile").load(path).select("path").isEmpty():
        records = spark.createDataFrame([], "page_id long, record_id string, record_type string, refers_to string, digest string, bytes long")
    else:
        records = spark.read.format("binaryFile").load(path).select("content").mapInPandas(
            _headers, "page_id long, record_id string, record_type string, refers_to string, digest string, bytes long")
    responses = records.where(F.col("record_type") == "response")
    stored = responses.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("original"), F.col("bytes").alias("payload_bytes"),
                              F.col("digest").alias("payload_digest"))
    resolved = records.where(F.col("record_type") == "revisit").join(stored, "refers_to")
    return (responses.select("page_id", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type",
                             F.lit(None).cast("long").alias("refers_to"))
            .union(resolved.select("page_id", "payload_bytes", "payload_digest", "record_type", "original")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives in the shared checkpoint folder and read the archives back."""
    pages = read_table(spark, folder, "pages")
    path = shared_path(pages, "warc")
    write_archives(pages, path)
    return resolve_archives(spark, path)
