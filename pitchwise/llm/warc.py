"""Web archives (WARC 1.1) that store every payload once.

Pages become ``response`` records with the page behind an HTTP header. Where
several pages have the same payload, only the one with the largest ``page_id``
keeps it; the others become ``revisit`` records that name it. Only headers are
shuffled by payload digest, so a page copied many times costs no payload.

Archives are written by Spark's own text writer, with the blank lines that end
a record as line separator. They can therefore lie in any store Spark writes
to, and a task that is lost and repeated leaves no half-written file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from io import BytesIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwise.llm.common import materialize
from pitchwise.session import scratch_path

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 16 << 20
RECORD_SCHEMA = ("record_id string, record_type string, page_id long, url string, payload_digest string, "
                 "refers_to_record string, payload binary")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a text as archives show it: 32 upper-case base32 characters."""
    digest = F.sha1(payload.cast("binary"))
    # 10 hexadecimal digits are 8 digits to the base of 32
    fives = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(page_id: Column, digest: Column) -> Column:
    """A record's URI; the same page with the same payload always has the same one."""
    key = F.md5(F.concat_ws(" ", page_id.cast("string"), digest).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(key, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def resolve_revisits(headers: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Which records keep their payload, and which record holds that of each other one.

    ``headers`` has ``record_id``, ``page_id``, ``url``, ``digest`` and
    ``payload_bytes``. Adds ``original`` (``page_id`` and ``url`` of the
    response), null for records that are responses themselves.
    """
    originals = (headers.where(F.col("payload_bytes") >= least_bytes).groupBy("digest")
                 .agg(F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("copies"))
                 .where("copies > 1").drop("copies"))
    other = (F.col("payload_bytes") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    return (headers.join(originals, "digest", "left")
            .withColumn("original", F.when(other, F.col("original"))))


def write_archives(spark: SparkSession, pages: DataFrame, path: str, least_bytes: int = 0,
                   date: str | None = None) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to gzip files under ``path``.

    A null page is empty. White space and control characters in a URL are
    written as ``%20``. Payloads of fewer than ``least_bytes`` bytes are
    never replaced by a revisit. Rows that repeat the response's ``page_id``
    are responses as well; a null ``page_id`` counts as the smallest. ``date``
    is the time of capture (``2024-05-01T12:00:00Z``), now if not given.
    """
    html = F.coalesce("html", F.lit(""))
    fetched = (pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20").alias("url"),
                            html.alias("html"), base32_sha1(html).alias("digest"))
               .withColumn("record_id", record_id(F.col("page_id"), F.col("digest"))))
    headers = materialize(spark, fetched.select("record_id", "page_id", "url", "digest",
                                                F.octet_length("html").alias("payload_bytes")), "warc-headers")
    total = headers.agg(F.sum("payload_bytes").alias("bytes"), F.count("*").alias("n")).first()
    per_file = max(1, FILE_BYTES * total["n"] // max(1, (total["bytes"] or 0) + 512 * total["n"]))
    resolved = (resolve_revisits(headers, least_bytes).groupBy("record_id")
                .agg(F.first("original").alias("original")))
    captured = F.lit(date) if date else F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    (fetched.join(resolved, "record_id").select(_record(captured))
     .write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", per_file).text(path))


def _record(captured: Column) -> Column:
    """A whole record without the separator after it."""
    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))  # null, and so left out, where the value is

    revisit = F.col("original").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    original_id = F.when(revisit, record_id(F.col("original.page_id"), F.col("digest")))
    return F.concat_ws(
        "", F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.col("record_id")), field("WARC-Date", captured),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        field("WARC-Profile", F.when(revisit, PROFILE)), field("WARC-Refers-To", original_id),
        field("WARC-Refers-To-Target-URI", F.col("original.url")),
        field("Page-Id", F.col("page_id").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        field("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of one gzip archive, in the columns of ``RECORD_SCHEMA``.

    Fails on a payload that does not match the digest in its header.
    """
    def fields(stream) -> dict[str, str]:
        lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
        return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}

    with gzip.GzipFile(fileobj=BytesIO(content)) as stream:
        while version := stream.readline():
            if not version.strip():
                continue  # the blank lines between records
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            header = fields(stream)
            payload = stream.read(int(header["content-length"])).partition(END.encode())[2]
            digest = header["warc-payload-digest"].removeprefix("sha1:")
            if header["warc-type"] == "revisit":
                payload = None
            elif base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"damaged payload in record {header['warc-record-id']}")
            page = header.get("page-id")
            yield (header["warc-record-id"], header["warc-type"], page and int(page), header.get("warc-target-uri"),
                   digest, header.get("warc-refers-to"), payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records under ``path``; a revisit's ``payload`` is null."""
    names = [column.split()[0] for column in RECORD_SCHEMA.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                records, held = [], 0
                for record in parse_archive(content):
                    records.append(record)
                    held += len(record[-1] or b"")
                    if held > FILE_BYTES // 4:
                        yield pd.DataFrame(records, columns=names).astype({"page_id": "Int64"})
                        records, held = [], 0
                yield pd.DataFrame(records, columns=names).astype({"page_id": "Int64"})

    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
            .select("content").mapInPandas(run, RECORD_SCHEMA))


def follow_revisits(records: DataFrame) -> DataFrame:
    """Give revisits what their response holds: ``payload_bytes``, and its ``page_id`` as ``refers_to``.

    ``records`` has the columns of ``read_archives`` with ``payload_bytes``, null for revisits, as payload.
    """
    responses = (records.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to_record"))
                 .agg(F.max("page_id").alias("refers_to"), F.max("payload_bytes").alias("response_bytes")))
    return (records.join(responses, "refers_to_record", "left")
            .withColumn("payload_bytes", F.coalesce("payload_bytes", "response_bytes").cast("long"))
            .drop("response_bytes"))


def archived_pages(spark: SparkSession, pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to fresh archives in the shared folder and describe every record read back.

    One row per row of ``pages``; an empty table gives none.
    """
    path = scratch_path(spark, "warc")
    write_archives(spark, pages, path, least_bytes)
    read = read_archives(spark, path).withColumn("payload_bytes", F.octet_length("payload")).drop("payload")
    return follow_revisits(materialize(spark, read, "warc-records"))
