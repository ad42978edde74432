"""Web captures as WARC files, and captures put together again from their records.

A capture is a transaction of three records: the request, the response (or a
revisit, when another capture holds the same payload) and metadata. Request and
metadata name the response's record in ``WARC-Concurrent-To``; reading brings
the records of each transaction together into one nested row.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import tables

#: Shorter payloads are always stored whole.
SHARED_PAYLOAD_BYTES = 1000
#: Pages in one archive file at most.
PAGES_PER_FILE = 2000
#: A payload that very many pages share is joined in so many parts.
SALTS = 32
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = ("record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
                 "payload_bytes long, payload_digest string, content binary")


def record(record_type: str | Column, headers: list[tuple[str, Column]], content: Column) -> Column:
    """One record; the archive's line writer adds the last of its closing line breaks."""
    kind = F.lit(record_type) if isinstance(record_type, str) else record_type
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in headers]
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Date: 1970-01-01T00:00:00Z\r\n"),
                    *(F.coalesce(line, F.lit("")) for line in lines),
                    F.lit("Content-Length: "), F.octet_length(content).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head, content, F.lit("\r\n\r"))


def with_shared_payloads(pages: DataFrame) -> DataFrame:
    """``pages`` with ``refers_to``: the largest ``page_id`` of an equal long payload, or NULL for that page itself."""
    long = pages.where(F.col("payload_bytes") >= SHARED_PAYLOAD_BYTES).select("page_id", "digest")
    holders = (long.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
               .select("digest", "refers_to", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    revisits = (long.withColumn("salt", F.pmod(F.hash("page_id"), F.lit(SALTS))).join(holders, ["digest", "salt"])
                .where("page_id < refers_to").select("page_id", "refers_to", "digest").distinct())
    return pages.join(revisits, ["page_id", "digest"], "left")


def write_archive(pages: DataFrame, path: str) -> None:
    """Write the captures of ``pages`` (``page_id``, ``url``, ``html``) as WARC files under ``path``.

    A NULL html is an empty payload. Rows without a ``page_id`` are written as
    page ``none`` and never refer to others. Line breaks in a url are dropped.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    url = F.coalesce(F.regexp_replace("url", r"[\r\n]+", ""), F.lit(""))
    pages = with_shared_payloads(pages.select(
        "page_id", url.alias("url"), payload.alias("html"), F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha1(payload.cast("binary")).alias("digest")))

    def urn(page: Column, kind: str) -> Column:
        name = F.coalesce(page.cast("string"), F.lit("none"))
        return F.concat(F.lit("<urn:capture:"), name, F.lit(":"), F.col("digest"), F.lit(f":{kind}>"))

    page, revisit = F.col("page_id"), F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    about = [("WARC-Target-URI", F.col("url")), ("WARC-Concurrent-To", urn(page, "response"))]
    request = record("request", [("WARC-Record-ID", urn(page, "request")), *about,
                                 ("Content-Type", F.lit("application/http;msgtype=request"))],
                     F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1\r\n\r\n")))
    response = record(F.when(revisit, "revisit").otherwise("response"), [
        ("WARC-Record-ID", urn(page, "response")), ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Profile", F.when(revisit, PROFILE)), ("WARC-Refers-To", F.when(revisit, urn(F.col("refers_to"), "response"))),
        ("Content-Type", F.lit("application/http;msgtype=response"))],
        F.concat(http, F.when(revisit, "").otherwise(F.col("html"))))
    metadata = record("metadata", [("WARC-Record-ID", urn(page, "metadata")), *about,
                                   ("Content-Type", F.lit("application/warc-fields"))],
                      F.concat(F.lit("page-id: "), F.coalesce(page.cast("string"), F.lit("none")), F.lit("\r\n")))
    (pages.select(F.concat(request, F.lit("\n"), response, F.lit("\n"), metadata))
     .write.option("maxRecordsPerFile", PAGES_PER_FILE).text(path, compression="gzip"))


def parse_records(content: memoryview, with_content: bool) -> Iterator[tuple]:
    """Records of a gzip-compressed archive, in file order."""
    data, at = gzip.decompress(content), 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start = end + 4
        at = start + int(fields["content-length"])
        size = digest = None
        body = data[start:at] if with_content else None
        if fields["warc-type"] in ("response", "revisit"):
            head = data.index(b"\r\n\r\n", start, at) + 4
            http = dict(line.split(": ", 1) for line in data[start:head - 4].decode().split("\r\n")[1:])
            size, digest = int(http["Content-Length"]), fields["warc-payload-digest"].removeprefix("sha1:")
            if fields["warc-type"] == "response" and hashlib.sha1(data[head:at]).hexdigest() != digest:
                raise ValueError(f"payload of {fields['warc-record-id']} doesn't match its digest")
        elif fields["warc-type"] == "metadata":
            body = data[start:at]
        yield (fields["warc-type"], fields["warc-record-id"], fields.get("warc-concurrent-to"), fields.get("warc-refers-to"),
               fields.get("warc-target-uri"), size, digest, body)
        at += 4


def read_records(spark: SparkSession, path: str, with_content: bool = True) -> DataFrame:
    """All records of the archives under ``path``; without content only metadata keep theirs."""
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    types = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.binary()]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                found = list(zip(*parse_records(content.as_buffer(), with_content)))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(found, types)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, RECORD_SCHEMA)


def transactions(records: DataFrame) -> DataFrame:
    """One nested row a capture: ``capture_id`` and its ``request``, ``response`` and ``metadata`` records.

    ``response`` is the response or revisit record. A record that is missing is
    NULL, and one that is written twice counts once.
    """
    whole = F.struct(*(field.split()[0] for field in RECORD_SCHEMA.split(", ")))

    def of(*kinds: str) -> Column:
        return F.max(F.when(F.col("record_type").isin(*kinds), whole))

    return (records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
            .agg(of("request").alias("request"), of("response", "revisit").alias("response"), of("metadata").alias("metadata")))


def page_captures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and tell how each page was stored."""
    path = tables.new_folder(spark, "archives")
    write_archive(tables.read(spark, source_dir, "pages"), path)
    page_type = tables.read(spark, source_dir, "pages").schema["page_id"].dataType
    captures = transactions(read_records(spark, path, with_content=False))
    number = F.regexp_extract(F.col("metadata.content").cast("string"), r"page-id: (-?\d+)", 1)
    refers = F.regexp_extract("response.refers_to", r"^<urn:capture:(-?\d+):", 1)
    return captures.select(
        F.when(number != "", number).cast(page_type).alias("page_id"), F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.record_type").alias("record_type"),
        F.when(refers != "", refers).cast(page_type).alias("refers_to"), F.col("response.target_uri").alias("url"))
