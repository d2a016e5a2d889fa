"""WARC archives without repeated payloads: resolve revisits, write fresh records, read them back.

Only headers (an id, a digest and a size) are shuffled, by payload digest, to
find the record that keeps each repeated payload.  Payloads stay where they
were read unless the table of repeated digests is too large to broadcast.

Archives are written by Spark's text writer, whose line separator is the end
mark of a WARC record.  So the writer's commit protocol holds: a lost
executor's unfinished files never appear, on any file system that Spark knows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.session import run_folder
from freightlens.sources.store import stage

VERSION = "WARC/1.1"
RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_BYTES = 64 << 20
READ_SCHEMA = ("record_id string, url string, record_type string, refers_to string, payload_digest string, "
               "payload_bytes long, payload binary")


def page_records(pages: DataFrame, id_col: str, url_col: str, payload_col: str) -> DataFrame:
    """Pages as records (record_id, url, payload_digest, payload_bytes, payload); a null payload is an empty one."""
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    return pages.select(F.col(id_col).alias("record_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"),
                        F.sha1(payload.cast("binary")).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_bytes"))


def repeated_payloads(headers: DataFrame, least_bytes: int) -> DataFrame:
    """(payload_digest, payload_bytes, original): the largest id that has the payload, for those of several records."""
    return headers.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest", "payload_bytes").agg(
        F.max("holder").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1 AND original IS NOT NULL").drop("n")


def record_text(original: str) -> Column:
    """The bytes of a record up to its end mark; with an ``original`` it is a revisit without payload."""
    revisit = F.col(original).isNotNull()
    urn = lambda value: F.concat(F.lit("<urn:record:"), F.url_encode(F.coalesce(value.cast("string"), F.lit(""))), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes"), F.lit("\r\n\r\n"))
    size = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    field = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    header = F.concat(
        F.lit(VERSION), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", urn(F.col("record_id"))), field("WARC-Date", now),
        F.coalesce(field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "%0A")), F.lit("")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, F.concat(field("WARC-Refers-To", urn(F.col(original))), field("WARC-Profile", F.lit(PROFILE)))).otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")), field("Content-Length", size), F.lit("\r\n\r\n"))
    return F.concat(header, http, F.when(revisit, "").otherwise(F.coalesce(F.col("payload").cast("string"), F.lit(""))))


def write_archives(records: DataFrame, path: str, least_bytes: int = 1000, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write records as WARC files of about ``archive_bytes``, each payload of ``least_bytes`` or more only once.

    Of records with equal payloads the one with the largest id keeps it, as a
    response; the others become revisits that refer to it.  A record that
    comes without payload, from an older archive's revisit, refers to the
    record that has it.  Shorter payloads are all kept.  Rows that repeat the
    keeper's id are responses too.  A null url is left out of the header.
    """
    spark = records.sparkSession
    staging = run_folder(spark, "warc")
    holder = F.when(F.col("payload").isNotNull(), F.col("record_id")).alias("holder")
    headers = stage(spark, records.select("payload_digest", "payload_bytes", holder), staging)
    n, size = headers.agg(F.count(F.lit(1)), F.sum("payload_bytes")).first()
    per_file = max(1, archive_bytes * n // max(1, size or 0))
    # Read back from storage its size is known, so Spark broadcasts it only if it is small.
    originals = stage(spark, repeated_payloads(headers, least_bytes), staging)
    refers_to = F.when(~F.col("original").eqNullSafe(F.col("record_id")), F.col("original"))
    resolved = records.join(originals, ["payload_digest", "payload_bytes"], "left").withColumn("original", refers_to)
    resolved.select(record_text("original").alias("value")).write.option("lineSep", RECORD_END).option(
        "maxRecordsPerFile", per_file).text(path)


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of one archive, by the lengths in their headers; a payload that differs from its digest is an error."""
    at, size = 0, len(content)
    while at < size:
        start = at
        body = content.index(b"\r\n\r\n", at) + 4
        version, *lines = content[at:body - 4].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        end = body + int(fields["content-length"])
        payload = content.index(b"\r\n\r\n", body, end) + 4
        stated = re.search(rb"(?i)\r\ncontent-length: *(\d+)", content[body:payload])
        named = lambda field: unquote(m[1].replace("+", " ")) if (m := re.search(r"<urn:record:(.*)>", fields.get(field, ""))) else None
        digest, size_stated = fields["warc-payload-digest"].removeprefix("sha1:"), int(stated[1]) if stated else end - payload
        found = None if fields["warc-type"] == "revisit" else content[payload:end]
        if found is not None and (hashlib.sha1(found).hexdigest(), len(found)) != (digest, size_stated):
            raise ValueError(f"the payload of the record at byte {start} is damaged")
        yield (named("warc-record-id") or None, fields.get("warc-target-uri"), fields["warc-type"], named("warc-refers-to"), digest, size_stated, found)
        at = end + len(RECORD_END)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``; a revisit has no payload but the digest and size of the one it refers to."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = list(parse_archive(content.as_py()))
                if rows:
                    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                     [field.split()[0] for field in READ_SCHEMA.split(", ")])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, READ_SCHEMA)


def verified_revisits(records: DataFrame) -> DataFrame:
    """Records without payloads; digest and size of a revisit are those of the response that it refers to, null if that is missing."""
    headers = records.drop("payload")
    responses = headers.where("record_type = 'response'").select(
        F.col("record_id").alias("of"), F.col("payload_digest").alias("found_digest"), F.col("payload_bytes").alias("found_bytes")).distinct()
    revisits = headers.where("record_type = 'revisit'").join(responses, F.col("refers_to") == F.col("of"), "left")
    own = revisits.withColumns({"payload_digest": F.col("found_digest"), "payload_bytes": F.col("found_bytes")}).select(*headers.columns)
    return headers.where("record_type <> 'revisit'").unionByName(own)
