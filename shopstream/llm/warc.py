"""Web archive files, and an archive that stores equal payloads once.

``write_warc`` and ``read_warc`` turn records into standard WARC files and back. A record is
its exact ``header`` (the WARC header and, where there is one, the HTTP header) and its
``payload``. ``archive_records`` keeps the headers of all records in one table and each distinct
payload in another, under its SHA-256 digest; ``restore_records`` joins them to the original
records again and checks every payload against its digest.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.tables import release_memory

#: Records in a file, which a reader takes as a whole, and bytes of records handed on at once.
FILE_RECORDS, BATCH_BYTES = 4096, 1 << 22
#: Payloads of fewer bytes don't make a record a repeat of another.
REPEAT_BYTES = 100
RECORD_END = "\r\n\r\n"
_RECORDS = pa.schema([("file", pa.string()), ("number", pa.int64()), ("header", pa.binary()), ("payload", pa.binary())])


def page_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """A response record (header, payload) for each page, its payload the html in UTF-8.

    The record's id is ``urn:page:`` and the page's. A null html is an empty payload, a null url an empty
    target. White space and control characters in a url, which would break the header, become %20.
    """
    payload = F.coalesce(F.encode(html, "UTF-8"), F.lit(b""))
    http = F.format_string("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n", F.length(payload))
    lines = {
        "WARC-Type": F.lit("response"),
        "WARC-Record-ID": F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">")),
        "WARC-Date": F.lit(dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": F.coalesce(F.regexp_replace(url, r"[\x00-\x20\x7F]+", "%20"), F.lit("")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.sha2(payload, 256)),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": (F.length(http) + F.length(payload)).cast("string"),
    }
    fields = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in lines.items()]
    header = F.concat(F.lit("WARC/1.1\r\n"), *fields, F.lit("\r\n"), http)
    return pages.select(F.encode(header, "UTF-8").alias("header"), payload.alias("payload"))


def write_warc(records: DataFrame, folder: str) -> None:
    """Writes records (header, payload) as gzipped WARC files into a new folder."""
    whole = F.concat("header", F.coalesce("payload", F.lit(b""))).cast("string")  # the cast keeps bytes as they are
    writer = records.select(whole).write.option("lineSep", RECORD_END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", FILE_RECORDS).text(folder)


def parse_warc(file: io.BufferedIOBase) -> Iterator[tuple[bytes, bytes]]:
    """(header, payload) of each record of a WARC file, compressed or not."""
    stream = gzip.GzipFile(fileobj=file) if file.read(2) == b"\x1f\x8b" else file
    file.seek(0)
    while line := stream.readline():
        if not line.strip():
            continue
        header = line
        while (line := stream.readline()).strip():
            header += line
        length = re.search(rb"(?mi)^Content-Length:\s*(\d+)", header)
        if not line or not length:
            raise ValueError("a WARC record has no end of its header, or no length")
        block = stream.read(int(length[1]))
        if len(block) < int(length[1]):
            raise ValueError("a WARC record is cut off")
        http = block.find(b"\r\n\r\n") + 4 if re.search(rb"(?mi)^Content-Type:\s*application/http", header) else 0
        http = http if http > 3 else 0
        yield header + line + block[:http], block[http:]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), _RECORDS)], schema=_RECORDS)

    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            rows, size = [], 0
            for number, (header, payload) in enumerate(parse_warc(io.BytesIO(content.as_buffer()))):
                rows.append((path, number, header, payload))
                size += len(header) + len(payload)
                if size >= BATCH_BYTES:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)
        release_memory()


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all WARC files in a folder: file, number (its place there), header and payload.

    Headers and payloads are the files' exact bytes. A damaged file is an error.
    """
    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(_parse, "file string, number long, header binary, payload binary")


def header_field(header: Column, name: str) -> Column:
    """The value of a field of a record's header, or null."""
    return F.nullif(F.regexp_extract(header.cast("string"), rf"(?mi)^{name}:\s*(.*?)\r?$", 1), F.lit(""))


def page_of(record_id: Column) -> Column:
    """The page id in a record's id, or null."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def archive_records(records: DataFrame, folder: str) -> None:
    """Stores records, as ``read_warc`` gives them, in a new folder: headers apart, and equal payloads once.

    Each payload names the first record that has it: by page id, then record id and place.
    """
    record_id = header_field(F.col("header"), "WARC-Record-ID")
    described = records.select("*", record_id.alias("record_id"), F.sha2("payload", 256).alias("payload_digest"))
    described.drop("payload").write.option("compression", "zstd").parquet(os.path.join(folder, "headers"))
    first = F.min(F.struct(page_of(F.col("record_id")).alias("page_id"), "record_id", "file", "number")).alias("first")
    payloads = described.groupBy("payload_digest").agg(F.any_value("payload").alias("payload"), first)
    payloads.write.option("compression", "zstd").parquet(os.path.join(folder, "payloads"))


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """The original records of an archive, each with its exact header and payload.

    ``payload_digest`` is the payload's SHA-256 in hexadecimal, ``payload_bytes`` its size. Of
    records with equal payloads of 100 bytes or more, the first has ``record_type`` response and
    the others are a revisit, with the first one's id in ``refers_to``. All other records are
    a response. A payload that doesn't fit its digest any more is an error.
    """
    headers, payloads = (spark.read.parquet(os.path.join(folder, name)) for name in ("headers", "payloads"))
    digest = F.sha2("payload", 256)
    damaged = F.raise_error(F.concat(F.lit("damaged payload in the archive: "), "payload_digest"))
    payloads = payloads.select(
        F.when(digest == F.col("payload_digest"), digest).otherwise(damaged.cast("string")).alias("payload_digest"),
        "payload", F.length("payload").cast("long").alias("payload_bytes"), "first",
    )
    place = F.struct("file", "number") == F.struct("first.file", "first.number")
    repeat = (F.col("payload_bytes") >= REPEAT_BYTES) & ~place
    return headers.join(payloads, "payload_digest").select(
        "file", "number", "record_id", "header", "payload", "payload_digest", "payload_bytes",
        F.when(repeat, "revisit").otherwise("response").alias("record_type"),
        F.when(repeat, F.col("first.record_id")).alias("refers_to"),
    )
