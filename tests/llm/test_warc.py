"""WARC files and the archive, by exact round trips."""

from __future__ import annotations

import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from shopstream.llm.jobs import archived_pages
from shopstream.llm.warc import archive_records, page_records, parse_warc, read_warc, restore_records, write_warc

# All pages are made up for the test. The last one holds what looks like the end of a record and the start of another.
PAGES = [
    (7, "http://a/x y\r\nz", "<p>é 日本</p>" + "long " * 50),
    (3, None, "<p>é 日本</p>" + "long " * 50),
    (12, "http://a/2", "<p>é 日本</p>" + "long " * 50),
    (4, "http://a/3", None),
    (5, "http://a/4", ""),
    (6, "http://a/5", "short"),
    (8, "http://a/6", "short"),
    (None, "http://b", "x" * 100),
    (None, "http://c", "x" * 100),
    (9, "http://d", "y" * 2_000_000),
    (10, "http://e", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n" * 3),
]


@pytest.fixture
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3).checkpoint()


def test_records_survive_files_and_archive(spark, pages, tmp_path):
    records = page_records(pages)
    write_warc(records, str(tmp_path / "warc"))
    read = read_warc(spark, str(tmp_path / "warc"))
    archive_records(read, str(tmp_path / "archive"))
    restored = restore_records(spark, str(tmp_path / "archive"))
    written = sorted(map(tuple, records.collect()))
    assert sorted((x.header, x.payload) for x in read.collect()) == written
    assert sorted((x.header, x.payload) for x in restored.collect()) == written
    assert spark.read.parquet(str(tmp_path / "archive" / "payloads")).count() == len({html or "" for *_, html in PAGES})


def test_pages_are_described_by_their_payloads(spark, pages, tmp_path):
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    found = sorted(map(tuple, archived_pages(spark, str(tmp_path)).collect()), key=str)
    expected = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        same = sorted(other for other, _, text in PAGES if text == html and other is not None)
        first = same[0] if same and len(data) >= 100 else page_id
        expected.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "response" if first == page_id else "revisit", None if first == page_id else first))
    digest = hashlib.sha256(b"x" * 100).hexdigest()
    expected[8] = (None, 100, digest, "revisit", None)  # of two pages without an id, one refers to the other
    assert found == sorted(expected, key=str)


def test_foreign_files():
    record = b"WARC/1.0\r\nWARC-Type: metadata\r\ncontent-length: 11\r\n\r\na\r\n\r\nb: c\r\n\r\n\r\n"
    for data in (record * 2, gzip.compress(record) + gzip.compress(record)):
        assert list(parse_warc(io.BytesIO(data))) == [(record[:53], b"a\r\n\r\nb: c\r\n")] * 2
    for damaged in (record[:60], b"WARC/1.0\r\nWARC-Type: metadata\r\n\r\n", b"WARC/1.0\r\ncontent-length: 0\r\n"):
        with pytest.raises(ValueError):
            list(parse_warc(io.BytesIO(damaged)))


def test_damage_in_the_archive_is_an_error(spark, pages, tmp_path):
    write_warc(page_records(pages), str(tmp_path / "warc"))
    archive_records(read_warc(spark, str(tmp_path / "warc")), str(tmp_path / "archive"))
    payloads = spark.read.parquet(str(tmp_path / "archive" / "payloads"))
    payloads.withColumn("payload", F.concat("payload", F.lit(b"!"))).write.parquet(str(tmp_path / "damaged" / "payloads"))
    spark.read.parquet(str(tmp_path / "archive" / "headers")).write.parquet(str(tmp_path / "damaged" / "headers"))
    with pytest.raises(Exception, match="damaged payload"):
        restore_records(spark, str(tmp_path / "damaged")).collect()


def test_empty_table(spark, pages, tmp_path):
    pages.limit(0).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).count() == 0
