"""Tests for WARC reading and writing. All pages and archives, even corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import random
import re
from io import BufferedReader, BytesIO

import pytest
from pyspark.sql import datasource

from reelkin.llm.page_archives import archive_pages, index_pages
from reelkin.llm.warc import HEADER_COLUMNS, WarcReader, read_warc, write_warc
from reelkin.llm.warc_records import (
    CorruptArchiveError,
    RecordReader,
    encode_gzip_record,
)
from tests.llm.corpus import bag, generate_text
from tests.support import make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
EXTERNAL_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nX-Note: one\r\n two\r\n"
    b"content-length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: https://a.example/\r\n"
    b"Content-Type: application/http\r\nContent-Length: 29\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\nWARC/1.0\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: request\r\nWARC-Target-URI: http://b.example/\r\n"
    b"Content-Length: 0\r\n\r\n\r\n\r\n",
]
ARCHIVE_LAYOUTS = {
    "plain.warc": b"".join(EXTERNAL_RECORDS),
    "members.warc.gz": b"".join(map(gzip.compress, EXTERNAL_RECORDS)),
    "whole.warc.gz": gzip.compress(b"".join(EXTERNAL_RECORDS)),
}


@pytest.fixture
def foreign_dir(tmp_path) -> str:
    for name, content in ARCHIVE_LAYOUTS.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "_unfinished.warc.gz.open").write_bytes(b"left by a lost executor")
    return str(tmp_path)


def make_record_reader(archive: bytes) -> RecordReader:
    return RecordReader(BufferedReader(BytesIO(archive)))


def expected_index_row(page_id, html: str, record_type: str, refers_to=None) -> tuple:
    digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    return page_id, len(html.encode()), digest, record_type, refers_to


def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path):
    page = "<p>é 😀</p>\r\n\r\nWARC/1.1\r\n"
    long_page = generate_text(1, 50_000)
    rows = [
        (5, "http://a.example/x y\r\nWARC-Type: fake", page),
        (3, None, page),
        (3, None, page),
    ]
    rows += [(None, "", page), (7, "u", None), (8, "u", ""), (9, "u", long_page)]
    archive_pages(
        make_df(spark, PAGES_SCHEMA, rows).selectExpr("*", "1 AS payload"),
        str(tmp_path),
    )
    assert bag(index_pages(spark, str(tmp_path))) == bag(
        [
            expected_index_row(3, page, "response"),
            *(
                expected_index_row(page_id, page, "revisit", 3)
                for page_id in (3, 5, None)
            ),
            expected_index_row(7, "", "response"),
            expected_index_row(8, "", "revisit", 7),
            expected_index_row(9, long_page, "response"),
        ]
    )
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert warc_bytes.count(page.encode()) == 1
    assert (
        b"WARC-Target-URI: http://a.example/x%20y%0D%0AWARC-Type:%20fake\r\n"
        in warc_bytes
    )
    assert (
        len(set(re.findall(rb"WARC-Record-ID: <urn:uuid:[-0-9a-f]{36}>", warc_bytes)))
        == 7
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    archive_pages(
        make_df(spark, PAGES_SCHEMA, rows), str(tmp_path), min_revisit_bytes=3
    )
    records_df = read_warc(spark, str(tmp_path), extra_headers=["Page-ID"])
    assert sorted(records_df["page_id", "record_type", "payload"].collect()) == [
        ("1", "response", b"ab"),
        ("2", "response", b"ab"),
        ("3", "response", b"abc"),
        ("4", "revisit", b""),
    ]


def test_empty_input_writes_empty_directory(spark, tmp_path):
    archive_pages(make_df(spark, PAGES_SCHEMA, []), f"file:{tmp_path}/new folder")
    assert index_pages(spark, f"file:{tmp_path}/new folder").collect() == []


def test_reads_all_external_archive_layouts(spark, foreign_dir):
    records_df = read_warc(
        spark, foreign_dir, extra_headers=["X-Note"], partition_bytes=1
    )
    assert records_df.rdd.getNumPartitions() == 3
    expected = [
        ("warcinfo", "one two", None, b"info"),
        ("response", None, "HTTP/1.1 200 OK", b"WARC/1.0\r\n"),
        ("request", None, None, b""),
    ]
    assert bag(records_df["record_type", "x_note", "http_headers", "payload"]) == bag(
        expected * 3
    )


def test_predicate_is_pushed_down_and_downstream_filters_do_not_leak(
    spark, foreign_dir
):
    condition = "target_uri LIKE 'http%' AND length(payload) < 99"
    records_df = read_warc(spark, foreign_dir, condition)
    plan = records_df._jdf.queryExecution().executedPlan().toString()
    post_scan_filters = " ".join(re.findall(r"Filter \(.*", plan))
    assert "payload" in post_scan_filters and "target_uri" not in post_scan_filters
    requests_df = records_df.filter("record_type = 'request'")
    responses_df = records_df.filter("record_type = 'response'")
    assert bag(requests_df.union(responses_df)[["record_type"]]) == {
        ("request",): 3,
        ("response",): 3,
    }
    assert records_df.count() == 6


@pytest.mark.parametrize(
    "predicate, types",
    [
        (datasource.EqualTo(("record_type",), "request"), {"request"}),
        (
            datasource.In(("record_type",), ("request", "warcinfo")),
            {"request", "warcinfo"},
        ),
        (
            datasource.Not(datasource.StringStartsWith(("target_uri",), "https")),
            {"request"},
        ),
        (datasource.IsNull(("target_uri",)), {"warcinfo"}),
        (datasource.GreaterThan(("content_length",), 4), {"response"}),
    ],
)
def test_reader_applies_pushed_header_predicates(foreign_dir, predicate, types):
    schema = datasource.StructType().add("record_type", "string")
    reader = WarcReader(foreign_dir, schema, HEADER_COLUMNS, 1 << 20)
    payload_predicate = datasource.IsNotNull(("payload",))
    assert list(reader.pushFilters([predicate, payload_predicate])) == [
        payload_predicate
    ]
    (partition,) = reader.partitions()
    assert {
        record_type
        for batch in reader.read(partition)
        for record_type in batch[0].to_pylist()
    } == types


def test_skipped_blocks_are_not_decompressed():
    random_bytes = random.Random(1).randbytes(99_999)
    corrupt_record = bytearray(
        encode_gzip_record({"WARC-Type": "response"}, random_bytes, 1)
    )
    corrupt_record[5000:-8] = bytes(len(corrupt_record) - 5008)
    archive = bytes(corrupt_record) + encode_gzip_record(
        {"WARC-Type": "metadata"}, b"wanted", 1
    )
    reader = make_record_reader(archive)
    assert [
        reader.block() for headers in reader if headers["warc-type"] == "metadata"
    ] == [b"wanted"]
    reader = make_record_reader(archive)
    with pytest.raises(CorruptArchiveError):
        [reader.block() for _ in reader]


@pytest.mark.parametrize(
    "archive",
    [
        EXTERNAL_RECORDS[1][:-12],
        gzip.compress(EXTERNAL_RECORDS[1])[:-20],
        encode_gzip_record({}, random.Random(1).randbytes(9999), 1)[:-100],
        b"<html>",
    ],
    ids=["plain", "gzip", "skippable", "not WARC"],
)
def test_corrupt_archive_raises_error(archive):
    with pytest.raises(CorruptArchiveError):
        list(make_record_reader(archive))


def test_files_roll_over_and_failed_write_commits_nothing(spark, tmp_path):
    records_df = spark.range(6, numPartitions=2).selectExpr(
        "id", "'resource' AS record_type"
    )
    with pytest.raises(Exception, match="line break"):
        write_warc(
            records_df.selectExpr("if(id = 5, 'a\\nb', 'a') AS target_uri"),
            str(tmp_path),
        )
    assert list(tmp_path.glob("*.warc.gz")) == []
    write_warc(records_df, str(tmp_path), file_bytes=1)
    assert len(list(tmp_path.glob("*.warc.gz"))) == 6
