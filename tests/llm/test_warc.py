"""Tests for deduplicated WARC archives: SQL parity, raw gzip contents and write/read round trips."""

import datetime
import gzip
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from surgecast.llm import queries
from surgecast.llm.statements import PAGE_RECORDS_SQL
from surgecast.llm.warc import read_archives, resolve_revisits, write_archives
from surgecast.llm.warc_records import read_records, sha1_base32
from surgecast.session import create_local_df
from tests.comparison import assert_same_table
from tests.llm.corpora import collect_sorted, make_random_text

# Synthetic test data: HTML that mimics a WARC record and a URL that attempts header injection.
DECEPTIVE_HTML = "é\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\n"
DECEPTIVE_URL = "http://a.example/ü x\r\nWARC-Type: revisit"


def pages(spark, rows):
    df = create_local_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(2)
    return df.withColumns(dict.fromkeys(["payload", "original", "capture"], F.lit(1)))


def test_query_matches_sql(spark, corpus_dir, corpus_duck):
    assert_same_table(
        queries.archived_pages(spark, corpus_dir),
        corpus_duck.sql(PAGE_RECORDS_SQL).to_arrow_table(),
    )


def test_archives_are_valid_and_deduplicate_payloads(spark, tmp_path):
    rows = [
        (
            page_id,
            f"http://a.example/{page_id}",
            make_random_text(page_id if page_id % 3 else -1000, 200),
        )
        for page_id in range(30)
    ]
    captured_at = datetime.datetime(2026, 1, 2, tzinfo=datetime.UTC)
    write_archives(
        pages(spark, rows), str(tmp_path), captured_at=captured_at, archive_bytes=4000
    )
    contents = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    ]
    assert len(contents) > 4 and all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo") for content in contents
    )
    assert b"".join(contents).count(make_random_text(-1000, 200).encode()) == 1
    records = {}
    for record in b"".join(contents).split(b"WARC/1.1\r\n")[1:]:
        header, _, block = record.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
        fields = dict(re.findall(r"([\w-]+): ([^\r]*)", header.decode()))
        assert (fields["Content-Length"], fields["WARC-Block-Digest"]) == (
            str(len(block)),
            f"sha1:{sha1_base32(block)}",
        )
        assert fields["WARC-Date"] == "2026-01-02T00:00:00Z"
        records[fields["WARC-Record-ID"]] = fields
    assert len(records) == len(rows) + len(contents)
    originals = [
        records[fields["WARC-Refers-To"]]
        for fields in records.values()
        if fields["WARC-Type"] == "revisit"
    ]
    assert [fields["WARC-Target-URI"] for fields in originals] == [
        "http://a.example/27"
    ] * 9


def test_edge_case_pages_round_trip_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    rows = [
        (None, None, DECEPTIVE_HTML),
        (1, DECEPTIVE_URL, DECEPTIVE_HTML),
        (2, "u", None),
        (3, "u", ""),
        (3, "u", ""),
    ]
    write_archives(pages(spark, rows), str(tmp_path), min_payload_bytes=1)
    records = read_archives(spark, str(tmp_path))
    assert collect_sorted(records, "page_id", "record_type", "url", "payload") == [
        (None, "revisit", "about:blank", None),
        (
            1,
            "response",
            "http://a.example/%C3%BC%20x%0D%0AWARC-Type:%20revisit",
            DECEPTIVE_HTML.encode(),
        ),
        *((page_id, "response", "u", b"") for page_id in (2, 3, 3)),
    ]
    assert collect_sorted(resolve_revisits(records), "page_id", "refers_to") == [
        (None, 1),
        (1, None),
        (2, None),
        (3, None),
        (3, None),
    ]
    assert collect_sorted(resolve_revisits(records.filter("page_id IS NULL"))) == [
        (None, None, None, "revisit", None)
    ]


def test_empty_input(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path))
    assert resolve_revisits(read_archives(spark, str(tmp_path))).isEmpty()


@pytest.mark.parametrize(
    "content", [b"<html>", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"]
)
def test_corrupt_archive_raises_value_error(content):
    with pytest.raises(ValueError, match="WARC record"):
        list(read_records(pa.BufferReader(gzip.compress(content))))
