"""Tests for track archive parsing. All storms and malformed lines are synthetic."""

import gzip
import random

import pytest

from surgecast.sources.track_archive import (
    parse_archive_observations,
    audit_blocks,
    read_archive_files,
)
from tests.builders import NOON, create_input_df, to_sorted_tuples

ARCHIVE = """\
20050822, 0000,  , TD, 20.0N,  70.0W,  25, 1010
AL062005,              ALPHA,      4,
20050823, 1800,  , TD, 23.1N,  75.1W,  30, 1008

\t20050824,  600, L, TS, 23.4N,  75.7W,  35
20050824, 1200,  , TS, 23.8N,  76.2W,-999, 1007
20050824, 1800,  , TS, 24.5N,  76.5W
20050825, 00000,  , HU,      ,  77.0W,    ,
EP072005,                   ,      2,
20050918, 0000,  , TD, 21.3N, 169.9E, -99, 1009
"""
OBSERVATIONS = [
    (3, "AL062005", "ALPHA", "TD", "20050823 1800", "23.1N", "75.1W", "30"),
    (5, "AL062005", "ALPHA", "TS", "20050824 0600", "23.4N", "75.7W", "35"),
    (8, "AL062005", "ALPHA", "HU", "20050825 00000", "", "77.0W", ""),
    (10, "EP072005", "UNNAMED", "TD", "20050918 0000", "21.3N", "169.9E", "-99"),
]


def shuffled_lines(spark, **file_contents):
    rows = [
        (name, line_no, line, NOON)
        for name, text in file_contents.items()
        for line_no, line in enumerate(text.splitlines(), 1)
    ]
    random.Random(1).shuffle(rows)
    return create_input_df(spark, "archive_lines", rows)


@pytest.mark.parametrize("lines_per_slice", [1, 3, 1000])
def test_track_lines_inherit_preceding_header_in_same_file(spark, lines_per_slice):
    lines_df = shuffled_lines(spark, a=ARCHIVE, b=ARCHIVE.splitlines()[0])
    observations_df = parse_archive_observations(lines_df, lines_per_slice)
    assert to_sorted_tuples(observations_df) == [
        ("a", *observation, NOON) for observation in OBSERVATIONS
    ]


def test_audit_counts_skipped_lines(spark):
    assert to_sorted_tuples(
        audit_blocks(shuffled_lines(spark, a=ARCHIVE, b=" \nCP012005, X, ?"), 2)
    ) == [
        ("a", None, None, None, 1, 0, 0, False),
        ("a", 2, "AL062005", 4, 4, 1, 1, True),
        ("a", 9, "EP072005", 2, 1, 0, 0, False),
        ("b", 2, "CP012005", None, 0, 0, 0, False),
    ]


def test_preserves_line_order_across_file_splits(spark, tmp_path, settings):
    file_contents = {"big.txt": ARCHIVE * 40, "small.txt.gz": ARCHIVE}
    (tmp_path / "big.txt").write_text(file_contents["big.txt"].replace("\n", "\r\n"))
    (tmp_path / "small.txt.gz").write_bytes(gzip.compress(ARCHIVE.encode()))
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10

    lines_df = read_archive_files(spark, str(tmp_path))
    actual_lines = [
        (path.rpartition("/")[2], line_no, line)
        for path, line_no, line in to_sorted_tuples(
            lines_df, "file_name", "line_no", "line_text"
        )
    ]
    assert actual_lines == [
        (name, line_no, line)
        for name, text in file_contents.items()
        for line_no, line in enumerate(text.splitlines(), 1)
    ]
    # The first line has no header, but from the second repetition on it inherits the preceding one.
    assert parse_archive_observations(lines_df).count() == 41 * len(OBSERVATIONS) + 39
