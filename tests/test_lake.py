"""Tests for atomic table writes, idempotent appends and staging intermediate data in the shared directory."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from surgecast.lake.folders import materialize, get_shared_folder, staged
from surgecast.lake.lakehouse import Lakehouse
from surgecast.lake.table import Table
from surgecast.session import create_local_df
from tests.builders import to_sorted_tuples

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA)


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_df(spark, rows, SCHEMA)


def test_table_exists_after_empty_write(table, frame):
    assert not table.exists() and table.read_or_empty().isEmpty()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.append(frame()) == 0
    assert table.exists() and table.read().dtypes == [
        ("key", "string"),
        ("value", "int"),
    ]


def test_named_batch_append_is_idempotent(table, frame):
    assert table.append(frame(("a", 1), ("a", 1)), batch="12:00/first") == 2
    assert table.append(frame(("b", 2)), batch="12:00/first") == 2
    assert table.append(frame(("c", 3)), batch="second") == 1
    assert to_sorted_tuples(table.read()) == [("a", 1), ("a", 1), ("c", 3)]


def test_replace_allows_schema_change_and_preserves_reader_snapshot(
    spark, table, frame
):
    table.append(frame(("a", 1)))
    snapshot_df = table.read()
    new_schema_table = Table(spark, table.location, "key date, value double")
    assert (
        new_schema_table.replace(
            create_local_df(spark, [(None, 0.5)], "key date, value double")
        )
        == 1
    )
    assert (
        to_sorted_tuples(new_schema_table.read()),
        to_sorted_tuples(snapshot_df),
    ) == ([(None, 0.5)], [("a", 1)])


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table, frame):
    table.replace(frame(("a", 1)))
    failing_df = spark.range(8).select(
        F.lit("x").alias("key"),
        (F.lit(1) / (F.col("id") - 7)).cast("int").alias("value"),
    )
    for write in (table.replace, lambda df: table.append(df, batch="run")):
        with pytest.raises((PySparkException, Py4JJavaError)):
            write(failing_df)
        assert to_sorted_tuples(table.read()) == [("a", 1)]
    table.append(frame(("b", 2)), batch="run")
    assert to_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_upsert_replaces_matched_rows_and_keeps_unmatched_rows(table, frame):
    table.upsert(frame(("a", 1), ("b", 2), (None, 3)), ["key"])
    assert table.upsert(frame(("a", None), ("c", 4), (None, 5)), ["key"]) == 3
    original_files = table.read().inputFiles()
    assert (
        table.upsert(frame(), ["key"]) == 0
        and table.read().inputFiles() == original_files
    )
    assert to_sorted_tuples(table.read()) == [
        (None, 5),
        ("a", None),
        ("b", 2),
        ("c", 4),
    ]


def test_null_keys_conflict_only_when_nulls_equal_is_set(table, frame):
    table.insert_missing(frame(("a", 1), (None, 1)), ["key"])
    assert (
        table.insert_missing(frame(("a", 2), (None, 2)), ["key"], nulls_equal=True) == 0
    )
    assert table.insert_missing(frame(("a", 3), ("b", 3), (None, 3)), ["key"]) == 2
    assert to_sorted_tuples(table.read()) == [(None, 1), (None, 3), ("a", 1), ("b", 3)]


def test_base_dataset_is_read_in_place_and_never_modified(spark, tmp_path, frame):
    base_dir = tmp_path / "base"
    frame(("a", 1)).write.parquet(str(base_dir))
    original_files = sorted(base_dir.iterdir())
    table = Table(spark, str(tmp_path / "table"), SCHEMA, base=str(base_dir))
    table.append(frame(("b", 2)))
    assert to_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]
    table.replace(frame(("c", 3)))
    assert (
        to_sorted_tuples(table.read()) == [("c", 3)]
        and sorted(base_dir.iterdir()) == original_files
    )


def test_table_locations_can_be_overridden_by_name(spark):
    lake = Lakehouse(spark, "root/", locations={"prices": "elsewhere"})
    assert (lake.prices.location, lake.storms.location) == ("elsewhere", "root/storms")
    with pytest.raises(ValueError, match="pricez"):
        Lakehouse(spark, "root", locations={"pricez": "elsewhere"})


def test_materialize_writes_to_checkpoint_dir(spark, frame):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    (file_uri,) = materialize(frame(("a", 1)), "test").inputFiles()
    assert file_uri.startswith(checkpoint_uri)


def test_staged_table_is_removed_after_use(frame):
    with staged(frame(("a", 1)), "test") as staged_df:
        file_path = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert to_sorted_tuples(staged_df) == [("a", 1)]
    assert not file_path.exists() and file_path.parents[2].exists()


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
