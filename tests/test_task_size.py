"""Tests that writes limit task size and restore the session configuration."""

import pytest
from pyspark.sql import functions as F

from surgecast.lake.folders import stream_files
from surgecast.lake.table import Table
from surgecast.lake.task_size import small_tasks
from surgecast.streaming.runner import run_available_now

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def files(spark, tmp_path, settings):
    """Yield a directory of six 1.6 MB files that Spark would read in one task without a task size limit."""
    settings({"spark.sql.files.openCostInBytes": "1"})
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    input_dir = str(tmp_path / "dense")
    spark.range(1_200_000, numPartitions=6).select(
        F.xxhash64("id").alias("id")
    ).write.parquet(input_dir)
    yield input_dir
    spark.conf.unset("spark.sql.files.minPartitionNum")


def test_write_reads_dense_files_in_small_partitions(spark, tmp_path, files):
    table = Table(spark, str(tmp_path / "table"), "task int")
    table.replace(
        spark.read.parquet(files).select(F.spark_partition_id().alias("task"))
    )
    assert (
        table.read().groupBy("task").count().agg(F.max("count")).first()[0] == 200_000
    )


def test_small_tasks_keeps_stricter_limits_and_restores_config_on_failure(
    spark, settings
):
    settings({MAX_PARTITION_BYTES_KEY: "64k"})
    with pytest.raises(InterruptedError), small_tasks(spark, 500):
        with small_tasks(spark, 20):
            assert (
                spark.conf.get(MAX_PARTITION_BYTES_KEY),
                spark.conf.get(INITIAL_PARTITION_NUM_KEY),
            ) == ("65536", "500")
        raise InterruptedError
    assert (
        spark.conf.get(MAX_PARTITION_BYTES_KEY),
        spark.conf.get(INITIAL_PARTITION_NUM_KEY, None),
    ) == ("64k", None)


def test_stream_reads_dense_files_in_small_partitions(spark, lake, files):
    stream_df = stream_files(spark, files, "id long")
    partition_counts = []
    run_available_now(
        lake,
        "dense",
        stream_df,
        lambda batch_df, _: partition_counts.append(batch_df.rdd.getNumPartitions()),
    )
    assert partition_counts == [6]
