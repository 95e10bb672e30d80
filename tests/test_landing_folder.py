"""Tests for landing folder ingestion with many files and interrupted runs. All documents are synthetic."""

import json

import pytest
from pyspark import TaskContext

from surgecast.streaming.landing import ingest_landing_folder
from tests.builders import NOON, feed, create_input_df, item, to_sorted_tuples


@pytest.fixture
def arrive(tmp_path):
    def write_feeds(poll_ids: range) -> None:
        for name in ("feeds", "feeds-log"):
            (tmp_path / name).mkdir(exist_ok=True)
        entries = (
            {"file": f"{n}.xml", "poll_id": n, "fetched_at": NOON.isoformat()}
            for n in poll_ids
        )
        (tmp_path / "feeds-log" / f"{poll_ids.start}.json").write_text(
            "\n".join(map(json.dumps, entries))
        )
        for poll_id in poll_ids:
            (tmp_path / "feeds" / f"{poll_id}.xml").write_text(feed(item()))

    return write_feeds


@pytest.fixture
def run(spark, lake, tmp_path):
    return lambda: ingest_landing_folder(
        lake, str(tmp_path), create_input_df(spark, "price_series", [])
    )["bronze_storms"]


def test_small_files_are_packed_into_few_tasks(spark, arrive, run):
    def get_next_task_id() -> int:
        return (
            spark.sparkContext.parallelize([0], 1)
            .map(lambda _: TaskContext.get().taskAttemptId())
            .first()
        )

    file_count = 100 * spark.sparkContext.defaultParallelism + 200
    arrive(range(file_count))
    first_task_id = get_next_task_id()
    assert run() == file_count
    assert get_next_task_id() - first_task_id < file_count / 4


def test_restart_ingests_interrupted_batch_and_new_files(
    lake, arrive, run, monkeypatch
):
    def failing_append(*_):
        raise InterruptedError

    arrive(range(2))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(lake.bronze_storms, "append", failing_append)
        run()
    arrive(range(2, 3))
    assert (run(), run()) == (3, 0)
    assert to_sorted_tuples(lake.bronze_storms.read(), "poll_id") == [(0,), (1,), (2,)]
