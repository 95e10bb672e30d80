"""Tests that shard assignment is balanced, contiguous, stratified and deterministic."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from surgecast.llm import queries
from surgecast.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import documents, collect_sorted


def assert_shards_balanced_and_contiguous(
    assignments: list[tuple], num_shards: int
) -> None:
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows in one source, some null sources and many single-row sources."""
    source_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 = 0 THEN NULL WHEN id % 5 = 0 THEN 'own' || id ELSE 's' || id % 4 END"
    return spark.range(3001).selectExpr("id AS doc_id", f"{source_expr} AS source")


def test_query_returns_shard_and_metadata_for_every_document(spark, corpus_dir, corpus):
    sharded_df = queries.stratified_shards(spark, corpus_dir)
    contents = sorted((doc_id, text.encode()) for doc_id, text in corpus.items())
    expected = [
        (doc_id, len(content) + 16, zlib.crc32(content), "rows", None)
        for doc_id, content in contents
    ]
    assert (
        collect_sorted(sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert_shards_balanced_and_contiguous(
        collect_sorted(sharded_df, "shard", "slot"), 40
    )


def test_every_shard_preserves_source_distribution(skewed):
    rows = assign_shards(skewed, 7).collect()
    assert_shards_balanced_and_contiguous([(row.shard, row.slot) for row in rows], 7)
    source_shard_counts = Counter((row.source, row.shard) for row in rows)
    for source, total in Counter(row.source for row in rows).items():
        assert all(
            abs(source_shard_counts[source, shard] - total / 7) <= 1 + 0.04 * total / 7
            for shard in range(7)
        )
    singleton_counts = Counter(
        row.shard for row in rows if str(row.source).startswith("own")
    )
    assert max(singleton_counts.values()) < 2 * min(
        singleton_counts[shard] for shard in range(7)
    )


def test_assignment_depends_on_seed_but_not_partitioning(skewed, settings):
    baseline = collect_sorted(assign_shards(skewed, 7))
    settings({"spark.sql.shuffle.partitions": "3"})
    assert (
        collect_sorted(assign_shards(skewed.repartition(5), 7))
        == baseline
        != collect_sorted(assign_shards(skewed, 7, seed=1))
    )


def test_written_shards_are_in_slot_order(skewed, tmp_path):
    write_shards(assign_shards(skewed, 2), str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(1500))


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs = documents(spark, [(None, None), (None, ""), (1, "a"), (1, "a")]).withColumn(
        "slot", F.lit("old")
    )
    sharded_df = assign_shards(docs, 6, stratum="key")
    assert sharded_df.columns == [*docs.columns[:-1], "shard", "slot"]
    assert collect_sorted(sharded_df, "doc_id", "text") == collect_sorted(
        docs, "doc_id", "text"
    )
    assert_shards_balanced_and_contiguous(
        collect_sorted(sharded_df, "shard", "slot"), 6
    )
    assert assign_shards(documents(spark, []), 6, stratum="key").isEmpty()
