"""Tests for exact deduplication: results, digest index persistence and the anti-join plan."""

from surgecast.llm import queries
from surgecast.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
    text_digest,
)
from surgecast.llm.statements import EXACT_DUPLICATES_SQL
from tests.comparison import assert_same_table
from tests.llm.corpora import documents, collect_sorted


def read_stored_ids(index: DigestIndex) -> list[int]:
    with index.entries() as entries:
        return [keep_id for (keep_id,) in collect_sorted(entries, "keep_id")]


def test_query_matches_sql(spark, corpus_dir, corpus_duck):
    assert_same_table(
        queries.exact_copies(spark, corpus_dir),
        corpus_duck.sql(EXACT_DUPLICATES_SQL).to_arrow_table(),
    )


def test_index_persists_and_reruns_are_idempotent(spark, tmp_path):
    index_dir = str(tmp_path / "it's an index")
    find_exact_duplicates(
        documents(spark, [(1, "old"), (2, "OLD"), (3, "other")]),
        DigestIndex(spark, index_dir, buckets=3),
    )
    new_docs = documents(spark, [(7, "Old"), (8, "new"), (9, "new")])
    for _ in range(2):
        index = DigestIndex(spark, index_dir, buckets=5)
        actual = collect_sorted(
            find_exact_duplicates(new_docs, index),
            "doc_id",
            "keep_id",
            "group_size",
            "kept",
        )
        assert actual == [(7, 2, 1, False), (8, 9, 2, False), (9, 9, 2, True)]
        assert (index.buckets, read_stored_ids(index)) == (3, [2, 3, 9])
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("digest_index")
    ]


def test_ignores_uncommitted_segment(spark, tmp_path):
    uncommitted_df = documents(spark, [(1, "lost")]).select(
        text_digest().alias("digest"), "doc_id"
    )
    uncommitted_df.toDF("digest", "keep_id").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(str(tmp_path / "0000000001-8-buckets"))
    index = DigestIndex(spark, str(tmp_path))
    assert collect_sorted(
        drop_exact_duplicates(documents(spark, [(2, "lost")]), index), "doc_id"
    ) == [(2,)]
    assert read_stored_ids(index) == [2]


def test_anti_join_does_not_shuffle_bucketed_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    digests = documents(spark, [(1, "a"), (2, "b")]).select(
        "doc_id", text_digest().alias("digest")
    )
    index.add(digests)
    with index.entries() as entries:
        plan = (
            index.unseen(digests, entries)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    index_side = plan.rpartition("+- Sort [")[2]
    assert "SortMergeJoin" in plan and "LeftAnti" in plan
    assert (
        "SelectedBucketsCount: 3 out of 3" in index_side
        and "Exchange" not in index_side
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    docs = documents(
        spark,
        [
            (None, "a"),
            (None, "alone"),
            (1, "A"),
            (2, None),
            (3, ""),
            (4, "É"),
            (5, "é"),
            (5, "é"),
        ],
    )
    result_df = find_exact_duplicates(
        docs, DigestIndex(spark, str(tmp_path / "first")), batches=3
    )
    assert collect_sorted(result_df, "doc_id", "keep_id", "group_size") == [
        *[(None, None, 1), (None, 1, 2), (1, 1, 2)],
        *[(2, 3, 2), (3, 3, 2), (4, 4, 1), (5, 5, 2), (5, 5, 2)],
    ]
    deduped_df = drop_exact_duplicates(
        docs, DigestIndex(spark, str(tmp_path / "second"))
    )
    assert deduped_df.columns == docs.columns and collect_sorted(
        deduped_df, "doc_id"
    ) == [(None,), (1,), (3,), (4,), (5,)]
    assert drop_exact_duplicates(
        documents(spark, []), DigestIndex(spark, str(tmp_path / "third")), batches=2
    ).isEmpty()
