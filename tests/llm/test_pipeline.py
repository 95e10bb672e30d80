"""Tests that each corpus pipeline stage processes the output of the previous stage."""

import pytest

import corpus_pipeline
from surgecast.lake.folders import materialize
from tests.llm.corpora import documents, collect_sorted, pack_uint32, make_random_text

pytestmark = pytest.mark.filterwarnings("ignore:.*anyone can reverse")


def test_each_stage_filters_or_transforms_expected_rows(spark, corpus_dir, library_ids):
    # The low-quality text and the card number are synthetic test data.
    card_number = "4111111111111111"
    base_text = make_random_text(2, 300)
    long_text = make_random_text(4, 9000)
    rows = [
        (None, make_random_text(0, 40)),
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, make_random_text(5, 80).replace(" ", "$$$ ")),
    ]
    rows += [
        (5, make_random_text(1, 40)),
        (6, make_random_text(1, 40).capitalize()),
        (7, base_text),
        (8, f"{base_text} more"),
    ]
    rows += [
        (9, f"{make_random_text(3, 40)} {card_number}"),
        (10, long_text),
        (10, long_text),
    ]
    docs, ids_per_stage = documents(spark, rows), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, corpus_dir), name)
        assert result_df.dtypes == docs.dtypes
        docs = result_df
        ids_per_stage.append([doc_id for (doc_id,) in collect_sorted(docs, "doc_id")])
    assert ids_per_stage == [
        [None, 5, 6, 7, 8, 9, 10, 10],
        [None, 6, 7, 8, 9, 10],
        [None, 6, 7, 9, 10],
        [None, 6, 7, 9, 10],
    ]
    texts = collect_sorted(docs, "doc_id", "text")
    assert [doc_id for doc_id, text in texts if (doc_id, text) not in rows] == [9]
    pieces = collect_sorted(
        corpus_pipeline.pack_sequences(spark, docs, corpus_dir),
        "doc_id",
        "piece",
        "ids",
    )
    assert b"".join(ids for *_, ids in pieces) == b"".join(
        pack_uint32([*library_ids(text), 2]) for _, text in texts
    )


def test_every_stage_handles_empty_input(spark, corpus_dir):
    assert all(
        stage(spark, documents(spark, []), corpus_dir).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )


def test_pipeline_runs_end_to_end_on_sample_corpus(spark, corpus_dir, corpus):
    retained_texts = [
        corpus[doc_id]
        for (doc_id,) in collect_sorted(
            corpus_pipeline.run(spark, corpus_dir).filter("piece = 0"), "doc_id"
        )
    ]
    assert (
        len(corpus) / 2 < len(retained_texts) == len(set(retained_texts)) < len(corpus)
    )
