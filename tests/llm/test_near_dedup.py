"""Tests for MinHash accuracy and for near-duplicate clustering against an all-pairs reference."""

import random
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from surgecast.llm import near_dedup, queries
from surgecast.llm.components import connected_components
from surgecast.llm.minhash import shingle_sets, minhash_signatures
from surgecast.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from surgecast.session import create_local_df
from tests.llm.corpora import documents, collect_sorted, make_random_text


def shingles(text: str, width: int) -> set:
    words = text.encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def cluster_by_brute_force(texts: dict[int, str], width: int) -> list[tuple]:
    doc_shingles = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(doc_shingles, 2):
        overlap = len(doc_shingles[a] & doc_shingles[b])
        if overlap and 100 * overlap >= 80 * (
            len(doc_shingles[a]) + len(doc_shingles[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(doc_shingles[doc_id]), min(cluster), doc_id == min(cluster))
        for doc_id, cluster in sorted(clusters.items())
    ]


@given(
    st.lists(st.text("aAb\x00é \n", max_size=40), min_size=2, max_size=6),
    st.integers(1, 4),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed_sets = [
        set(hashes.tolist())
        for hashes in shingle_sets(pa.array(["", *texts])[1:], width)
    ]
    reference_sets = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_signatures_estimate_jaccard_similarity_across_set_sizes(size):
    word_lists = [[f"{pair}-{word}" for word in range(size)] for pair in range(100)]
    texts = [
        " ".join(subset)
        for words in word_lists
        for subset in (words, words[: size * 4 // 5])
    ]
    signatures = minhash_signatures(shingle_sets(pa.array(texts), 1), 160)
    assert signatures.all()
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.8, abs=0.015)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [*pairwise(path), *((150, leaf) for leaf in range(100, 200)), (300, 300)]
    actual = collect_sorted(
        connected_components(create_local_df(spark, edges, "a long, b long"))
    )
    assert actual == [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in range(101, 200)
    ]


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    assert collect_sorted(
        queries.near_copies(spark, corpus_dir)
    ) == cluster_by_brute_force(corpus, 4)


def test_finds_edges_between_members_dissimilar_to_bucket_centre(spark):
    rng = random.Random(3)
    texts = {
        doc_id: " ".join(map(str, rng.sample(range(18), rng.randint(9, 11))))
        for doc_id in range(160)
    }
    # A band size of 1 produces a few large LSH buckets in which most members do not match the centre.
    config = SimilarityConfig(shingle_words=1, bands=12, band_size=1)
    expected = cluster_by_brute_force(texts, 1)
    assert 10 < sum(not is_kept for *_, is_kept in expected) < 100
    assert (
        collect_sorted(
            find_near_duplicates(documents(spark, list(texts.items())), config)
        )
        == expected
    )


def test_candidate_count_stays_linear_with_many_near_duplicates_and_shared_passage(
    spark, monkeypatch
):
    rng = random.Random(4)
    base_words = make_random_text(0, 150).split()
    passage = make_random_text(1, 70)
    variants = [
        " ".join(word if rng.random() > 0.015 else f"x{i}" for word in base_words)
        for i in range(300)
    ]
    texts = dict(
        enumerate(
            [
                *variants,
                *(f"{passage} {make_random_text(seed, 25)}" for seed in range(2, 302)),
            ]
        )
    )
    candidate_counts = []
    original_confirmed = near_dedup._confirmed

    def count_and_confirm(candidates, *args):
        candidate_counts.append(candidates.select("node", "centre").distinct().count())
        return original_confirmed(candidates, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", count_and_confirm)
    assert collect_sorted(
        find_near_duplicates(documents(spark, list(texts.items())))
    ) == cluster_by_brute_force(texts, 5)
    assert sum(candidate_counts) < 12 * len(texts)


def test_documents_just_below_threshold_are_not_compared_with_entire_cluster(
    spark, monkeypatch
):
    rng = random.Random(6)
    base_words = [f"w{i}" for i in range(90)]

    def make_variant(new_words: list[str]) -> str:
        return " ".join(
            [*rng.sample(base_words, len(base_words) - len(new_words)), *new_words]
        )

    above_threshold = [make_variant([f"c{i}"]) for i in range(200)]
    # Each variant shares its new words with others, so pruning by shared word count eliminates none.
    below_threshold = [
        make_variant([f"f{rng.randrange(600)}" for _ in range(12)]) for _ in range(200)
    ]
    texts = dict(enumerate([*above_threshold, *below_threshold]))
    candidate_counts = []
    original_confirmed = near_dedup._confirmed

    def count_and_confirm(candidates, *args):
        candidate_counts.append(candidates.select("node", "centre").distinct().count())
        return original_confirmed(candidates, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", count_and_confirm)
    result_df = find_near_duplicates(
        documents(spark, list(texts.items())), SimilarityConfig(shingle_words=1)
    )
    assert collect_sorted(result_df) == cluster_by_brute_force(texts, 1)
    # The first two passes compare each member with only one centre per bucket.
    assert len(candidate_counts) == 3 and candidate_counts[-1] < 10 * len(texts)


def test_member_overlap_join_is_not_recomputed_on_each_read(spark, monkeypatch, capsys):
    buckets_df = create_local_df(
        spark,
        [(7, node, 0) for node in range(4)],
        "bucket long, node long, centre long",
    )
    shingles_df = create_local_df(
        spark,
        [(0, [9]), (1, [1, 2, 3, 4]), (2, [1, 2, 3, 4, 5]), (3, [1, 8])],
        "node long, shingles array<long>",
    )
    original_materialize = near_dedup.materialize
    monkeypatch.setattr(
        near_dedup,
        "materialize",
        lambda df, purpose: df.explain() or original_materialize(df, purpose),
    )
    members = near_dedup._find_unresolved_members(
        buckets_df,
        create_local_df(spark, [], "node long, component long"),
        shingles_df,
        SimilarityConfig(),
    )
    assert collect_sorted(members, "node", "private") == [(1, 0), (2, 1)]
    plan = capsys.readouterr().out
    assert "Join [bucket" in plan and "Join [node" not in plan


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    words = make_random_text(5, 104).split()
    rows = [
        (None, " ".join(words)),
        (1, " ".join(words[:84])),
        (2, " ".join(words[21:])),
        (3, None),
        (4, " "),
        (5, "Hi  there"),
    ]
    docs = documents(spark, [*rows, (5, "Hi  there"), (6, "hi\nTHERE")])
    expected = [(None, 1), (1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (5, 5), (6, 5)]
    assert (
        collect_sorted(find_near_duplicates(docs), "doc_id", "component_id") == expected
    )
    deduped_df = drop_near_duplicates(docs)
    assert (
        deduped_df.columns == docs.columns
        and collect_sorted(deduped_df, "doc_id", "text") == rows[1:]
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
