"""Tests for bin completion against exhaustive search and for the layout of packed sequences."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate, chain

import pytest
from hypothesis import given
from hypothesis import strategies as st

from surgecast.llm import queries
from surgecast.llm.bin_completion import (
    best_fit_decreasing,
    pack_by_bin_completion,
    lower_bound,
)
from surgecast.llm.inputs import get_tokenizer_path
from surgecast.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from surgecast.llm.tokenizing import DocumentTokenizer
from surgecast.session import create_local_df
from tests.llm.corpora import documents, collect_sorted, pack_uint32, make_random_text


def min_bin_count(lengths: list[int], capacity: int) -> int:
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted((*bins[:i], load + length, *bins[i + 1 :])))
            for bins in packings
            for i, load in enumerate((*bins, 0))
            if load + length <= capacity
        }
    return min(map(len, packings))


def count_gapless_sequences(rows, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= capacity
    return len(sequences)


@given(st.lists(st.integers(1, 40) | st.integers(7, 20), max_size=11))
def test_bin_completion_is_optimal_with_large_step_budget(lengths):
    bins = pack_by_bin_completion(lengths, 40, steps=10**6)
    assert sorted(chain(*bins)) == sorted(lengths) and all(
        sum(contents) <= 40 for contents in bins
    )
    assert lower_bound(lengths, 40) <= len(bins) == min_bin_count(lengths, 40)


def test_bin_completion_finds_perfect_packings_that_best_fit_misses():
    rng, improved_count = random.Random(1), 0
    for _ in range(200):
        pairs = [(rng.randint(25, 45), rng.randint(20, 35)) for _ in range(5)]
        lengths = [
            length
            for first, second in pairs
            for length in (first, second, 100 - first - second)
        ]
        assert len(pack_by_bin_completion(lengths, 100, steps=10**6)) == 5
        improved_count += len(best_fit_decreasing(lengths, 100)) > 5
    assert improved_count > 100


@pytest.mark.parametrize("steps", [0, 1, 50, 5000])
def test_step_limited_search_packs_all_items_and_is_no_worse_than_best_fit(steps):
    lengths = random.Random(steps).choices(range(100, 600), k=500)
    bins = pack_by_bin_completion(lengths, 1024, steps)
    assert sorted(chain(*bins)) == sorted(lengths) and max(map(sum, bins)) <= 1024
    assert len(bins) <= len(best_fit_decreasing(lengths, 1024))


def test_query_splits_and_packs_every_document(spark, corpus_dir, corpus, library_ids):
    expected = []
    for doc_id, text in sorted(corpus.items()):
        ids = [*library_ids(text), 2]
        for piece, end in enumerate(range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)):
            start = max(end - 1024, 0)
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(pack_uint32(ids[start:end])),
                )
            )
    rows = queries.packed_pieces(spark, corpus_dir).collect()
    assert sorted(row[:5] for row in rows) == expected
    assert count_gapless_sequences(rows, 1024) <= len(
        best_fit_decreasing([row.length for row in rows], 1024)
    )


def test_pooled_packing_is_near_optimal_with_skewed_lengths(spark):
    lengths = random.Random(2).choices(range(1, 129), k=2000) + [37] * 1000
    pieces = create_local_df(
        spark,
        [(n, 0, length, -1) for n, length in enumerate(lengths)],
        "doc_id long, piece int, length long, offset long",
    )
    rows = pack_pieces(pieces, 128, pool_size=500).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(lengths)))
    assert count_gapless_sequences(rows, 128) <= lower_bound(lengths, 128) * 1.01


def test_sequences_contain_token_ids_of_null_and_duplicate_rows(spark, library_ids):
    tokenizer = DocumentTokenizer.from_file(
        get_tokenizer_path(queries.TOKENIZER), end_id=2
    )
    rows = [
        (None, "no id"),
        (1, None),
        (2, "twice"),
        (2, "twice"),
        (3, make_random_text(3, 30)),
        (4, " a" * 15),
    ]
    pieces = pack_pieces(tokenize_and_split(documents(spark, rows), tokenizer, 16), 16)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(pieces).collect()
    }
    tokens_by_doc = defaultdict(bytes)
    for doc_id, _, sequence_id, offset, length in collect_sorted(
        pieces, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        tokens_by_doc[doc_id] += sequences[sequence_id][
            4 * offset : 4 * (offset + length)
        ]
    assert tokens_by_doc == {
        doc_id: pack_uint32([*library_ids(text), 2]) * rows.count((doc_id, text))
        for doc_id, text in rows
    }
    assert pack_pieces(
        tokenize_and_split(documents(spark, []), tokenizer, 16), 16
    ).isEmpty()
