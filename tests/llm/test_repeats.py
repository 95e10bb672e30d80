"""Tests for maximal repeat detection and removal against brute-force references."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from surgecast.llm import queries, repeat_starts, repeats
from surgecast.llm.interval_tree import (
    LEFT_DIVERSE,
    Group,
    Suffix,
    read_suffixes,
    scan_suffixes,
)
from surgecast.llm.repeats import find_maximal_repeats, remove_repeats
from tests.llm.corpora import documents, collect_sorted, make_random_text


def all_maximal_repeats(texts: list[bytes], min_bytes: int) -> list[tuple]:
    """Return the length and sorted (doc_id, offset) occurrences of each maximal repeat."""
    occurrences = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_bytes, len(text) + 1):
                occurrences[text[start:end]].append((doc_id, start))

    def has_diverse_context(positions: list[tuple], shift: int) -> bool:
        contexts = {
            (
                texts[doc_id][offset + shift]
                if 0 <= offset + shift < len(texts[doc_id])
                else (doc_id, offset)
            )
            for doc_id, offset in positions
        }
        return len(contexts) > 1

    return sorted(
        (len(text), positions)
        for text, positions in occurrences.items()
        if has_diverse_context(positions, -1)
        and has_diverse_context(positions, len(text))
    )


def reference_remove_repeats(texts: list[bytes], min_bytes: int) -> list[tuple]:
    """Return the removed spans and remaining bytes of each text."""
    window_counts = Counter(
        text[i : i + min_bytes]
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    results = []
    for text in texts:
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if window_counts[text[i : i + min_bytes]] > 1:
                repeat_mask[i : i + min_bytes] = b"x" * min_bytes
        remaining = bytes(
            byte
            for byte, is_repeated in zip(text, repeat_mask, strict=True)
            if not is_repeated
        )
        results.append(
            ([run.span() for run in re.finditer(b"x+", repeat_mask)], remaining)
        )
    return results


@given(
    st.lists(st.text("aaab", max_size=25).map(str.encode), max_size=4),
    st.integers(1, 6),
    st.sets(st.integers(0, 60)),
)
def test_suffix_array_groups_are_independent_of_partition_boundaries(
    texts, min_bytes, boundaries
):
    suffixes_by_key = defaultdict(list)
    for doc_id, text in enumerate(texts):
        known_prefixes = [
            (start, min_bytes) for start in range(len(text) - min_bytes + 1)
        ]
        for start, _, *key, left in read_suffixes(text, known_prefixes, 100):
            suffixes_by_key[tuple(key)].append(((doc_id, start), left))
    entries, positions_by_rank = [], []
    for rank, (key, suffixes) in enumerate(sorted(suffixes_by_key.items())):
        left_contexts = {left for _, left in suffixes}
        entries.append(
            Suffix(
                *key,
                min(left_contexts) if len(left_contexts) == 1 else LEFT_DIVERSE,
                len(suffixes),
                rank,
                rank,
            )
        )
        positions_by_rank.append([position for position, _ in suffixes])
    partitions = (
        entries[start:end] for start, end in pairwise([0, *sorted(boundaries), None])
    )
    partition_results = [
        result
        for partition in partitions
        for result in scan_suffixes(partition, 100, is_cut=True)
    ]
    merged_results = scan_suffixes(
        sorted(result for result in partition_results if isinstance(result, Suffix)),
        100,
        is_cut=False,
    )
    groups = [
        result
        for result in (*partition_results, *merged_results)
        if isinstance(result, Group)
    ]
    actual = [
        (group.length, sorted(sum(positions_by_rank[group.first : group.last + 1], [])))
        for group in groups
    ]
    assert sorted(actual) == all_maximal_repeats(texts, min_bytes)
    assert [group.count for group in groups] == [
        len(positions) for _, positions in actual
    ]


def test_groups_list_all_occurrences_across_partitions_and_levels(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    rng = random.Random(0)
    passage = make_random_text(0, 30)
    texts = [
        passage,
        passage,
        f"x{passage}y",
        passage[9:-9],
        "a" * 60,
        "a" * 45 + passage,
        "ab" * 40 + "é" * 30,
    ]
    texts += [
        "".join(rng.choices("ab", k=3))
        + passage[:20]
        + "".join(rng.choices("ab", k=12))
        for _ in range(80)
    ]
    occurrences = defaultdict(list)
    for repeat_id, length, count, *position in collect_sorted(
        find_maximal_repeats(documents(spark, list(enumerate(texts))), 14)
    ):
        occurrences[repeat_id, length, count].append(tuple(position))
    assert all(
        count == len(positions) for (_, _, count), positions in occurrences.items()
    )
    expected = all_maximal_repeats([text.encode() for text in texts], 14)
    assert (
        sorted((length, positions) for (_, length, _), positions in occurrences.items())
        == expected
    )


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    ids, texts = zip(
        *sorted((doc_id, text.encode()) for doc_id, text in corpus.items()), strict=True
    )
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for doc_id, text, (spans, remaining) in zip(
            ids, texts, reference_remove_repeats(texts, 200), strict=True
        )
    ]
    assert collect_sorted(queries.repeated_passages(spark, corpus_dir)) == expected


def test_handles_min_length_edge_case_rows_and_split_multibyte_characters(spark):
    at_min, below_min, above_min, split_text = (
        make_random_text(seed, 50)[:size]
        for seed, size in enumerate((200, 199, 250, 200))
    )
    rows = [
        (None, f"1{at_min}1"),
        (1, f"2{at_min}2"),
        (2, f"3{below_min}3"),
        (2, f"4{below_min}45"),
        (3, above_min),
        (3, above_min),
        (4, None),
    ]
    rows += [
        (5, f"5{above_min}é"),
        (6, f"6{above_min}è"),
        (7, split_text[:100]),
        (8, split_text[100:]),
        (9, split_text),
        (10, "-" * 201),
    ]
    texts = [(text or "").encode() for _, text in rows]
    expected = [
        (row[0], len(text), *result)
        for row, text, result in zip(
            rows, texts, reference_remove_repeats(texts, 200), strict=True
        )
    ]
    assert collect_sorted(remove_repeats(documents(spark, rows))) == expected


def test_removal_from_near_duplicates_is_exact_despite_suffix_pruning(
    spark, monkeypatch
):
    words = make_random_text(7, 220).split()
    levels = []
    original_build_level = repeats.build_level
    # Each variant replaces a different word. Only the last two texts share both the full passage and the text after it.
    texts = [" ".join([*words[:i], f"x{i}", *words[i + 1 :]]) for i in range(40)]
    texts += [f"{' '.join(words)} {make_random_text(8, 20)}{end}" for end in "12"]
    monkeypatch.setattr(
        repeats,
        "build_level",
        lambda *args: levels.append(original_build_level(*args)) or levels[-1],
    )
    actual = collect_sorted(remove_repeats(documents(spark, list(enumerate(texts)))))
    assert [row[2:] for row in actual] == reference_remove_repeats(
        [text.encode() for text in texts], 200
    )
    assert 10 * levels[1].suffixes.count() < levels[0].suffixes.count()


@pytest.mark.parametrize(("words", "most"), [(1 << 19, 210), (1, 20_000)])
def test_bitmap_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(repeat_starts, "_BITMAP_WORDS", words)
    runs = spark.range(-10_000, 10_000).toDF("minimizer")
    candidates = [
        minimizer
        for (minimizer,) in collect_sorted(
            repeat_starts._prefilter_by_bitmap(runs, runs.filter("minimizer % 100 = 0"))
        )
    ]
    assert (
        set(range(-10_000, 10_000, 100)) <= set(candidates) and len(candidates) <= most
    )


def test_texts_are_stored_with_zstd_during_suffix_sorting(spark, monkeypatch):
    files = []
    original_build_level = repeats.build_level
    monkeypatch.setattr(
        repeats,
        "build_level",
        lambda texts, *args: files.extend(texts.inputFiles())
        or original_build_level(texts, *args),
    )
    passage = make_random_text(9, 60)[:210]
    assert collect_sorted(
        remove_repeats(documents(spark, [(1, f"a{passage}"), (2, f"b{passage}")])),
        "kept",
    ) == [(b"a",), (b"b",)]
    assert files and all(".zstd." in name for name in files)


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
