"""Tests for cached tokenization against the tokenizers library and for reading token files with Spark and NumPy."""

import json
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from surgecast.llm import queries
from surgecast.llm.inputs import get_tokenizer_path
from surgecast.llm.piece_cache import PieceCache
from surgecast.llm.ragged import Ragged
from surgecast.llm.token_files import read_token_files, write_token_files
from surgecast.llm.tokenizing import DocumentTokenizer
from tests.llm.corpora import (
    documents,
    collect_sorted,
    pack_uint32,
    make_random_text,
    tricky_texts,
)


@pytest.fixture(scope="module")
def tokenizer() -> DocumentTokenizer:
    return DocumentTokenizer.from_file(get_tokenizer_path(queries.TOKENIZER), end_id=0)


@given(texts=st.lists(tricky_texts, min_size=1, max_size=12))
def test_word_splitting_preserves_token_ids(tokenizer, library_ids, texts):
    assert [ids.tolist() for ids in tokenizer.encode(pa.array(texts))] == [
        [*library_ids(text), 0] for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = get_tokenizer_path("word_bpe_49k.json")
    text = "It's  A <|x|> test,ok"
    (ids,) = DocumentTokenizer.from_file(path, end_id=7).encode(pa.array([text]))
    assert ids.tolist() == [
        *tokenizers.Tokenizer.from_file(path)
        .encode(text, add_special_tokens=False)
        .ids,
        7,
    ]


def test_token_ids_match_library_across_unicode_scripts(tokenizer, library_ids):
    texts = [
        f"a{chr(codepoint)}b c{chr(codepoint) * 2}d {chr(codepoint)}"
        for codepoint in range(0x530)
    ]
    assert [ids.tolist() for ids in tokenizer.encode(pa.array(texts))] == [
        [*library_ids(text), tokenizer.end_id] for text in texts
    ]


def make_byte_cache_lookup(num_slots: int, cache_misses: list):
    """Return a cached lookup function that treats each text as one piece and uses its bytes as token IDs."""

    def encode_as_bytes(pieces: pa.Array) -> Ragged:
        cache_misses.extend(pieces.to_pylist())
        return Ragged.of_rows(pieces.to_pylist(), np.uint32)

    cache = PieceCache(encode_as_bytes, num_slots)

    def lookup(pieces: list[bytes]) -> list[bytes]:
        texts = Ragged.of_bytes(pa.array(pieces, pa.binary()))
        return [bytes(ids.tolist()) for ids in cache.encode(texts, texts.offsets[:-1])]

    return lookup


def test_piece_is_encoded_once_until_cache_is_full():
    cache_misses, large_piece = [], b"x" * 5000
    lookup = make_byte_cache_lookup(1024, cache_misses)
    for pieces in (
        [b"a", b"b", b"a"],
        [b"b", b"c"],
        [large_piece, b"c", large_piece],
        [b"a"],
    ):
        assert lookup(pieces) == pieces
    assert cache_misses == [b"a", b"b", b"c", large_piece, b"a"]


SIMILAR_PIECES = [
    b"a" * length + suffix
    for length in (0, 7, 8, 15, 16, 22, 23, 24)
    for suffix in (b"a", b"b", b"\0", b"\0\0")
]


@given(
    st.lists(st.lists(st.sampled_from(SIMILAR_PIECES), max_size=6), max_size=8),
    st.sampled_from([1, 7, 64]),
)
def test_cache_handles_slot_collisions_and_shared_prefixes(batches, num_slots):
    assert list(map(make_byte_cache_lookup(num_slots, []), batches)) == batches


def test_query_matches_tokenizers_library(spark, corpus_dir, corpus, library_ids):
    ids_by_doc = {
        doc_id: [*library_ids(text), 0] for doc_id, text in sorted(corpus.items())
    }
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, next(starts), len(ids), zlib.crc32(pack_uint32(ids)))
        for doc_id, ids in ids_by_doc.items()
    ]
    assert collect_sorted(queries.stored_tokens(spark, corpus_dir)) == expected


def test_memory_mapped_parts_form_ordered_stream_and_orphan_files_are_ignored(
    spark, tmp_path, settings, tokenizer, library_ids
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(doc_id, make_random_text(doc_id, 20)) for doc_id in range(-20, 40)]
    write_token_files(documents(spark, rows), str(tmp_path), tokenizer)
    (tmp_path / "part-000001-lost-attempt.tokens").write_bytes(b"\xff" * 9)
    parts = [
        json.loads(line)
        for file in tmp_path.glob("manifest/*.json")
        for line in file.read_text().splitlines()
    ]
    stream = []
    for part in sorted(parts, key=lambda part: part["part"]):
        assert (part["base"], part["dtype"]) == (len(stream), "<u2")
        assert (
            np.memmap(tmp_path / f"{part['name']}.offsets", "<u8", "r")[-1]
            == part["n_tokens"]
        )
        stream += np.memmap(tmp_path / f"{part['name']}.tokens", "<u2", "r").tolist()
    assert len(parts) > 4
    assert stream == [token for _, text in rows for token in (*library_ids(text), 0)]
    assert b"".join(
        ids
        for _, ids in collect_sorted(
            read_token_files(spark, str(tmp_path)), "start", "ids"
        )
    ) == pack_uint32(stream)


def test_handles_32_bit_token_ids_null_doc_ids_and_duplicate_rows(
    spark, tmp_path, tokenizer, library_ids
):
    output_dir = str(tmp_path / "with space")
    end_id = 70000
    rows = [(5, "a"), (5, "a"), (None, None)]
    write_token_files(
        documents(spark, rows),
        output_dir,
        DocumentTokenizer(tokenizer.definition, end_id),
    )
    expected_ids = pack_uint32([*library_ids("a"), end_id])
    assert collect_sorted(read_token_files(spark, output_dir)) == [
        (None, 0, 1, pack_uint32([end_id])),
        (5, 1, 2, expected_ids),
        (5, 3, 2, expected_ids),
    ]


def test_empty_input(spark, tmp_path, tokenizer):
    write_token_files(documents(spark, []), str(tmp_path), tokenizer)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
