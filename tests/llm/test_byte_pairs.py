"""Test the pre-tokenizer against the reference regex, and byte-pair encoding against tiktoken."""

import base64
from hashlib import sha256
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from surgecast.llm import queries
from surgecast.llm.byte_pairs import BytePairEncoding, merge_pairs
from surgecast.llm.inputs import get_tokenizer_path
from surgecast.llm.pretokenizer import piece_starts
from surgecast.llm.ragged import Ragged
from surgecast.session import create_local_df
from tests.llm.corpora import documents, collect_sorted, tricky_texts

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def encoding() -> BytePairEncoding:
    return BytePairEncoding.from_file(get_tokenizer_path(queries.RANKS_FILE))


@pytest.fixture(scope="module")
def ranks(encoding) -> dict[bytes, int]:
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, encoding.rank_file.splitlines())
    }


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(st.lists(tricky_texts, min_size=1, max_size=12))
def test_pretokenizer_matches_regex_and_respects_text_boundaries(texts):
    text_bytes = Ragged.of_bytes(pa.array(texts))
    boundaries = [*piece_starts(text_bytes), len(text_bytes.values)]
    pieces = [
        text_bytes.values[start:end].tobytes().decode()
        for start, end in pairwise(boundaries)
    ]
    assert pieces == [
        piece for text in texts for piece in regex.findall(PRETOKENIZE_PATTERN, text)
    ]


@given(word=st.text("aaeelnorstéß中", min_size=1, max_size=60))
def test_merge_pairs_matches_tiktoken(ranks, library, word):
    assert merge_pairs(word.encode(), ranks) == library.encode_ordinary(word)


def test_encode_matches_tiktoken_across_code_points(spark, encoding, library):
    code_points = [
        code_point for code_point in range(0x32400) if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert encoding.encode(documents(spark, [(1, text)])).select(
        "ids"
    ).first().ids == library.encode_ordinary(text)


def test_round_trip_query_matches_tiktoken_and_restores_text(
    spark, corpus_dir, corpus, library
):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    assert collect_sorted(queries.byte_pair_round_trip(spark, corpus_dir)) == [
        build_expected_row(*doc) for doc in sorted(corpus.items())
    ]


def test_encode_returns_token_byte_offsets_and_round_trips(spark, encoding, library):
    rows = [
        (None, "no id"),
        (1, None),
        (2, "Grüße 🙂, it's  me"),
        (3, "twice"),
        (3, "twice"),
    ]
    encoded = encoding.encode(documents(spark, rows))
    for _, ids, offsets in encoded.collect():
        assert (
            offsets
            == list(accumulate(map(len, library.decode_tokens_bytes(ids)), initial=0))[
                :-1
            ]
        )
    assert collect_sorted(encoding.decode(encoded)) == [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ]


def test_decode_handles_empty_input_and_null_ids_and_rejects_unknown_ids(
    spark, encoding
):
    assert encoding.decode(encoding.encode(documents(spark, []))).isEmpty()
    schema = "doc_id long, ids array<int>"
    assert collect_sorted(
        encoding.decode(create_local_df(spark, [(1, None)], schema))
    ) == [(1, b"")]
    with pytest.raises(PythonException, match="IndexError"):
        encoding.decode(create_local_df(spark, [(1, [10**6])], schema)).collect()
