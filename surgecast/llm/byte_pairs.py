"""Byte-level BPE encoding and lossless decoding using a merge rank file. Neither requires a shuffle."""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgecast.llm.piece_cache import PieceCache
from surgecast.llm.pretokenizer import piece_starts
from surgecast.llm.ragged import Ragged
from surgecast.llm.tasks import (
    chunk_bounds,
    select_id_and_text,
    map_partitions,
    map_texts,
)


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a piece by merging the lowest-ranked adjacent pair, leftmost first, until no pair has a rank.

    Uses a linked list of byte offsets and a heap of candidate pairs to encode very long pieces in O(n log n).
    """
    get_rank, size = ranks.get, len(piece)
    if (piece_rank := get_rank(piece)) is not None:
        return [piece_rank]
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heappush(heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heappush(heap, (rank, start, end, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends[:size]) if end]


class _Codec:
    def __init__(self, rank_file: bytes):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.strip().splitlines())
        }
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )
        self._cache = PieceCache(
            lambda pieces: Ragged.of_rows(
                [merge_pairs(piece, ranks) for piece in pieces.to_pylist()], np.uint32
            )
        )

    def encode(self, column: pa.Array) -> Ragged:
        texts = Ragged.of_bytes(column)
        ids = self._cache.encode(texts, piece_starts(texts))
        return Ragged(ids.values.view(np.int32), ids.offsets)

    def _spelled(self, ids: Ragged) -> Ragged:
        tokens = self._tokens.take(ids.values)
        if tokens.null_count:
            raise IndexError("some ids are not in the vocabulary")
        return Ragged.of_bytes(tokens)

    def decode(self, ids: Ragged) -> Ragged:
        token_bytes = self._spelled(ids)
        return Ragged(token_bytes.values, token_bytes.offsets[ids.offsets])

    def token_offsets(self, ids: Ragged) -> Ragged:
        batch_offsets = self._spelled(ids).offsets
        return Ragged(
            batch_offsets[:-1]
            - np.repeat(batch_offsets[ids.offsets[:-1]], ids.lengths),
            ids.offsets,
        )


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes) -> _Codec:
    """Return the codec, cached per Python worker so that it and its piece cache are reused across tasks."""
    return _Codec(rank_file)


@dataclass(frozen=True)
class BytePairEncoding:
    """Byte-level BPE tokenizer whose vocabulary is serialized with each task.

    Each line of ``rank_file`` holds a base64 token and its rank, which is also its id. There are no
    special tokens.

    Null text is treated as empty and produces no tokens. Long texts and words are not truncated. Rows
    are processed independently, so null ids and duplicate rows pass through. Empty input produces
    empty output, and extra columns are ignored.
    """

    rank_file: bytes

    @classmethod
    def from_file(cls, path: str) -> "BytePairEncoding":
        """Load the ranks from a local file, which only needs to exist on the driver."""
        return cls(Path(path).read_bytes())

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each document, returning ``doc_id``, token ``ids`` and the tokens' starting byte ``offsets``."""

        def encode_batch(batch: pa.RecordBatch) -> list:
            codec = _get_codec(self.rank_file)
            ids = codec.encode(batch["text"])
            return [
                batch["doc_id"],
                ids.to_lists(),
                codec.token_offsets(ids).to_lists(),
            ]

        return map_texts(
            select_id_and_text(docs),
            encode_batch,
            "doc_id long, ids array<int>, offsets array<int>",
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode each row's ``ids``, returning ``doc_id`` and the ``decoded`` bytes. Unknown ids raise an error."""

        def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                for start, end in chunk_bounds(batch["ids"].offsets.to_numpy()):
                    ids = Ragged.of_lists(batch["ids"][start:end])
                    yield [
                        batch["doc_id"][start:end],
                        _get_codec(self.rank_file).decode(ids).to_binary(),
                    ]

        return map_partitions(
            df.select(F.col("doc_id").cast("long"), "ids"),
            decode_batches,
            "doc_id long, decoded binary",
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in one pass to validate a vocabulary. Return ``doc_id``, ``ids`` and ``decoded``."""

        def round_trip_batch(batch: pa.RecordBatch) -> list:
            codec = _get_codec(self.rank_file)
            ids = codec.encode(batch["text"])
            return [batch["doc_id"], ids.to_lists(), codec.decode(ids).to_binary()]

        return map_texts(
            select_id_and_text(docs),
            round_trip_batch,
            "doc_id long, ids array<int>, decoded binary",
        )
