"""Tokenize text with a word-level cache, calling the ``tokenizers`` library only on cache misses."""

import json
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from surgecast.llm.piece_cache import PieceCache
from surgecast.llm.ragged import Ragged

# An optional space followed by Latin, Greek or Cyrillic letters. Byte-level pre-tokenization never splits these.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-ҁ]+$"
_WORDS_PER_CALL = 32


def _byte_symbols() -> np.ndarray:
    """Build the byte-to-Unicode table: visible Latin-1 maps to itself, other bytes to code points from U+0100."""
    is_remapped = np.array(
        [not chr(byte).isprintable() or chr(byte) == " " for byte in range(256)]
    )
    return np.where(is_remapped, 255 + np.cumsum(is_remapped), np.arange(256)).astype(
        "<u4"
    )


def _word_boundaries(content: np.ndarray) -> np.ndarray:
    """Return a mask of the positions between bytes where splitting does not affect byte-level pre-tokenization.

    Only boundaries between ASCII bytes are considered, so the result is valid for any Unicode version.
    """
    is_visible = (content > 0x20) & (content < 0x7F)
    is_letter = ((content | 0x20) >= ord("a")) & ((content | 0x20) <= ord("z"))
    is_space = content == 0x20
    is_newline = content == 0x0A
    is_boundary = (is_visible[:-1] & (is_space | is_newline)[1:]) | (
        is_letter[:-1] & (is_visible & ~is_letter)[1:]
    )
    is_boundary[:-1] |= is_space[1:-1] & is_visible[2:]
    is_boundary[1:] |= is_visible[:-2] & is_newline[1:-1] & is_visible[2:]
    return is_boundary


class _Encoder:
    def __init__(self, definition: str):
        self._library = tokenizers.Tokenizer.from_str(definition)
        self._library.encode_special_tokens = True
        self._library.no_truncation()
        self._library.no_padding()
        pre_tokenizer = self._library.pre_tokenizer
        self._splits_at_words = (
            self._library.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                token.special
                for token in self._library.get_added_tokens_decoder().values()
            )
        )
        self._symbols = _byte_symbols()
        self._separator = self._separator_id() if self._splits_at_words else None
        self._cache = PieceCache(
            self._ask_library if self._separator is None else self._encode_words
        )

    def _separator_id(self) -> int | None:
        """Return the NUL byte's token id if the model is BPE, never merges it and has no word-boundary rules."""
        model = self._library.model
        nul_symbol = chr(self._symbols[0])
        is_plain_bpe = isinstance(model, tokenizers.models.BPE) and not (
            model.ignore_merges
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        is_never_merged = [
            token for token in self._library.get_vocab() if nul_symbol in token
        ] == [nul_symbol]
        return (
            model.token_to_id(nul_symbol) if is_plain_bpe and is_never_merged else None
        )

    def _encode_words(self, pieces: pa.Array) -> Ragged:
        is_plain = pc.match_substring_regex(
            pieces.cast(pa.large_string()), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        plain_ids = self._ask_model(pieces.filter(is_plain))
        other_ids = self._ask_library(pieces.filter(~is_plain))
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return Ragged.of_bytes(
            pa.concat_arrays([plain_ids.to_binary(), other_ids.to_binary()]).take(
                indices
            ),
            np.uint32,
        )

    def _ask_model(self, plain_words: pa.Array) -> Ragged:
        """Encode plain words by passing them to the model in NUL-delimited batches; they need no pre-tokenization."""
        words = Ragged.of_bytes(plain_words)
        mapped_text = (
            self._symbols[np.insert(words.values, words.offsets[1:], 0)]
            .tobytes()
            .decode("utf-32-le")
        )
        batch_starts = (words.offsets[:-1] + np.arange(len(words)))[
            ::_WORDS_PER_CALL
        ].tolist()
        token_batches = (
            self._library.model.tokenize(mapped_text[start:end])
            for start, end in pairwise([*batch_starts, len(mapped_text)])
        )
        ids = np.fromiter(
            map(attrgetter("id"), chain.from_iterable(token_batches)), np.uint32
        )
        separator_indices = np.flatnonzero(ids == self._separator)
        return Ragged(
            np.delete(ids, separator_indices),
            np.append(0, separator_indices - np.arange(len(separator_indices))),
        )

    def _ask_library(self, pieces: pa.Array) -> Ragged:
        texts = pieces.cast(pa.large_string()).to_pylist()
        encodings = self._library.encode_batch_fast(texts, add_special_tokens=False)
        return Ragged.of_rows([encoding.ids for encoding in encodings], np.uint32)

    def encode(self, texts: Ragged) -> Ragged:
        is_piece_start = np.zeros(len(texts.values) + 1, bool)
        if self._splits_at_words:
            is_piece_start[1:-1] = _word_boundaries(texts.values)
        is_piece_start[texts.offsets] = True
        return self._cache.encode(texts, np.flatnonzero(is_piece_start[:-1]))


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return the Python worker's encoder. Workers are reused, so it and its cache persist across tasks."""
    return _Encoder(definition)


@dataclass(frozen=True)
class DocumentTokenizer:
    """A ``tokenizers`` definition and end-of-document token id, serialized with each task.

    Special token strings in the input are encoded as ordinary text. Tokenizers other than plain
    byte-level ones are supported, but encode each text unsplit and so do not benefit from the cache.
    """

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "DocumentTokenizer":
        """Load a tokenizer definition. The file only needs to exist on the driver."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def largest_id(self) -> int:
        """Return the largest token id, including added tokens and the end-of-document id."""
        definition = json.loads(self.definition)
        vocabulary = definition["model"]["vocab"]
        ids = (
            vocabulary.values()
            if isinstance(vocabulary, dict)
            else range(len(vocabulary))
        )
        return max(
            self.end_id, *ids, *(token["id"] for token in definition["added_tokens"])
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as uint32 token ids and append the end-of-document id."""
        ids = _get_encoder(self.definition).encode(Ragged.of_bytes(texts))
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], self.end_id),
            ids.offsets + np.arange(len(ids) + 1),
        )
