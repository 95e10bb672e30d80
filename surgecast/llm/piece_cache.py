"""Cache the token ids of pre-tokenized pieces, so that encoding a repeated piece costs only a lookup."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from surgecast.llm.hashing import GOLDEN_RATIO_64, mix64
from surgecast.llm.ragged import Ragged, lengths_to_offsets

# A full cache uses about 100 MB: 32 bytes per slot, plus 16 bytes per slot in the token id buffer.
CACHE_SLOTS = 1 << 21
_IDS_PER_SLOT = 4
_KEY_BYTES = 24
_SLOT_DTYPE = np.dtype(
    [
        ("key", np.uint64, 3),
        ("place", np.uint32),
        ("count", np.uint16),
        ("length", np.uint16),
    ]
)
# Row n is the mask that keeps the first n bytes of a key.
_KEY_MASKS = (0xFF * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).view(np.uint64)


def _keys(pieces: Ragged) -> np.ndarray:
    """Return the first ``_KEY_BYTES`` bytes of each piece, zero-padded, as three uint64 words."""
    padded = np.concatenate([pieces.values, np.zeros(_KEY_BYTES, np.uint8)])
    sliding_windows = np.ndarray(
        len(pieces.values), f"V{_KEY_BYTES}", padded, strides=(1,)
    )
    keys = sliding_windows[pieces.offsets[:-1]].view(np.uint64).reshape(-1, 3)
    return keys & _KEY_MASKS.take(pieces.lengths, axis=0, mode="clip")


class PieceCache:
    """Direct-mapped cache for ``encode_new``, which maps a binary column of pieces to their uint32 token ids.

    The cache is backed by arrays, so a whole batch is looked up without creating a Python object per piece.
    Each piece maps to one slot and may be evicted by a later piece. Slots store the piece's exact bytes, so
    a hash collision causes a miss but never returns wrong ids. Pieces too long for a key are not cached and
    are encoded once per batch.
    """

    def __init__(
        self, encode_new: Callable[[pa.Array], Ragged], slots: int = CACHE_SLOTS
    ):
        self._encode_new = encode_new
        self._table = np.zeros(slots, _SLOT_DTYPE)
        self._ids = np.empty(slots * _IDS_PER_SLOT, np.uint32)
        self._used = 0

    def _store(self, ids: np.ndarray) -> int:
        """Append token ids to the buffer and return their start offset."""
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.concatenate([self._ids[:start], ids])
        else:
            self._ids[start : self._used] = ids
        return start

    def _look_up(self, pieces: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the buffer offset and token count of each piece, encoding any cache misses."""
        if self._used >= len(self._table) * _IDS_PER_SLOT:
            self._table["length"] = self._used = 0
        keys, lengths = _keys(pieces), pieces.lengths
        slots = (
            mix64(
                (keys[:, 2] * GOLDEN_RATIO_64 + keys[:, 1]) * GOLDEN_RATIO_64
                + keys[:, 0]
            )
            % len(self._table)
        ).view(np.int64)
        cached = self._table.take(slots)
        buffer_offsets = cached["place"].astype(np.int64)
        counts = cached["count"].astype(np.int64)
        is_miss = cached["length"] != lengths
        for word in range(3):
            is_miss |= cached["key"][:, word] != keys[:, word]

        misses = np.flatnonzero(is_miss)
        distinct = pieces.to_binary().take(misses).dictionary_encode()
        encoded = self._encode_new(distinct.dictionary)
        indices = distinct.indices.to_numpy()
        buffer_offsets[misses], counts[misses] = (
            self._store(encoded.values) + encoded.offsets[indices],
            encoded.lengths[indices],
        )

        cacheable = misses[lengths[misses] <= _KEY_BYTES]
        entries = np.empty(len(cacheable), _SLOT_DTYPE)
        for field, values in zip(
            _SLOT_DTYPE.names, (keys, buffer_offsets, counts, lengths), strict=True
        ):
            entries[field] = values[cacheable]
        self._table.put(slots[cacheable], entries)
        return buffer_offsets, counts

    def encode(self, texts: Ragged, starts: np.ndarray) -> Ragged:
        """Return the token ids of each text.

        ``starts`` holds the byte offsets of all pieces and must include the start of every non-empty text.
        """
        buffer_offsets, counts = self._look_up(
            Ragged(texts.values, np.append(starts, len(texts.values)))
        )
        offsets = lengths_to_offsets(counts)
        ids = self._ids[
            np.repeat(buffer_offsets - offsets[:-1], counts) + np.arange(offsets[-1])
        ]
        return Ragged(ids, offsets[np.searchsorted(starts, texts.offsets)])
