"""Vectorized shingling and one-permutation MinHash signatures for batches of texts."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from surgecast.llm.hashing import GOLDEN_RATIO_64, hash_slices, mix64
from surgecast.llm.ragged import Ragged, lengths_to_offsets, positions_within_rows


def _hash_words(texts: pa.Array) -> Ragged:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = Ragged.of_bytes(word_lists.flatten())
    non_empty = np.flatnonzero(words.lengths)
    hashes = hash_slices(
        words.values, words.offsets[non_empty], words.lengths[non_empty]
    )
    return Ragged(hashes, np.searchsorted(non_empty, word_lists.offsets.to_numpy()))


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, ignoring ASCII case.

    A text with fewer than ``width`` words forms a single shingle, and a text with no words has none.
    """
    words = _hash_words(texts)
    counts = np.where(words.lengths > 0, np.maximum(words.lengths - width + 1, 1), 0)
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width), 0)
    starts = np.repeat(
        words.offsets[:-1] + width * np.arange(len(words)), counts
    ) + positions_within_rows(counts)
    combined = padded[: len(padded) - width + 1]
    for offset in range(1, width):
        combined = combined * GOLDEN_RATIO_64 + padded[offset : offset + len(combined)]
    shingles = Ragged(mix64(combined[starts]), lengths_to_offsets(counts))
    for text_shingles in shingles:
        text_shingles.sort()
    is_new = np.ones(len(shingles.values) + 1, bool)
    is_new[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_new[shingles.offsets] = True
    distinct_indices = np.flatnonzero(is_new[:-1])
    return Ragged(
        shingles.values[distinct_indices],
        np.searchsorted(distinct_indices, shingles.offsets),
    )


@cache
def _probe_sequences(bins: int) -> np.ndarray:
    """Return the densification probe table, where ``[a, b]`` is the bin that bin ``b`` probes on attempt ``a``.

    Each sequence visits every bin exactly once.
    """
    return np.argsort(
        mix64(np.arange(1, bins * bins + 1, dtype=np.uint64) * GOLDEN_RATIO_64).reshape(
            bins, bins
        ),
        axis=0,
    )


def minhash_signatures(sets: Ragged, bins: int) -> np.ndarray:
    """Return one signature per set: the minimum hash in each of ``bins`` equal ranges (Li, Owen and Zhang).

    An empty bin copies the first non-empty bin in its probe sequence, which is the same for all sets
    (Shrivastava's optimal densification). Two sets then collide in a bin with probability equal to
    their Jaccard similarity, regardless of their size. An empty set has an all-zero signature.
    """
    bin_ids = (((sets.values >> 32) * np.uint64(bins)) >> 32).astype(np.int64)
    slots = np.repeat(np.arange(len(sets)) * bins, sets.lengths) + bin_ids
    min_indices = np.flatnonzero(np.diff(slots, prepend=-1))
    signature = np.zeros(len(sets) * bins, np.uint64)
    is_filled = np.zeros(len(sets) * bins, bool)
    signature[slots[min_indices]], is_filled[slots[min_indices]] = (
        sets.values[min_indices],
        True,
    )
    empty_slots = np.flatnonzero(~is_filled & np.repeat(sets.lengths > 0, bins))
    empty_bin_ids = empty_slots % bins
    for probe in _probe_sequences(bins):
        source_slots = empty_slots - empty_bin_ids + probe[empty_bin_ids]
        is_hit = is_filled[source_slots]
        signature[empty_slots[is_hit]] = signature[source_slots[is_hit]]
        empty_slots = empty_slots[~is_hit]
        empty_bin_ids = empty_bin_ids[~is_hit]
    return signature.reshape(len(sets), bins)


def band_keys(sets: Ragged, bands: int, band_size: int) -> Ragged:
    """Return one LSH bucket key per signature band for each set."""
    banded = minhash_signatures(sets, bands * band_size).reshape(
        len(sets), bands, band_size
    )
    keys = np.arange(bands, dtype=np.uint64)
    for row in range(band_size):
        keys = mix64(keys * GOLDEN_RATIO_64 + banded[:, :, row])
    return Ragged(keys.ravel().view(np.int64), bands * np.arange(len(sets) + 1))
