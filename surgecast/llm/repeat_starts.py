"""Find the candidate start positions of maximal repeats, so that only those few suffixes need sorting.

A window is the ``length`` bytes at a given position. A maximal repeat starts with a left-diverse window:
one that occurs at least twice, not always after the same byte. Equal windows have the same minimizer
(the k-gram with the smallest hash), and adjacent windows usually share one. A whole run of windows can
therefore be pruned if its minimizer is unique or always has the same left context. The filter is
applied in passes with progressively shorter runs, ending with single windows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgecast.lake.folders import materialize, staged
from surgecast.llm.hashing import GOLDEN_RATIO_64, rolling_hashes
from surgecast.llm.ragged import Ragged, lengths_to_offsets
from surgecast.llm.tasks import chunk_bounds, map_partitions, clean_up_shuffle_files

# Number of k-grams a window's minimizer is chosen from in each pass. A run is about half this long.
SPANS = (128, 12, 1)

# A candidate run is packed into a long: start above these bits, window count in them. Structs are far slower to collect.
WINDOW_BITS = 32

_RUN_SCHEMA = "minimizer long, context long, doc long, start int, windows int"
# Bytes hashed per chunk, sized so that the hashes fit in the CPU cache.
_HASH_CHUNK_SIZE = 1 << 16
# Maximum number of 64-bit words in the minimizer bitmap, regardless of corpus size.
_BITMAP_WORDS = 1 << 19


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_minimizer_runs(
    regions: Ragged, length: int, span: int
) -> tuple[np.ndarray, ...]:
    """Split each region's windows into runs that share a minimizer position, choosing the leftmost on ties.

    Returns each run's region index, offset in that region, window count, minimizer and first-window hash.
    """
    kgram_length = length - span + 1
    hashes = rolling_hashes(regions.values, kgram_length)
    minimizers = _sliding_minimum(hashes, span)
    ends = regions.offsets[1:] - length + 1
    is_boundary = np.ones(len(minimizers) + 1, bool)
    is_boundary[1:-1] = (minimizers[1:] != minimizers[:-1]) | (
        hashes[: len(minimizers) - 1] == minimizers[:-1]
    )
    is_boundary[regions.offsets[:-1]] = is_boundary[ends] = True
    boundaries = np.flatnonzero(is_boundary)
    region_idx = np.searchsorted(regions.offsets, boundaries[:-1], side="right") - 1
    in_region = boundaries[:-1] < ends[region_idx]
    starts = boundaries[:-1][in_region]
    region_idx = region_idx[in_region]
    window_hashes = np.zeros(len(starts), np.uint64)
    for offset in {*range(0, span, kgram_length), span - 1}:
        window_hashes = (
            window_hashes + hashes[starts + offset] - minimizers[starts]
        ) * GOLDEN_RATIO_64
    return (
        region_idx,
        starts - regions.offsets[region_idx],
        np.diff(boundaries)[in_region],
        minimizers[starts],
        window_hashes,
    )


def _merge_candidate_regions(
    candidates: pa.Array, last_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Clip candidate runs to their text and merge adjacent ones, returning each region's row, first window and end."""
    rows = candidates.value_parent_indices().to_numpy()
    starts, window_counts = np.divmod(candidates.flatten().to_numpy(), 1 << WINDOW_BITS)
    ends = np.minimum(starts + window_counts, last_starts[rows] + 1)
    rows, starts, ends = (values[starts < ends] for values in (rows, starts, ends))
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (rows[1:] != rows[:-1]) | (starts[1:] != ends[:-1])
    return rows[is_boundary[:-1]], starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _generate_run_batches(
    batches: Iterator[pa.RecordBatch], length: int, span: int
) -> Iterator[list]:
    for batch in batches:
        texts, doc_ids = Ragged.of_bytes(batch["text"]), batch["doc"].to_numpy()
        rows, starts, ends = _merge_candidate_regions(
            batch["suspects"], texts.lengths - length
        )
        byte_offsets, sizes = texts.offsets[rows] + starts, ends - starts + length - 1
        for lo, hi in chunk_bounds(lengths_to_offsets(sizes), _HASH_CHUNK_SIZE):
            parts = [
                texts.values[pos : pos + size]
                for pos, size in zip(byte_offsets[lo:hi], sizes[lo:hi], strict=True)
            ]
            regions = Ragged(np.concatenate(parts), lengths_to_offsets(sizes[lo:hi]))
            region_idx, run_offsets, window_counts, minimizers, window_hashes = (
                _find_minimizer_runs(regions, length, span)
            )
            run_starts = starts[lo + region_idx] + run_offsets
            prev_bytes = texts.values[byte_offsets[lo + region_idx] + run_offsets - 1]
            contexts = pa.array(
                (window_hashes + prev_bytes).view(np.int64), mask=run_starts == 0
            )
            yield [
                minimizers.view(np.int64),
                contexts,
                doc_ids[rows[lo + region_idx]],
                run_starts,
                window_counts,
            ]


def all_candidate_windows() -> Column:
    """Return the initial ``suspects`` value for an unfiltered text: one run covering every window."""
    return F.array(F.octet_length("text").cast("long"))


def _prefilter_by_bitmap(runs: DataFrame, minimizers: DataFrame) -> DataFrame:
    """Keep runs that match a broadcast bitmap of ``minimizers``. Hash collisions allow a few false positives."""
    minimizer_hash = F.xxhash64("minimizer")
    word_idx = F.pmod(F.shiftright(minimizer_hash, 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod(minimizer_hash, F.lit(64)).cast("int"),
    )
    bitmap = minimizers.groupBy(word_idx.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    return runs.join(
        F.broadcast(bitmap),
        (word_idx == F.col("word")) & (F.col("bits").bitwiseAND(bit_mask) != 0),
        "left_semi",
    )


def filter_repeat_candidates(texts: DataFrame, length: int, span: int) -> DataFrame:
    """Filter rows of ``doc, text, suspects``, returning ``doc`` and the remaining ``suspects`` (``start, windows`` runs).

    Only hashes are shuffled, and most runs are filtered out before the semi-join. A skewed minimizer is
    partially aggregated before the shuffle, and Spark splits its side of that join. A null context marks
    the start of a text and is treated as distinct from every other context.
    """
    hashed = map_partitions(
        texts.select("doc", "text", "suspects"),
        partial(_generate_run_batches, length=length, span=min(span, length)),
        _RUN_SCHEMA,
    )
    context_varies = (F.count("context") < F.count("*")) | (
        F.min("context") < F.max("context")
    )
    with staged(hashed, "runs") as runs:
        clean_up_shuffle_files(texts.sparkSession)
        minimizers = runs.groupBy("minimizer").agg(
            ((F.count("*") > 1) & context_varies).alias("is_diverse")
        )
        with staged(
            minimizers.filter("is_diverse").select("minimizer"), "minimizers"
        ) as left_diverse:
            clean_up_shuffle_files(texts.sparkSession)
            packed_run = F.shiftleft(F.col("start").cast("long"), WINDOW_BITS) + F.col(
                "windows"
            )
            candidates = F.sort_array(F.collect_set(packed_run)).alias("suspects")
            matched_runs = _prefilter_by_bitmap(runs, left_diverse).join(
                left_diverse, "minimizer", "left_semi"
            )
            remaining = materialize(
                matched_runs.groupBy("doc").agg(candidates), "suspects"
            )
    clean_up_shuffle_files(texts.sparkSession)
    return remaining
