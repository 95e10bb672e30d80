"""Suffix-array deduplication: find and remove the maximal repeats in a corpus.

Texts are processed as UTF-8 bytes, and repeats never cross document boundaries. There are three steps:

1. :mod:`repeat_starts` filters out the suffixes that cannot start a maximal repeat.
2. :mod:`suffix_array` sorts the rest by their next bytes (the tail), and :mod:`interval_tree` scans the array.
3. Step 2 is rerun with a tail sixteen times as long for repeats that extend past it, until none remain open.

Null texts are treated as empty, and long texts are not truncated. Rows with null or duplicate ids are separate
documents, so duplicate rows count as repeats. Empty input gives empty output, and other columns are ignored.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgecast.lake.folders import materialize, staged
from surgecast.llm.columns import row_key, text_or_empty
from surgecast.llm.repeat_starts import (
    SPANS,
    WINDOW_BITS,
    all_candidate_windows,
    filter_repeat_candidates,
)
from surgecast.llm.suffix_array import TEXT_CODEC, Level, build_level
from surgecast.llm.tasks import clean_up_shuffle_files

MIN_REPEAT_BYTES = 200
_TAIL_GROWTH_FACTOR = 16


def _starts(candidates: DataFrame, relay_bytes: int) -> DataFrame:
    """Return each candidate ``start``, flagging whether another is within ``relay_bytes`` before or after it.

    With many near-duplicates, almost every word starts a long maximal repeat. When only byte coverage
    matters, a start that is still open after its first tail delegates to the next start within that tail
    (``hands_over``). The window there is part of the repeat, so every occurrence contains that start too.
    The next start is treated as left-diverse (``takes_over``), and only the last in a chain is fully extended.
    """
    start = F.shiftright("run", WINDOW_BITS)

    def has_nearby_start(offset: int) -> Column:
        other_start = F.shiftright(
            F.get("suspects", F.col("place") + offset), WINDOW_BITS
        )
        return F.coalesce(F.abs(other_start - start) <= relay_bytes, F.lit(False))

    runs = candidates.select(
        "doc", "suspects", F.posexplode("suspects").alias("place", "run")
    )
    return runs.select(
        "doc",
        start.alias("start"),
        has_nearby_start(-1).alias("takes_over"),
        has_nearby_start(1).alias("hands_over"),
    )


def _build_suffix_levels(
    docs: DataFrame, min_bytes: int, *, relay: bool
) -> tuple[Sequence[Level], DataFrame]:
    """Build the suffix array levels and a mapping from their internal ``doc`` ids to each row's ``key``."""
    if min_bytes < 1:
        raise ValueError("a repeat has at least one byte")
    corpus = docs.select(
        row_key().alias("key"), text_or_empty().alias("text")
    ).withColumn("doc", F.xxhash64("key"))
    candidates = filter_repeat_candidates(
        corpus.withColumn("suspects", all_candidate_windows()), min_bytes, SPANS[0]
    )
    # Only texts with candidates after the first pass are read again. Surrogate ids distinguish duplicate rows.
    texts_with_ids = corpus.join(candidates, "doc").withColumn(
        "doc", F.monotonically_increasing_id()
    )
    with staged(texts_with_ids, "texts", TEXT_CODEC) as candidate_texts:
        clean_up_shuffle_files(docs.sparkSession)
        texts = candidate_texts.drop("suspects")
        for span in SPANS[1:]:
            candidates = filter_repeat_candidates(candidate_texts, min_bytes, span)
            candidate_texts = texts.join(candidates, "doc")
        initial_tail_bytes = -(-min_bytes // 2)
        open_starts = _starts(
            candidates, initial_tail_bytes if relay else 0
        ).withColumn("length", F.lit(min_bytes))
        levels: list[Level] = []
        while not levels or not open_starts.isEmpty():
            levels.append(
                build_level(
                    texts,
                    open_starts,
                    initial_tail_bytes * _TAIL_GROWTH_FACTOR ** len(levels),
                    not relay,
                )
            )
            open_starts = levels[-1].suffixes.filter("is_open AND NOT hands_over")
        return levels, materialize(texts.select("doc", "key"), "keys")


def find_maximal_repeats(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat: ``repeat_id, length, occurrences, doc_id, start``.

    A maximal repeat occurs at least twice, including overlaps, and would lose an occurrence if extended
    by one byte on either side. Repeats can be nested, so one position can belong to several.
    """
    levels, keys = _build_suffix_levels(docs, min_bytes, relay=False)
    level_occurrences = (
        level.occurrences().withColumn(
            "repeat_id", F.concat_ws("-", F.lit(level_idx), "first", "length")
        )
        for level_idx, level in enumerate(levels)
    )
    occurrences = reduce(DataFrame.union, level_occurrences).join(keys, "doc")
    return occurrences.select(
        "repeat_id",
        "length",
        F.col("count").alias("occurrences"),
        "key.doc_id",
        "start",
    )


def _merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into a sorted ``spans`` array for each ``doc``."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    span_starts = ranges.withColumns({"reached": prev_max_end, "last": max_end}).filter(
        "reached IS NULL OR start > reached"
    )
    spans = span_starts.select(
        "doc",
        "start",
        F.coalesce(F.lead("reached").over(doc_window), "last").alias("end"),
    )
    return spans.groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans.end, 0)
    ends = F.array_append(spans.start, F.length(content))
    # array_join only accepts strings; the casts do not change the underlying bytes.
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "").cast("binary")


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove every occurrence of every maximal repeat from the texts, including the first occurrence.

    Returns each row's ``doc_id``, ``n_bytes``, removed ``spans`` (``start, end``) and remaining bytes (``kept``).
    A span boundary may split a multi-byte character; use ``make_valid_utf8`` to convert the bytes back to text.
    """
    levels, keys = _build_suffix_levels(docs, min_bytes, relay=True)
    # The longest repeat at a start position covers all shorter repeats at that position.
    longest_repeats = reduce(DataFrame.union, (level.suffixes for level in levels))
    resolved_repeats = longest_repeats.filter("NOT is_open OR (is_open AND hands_over)")
    ranges = resolved_repeats.select(
        "doc", "start", (F.col("start") + F.col("length")).alias("end")
    )
    spans = materialize(
        _merge_spans(ranges).join(keys, "doc").select("key", "spans").distinct(),
        "spans",
    )
    clean_up_shuffle_files(docs.sparkSession)
    contents = docs.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("content")
    )
    with_spans = contents.join(spans, "key", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    deduplicated = _remove_spans(F.col("content"), F.col("spans"))
    return with_spans.select(
        "key.doc_id",
        F.length("content").cast("long").alias("n_bytes"),
        "spans",
        deduplicated.alias("kept"),
    )
