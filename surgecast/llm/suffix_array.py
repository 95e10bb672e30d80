"""One level of a distributed enhanced suffix array: Spark sorts the suffixes, and each task scans its own partition."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgecast.lake.folders import materialize, staged
from surgecast.llm.interval_tree import (
    LEFT_DIVERSE,
    Group,
    Placement,
    Suffix,
    read_suffixes,
    scan_suffixes,
)
from surgecast.llm.tasks import CHUNK_ELEMENTS, map_partitions, clean_up_shuffle_files
from surgecast.operators.ordered import compute_partition_offsets

# Texts and their tails stay on disk while everything else is shuffled, so they are worth a stronger codec.
TEXT_CODEC = "zstd"

_RELAY_FLAG_COLUMNS = ("takes_over", "hands_over")
_SUFFIX_SCHEMA = (
    "doc long, start int, entry binary, root binary, reach int, tail binary, left int, "
    "takes_over boolean, hands_over boolean"
)
_SCAN_RESULT_TYPES = {
    **{
        "root": "binary",
        "reach": "int",
        "tail": "binary",
        "left": "int",
        "count": "long",
        "first": "long",
        "last": "long",
    },
    **{"entry": "binary", "length": "int", "is_open": "boolean", "border": "long"},
}
_SORT_COLUMNS = ("root", "reach", "tail")
# Spark samples keys to choose range partition boundaries, so only this many tail bytes go into the key.
_RANGE_TAIL_BYTES = 128
# monotonically_increasing_id() stores the partition id above this many low bits.
_ROW_BITS = 33


def _chunk_rows(rows: Iterable, tail_bytes: int) -> Iterator[list]:
    row_iter = iter(rows)
    return iter(
        lambda: list(islice(row_iter, CHUNK_ELEMENTS // (tail_bytes + 64) + 1)), []
    )


def _pack_start() -> Column:
    """Pack the start, length and two relay flags into one long, which is far cheaper to collect than a struct."""
    start, length, takes_over, hands_over = (
        F.col(name).cast("long") for name in ("start", "length", *_RELAY_FLAG_COLUMNS)
    )
    return F.shiftleft(start, 33).bitwiseOR(4 * length + 2 * takes_over + hands_over)


def _unpack_starts(known: pa.Array) -> list[list]:
    """Unpack longs into lists of starts, lengths and the two relay flags, sorted by start."""
    packed = np.sort(known.to_numpy().view(np.uint64))
    return [
        field.tolist()
        for field in (
            packed >> 33,
            packed << 31 >> 33,
            (packed & 2) > 0,
            (packed & 1) > 0,
        )
    ]


def _read_rows(batches: Iterator[pa.RecordBatch], tail_bytes: int) -> Iterator:
    def read_doc_suffixes(
        doc: pa.Scalar, text: pa.Scalar, known: pa.Scalar
    ) -> Iterator[tuple]:
        starts, lengths, *relay_flags = _unpack_starts(known.values)
        suffixes = read_suffixes(
            text.as_buffer().to_pybytes(), zip(starts, lengths, strict=True), tail_bytes
        )
        doc_id = doc.as_py()
        return (
            (doc_id, *suffix, *flags)
            for suffix, *flags in zip(suffixes, *relay_flags, strict=True)
        )

    rows = (
        suffix
        for batch in batches
        for row in zip(*batch.columns, strict=True)
        for suffix in read_doc_suffixes(*row)
    )
    return (zip(*chunk, strict=True) for chunk in _chunk_rows(rows, tail_bytes))


def _scan_rows(
    batches: Iterator[pa.RecordBatch],
    tail_bytes: int,
    kinds: tuple[type, ...],
    is_cut: bool,
) -> Iterator:
    columns = (
        [column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns]
        for batch in batches
    )
    suffixes = (suffix for batch in columns for suffix in map(Suffix, *batch))
    for results in _chunk_rows(
        scan_suffixes(suffixes, tail_bytes, is_cut=is_cut), tail_bytes
    ):
        for kind in kinds:
            if matches := [result for result in results if type(result) is kind]:
                values = dict(
                    zip(kind._fields, zip(*matches, strict=True), strict=True)
                )
                yield [
                    [kind.__name__] * len(matches),
                    *(
                        values.get(name, pa.nulls(len(matches)))
                        for name in _SCAN_RESULT_TYPES
                    ),
                ]


def _scan_entries(
    entries: DataFrame, tail_bytes: int, kinds: tuple[type, ...], *, is_cut: bool
) -> DataFrame:
    schema = ", ".join(
        [
            "kind string",
            *(f"{name} {data_type}" for name, data_type in _SCAN_RESULT_TYPES.items()),
        ]
    )
    scan_rows = partial(_scan_rows, tail_bytes=tail_bytes, kinds=kinds, is_cut=is_cut)
    return map_partitions(entries.select(*Suffix._fields), scan_rows, schema)


def _filter_by_kind(scan_results: DataFrame, kind: type) -> DataFrame:
    return scan_results.filter(F.col("kind") == kind.__name__).select(*kind._fields)


def _aggregate_and_sort_suffixes(suffixes: DataFrame) -> DataFrame:
    """Aggregate equal suffixes before the shuffle, then sort. Range partitioning spreads a skewed root across tasks."""
    left_context = F.when(
        (F.min("left") == F.max("left")) & ~F.bool_or("takes_over"), F.min("left")
    ).otherwise(LEFT_DIVERSE)
    entries = suffixes.groupBy(*_SORT_COLUMNS).agg(
        left_context.alias("left"), F.count("*").alias("count")
    )
    partitioned = entries.repartitionByRange(
        "root", "reach", F.substring("tail", 1, _RANGE_TAIL_BYTES)
    )
    ranked = partitioned.sortWithinPartitions(*_SORT_COLUMNS).withColumn(
        "first", F.monotonically_increasing_id()
    )
    return ranked.withColumn("last", F.col("first"))


@dataclass(frozen=True)
class Level:
    """The result of sorting a set of suffixes by a bounded number of additional bytes.

    ``suffixes`` contains ``doc, start, rank``, the ``length`` of the longest maximal repeat at that position,
    and whether that repeat ``is_open``. ``groups`` contains the closed repeats, each as a range of ranks.
    """

    suffixes: DataFrame
    groups: DataFrame

    def occurrences(self) -> DataFrame:
        """Return one row per occurrence: its group's ``first``, ``length`` and ``count``, plus ``doc`` and ``start``."""
        ranks = self.suffixes.select(
            F.shiftright("rank", _ROW_BITS).alias("_part"),
            F.col("rank").alias("_place"),
        )
        # Small enough to broadcast: one row per sort partition.
        partition_offsets = F.broadcast(
            materialize(compute_partition_offsets(ranks.distinct(), keys=[]), "shifts")
        )

        def to_dense_rank(df: DataFrame, rank_column: str) -> DataFrame:
            with_offsets = df.withColumn(
                "_part", F.shiftright(rank_column, _ROW_BITS)
            ).join(partition_offsets, "_part")
            return with_offsets.withColumn(
                rank_column, F.col(rank_column) + F.col("_shift")
            ).drop("_part", "_shift")

        ranges = to_dense_rank(to_dense_rank(self.groups, "first"), "last")
        # A group may span much of the array, so repartition its range in blocks before exploding it into ranks.
        blocks = ranges.withColumn(
            "block", F.explode(F.sequence("first", "last", F.lit(1 << 16)))
        ).repartition("block")
        ranked = blocks.withColumn(
            "rank",
            F.explode(
                F.sequence("block", F.least("last", F.col("block") + (1 << 16) - 1))
            ),
        )
        positions = to_dense_rank(self.suffixes.select("rank", "doc", "start"), "rank")
        return ranked.join(positions, "rank").select(
            "first", "length", "count", "doc", "start"
        )


def build_level(
    texts: DataFrame, known: DataFrame, tail_bytes: int, with_groups: bool = True
) -> Level:
    """Sort and scan the suffixes in ``known``: rows of ``doc``, ``start`` and the ``length`` known to repeat there.

    A suffix flagged ``takes_over`` is treated as left-diverse. That flag and ``hands_over`` are passed through.
    The level's groups are empty unless ``with_groups`` is true.
    """
    kinds = (Group, Placement, Suffix) if with_groups else (Placement, Suffix)
    starts_by_doc = known.groupBy("doc").agg(
        F.collect_list(_pack_start()).alias("known")
    )
    candidate_texts = texts.join(starts_by_doc, "doc").select("doc", "text", "known")
    raw_suffixes = map_partitions(
        candidate_texts, partial(_read_rows, tail_bytes=tail_bytes), _SUFFIX_SCHEMA
    )
    with staged(raw_suffixes, "suffixes", TEXT_CODEC) as suffixes:
        clean_up_shuffle_files(texts.sparkSession)
        local_scan = materialize(
            _scan_entries(
                _aggregate_and_sort_suffixes(suffixes), tail_bytes, kinds, is_cut=True
            ),
            "intervals",
        )
        clean_up_shuffle_files(texts.sparkSession)
        # Each partition forwards only the nodes attached to the leftmost and rightmost paths of its interval tree.
        boundary_entries = (
            _filter_by_kind(local_scan, Suffix)
            .repartition("root")
            .sortWithinPartitions("first")
        )
        boundary_scan = _scan_entries(boundary_entries, tail_bytes, kinds, is_cut=False)
        boundary_lengths = _filter_by_kind(boundary_scan, Placement).select(
            F.col("first").alias("border"), "length", "is_open"
        )
        placements = _filter_by_kind(local_scan, Placement).withColumnRenamed(
            "first", "rank"
        )
        deferred = (
            placements.filter("border IS NOT NULL")
            .drop("length", "is_open")
            .join(boundary_lengths, "border", "left")
        )
        resolved = (
            placements.filter("border IS NULL").unionByName(deferred).drop("border")
        )
        positions = suffixes.select("entry", "doc", "start", *_RELAY_FLAG_COLUMNS)
        ranked = materialize(positions.join(resolved, "entry").drop("entry"), "ranks")
    clean_up_shuffle_files(texts.sparkSession)
    return Level(
        ranked,
        _filter_by_kind(local_scan, Group).union(_filter_by_kind(boundary_scan, Group)),
    )
