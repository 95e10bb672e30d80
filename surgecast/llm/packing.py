"""Pack documents into training sequences, splitting only those that exceed the sequence length."""

from collections import defaultdict
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgecast.lake.folders import materialize
from surgecast.llm.bin_completion import pack_by_bin_completion
from surgecast.llm.ragged import Ragged, lengths_to_offsets, positions_within_rows
from surgecast.llm.tasks import prepare_arrow_task, select_id_and_text, map_texts
from surgecast.llm.tokenizing import DocumentTokenizer
from surgecast.operators.ordered import Ordering, with_row_number
from surgecast.session import get_shuffle_partitions

POOL_SIZE = 4096
SEARCH_STEPS_PER_PIECE = 64
_PLACEMENT_SCHEMA = "key long, sequence_id long, offset long"


def _split_batch(
    batch: pa.RecordBatch, tokenizer: DocumentTokenizer, capacity: int
) -> list:
    ids = tokenizer.encode(batch["text"])
    piece_counts = -(-ids.lengths // capacity)
    doc_index = np.repeat(np.arange(len(ids)), piece_counts)
    piece_index = positions_within_rows(piece_counts)
    lengths = np.where(
        piece_index == 0,
        (ids.lengths - (piece_counts - 1) * capacity)[doc_index],
        capacity,
    )
    pieces = Ragged(ids.values.astype("<u4", copy=False), lengths_to_offsets(lengths))
    return [
        batch["doc_id"].take(doc_index),
        piece_index,
        pieces.offsets[:-1] - ids.offsets[doc_index],
        lengths,
        pieces.to_binary(),
    ]


def tokenize_and_split(
    docs: DataFrame, tokenizer: DocumentTokenizer, capacity: int
) -> DataFrame:
    """Tokenize texts into rows of ``doc_id, piece, start, length, ids``, with ``ids`` as little-endian uint32 bytes.

    Only documents longer than ``capacity`` tokens are split, and only the first piece may be under capacity.
    A null or empty text yields one piece containing the end-of-text token. Rows with null ids and duplicate
    rows each get their own pieces. Empty input returns an empty result, and other columns are ignored.
    """
    split_batch = partial(_split_batch, tokenizer=tokenizer, capacity=capacity)
    return map_texts(
        select_id_and_text(docs),
        split_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _with_row_number_by_length(pieces: DataFrame) -> DataFrame:
    """Add ``number``, a zero-based row number ordered by length. Each length is ranked in slices to handle skew."""
    slice_bits = get_shuffle_partitions(pieces).bit_length()
    ordering = Ordering(
        ["length"], ["draw", "key"], slice=F.shiftright("draw", 64 - slice_bits)
    )
    # The unpartitioned window sees one row per length, so its size is bounded by the sequence capacity.
    shorter_count = F.sum("count").over(Window.orderBy("length")) - F.col("count")
    histogram = F.broadcast(
        pieces.groupBy("length")
        .count()
        .select("length", shorter_count.alias("shorter"))
    )
    ranked = with_row_number(pieces, ordering, "rank").join(histogram, "length")
    return ranked.select(
        "key", "length", (F.col("shorter") + F.col("rank") - 1).alias("number")
    )


def _pack_pool(pool: pa.Table, capacity: int, steps_per_piece: int) -> list:
    """Return each piece's key, sequence id and offset. A sequence's id is the row number of its first piece."""
    keys, lengths, row_numbers = (
        pool.sort_by("number")[name].to_pylist() for name in ("key", "length", "number")
    )
    unassigned_by_length = defaultdict(list)
    for index, length in enumerate(lengths):
        unassigned_by_length[length].append(index)
    sequence_ids = [0] * len(keys)
    offsets = [0] * len(keys)
    for bin_lengths in pack_by_bin_completion(
        lengths, capacity, steps_per_piece * len(keys)
    ):
        piece_indices = [unassigned_by_length[length].pop() for length in bin_lengths]
        for index, offset in zip(
            piece_indices, accumulate(bin_lengths[:-1], initial=0), strict=True
        ):
            sequence_ids[index], offsets[index] = row_numbers[piece_indices[0]], offset
    return [keys, sequence_ids, offsets]


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    pool_size: int = POOL_SIZE,
    steps_per_piece: int = SEARCH_STEPS_PER_PIECE
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of :func:`tokenize_and_split`, aiming for the fewest sequences.

    A full-length piece gets its own sequence. The rest are assigned round-robin, in length order, to pools
    of ``pool_size``, so each pool matches the length distribution of the corpus and packs about as tightly
    as the whole corpus would. Each pool is then solved by bin completion; token ids are not shuffled to it.

    Ties on length are broken by a hash of ``doc_id`` and ``piece``, and duplicate rows are placed
    separately. Other columns are preserved, but existing ``sequence_id`` and ``offset`` are replaced.
    """
    keyed = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"),
        "length",
        F.xxhash64("doc_id", "piece").alias("draw"),
        F.monotonically_increasing_id().alias("key"),
    )
    # Materialize so that the generated keys stay stable even if an executor is lost.
    materialized = materialize(keyed, "pieces")
    is_short = F.col("length") < capacity
    num_pools = max(-(-materialized.filter(is_short).count() // pool_size), 1)
    numbered = materialize(
        _with_row_number_by_length(materialized.drop("row")), "lengths"
    )
    arrow_schema = prepare_arrow_task(pieces, _PLACEMENT_SCHEMA)

    def pack_pool(pool: pa.Table) -> pa.Table:
        return pa.table(
            _pack_pool(pool, capacity, steps_per_piece), schema=arrow_schema
        )

    pooled = numbered.filter(is_short).withColumn("pool", F.col("number") % num_pools)
    short_placements = (
        pooled.repartition(get_shuffle_partitions(pieces), "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, _PLACEMENT_SCHEMA)
    )
    full_placements = numbered.filter(~is_short).select(
        "key", F.col("number").alias("sequence_id"), F.lit(0).alias("offset")
    )
    return materialized.join(
        short_placements.unionByName(full_placements), "key"
    ).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths`` in order."""
    # The collected list is bounded: a sequence has at most as many pieces as tokens.
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )
