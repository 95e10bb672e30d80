"""Store token ids as flat binary files that a training loop can memory-map.

A folder contains parts in ascending ``doc_id`` order. Each part consists of three headerless little-endian files:

``<name>.tokens``
    the concatenated token ids, as uint16 if the vocabulary fits and as uint32 otherwise;
``<name>.offsets``
    uint64 offsets into the token ids, one per document plus a final end offset;
``<name>.docs``
    the int64 document ids.

The JSON lines in ``manifest`` list the committed parts. A part's ``base`` is the number of tokens in
all preceding parts, so adding it to a local offset gives the global offset in the corpus.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgecast.lake.folders import qualify_uri
from surgecast.llm.ragged import Ragged
from surgecast.llm.tasks import (
    chunk_bounds,
    create_file,
    select_id_and_text,
    map_partitions,
    open_file,
    rebatch_by_text_size,
)
from surgecast.llm.tokenizing import DocumentTokenizer

NULL_ID = np.iinfo(np.int64).min
_PART_SCHEMA = "part int, name string, dtype string, n_docs long, n_tokens long"


def _write_part(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer: DocumentTokenizer,
    dtype: str,
) -> Iterator:
    chunks = rebatch_by_text_size(batches)
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    partition_id = TaskContext.get().partitionId()
    # Each task attempt uses a unique file name; only the attempt that Spark commits is listed in the manifest.
    name = f"part-{partition_id:06d}-{uuid.uuid4().hex}"
    n_docs = n_tokens = 0
    with (
        create_file(f"{folder}/{name}.tokens") as tokens_file,
        create_file(f"{folder}/{name}.offsets") as offsets_file,
        create_file(f"{folder}/{name}.docs") as docs_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for chunk in chain([first_chunk], chunks):
            token_ids = tokenizer.encode(chunk["text"])
            tokens_file.write(token_ids.values.astype(dtype))
            offsets_file.write((token_ids.offsets[1:] + n_tokens).astype("<u8"))
            docs_file.write(chunk["doc_id"].fill_null(NULL_ID).to_numpy().astype("<i8"))
            n_docs += len(token_ids)
            n_tokens += len(token_ids.values)
    yield [partition_id], [name], [dtype], [n_docs], [n_tokens]


def write_token_files(
    docs_df: DataFrame, folder: str, tokenizer: DocumentTokenizer
) -> None:
    """Tokenize each document and write the ids to a new folder, range-partitioned by ``doc_id``.

    Null or empty text produces only the end-of-document id, and long text is not truncated. Null ids
    sort first. Rows with duplicate ids are all written, ordered by a hash of their text. Empty input
    produces an empty manifest. Other columns are ignored.
    """
    dtype = "<u2" if tokenizer.largest_id() <= np.iinfo(np.uint16).max else "<u4"
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        select_id_and_text(docs_df)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    writer = partial(
        _write_part,
        folder=qualify_uri(docs_df.sparkSession, folder),
        tokenizer=tokenizer,
        dtype=dtype,
    )
    # The unpartitioned window is safe because there is only one row per part.
    base_offset = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    map_partitions(sorted_df, writer, _PART_SCHEMA).withColumn(
        "base", base_offset
    ).write.json(f"{folder}/manifest")


def _read_array_slice(
    file: pa.NativeFile, dtype: str, start: int, end: int
) -> np.ndarray:
    """Read elements ``[start, end)`` from a file. The read is zero-copy for memory-mapped files."""
    item_size = np.dtype(dtype).itemsize
    file.seek(start * item_size)
    return np.frombuffer(
        file.read_buffer((end - start) * item_size), dtype, end - start
    )


def _read_part(folder: str, part: dict) -> Iterator:
    with (
        open_file(f"{folder}/{part['name']}.tokens") as tokens_file,
        open_file(f"{folder}/{part['name']}.offsets") as offsets_file,
        open_file(f"{folder}/{part['name']}.docs") as docs_file,
    ):
        all_offsets = _read_array_slice(offsets_file, "<i8", 0, part["n_docs"] + 1)
        for start, end in chunk_bounds(all_offsets):
            offsets, doc_ids = all_offsets[start : end + 1], _read_array_slice(
                docs_file, "<i8", start, end
            )
            token_ids = Ragged(
                _read_array_slice(
                    tokens_file, part["dtype"], offsets[0], offsets[-1]
                ).astype("<u4"),
                offsets - offsets[0],
            )
            yield pa.array(doc_ids, mask=doc_ids == NULL_ID), offsets[:-1] + part[
                "base"
            ], token_ids.lengths, token_ids.to_binary()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start`` (its corpus offset), ``n_tokens`` and ``ids``.

    ``ids`` contains the token ids as little-endian uint32, regardless of the on-disk dtype.
    """
    uri = qualify_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator:
        return (
            columns
            for batch in batches
            for part in batch.to_pylist()
            for columns in _read_part(uri, part)
        )

    manifest_df = spark.read.schema(f"{_PART_SCHEMA}, base long").json(
        f"{folder}/manifest"
    )
    repartitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return map_partitions(
        repartitioned_df,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )
