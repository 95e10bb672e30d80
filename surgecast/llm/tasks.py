"""Helpers for running Python on executors: shipping this package, limiting batch sizes and accessing shared files."""

import gc
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from surgecast.lake.folders import create_scratch_folder, write_file
from surgecast.llm.columns import text_or_empty

# Approximate elements per chunk. Bounds memory use, since vectorized code needs tens of bytes per element.
CHUNK_ELEMENTS = 1 << 19


@cache
def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so that it does not need to be installed on them."""
    package_dir = Path(__file__).parents[1]
    if (
        not package_dir.is_dir()
    ):  # Imported from an archive, which spark-submit has already distributed.
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = create_scratch_folder(spark, package_dir.name)
    zip_path = f"{folder}/{folder.rpartition('/')[2]}.zip"
    write_file(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)


def prepare_arrow_task(df: DataFrame, schema: str) -> pa.Schema:
    """Ship this package to the executors and convert the DDL output schema to an Arrow schema."""
    _ship_package(df.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


def chunk_bounds(
    offsets: np.ndarray, chunk_size: int = CHUNK_ELEMENTS
) -> Iterator[tuple[int, int]]:
    """Return consecutive row ranges of about ``chunk_size`` elements each. Rows are never split."""
    chunk_ids = offsets[:-1] // chunk_size
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(chunk_ids)]
    )


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the total ``text`` size of each batch."""
    for batch in batches:
        offsets = np.concatenate(
            [[0], np.cumsum(pc.binary_length(batch["text"]).to_numpy())]
        )
        yield from (
            batch.slice(start, end - start) for start, end in chunk_bounds(offsets)
        )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Call ``func`` once per partition with its record batches. It must yield lists of columns matching ``schema``."""
    arrow_schema = prepare_arrow_task(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(process_partition, schema)


def map_texts(
    texts: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Call ``func`` on each size-bounded, non-empty batch of rows. The ``text`` column must not contain nulls."""
    return map_partitions(
        texts, lambda batches: map(func, rebatch_by_text_size(batches)), schema
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` (as a long) and ``text`` (nulls as empty strings) to avoid column name collisions."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def clean_up_shuffle_files(spark: SparkSession) -> None:
    """Trigger GC so Spark can delete the shuffle files of finished steps, which it keeps until their plans are collected."""
    gc.collect()
    spark._jvm.System.gc()


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file for writing on any file system that Arrow supports."""
    file_system, path = pa.fs.FileSystem.from_uri(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access, using memory mapping for local paths and range reads otherwise."""
    file_system, path = pa.fs.FileSystem.from_uri(uri)
    return (
        pa.memory_map(path)
        if isinstance(file_system, pa.fs.LocalFileSystem)
        else file_system.open_input_file(path)
    )
