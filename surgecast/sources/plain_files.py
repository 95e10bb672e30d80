"""List and read large numbers of small files on the executors.

Spark's file sources keep every file's status on the driver and assign only a few dozen files to each
task. This module handles file names as DataFrame rows instead, on any file system that Arrow supports.
"""

import os
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from surgecast.lake.folders import qualify_uri

_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 4 * 1024 * 1024


def _iter_file_names(uri: str) -> Iterator[str]:
    file_system, path = pa.fs.FileSystem.from_uri(uri)
    if file_system.get_file_info(path).type == pa.fs.FileType.NotFound:
        return
    if isinstance(file_system, pa.fs.LocalFileSystem):
        # List lazily; Arrow would stat every file and return the full listing at once.
        with os.scandir(path) as entries:
            yield from (entry.name for entry in entries if entry.is_file())
    else:
        yield from (
            entry.base_name
            for entry in file_system.get_file_info(pa.fs.FileSelector(path))
            if entry.is_file
        )


def _iter_name_batches(
    _: Iterator[pa.RecordBatch], uri: str, suffix: str
) -> Iterator[pa.RecordBatch]:
    names = (
        name
        for name in _iter_file_names(uri)
        if name.endswith(suffix) and not name.startswith((".", "_"))
    )
    while batch_names := list(islice(names, _NAMES_PER_BATCH)):
        yield pa.record_batch({"file": batch_names})


def _read_batches(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    file_system, path = pa.fs.FileSystem.from_uri(uri)
    for batch in batches:
        bodies, buffered_bytes = [], 0
        for end, name in enumerate(batch["file"].to_pylist(), start=1):
            with file_system.open_input_file(f"{path}/{name}") as file:
                bodies.append(file.read())
            buffered_bytes += len(bodies[-1])
            if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                chunk = batch.take(list(range(end - len(bodies), end)))
                yield chunk.append_column("body", pa.array(bodies, pa.binary()))
                bodies, buffered_bytes = [], 0


def list_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """List non-hidden file names with this extension in a ``file`` column. A missing folder yields no rows."""
    list_batches = partial(
        _iter_name_batches, uri=qualify_uri(spark, folder), suffix=f".{extension}"
    )
    return spark.range(1, numPartitions=1).mapInArrow(list_batches, "file string")


def read_file_bodies(files: DataFrame, folder: str) -> DataFrame:
    """Read each ``file`` in the folder into a ``body`` string column, replacing invalid UTF-8 bytes."""
    schema = StructType([*files.schema, StructField("body", BinaryType())])
    binary_df = files.mapInArrow(
        partial(_read_batches, uri=qualify_uri(files.sparkSession, folder)), schema
    )
    return binary_df.withColumn("body", F.make_valid_utf8(F.col("body").cast("string")))
