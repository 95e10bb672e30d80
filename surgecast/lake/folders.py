"""Helpers for scratch and versioned folders on any file system Spark is configured to use."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"

_shared_folder_lock = threading.Lock()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _create_unique_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    folder = f"{parent}/{purpose}-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, using Spark's default scheme and authority if omitted."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toString()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and any missing parents."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def stream_files(
    spark: SparkSession, location: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet files as a stream, oldest first. By default, all new files form one micro-batch."""
    # With the default maxFileAge, Spark ignores late-arriving files over a week older than the newest one seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob, which can also match a single file; a plain path must be a folder.
    parent, separator, name = location.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors for checkpoints and intermediate tables.

    On a cluster it must be configured through ``spark.checkpoint.dir``. Only local sessions may leave it unset.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
        if folder is None:
            if not sc.master.startswith("local"):
                raise ValueError(
                    f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
                )
            folder = _create_unique_folder(
                spark, Path(tempfile.gettempdir()).as_uri(), "surgecast"
            )
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder under the shared folder. It is deleted when the application exits."""
    return _create_unique_folder(spark, get_shared_folder(spark), purpose)


def _write_and_read(
    rows: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(f"{folder}/rows", compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, so they are computed once and survive executor loss."""
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def staged(
    rows: DataFrame, purpose: str, compression: str | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the scratch table when the context exits."""
    folder = create_scratch_folder(rows.sparkSession, purpose)
    try:
        yield _write_and_read(rows, folder, compression)
    finally:
        file_system, path = _resolve_hadoop_path(rows.sparkSession, folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


class VersionedFolder:
    """A folder of immutable versions, each in a subfolder named ``<number>-<label>``.

    A version is committed only once it contains Spark's success marker. Partial writes are
    therefore never visible, and nothing has to be overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")
        self.pattern = f"{self._folder}/[0-9]*-*"

    def finished(self) -> list[tuple[str, str]]:
        """Return the label and location of every committed version, oldest first."""
        names = sorted(
            path.getParent().getName()
            for path in self._matching(f"{self.pattern}/{SUCCESS_MARKER}")
        )
        return [(name.partition("-")[2], f"{self._folder}/{name}") for name in names]

    def contents(self, location: str) -> list[str]:
        """List the names of the files and folders directly under a version."""
        return [path.getName() for path in self._matching(f"{location}/*")]

    def pattern_of(self, locations: Sequence[str]) -> str:
        """Return a glob pattern that matches only the given versions."""
        version_numbers = ",".join(
            location.rpartition("/")[2].partition("-")[0] for location in locations
        )
        return f"{self._folder}/{{{version_numbers or 'none'}}}-*"

    def next_location(self, label: str) -> str:
        """Return the location of the next version, numbered after all existing ones, committed or not."""
        version_numbers = (
            int(path.getName().partition("-")[0])
            for path in self._matching(self.pattern)
        )
        return f"{self._folder}/{max(version_numbers, default=0) + 1:010d}-{label}"

    def mark_finished(self, location: str) -> None:
        """Commit a version by creating the success marker, for writers that do not create it themselves."""
        file_system, marker = _resolve_hadoop_path(
            self._spark, f"{location}/{SUCCESS_MARKER}"
        )
        file_system.createNewFile(marker)

    def _matching(self, pattern: str) -> list:
        file_system, path = _resolve_hadoop_path(self._spark, pattern)
        return [status.getPath() for status in file_system.globStatus(path) or []]
