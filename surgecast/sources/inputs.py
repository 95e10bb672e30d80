"""Read input tables from a folder using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from surgecast import schemas
from surgecast.lake.folders import size_in_bytes, stream_files
from surgecast.sources.storm_feed import STORM_NAMESPACE

# Below this on-disk size per core, a scan yields too few partitions to use every core.
_SMALL_INPUT_BYTES_PER_CORE = 8 * 1024 * 1024


class Inputs:
    """Reader for a folder that stores each input table as a ``<name>.parquet`` file or directory.

    ``feed_namespace`` is the XML namespace of the position and wind fields in the storm feeds.
    """

    def __init__(
        self, spark: SparkSession, folder: str, feed_namespace: str = STORM_NAMESPACE
    ):
        self.spark = spark
        self.feed_namespace = feed_namespace
        self.folder = str(folder).rstrip("/")

    def location(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self.spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(
            self.location(name)
        )

    def documents(self, name: str) -> DataFrame:
        """Read a table of documents that are expensive to parse.

        Documents compress so well that a small file can take minutes to parse, so small tables are
        repartitioned across all cores. Large tables have enough input splits and are not shuffled.
        """
        df = self.table(name)
        cores = self.spark.sparkContext.defaultParallelism
        is_small = (
            size_in_bytes(self.spark, self.location(name))
            < cores * _SMALL_INPUT_BYTES_PER_CORE
        )
        return df.repartition(cores) if is_small else df

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, oldest first. By default, all new files form one micro-batch."""
        return stream_files(
            self.spark,
            self.location(name),
            schemas.INPUT_SCHEMAS[name],
            files_per_batch,
        )
