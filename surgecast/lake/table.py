"""A versioned Parquet table supporting overwrite, append, insert-if-absent and upsert."""

import logging
from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from surgecast.lake.folders import VersionedFolder, make_folder, staged, stream_files
from surgecast.lake.layout import YEAR_COLUMN, PartitionLayout
from surgecast.lake.task_size import estimate_input_splits, small_tasks
from surgecast.operators.keyed import semi_join, filter_by_key_range, anti_join
from surgecast.session import create_local_df

logger = logging.getLogger(__name__)

_SNAPSHOT_LABEL = "whole"
_APPEND_LABEL = "added"
_YEAR_OVERWRITE_LABEL = "years"

# Maximum number of incoming keys to broadcast; larger inputs use a sort-merge join with the existing keys.
_BROADCAST_KEYS = 500_000


def _batch_label(batch: str) -> str:
    return f"{_APPEND_LABEL}-{quote(batch, safe='')}"


class Table:
    """A table stored as its latest full snapshot plus the batches written since, one folder each.

    Every write goes to a new folder, so writes are atomic and previously read DataFrames are
    unaffected. Concurrent writers are not supported. ``base`` points to existing Parquet data
    used as the table's initial contents, which is never copied or modified.
    With a ``layout``, year partitions can be read and overwritten independently. Writes then
    shuffle by year; pass ``rebalance=False`` if the input is already suitably partitioned.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        base: str | None = None,
        layout: PartitionLayout | None = None,
    ):
        self.layout = layout
        self.location = location
        self._spark = spark
        self._schema = schema
        self._base = base
        self._versions = VersionedFolder(spark, location)

    def exists(self) -> bool:
        """Return whether the table has base data or a committed write, even an empty one."""
        return bool(self._base or self._versions.finished())

    def read_if_present(self) -> DataFrame | None:
        """Read the table, or return None if it does not exist."""
        folders = self._current_folders()
        return self._scan(*folders) if folders or self.exists() else None

    def read(self) -> DataFrame:
        """Read the table, raising ``FileNotFoundError`` if it does not exist."""
        df = self.read_if_present()
        if df is None:
            raise FileNotFoundError(f"no table at {self.location}")
        return df

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return self._scan(*self._current_folders())

    def read_years(self, years: Sequence[int]) -> DataFrame:
        """Read the given years, pruning all other year partitions."""
        folders = (
            folder
            for folder, year in self._current_folders().items()
            if year is None or year in years
        )
        return self.layout.within(self._scan(*folders), years)

    def read_batch(self, batch: str) -> DataFrame | None:
        """Read the rows appended by a named batch, or return None if it was never committed."""
        folder = dict(self._versions.finished()).get(_batch_label(batch))
        return self._scan(*self._folders_of(folder)) if folder else None

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        prefix = _batch_label("")
        labels = (label for label, _ in self._versions.finished())
        return [
            unquote(label.removeprefix(prefix))
            for label in labels
            if label.startswith(prefix)
        ]

    def stream(self) -> DataFrame:
        """Read the table as a file stream. A checkpointed query processes each file once.

        Only versions that are active at call time are included. An in-progress write is therefore
        neither emitted nor checkpointed as seen, and the next stream picks it up once it is committed.
        """
        if self.layout:
            raise ValueError(
                "a table whose years can be replaced cannot be read as a stream"
            )
        folders = self._current_folders()
        empty_glob = self._versions.pattern_of([])
        versions_glob = self._versions.pattern_of(
            [folder for folder in folders if folder != self._base]
        )
        stream_df = stream_files(self._spark, versions_glob, self._schema)
        if not self._base:
            return stream_df
        # A checkpoint requires a fixed number of sources, so use an empty source once the base is superseded.
        return stream_df.union(
            stream_files(
                self._spark,
                self._base if self._base in folders else empty_glob,
                self._schema,
            )
        )

    def replace(self, rows: DataFrame, *, rebalance: bool = True) -> int:
        """Overwrite the table with ``rows``, regardless of its previous contents or schema. Returns the row count."""
        return self._write(rows, _SNAPSHOT_LABEL, rebalance)

    def replace_years(
        self, rows: DataFrame, years: Sequence[int], *, rebalance: bool = True
    ) -> None:
        """Atomically overwrite the given year partitions from ``rows``, leaving other partitions untouched.

        If the table still contains unpartitioned data, such as a base, the whole table is rewritten.
        """
        if not years:
            return
        rows = self.layout.within(self._conform(rows), years)
        if None in self._current_folders().values():
            self.replace(
                rows.unionByName(self.layout.outside(self.read(), years)),
                rebalance=rebalance,
            )
        else:
            self._write(rows, _YEAR_OVERWRITE_LABEL, rebalance, years)

    def append(
        self, rows: DataFrame, batch: str | None = None, *, rebalance: bool = True
    ) -> int:
        """Append ``rows`` and return the row count.

        Named batches are idempotent: repeating one writes nothing and returns the row count of
        the original write.
        """
        if batch is None:
            return self._write(rows, _APPEND_LABEL, rebalance)
        existing_df = self.read_batch(batch)
        return (
            self._write(rows, _batch_label(batch), rebalance)
            if existing_df is None
            else existing_df.count()
        )

    def insert_missing(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        *,
        nulls_equal: bool = False,
        batch: str | None = None,
        rebalance: bool = True,
    ) -> int:
        """Insert rows whose key is not already in the table. ``rows`` must be unique on ``keys``.

        An anti-join against the full table would shuffle all its keys. Instead, the incoming rows are staged
        so that their key range prunes the scan and, for small inputs, Spark can broadcast them.
        Large inputs use a sort-merge join with the existing keys, which shuffles each side once.
        The join loses the partitioning by year, so ``rebalance=False`` only applies if the table does not exist yet.
        """
        if not self.exists():
            return self.append(rows, batch, rebalance=rebalance)
        with small_tasks(rows.sparkSession, estimate_input_splits(rows)), staged(
            self._conform(rows), "insert"
        ) as incoming_df:
            existing_df = (
                self.read_years(self.layout.years_of(incoming_df))
                if self._tell_year(keys)
                else self.read()
            )
            existing_keys = filter_by_key_range(existing_df, incoming_df, keys)
            if incoming_df.count() <= _BROADCAST_KEYS:
                existing_keys = semi_join(
                    existing_keys, incoming_df, keys, nulls_equal=nulls_equal
                )
            else:
                # Force a sort-merge join: keys compress so well that Spark would otherwise broadcast millions of them.
                existing_keys = existing_keys.hint("merge")
            return self.append(
                anti_join(incoming_df, existing_keys, keys, nulls_equal=nulls_equal),
                batch,
            )

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> int:
        """Insert rows, replacing existing rows with the same key. ``rows`` must be unique on ``keys``."""
        if not self.exists():
            return self.replace(rows)
        with small_tasks(rows.sparkSession, estimate_input_splits(rows)), staged(
            self._conform(rows), "upsert"
        ) as incoming_df:

            def merge_into(existing_df: DataFrame) -> DataFrame:
                return incoming_df.unionByName(
                    anti_join(existing_df, incoming_df, keys, nulls_equal=True)
                )

            row_count = incoming_df.count()
            if self._tell_year(keys):
                years = self.layout.years_of(incoming_df)
                self.replace_years(merge_into(self.read_years(years)), years)
            elif row_count:
                self.replace(merge_into(self.read()))
            return row_count

    def _tell_year(self, keys: Sequence[str]) -> bool:
        return self.layout is not None and self.layout.time in keys

    def _folders_of(self, version: str) -> dict[str, int | None]:
        """Map each data folder of a version to its partition year, or to None if it is unpartitioned."""
        names = self._versions.contents(version) if self.layout else []
        if not self.layout or any(name.endswith(".parquet") for name in names):
            return {version: None}
        return {
            f"{version}/{name}": int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{YEAR_COLUMN}=")
        }

    def _current_folders(self) -> dict[str, int | None]:
        """Return the active folders, from the newest write back to the last snapshot, skipping overwritten partitions."""
        folders, overwritten_years = {}, set()
        for label, version in reversed(self._versions.finished()):
            version_folders = self._folders_of(version)
            folders |= {
                folder: year
                for folder, year in version_folders.items()
                if year not in overwritten_years
            }
            if label == _SNAPSHOT_LABEL:
                return folders
            if label == _YEAR_OVERWRITE_LABEL:
                overwritten_years.update(version_folders.values())
        return folders | {self._base: None} if self._base else folders

    def _scan(self, *folders: str) -> DataFrame:
        if not folders:
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*folders)

    def _conform(self, rows: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(self._schema)
        return rows.select(schema.names).to(schema)

    def _write(
        self, rows: DataFrame, label: str, rebalance: bool, years: Sequence[int] = ()
    ) -> int:
        folder = self._versions.next_location(label)
        # A partition that ends up empty still needs a folder to supersede its older versions.
        for year in years:
            make_folder(self._spark, f"{folder}/{YEAR_COLUMN}={year}")
        with small_tasks(rows.sparkSession, estimate_input_splits(rows)):
            if self.layout:
                self.layout.write(self._conform(rows), folder, rebalance=rebalance)
            else:
                self._conform(rows).write.parquet(folder)
        self._versions.mark_finished(folder)
        # Row counts come from the Parquet footers, so this scans no data.
        row_count = self._scan(folder).count()
        logger.info("wrote %d rows to %s", row_count, folder)
        return row_count
