"""Exact deduplication against a persistent index of text digests."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast.lake.folders import VersionedFolder, materialize
from surgecast.llm.columns import ascii_lower, text_or_empty
from surgecast.llm.groups import deduplicate_by_key, with_group_aggregates


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the ASCII-lowercased ``text``, treating null as empty."""
    return F.unhex(F.sha2(ascii_lower(text_or_empty()), 256))


class DigestIndex:
    """Persistent mapping from each known digest to ``keep_id``, the id of its canonical document.

    The index is a folder of segments, each bucketed and sorted by digest, so joins shuffle only the
    new data. A segment becomes visible once it is fully written, which makes an interrupted run safe
    to retry. Concurrent writers are not supported.

    ``buckets`` applies only to a new index and defaults to the session's shuffle partition count. An
    existing index keeps its original bucket count.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self._spark = spark
        self._segments = VersionedFolder(spark, folder)
        stored_bucket_counts = (
            int(label.removesuffix("-buckets"))
            for label, _ in self._segments.finished()
        )
        self.buckets = next(
            stored_bucket_counts,
            buckets or int(spark.conf.get("spark.sql.shuffle.partitions")),
        )

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark only supports bucketing through the catalog. Dropping an external table preserves its files.
        """
        name = f"digest_index_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")

    @contextmanager
    def entries(self) -> Iterator[DataFrame]:
        """Yield all committed segments as one bucketed table of ``digest, keep_id``, valid until the context exits."""
        with self._table_name() as name:
            root = _quote_sql_string(self._segments.pattern.rpartition("/")[0])
            self._spark.sql(
                f"CREATE TABLE {name} (digest BINARY, keep_id BIGINT, segment INT) USING parquet "
                f"PARTITIONED BY (segment) CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
                f"LOCATION {root}"
            )
            for i, (_, location) in enumerate(self._segments.finished()):
                self._spark.sql(
                    f"ALTER TABLE {name} ADD PARTITION (segment = {i}) LOCATION {_quote_sql_string(location)}"
                )
            yield self._spark.table(name).select("digest", "keep_id").hint("merge")

    def unseen(self, digests: DataFrame, entries: DataFrame) -> DataFrame:
        """Return one row per digest missing from ``entries``, with its largest ``doc_id`` as ``keep_id``."""
        distinct = digests.groupBy("digest").agg(
            F.max("doc_id").cast("long").alias("keep_id")
        )
        # The extra aggregate stops Spark from pushing the join below the repartition, which would shuffle the index.
        bucketed = (
            distinct.repartition(self.buckets, "digest")
            .groupBy("digest")
            .agg(F.max("keep_id").alias("keep_id"))
        )
        return bucketed.join(entries, "digest", "left_anti")

    def add(self, digests: DataFrame) -> None:
        """Append the new digests from a DataFrame of ``doc_id`` and ``digest`` as a single segment."""
        with self.entries() as entries, self._table_name() as name:
            writer = (
                self.unseen(digests, entries)
                .write.bucketBy(self.buckets, "digest")
                .sortBy("digest")
            )
            writer.saveAsTable(
                name,
                format="parquet",
                path=self._segments.next_location(f"{self.buckets}-buckets"),
            )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _batch_by_descending_id(digests: DataFrame, batches: int) -> list[DataFrame]:
    """Split rows into roughly equal batches by descending ``doc_id`` range, with null ids in the last batch."""
    bounds = (
        set(
            digests.approxQuantile(
                "doc_id", [k / batches for k in range(1, batches)], 0.01
            )
        )
        if batches > 1
        else ()
    )
    batch_id = sum(
        (
            F.coalesce(F.col("doc_id") <= bound, F.lit(True)).cast("int")
            for bound in bounds
        ),
        F.lit(0),
    )
    return [digests.filter(batch_id == i) for i in range(len(bounds) + 1)]


def find_exact_duplicates(
    docs: DataFrame, index: DigestIndex, *, batches: int = 1
) -> DataFrame:
    """Add documents to the index and return ``doc_id, keep_id, group_size, kept, digest`` for each row.

    Text comparison ignores ASCII case. An already indexed text keeps its canonical document; for a new
    text, the largest ``doc_id`` is kept. ``group_size`` is the number of rows in ``docs`` with the same
    digest. A large load can be committed in several ``batches`` without changing the result.

    Null text is treated as empty, and texts are hashed without truncation. Null ids have the lowest
    priority. Duplicate rows are each counted and get the same result. Empty input produces empty
    output, and extra columns are ignored.
    """
    digests = materialize(
        docs.select("doc_id", text_digest().alias("digest")), "digests"
    )
    for batch in _batch_by_descending_id(digests, batches):
        index.add(batch)
    with index.entries() as entries:
        lookup_keys = (
            digests.select("digest").distinct().repartition(index.buckets, "digest")
        )
        canonical_ids = materialize(
            entries.join(lookup_keys, "digest", "left_semi"), "keepers"
        )
    # Union the canonical id into its group as an extra row, so one salted aggregation computes both values.
    members = digests.withColumn("weight", F.lit(1)).unionByName(
        canonical_ids.withColumnRenamed("keep_id", "keeper"), allowMissingColumns=True
    )
    aggregates = {"keep_id": (F.max, "keeper"), "group_size": (F.sum, "weight")}
    annotated = with_group_aggregates(members, "digest", "doc_id", aggregates).filter(
        F.col("weight").isNotNull()
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return annotated.select(
        "doc_id", "keep_id", "group_size", is_canonical.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex, *, batches: int = 1
) -> DataFrame:
    """Return one row per document kept by :func:`find_exact_duplicates`, preserving all input columns."""
    canonical_keys = (
        find_exact_duplicates(docs, index, batches=batches)
        .filter("kept")
        .select(F.struct("doc_id", "digest"))
    )
    return deduplicate_by_key(
        docs, F.struct("doc_id", text_digest().alias("digest")), canonical_keys
    )
