"""Partitioning and sort order for large tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from surgecast.functions.times import to_utc_date

YEAR_COLUMN = "year"
_NULL_YEAR = 0


def _partition_year(date_col: Column) -> Column:
    return F.coalesce(F.year(date_col), F.lit(_NULL_YEAR))


def _collect_years(years_df: DataFrame) -> list[int]:
    """Return the sorted distinct years. Their low cardinality makes them safe to collect to the driver."""
    return sorted(year for (year,) in years_df.distinct().collect())


def collect_years_for_weeks(weeks_df: DataFrame) -> list[int]:
    """Return the years that overlap any of the given weeks."""
    week_start = to_utc_date(F.col("week"))
    return _collect_years(
        weeks_df.select(
            F.explode(
                F.array(
                    _partition_year(week_start),
                    _partition_year(F.date_add(week_start, 6)),
                )
            )
        )
    )


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning by the UTC year of ``time``, with files sorted by ``time`` and ``key``. Null times go to year 0.

    New rows are nearly always recent, so lookups and merges touch only the last few partitions.
    Omit ``key`` for tables read in whole partitions; their rows then keep their input order.
    """

    time: str
    key: str | None = None

    def _year_in(self, df: DataFrame) -> Column:
        is_timestamp = isinstance(df.schema[self.time].dataType, TimestampType)
        return _partition_year(
            to_utc_date(F.col(self.time)) if is_timestamp else F.col(self.time)
        )

    def years_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition years in ``df``."""
        return _collect_years(df.select(self._year_in(df)))

    def within(self, df: DataFrame, years: Sequence[int]) -> DataFrame:
        """Keep only rows in the given years."""
        return df.filter(self._year_in(df).isin(*years))

    def outside(self, df: DataFrame, years: Sequence[int]) -> DataFrame:
        """Exclude rows in the given years."""
        return df.filter(~self._year_in(df).isin(*years))

    def dealt(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by year, so a small year goes to one task and a large year is split across many."""
        return (
            df.withColumn(YEAR_COLUMN, self._year_in(df))
            .hint("rebalance", YEAR_COLUMN)
            .drop(YEAR_COLUMN)
        )

    def write(self, df: DataFrame, folder: str, *, rebalance: bool = True) -> None:
        """Write to ``year=N`` partitions. Without ``rebalance``, each task writes one file per year in its input."""
        output_df = (self.dealt(df) if rebalance else df).withColumn(
            YEAR_COLUMN, self._year_in(df)
        )
        sort_cols = (self.time, self.key) if self.key else ()
        output_df.sortWithinPartitions(YEAR_COLUMN, *sort_cols).write.partitionBy(
            YEAR_COLUMN
        ).parquet(folder, mode="append")
