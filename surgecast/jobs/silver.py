"""Clean bronze data into silver. Silver tables are fully rebuilt, so reruns are idempotent."""

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgecast.lake.lakehouse import Lakehouse
from surgecast.lake.table import Table
from surgecast.operators import cleaning
from surgecast.session import run_concurrently

DEFAULT_REFRESH_TABLES = ("silver_storms", "silver_prices", "silver_refineries")


class RowReconciliation(NamedTuple):
    """Bronze row counts by outcome: rejected, superseded by a duplicate, or written to silver."""

    table_name: str
    rows_read: int
    rows_rejected: int
    rows_superseded: int
    rows_written: int


class _CleaningSpec(NamedTuple):
    bronze: Table
    silver: Table
    clean: Callable[[DataFrame], DataFrame]
    is_valid: Callable[[], Column]


def _build_cleaning_specs(lake: Lakehouse) -> dict[str, _CleaningSpec]:
    return {
        "silver_storms": _CleaningSpec(
            lake.bronze_storms,
            lake.silver_storms,
            cleaning.clean_storms,
            cleaning.has_storm_id,
        ),
        "silver_storm_history": _CleaningSpec(
            lake.bronze_storm_history,
            lake.silver_storm_history,
            cleaning.clean_storm_history,
            cleaning.has_storm_id,
        ),
        "silver_prices": _CleaningSpec(
            lake.bronze_prices,
            lake.silver_prices,
            cleaning.clean_prices,
            cleaning.has_price,
        ),
        "silver_refineries": _CleaningSpec(
            lake.bronze_refineries,
            lake.silver_refineries,
            cleaning.clean_refineries,
            cleaning.has_capacity,
        ),
    }


def with_processed_at(df: DataFrame) -> DataFrame:
    """Add the ``processed_at`` audit column common to all silver tables."""
    return df.withColumn("processed_at", F.current_timestamp())


def rebuild_table(
    lake: Lakehouse, name: str, known_before: datetime | None = None
) -> int:
    """Rebuild one silver table, optionally from rows ingested before ``known_before``. Returns the row count."""
    spec = _build_cleaning_specs(lake)[name]
    bronze_df = spec.bronze.read()
    if known_before is not None:
        bronze_df = bronze_df.filter(F.col("ingested_at") < F.lit(known_before))
    return spec.silver.replace(with_processed_at(spec.clean(bronze_df)))


def rebuild_tables(
    lake: Lakehouse,
    table_names: Iterable[str] | None = None,
    known_before: datetime | None = None,
) -> dict[str, int]:
    """Rebuild the given silver tables, by default all with bronze data. Returns row counts by table."""
    if table_names is None:
        table_names = list_tables_with_bronze_data(lake)
    return run_concurrently(
        lake.spark,
        {
            name: partial(rebuild_table, lake, name, known_before)
            for name in table_names
        },
    )


def list_tables_with_bronze_data(lake: Lakehouse) -> list[str]:
    """Return the names of the silver tables whose bronze source table exists."""
    return [
        name
        for name, spec in _build_cleaning_specs(lake).items()
        if spec.bronze.exists()
    ]


def refresh_silver(
    lake: Lakehouse, table_names: Iterable[str] = DEFAULT_REFRESH_TABLES
) -> list[RowReconciliation]:
    """Rebuild the given silver tables and reconcile their row counts against bronze."""

    def count_bronze_rows(name: str) -> tuple[int, int]:
        spec = _build_cleaning_specs(lake)[name]
        return spec.bronze.read().agg(F.count("*"), F.count_if(spec.is_valid())).first()

    def refresh_table(name: str) -> RowReconciliation:
        steps = {
            "counts": partial(count_bronze_rows, name),
            "written": partial(rebuild_table, lake, name),
        }
        (rows_read, rows_valid), rows_written = run_concurrently(
            lake.spark, steps
        ).values()
        return RowReconciliation(
            name,
            rows_read,
            rows_read - rows_valid,
            rows_valid - rows_written,
            rows_written,
        )

    return list(
        run_concurrently(
            lake.spark, {name: partial(refresh_table, name) for name in table_names}
        ).values()
    )
