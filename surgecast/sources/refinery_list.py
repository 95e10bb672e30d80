"""Seed data for the bronze refineries table."""

from pyspark.sql import DataFrame, SparkSession

from surgecast.schemas import REFINERY_LIST
from surgecast.session import create_local_df

# Five major Gulf Coast refineries from public data: id, name, state, lat, lon, capacity in barrels per day.
GULF_COAST_REFINERIES = (
    ("TX-001", "Port Arthur Refinery", "TX", 29.899, -93.921, 600_000.0),
    ("TX-002", "Beaumont Refinery", "TX", 30.080, -94.102, 366_000.0),
    ("LA-001", "Baton Rouge Refinery", "LA", 30.447, -91.154, 502_000.0),
    ("LA-002", "Norco Refinery", "LA", 29.993, -90.415, 255_000.0),
    ("MS-001", "Pascagoula Refinery", "MS", 30.359, -88.557, 356_000.0),
)


def read_refinery_list(spark: SparkSession, csv_path: str | None = None) -> DataFrame:
    """Read refineries from a CSV file with a header, or return the built-in Gulf Coast list if no path is given."""
    if csv_path is None:
        return create_local_df(spark, GULF_COAST_REFINERIES, REFINERY_LIST)
    return spark.read.csv(
        csv_path, REFINERY_LIST, header=True, enforceSchema=False, escape='"'
    )
