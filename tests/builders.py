"""Test data builders. All storms, prices, sites and documents built here are synthetic."""

import json
import os
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from surgecast.schemas import FEATURES, INPUT_SCHEMAS
from surgecast.session import create_local_df
from surgecast.sources.storm_feed import STORM_NAMESPACE

NAN, INF = float("nan"), float("inf")
URL = "https://prices.example/"


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


NOON = utc("2026-08-04 12:00")


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps as timezone-aware datetimes."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return sorted(
        (tuple(r.values()) for r in records),
        key=lambda row: [(v is not None, v) for v in row],
    )


def create_input_df(
    spark: SparkSession, table_name: str, rows: list[tuple]
) -> DataFrame:
    return create_local_df(spark, rows, INPUT_SCHEMAS[table_name])


def append_input_file(
    spark: SparkSession, folder: Path, table_name: str, rows: list[tuple]
) -> None:
    """Add a Parquet file to an input table, with a later modification time than the existing files."""
    table_folder = folder / f"{table_name}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_folder.iterdir()))
    path = table_folder / f"part-{file_index}.parquet"
    pq.write_table(create_input_df(spark, table_name, rows).toArrow(), path)
    os.utime(path, (NOON.timestamp() + file_index,) * 2)


def make_advisory(
    storm_id="AL012026",
    pub_date="Tue, 04 Aug 2026 09:00:00 GMT",
    lat="25.0N",
    lon="88.0W",
    wind="45",
    at=NOON,
    name="ALPHA",
    status="TROPICAL STORM ALPHA Advisory 1",
) -> tuple:
    """Build a ``bronze_storms`` row."""
    return (storm_id, name, status, pub_date, lat, lon, wind, "<item/>", at)


def price(
    period,
    price_usd,
    at=NOON,
    series="REG",
    region="gulf-coast",
    grade="regular",
    url=URL,
) -> tuple:
    """Build a ``bronze_prices`` row."""
    return (period, series, region, grade, price_usd, url, at)


def refinery(refinery_id, lat, lon, capacity=100.0, at=NOON, name="Works") -> tuple:
    """Build a ``bronze_refineries`` row."""
    return (refinery_id, name, "TX", lat, lon, capacity, "test", at)


def item(
    storm_id="AL012026",
    title="TROPICAL STORM ALPHA Advisory 1",
    hour=9,
    wind="45",
    day="04 Aug",
) -> str:
    return (
        f'<item><guid isPermaLink="false">{storm_id}</guid><title>{title}</title>'
        f"<pubDate>Tue, {day} 2026 {hour:02}:00:00 GMT</pubDate>"
        f"<wx:lat>28.5N</wx:lat><wx:lon>93.0W</wx:lon><wx:wind>{wind}</wx:wind></item>"
    )


def feed(*items: str) -> str:
    return f'<?xml version="1.0"?><rss xmlns:wx="{STORM_NAMESPACE}"><channel>{"".join(items)}</channel></rss>'


def answer(*entries: tuple) -> str:
    return json.dumps(
        {
            "response": {
                "data": [
                    {"period": period, "value": value} for period, value in entries
                ]
            }
        }
    )


def make_request_body(without=(), **overrides) -> str:
    payload = (
        dict(zip(FEATURES, (90.0, 1, 25.0, -88.0, 3.5, 0.04, 0.45), strict=True))
        | overrides
    )
    return json.dumps(
        {name: value for name, value in payload.items() if name not in without}
    )
