"""Tests for jobs with XML input. SQL cannot read XML, so expected results use a DOM parser followed by SQL."""

from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow as pa
import pytest

from surgecast.plans.catalog import discover_queries
from surgecast.plans.statements import inline_dependencies, build_statement
from surgecast.sources.storm_feed import STORM_NAMESPACE
from tests.comparison import assert_same_table


def children(parent, name, namespace=None):
    return [
        node
        for node in parent.childNodes
        if (node.namespaceURI, node.localName) == (namespace, name)
    ]


def text(parent, name, namespace=None):
    return "".join(
        node.data
        for first in children(parent, name, namespace)[:1]
        for node in first.childNodes
    )


def parse_feed(body):
    """Parse a feed document into ``(failure_reason, items)``. The reason is None for a valid document."""
    if not (body or "").strip():
        return "empty", []
    try:
        channels = children(minidom.parseString(body).documentElement, "channel")
    except ExpatError:
        return "malformed", []
    return (None, children(channels[0], "item")) if channels else ("no_payload", [])


def bronze_row(poll_id, fetched_at, item):
    words = ["", *text(item, "title").upper().split()]
    return {
        "poll_id": poll_id,
        "storm_id": text(item, "guid"),
        "storm_name": words[words.index("ADVISORY") - 1] if "ADVISORY" in words else "",
        "status": text(item, "title"),
        "pub_date": text(item, "pubDate"),
        "lat": text(item, "lat", STORM_NAMESPACE),
        "lon": text(item, "lon", STORM_NAMESPACE),
        "wind_speed_kt": text(item, "wind", STORM_NAMESPACE),
        "ingested_at": fetched_at,
    }


@pytest.fixture
def duck(duck):
    """DuckDB with the parsed feeds registered as ``landed_advisories`` and ``feed_faults``."""
    rows, parse_results = [], []
    for poll_id, fetched_at, body in duck.sql(
        "SELECT poll_id, fetched_at, body FROM feed_polls"
    ).fetchall():
        reason, items = parse_feed(body)
        parse_results.append({"poll_id": poll_id, "reason": reason})
        rows += [bronze_row(poll_id, fetched_at, item) for item in items]
    advisories = [
        row for row in rows if "no current storm" not in row["status"].lower()
    ]
    duck.register("landed_advisories", pa.Table.from_pylist(advisories))
    duck.register("feed_faults", pa.Table.from_pylist(parse_results))
    keep(duck, "landed_prices", "ingest_price_responses")
    keep(duck, "ingested_storms", "bronze_storms")
    keep(duck, "ingested_prices", "bronze_prices")
    return duck


@pytest.fixture
def check(spark, data_dir, duck):
    def assert_query_matches_sql(query: str, sql: str) -> None:
        expected = duck.sql(sql).to_arrow_table()
        assert expected.num_rows
        assert_same_table(discover_queries()[query](spark, data_dir), expected)

    return assert_query_matches_sql


def keep(duck, table_name, source):
    duck.execute(
        f"CREATE TABLE {table_name} AS {inline_dependencies(f'SELECT * FROM {source}')}"
    )


def replace_union_view(duck, view, *sources):
    duck.execute(
        f"CREATE OR REPLACE VIEW {view} AS "
        + " UNION ALL BY NAME ".join(f"FROM {s}" for s in sources)
    )


def ingest_everything(duck):
    replace_union_view(duck, "bronze_storms", "ingested_storms", "landed_advisories")
    replace_union_view(duck, "bronze_prices", "ingested_prices", "landed_prices")


@pytest.mark.parametrize("query", ["ingest_storm_feed", "stream_feed_ingest"])
def test_feed_ingest(check, query):
    check(query, "FROM landed_advisories")


def test_storm_watch(check):
    sql = """
        SELECT time_bucket(INTERVAL 6 HOURS, fetched_at) AS slot_start, count(DISTINCT poll_id) AS polls,
            count(storm_id) AS items, count(DISTINCT nullif(storm_id, '')) AS storms,
            month(slot_start) BETWEEN 6 AND 11 AS in_season, in_season AND items > 0 AS triggered
        FROM feed_polls LEFT JOIN landed_advisories USING (poll_id) GROUP BY slot_start
    """
    check("storm_watch_job", sql)


def test_feed_health(check):
    sql = """
        SELECT feed_url, date_trunc('week', fetched_at) AS week, count(*) AS polls, count(reason) AS failed_polls,
            count(*) FILTER (reason IS NULL AND reports IS NULL) AS idle_polls, count(reports) AS reporting_polls,
            max(fetched_at) FILTER (reason IS NULL) AS last_sound_poll_at
        FROM feed_polls JOIN feed_faults USING (poll_id)
        LEFT JOIN (SELECT DISTINCT poll_id, true AS reports FROM landed_advisories) USING (poll_id)
        GROUP BY ALL
    """
    check("feed_health", sql)


def test_quarantine(check):
    sql = r"""
        SELECT 'storm_feed' AS source, poll_id AS document_id, fetched_at, reason, body
        FROM feed_polls JOIN feed_faults USING (poll_id) WHERE reason IS NOT NULL
        UNION ALL
        SELECT 'price_service', response_id, fetched_at,
            CASE WHEN regexp_full_match(coalesce(body, ''), '\s*') THEN 'empty'
                WHEN NOT json_valid(body) THEN 'malformed'
                WHEN json_type(body, '$.response.data') IS DISTINCT FROM 'ARRAY' THEN 'no_payload'
                WHEN series NOT IN (SELECT series FROM price_series) THEN 'unknown_series' END AS reason,
            body
        FROM price_responses WHERE reason IS NOT NULL
    """
    check("landed_document_quarantine", sql)


def test_second_run_upserts_storm_snapshot(check, duck):
    keep(duck, "first_run", "stream_storm_upsert")
    replace_union_view(duck, "bronze_storms", "landed_advisories")
    keep(duck, "second_run", "stream_storm_upsert")
    check(
        "publish_storm_snapshot",
        "FROM second_run UNION ALL FROM first_run ANTI JOIN second_run USING (storm_id)",
    )


def test_second_run_inserts_only_new_track_points(check, duck):
    keep(duck, "first_run", "silver_storms")
    replace_union_view(duck, "bronze_storms", "landed_advisories")
    keep(duck, "second_run", "silver_storms")
    sql = """
        SELECT storm_id, pub_date, lat, lon, wind_speed_kt, ingested_at AS recorded_at
        FROM (SELECT *, 1 AS run FROM first_run UNION ALL SELECT *, 2 FROM second_run)
        QUALIFY run = min(run) OVER (PARTITION BY storm_id, pub_date)
    """
    check("publish_storm_track", sql)


def test_backfill_overwrites_existing_prices(check, duck):
    replace_union_view(duck, "bronze_prices", "landed_prices")
    check("historical_backfill_job", build_statement("gold_features"))


def test_full_refresh(check, duck):
    ingest_everything(duck)
    check("etl_job", build_statement("gold_features"))


def test_incremental_refresh_changes_match_full_rebuild_diff(check, duck):
    keep(duck, "old", "gold_features")
    ingest_everything(duck)
    keep(duck, "new", "gold_features")
    sql = """
        SELECT new.series, new.period, if(old.series IS NULL, 'insert', 'update') AS change_type,
            new.price_usd, new.max_wind_kt, new.active_storm_count, new.label, old.label AS old_label
        FROM new LEFT JOIN old ON new.series = old.series AND new.period IS NOT DISTINCT FROM old.period
        WHERE (new.price_usd, new.max_wind_kt, new.active_storm_count, new.label)
            IS DISTINCT FROM (old.price_usd, old.max_wind_kt, old.active_storm_count, old.label)
    """
    check("gold_incremental_refresh", sql)


def test_serving_reads_use_published_tables(spark, data_dir, check, duck):
    for table, query in (
        ("snapshot", "publish_storm_snapshot"),
        ("track", "publish_storm_track"),
    ):
        duck.register(table, discover_queries()[query](spark, data_dir).toArrow())
    keep(duck, "served", "publish_prices")
    sql = """
        SELECT 'price_history' AS read_name, region, grade, NULL::VARCHAR AS storm_id,
            (row_number() OVER (PARTITION BY region, grade ORDER BY period, series))::INT AS seq, period, price_usd
        FROM served WHERE period >= (SELECT max(period) - 730 FROM served)
        UNION ALL BY NAME
        SELECT 'storm_track' AS read_name, storm_id, recorded_at, lat, lon, wind_speed_kt,
            (row_number() OVER (PARTITION BY storm_id ORDER BY recorded_at, pub_date NULLS LAST))::INT AS seq
        FROM track
        UNION ALL BY NAME
        SELECT 'active_storms' AS read_name, * EXCLUDE (active), (row_number() OVER (ORDER BY storm_id))::INT AS seq
        FROM snapshot WHERE active
    """
    check("serving_reads_job", sql)
