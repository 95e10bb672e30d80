"""Tests for the physical plan properties that queries need in order to scale."""

import re
from datetime import date

import pytest

from surgecast.plans.catalog import discover_queries
from surgecast.plans.workspace import Workspace
from surgecast.schemas import FEATURES
from surgecast.sources.price_service import response_prices


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(name: str) -> str:
        discover_queries()[name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_price_trends_use_filter_pushdown_partial_aggregation_and_range_partitioning(
    plan_of,
):
    plan = plan_of("price_trend_features")
    assert (
        re.search(r"PushedFilters: .*GreaterThan\(price_usd,0.0\)", plan)
        and "source_url" not in plan
    )
    assert (
        "partial_max" in plan
        and "rangepartitioning" in plan
        and count_shuffles(plan) == 4
    )


def test_geometry_prunes_advisory_text_columns_and_parses_each_coordinate_once(plan_of):
    plan = plan_of("refineries_at_risk")
    assert "raw_xml" not in plan and "storm_name" not in plan
    assert plan.count("regexp_extract(") == len(["lat", "lon"])


@pytest.mark.parametrize("name", ["weather_conditions", "validate_signal_requests"])
def test_json_document_is_parsed_once(plan_of, name):
    assert plan_of(name).count("parseJson") == 1


def test_each_request_feature_is_extracted_and_validated_once(plan_of):
    plan = plan_of("validate_signal_requests")
    assert re.findall(r"try_variant_get\(document#\d+\.(\w+)", plan) == list(FEATURES)
    assert plan.count("RLIKE") == len(FEATURES)


def test_only_week_join_forces_broadcast(plan_of, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of("training_rows")
    assert re.findall(r"\) BroadcastHashJoin\nLeft keys \[1\]: \[(\w+)", plan) == [
        "week"
    ]
    assert len(re.findall(r"\) BroadcastExchange", plan)) == 1


def test_recent_price_filter_is_pushed_down(spark, data_dir, plan_of, capsys):
    pushed_filter = r"PushedFilters: .*GreaterThanOrEqual\(period,20"
    assert re.search(pushed_filter, plan_of("latest_prices")) and re.search(
        pushed_filter, plan_of("price_grade_pivot")
    )
    Workspace(spark, data_dir).prices_since(
        date(2026, 1, 1), region="gulf-coast"
    ).explain("formatted")
    assert re.search(pushed_filter, capsys.readouterr().out)


def test_price_response_bodies_are_not_shuffled(spark, data_dir, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    workspace = Workspace(spark, data_dir)
    response_prices(
        workspace.table("price_responses"), workspace.table("price_series")
    ).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and "body" not in "".join(shuffle_inputs)
