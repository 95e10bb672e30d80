"""Tests that every query with a reference SQL statement matches DuckDB's result for that statement."""

import pytest

from surgecast.plans.catalog import discover_queries
from surgecast.plans.statements import build_statement, list_statement_names
from tests.comparison import assert_same_table

QUERIES_WITH_STATEMENTS = sorted(
    set(list_statement_names()) & discover_queries().keys()
)
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", QUERIES_WITH_STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, duck, capsys, name):
    result = discover_queries()[name](spark, data_dir)
    assert_same_table(result, duck.sql(build_statement(name)).to_arrow_table())

    result.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
