"""Check that approximate query results stay within their error bounds of the exact values."""

import numpy as np
import pytest

from surgecast.operators.quality import summarise_weekly_ingestion
from surgecast.operators.storm_effects import compute_feature_quantiles
from surgecast.plans.insights.queries import feature_quantiles_approx
from surgecast.plans.quality.queries import weekly_storm_count_approx
from surgecast.plans.statements import inline_dependencies, build_statement
from surgecast.schemas import FEATURES
from tests.builders import make_advisory, create_input_df, to_sorted_tuples, utc


def assert_close_counts(estimated, exact):
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    approx_counts, exact_counts = (
        np.array([row[2:] for row in rows]) for rows in (estimated, exact)
    )
    assert (approx_counts >= 1).all() and (
        np.abs(approx_counts - exact_counts) <= np.maximum(0.05 * exact_counts, 2)
    ).all()


def test_approx_weekly_counts_on_sample_data(spark, data_dir, duck):
    sql = """
        SELECT date_trunc('week', pub_date), count(*), count(DISTINCT storm_id), count(DISTINCT (storm_id, pub_date))
        FROM decoded_advisories WHERE pub_date IS NOT NULL GROUP BY 1
    """
    exact = sorted(duck.sql(inline_dependencies(sql)).fetchall())
    assert_close_counts(
        to_sorted_tuples(weekly_storm_count_approx(spark, data_dir)), exact
    )


def test_approx_weekly_counts_when_cardinality_exceeds_sketch_size(spark):
    template_df = create_input_df(spark, "bronze_storms", [make_advisory()]).drop(
        "storm_id"
    )
    advisories_df = template_df.selectExpr(
        "*", "explode(sequence(1, 120000)) AS n"
    ).selectExpr("*", "string(n % 60000) AS storm_id")
    assert_close_counts(
        to_sorted_tuples(summarise_weekly_ingestion(advisories_df)),
        [(utc("2026-08-03"), 120_000, 60_000, 60_000)],
    )


@pytest.mark.parametrize("from_bronze", [False, True])
def test_feature_quantiles_are_within_rank_error(spark, data_dir, duck, from_bronze):
    reference_table = duck.sql(build_statement("training_rows")).to_arrow_table()
    reference_pdf = reference_table.to_pandas()
    repartitioned_df = spark.createDataFrame(reference_table).repartition(8)
    quantiles = to_sorted_tuples(
        feature_quantiles_approx(spark, data_dir)
        if from_bronze
        else compute_feature_quantiles(repartitioned_df)
    )
    assert len(quantiles) == 2 * len(FEATURES) * 5
    # Features computed by Spark may differ slightly from DuckDB's due to floating-point rounding.
    tolerance = 1e-9 if from_bronze else 0
    for label, feature, percentile, count, value in quantiles:
        values = reference_pdf[reference_pdf.label == label][feature].to_numpy()
        assert count == len(values) and np.abs(values - value).min() <= tolerance
        assert (values < value - tolerance).sum() <= (
            percentile / 100 + 0.005
        ) * count + 1
        assert (values <= value + tolerance).sum() >= (
            percentile / 100 - 0.005
        ) * count - 1
