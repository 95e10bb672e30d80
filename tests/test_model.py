"""Tests for splits, metrics, training, scoring and backtests."""

import hashlib
import shutil
import threading
from datetime import date, timedelta
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from surgecast.jobs import scheduled, signals, training
from surgecast.lake.lakehouse import Lakehouse
from surgecast.model import classifier, splits
from surgecast.model.backtest import (
    build_labelled_rows,
    average_fold_metrics,
    walk_forward,
)
from surgecast.model.classifier import (
    BoostingConfig,
    fit_classifier,
    metrics_by_tree_count,
    with_probability,
    with_signal,
)
from surgecast.model.metrics import classification_metrics
from surgecast.operators.features import filter_complete_rows
from surgecast.plans.model import queries
from surgecast.plans.statements import inline_dependencies, build_statement
from surgecast.plans.streams.queries import stream_score_requests
from surgecast.plans.workspace import Workspace
from surgecast.schemas import FEATURES
from surgecast.session import create_local_df
from surgecast.sources.inputs import Inputs
from surgecast.streaming.requests import score_new_requests
from tests.builders import (
    NOON,
    append_input_file,
    make_request_body,
    to_sorted_tuples,
    utc,
)
from tests.comparison import assert_same_table

SMALL_BOOSTING_CONFIG = BoostingConfig(trees=4, depth=3)
MODEL_ROW_SCHEMA = (
    "series string, period date, week timestamp, region string, grade string, "
    f"{', '.join(f'{name} double' for name in FEATURES)}, label int"
)


def make_synthetic_rows(spark, labels):
    """Build one weekly row per label, with noisy features that correlate with the label."""
    rng = np.random.default_rng(5)
    weeks = (utc("2000-01-03") + timedelta(weeks=n) for n in range(len(labels)))
    rows = [
        (
            "S",
            week.date(),
            week,
            "r",
            "g",
            *(rng.normal(size=7) + 0.5 * label).tolist(),
            label,
        )
        for week, label in zip(weeks, labels, strict=True)
    ]
    return create_local_df(spark, rows, MODEL_ROW_SCHEMA)


def pairwise_auc(scored_df) -> float:
    labels, probabilities = np.array(
        to_sorted_tuples(scored_df, "label", "probability")
    ).T
    return (
        np.sign(probabilities[labels == 1][:, None] - probabilities[labels == 0]).mean()
        + 1
    ) / 2


def assert_clear_cases_classified_correctly(duck):
    sql = """
        SELECT count(*) - count(signal), avg((signal = 'BUY')::INT) FILTER (price_pct_change >= 0.05),
            avg((signal = 'WAIT')::INT) FILTER (price_pct_change <= 0.01)
        FROM rows
    """
    ((unscored_count, buy_rate, wait_rate),) = duck.sql(sql).fetchall()
    assert unscored_count == 0 and min(buy_rate, wait_rate) >= 0.9


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    """Train the production model on the sample data and return the lakehouse and training report."""
    lake = Workspace(spark, data_dir).lakehouse_with_gold()
    return lake, training.train_model(lake)


@pytest.fixture
def deployed(spark, trained, tmp_path, monkeypatch):
    """Return a lakehouse with only the gold table and model from ``trained``, and patch queries to reuse it."""
    source_lake, _ = trained
    shutil.copytree(urlparse(source_lake.model.location).path, tmp_path / "model")
    lake = Lakehouse(
        spark, str(tmp_path), {"gold_features": source_lake.gold_features.location}
    )
    for builder in ("lakehouse_with_gold", "lakehouse_with_model"):
        monkeypatch.setattr(Workspace, builder, lambda _: lake)
    return lake


def test_metrics_match_brute_force_reference(spark):
    rng = np.random.default_rng(1)
    probabilities = np.concatenate(
        [rng.integers(0, 21, 200) / 20, 0.3 + rng.random(100) * 1e-7]
    )
    labels = (rng.random(300) < probabilities).astype(int)
    rows = [
        ("mixed", *row)
        for row in zip(probabilities.tolist(), labels.tolist(), strict=True)
    ]
    scored_df = create_local_df(
        spark, [*rows, ("calm", 0.1, 0)], "key string, probability double, label int"
    )
    is_buy = probabilities >= 0.65
    predictions = probabilities >= 0.5
    tp = labels[is_buy].sum()
    f1 = 2 * labels[predictions].sum() / (predictions.sum() + labels.sum())
    auc = pairwise_auc(scored_df.filter("key = 'mixed'"))
    assert to_sorted_tuples(classification_metrics(scored_df, ["key"])) == [
        ("calm", 1, 0, 0, 0, None, 0, 0, 0),
        pytest.approx(
            (
                "mixed",
                300,
                labels.sum(),
                is_buy.sum(),
                tp,
                auc,
                tp / is_buy.sum(),
                tp / labels.sum(),
                f1,
            )
        ),
    ]


def test_signal_uses_unrounded_probability(spark):
    scored_df = create_local_df(
        spark, [(0.4,), (0.64996,), (0.65,), (0.8,)], "probability double"
    )
    expected = [
        (0.4, 0.65, "WAIT"),
        (0.65, 0.65, "BUY"),
        (0.65, 0.65, "WAIT"),
        (0.8, 0.65, "BUY"),
    ]
    assert to_sorted_tuples(with_signal(scored_df)) == expected


@pytest.mark.parametrize("count", [0, 1, 5, 20_001])
def test_holdout_split_is_exact_with_multi_pass_search(spark, monkeypatch, count):
    monkeypatch.setattr(splits, "_SORTABLE_ROWS", 1)
    names = [f"série {n}" for n in range(count)]
    df = create_local_df(
        spark,
        [(name, date(2026, 8, 3)) for name in names],
        "series string, period date",
    )
    sorted_by_hash = sorted(
        names,
        key=lambda name: hashlib.md5(f"{name}|2026-08-03|42".encode()).hexdigest(),
    )
    holdout_names = [
        name
        for (name,) in to_sorted_tuples(
            df.filter(splits.split_holdout(df).is_test), "series"
        )
    ]
    assert holdout_names == sorted(sorted_by_hash[: (count + 4) // 5])


def test_holdout_split_scans_large_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = spark.range(1_000_000).selectExpr(
        "string(id) AS series", "date'2026-08-03' AS period"
    )
    split = splits.split_holdout(df.mapInArrow(count_rows, df.schema))
    assert rows_read.value == split.rows == 1_000_000
    assert df.filter(split.is_test).count() == split.test_rows == 200_000


def test_fit_is_independent_of_partitioning_and_ensemble_can_be_truncated(spark):
    df = make_synthetic_rows(spark, [0, 0, 1] * 100)
    model = fit_classifier(df, SMALL_BOOSTING_CONFIG)
    two_tree_model = fit_classifier(df.repartition(5), BoostingConfig(trees=2, depth=3))
    curve = dict(to_sorted_tuples(metrics_by_tree_count(df, model), "trees", "auc"))
    assert list(curve) == [1, 2, 3, 4] and curve[2] < curve[4]
    assert curve[2] == pytest.approx(pairwise_auc(with_probability(df, two_tree_model)))
    assert curve[4] == pytest.approx(pairwise_auc(with_probability(df, model)))


def test_boosting_curve_scores_distinct_bins_once_and_counts_all_rows(
    spark, monkeypatch
):
    df = make_synthetic_rows(spark, [0, 0, 1] * 10)
    row_counts = []
    original_spread = classifier._spread
    monkeypatch.setattr(
        classifier,
        "_spread",
        lambda bins: row_counts.append(bins.count()) or original_spread(bins),
    )
    curve = metrics_by_tree_count(
        df.crossJoin(spark.range(7)), fit_classifier(df, SMALL_BOOSTING_CONFIG)
    )
    assert (
        row_counts == [30]
        and to_sorted_tuples(curve, "rows", "positives")
        == [(210, 70)] * SMALL_BOOSTING_CONFIG.trees
    )


def test_production_model_is_accurate_on_holdout(trained, duck):
    lake, report = trained
    scores = lake.holdout_scores.read()
    expected_holdout = duck.sql(
        inline_dependencies(
            "SELECT series, period, label FROM holdout_split WHERE is_test"
        )
    )
    assert_same_table(scores.drop("probability"), expected_holdout.to_arrow_table())
    assert (
        report.rows_used
        == duck.sql(build_statement("training_rows")).to_arrow_table().num_rows
    )
    assert report.auc == pytest.approx(pairwise_auc(scores), abs=5e-5)
    assert report.auc >= 0.95 and report.f1 >= 0.75


def test_reloaded_model_reproduces_probabilities(trained):
    lake, _ = trained
    model = lake.model.load()
    scores = lake.holdout_scores.read()
    holdout_df = filter_complete_rows(lake.gold_features.read()).join(
        scores, ["series", "period"], "left_semi"
    )
    assert model.stages[-1].getNumTrees == 200
    assert to_sorted_tuples(
        with_probability(holdout_df, model), *scores.columns
    ) == to_sorted_tuples(scores)


@pytest.mark.parametrize("broadcast_scores", [0, 1_000_000])
def test_score_lookup_for_stored_rows_matches_direct_scoring(
    trained, monkeypatch, broadcast_scores
):
    monkeypatch.setattr(classifier, "_BROADCAST_SCORES", broadcast_scores)
    lake, _ = trained
    df = filter_complete_rows(lake.gold_features.read())
    model = lake.model.load()
    duplicated_df = df.union(df)
    columns = ("series", "period", "probability")
    assert to_sorted_tuples(
        with_probability(duplicated_df, model, stored=True), *columns
    ) == to_sorted_tuples(with_probability(duplicated_df, model), *columns)


def test_holdout_rows_with_identical_bins_are_scored_once(deployed, monkeypatch):
    row_counts = []
    original_spread = classifier._spread
    monkeypatch.setattr(
        classifier,
        "_spread",
        lambda bins: row_counts.append(bins.count()) or original_spread(bins),
    )
    report = training.train_model(deployed, SMALL_BOOSTING_CONFIG)
    binning_stage = deployed.model.load().stages[0]
    df = filter_complete_rows(deployed.gold_features.read())
    assert row_counts == [
        binning_stage.transform(df)
        .select(binning_stage.getOutputCols())
        .distinct()
        .count()
    ]
    assert (
        deployed.holdout_scores.read().filter("probability IS NOT NULL").count()
        == report.test_rows
    )


def test_retraining_replaces_model_and_matches_final_boosting_round(
    spark, data_dir, deployed
):
    scores = queries.train_spike_model(spark, data_dir, SMALL_BOOSTING_CONFIG)
    ((auc,),) = to_sorted_tuples(scores.select("auc").distinct())
    assert deployed.model.load().stages[-1].getNumTrees == SMALL_BOOSTING_CONFIG.trees
    expected = (
        SMALL_BOOSTING_CONFIG.trees,
        scores.count(),
        scores.filter("label = 1").count(),
        pytest.approx(auc, abs=5e-5),
    )
    assert (
        to_sorted_tuples(
            queries.boosting_round_curve(spark, data_dir, SMALL_BOOSTING_CONFIG)
        )[-1]
        == expected
    )


def test_latest_signal_matches_most_recent_gold_row(
    spark, data_dir, deployed, duck, monkeypatch
):
    monkeypatch.setattr(training, "train_model", lambda _: None)
    duck.register("scored", queries.score_gold_features(spark, data_dir).toArrow())
    duck.execute(
        f"CREATE TABLE rows AS {inline_dependencies('FROM training_rows LEFT JOIN scored USING (series, period)')}"
    )
    assert_clear_cases_classified_correctly(duck)
    latest_sql = f"""
        SELECT series, period, {", ".join(FEATURES)}, threshold, probability, signal
        FROM rows ORDER BY period DESC, region, grade, series LIMIT 1
    """
    assert_same_table(
        queries.write_latest_signal(spark, data_dir),
        duck.sql(latest_sql).to_arrow_table(),
    )


def test_latest_signal_is_recorded_once_per_run(deployed):
    assert [signals.record_latest_signal(deployed, NOON) for _ in range(2)] == [1, 1]
    assert deployed.signals.read().count() == 1


@pytest.mark.parametrize(
    "query", [queries.score_signal_requests, stream_score_requests]
)
def test_every_valid_request_gets_one_signal(spark, data_dir, deployed, duck, query):
    signals_df = query(spark, data_dir).select("request_id", "signal")
    valid_sql = inline_dependencies(
        "SELECT request_id, price_pct_change FROM validate_signal_requests WHERE valid"
    )
    assert_same_table(
        signals_df.select("request_id"),
        duck.sql(valid_sql).select("request_id").to_arrow_table(),
    )
    duck.register("answered", signals_df.toArrow())
    duck.execute(
        f"CREATE TABLE rows AS FROM ({valid_sql}) JOIN answered USING (request_id)"
    )
    assert_clear_cases_classified_correctly(duck)


def test_streamed_requests_are_deduplicated_across_batches_and_restarts(
    spark, deployed, tmp_path
):
    rising = make_request_body(price_pct_change=0.08)
    flat = make_request_body(price_pct_change=0)
    invalid = make_request_body(max_wind_kt=None)
    for batch in (
        [(1, NOON, rising), (1, NOON, rising), (2, NOON, invalid)],
        [(1, NOON, rising), (3, NOON, flat)],
    ):
        append_input_file(
            spark, tmp_path, "signal_requests", [*batch, (2, NOON, invalid)]
        )
        score_new_requests(deployed, Inputs(spark, tmp_path).stream("signal_requests"))
    signal_rows = to_sorted_tuples(
        deployed.signals.read(), "request_id", "signal", "features.price_pct_change"
    )
    assert signal_rows == [(1, "BUY", 0.08), (3, "WAIT", 0.0)]
    assert to_sorted_tuples(deployed.rejected_requests.read()) == [
        (2, NOON, "max_wind_kt")
    ]


def test_saved_model_is_preserved_after_failed_save_and_retraining_without_data(
    spark, trained, data_dir, monkeypatch
):
    lake = Workspace(spark, data_dir).lakehouse()
    model = trained[0].model.load()
    lake.model.save(model)

    def failing_save(pipeline, path):
        pipeline.stages[0].save(path)
        raise InterruptedError

    monkeypatch.setattr(PipelineModel, "save", failing_save)
    with pytest.raises(InterruptedError):
        lake.model.save(model)

    early_run_at = utc("2020-01-01 02:00")
    assert scheduled.retrain(lake, early_run_at) == (
        early_run_at,
        0,
        0,
        0,
        None,
        False,
        None,
        None,
    )
    with pytest.raises(training.TooFewRowsError):
        training.train_model(lake)
    assert signals.record_latest_signal(lake, NOON) == 0
    assert lake.model.load().uid == model.uid


def test_storm_response_publishes_and_trains_concurrently(
    spark, lake, data_dir, monkeypatch
):
    barrier = threading.Barrier(2, timeout=30)

    def wait_at_barrier(*_):
        barrier.wait()
        return training.TrainingReport(10, 2, 1.0, 1.0)

    monkeypatch.setattr(
        scheduled,
        "watch_slots",
        lambda _: create_local_df(spark, [(True,)], "triggered boolean"),
    )
    for step in ("ingest_landed", "rebuild_features", "record_market_signals"):
        monkeypatch.setattr(scheduled, step, lambda *_, **__: 3)
    for step in ("publish_tables", "train_model"):
        monkeypatch.setattr(scheduled, step, wait_at_barrier)
    assert scheduled.respond_to_storm(
        lake, Inputs(spark, data_dir), utc("2026-08-04 06:00")
    ) == (True, 10, 1.0, 3)


def test_backtest_skips_single_class_folds_and_avoids_lookahead(spark):
    negatives, mixed = [0] * 10, [0, 1] * 5
    folds = walk_forward(
        make_synthetic_rows(spark, negatives + mixed + negatives + mixed + [1, 1]),
        folds=3,
        boosting=SMALL_BOOSTING_CONFIG,
    ).cache()
    assert to_sorted_tuples(
        folds, "fold", "train_rows", "test_rows", "test_positives"
    ) == [(0, 10, 10, 5), (2, 30, 10, 5)]
    assert to_sorted_tuples(
        folds.filter("fold = 0"), "buys", "auc", "precision", "recall"
    ) == [(0, 0.5, 0, 0)]


@pytest.mark.parametrize(
    ("count", "per_week", "most_sorted"),
    [(203, 5, 30), (36, 6, 30), (40, 25, 40), (11, 1, 6)],
)
def test_time_blocks_match_global_sort_while_sorting_few_weeks(
    spark, monkeypatch, count, per_week, most_sorted
):
    weeks = [None, *(utc("1969-12-01") + timedelta(weeks=n) for n in range(count))]
    records = [
        (weeks[n // per_week], "r", "g", None, f"{n:03d}")
        for n in reversed(range(count))
    ]
    df = create_local_df(
        spark,
        records,
        "week timestamp, region string, grade string, period date, series string",
    )
    row_counts = []
    original_index = splits.with_global_index
    monkeypatch.setattr(
        splits,
        "with_global_index",
        lambda subset_df, *args: row_counts.append(subset_df.count())
        or original_index(subset_df, *args),
    )
    blocks_df, block_size = splits.assign_time_blocks(df)
    assert block_size == count // 6 and sum(row_counts) <= most_sorted
    assert to_sorted_tuples(blocks_df, "series", "block") == [
        (f"{n:03d}", min(n // block_size, 6)) for n in range(count)
    ]


def test_too_few_rows_give_no_folds_and_no_summary(spark):
    assert average_fold_metrics(
        walk_forward(make_synthetic_rows(spark, [0, 1, 0, 1, 0]))
    ).isEmpty()


def test_backtest_uses_walk_forward_folds(spark, data_dir, deployed, duck):
    folds = queries.walk_forward_backtest(
        spark, data_dir, boosting=SMALL_BOOSTING_CONFIG
    )
    sql = """
        SELECT test_fold AS fold, train_rows, count(*) AS test_rows, count(*) FILTER (label = 1) AS test_positives
        FROM walk_forward_folds JOIN training_rows USING (series, period)
        WHERE test_fold IS NOT NULL GROUP BY ALL HAVING count(DISTINCT label) = 2
    """
    assert_same_table(
        folds.select(folds.columns[:4]),
        duck.sql(inline_dependencies(sql)).to_arrow_table(),
    )


def test_next_week_auc_is_below_same_week_auc_and_both_are_recorded(
    spark, data_dir, deployed
):
    forecast_folds = queries.next_week_backtest(
        spark, data_dir, folds=2, boosting=SMALL_BOOSTING_CONFIG
    )
    training.record_backtest(
        deployed, forecast_folds, utc("2000-01-01"), run_id="forecast"
    )
    latest_summary = queries.backtest_summary(
        spark, data_dir, folds=2, boosting=SMALL_BOOSTING_CONFIG
    )
    records = to_sorted_tuples(
        deployed.model_metrics.read(), "run_id", "n_folds", "mean_auc"
    )
    (_, fold_count, same_week_auc), (_, _, next_week_auc) = records
    assert fold_count == 2 and next_week_auc < 0.9 <= same_week_auc
    assert to_sorted_tuples(latest_summary, "run_id") == [("backtest",)]


def test_monthly_retrain_uses_only_data_ingested_before_run(spark, data_dir, duck):
    ((run_at, *run_stats, auc, _),) = to_sorted_tuples(
        queries.monthly_retrain_job(
            spark, data_dir, months=1, boosting=SMALL_BOOSTING_CONFIG
        )
    )
    assert run_at == utc("2026-09-01 02:00") and auc >= 0.95
    duck.execute(
        f"CREATE TABLE known AS FROM bronze_prices WHERE ingested_at < '{run_at}'"
    )
    duck.execute("CREATE OR REPLACE VIEW bronze_prices AS FROM known")
    sql = "SELECT count(*), sum(label), count(*) FILTER (is_test), max(period), true FROM holdout_split"
    assert [tuple(run_stats)] == duck.sql(inline_dependencies(sql)).fetchall()


def test_forecast_improves_as_trees_are_added(spark, data_root):
    curve = dict(
        to_sorted_tuples(
            queries.next_week_round_curve(spark, str(data_root / "sf0.01")),
            "trees",
            "auc",
        )
    )
    assert list(curve) == list(range(1, 201))
    assert curve[1] < curve[200] and 0.75 <= curve[200] <= 0.98


def test_next_period_labelling_shuffles_gold_once(deployed, capsys):
    build_labelled_rows(deployed.gold_features.read(), horizon=1).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_forecast_folds_read_labels_without_shuffle(deployed, monkeypatch, capsys):
    monkeypatch.setattr(training, "walk_forward", lambda df, *_: df)
    labelled_df = training.backtest(deployed, horizon=1)
    labelled_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_same_table(
        labelled_df, build_labelled_rows(deployed.gold_features.read(), horizon=1)
    )
