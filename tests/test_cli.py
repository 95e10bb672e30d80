"""End-to-end CLI tests, from landed files to a signal. The archive and refinery data are synthetic."""

import json

import pytest

from surgecast.cli import main
from surgecast.lake.lakehouse import Lakehouse
from tests.builders import to_sorted_tuples, utc


def test_cli_runs_pipeline_end_to_end(spark, data_dir, tmp_path, capsys):
    def run_cli(command, *args):
        main(
            [
                command,
                "--lakehouse",
                str(tmp_path / "lake"),
                "--inputs",
                data_dir,
                *map(str, args),
            ]
        )
        return json.loads(capsys.readouterr().out)

    archive_path = tmp_path / "archive.txt"
    refineries_path = tmp_path / "sites.csv"
    archive_path.write_text(
        "AL012025, ALPHA, 1,\n20250804, 0600, , HU, 29.0N, 93.0W, 90\n"
    )
    refineries_path.write_text(
        'refinery_id,name,state,lat,lon,capacity_bpd\nR1,"Bay ""A"", East",TX,29.9,-93.9,1000\n'
    )

    assert (
        run_cli("signal").items()
        >= {"signal": "WAIT", "probability": 0.0, "accuracy": {}}.items()
    )

    report = run_cli(
        "refresh",
        "--archive",
        archive_path,
        "--refineries",
        refineries_path,
        "--run-at",
        "2026-12-20T06:00",
    )
    rows_written = report["rows_written"]
    assert (
        rows_written["silver_storm_history"] == 1
        and rows_written["gold_features"] == rows_written["prices"] > 0
    )
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    assert to_sorted_tuples(lake.silver_refineries.read(), "name", "ingested_at") == [
        ('Bay "A", East', utc("2026-12-20 06:00"))
    ]

    assert run_cli("train", "--trees", 3, "--learning-rate", 0.2)["auc"] > 0.9
    assert run_cli("publish")["signals"] == 1
    assert run_cli("signal")["threshold"] == 0.65
    assert run_cli("answer")["signals"] > 0
    assert run_cli("poll") == {"prices": 0}

    history = run_cli("read", "price-history", "--days", 120)
    assert [row["seq"] for row in history] == list(range(1, len(history) + 1)) and len(
        history
    ) > 1
    assert run_cli("read", "price-history", "--region", "nowhere") == []
    storm_id = run_cli("read", "active-storms")[-1]["storm_id"]
    assert {
        row["storm_id"] for row in run_cli("read", "storm-track", "--storm", storm_id)
    } == {storm_id}
    assert (
        run_cli("releases", "--file-in-use", "a.txt").items()
        >= {"update_proposed": True, "status": "newer"}.items()
    )


def test_watch_reports_latest_decision(spark, data_dir, capsys):
    main(["watch", "--inputs", data_dir])
    decision = json.loads(capsys.readouterr().out)
    assert decision["slot_start"].startswith("2026-12") and not decision["triggered"]


def test_query_writes_result_to_new_directory(spark, data_dir, tmp_path):
    main(
        [
            "query",
            "latest_prices",
            "--inputs",
            data_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 9


def test_job_reports_missing_required_option(spark, tmp_path):
    with pytest.raises(SystemExit, match="ingest needs --inputs"):
        main(["ingest", "--lakehouse", str(tmp_path)])
