"""Run the library's jobs, streams and queries from a shell or a scheduler."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields, replace
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from surgecast.jobs import gold, ingest, publish, scheduled, signals, silver, training
from surgecast.lake.folders import materialize
from surgecast.lake.lakehouse import Lakehouse
from surgecast.model.classifier import (
    BACKTEST_CONFIG,
    PRODUCTION_CONFIG,
    BoostingConfig,
)
from surgecast.model.splits import FOLDS
from surgecast.operators.serving import (
    list_active_storms,
    get_market_history,
    get_latest_record,
    get_latest_signal,
    get_ordered_tracks,
)
from surgecast.plans.catalog import discover_queries
from surgecast.session import build_session
from surgecast.sources.inputs import Inputs
from surgecast.sources.price_service import response_prices
from surgecast.sources.refinery_list import read_refinery_list
from surgecast.sources.storm_feed import STORM_NAMESPACE, feed_advisories, watch_slots
from surgecast.sources.track_archive import (
    get_latest_file_name,
    read_archive_files,
    check_release_updates,
)
from surgecast.streaming import prices as price_streams
from surgecast.streaming import requests as request_streams
from surgecast.streaming import storms as storm_streams
from surgecast.streaming.landing import ingest_landing_folder

BUILT_IN = "built-in"

LANDING_STREAMS: dict[str, Callable[[Lakehouse, Inputs], None]] = {
    "feeds": lambda lake, inputs: storm_streams.ingest_feeds(
        lake, inputs.stream("feed_polls"), inputs.feed_namespace
    ),
    "price-answers": lambda lake, inputs: price_streams.ingest_responses(
        lake, inputs.stream("price_responses"), inputs.table("price_series")
    ),
    "requests": lambda lake, inputs: request_streams.score_new_requests(
        lake, inputs.stream("signal_requests")
    ),
}
BRONZE_STREAMS: dict[str, Callable[[Lakehouse], None]] = {
    "advisories": lambda lake: storm_streams.append_new_advisories(
        lake, lake.bronze_storms.stream()
    ),
    "storms": lambda lake: storm_streams.maintain_storms(
        lake, lake.bronze_storms.stream()
    ),
    "weekly-storms": lambda lake: storm_streams.maintain_weekly_storms(
        lake, lake.bronze_storms.stream()
    ),
    "refinery-alerts": lambda lake: storm_streams.maintain_refinery_alerts(
        lake, lake.bronze_storms.stream(), lake.silver_refineries.read()
    ),
    "prices": lambda lake: price_streams.insert_new_prices(
        lake, lake.bronze_prices.stream()
    ),
}


class Commands:
    """CLI subcommands. Each public method runs one job and returns its report."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self._spark = spark
        self._options = options
        self._run_at = options.run_at

    def watch(self):
        """Check whether the latest six-hour slot of feed polls should trigger a refresh and retraining."""
        latest_df = (
            watch_slots(self._inputs.documents("feed_polls"))
            .orderBy("slot_start", ascending=False)
            .limit(1)
        )
        return _first_row_as_dict(latest_df) or {"triggered": False}

    def ingest(self):
        """Append landed feeds, price responses and the refinery list to bronze."""
        return asdict(
            ingest.ingest_landed(
                self._lake, self._inputs, self._run_at, self._refinery_list()
            )
        )

    def files(self):
        """Append new XML and JSON files from a landing folder to bronze."""
        series_df = self._inputs.table("price_series")
        return ingest_landing_folder(
            self._lake, self._options.landing, series_df, self._options.namespace
        )

    def releases(self):
        """Check whether a mirror lists a track archive release other than the current one."""
        current_file = self._options.file_in_use or get_latest_file_name(
            self._inputs.table("archive_lines")
        )
        updates_df = check_release_updates(
            self._inputs.table("archive_listings"), current_file
        ).filter("update_url IS NOT NULL")
        latest = _first_row_as_dict(
            updates_df.orderBy(
                ["latest_file", "page_url"], ascending=[False, True]
            ).limit(1)
        )
        return {"update_proposed": bool(latest), "file_in_use": current_file} | latest

    def quarantine(self):
        """Quarantine landed documents that cannot be ingested, recording the reason."""
        return {"quarantine": ingest.quarantine_documents(self._lake, self._inputs)}

    def silver(self):
        """Rebuild the silver tables and reconcile their row counts with bronze."""
        reports = silver.refresh_silver(
            self._lake, silver.list_tables_with_bronze_data(self._lake)
        )
        return [report._asdict() for report in reports]

    def gold(self):
        """Rebuild gold from silver."""
        return asdict(gold.build_gold(self._lake))

    def merge(self):
        """Merge landed advisories and prices into bronze, silver and an existing gold table."""
        advisories_df = feed_advisories(
            self._inputs.documents("feed_polls"), self._options.namespace
        )
        changes_df = gold.refresh_gold(
            self._lake, advisories_df, response_prices(*self._answers()), self._run_at
        )
        return dict(changes_df.groupBy("change_type").count().collect())

    def publish(self):
        """Publish silver to the serving tables and issue the latest signal."""
        return publish.publish(self._lake, self._run_at)

    def refresh(self):
        """Run ingest, silver, gold and publish."""
        report = scheduled.refresh_all(
            self._lake,
            self._inputs,
            self._run_at,
            self._archive(),
            self._refinery_list(),
        )
        return report._asdict()

    def respond(self):
        """Refresh, retrain and issue a signal for every region and grade if a six-hour slot contains a storm."""
        slot = self._options.slot
        config = self._boosting(PRODUCTION_CONFIG)
        return scheduled.respond_to_storm(
            self._lake, self._inputs, slot, self._archive(), config
        )._asdict()

    def backfill(self):
        """Load the track archive, overwrite the price history with the landed responses, and rebuild gold."""
        lines_df = (
            self._archive()
            if self._options.archive
            else self._inputs.table("archive_lines")
        )
        return scheduled.backfill(self._lake, lines_df, *self._answers())

    def poll(self):
        """Insert missing periods from the landed price responses into the serving table."""
        return {
            "prices": publish.poll_prices(
                self._lake, *self._answers(), self._run_at
            ).count()
        }

    def train(self):
        """Train the classifier on gold and save it."""
        return asdict(
            training.train_model(self._lake, self._boosting(PRODUCTION_CONFIG))
        )

    def retrain(self):
        """Rebuild silver and gold from the data available before the run time, then train."""
        config = self._boosting(PRODUCTION_CONFIG)
        return scheduled.retrain(
            self._lake, self._run_at, self._archive(), config
        )._asdict()

    def backtest(self):
        """Backtest the signal over time-based folds and record the mean metrics."""
        config = self._boosting(BACKTEST_CONFIG)
        folds_df = training.backtest(
            self._lake, self._options.folds, self._options.horizon, config
        )
        folds_df = materialize(folds_df, "folds")
        run_id = (
            f"backtest-horizon-{self._options.horizon}"
            if self._options.horizon
            else "backtest"
        )
        training.record_backtest(self._lake, folds_df, self._run_at, run_id)
        return [fold.asDict() for fold in folds_df.orderBy("fold").collect()]

    def answer(self):
        """Score the submitted signal requests with the saved model."""
        requests_df = self._inputs.documents("signal_requests")
        return signals.process_signal_requests(
            self._lake, requests_df, self._lake.model.load(), self._run_at
        )

    def signal(self):
        """Show the latest signal and the latest backtest metrics."""
        metrics_df = get_latest_record(self._lake.model_metrics.read_or_empty())
        return _first_row_as_dict(
            get_latest_signal(self._lake.signals.read_or_empty())
        ) | {"accuracy": _first_row_as_dict(metrics_df)}

    def read(self):
        """Run a read-only dashboard query against the serving tables."""
        options, lake = self._options, self._lake
        if options.name == "price-history":
            df = get_market_history(
                lake.prices.read(),
                options.region,
                options.grade,
                options.days,
                options.as_of,
            )
        elif options.name == "storm-track":
            df = get_ordered_tracks(lake.storm_track.read(), self._required("storm"))
        else:
            df = list_active_storms(lake.storms.read())
        if options.output is None:
            return df.orderBy("seq").toArrow().to_pylist()
        df.orderBy("seq").write.parquet(options.output)
        return {"output": options.output}

    def stream(self):
        """Process all data that has arrived since the stream's last run, then stop."""
        name = self._options.name
        if name in LANDING_STREAMS:
            LANDING_STREAMS[name](self._lake, self._inputs)
        else:
            BRONZE_STREAMS[name](self._lake)
        return {"drained": name}

    def _required(self, option: str) -> str:
        value = getattr(self._options, option)
        if value is None:
            raise SystemExit(f"{self._options.command} needs --{option}")
        return value

    @cached_property
    def _lake(self) -> Lakehouse:
        locations = dict(self._options.location)
        bases = dict(self._options.base)
        return Lakehouse(self._spark, self._required("lakehouse"), locations, bases)

    @cached_property
    def _inputs(self) -> Inputs:
        return Inputs(self._spark, self._required("inputs"), self._options.namespace)

    def _answers(self) -> tuple[DataFrame, DataFrame]:
        return self._inputs.documents("price_responses"), self._inputs.table(
            "price_series"
        )

    def _archive(self) -> DataFrame | None:
        return (
            read_archive_files(self._spark, self._options.archive)
            if self._options.archive
            else None
        )

    def _refinery_list(self) -> DataFrame | None:
        source = self._options.refineries
        return (
            read_refinery_list(self._spark, None if source == BUILT_IN else source)
            if source
            else None
        )

    def _boosting(self, defaults: BoostingConfig) -> BoostingConfig:
        overrides = {
            field.name: getattr(self._options, field.name)
            for field in fields(BoostingConfig)
        }
        return replace(
            defaults,
            **{name: value for name, value in overrides.items() if value is not None},
        )


def _first_row_as_dict(df: DataFrame) -> dict:
    return next(iter(df.toArrow().to_pylist()), {})


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_table_location(text: str) -> tuple[str, str]:
    table, folder = text.split("=", 1)
    return table, folder


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--lakehouse", help="folder of the tables and the model")
    common.add_argument("--inputs", help="folder of the input tables")
    common.add_argument(
        "--namespace",
        default=STORM_NAMESPACE,
        help="XML namespace of a feed's positions and winds",
    )
    common.add_argument("--archive", help="text files of the track archive to load")
    common.add_argument(
        "--refineries", help=f"CSV file of refineries to load, or '{BUILT_IN}'"
    )
    common.add_argument(
        "--run-at",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="the run's time; repeat it to restart a run",
    )
    for flag, help_text in (
        ("--location", "keep a table elsewhere"),
        ("--base", "start a table from existing data"),
    ):
        common.add_argument(
            flag,
            type=_parse_table_location,
            action="append",
            default=[],
            metavar="TABLE=FOLDER",
            help=help_text,
        )

    parser = argparse.ArgumentParser(prog="surgecast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    jobs = {
        name: subparsers.add_parser(
            name, help=method.__doc__, description=method.__doc__, parents=[common]
        )
        for name, method in vars(Commands).items()
        if not name.startswith("_")
    }
    jobs["stream"].add_argument("name", choices=[*LANDING_STREAMS, *BRONZE_STREAMS])
    jobs["backtest"].add_argument("--folds", type=int, default=FOLDS)
    jobs["backtest"].add_argument(
        "--horizon", type=int, default=0, help="how many periods ahead to predict"
    )
    jobs["files"].add_argument(
        "--landing", required=True, help="folder in which fetched documents land"
    )
    jobs["releases"].add_argument(
        "--file-in-use",
        help="name of the loaded release; by default the last one fetched",
    )
    jobs["respond"].add_argument(
        "--slot", type=_parse_timestamp, required=True, help="the start of the slot"
    )
    jobs["read"].add_argument(
        "name", choices=["price-history", "storm-track", "active-storms"]
    )
    jobs["read"].add_argument("--region", default="gulf-coast")
    jobs["read"].add_argument("--grade", default="regular")
    jobs["read"].add_argument("--days", type=int, default=90)
    jobs["read"].add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="by default the latest period of any market",
    )
    jobs["read"].add_argument("--storm", help="the id of the storm whose track is read")
    jobs["read"].add_argument(
        "--output",
        help="new folder for the answer as Parquet; without it, it is printed",
    )
    for name in ("train", "retrain", "backtest", "respond"):
        for field in fields(BoostingConfig):
            jobs[name].add_argument(
                f"--{field.name.replace('_', '-')}", type=field.type
            )

    query = subparsers.add_parser(
        "query", help="Run a ready-made query on the input tables."
    )
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument("--inputs", required=True, help="folder of the input tables")
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Jobs print their report as a line of JSON."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("surgecast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if options.command != "query":
        print(
            json.dumps(
                getattr(Commands(spark, options), options.command)(), default=str
            )
        )
    elif options.output:
        discover_queries()[options.name](spark, options.inputs).write.parquet(
            options.output
        )
    else:
        discover_queries()[options.name](spark, options.inputs).show()
