"""Shared setup for the built-in queries: cleaned views of the inputs and scratch lakehouses for running jobs."""

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from surgecast.jobs.scheduled import rebuild_features
from surgecast.jobs.training import train_model
from surgecast.lake.folders import create_scratch_folder
from surgecast.lake.lakehouse import Lakehouse
from surgecast.operators import cleaning, features
from surgecast.sources.inputs import Inputs
from surgecast.sources.price_service import response_prices
from surgecast.sources.storm_feed import feed_advisories
from surgecast.sources.track_archive import parse_archive_observations

BRONZE_INPUTS = ("bronze_storms", "bronze_prices", "bronze_refineries")


def now() -> datetime:
    """Return the current UTC time, used as the run timestamp for ad hoc jobs."""
    return datetime.now(UTC)


def _prune_text_columns(advisories: DataFrame, texts: bool) -> DataFrame:
    return advisories if texts else advisories.drop(*cleaning.ADVISORY_TEXTS)


class Workspace(Inputs):
    """A read-only input folder and the DataFrames and lakehouses derived from it."""

    def landed_advisories(self, keep_xml: bool = True) -> DataFrame:
        """Parse the landed feed documents into bronze advisory rows."""
        return feed_advisories(self.documents("feed_polls"), keep_xml=keep_xml)

    def landed_prices(self) -> DataFrame:
        """Parse the landed price responses into bronze price rows."""
        return response_prices(
            self.documents("price_responses"), self.table("price_series")
        )

    def live_storms(self, texts: bool = False) -> DataFrame:
        """Return cleaned advisories, including name and status only if ``texts`` is true."""
        return cleaning.clean_storms(
            _prune_text_columns(self.table("bronze_storms"), texts)
        )

    def storm_history(self, texts: bool = False) -> DataFrame:
        """Return cleaned archive observations, including name and status only if ``texts`` is true."""
        return cleaning.clean_storm_history(
            _prune_text_columns(
                parse_archive_observations(self.table("archive_lines")), texts
            )
        )

    def storm_points(self, texts: bool = False) -> DataFrame:
        """Merge live and archived storm positions, including name and status only if ``texts`` is true."""
        return cleaning.merge_storm_points(
            self.live_storms(texts), self.storm_history(texts)
        )

    def prices(self) -> DataFrame:
        """Return cleaned prices without ``source_url``."""
        return cleaning.clean_prices(self.table("bronze_prices").drop("source_url"))

    def prices_since(self, start_date: date, **market_filters: str) -> DataFrame:
        """Return cleaned prices since ``start_date``, optionally only for series that ever had the given region and grade."""
        return cleaning.clean_prices_since(
            self.table("bronze_prices").drop("source_url"), start_date, **market_filters
        )

    def recent_period(self, rank: int = 1) -> date:
        """Return the earliest of the ``rank`` most recent periods that have a valid price."""
        return cleaning.recent_period(self.table("bronze_prices"), rank)

    def price_trends(self) -> DataFrame:
        """Return cleaned prices with their moving average, percentage change and label."""
        return features.price_trends(self.prices())

    def refineries(self) -> DataFrame:
        """Return cleaned refineries."""
        return cleaning.clean_refineries(self.table("bronze_refineries"))

    def gold(self) -> DataFrame:
        """Join price trends with the storm features for the same week."""
        weekly_features = features.build_weekly_storm_features(
            self.storm_points(), self.refineries()
        )
        return features.join_storm_features(self.price_trends(), weekly_features)

    def model_rows(self) -> DataFrame:
        """Return the complete gold rows that form the model dataset."""
        return features.filter_complete_rows(self.gold())

    def lakehouse(self, bronze: Iterable[str] = BRONZE_INPUTS) -> Lakehouse:
        """Create a scratch lakehouse with the given bronze tables seeded from the inputs."""
        base_paths = {name: self.location(name) for name in bronze}
        return Lakehouse(
            self.spark, create_scratch_folder(self.spark, "lakehouse"), bases=base_paths
        )

    def lakehouse_with_gold(self) -> Lakehouse:
        """Create a scratch lakehouse and build its silver and gold tables."""
        lake = self.lakehouse()
        rebuild_features(lake, self.table("archive_lines"))
        return lake

    def lakehouse_with_model(self) -> Lakehouse:
        """Create a scratch lakehouse with gold features, then train and save the model."""
        lake = self.lakehouse_with_gold()
        train_model(lake)
        return lake
