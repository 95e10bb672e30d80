"""Table catalog and model store for a deployment."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from surgecast import schemas
from surgecast.lake.folders import VersionedFolder
from surgecast.lake.layout import PartitionLayout
from surgecast.lake.table import Table

_BY_YEAR = PartitionLayout("period")
_BY_PERIOD = PartitionLayout("period", "series")
_BY_PUB_DATE = PartitionLayout("pub_date", "storm_id")


def run_batch_name(run_at: datetime) -> str:
    """Return the batch name for a scheduled run, which makes appends idempotent for a given ``run_at``."""
    return f"{run_at.astimezone(UTC):%Y%m%dT%H%M%S%f}"


class ModelStore:
    """Versioned classifier storage. The latest committed version is the current model."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._versions = VersionedFolder(spark, location)

    def save(self, model: PipelineModel) -> None:
        """Save ``model`` as a new version. The previous version stays current until the save succeeds."""
        folder = self._versions.next_location("model")
        model.save(folder)
        self._versions.mark_finished(folder)

    def load_if_present(self) -> PipelineModel | None:
        """Load the current model, or return None if no model has been saved."""
        versions = self._versions.finished()
        return PipelineModel.load(versions[-1][1]) if versions else None

    def load(self) -> PipelineModel:
        """Load the current model, raising ``FileNotFoundError`` if there is none."""
        model = self.load_if_present()
        if model is None:
            raise FileNotFoundError(f"no saved model at {self.location}")
        return model


class Lakehouse:
    """The tables and model store used by the jobs, each stored at ``<root>/<name>``.

    ``locations`` overrides the path of individual tables or the model. ``bases`` points to existing Parquet
    data to use as a table's initial contents. Both are keyed by attribute name.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        locations: Mapping[str, str] | None = None,
        bases: Mapping[str, str] | None = None,
    ):
        locations, bases = locations or {}, bases or {}

        def resolve_location(name: str) -> str:
            return locations.get(name, f"{root.rstrip('/')}/{name}")

        def define_table(
            name: str, schema: str, layout: PartitionLayout | None = None
        ) -> Table:
            return Table(spark, resolve_location(name), schema, bases.get(name), layout)

        self.spark = spark

        self.bronze_storms = define_table("bronze_storms", schemas.BRONZE_STORMS)
        self.bronze_storm_history = define_table(
            "bronze_storm_history", schemas.BRONZE_STORM_HISTORY
        )
        self.bronze_prices = define_table("bronze_prices", schemas.BRONZE_PRICES)
        self.bronze_refineries = define_table(
            "bronze_refineries", schemas.BRONZE_REFINERIES
        )
        self.quarantine = define_table("quarantine", schemas.QUARANTINE)

        self.silver_storms = define_table(
            "silver_storms", schemas.SILVER_STORMS, _BY_PUB_DATE
        )
        self.silver_storm_history = define_table(
            "silver_storm_history", schemas.SILVER_STORMS
        )
        self.silver_prices = define_table(
            "silver_prices", schemas.SILVER_PRICES, _BY_YEAR
        )
        self.silver_refineries = define_table(
            "silver_refineries", schemas.SILVER_REFINERIES
        )

        self.gold_features = define_table(
            "gold_features", schemas.GOLD_FEATURES, _BY_YEAR
        )
        self.model = ModelStore(spark, resolve_location("model"))
        self.holdout_scores = define_table("holdout_scores", schemas.HOLDOUT_SCORES)
        self.model_metrics = define_table("model_metrics", schemas.MODEL_METRICS)

        self.storms = define_table("storms", schemas.STORMS)
        self.storm_track = define_table(
            "storm_track", schemas.STORM_TRACK, _BY_PUB_DATE
        )
        self.storm_flags = define_table("storm_flags", schemas.STORM_FLAGS)
        self.prices = define_table("prices", schemas.PRICES, _BY_PERIOD)
        self.signals = define_table("signals", schemas.SIGNALS)
        self.rejected_requests = define_table(
            "rejected_requests", schemas.REJECTED_REQUESTS
        )

        self.advisories = define_table("advisories", schemas.ADVISORIES, _BY_PUB_DATE)
        self.advisory_versions = define_table(
            "advisory_versions", schemas.ADVISORY_VERSIONS, _BY_PUB_DATE
        )
        self.weekly_storms = define_table("weekly_storms", schemas.WEEKLY_STORMS)
        self.refinery_alerts = define_table("refinery_alerts", schemas.REFINERY_ALERTS)
        self.stream_checkpoints = resolve_location("stream_checkpoints")

        unknown_tables = (locations.keys() | bases.keys()) - vars(self).keys()
        if unknown_tables:
            raise ValueError(f"unknown tables: {', '.join(sorted(unknown_tables))}")
