"""MLlib gradient-boosted trees that estimate the probability of a price spike."""

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgecast.lake.folders import materialize, create_scratch_folder
from surgecast.model.metrics import BUY_THRESHOLD, classification_metrics
from surgecast.model.splits import SEED
from surgecast.schemas import FEATURES

QUANTILES_PER_CLASS = 32
# Information gain this small is just floating-point noise in a pure node.
_MIN_GAIN = 1e-10
# Maximum number of scores to broadcast; larger lookup tables use a shuffle join.
_BROADCAST_SCORES = 4_000_000


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters, including tree count, depth, and row and feature subsampling rates.

    MLlib seeds its sampling per partition, so ``partitions`` affects the model just as the seed does
    and is never derived from the hardware or the data. Increase it to train on more cores.
    """

    trees: int = 200
    depth: int = 5
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    seed: int = SEED
    partitions: int = 4


PRODUCTION_CONFIG = BoostingConfig()
BACKTEST_CONFIG = BoostingConfig(
    trees=100, depth=4, learning_rate=0.1, row_share=1.0, feature_share=1.0
)


def fit_classifier(
    rows: DataFrame, boosting: BoostingConfig = PRODUCTION_CONFIG
) -> PipelineModel:
    """Fit the classifier on the feature columns and ``label``. The input is scanned twice.

    Trees are trained on binned features, so rows with the same bins and label are aggregated into one
    weighted example. Five features depend only on the week, so the example count is bounded by the number
    of weeks and the bins of the other two. The hundreds of boosting iterations never scan the full dataset.
    """
    edges = _compute_bin_edges(rows)
    bin_cols = [f"{name}_bin" for name in FEATURES]
    bucketizer = Bucketizer(
        splitsArray=edges, inputCols=list(FEATURES), outputCols=bin_cols
    )
    assembler = VectorAssembler(inputCols=bin_cols, outputCol="bins")
    examples_df = _repartition_deterministically(
        bucketizer.transform(rows).groupBy(*bin_cols, "label").count(),
        boosting.partitions,
    )
    # Clear the Bucketizer metadata, or MLlib would treat the bins as unordered categorical features.
    vectors_df = assembler.transform(examples_df).withMetadata("bins", {})
    ensemble = GBTClassifier(
        featuresCol="bins",
        weightCol="count",
        maxIter=boosting.trees,
        maxDepth=boosting.depth,
        stepSize=boosting.learning_rate,
        subsamplingRate=boosting.row_share,
        featureSubsetStrategy=str(float(boosting.feature_share)),
        seed=boosting.seed,
        maxBins=max(map(len, edges)),
        minInfoGain=_MIN_GAIN,
    ).fit(vectors_df)
    return PipelineModel([bucketizer, assembler, ensemble.setProbabilityCol("chances")])


def _compute_bin_edges(rows: DataFrame) -> list[list[float]]:
    """Compute each feature's bin edges from per-class quantiles, from the minimum to just above the maximum.

    Spikes are rare, so overall quantiles would place very few edges in the range where they occur.
    Quantiles are estimated from a histogram with 0.5% steps, which, unlike a quantile sketch, does
    not depend on row order.
    """
    value, count = F.col("value"), F.col("count")
    histogram_df = (
        rows.unpivot("label", list(FEATURES), "feature", "value")
        .groupBy("feature", "label", F.floor(F.asinh(value * 1000) * 200).alias("step"))
        .agg(
            F.count("*").alias("count"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
    )
    class_window = Window.partitionBy("feature", "label")
    fraction_below = (F.sum(count).over(class_window.orderBy("step")) - count) / F.sum(
        count
    ).over(class_window)
    quantiles_df = (
        histogram_df.withColumn(
            "quantile", F.floor(fraction_below * QUANTILES_PER_CLASS)
        )
        .withColumn("greatest", F.max("greatest").over(class_window))
        .groupBy("feature", "label", "quantile", "greatest")
        .agg(F.min("least").alias("least"))
    )
    edges = {name: {-math.inf, math.inf} for name in FEATURES}
    for row in quantiles_df.collect():
        edges[row.feature] |= {row.least, math.nextafter(row.greatest, math.inf)}
    return [sorted(edges[name]) for name in FEATURES]


def _repartition_deterministically(
    examples_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Repartition and sort the examples by all columns so that seeded sampling is reproducible.

    They are materialized first, so losing an executor causes a re-read instead of another scan of the gold table.
    """
    materialized_df = materialize(examples_df, "examples")
    return materialized_df.repartition(
        num_partitions, *materialized_df.columns
    ).sortWithinPartitions(*materialized_df.columns)


def with_probability(
    rows: DataFrame, model: PipelineModel, *, stored: bool = False
) -> DataFrame:
    """Add the model's unrounded spike ``probability``. Rows must have all seven features.

    Rows with the same bins get the same score. Set ``stored`` when the input is materialized and cheap
    to rescan: each distinct bin combination is then scored once and joined back to the rows.
    """
    if not stored:
        return model.transform(rows).select(
            *rows.columns, vector_to_array(F.col("chances"))[1].alias("probability")
        )
    bucketizer, *scoring_stages = model.stages
    binned_df = bucketizer.transform(rows)
    bin_cols = bucketizer.getOutputCols()
    join_key = F.lit(0)
    for name, edges in zip(bin_cols, bucketizer.getSplitsArray(), strict=True):
        join_key = join_key * len(edges) + F.col(name).cast("long")
    scored_bins_df = with_probability(
        _spread(binned_df.select(bin_cols).distinct()), PipelineModel(scoring_stages)
    )
    scores_df = materialize(
        scored_bins_df.select(join_key.alias("_cell"), "probability"), "scores"
    )
    scores_df = (
        F.broadcast(scores_df) if scores_df.count() <= _BROADCAST_SCORES else scores_df
    )
    return (
        binned_df.withColumn("_cell", join_key)
        .join(scores_df, "_cell", "left")
        .select(*rows.columns, "probability")
    )


def _spread(cells: DataFrame) -> DataFrame:
    """Repartition bin combinations. They are small but costly to score, so Spark would otherwise leave cores idle."""
    return cells.repartition(cells.sparkSession.sparkContext.defaultParallelism)


def with_signal(scored_df: DataFrame, threshold: float = BUY_THRESHOLD) -> DataFrame:
    """Add ``threshold`` and ``signal``. The probability is compared unrounded, then rounded for display."""
    signal = F.when(F.col("probability") >= threshold, "BUY").otherwise("WAIT")
    signals_df = scored_df.withColumns(
        {"threshold": F.lit(threshold), "signal": signal}
    )
    return signals_df.withColumn("probability", F.round("probability", 4))


def _read_leaf_values(
    spark: SparkSession, ensemble: GBTClassificationModel
) -> DataFrame:
    """Read the margin contribution of each ``tree`` and ``leaf`` from the node table that MLlib saves.

    Nodes and leaves are both numbered from left to right.
    """
    model_path = f"{create_scratch_folder(spark, 'trees')}/model"
    ensemble.save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data").select(
        F.col("treeID").alias("tree"), "nodeData.*"
    )
    leaf_index = F.row_number().over(Window.partitionBy("tree").orderBy("id")) - 1
    leaf_value = F.col("prediction") * F.get(F.lit(ensemble.treeWeights), "tree")
    return nodes_df.filter("leftChild < 0").select(
        "tree", leaf_index.alias("leaf"), leaf_value.alias("value")
    )


def metrics_by_tree_count(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Compute classification metrics for the model truncated to its first 1, 2, 3, ... ``trees``.

    Rows are grouped by bins before prediction, so its cost scales with bin combinations rather than row
    count. Groups that reach the same leaves are merged before their scores are accumulated tree by tree.
    """
    bucketizer, assembler, ensemble = model.stages
    bin_counts_df = _spread(
        bucketizer.transform(rows).groupBy(*bucketizer.getOutputCols(), "label").count()
    )
    predictions_df = (
        ensemble.copy()
        .setLeafCol("leaves")
        .transform(assembler.transform(bin_counts_df))
    )
    leaves = vector_to_array(F.col("leaves")).cast("array<int>").alias("leaves")
    leaf_counts_df = predictions_df.groupBy(leaves, "label").agg(
        F.sum("count").alias("count")
    )
    leaves_hash = F.unhex(F.md5(F.col("leaves").cast("string"))).alias("route")

    # Small enough to broadcast: one row per leaf in the model.
    leaf_values_df = F.broadcast(_read_leaf_values(rows.sparkSession, ensemble))

    margin = F.sum("value").over(Window.partitionBy("route", "label").orderBy("tree"))
    cumulative_scores_df = (
        leaf_counts_df.select(
            leaves_hash, "label", "count", F.posexplode("leaves").alias("tree", "leaf")
        )
        .join(leaf_values_df, ["tree", "leaf"])
        .withColumns(
            {"trees": F.col("tree") + 1, "probability": 1 / (1 + F.exp(-2 * margin))}
        )
    )
    return classification_metrics(
        cumulative_scores_df, ["trees"], weight=F.col("count")
    )
