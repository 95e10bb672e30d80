"""Quality filtering: two fixed base rules, followed by rules learned from labelled documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgecast.functions.once import with_columns_no_pushdown
from surgecast.lake.folders import materialize, staged
from surgecast.llm.columns import text_or_empty
from surgecast.llm.decision_list import Rule, first_matching_rule, learn_rules
from surgecast.llm.text_statistics import text_counts, text_features

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# One in this many labelled documents is held out for rule pruning.
_HOLDOUT_MODULUS = 3


def compute_quality_features(
    docs: DataFrame, *, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each document's ``carry`` columns as a ``row`` struct, plus ``counts``, the features and ``base_failed``.

    A null text is treated as empty, so it fails the base rules. Long texts are not truncated.
    """
    texts = docs.select(F.struct(*carry).alias("row"), text_or_empty().alias("text"))
    with_counts = with_columns_no_pushdown(
        texts, counts=text_counts(F.col("text"))
    ).drop("text")
    counts = F.col("counts")
    base_failed = (counts.n_words < MIN_WORDS) | (
        100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    )
    return with_counts.withColumns(
        {**text_features(counts), "base_failed": base_failed}
    )


def learn_quality_rules(features: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn rules that reject documents labelled with a ``quality`` of 0, training on those that pass the base rules.

    Null labels and null ids are ignored. A document with several labels counts as bad only if all of them are 0.
    """
    doc_labels = labels.groupBy("doc_id").agg((F.max("quality") == 0).alias("is_bad"))
    feature_names = list(text_features(F.col("counts")))
    labelled = (
        features.filter(~F.col("base_failed"))
        .select("row.doc_id", *feature_names)
        .join(doc_labels, "doc_id")
    )
    with staged(labelled, "labelled") as examples:
        is_holdout = F.pmod(F.xxhash64("doc_id"), F.lit(_HOLDOUT_MODULUS)) == 0
        return learn_rules(examples, feature_names, F.col("is_bad"), is_holdout)


def apply_rules(features: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``rejected_by`` (the first matching learned rule, for documents that pass the base rules) and ``kept``."""
    evaluated = features.withColumn(
        "rejected_by", F.when(~F.col("base_failed"), first_matching_rule(rules))
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )


def evaluate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn rules and return ``doc_id``, the counts, ``base_failed``, ``kept`` and ``rejected_by`` for each row.

    Each row is evaluated on its own text, so null ids, ties and duplicate rows need no special handling.
    Null and empty texts are rejected. Without usable labels, only the base rules apply. Empty input
    returns an empty result, and other columns are ignored.
    """
    features = materialize(compute_quality_features(docs), "measured")
    evaluated = apply_rules(features, learn_quality_rules(features, labels))
    return evaluated.select("row.*", "counts.*", "base_failed", "kept", "rejected_by")


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, examples: DataFrame | None = None
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` keeps, preserving all input columns regardless of their names.

    Training computes features only for labelled documents. The rules then filter the scan, so no text is
    materialized. ``examples`` holds the documents that the labels refer to, and defaults to ``docs``.
    """
    examples = docs if examples is None else examples
    rules = learn_quality_rules(
        compute_quality_features(
            examples.join(labels.select("doc_id"), "doc_id", "left_semi")
        ),
        labels,
    )
    return (
        apply_rules(compute_quality_features(docs, carry=["*"]), rules)
        .filter("kept")
        .select("row.*")
    )
