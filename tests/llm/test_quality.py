"""Tests for quality metrics against a Python reference and for learned rules on held-out data."""

import re
from collections import Counter

from pyspark.sql import functions as F

from surgecast.llm import queries
from surgecast.llm.decision_list import first_matching_rule, learn_rules
from surgecast.llm.inputs import read_table
from surgecast.llm.quality import drop_low_quality, evaluate_quality
from surgecast.session import create_local_df
from tests.llm.corpora import documents, collect_sorted, make_random_text


def reference_quality_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().strip()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        repeated_word_count,
    )
    return *counts, len(words) < 10 or 100 * repeated_word_count > 20 * len(words)


def test_query_metrics_match_brute_force(spark, corpus_dir, corpus):
    rows = collect_sorted(queries.quality_verdicts(spark, corpus_dir))
    assert [row[:7] for row in rows] == [
        (doc_id, *reference_quality_metrics(text))
        for doc_id, text in sorted(corpus.items())
    ]
    assert all(
        is_kept == (not base_failed and rule is None)
        for *_, base_failed, is_kept, rule in rows
    )


def test_learned_rules_predict_held_out_labels(spark, data_root):
    docs, labels = (
        read_table(spark, data_root / "sf0.01", name)
        for name in ("documents", "labels")
    )
    holdout_df = evaluate_quality(docs, labels.filter("doc_id % 2 = 0")).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted(holdout_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] >= 9 * confusion_matrix[0, True]
        and confusion_matrix[0, False] > 5
    )


def test_learns_disjunction_of_conjunctions_despite_label_noise(spark):
    uniform_features = (
        F.pmod(F.xxhash64("id", F.lit(name)), 1000) / 1000 for name in "xyzn"
    )
    df = spark.range(6000).select("id", *uniform_features).toDF("id", *"xyzn")
    true_label = F.expr("x > 0.6 AND y <= 0.3 OR z <= 0.1")
    noisy_label = true_label != F.expr("id % 50 = 7")
    rules = learn_rules(
        df.filter("id < 4000"), list("xyzn"), noisy_label, F.expr("id % 3 = 0")
    )
    assert sorted(
        sorted(condition.feature for condition in rule.conditions) for rule in rules[:2]
    ) == [["x", "y"], ["z"]]
    assert (
        df.filter("id >= 4000")
        .filter(first_matching_rule(rules).isNotNull() != true_label)
        .count()
        < 20
    )
    assert df.filter(
        F.expr(str(rules[0])) != first_matching_rule(rules).eqNullSafe(str(rules[0]))
    ).isEmpty()


def test_handles_edge_case_rows_labels_and_column_name_collisions(spark):
    clean_rows = [
        (None, make_random_text(0, 30)),
        (1, make_random_text(1, 30)),
        (1, make_random_text(1, 30)),
        *((n, make_random_text(n, 30)) for n in range(2, 20)),
    ]
    # Synthetic test data, deliberately corrupted.
    corrupted_rows = [
        (n, make_random_text(n, 30).replace(" ", "### ")) for n in range(20, 40)
    ]
    docs = documents(spark, [*clean_rows, *corrupted_rows, (40, None), (41, "")])
    label_rows = [
        (None, 0),
        (2, None),
        (3, 0),
        *((n, 1) for n in range(3, 15)),
        *((n, 0) for n in range(20, 35)),
    ]
    labels = create_local_df(spark, label_rows, "doc_id long, quality int")
    filtered_df = drop_low_quality(docs, labels)
    assert (
        filtered_df.columns == docs.columns
        and collect_sorted(filtered_df, "doc_id", "text") == clean_rows
    )
    assert (
        collect_sorted(drop_low_quality(docs, labels.limit(0)), "doc_id", "text")
        == clean_rows + corrupted_rows
    )
    assert evaluate_quality(documents(spark, []), labels).isEmpty()
