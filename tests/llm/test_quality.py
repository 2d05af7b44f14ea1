import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from hexdemand.llm.isolation import IsolationForest
from hexdemand.llm.quality_classifier import (
    FourierFeatures,
    fit_classifier,
    fit_isotonic_regression,
)
from hexdemand.llm.quality_rules import base_failed, find_best_threshold, fit_rules
from hexdemand.llm.statistics import compute_document_statistics, with_labels
from tests.llm.support import DOCS_SCHEMA, junk, generate_prose, split_words
from tests.support import create_dataframe, get_physical_plan, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def is_high_quality(doc_id: int) -> bool:
    return doc_id % 5 > 0


@pytest.fixture(scope="module")
def docs(spark):
    texts = [
        generate_prose(n, 60 + n) if is_high_quality(n) else junk(n) for n in range(600)
    ]
    return create_dataframe(spark, enumerate(texts), DOCS_SCHEMA)


@pytest.fixture(scope="module")
def measured(docs):
    return compute_document_statistics(docs)


@pytest.fixture(scope="module")
def labels(spark):
    """Return quality labels for even document IDs only."""
    return create_dataframe(
        spark, [(n, int(is_high_quality(n))) for n in range(0, 600, 2)], LABELS_SCHEMA
    )


def test_statistics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [*"aab \n\n\t\r\x0b\xa0é😀#|!", " a b ", "\na\n"]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1000)),
    ]
    for doc_id, stats in compute_document_statistics(
        create_dataframe(spark, enumerate(texts), DOCS_SCHEMA)
    ).collect():
        text = texts[doc_id] or ""
        words, lines = split_words(text), [
            line for line in text.split("\n") if split_words(line)
        ]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeat_starts = [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
        repeated_positions = {
            start + offset for start in repeat_starts for offset in range(3)
        }
        assert (stats.n_words, stats.word_chars) == (len(words), len("".join(words)))
        assert stats.n_symbols == sum(char in "#*$%&|<>" for char in text)
        assert stats.n_dup_lines == sum(
            line in lines[:i] for i, line in enumerate(lines)
        )
        assert stats.n_repeat_words == len(repeated_positions)


def test_counts_repeated_words_in_very_large_document(spark):
    text_expr = "concat('a b c ', array_join(sequence(1, 2200000), ' '), ' a b c')"
    row = compute_document_statistics(
        spark.range(1).selectExpr("id AS doc_id", f"{text_expr} AS text")
    ).first()
    assert (row.statistics.n_words, row.statistics.n_repeat_words) == (2_200_006, 6)


def test_base_rules_at_boundary_values(spark):
    def make_text(n_words, n_repeated):
        return " ".join([*"a" * n_repeated, *map(str, range(n_words - n_repeated))])

    texts = [
        make_text(49, 0),
        make_text(50, 0),
        make_text(50, 25),
        make_text(50, 26),
        None,
    ]
    docs = create_dataframe(spark, enumerate(texts), DOCS_SCHEMA)
    results = collect_sorted_rows(
        compute_document_statistics(docs).select(
            "doc_id", base_failed(col("statistics"))
        )
    )
    assert [failed for _, failed in results] == [True, False, False, True, True]


def test_with_labels_averages_duplicates_and_drops_invalid_labels(spark, measured):
    labels = create_dataframe(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (None, 1)],
        LABELS_SCHEMA,
    )
    assert collect_sorted_rows(with_labels(measured, labels), "doc_id", "label") == [
        (1, 1.0),
        (2, 0.5),
    ]


def test_anomaly_score_increases_with_distance_from_mean():
    sample = np.random.default_rng(1).normal(size=(500, 2))
    forest = IsolationForest.grow(
        sample, np.full(2, 5.0), n_trees=100, rows_per_tree=50, seed=1
    )
    scores = forest.anomaly(np.array([[0, 0], [3, 0], [6, 0], [6, -6]]))
    assert 0 < scores[0] < scores[1] < scores[2] < scores[3] < 1


def test_best_threshold_separates_classes_and_limits_false_rejections():
    good_counts = np.array([9.0, 1, 0, 0, 0, 0])
    bad_counts = np.array([0.0, 0, 0, 0, 3, 0])
    assert find_best_threshold(good_counts, bad_counts, 0) == 3
    assert find_best_threshold(good_counts, np.roll(bad_counts, -3), 0.1) == 1
    assert (
        find_best_threshold(good_counts, np.roll(bad_counts, -3), 0.05)
        == find_best_threshold(good_counts, 0 * bad_counts, 1)
        == math.inf
    )


def test_rules_generalize_to_unlabelled_documents(docs, measured, labels):
    filtered_df = fit_rules(measured, labels, sample_rows=100).apply(docs)
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (n,) for n in range(600) if is_high_quality(n)
    ]
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=1)(points)
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.03)


def test_isotonic_regression_matches_max_min_formula():
    rng = random.Random(1)
    bins = [
        (score, rng.randint(0, min(5, 2 + score // 6)), 5 + score % 2)
        for score in range(30)
    ]

    def pooled_mean(first, last):
        _, totals, counts = zip(*bins[first : last + 1])
        return sum(totals) / sum(counts)

    expected = [
        max(min(pooled_mean(a, b) for b in range(n, 30)) for a in range(n + 1))
        for n in range(30)
    ]
    np.testing.assert_allclose(
        np.interp(range(30), *fit_isotonic_regression(bins[::-1])), expected
    )


def test_classifier_generalizes_regardless_of_partitioning(docs, measured, labels):
    classifier = fit_classifier(measured, labels)
    filtered_df = classifier.apply(docs, 0.7)
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (n,) for n in range(600) if is_high_quality(n)
    ]
    refitted = fit_classifier(measured.repartition(7), labels)
    np.testing.assert_allclose(refitted.weights, classifier.weights, atol=1e-8)


def test_scores_are_calibrated_to_noisy_labels(spark, measured):
    rng = random.Random(1)
    noisy_labels = [
        (n, int(rng.random() < (0.8 if is_high_quality(n) else 0.1)))
        for n in range(600)
    ]
    score = fit_classifier(
        measured, create_dataframe(spark, noisy_labels, LABELS_SCHEMA)
    ).score(col("statistics"))
    scored_df = measured.select(
        (col("doc_id") % 5 > 0).alias("good"), score.alias("score")
    )
    mean_scores = dict(scored_df.groupBy("good").avg("score").collect())
    assert mean_scores == pytest.approx({True: 0.8, False: 0.1}, abs=0.07)


@pytest.mark.parametrize("labelled", [[], [(1, 1)], [(1, 1), (2, 1)]])
def test_only_base_rules_filter_without_negative_labels(spark, labelled):
    rows = [
        (None, generate_prose(4)),
        (1, generate_prose(1)),
        (1, generate_prose(1)),
        (2, generate_prose(2)),
        (3, junk(3)),
        (4, None),
    ]
    docs = create_dataframe(spark, rows, DOCS_SCHEMA).withColumns(
        {"statistics": lit(1), "label": lit(2)}
    )
    stats_df = compute_document_statistics(docs)
    labels = create_dataframe(spark, labelled, LABELS_SCHEMA)
    assert (
        collect_sorted_rows(fit_rules(stats_df, labels).apply(docs))
        == collect_sorted_rows(docs)[:-1]
    )
    assert collect_sorted_rows(
        fit_classifier(stats_df, labels).apply(docs, 0.7)
    ) == collect_sorted_rows(docs)
