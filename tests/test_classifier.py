"""Tests for the arrest classifier: MLlib feature parity, reference fits and holdout accuracy."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, StringIndexer, Tokenizer
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, when

from pinmap.functions.text import tokens
from pinmap.jobs.arrests import backtest_classifier
from pinmap.ml import experiments, features, metrics
from pinmap.ml.classifier import PARAM_GRID, ArrestClassifier, Hyperparameters
from pinmap.ml.token_weights import fit_token_weights
from pinmap.queries import arrests
from pinmap.sources.dataset import read_table, table_path
from tests.brute_force import roc_area, baseline_roc_auc, parse_time_strict
from tests.support import assert_same_rows, read_table_rows


def read_labelled_rows(data_dir):
    return [
        row
        for row in read_table_rows(data_dir, "incidents")
        if row["arrest"] in ("true", "false")
    ]


def deduplicate_incidents(rows):
    return list({row["incident_id"]: row for row in rows}.values())


def split_train_test(rows):
    train = [row for row in rows if row["incident_id"] % 5]
    return train, [row for row in rows if row["incident_id"] % 5 == 0]


def words(text):
    normalized = (text or "").lower().replace("\t", " ")
    return (
        normalized.rstrip(" ").split(" ")
        if normalized.strip(" ") or not normalized
        else []
    )


def compute_roc_auc(scored):
    return roc_area(
        [row.probability for row in scored], [row.arrest == "true" for row in scored]
    )


def test_tokens_match_mllib_tokenizer(spark):
    texts = ["a  B", " a", "a \t", "", "  ", "A B,", "a\nb\x0bc", "İΣ"]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    expected_df = Tokenizer(inputCol="text", outputCol="tokens").transform(df)
    assert_same_rows(df.select("text", tokens("text")), expected_df)


def test_text_columns_hash_to_separate_index_ranges(spark, odd_data):
    rows = deduplicate_incidents(read_labelled_rows(odd_data))
    hasher = HashingTF(numFeatures=1000)
    vocabulary = {
        word
        for row in rows
        for name in features.TEXT_COLUMNS
        for word in words(row[name])
    }
    buckets = {word: hasher.indexOf(word) for word in vocabulary}
    assert buckets["theft"] == 182
    counts = Counter(
        (row["incident_id"], offset + buckets[word])
        for row in rows
        for offset, name in zip((0, 1000), features.TEXT_COLUMNS)
        for word in words(row[name])
    )
    expected = [(*key, count) for key, count in counts.items()]
    assert_same_rows(arrests.hashed_text_features(spark, odd_data), expected)


@pytest.mark.parametrize("iterations", [10, 15, 50])
def test_weighted_fit_matches_fit_on_all_rows(spark, odd_data, iterations):
    df = features.filter_labelled(read_table(spark, odd_data, "incidents"))
    classifier = ArrestClassifier.fit(
        features.build_weighted_examples(df), Hyperparameters(max_iterations=iterations)
    )
    stages = [
        *features.hashing_stages(),
        StringIndexer(inputCol="arrest", outputCol="label"),
        LogisticRegression(maxIter=iterations, regParam=0.1),
    ]
    *_, indexer, reference_model = (
        Pipeline(stages=stages).fit(features.with_text_inputs(df)).stages
    )
    assert classifier.labels == indexer.labels
    coefficients = classifier.pipeline.stages[-1].coefficients.toArray()
    assert coefficients == pytest.approx(
        reference_model.coefficients.toArray(), abs=1e-4
    )


def test_supports_boolean_labels_without_test_set_leakage(spark):
    text_exprs = (
        "IF(id % 3 > 0, 'A', 'B') AS primary_type",
        "string(NULL) AS description",
    )
    incidents = spark.range(300).selectExpr("id", "id AS incident_id", *text_exprs)

    def run_experiment(test_label):
        arrest = when(features.is_held_out(7), test_label).otherwise(expr("id % 3 > 0"))
        return experiments.tune_and_test(
            incidents.withColumn("arrest", arrest), 7, PARAM_GRID[:2]
        )

    original = run_experiment(expr("id % 3 > 0"))
    flipped = run_experiment(expr("id % 3 = 0"))
    assert original.classifier.labels == ["true", "false"]
    assert (original.metrics["accuracy"], flipped.metrics["accuracy"]) == (1, 0)
    assert_same_rows(
        *(run.scored.select("incident_id", "score") for run in (original, flipped))
    )


def test_training_requires_labelled_rows(spark, odd_data):
    unlabelled_df = read_table(spark, odd_data, "incidents").filter("arrest = 'Y'")
    with pytest.raises(ValueError, match="no labelled"):
        experiments.tune_and_test(unlabelled_df, seed=1)


def test_metrics_are_weighted_by_class_size(spark):
    schema = "score double, positives long, negatives long"
    score_counts = spark.createDataFrame([(0.5, 2, 3), (0.9, 1, 1)], schema)
    assert_same_rows(
        metrics.all_metrics(score_counts),
        [(1, 1, 2, 3, 4 / 7, 3.9 / 7, 4 / 7, 6.5 / 12)],
    )


def test_split_is_unbiased_and_independent_of_partitioning(spark, medium_data):
    split = sorted(arrests.train_test_split(spark, medium_data).collect())
    row_counts = Counter(
        (row["incident_id"], row["arrest"]) for row in read_labelled_rows(medium_data)
    )
    assert {row[:2]: row.row_count for row in split} == row_counts
    midpoint = len(split) // 2
    positives = [row for row in split if row.arrest == "true"]
    for subset in (split, split[:midpoint], split[midpoint:], positives):
        test_count = sum(row.side == "test" for row in subset)
        assert abs(test_count - len(subset) / 5) <= 2 * math.sqrt(len(subset))
    repartitioned_df = read_table(spark, medium_data, "incidents").repartition(5)
    assert (
        sorted(features.split_incidents(repartitioned_df, arrests.SEED).collect())
        == split
    )


def test_tuned_model_beats_offense_type_baseline(spark, medium_data):
    result_df = arrests.arrest_prediction(spark, medium_data).withColumnRenamed(
        "Arrest", "arrest"
    )
    rows = result_df.collect()
    assert len(rows) == len(read_labelled_rows(medium_data))
    assert all(row.prediction == (row.score > 0.5) for row in rows)
    train, test = (
        [row for row in rows if row.is_test == is_test] for is_test in (False, True)
    )
    auc = roc_area([row.score for row in test], [row.label for row in test])
    assert auc >= baseline_roc_auc(train, test, "PrimaryType")
    for metric, column in (
        ("accuracy", "accuracy"),
        ("weightedPrecision", "weighted_precision"),
    ):
        evaluator = MulticlassClassificationEvaluator(metricName=metric)
        assert rows[0][column] == pytest.approx(
            evaluator.evaluate(result_df.filter("is_test"))
        )


def test_grid_search_evaluates_all_sixteen_combinations(spark, medium_data):
    grid = arrests.arrest_model_grid(spark, medium_data).collect()
    train, validation = split_train_test(read_labelled_rows(medium_data))
    assert len({row[:4] for row in grid}) == len(grid) == 16
    sizes = {(row.train_rows, row.validation_rows) for row in grid}
    assert sizes == {(len(train), len(validation))}
    auc_scores = [row.roc_area for row in grid]
    assert [row.roc_area for row in grid if row.is_best] == [max(auc_scores)]
    assert min(auc_scores) >= baseline_roc_auc(train, validation, "primary_type")


def test_backtest_scores_each_year_using_prior_years(spark, medium_data):
    result = backtest_classifier(spark, table_path(medium_data, "incidents"))
    scored = result.table.collect()
    report = result.preview.collect()
    parsed_rows = (
        (parse_time_strict(row["date_text"]), row)
        for row in read_labelled_rows(medium_data)
    )
    rows = deduplicate_incidents(
        row | {"year": time.year} for time, row in parsed_rows if time
    )
    assert [row.incident_year for row in report] == sorted(
        {row["year"] for row in rows}
    )[1:]
    for year_metrics in report:
        prior_rows = [row for row in rows if row["year"] < year_metrics.incident_year]
        year_rows = [row for row in rows if row["year"] == year_metrics.incident_year]
        predictions = [
            row for row in scored if row.incident_year == year_metrics.incident_year
        ]
        assert len(predictions) == len(year_rows)
        assert year_metrics.roc_area == pytest.approx(compute_roc_auc(predictions))
        assert (
            year_metrics.roc_area
            >= baseline_roc_auc(prior_rows, year_rows, "primary_type") - 0.01
        )


def test_calibration_bins_cover_all_test_rows(spark, odd_data):
    incidents = features.filter_labelled(read_table(spark, odd_data, "incidents"))
    classifier = ArrestClassifier.fit(
        features.build_weighted_examples(incidents.filter("incident_id % 5 != 0"))
    )
    bins = defaultdict(list)
    for row in classifier.score(incidents.filter("incident_id % 5 = 0")).collect():
        bins[int(row.probability * 10) / 10].append(
            (row.probability, row.arrest == "true")
        )
    expected = [
        (start, len(rows), *map(fmean, zip(*rows))) for start, rows in bins.items()
    ]
    assert_same_rows(arrests.arrest_model_calibration(spark, odd_data), expected)


def test_location_and_hour_features_beat_text_baseline(spark, medium_data):
    scored = arrests.arrest_model_with_context(spark, medium_data).collect()
    train, test = split_train_test(
        deduplicate_incidents(read_labelled_rows(medium_data))
    )
    assert sorted(row.incident_id for row in scored) == sorted(
        row["incident_id"] for row in test
    )
    assert (
        compute_roc_auc(scored)
        >= baseline_roc_auc(train, test, *features.TEXT_COLUMNS) + 0.01
    )
    assert (
        abs(fmean(row.probability - (row.arrest == "true") for row in scored)) <= 0.03
    )


def test_context_model_keeps_rows_with_edge_case_values(spark, odd_data):
    scored_df = arrests.arrest_model_with_context(spark, odd_data).filter(
        "probability BETWEEN 0 AND 1"
    )
    _, test = split_train_test(deduplicate_incidents(read_labelled_rows(odd_data)))
    assert_same_rows(
        scored_df.select("incident_id"), [(row["incident_id"],) for row in test]
    )


def fit_reference_weights(rows):
    """Return each term's row count and weight, fitted by Newton's method on the full matrix."""
    intercept = ("intercept", "")
    term_sets = [
        {(c, w) for c in features.TEXT_COLUMNS for w in words(row[c]) if w}
        for row in rows
    ]
    terms = [intercept, *sorted(set().union(*term_sets))]
    matrix = np.array(
        [
            [term == intercept or term in row_terms for term in terms]
            for row_terms in term_sets
        ],
        float,
    )
    labels = np.array([row["arrest"] == "true" for row in rows])
    penalty = np.diag([0] + [0.01] * (len(terms) - 1))
    weights = np.zeros(len(terms))
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-matrix @ weights))
        gradient = matrix.T @ (probabilities - labels) / len(rows) + penalty @ weights
        hessian = (matrix.T * probabilities * (1 - probabilities)) @ matrix / len(
            rows
        ) + penalty
        weights -= np.linalg.solve(hessian, gradient)
    return dict(zip(terms, zip(matrix.sum(axis=0), weights)))


def assert_weights_match(actual_df, rows, tolerance):
    weights = {row[:2]: row[2:] for row in actual_df.collect()}
    expected = fit_reference_weights(rows)
    assert weights == {
        term: pytest.approx(values, abs=tolerance) for term, values in expected.items()
    }


def test_token_weights_minimise_regularised_loss(spark, odd_data):
    assert_weights_match(
        arrests.arrest_token_weights(spark, odd_data),
        read_labelled_rows(odd_data),
        1e-3,
    )


def test_rare_token_weights_match_reference(spark):
    rows = [
        {
            "primary_type": "THEFT" if i % 2 else "ARSON",
            "description": f"rare{i}" if i < 10 else None,
            "arrest": "true" if i % 2 and i % 5 or i % 7 == 0 else "false",
        }
        for i in range(4000)
    ]
    assert_weights_match(fit_token_weights(spark.createDataFrame(rows)), rows, 1e-3)


def test_many_rare_tokens_jointly_shift_intercept(spark):
    """Each arrest has 40 unique tokens, which all have the same weight by symmetry."""
    unique_tokens_expr = (
        "array_join(transform(sequence(1, 40), n -> concat(id, '-', n)), ' ')"
    )
    incidents = spark.range(20_400).selectExpr(
        "string(NULL) AS primary_type",
        f"IF(id % 10 < 3, {unique_tokens_expr}, NULL) AS description",
        "id % 10 < 3 AS arrest",
    )
    intercept = weight = 0.0
    for _ in range(200):
        residual = 1 / (1 + math.exp(intercept + 40 * weight))
        weight = residual / 20_400 / 0.01
        intercept += 0.3 * residual - 0.7 / (1 + math.exp(-intercept))
    assert intercept == pytest.approx(-0.888, abs=1e-3)
    actual_df = (
        fit_token_weights(incidents)
        .groupBy("source_column")
        .agg(F.count("*"), avg("weight"))
    )
    assert {row[0]: row[1:] for row in actual_df.collect()} == {
        "intercept": pytest.approx((1, intercept), abs=1e-3),
        "description": pytest.approx((244_800, weight), abs=1e-4),
    }


def test_single_class_input_fits_intercept_only(spark):
    rows = [{"primary_type": "THEFT", "description": "", "arrest": "false"}]
    expected = [("intercept", "", 1, -math.inf), ("primary_type", "theft", 1, 0.0)]
    assert_same_rows(fit_token_weights(spark.createDataFrame(rows)), expected)
