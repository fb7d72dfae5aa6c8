"""Arrest prediction queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pinmap.jobs.arrests import backtest_classifier, predict_arrests
from pinmap.ml import experiments, features, metrics
from pinmap.ml.context import score_with_context
from pinmap.ml.token_weights import fit_token_weights
from pinmap.queries import definitions as sql
from pinmap.sources.dataset import read_table, table_path

SEED = 42

_SHARE_SCORES_SQL = f"""(
    WITH rows AS (
        SELECT *, incident_id % 5 = 0 AS tests, arrest = 'true' AS positive,
            IF(tests, NULL, positive::INT) AS known
        FROM incidents WHERE {sql.HAS_LABEL})
    SELECT positive, coalesce(
        sum(known) OVER texts / count(known) OVER texts, sum(known) OVER () / count(known) OVER ()
    ) AS score
    FROM rows WINDOW texts AS (PARTITION BY primary_type, description) QUALIFY tests)"""


def arrest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every labelled incident with the tuned classifier and append its test metrics."""
    result = predict_arrests(spark, table_path(data_dir, "incidents"), SEED)
    metric_names = ("accuracy", "weighted_precision", "weighted_recall")
    metric_cols = {
        name: lit(result.figures[name]).cast("double") for name in metric_names
    }
    return result.table.withColumns(metric_cols)


def incident_text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occurrence, row and arrest counts for each classifier token."""
    return features.token_counts(read_table(spark, data_dir, "incidents"))


TOKEN_COUNTS_SQL = r"""
    WITH texts AS (
        SELECT row_number() OVER () AS line, arrest,
            unnest(['primary_type', 'description']) AS source_column,
            coalesce(lower(unnest([primary_type, description])), '') AS text
        FROM incidents)
    SELECT source_column, token, count(*) AS occurrence_count, count(DISTINCT line) AS row_count,
        count(DISTINCT line) FILTER (arrest = 'true') AS arrest_count
    FROM (
        SELECT *, regexp_replace(text, '[\s\v]', ' ', 'g') AS spaced,
            unnest(string_split(rtrim(spaced, ' '), ' ')) AS token
        FROM texts WHERE NOT regexp_full_match(text, '[\s\v]+'))
    GROUP BY ALL"""


def hashed_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of each labelled incident's feature vector."""
    return features.hashed_term_counts(read_table(spark, data_dir, "incidents"))


def arrest_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arrest value, whether it is a valid label, and its label index."""
    return features.label_index(read_table(spark, data_dir, "incidents"))


LABEL_INDEX_SQL = f"""
    SELECT *, IF(is_valid,
        row_number() OVER (PARTITION BY is_valid ORDER BY row_count DESC, arrest) - 1, NULL
    )::DOUBLE AS label
    FROM (
        SELECT arrest, count(*) AS row_count, coalesce({sql.HAS_LABEL}, false) AS is_valid
        FROM incidents GROUP BY arrest)"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 80/20 train/test split of the labelled incidents."""
    return features.split_incidents(read_table(spark, data_dir, "incidents"), SEED)


def arrest_model_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the classifier's 16 hyperparameter combinations on held-out rows."""
    return experiments.grid_results(read_table(spark, data_dir, "incidents"))


def arrest_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline model, which predicts the arrest rate of each offense text."""
    score_counts_df = experiments.baseline_score_counts(
        read_table(spark, data_dir, "incidents")
    )
    return metrics.all_metrics(score_counts_df)


BASELINE_METRICS_SQL = f"""
    WITH totals AS (
        SELECT count(*) FILTER (positive AND score > 0.5) AS true_pos,
            count(*) FILTER (NOT positive AND score > 0.5) AS false_pos,
            count(*) FILTER (positive) AS p, count(*) FILTER (NOT positive) AS n,
            sum(mid_rank) FILTER (positive) AS rank_sum
        FROM (
            SELECT *, rank() OVER (ORDER BY score)
                + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid_rank
            FROM {_SHARE_SCORES_SQL}))
    SELECT true_pos, false_pos, p - true_pos AS false_neg, n - false_pos AS true_neg,
        (true_pos + true_neg) / nullif(p + n, 0) AS accuracy,
        (p * true_pos / greatest(true_pos + false_pos, 1)
            + n * true_neg / greatest(true_neg + false_neg, 1))
            / nullif(p + n, 0) AS weighted_precision,
        (p * true_pos / greatest(p, 1) + n * true_neg / greatest(n, 1))
            / nullif(p + n, 0) AS weighted_recall,
        (rank_sum - p * (p + 1) / 2) / nullif(p * n, 0) AS roc_area
    FROM totals"""


def arrest_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline model's precision, recall and false positive rate at each threshold."""
    score_counts_df = experiments.baseline_score_counts(
        read_table(spark, data_dir, "incidents")
    )
    return metrics.threshold_curve(score_counts_df)


THRESHOLD_CURVE_SQL = f"""
    WITH curve AS (
        SELECT DISTINCT dense_rank() OVER falling::INT AS position, score AS threshold,
            count(*) FILTER (positive) OVER falling AS true_pos,
            count(*) FILTER (NOT positive) OVER falling AS false_pos
        FROM {_SHARE_SCORES_SQL} WINDOW falling AS (ORDER BY score DESC))
    SELECT *, true_pos / (true_pos + false_pos) AS precision,
        true_pos / nullif(max(true_pos) OVER (), 0) AS recall,
        false_pos / nullif(max(false_pos) OVER (), 0) AS false_pos_rate
    FROM curve"""


def arrest_model_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test incidents with a model that also uses location and hour features."""
    return score_with_context(read_table(spark, data_dir, "incidents"))


def arrest_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each year's incidents with a classifier trained on the preceding years."""
    return backtest_classifier(spark, table_path(data_dir, "incidents")).table


def arrest_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed arrest rates on the test set."""
    score_counts_df = experiments.classifier_score_counts(
        read_table(spark, data_dir, "incidents")
    )
    return metrics.calibration(score_counts_df)


def arrest_token_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each offense text token on the odds of an arrest."""
    return fit_token_weights(read_table(spark, data_dir, "incidents"))
