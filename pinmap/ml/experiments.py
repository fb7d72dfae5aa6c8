"""Tuning, evaluation and backtesting of the arrest classifier, plus a baseline for comparison."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    lit,
    try_divide,
)

from pinmap.analysis.records import LABELS, filter_dated_incidents, is_arrest
from pinmap.ml import metrics
from pinmap.ml.classifier import (
    PARAM_GRID,
    ArrestClassifier,
    Hyperparameters,
    evaluate_param_grid,
)
from pinmap.ml.features import (
    TEXT_COLUMNS,
    build_weighted_examples,
    is_fixed_holdout,
    is_held_out,
    join_on_texts,
    filter_labelled,
)
from pinmap.ml.fitting import coalesce_for_training
from pinmap.plans.concurrent import map_concurrently
from pinmap.sources.scratch import materialize, materialize_with_stats

GRID_SCHEMA = """type_slots int, description_slots int, max_iterations int, penalty double,
    train_rows bigint, validation_rows bigint, roc_area double, is_best boolean"""


@dataclass(frozen=True)
class TuningResult:
    """A tuned classifier, its test metrics, and scores for all labelled incidents."""

    classifier: ArrestClassifier
    settings: Hyperparameters
    metrics: dict[str, float | int | None]
    scored: DataFrame


@dataclass(frozen=True)
class BacktestResult:
    """Incidents scored by models trained on prior years, and the metrics for each year."""

    scored: DataFrame
    yearly_metrics: DataFrame


def tune_and_test(
    incidents: DataFrame, seed: int, param_grid: Sequence[Hyperparameters] = PARAM_GRID
) -> TuningResult:
    """Hold out 20% for testing, tune on a validation split, and refit on the full training set."""
    labelled = filter_labelled(incidents).withColumn("is_test", is_held_out(seed))
    is_validation = is_held_out(seed, purpose="validation").alias("validates")
    examples = coalesce_for_training(
        materialize_with_stats(
            build_weighted_examples(labelled, "is_test", is_validation)
        )
    )
    train = examples.filter("NOT is_test")
    auc_by_params = evaluate_param_grid(train, param_grid)
    best_params = max(auc_by_params, key=auc_by_params.get)
    classifier = ArrestClassifier.fit(train, best_params)

    scored = materialize(classifier.score(examples))
    is_positive = col("arrest") == classifier.labels[1]
    score_counts = metrics.count_by_score(
        scored.filter("is_test"), "score", is_positive
    )
    predicted = col("score") > metrics.THRESHOLD
    labelled = join_on_texts(
        labelled, scored.select(*TEXT_COLUMNS, "score").distinct()
    ).withColumns(
        {"label": is_positive.cast("double"), "prediction": predicted.cast("double")}
    )
    return TuningResult(
        classifier,
        best_params,
        metrics.confusion_metrics(score_counts).first().asDict(),
        labelled,
    )


def grid_results(incidents: DataFrame) -> DataFrame:
    """Return validation results for each hyperparameter combination on the fixed 80/20 split."""
    examples = materialize_with_stats(
        build_weighted_examples(
            filter_labelled(incidents), is_fixed_holdout().alias("validates")
        ),
        train=expr("sum(IF(validates, 0, weight))"),
        validation=expr("sum(IF(validates, weight, 0))"),
    )
    auc_by_params = evaluate_param_grid(coalesce_for_training(examples))
    best_params = max(auc_by_params, key=auc_by_params.get)
    split_sizes = examples.statistics["train"], examples.statistics["validation"]
    rows = [
        (*params, *split_sizes, auc, params == best_params)
        for params, auc in auc_by_params.items()
    ]
    return incidents.sparkSession.createDataFrame(rows, GRID_SCHEMA)


def backtest(incidents: DataFrame) -> BacktestResult:
    """Score each year with a classifier trained on all prior years, if they contain both labels."""
    year_col = F.year("incident_time").alias("incident_year")
    labelled = (
        filter_dated_incidents(filter_labelled(incidents))
        .select("incident_id", year_col, "arrest", *TEXT_COLUMNS)
        .distinct()
    )
    labelled = materialize(labelled)
    examples = coalesce_for_training(
        materialize_with_stats(build_weighted_examples(labelled, "incident_year"))
    )
    labels_by_year = (
        examples.groupBy("incident_year").agg(collect_set("arrest")).collect()
    )
    test_years, seen_labels = [], set()
    for year, labels in sorted(labels_by_year):
        if len(seen_labels) == len(LABELS):
            test_years.append(year)
        seen_labels.update(labels)

    def score_year(year: int) -> DataFrame:
        classifier = ArrestClassifier.fit(examples.filter(col("incident_year") < year))
        return classifier.score(examples.filter(col("incident_year") == year)).drop(
            "score"
        )

    empty_df = examples.limit(0).withColumn("probability", lit(0.0))
    scored = reduce(
        DataFrame.union,
        map_concurrently(labelled.sparkSession, score_year, test_years),
        empty_df,
    )
    scored = materialize(scored)
    probabilities = scored.select(
        *TEXT_COLUMNS, "incident_year", "probability"
    ).distinct()
    score_counts = metrics.count_by_score(
        scored, "probability", is_arrest(), "incident_year"
    )
    return BacktestResult(
        with_prediction(
            join_on_texts(labelled, probabilities, "incident_year").drop(*TEXT_COLUMNS)
        ),
        metrics.all_metrics(score_counts, "incident_year"),
    )


def classifier_score_counts(
    incidents: DataFrame, params: Hyperparameters = Hyperparameters()
) -> DataFrame:
    """Count test rows by predicted arrest probability. Every fifth id is in the test set."""
    examples = build_weighted_examples(
        filter_labelled(incidents), is_fixed_holdout().alias("is_test")
    )
    examples = coalesce_for_training(materialize_with_stats(examples))
    classifier = ArrestClassifier.fit(examples.filter("NOT is_test"), params)
    scored = classifier.score(examples.filter("is_test"))
    return metrics.count_by_score(scored, "probability", is_arrest())


def baseline_score_counts(incidents: DataFrame) -> DataFrame:
    """Count test rows by baseline score: the training arrest rate for the same offense text.

    Texts unseen in training fall back to the overall rate. Every fifth id is in the test set.
    """
    is_test = is_fixed_holdout()
    text_counts = (
        filter_labelled(incidents)
        .groupBy(*TEXT_COLUMNS)
        .agg(
            count_if(~is_test & is_arrest()).alias("arrests"),
            count_if(~is_test).alias("seen"),
            count_if(is_test & is_arrest()).alias("positives"),
            count_if(is_test & ~is_arrest()).alias("negatives"),
        )
    )
    text_counts = materialize_with_stats(
        text_counts.drop(*TEXT_COLUMNS),
        overall=expr("try_divide(sum(arrests), sum(seen))"),
    )
    score = coalesce(
        try_divide("arrests", "seen"), lit(text_counts.statistics["overall"])
    )
    return (
        text_counts.frame.filter("positives + negatives > 0")
        .groupBy(score.alias("score"))
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add `predicted_arrest`, true when `probability` exceeds the decision threshold."""
    return scored.withColumn("predicted_arrest", col("probability") > metrics.THRESHOLD)
