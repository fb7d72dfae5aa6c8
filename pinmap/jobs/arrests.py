"""Training, scoring and backtesting jobs for the arrest classifier."""

from pyspark.sql import SparkSession

from pinmap.jobs.outcome import Outcome
from pinmap.ml import experiments
from pinmap.ml.classifier import ArrestClassifier
from pinmap.ml.features import build_weighted_examples, filter_labelled
from pinmap.ml.fitting import coalesce_for_training
from pinmap.sources.dataset import read_incidents
from pinmap.sources.scratch import materialize_with_stats

SCORED_PREVIEW_ROWS = 5


def predict_arrests(
    spark: SparkSession, input_path: str, seed: int = 42, model_path: str = ""
) -> Outcome:
    """Tune, train and test the classifier, score labelled incidents, and optionally save the model."""
    experiment = experiments.tune_and_test(read_incidents(spark, input_path), seed)
    if model_path:
        experiment.classifier.save(model_path)
    scored = experiment.scored.selectExpr(
        "incident_id",
        "primary_type AS PrimaryType",
        "description AS Description",
        "arrest AS Arrest",
        "label",
        "is_test",
        "score",
        "prediction",
    )
    metrics = {
        **experiment.metrics,
        **experiment.settings._asdict(),
        "labels": experiment.classifier.labels,
    }
    return Outcome(scored, scored.limit(SCORED_PREVIEW_ROWS), metrics)


def train_classifier(spark: SparkSession, input_path: str, model_path: str) -> Outcome:
    """Fit the classifier with default hyperparameters on all labelled incidents, and save it."""
    examples = coalesce_for_training(
        materialize_with_stats(
            build_weighted_examples(filter_labelled(read_incidents(spark, input_path)))
        )
    )
    classifier = ArrestClassifier.fit(examples)
    classifier.save(model_path)
    return Outcome(examples, figures={"labels": classifier.labels})


def backtest_classifier(spark: SparkSession, input_path: str) -> Outcome:
    """Score each year with a classifier trained on earlier years, and report yearly metrics."""
    result = experiments.backtest(read_incidents(spark, input_path))
    return Outcome(result.scored, result.yearly_metrics.orderBy("incident_year"))
