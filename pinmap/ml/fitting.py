"""Helpers for fitting MLlib estimators."""

import math

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from pinmap.sources.scratch import Measured

ROWS_PER_TASK = 25_000


def coalesce_for_training(examples: Measured) -> DataFrame:
    """Coalesce based on row count to cut task overhead, since solvers run a job per iteration."""
    return examples.frame.coalesce(max(math.ceil(examples.rows / ROWS_PER_TASK), 1))


def fit_without_summary(estimator: Estimator, df: DataFrame) -> Model:
    """Fit a model and drop its training summary so it can be serialized to the executors.

    A training summary references its session. In Spark 4.1 a session that has used an
    `Observation` is not serializable, so scoring fails if the model keeps its summary.
    """
    model = estimator.fit(df)
    model._java_obj.setSummary(df.sparkSession._jvm.scala.Option.empty())
    return model
