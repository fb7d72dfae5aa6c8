"""Arrest classifier: logistic regression on hashed tokens of the offense type and description."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from pinmap.analysis.records import LABELS
from pinmap.ml.features import (
    DEFAULT_NUM_FEATURES,
    TEXT_COLUMNS,
    hashing_stages,
    with_text_inputs,
)
from pinmap.ml.fitting import fit_without_summary
from pinmap.plans.concurrent import map_concurrently
from pinmap.sources.scratch import materialize


class Hyperparameters(NamedTuple):
    """Hash bucket counts for each text column, maximum solver iterations and the L2 penalty."""

    type_slots: int = DEFAULT_NUM_FEATURES
    description_slots: int = DEFAULT_NUM_FEATURES
    max_iterations: int = 10
    penalty: float = 0.1

    @property
    def slots(self) -> tuple[int, int]:
        return self.type_slots, self.description_slots


# Grid search values: hash buckets for each text column, iterations and the L2 penalty.
PARAM_GRID = [
    Hyperparameters(*values)
    for values in product((1000, 2048), (1000, 2048), (10, 15), (0.1, 0.01))
]


@dataclass(frozen=True)
class ArrestClassifier:
    """A fitted pipeline: two tokenizers, two hashers, assembler, label indexer and regression."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls, examples: DataFrame, params: Hyperparameters = Hyperparameters()
    ) -> ArrestClassifier:
        """Fit on weighted examples. The input is scanned twice, so it should be materialized."""
        stats = _TrainingStats.of(examples)
        stages = stats.stages(params.slots)
        return cls(
            PipelineModel(
                [*stages, stats.fit(_prepare_features(stages, examples), params)]
            )
        )

    @classmethod
    def load(cls, path: str) -> ArrestClassifier:
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        self.pipeline.save(path)

    @property
    def labels(self) -> list[str]:
        """The `arrest` values by label index, with the majority training class first."""
        return list(self.pipeline.stages[-2].labels)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `score` (the probability of label 1) and `probability` (that of an arrest).

        Only the two text columns are read, so `df` can be unlabelled or a streaming DataFrame.
        """
        inputs = df.select(struct("*").alias("_row"), *TEXT_COLUMNS)
        probs = vector_to_array(col("probability"))
        arrest_prob = probs[self.labels.index("true")]
        scored = self.pipeline.transform(with_text_inputs(inputs))
        return scored.select(
            "_row.*", probs[1].alias("score"), arrest_prob.alias("probability")
        )


def evaluate_param_grid(
    examples: DataFrame, grid: Sequence[Hyperparameters] = PARAM_GRID
) -> dict[Hyperparameters, float]:
    """Return the exact validation ROC AUC for each parameter combination in `grid`.

    Rows flagged `validates` form the validation set, and the rest are used for training.
    Combinations with the same hash bucket counts share features, and models are fit concurrently.
    """
    spark = examples.sparkSession
    stats = _TrainingStats.of(examples.filter("NOT validates"))

    def build_features(num_features: tuple[int, int]) -> DataFrame:
        return _prepare_features(stats.stages(num_features), examples, "validates")

    def evaluate_auc(params: Hyperparameters) -> float:
        df = features[params.slots]
        model = stats.fit(df.filter("NOT validates"), params)
        evaluator = BinaryClassificationEvaluator(weightCol="weight", numBins=0)
        return evaluator.evaluate(model.transform(df.filter("validates")))

    feature_sizes = sorted({params.slots for params in grid})
    features = dict(
        zip(feature_sizes, map_concurrently(spark, build_features, feature_sizes))
    )
    return dict(zip(grid, map_concurrently(spark, evaluate_auc, grid)))


def _prepare_features(
    stages: list[Transformer], examples: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build and materialize the solver's input columns.

    The assembler's per-feature name metadata is dropped to avoid serializing it with every task.
    """
    transformed = PipelineModel(stages).transform(with_text_inputs(examples))
    without_metadata = transformed.withMetadata("features", {})
    return materialize(
        without_metadata.select("features", "label", "weight", *extra_cols)
    )


@dataclass(frozen=True)
class _TrainingStats:
    """Statistics that make a fit on weighted examples equivalent to a fit on the raw incidents."""

    labels: list[str]
    penalty_factor: float

    @classmethod
    def of(cls, examples: DataFrame) -> _TrainingStats:
        total, arrests, sum_squared_weights = examples.selectExpr(
            "sum(weight)",
            "sum(IF(arrest = 'true', weight, 0))",
            "sum(power(weight, 2))",
        ).first()
        if not total:
            raise ValueError("there are no labelled incidents to train on")
        labels = sorted(LABELS, reverse=arrests > total - arrests)
        # MLlib standardises with reliability weights rather than frequency weights. That scales
        # every variance, and therefore the penalty, by a constant factor, which this corrects for.
        return cls(
            labels, max(total - sum_squared_weights / total, 1) / max(total - 1, 1)
        )

    def stages(self, num_features: Sequence[int]) -> list[Transformer]:
        indexer = StringIndexerModel.from_labels(
            self.labels, inputCol="arrest", outputCol="label"
        )
        return [*hashing_stages(num_features), indexer]

    def fit(self, features: DataFrame, params: Hyperparameters) -> Model:
        regression = LogisticRegression(
            maxIter=params.max_iterations,
            regParam=params.penalty * self.penalty_factor,
            weightCol="weight",
        )
        return fit_without_summary(regression, features)
