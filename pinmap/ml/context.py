"""Arrest model that adds location and time features to the offense text."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, concat_ws, expr, hour, lit

from pinmap.analysis.records import is_arrest, with_incident_time
from pinmap.functions.text import prefixed_tokens, tokens
from pinmap.ml.experiments import with_prediction
from pinmap.ml.features import (
    TEXT_COLUMNS,
    build_weighted_examples,
    is_fixed_holdout,
    filter_labelled,
)
from pinmap.ml.fitting import fit_without_summary, coalesce_for_training
from pinmap.sources.scratch import materialize_with_stats

CONTEXT_COLUMNS = ("location_description", "domestic", "district", "hour")
NUM_FEATURES = 2**14
HOURS_PER_SHIFT = 4
# The L2 penalty is a Gaussian prior on each coefficient, so it weakens as the training set grows.
PRIOR_STDDEV = 0.3
MAX_ITERATIONS = 40


def score_with_context(incidents: DataFrame) -> DataFrame:
    """Train on the fixed 80/20 split and predict an arrest `probability` for each holdout incident.

    The model is a logistic regression on the tokens of both text columns, the full offense text,
    location type, domestic flag, district and hour. Null is treated as its own category, and
    values unseen in training have zero weight.
    """
    with_hour = with_incident_time(filter_labelled(incidents)).withColumn(
        "hour", hour("incident_time")
    )
    labelled = with_hour.select(
        "incident_id", "arrest", *TEXT_COLUMNS, *CONTEXT_COLUMNS
    ).distinct()
    examples = materialize_with_stats(
        build_weighted_examples(labelled.filter(~is_fixed_holdout()), *CONTEXT_COLUMNS),
        total=F.sum("weight"),
    )
    if not examples.rows:
        raise ValueError("there are no labelled incidents to train on")
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    regression = LogisticRegression(
        weightCol="weight",
        standardization=False,
        regParam=1 / (PRIOR_STDDEV**2 * examples.statistics["total"]),
        maxIter=MAX_ITERATIONS,
    )
    terms = _feature_tokens()
    train = coalesce_for_training(examples).withColumn(
        "label", is_arrest().cast("double")
    )
    test = labelled.filter(is_fixed_holdout())
    train, test = (
        hasher.transform(df.withColumn("terms", terms)) for df in (train, test)
    )
    scored = fit_without_summary(regression, train).transform(test)
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return with_prediction(scored.select("incident_id", "arrest", probability))


def _feature_tokens() -> Column:
    """Encode all features as tokens. Overlapping shift windows let nearby hours share features."""
    context_exprs = [
        f"concat_ws('=', '{name}', string({name}))" for name in CONTEXT_COLUMNS
    ]
    shift_starts = (f"pmod(hour - {offset}, 24)" for offset in range(HOURS_PER_SHIFT))
    shift_exprs = [
        f"concat_ws('=', 'shift', string({start}))" for start in shift_starts
    ]
    text_tokens = concat(*(prefixed_tokens(name, f"{name}=") for name in TEXT_COLUMNS))
    offense = concat_ws(" ", lit("offense"), *map(tokens, TEXT_COLUMNS))
    return concat(text_tokens, array(offense, *map(expr, context_exprs + shift_exprs)))
