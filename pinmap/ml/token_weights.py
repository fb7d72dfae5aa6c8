"""Interpretable arrest model with one weight per token and no feature hashing or scaling.

The vocabulary grows with the data, so the weights are stored in a DataFrame. They are fitted by
conjugate gradient, preconditioned with the Hessian diagonal. Each iteration takes two joins with
the example-term table and collects only a few aggregates to the driver.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    col,
    concat,
    explode,
    expr,
    lit,
    md5,
    sort_array,
    unhex,
    when,
)

from pinmap.analysis.records import is_arrest
from pinmap.functions.text import prefixed_tokens
from pinmap.ml.features import TEXT_COLUMNS, build_weighted_examples, filter_labelled
from pinmap.ml.fitting import coalesce_for_training
from pinmap.operators.joins import lookup_join
from pinmap.sources.scratch import Measured, materialize_with_stats

INTERCEPT = "intercept="
EXAMPLE_COLUMNS = ["example", "rows", "arrests"]
# Step sizes at which the line search evaluates the directional derivative.
LINE_SEARCH_STEPS = (0.0, *(2.0**power for power in range(-12, 4)))


def fit_token_weights(
    incidents: DataFrame, penalty: float = 0.01, tolerance: float = 0.001
) -> DataFrame:
    """Return the `row_count` and fitted arrest log-odds `weight` of each token and the intercept.

    The weights minimise the mean log loss plus `penalty / 2` times their sum of squares. Fitting
    stops when the gradient norm implies that every weight is within `tolerance` of the optimum. If
    all labels are equal, the intercept is infinite and the other weights are 0.
    """
    example_terms = _cells(incidents)
    total_rows, arrests = (
        example_terms.statistics[name] or 0 for name in ("total", "arrests")
    )
    if not total_rows:
        raise ValueError("there are no labelled incidents to train on")
    with np.errstate(divide="ignore"):
        log_odds = float(np.log(arrests) - np.log(total_rows - arrests))
    terms = example_terms.frame.groupBy("term").agg(F.sum("rows").alias("row_count"))
    terms = terms.withColumn("weight", when(_is_intercept(), log_odds).otherwise(0.0))
    if 0 < arrests < total_rows:
        terms = _fit(
            coalesce_for_training(example_terms), terms, total_rows, penalty, tolerance
        )
    name_exprs = (
        "split(term, '=', 2)[0] AS source_column",
        "split(term, '=', 2)[1] AS token",
    )
    return terms.selectExpr(*name_exprs, "row_count", "weight")


def _cells(incidents: DataFrame) -> Measured:
    """Count `rows` and `arrests` per distinct bag of tokens, then explode to one row per `term`."""
    tokens = concat(*(prefixed_tokens(name, f"{name}=") for name in TEXT_COLUMNS))
    grouped = build_weighted_examples(filter_labelled(incidents)).groupBy(
        sort_array(tokens).alias("tokens")
    )
    arrests = F.sum(when(is_arrest(), col("weight")).otherwise(0))
    examples = grouped.agg(F.sum("weight").alias("rows"), arrests.alias("arrests"))
    with_ids = examples.withColumn("example", unhex(md5(array_join("tokens", " "))))
    example_terms = with_ids.select(
        *EXAMPLE_COLUMNS, explode(array_append("tokens", INTERCEPT)).alias("term")
    )
    total_rows, arrests = (
        F.sum(when(_is_intercept(), col(name))) for name in ("rows", "arrests")
    )
    return materialize_with_stats(example_terms, total=total_rows, arrests=arrests)


def _fit(
    example_terms: DataFrame,
    initial_terms: DataFrame,
    total_rows: int,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    initial_state = dict.fromkeys(["gradient", "scaled", "direction"], lit(0.0))
    terms = materialize_with_stats(initial_terms.withColumns(initial_state))
    beta = 0.0
    prev_norm = math.inf
    while True:
        direction = beta * col("direction") - col("scaled")
        with_direction = terms.reshaped(terms.frame.withColumn("direction", direction))
        examples, step = _line_search(
            example_terms, with_direction, total_rows, penalty
        )
        terms = _apply_step(
            example_terms, with_direction.frame, examples, step, total_rows, penalty
        )
        stats = terms.statistics
        # The L2 penalty adds curvature for every weight but the intercept, which relies on the data.
        inverse_hessian_bound = (
            stats["curvatures"] / stats["intercept"] ** 2 / penalty
            + 1 / stats["intercept"]
        )
        if math.sqrt(stats["squares"]) * inverse_hessian_bound <= tolerance:
            return terms.frame
        if not step and not beta:
            raise ArithmeticError(
                f"rounding keeps the weights from coming within {tolerance}"
            )
        beta = max((stats["norm"] - stats["overlap"]) / prev_norm, 0.0)
        prev_norm = stats["norm"]


def _line_search(
    example_terms: DataFrame, terms: Measured, total_rows: int, penalty: float
) -> tuple[Measured, float]:
    """Return each example's `margin` and `shift` per unit step, and the loss-minimising step size."""
    # Split each term's penalty across the rows containing it, so all sums come from one table.
    row_penalty = when(~_is_intercept(), penalty * col("direction") / col("row_count"))
    examples = lookup_join(example_terms, terms, ["term"]).groupBy(EXAMPLE_COLUMNS)
    examples = examples.agg(
        F.sum("weight").alias("margin"),
        F.sum("direction").alias("shift"),
        F.sum(row_penalty.otherwise(0) * col("weight")).alias("pull"),
        F.sum(row_penalty.otherwise(0) * col("direction")).alias("stiffness"),
    )
    slopes = (
        f"sum((rows * {_probability_sql(step)} - arrests) * shift / {total_rows} "
        f"+ rows * (pull + {step!r}D * stiffness))"
        for step in LINE_SEARCH_STEPS
    )
    examples = materialize_with_stats(
        examples, slopes=expr(f"array({', '.join(slopes)})")
    )
    return examples, float(
        np.interp(0, examples.statistics["slopes"], LINE_SEARCH_STEPS)
    )


def _apply_step(
    example_terms: DataFrame,
    terms: DataFrame,
    examples: Measured,
    step: float,
    total_rows: int,
    penalty: float,
) -> Measured:
    """Update the weights, then recompute `gradient` and the preconditioned gradient `scaled`."""
    probabilities = examples.reshaped(
        examples.frame.selectExpr("example", f"{_probability_sql(step)} AS chance")
    )
    contributions = lookup_join(example_terms, probabilities, ["example"]).selectExpr(
        "term",
        "rows * chance - arrests AS residual",
        "rows * chance * (1 - chance) AS spread",
    )
    updated_terms = terms.withColumn("weight", col("weight") + step * col("direction"))
    passthrough_aggs = (
        F.max(name).alias(name) for name in ("row_count", "weight", "direction")
    )
    aggregated = contributions.unionByName(
        updated_terms.drop("residual"), allowMissingColumns=True
    ).groupBy("term")
    aggregated = aggregated.agg(
        *passthrough_aggs,
        F.max("gradient").alias("earlier"),
        (F.sum("residual") / total_rows).alias("residual"),
        (F.sum("spread") / total_rows).alias("curvature"),
    )
    term_penalty = when(_is_intercept(), 0.0).otherwise(penalty)
    gradient = col("residual") + term_penalty * col("weight")
    preconditioned = gradient / (col("curvature") + term_penalty)
    return materialize_with_stats(
        aggregated.withColumns({"gradient": gradient, "scaled": preconditioned}),
        squares=expr("sum(gradient * gradient)"),
        norm=expr("sum(gradient * scaled)"),
        overlap=expr("sum(earlier * scaled)"),
        curvatures=expr("sum(curvature * curvature)"),
        intercept=F.sum(when(_is_intercept(), col("curvature"))),
    )


def _probability_sql(step: float) -> str:
    return f"(1 / (1 + exp(-margin - {step!r}D * shift)))"


def _is_intercept() -> Column:
    return col("term") == INTERCEPT
