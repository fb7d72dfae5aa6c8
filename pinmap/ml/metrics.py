"""Exact binary classification metrics.

All metrics are computed from `score_counts`, a table with the number of `positives` and
`negatives` for each distinct `score`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, least, lit, when

from pinmap.functions.columns import ColumnOrName, column
from pinmap.operators.ranking import with_running_totals
from pinmap.sources.scratch import materialize, materialize_with_stats

THRESHOLD = 0.5


def count_by_score(
    scored: DataFrame, score: ColumnOrName, is_positive: Column, *group_cols: str
) -> DataFrame:
    """Sum the `weight` of positive and negative examples for each group and score."""
    weight = col("weight")
    return scored.groupBy(*group_cols, column(score).alias("score")).agg(
        F.sum(when(is_positive, weight).otherwise(0)).alias("positives"),
        F.sum(when(is_positive, 0).otherwise(weight)).alias("negatives"),
    )


def confusion_metrics(
    score_counts: DataFrame, *group_cols: str, **extra_aggs: Column
) -> DataFrame:
    """Compute the confusion matrix, accuracy, and support-weighted precision and recall.

    Scores above 0.5 are predicted positive. Undefined metrics are null.
    """
    confusion_exprs = {
        "true_pos": f"IF(score > {THRESHOLD}, positives, 0)",
        "false_pos": f"IF(score > {THRESHOLD}, negatives, 0)",
        "false_neg": f"IF(score > {THRESHOLD}, 0, positives)",
        "true_neg": f"IF(score > {THRESHOLD}, 0, negatives)",
    }
    counts = score_counts.groupBy(*group_cols).agg(
        *(
            F.expr(f"coalesce(sum({expr}), 0) AS {name}")
            for name, expr in confusion_exprs.items()
        ),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )
    positives = "(true_pos + false_neg)"
    negatives = "(true_neg + false_pos)"
    weighted_precision_sum = f"""{positives} * coalesce(try_divide(true_pos, true_pos + false_pos), 0)
        + {negatives} * coalesce(try_divide(true_neg, true_neg + false_neg), 0)"""
    # Support-weighted recall equals accuracy: both count each correct prediction once.
    accuracy = f"try_divide(true_pos + true_neg, {positives} + {negatives})"
    return counts.selectExpr(
        *group_cols,
        *confusion_exprs,
        f"{accuracy} AS accuracy",
        f"try_divide({weighted_precision_sum}, {positives} + {negatives}) AS weighted_precision",
        f"{accuracy} AS weighted_recall",
        *extra_aggs,
    )


def all_metrics(score_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `confusion_metrics` plus ROC AUC (`roc_area`), counting tied scores as half."""
    ranked = with_running_totals(
        materialize(score_counts), [*group_cols, "score"], so_far="negatives"
    )
    mean_negatives_below = (
        "try_divide(sum(positives * (so_far - negatives / 2)), sum(positives))"
    )
    group_offset = "min(so_far - negatives)"
    auc = F.expr(f"try_divide({mean_negatives_below} - {group_offset}, sum(negatives))")
    return confusion_metrics(ranked, *group_cols, roc_area=auc)


def threshold_curve(score_counts: DataFrame) -> DataFrame:
    """Compute ROC and PR curve points using each score as an inclusive threshold, highest first."""
    score_counts = materialize_with_stats(
        score_counts, positives=F.sum("positives"), negatives=F.sum("negatives")
    )
    positives, negatives = (
        score_counts.statistics[name] or 0 for name in ("positives", "negatives")
    )
    ranked = with_running_totals(
        score_counts.frame,
        [desc("score")],
        place=lit(1),
        true_pos="positives",
        false_pos="negatives",
    )
    return ranked.selectExpr(
        "int(place) AS position",
        "score AS threshold",
        "true_pos",
        "false_pos",
        "try_divide(true_pos, true_pos + false_pos) AS precision",
        f"try_divide(true_pos, {positives}) AS recall",
        f"try_divide(false_pos, {negatives}) AS false_pos_rate",
    )


def calibration(score_counts: DataFrame, num_bins: int = 10) -> DataFrame:
    """Return the mean score and observed positive rate for each equal-width probability bin."""
    bin_index = least(floor(col("score") * num_bins), lit(num_bins - 1))
    row_count = col("positives") + col("negatives")
    return score_counts.groupBy((bin_index / num_bins).alias("band_start")).agg(
        F.sum(row_count).alias("row_count"),
        (F.sum(col("score") * row_count) / F.sum(row_count)).alias("mean_score"),
        (F.sum("positives") / F.sum(row_count)).alias("positive_share"),
    )
