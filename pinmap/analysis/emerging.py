"""Emerging hotspot detection with a space-time scan, based on Kulldorff et al. (2005)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    struct,
)

from pinmap.analysis.records import filter_dated_incidents
from pinmap.functions.columns import zero_if_null
from pinmap.functions.grid import WORLD_BOUNDS, cell_columns
from pinmap.operators.joins import lookup_join, spread
from pinmap.operators.ranking import top_k
from pinmap.sources.scratch import materialize, materialize_with_stats

# Weeks are numbered from Monday, 29 December 1969.
EPOCH_WEEK_OFFSET_DAYS = 3
NEIGHBOURHOOD_COLUMNS = ("cell_x", "cell_y", "reach")


def detect_emerging_hotspots(
    incidents: DataFrame,
    side: float,
    durations: Sequence[int] = (1, 2, 4),
    history_weeks: int = 104,
    max_radius: int = 1,
    alpha: float = 0.05,
) -> DataFrame:
    """Find neighbourhoods and time windows with significantly more incidents than expected.

    A neighbourhood is a square extending up to `max_radius` cells from a centre cell. Its expected
    count uses its share of citywide incidents over the preceding `history_weeks`, which controls
    for persistent hotspots and citywide spikes. `p_value` is an upper bound on the binomial tail,
    Bonferroni-corrected for the neighbourhoods and durations tested each week, so at most a
    fraction `alpha` of weeks has a false positive. Where hotspots overlap, only the most
    significant is kept. Duplicate rows count once.
    """
    week = expr(
        f"floor((unix_date(date(incident_time)) + {EPOCH_WEEK_OFFSET_DAYS}) / 7) AS week"
    )
    binned_df = filter_dated_incidents(incidents.filter(WORLD_BOUNDS.holds())).select(
        "incident_id", *cell_columns(side), week
    )
    weekly_counts = materialize(
        binned_df.distinct().groupBy("cell_x", "cell_y", "week").count()
    )
    neighbourhood_totals = _compute_neighbourhood_totals(
        weekly_counts, durations, history_weeks, max_radius
    )
    neighbourhood_totals = materialize_with_stats(
        neighbourhood_totals, distinct=count_if("is_first")
    )
    city_totals = _compute_city_totals(weekly_counts, durations, history_weeks)
    scan_windows = neighbourhood_totals.frame.selectExpr(
        *NEIGHBOURHOOD_COLUMNS, "week", "inline(runs)"
    )
    n_tests = neighbourhood_totals.statistics["distinct"] * len(durations)
    scored_windows = _score_excess_counts(
        lookup_join(scan_windows, city_totals, ["week", "weeks"]), n_tests
    )
    hotspots = scored_windows.filter(col("p_value") <= alpha)
    return _suppress_overlapping_hotspots(hotspots).selectExpr(
        *(f"(cell_{axis} - reach) * {side}D AS {axis}_min" for axis in "xy"),
        *(f"(cell_{axis} + reach + 1) * {side}D AS {axis}_max" for axis in "xy"),
        f"date_from_unix_date(int(7 * (week - weeks + 1) - {EPOCH_WEEK_OFFSET_DAYS})) AS first_day",
        f"date_from_unix_date(int(7 * week + 6 - {EPOCH_WEEK_OFFSET_DAYS})) AS last_day",
        "seen AS incident_count",
        "past / city_past * city_seen AS expected_count",
        "log_likelihood_ratio",
        "p_value",
    )


def _explode_neighbourhoods(cells: DataFrame) -> DataFrame:
    for axis in "xy":
        neighbour_expr = f"explode(sequence(cell_{axis} - reach, cell_{axis} + reach)) AS near_{axis}"
        cells = cells.selectExpr("*", neighbour_expr)
    return cells


def _compute_neighbourhood_totals(
    weekly_counts: DataFrame,
    durations: Sequence[int],
    history_weeks: int,
    max_radius: int,
) -> DataFrame:
    """Compute scan window totals for each neighbourhood and week with incidents.

    `runs` holds the observed (`seen`) and baseline (`past`) counts of windows ending that week.
    """
    radius = explode(sequence(lit(0), lit(max_radius)))
    neighbours = _explode_neighbourhoods(
        spread(weekly_counts, "week", "cell_x").withColumn("reach", radius)
    )
    neighbourhood_counts = neighbours.groupBy("near_x", "near_y", "reach", "week").sum(
        "count"
    )
    week_window = Window.partitionBy(*NEIGHBOURHOOD_COLUMNS).orderBy("week")

    def running_total(weeks_ago: int) -> Column:
        # Spark recomputes a sliding frame for every row, but sums an expanding frame incrementally.
        expanding_window = week_window.rangeBetween(
            Window.unboundedPreceding, -weeks_ago
        )
        return zero_if_null(F.sum("count").over(expanding_window))

    def build_scan_window(weeks: int) -> Column:
        observed = running_total(0) - running_total(weeks)
        baseline = running_total(weeks) - running_total(weeks + history_weeks)
        return struct(
            lit(weeks).alias("weeks"), observed.alias("seen"), baseline.alias("past")
        )

    return neighbourhood_counts.toDF(
        *NEIGHBOURHOOD_COLUMNS, "week", "count"
    ).withColumns(
        {
            "runs": array(*map(build_scan_window, durations)),
            "is_first": row_number().over(week_window) == 1,
        }
    )


def _compute_city_totals(
    weekly_counts: DataFrame, durations: Sequence[int], history_weeks: int
) -> DataFrame:
    """Compute citywide observed and baseline counts for each window of `weeks` ending in `week`."""
    return (
        weekly_counts.groupBy("week")
        .agg(F.sum("count").alias("count"))
        .withColumn("weeks", explode(lit(list(durations))))
        .selectExpr("*", f"explode(sequence(0, weeks + {history_weeks} - 1)) AS age")
        .groupBy(expr("week + age AS week"), "weeks")
        .agg(
            expr("sum(IF(age < weeks, count, 0)) AS city_seen"),
            expr("sum(IF(age < weeks, 0, count)) AS city_past"),
        )
        .filter("city_seen > 0 AND city_past > 0")
    )


def _score_excess_counts(scan_windows: DataFrame, n_tests: int) -> DataFrame:
    """Keep windows with more incidents than expected; add `log_likelihood_ratio` and `p_value`."""
    # Under the null hypothesis, each of a neighbourhood's `seen + past` incidents falls in the
    # scan window with probability `null_prob`.
    null_prob = "(city_seen / (city_seen + city_past))"
    log_likelihood_ratio = f"""seen * ln(seen / (seen + past) / {null_prob})
        + IF(past > 0, past * ln(past / (seen + past) / (1 - {null_prob})), 0)"""
    # Stirling's formula bounds the first term of the tail, and a geometric series bounds the rest.
    stirling_factor = "sqrt(2 * pi() * seen * past / (seen + past))"
    geometric_factor = "(1 - past / (seen + 1) * city_seen / city_past)"
    tail_bound = f"exp(-log_likelihood_ratio) / greatest({stirling_factor} * {geometric_factor}, 1)"
    return (
        scan_windows.filter("double(seen) * city_past > double(past) * city_seen")
        .selectExpr("*", f"{log_likelihood_ratio} AS log_likelihood_ratio")
        .selectExpr("*", f"{n_tests} * {tail_bound} AS p_value")
    )


def _suppress_overlapping_hotspots(hotspots: DataFrame) -> DataFrame:
    """Drop hotspots that overlap a more significant one in any cell and week."""
    week_expr = "explode(sequence(week - weeks + 1, week)) AS during"
    cell_weeks = _explode_neighbourhoods(hotspots).selectExpr("*", week_expr)
    sort_keys = ["p_value", "reach", "weeks", "week", "cell_x", "cell_y"]
    top_ranked = top_k(
        cell_weeks, ["near_x", "near_y", "during"], sort_keys, 1, "place"
    ).groupBy(hotspots.columns)
    return top_ranked.count().filter(
        "count = weeks * (2 * reach + 1) * (2 * reach + 1)"
    )
