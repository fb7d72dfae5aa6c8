"""Year-ahead forecasts of monthly incident counts per district."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode, year

from pinmap.analysis.records import filter_dated_incidents
from pinmap.sources.scratch import materialize_with_stats

# Weight of each year relative to the following year.
YEARLY_DECAY = 0.7
# Typical size of annual log growth. Trends estimated from few incidents shrink towards zero.
GROWTH_PRIOR_STDDEV = 0.1
NEWTON_STEPS = 50


def forecast_holdout_year(incidents: DataFrame) -> DataFrame:
    """Forecast the latest calendar year from prior years and return it with the actual counts.

    Monthly counts for a single district are noisy, so trend and seasonality are pooled across
    districts and scaled by each district's recent share of incidents. The forecast is the median
    of a Poisson distribution with that mean, which minimises the expected absolute error.
    """
    monthly = (
        filter_dated_incidents(incidents.filter("district IS NOT NULL"))
        .withColumns({"year": year("incident_time"), "month": F.month("incident_time")})
        .groupBy("district", "year", "month")
        .count()
    )
    monthly = materialize_with_stats(monthly, latest=F.max("year"))
    target_year = monthly.statistics["latest"] or 1
    with_age = monthly.frame.withColumn("age", target_year - col("year"))
    # Safe to collect: one row per calendar month, regardless of incident and district counts.
    city_counts = (
        with_age.filter("age > 0").groupBy("age", "month").sum("count").collect()
    )
    history = np.zeros((max((age for age, _, _ in city_counts), default=1), 12))
    for age, month, count in city_counts:
        history[age - 1, month - 1] = count

    def monthly_counts_sql(age: int) -> str:
        return f"map_from_entries(collect_list(IF(age = {age}, struct(month, count), NULL)))"

    districts = with_age.groupBy("district").agg(
        expr(
            f"sum(IF(age > 0, count * power({YEARLY_DECAY}, age - 1), NULL)) AS recent"
        ),
        expr(f"{monthly_counts_sql(0)} AS actual"),
        expr(f"{monthly_counts_sql(1)} AS year_ago"),
    )
    factors = posexplode(lit(_monthly_factors(history).tolist())).alias(
        "index", "factor"
    )
    mean = "(recent * factor)"
    return (
        districts.filter("recent IS NOT NULL")
        .select("*", factors)
        .selectExpr(
            "district",
            f"make_date({target_year}, index + 1, 1) AS month_start",
            "coalesce(actual[index + 1], 0) AS actual_count",
            "coalesce(year_ago[index + 1], 0) AS year_ago_count",
            f"double(greatest(floor({mean} + 1 / 3 - try_divide(0.02, {mean})), 0)) AS forecast",
        )
    )


def _monthly_factors(history: np.ndarray) -> np.ndarray:
    """Estimate next year's monthly counts, divided by the decay-weighted historical total.

    `history` has a row of twelve counts per prior year, latest first. Counts are modelled as
    Poisson, with a level per month and a shared growth rate. Each year covers only the months from
    its first incident to its last, so partial years do not bias the trend or seasonality.
    """
    ages = np.arange(1, len(history) + 1)[:, None]
    weights = YEARLY_DECAY ** (ages - 1)
    weighted_counts = weights * history
    if not weighted_counts.sum():
        return np.zeros(12)
    covered = (history.cumsum(axis=1) > 0) & (
        history[:, ::-1].cumsum(axis=1)[:, ::-1] > 0
    )
    observed_months = (weights * covered).any(axis=0)
    counts = weighted_counts.sum(axis=0)[observed_months]
    growth = 0.0
    for _ in range(NEWTON_STEPS):
        log_weights = np.where(
            covered, (ages - 1) * np.log(YEARLY_DECAY) - growth * ages, -np.inf
        )
        log_exposures = np.logaddexp.reduce(log_weights[:, observed_months])
        shares = np.exp(log_weights[:, observed_months] - log_exposures)
        mean_age, mean_squared_age = (
            (shares * ages**power).sum(axis=0) for power in (1, 2)
        )
        gradient = (
            counts @ mean_age
            - (weighted_counts * ages).sum()
            - growth / GROWTH_PRIOR_STDDEV**2
        )
        growth += np.tanh(
            gradient
            / (counts @ (mean_squared_age - mean_age**2) + 1 / GROWTH_PRIOR_STDDEV**2)
        )
    levels = np.exp(np.log(counts + np.finfo(float).tiny) - log_exposures)
    forecast = np.full(12, levels.mean())
    forecast[observed_months] = levels
    return forecast / weighted_counts.sum()
