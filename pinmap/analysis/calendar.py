"""Time series analysis of incidents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit, unix_date, weekday

from pinmap.analysis.records import (
    filter_dated_incidents,
    incident_day,
    with_incident_time,
)
from pinmap.functions import periods
from pinmap.functions.columns import zero_if_null
from pinmap.operators.ranking import with_global_row_number
from pinmap.sources.scratch import materialize, materialize_with_stats


def period_counts(incidents: DataFrame, unit: str) -> DataFrame:
    """Return `CrimeCount` per `TimePeriod` (year, month or day; null for unparseable times)."""
    unit = periods.period_unit(unit)
    start = periods.period_start("incident_time", unit).alias("start")
    counts = (
        with_incident_time(incidents)
        .groupBy(start)
        .agg(F.count("*").alias("CrimeCount"))
    )
    return counts.select(
        periods.period_label("start", unit).alias("TimePeriod"), "CrimeCount"
    )


def sort_periods(counts: DataFrame, by_label: bool = False) -> DataFrame:
    """Sort period counts chronologically or by label, with nulls first."""
    return counts.orderBy(
        "TimePeriod" if by_label else periods.parse_period_label("TimePeriod")
    )


def compute_monthly_trend(incidents: DataFrame) -> DataFrame:
    """Count incidents per non-empty `yyyy-MM` month and add its chronological `position`."""
    month = periods.period_start("incident_time", "month").alias("month")
    counts = (
        filter_dated_incidents(incidents)
        .groupBy(month)
        .agg(F.count("*").alias("incident_count"))
    )
    labelled_counts = counts.select(
        periods.month_label("month").alias("month_label"), "incident_count"
    )
    return with_global_row_number(
        materialize(labelled_counts), ["month_label"], "position"
    )


def compute_weekday_hour_shares(incidents: DataFrame) -> DataFrame:
    """Compute each offense type's distribution by weekday (Monday is 1) and hour."""
    counts = (
        filter_dated_incidents(incidents)
        .groupBy(
            "primary_type",
            (weekday("incident_time") + 1).alias("weekday"),
            hour("incident_time").alias("hour_of_day"),
        )
        .agg(F.count("*").alias("incident_count"))
    )
    type_total = F.sum("incident_count").over(Window.partitionBy("primary_type"))
    return counts.withColumn("share", col("incident_count") / type_total)


def detect_daily_spikes(
    incidents: DataFrame, history_days: int = 28, factor: int = 3, min_count: int = 3
) -> DataFrame:
    """Find days when a district's count is at least `factor` times its trailing daily mean.

    Days whose lookback window starts before the first day of data are excluded.
    """
    daily_counts = (
        filter_dated_incidents(incidents.filter("district IS NOT NULL"))
        .groupBy("district", incident_day())
        .agg(F.count("*").alias("incident_count"))
    )
    day = unix_date("incident_day")
    count = col("incident_count")
    daily_counts = materialize_with_stats(daily_counts, first_day=F.min(day))
    lookback_window = (
        Window.partitionBy("district").orderBy(day).rangeBetween(-history_days, -1)
    )
    return (
        daily_counts.frame.withColumn(
            "prior_count", zero_if_null(F.sum(count).over(lookback_window))
        )
        .filter(
            (count >= min_count) & (history_days * count >= factor * col("prior_count"))
        )
        .filter(day - history_days >= lit(daily_counts.statistics["first_day"]))
    )
