"""Queries on the temporal distribution of incidents."""

from pyspark.sql import DataFrame, SparkSession

from pinmap.analysis import calendar
from pinmap.functions.periods import parse_period_label
from pinmap.jobs.reports import count_by_period
from pinmap.ml.forecast import forecast_holdout_year
from pinmap.operators.ranking import with_global_row_number
from pinmap.queries import definitions as sql
from pinmap.sources.dataset import read_table, table_path
from pinmap.sources.scratch import new_scratch_path


def incidents_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yearly incident counts and return them with chronological row numbers."""
    return with_global_row_number(
        _write_period_counts(spark, data_dir, "year"), ["TimePeriod"], "position"
    )


YEARLY_COUNTS_SQL = f"""
    SELECT year(t)::INT AS TimePeriod, count(*) AS CrimeCount,
        row_number() OVER (ORDER BY min(t) NULLS FIRST)::INT AS position
    FROM {sql.INCIDENTS_WITH_TIME} GROUP BY 1"""


def incidents_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly incident counts and return them numbered in label and calendar order."""
    return _with_label_and_calendar_positions(
        _write_period_counts(spark, data_dir, "month")
    )


def incidents_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily incident counts and return them numbered in label and calendar order."""
    return _with_label_and_calendar_positions(
        _write_period_counts(spark, data_dir, "day")
    )


def _period_counts_sql(label_expr: str) -> str:
    return f"""
        SELECT {label_expr} AS TimePeriod, count(*) AS CrimeCount,
            row_number() OVER (ORDER BY TimePeriod NULLS FIRST)::INT AS label_position,
            row_number() OVER (ORDER BY min(t) NULLS FIRST)::INT AS calendar_position
        FROM {sql.INCIDENTS_WITH_TIME} GROUP BY 1"""


MONTHLY_COUNTS_SQL = _period_counts_sql("year(t) || '-' || month(t)")
DAILY_COUNTS_SQL = _period_counts_sql("year(t) || '-' || month(t) || '-' || day(t)")


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each offense type by weekday and hour."""
    return calendar.compute_weekday_hour_shares(
        read_table(spark, data_dir, "incidents")
    )


WEEKDAY_HOUR_SHARES_SQL = f"""
    SELECT primary_type, isodow(t)::INT AS weekday, hour(t)::INT AS hour_of_day,
        count(*) AS incident_count,
        count(*) / sum(count(*)) OVER (PARTITION BY primary_type) AS share
    FROM {sql.INCIDENTS_WITH_TIME} WHERE t IS NOT NULL GROUP BY 1, 2, 3"""


def district_daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a district's count is at least three times its prior 28-day mean."""
    return calendar.detect_daily_spikes(read_table(spark, data_dir, "incidents"))


DAILY_SPIKES_SQL = f"""
    WITH daily AS (
        SELECT district, t::DATE AS incident_day, count(*) AS incident_count
        FROM {sql.INCIDENTS_WITH_TIME} WHERE t IS NOT NULL AND district IS NOT NULL GROUP BY ALL)
    SELECT *, (
        SELECT coalesce(sum(e.incident_count), 0)::BIGINT FROM daily e
        WHERE e.district = d.district AND d.incident_day - e.incident_day BETWEEN 1 AND 28
    ) AS prior_count
    FROM daily d
    WHERE incident_count >= 3 AND 28 * incident_count >= 3 * prior_count
        AND incident_day - (SELECT min(incident_day) FROM daily) >= 28"""


def district_month_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each district's monthly counts for the latest year from the preceding years."""
    return forecast_holdout_year(read_table(spark, data_dir, "incidents"))


def _write_period_counts(spark: SparkSession, data_dir: str, unit: str) -> DataFrame:
    output_path = new_scratch_path(spark, "series")
    return count_by_period(
        spark, table_path(data_dir, "incidents"), unit, output_path
    ).table


def _with_label_and_calendar_positions(counts_df: DataFrame) -> DataFrame:
    ranked_df = with_global_row_number(counts_df, ["TimePeriod"], "label_position")
    return with_global_row_number(
        ranked_df, [parse_period_label("TimePeriod")], "calendar_position"
    )
