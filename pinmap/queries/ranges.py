"""Queries on date ranges and bounding boxes."""

from pyspark.sql import DataFrame, SparkSession

from pinmap.analysis import ranges
from pinmap.jobs import reports, stores
from pinmap.jobs.outcome import Outcome
from pinmap.queries import definitions as sql
from pinmap.sources.dataset import read_table, table_path
from pinmap.sources.scratch import new_scratch_path

# Downtown report parameters: start date, end date, x_min, y_min, x_max, y_max.
DOWNTOWN_2018_2019 = ("01/01/2018", "12/31/2019", -87.875, 41.625, -87.625, 41.875)
PLOT_CELL_SIZE = 1 / 256

_DOWNTOWN_SQL = f"""(
    FROM {sql.INCIDENTS_WITH_TIME} WHERE t BETWEEN TIMESTAMP '2018-01-01' AND TIMESTAMP '2019-12-31'
        AND x BETWEEN -87.875 AND -87.625 AND y BETWEEN 41.625 AND 41.875)"""


def range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the downtown report to CSV and read it back."""
    return _export_downtown_range(
        spark, data_dir, new_scratch_path(spark, "report")
    ).table


RANGE_REPORT_SQL = (
    f"SELECT x, y, case_number AS CaseNumber, date_text AS Date FROM {_DOWNTOWN_SQL}"
)


def report_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the downtown report and count its incidents per month."""
    report_dir = new_scratch_path(spark, "report")
    _export_downtown_range(spark, data_dir, report_dir)
    return reports.report_trend(spark, report_dir).table


REPORT_TREND_SQL = f"""
    SELECT strftime(t, '%Y-%m') AS month_label, count(*) AS incident_count,
        row_number() OVER (ORDER BY min(t))::INT AS position
    FROM {_DOWNTOWN_SQL} GROUP BY 1"""


def report_location_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the downtown report and count its incidents per grid cell."""
    report_dir = new_scratch_path(spark, "report")
    _export_downtown_range(spark, data_dir, report_dir)
    return reports.report_density(spark, report_dir, PLOT_CELL_SIZE).table


REPORT_DENSITY_SQL = f"""
    SELECT floor(x * 256)::BIGINT AS cell_x, floor(y * 256)::BIGINT AS cell_y,
        count(*) AS incident_count
    FROM {_DOWNTOWN_SQL} GROUP BY ALL"""


def incident_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box and time range of all incidents."""
    return reports.find_extent(spark, table_path(data_dir, "incidents")).table


EXTENT_SQL = f"""
    SELECT min(x) FILTER (isfinite(x)) AS minX, max(x) FILTER (isfinite(x)) AS maxX,
        min(y) FILTER (isfinite(y)) AS minY, max(y) FILTER (isfinite(y)) AS maxY,
        min(t) AS minDate, max(t) AS maxDate, count(*) AS row_count
    FROM {sql.INCIDENTS_WITH_TIME}"""


def approx_district_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each district's centre and its 1st to 99th percentile bounding box."""
    return ranges.compute_robust_extents(
        read_table(spark, data_dir, "incidents"), "district"
    )


def partition_incident_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write incidents partitioned by year and return each partition's counts and extent."""
    output = new_scratch_path(spark, "yearly-store")
    partitioned_incidents = stores.store_by_year(
        spark, table_path(data_dir, "incidents"), output
    ).table
    return ranges.compute_yearly_extents(partitioned_incidents)


YEARLY_EXTENTS_SQL = f"""
    SELECT year(t)::INT AS incident_year, count(*) AS row_count,
        count(*) FILTER (ok) AS point_count,
        min(x) FILTER (ok) AS min_x, max(x) FILTER (ok) AS max_x,
        min(y) FILTER (ok) AS min_y, max(y) FILTER (ok) AS max_y,
        min(t) AS first_time, max(t) AS last_time
    FROM (SELECT *, {sql.HAS_COORDINATES} AS ok FROM {sql.INCIDENTS_WITH_TIME}) GROUP BY 1"""


def batch_range_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all requested reports and return each request's incident count and time range."""
    incidents_path, requests_path = (
        table_path(data_dir, name) for name in ("incidents", "report_requests")
    )
    output = new_scratch_path(spark, "reports")
    return reports.export_requests(spark, incidents_path, requests_path, output).table


REQUEST_TOTALS_SQL = f"""
    SELECT request_id, is_valid, IF(is_valid, count(t), NULL) AS incident_count,
        min(t) AS first_time, max(t) AS last_time
    FROM {sql.REQUESTS} LEFT JOIN {sql.INCIDENTS_WITH_TIME} ON {sql.IN_REQUEST} GROUP BY request_id, is_valid"""


def approx_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the incident count for each valid report request from a precomputed summary."""
    summary_path = new_scratch_path(spark, "range-summary")
    stores.summarise_ranges(spark, table_path(data_dir, "incidents"), summary_path)
    return stores.estimate_ranges(
        spark, summary_path, table_path(data_dir, "report_requests")
    ).table


def _export_downtown_range(spark: SparkSession, data_dir: str, folder: str) -> Outcome:
    incidents_path = table_path(data_dir, "incidents")
    return reports.export_range(spark, incidents_path, *DOWNTOWN_2018_2019, folder)
