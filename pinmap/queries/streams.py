"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from pinmap.jobs.arrests import train_classifier
from pinmap.queries import definitions as sql
from pinmap.queries.inputs import stage_text_files
from pinmap.queries.keywords import KEYWORD
from pinmap.sources.dataset import table_path
from pinmap.sources.keyed_table import KeyedTable
from pinmap.sources.scratch import new_scratch_path
from pinmap.streaming import incidents, posts


def stream_prepare_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw incident files and enrich the records with ZIP codes."""
    source = stage_text_files(spark, data_dir, "incident_lines")
    output = new_scratch_path(spark, "prepared")
    zip_areas_path = table_path(data_dir, "zip_areas")
    incidents.prepare_arrivals(
        spark, source, zip_areas_path, output, "zip_code"
    ).awaitTermination()
    return spark.read.parquet(output).select(
        "ID", "CaseNumber", "Date", "PrimaryType", "ZIPCode"
    )


PREPARED_ARRIVALS_SQL = f"""
    WITH lines AS (
        SELECT *, {sql.parse_decimal(sql.field("x"))} AS x, {sql.parse_decimal(sql.field("y"))} AS y
        FROM {sql.DATA_LINES})
    SELECT {sql.integer(sql.field("ID"))} AS ID, {sql.field("CaseNumber")} AS CaseNumber,
        {sql.field("Date")} AS Date, {sql.field("PrimaryType")} AS PrimaryType, zip_code AS ZIPCode
    FROM lines JOIN {sql.point_in_polygon("lines", "zip_areas", "zip_code")} USING (x, y)"""


def stream_zip_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents and arrests per ZIP area and day, including all late-arriving records."""
    source = table_path(data_dir, "incidents")
    output = new_scratch_path(spark, "zip-days")
    zip_areas_path = table_path(data_dir, "zip_areas")
    incidents.count_zip_days(
        spark, source, zip_areas_path, output, "zip_code"
    ).awaitTermination()
    return KeyedTable(spark, output, incidents.ZIP_DAY_KEY).read()


ZIP_DAYS_SQL = f"""
    SELECT zip_code, t::DATE AS incident_day, count(*) AS incident_count,
        count(*) FILTER (arrest = 'true') AS arrest_count
    FROM {sql.PREPARED_INCIDENTS} WHERE t IS NOT NULL GROUP BY ALL"""


def stream_keyword_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts containing the keyword "love" per county over seven-day sliding windows."""
    source = table_path(data_dir, "posts")
    output = new_scratch_path(spark, "keyword-windows")
    counties_path = table_path(data_dir, "counties")
    posts.track_keyword(
        spark, source, KEYWORD, counties_path, output, "geoid"
    ).awaitTermination()
    return KeyedTable(spark, output, posts.WINDOW_KEY).read()


KEYWORD_WINDOWS_SQL = f"""
    SELECT geoid, window_start, count(DISTINCT post_id) AS post_count
    FROM (
        SELECT *, t::DATE - unnest(range(7))::INT AS window_start
        FROM {sql.COUNTY_POSTS} WHERE t IS NOT NULL AND list_contains(words, 'love'))
    GROUP BY ALL"""


def stream_latest_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each incident in the update stream."""
    source = table_path(data_dir, "incident_updates")
    output = new_scratch_path(spark, "latest")
    incidents.keep_latest_versions(spark, source, output).awaitTermination()
    columns = (
        "change_id",
        "updated_on",
        "date_text",
        "primary_type",
        "arrest",
        "version_count",
    )
    return (
        KeyedTable(spark, output, incidents.INCIDENT_KEY)
        .read()
        .select("incident_id", *columns)
    )


LATEST_VERSIONS_SQL = """
    SELECT incident_id, change_id, updated_on, date_text, primary_type, arrest,
        count(DISTINCT change_id) OVER (PARTITION BY incident_id) AS version_count
    FROM incident_updates
    QUALIFY row_number() OVER (
        PARTITION BY incident_id ORDER BY updated_on DESC, change_id DESC) = 1"""


def stream_range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per incoming incident and matching report request."""
    source = table_path(data_dir, "incidents")
    output = new_scratch_path(spark, "alerts")
    requests_path = table_path(data_dir, "report_requests")
    incidents.raise_range_alerts(
        spark, source, requests_path, output
    ).awaitTermination()
    return spark.read.parquet(output)


RANGE_ALERTS_SQL = f"""
    SELECT DISTINCT request_id, incident_id, case_number, t AS incident_time
    FROM {sql.REQUESTS} JOIN {sql.INCIDENTS_WITH_TIME} ON {sql.IN_REQUEST}"""


def stream_block_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts by sessionizing incidents per street block with a maximum gap of 24 hours."""
    source = table_path(data_dir, "incidents")
    output = new_scratch_path(spark, "block-runs")
    incidents.track_block_runs(spark, source, output).awaitTermination()
    return incidents.read_bursts(spark, output)


BLOCK_BURSTS_SQL = f"""
    WITH steps AS (
        SELECT *,
            t > lag(t) OVER (PARTITION BY street_block ORDER BY t) + INTERVAL 24 HOURS AS breaks
        FROM (SELECT DISTINCT incident_id, street_block, t FROM {sql.INCIDENTS_WITH_TIME})
        WHERE t IS NOT NULL AND street_block IS NOT NULL)
    SELECT street_block, min(t) AS first_time, max(t) AS last_time, count(*) AS incident_count
    FROM (
        SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY street_block ORDER BY t) AS run
        FROM steps)
    GROUP BY street_block, run HAVING count(*) > 1"""


def stream_arrest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an arrest classifier on the base snapshot, then score the update stream."""
    model_path = new_scratch_path(spark, "classifier")
    output = new_scratch_path(spark, "scores")
    train_classifier(spark, table_path(data_dir, "incidents"), model_path)
    source = table_path(data_dir, "incident_updates")
    incidents.score_arrivals(spark, source, model_path, output).awaitTermination()
    return spark.read.parquet(output)
