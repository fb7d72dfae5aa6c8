"""Queries that compare or merge the base incident snapshot with incremental updates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinmap.analysis.corrections import (
    count_corrections_by_column,
    build_version_history,
    get_versions_as_of,
)
from pinmap.jobs.reports import compare_tables
from pinmap.jobs.stores import DailyCounts, merge_updates
from pinmap.queries import definitions as sql
from pinmap.sources.dataset import read_tables, table_path
from pinmap.sources.scratch import new_scratch_path

TABLES = ("incidents", "incident_updates")
AS_OF_TIME = datetime(2022, 1, 1)

_CURRENT_SQL = """(
    FROM (FROM incidents UNION ALL BY NAME FROM incident_updates)
    QUALIFY row_number() OVER (
        PARTITION BY incident_id ORDER BY updated_on DESC NULLS LAST, change_id DESC NULLS LAST
    ) = 1)"""


def incident_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct records found only in the base snapshot or only in the updates."""
    return compare_tables(
        spark, *(table_path(data_dir, name) for name in TABLES), *TABLES
    ).table


TABLE_DIFFERENCES_SQL = """
    WITH updates AS (SELECT * EXCLUDE (change_id) FROM incident_updates)
    SELECT 'incidents' AS side, * FROM (FROM incidents EXCEPT FROM updates)
    UNION ALL SELECT 'incident_updates', * FROM (FROM updates EXCEPT FROM incidents)"""


def merge_incident_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all updates into the prepared incident store and return the result."""
    snapshot_path, updates_path, zip_areas_path = (
        table_path(data_dir, name) for name in (*TABLES, "zip_areas")
    )
    store_path = new_scratch_path(spark, "prepared-store")
    return merge_updates(
        spark,
        updates_path,
        zip_areas_path,
        store_path,
        snapshot_path,
        zip_key="zip_code",
    ).table.select(
        "incident_id",
        "zip_code",
        "change_id",
        "date_text",
        "primary_type",
        "arrest",
        "updated_on",
    )


MERGED_INCIDENTS_SQL = f"""
    SELECT incident_id, zip_code, change_id, date_text, primary_type, arrest, updated_on
    FROM {_CURRENT_SQL} JOIN {sql.point_in_polygon(_CURRENT_SQL, "zip_areas", "zip_code")} USING (x, y)"""


def refresh_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily counts before and after applying the updates."""
    snapshot, updates = read_tables(spark, data_dir, *TABLES)
    daily_counts = DailyCounts(spark, new_scratch_path(spark, "daily-counts"))
    daily_counts.load(snapshot)
    counts_before = daily_counts.read().selectExpr(
        "incident_day", "incident_count AS before", "0L AS after"
    )
    daily_counts.apply(updates)
    counts_after = daily_counts.read().selectExpr(
        "incident_day", "0L", "incident_count"
    )
    by_day = counts_before.union(counts_after).groupBy("incident_day")
    return by_day.agg(
        F.sum("before").alias("count_before"), F.sum("after").alias("count_after")
    )


REFRESHED_COUNTS_SQL = f"""
    SELECT {sql.incident_time("date_text")}::DATE AS incident_day,
        count(*) FILTER (NOT refreshed) AS count_before, count(*) FILTER (refreshed) AS count_after
    FROM (
        SELECT DISTINCT incident_id, date_text, false AS refreshed FROM incidents
        UNION ALL SELECT incident_id, date_text, true FROM {_CURRENT_SQL})
    GROUP BY 1"""


def incident_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each incident with its validity interval (SCD Type 2)."""
    return build_version_history(*read_tables(spark, data_dir, *TABLES))


VERSION_SPANS_SQL = """
    SELECT incident_id, (row_number() OVER in_order)::INT AS version_no, change_id,
        updated_on AS valid_from, lead(updated_on) OVER in_order AS valid_until,
        lead(false, 1, true) OVER in_order AS is_current,
        * EXCLUDE (incident_id, change_id, updated_on)
    FROM (FROM incidents UNION BY NAME FROM incident_updates)
    WINDOW in_order AS (
        PARTITION BY incident_id ORDER BY updated_on NULLS FIRST, change_id NULLS FIRST)"""


def incidents_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents as of the start of 2022, to reproduce a report run on that date."""
    return get_versions_as_of(*read_tables(spark, data_dir, *TABLES), AS_OF_TIME)


AS_OF_SNAPSHOT_SQL = f"""
    FROM (FROM incidents UNION ALL BY NAME FROM incident_updates)
    WHERE coalesce(updated_on <= TIMESTAMP '{AS_OF_TIME}', true)
    QUALIFY row_number() OVER (
        PARTITION BY incident_id ORDER BY updated_on DESC NULLS LAST, change_id DESC NULLS LAST
    ) = 1"""


def incident_correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each column of the base snapshot, count the incidents whose value the updates changed."""
    return count_corrections_by_column(*read_tables(spark, data_dir, *TABLES))


def _unpivot_sql(table: str) -> str:
    return f"""(
        FROM (SELECT DISTINCT incident_id, COLUMNS(* EXCLUDE incident_id)::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (
            v FOR column_name IN (COLUMNS(* EXCLUDE (incident_id, updated_on)))))"""


CORRECTED_COLUMNS_SQL = f"""
    SELECT column_name, count(*) FILTER (was.v IS DISTINCT FROM now.v) AS changed_count,
        count(now.v) FILTER (was.v IS NULL) AS filled_count,
        count(was.v) FILTER (now.v IS NULL) AS cleared_count
    FROM {_unpivot_sql("incidents")} was
    JOIN {_unpivot_sql(_CURRENT_SQL)} now USING (incident_id, column_name) GROUP BY column_name"""
