"""Incremental tables for late-arriving and corrected incidents, and stores that speed up reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode_outer, year

from pinmap.analysis import ranges
from pinmap.analysis.corrections import (
    ID,
    VERSION_COLUMNS,
    to_initial_versions,
    get_newer_versions,
)
from pinmap.analysis.records import incident_day, with_incident_time
from pinmap.jobs.outcome import Outcome
from pinmap.operators.spatial_join import ZoneGrid
from pinmap.sources.dataset import ZIP_KEY, read_incidents, read_zip_areas
from pinmap.sources.files import validate_output_path
from pinmap.sources.keyed_table import KeyedTable
from pinmap.sources.parquet import write_parquet
from pinmap.sources.scratch import materialize, materialize_with_stats


class PreparedStore:
    """Prepared incidents with all their columns, one row per incident and ZIP area.

    Incidents outside every area are stored with a null ZIP code and filtered out by `read`, so
    that a late-arriving older version is still detected as stale.
    """

    def __init__(self, path: str, zip_areas: DataFrame):
        self._table = KeyedTable(zip_areas.sparkSession, path, ID)
        self._grid = ZoneGrid(zip_areas, ["zip_code"])

    def load(self, incidents: DataFrame) -> None:
        """Overwrite the table with a full export."""
        self._table.replace(self._prepared(to_initial_versions(incidents).distinct()))

    def merge(self, updates: DataFrame) -> int:
        """Upsert the updates that are newer than the stored versions, and return their count."""
        newer = materialize_with_stats(
            get_newer_versions(
                updates, self._table.read().select(*ID, *VERSION_COLUMNS)
            )
        )
        if newer.rows:
            self._table.upsert(self._prepared(newer.frame.drop("stored")))
        return newer.rows

    def read(self) -> DataFrame:
        return self._table.read().filter("zip_code IS NOT NULL")

    def _prepared(self, incidents: DataFrame) -> DataFrame:
        tagged = self._grid.tag(incidents, "areas")
        return tagged.withColumn("zip_code", explode_outer("areas.zip_code")).drop(
            "areas"
        )


class DailyCounts:
    """Daily incident counts, maintained incrementally instead of recomputed.

    A narrow ledger table tracks each incident's version and day. It is written last, and its
    version determines which counts are committed, so a failure between the writes has no effect.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._ledger = KeyedTable(spark, f"{path}/ledger", ID)
        self._counts = KeyedTable(spark, f"{path}/counts", ["incident_day"])

    def load(self, incidents: DataFrame) -> None:
        """Rebuild the counts from a full export."""
        version = self._ledger.next_version()
        entries = materialize(self._entries(to_initial_versions(incidents)).distinct())
        counts = entries.groupBy("incident_day").agg(count("*").alias("incident_count"))
        self._counts.replace(counts, version)
        self._ledger.replace(entries, version)

    def apply(self, updates: DataFrame) -> int:
        """Adjust the daily counts for newer incident versions, and return the number applied."""
        version = self._ledger.next_version()
        newer = materialize_with_stats(
            get_newer_versions(self._entries(updates), self._ledger.read())
        )
        if newer.rows:
            increments = newer.frame.selectExpr("incident_day", "1")
            replaced = newer.frame.filter("stored IS NOT NULL")
            decrements = replaced.selectExpr("stored.incident_day", "-1")
            by_day = (
                self.read().union(increments).union(decrements).groupBy("incident_day")
            )
            counts = by_day.agg(F.sum("incident_count").alias("incident_count"))
            self._counts.replace(counts.filter("incident_count > 0"), version)
            self._ledger.upsert(newer.frame.drop("stored"), version=version)
        return newer.rows

    def read(self) -> DataFrame:
        return self._counts.read(before=self._ledger.next_version())

    @staticmethod
    def _entries(versions: DataFrame) -> DataFrame:
        return with_incident_time(versions).select(
            *ID, *VERSION_COLUMNS, incident_day()
        )


def merge_updates(
    spark: SparkSession,
    updates_path: str,
    layer_path: str,
    store_path: str,
    export_path: str = "",
    zip_key: str = ZIP_KEY,
) -> Outcome:
    """Upsert updates into stored prepared incidents, after a full load of `export_path` if given."""
    store = PreparedStore(store_path, read_zip_areas(spark, layer_path, zip_key))
    if export_path:
        store.load(read_incidents(spark, export_path))
    merged_count = store.merge(read_incidents(spark, updates_path))
    return Outcome(store.read(), figures={"merged": merged_count})


def refresh_counts(
    spark: SparkSession, updates_path: str, store_path: str, export_path: str = ""
) -> Outcome:
    """Apply updates to stored daily counts, after a full load of `export_path` if given."""
    counts = DailyCounts(spark, store_path)
    if export_path:
        counts.load(read_incidents(spark, export_path))
    applied_count = counts.apply(read_incidents(spark, updates_path))
    return Outcome(counts.read(), figures={"applied": applied_count})


def store_by_year(spark: SparkSession, input_path: str, output_path: str) -> Outcome:
    """Write incidents with parsed timestamps, partitioned by year for pruning in range reports.

    Existing output is overwritten.
    """
    validate_output_path(spark, output_path, input_path)
    incidents = with_incident_time(read_incidents(spark, input_path))
    with_year = incidents.withColumn("incident_year", year("incident_time"))
    # Rebalance so that small partitions get one file and large ones are split across several.
    rebalanced = with_year.hint("rebalance", "incident_year")
    ordered = rebalanced.sortWithinPartitions("incident_year", "incident_time")
    return Outcome(
        write_parquet(ordered, output_path, "overwrite", partition_by=["incident_year"])
    )


def summarise_ranges(
    spark: SparkSession, input_path: str, output_path: str, mode: str = "error"
) -> Outcome:
    """Write incident counts per day and grid cell, for estimating the size of any range query."""
    summary = ranges.summarize_by_cell_and_day(read_incidents(spark, input_path))
    return Outcome(write_parquet(summary, output_path, mode))


def estimate_ranges(
    spark: SparkSession, summary_path: str, requests_path: str
) -> Outcome:
    """Estimate each saved request's row count using only the stored summary."""
    summary = spark.read.parquet(summary_path)
    requests = spark.read.parquet(requests_path)
    estimates = ranges.estimate_request_counts(summary, requests)
    return Outcome(estimates, estimates.orderBy("request_id"))
