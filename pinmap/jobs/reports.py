"""Reports on stored incidents: counts per period, range queries, table diffs and ad hoc SQL."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from pinmap.analysis import calendar, density, ranges
from pinmap.functions.columns import quoted
from pinmap.functions.grid import BoundingBox
from pinmap.jobs.outcome import Outcome
from pinmap.operators.diff import set_differences
from pinmap.sources.dataset import RAW_INCIDENT_COLUMNS, read_incidents
from pinmap.sources.delimited import read_csv, write_csv, write_empty_partitions
from pinmap.sources.files import validate_output_path
from pinmap.sources.parquet import write_parquet
from pinmap.sources.scratch import materialize, materialize_with_stats
from pinmap.sources.shapefile_reader import open_layer

PERIOD_PREVIEW_ROWS = 50
REPORT_PREVIEW_ROWS = 20
DIFFERENCE_PREVIEW_ROWS = 5


def count_by_period(
    spark: SparkSession,
    input_path: str,
    unit: str,
    output_path: str,
    by_label: bool = False,
) -> Outcome:
    """Write incident counts per year, month or day as Parquet in overwrite mode.

    Periods sort chronologically, or lexicographically with `by_label` (`2015-10` before `2015-2`).
    """
    validate_output_path(spark, output_path, input_path)
    counts = calendar.period_counts(read_incidents(spark, input_path), unit)
    stored = write_parquet(
        calendar.sort_periods(counts, by_label), output_path, "overwrite"
    )
    return Outcome(
        stored, calendar.sort_periods(stored, by_label).limit(PERIOD_PREVIEW_ROWS)
    )


def export_range(
    spark: SparkSession,
    input_path: str,
    start: str,
    end: str,
    x_min: float,
    y_min: float,
    x_max: float,
    y_max: float,
    output_path: str,
    mode: str = "error",
    whole_end_day: bool = False,
) -> Outcome:
    """Export incidents within a bounding box and date range (MM/dd/yyyy, at midnight) as CSV."""
    query_range = ranges.SpaceTimeRange.parse(
        start, end, x_min, y_min, x_max, y_max, whole_end_day=whole_end_day
    )
    matches = ranges.filter_by_range(read_incidents(spark, input_path), query_range)
    write_csv(matches.selectExpr(*ranges.REPORT_COLUMNS), output_path, mode)
    report = read_csv(spark, output_path, ranges.REPORT_SCHEMA)
    return Outcome(report, report.limit(REPORT_PREVIEW_ROWS), {"total": report.count()})


def export_requests(
    spark: SparkSession,
    input_path: str,
    requests_path: str,
    output_path: str,
    mode: str = "error",
) -> Outcome:
    """Run all saved requests in one batch, writing a CSV partition `request_id=<id>` per valid one."""
    requests = spark.read.parquet(requests_path)
    matches = ranges.match_requests(read_incidents(spark, input_path), requests)
    matches = materialize(
        matches.selectExpr("request_id", *ranges.REPORT_COLUMNS, "incident_time")
    )
    rows = matches.drop("incident_time")
    # Rebalance for skew: small requests share a task, and very large ones are split across tasks.
    write_csv(rows.hint("rebalance", "request_id"), output_path, mode, ["request_id"])
    totals = materialize(ranges.summarize_request_matches(matches, requests))
    unmatched = totals.filter("incident_count = 0").select("request_id")
    write_empty_partitions(unmatched, rows.columns[1:], output_path)
    return Outcome(totals, totals.orderBy("request_id").limit(REPORT_PREVIEW_ROWS))


def report_trend(
    spark: SparkSession, report_path: str, output_path: str = "", mode: str = "error"
) -> Outcome:
    """Count an exported report's incidents per month, for a line plot."""
    trend = calendar.compute_monthly_trend(_read_report(spark, report_path))
    trend = write_parquet(trend, output_path, mode) if output_path else trend
    return Outcome(trend, trend.orderBy("position"))


def report_density(
    spark: SparkSession,
    report_path: str,
    cell_size: float,
    output_path: str = "",
    mode: str = "error",
) -> Outcome:
    """Count an exported report's incidents per grid cell, for a density plot."""
    cells = density.count_by_cell(_read_report(spark, report_path), cell_size)
    cells = write_parquet(cells, output_path, mode) if output_path else cells
    return Outcome(
        cells, cells.orderBy(desc("incident_count")).limit(REPORT_PREVIEW_ROWS)
    )


def find_extent(spark: SparkSession, input_path: str) -> Outcome:
    """Compute the spatial and temporal extent of the incidents."""
    extent = ranges.compute_extent(read_incidents(spark, input_path))
    return Outcome(extent, extent)


def compare_tables(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    left_name: str = "left",
    right_name: str = "right",
) -> Outcome:
    """Compute the symmetric set difference of two Parquet tables on the left table's columns."""
    left = spark.read.parquet(left_path)
    right = spark.read.parquet(right_path).select(*map(quoted, left.columns))
    diff = materialize_with_stats(set_differences(left, right, left_name, right_name))
    left_preview, right_preview = (
        diff.frame.filter(col("side") == name).limit(DIFFERENCE_PREVIEW_ROWS)
        for name in (left_name, right_name)
    )
    metrics = {"equal": not diff.rows, "differing_rows": diff.rows}
    return Outcome(diff.frame, left_preview.union(right_preview), metrics)


def execute_sql(
    statement: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL with `tables` as temp views. `:name` parameters are bound, never interpolated."""
    spark = next(iter(tables.values())).sparkSession
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(parameters or {}))


def run_sql(
    spark: SparkSession,
    prepared_path: str,
    layer_path: str,
    statement: str,
    *parameters: str,
    output_path: str = "",
) -> Outcome:
    """Run SQL against `prepared_incidents` and the `zip_areas` layer (shapefiles or Parquet).

    Parameters are given as name=value. The full result is written to `output_path`, if given.
    """
    table_bindings = f"prepared_incidents={prepared_path}", f"zip_areas={layer_path}"
    param_bindings = (f":{parameter}" for parameter in parameters)
    return query_tables(
        spark, statement, *table_bindings, *param_bindings, output_path=output_path
    )


def query_tables(
    spark: SparkSession, statement: str, *bindings: str, output_path: str = ""
) -> Outcome:
    """Run SQL against tables given as name=path, with parameters given as :name=value.

    Each path contains Parquet or shapefiles. A layer exposes `rings` and all its typed
    attributes, and the job metrics report its number of unreadable files.
    """
    parsed = dict(binding.split("=", 1) for binding in bindings)
    parameters = {
        name[1:]: value for name, value in parsed.items() if name.startswith(":")
    }
    layers = {
        name: open_layer(spark, path) for name, path in parsed.items() if name[0] != ":"
    }
    tables = {name: layer.polygons for name, layer in layers.items()}
    result = execute_sql(statement, tables, parameters)
    result = write_parquet(result, output_path) if output_path else result
    unreadable = {name: layer.unreadable_files for name, layer in layers.items()}
    return Outcome(
        result, result.limit(REPORT_PREVIEW_ROWS), {"unreadable_files": unreadable}
    )


def plan_patrols(
    spark: SparkSession,
    input_path: str,
    x_min: float,
    y_min: float,
    x_max: float,
    y_max: float,
    output_path: str,
    cell_size: float = 1 / 128,
    cells: int = 100,
    mode: str = "error",
) -> Outcome:
    """Write each month's top cells by incidents in the preceding year, and report hit rates."""
    incidents = read_incidents(spark, input_path)
    bbox = BoundingBox(x_min, y_min, x_max, y_max)
    counts = materialize(density.count_by_month_and_cell(incidents, bbox, cell_size))
    top_cells = write_parquet(density.patrol_cells(counts, cells), output_path, mode)
    hit_rates = density.compute_hit_rates(counts, top_cells)
    return Outcome(hit_rates, hit_rates.orderBy("month_start"))


def _read_report(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, ranges.REPORT_SCHEMA).withColumnsRenamed(
        RAW_INCIDENT_COLUMNS
    )
