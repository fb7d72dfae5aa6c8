"""Streaming jobs for incident files and corrections. Each job resumes from its checkpoint."""

import operator
from functools import reduce
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnull,
    lag,
    lead,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from pinmap.analysis.corrections import VERSION_COLUMNS
from pinmap.analysis.ranges import match_requests
from pinmap.analysis.records import filter_dated_incidents, incident_day, is_arrest
from pinmap.analysis.zones import with_zip_code
from pinmap.functions.columns import quoted
from pinmap.functions.periods import period_start
from pinmap.ml.classifier import ArrestClassifier
from pinmap.ml.experiments import with_prediction
from pinmap.ml.features import TEXT_COLUMNS
from pinmap.operators.diff import set_differences
from pinmap.operators.joins import HOT_KEY_SAMPLE_FRACTION, lookup_join, task_count
from pinmap.operators.spatial_join import ZoneGrid
from pinmap.sources.dataset import (
    RAW_INCIDENT_COLUMNS,
    RAW_INCIDENT_TYPES,
    ZIP_KEY,
    read_zip_areas,
)
from pinmap.sources.delimited import to_file_lines, parse_lines, cast_columns
from pinmap.sources.keyed_table import KeyedTable
from pinmap.sources.scratch import Measured, materialize, materialize_with_stats
from pinmap.streaming.runner import (
    TriggerConfig,
    append_batches,
    append_stream,
    read_parquet_stream,
    upsert_stream,
    with_chunk_id,
    deduplicate_stream,
)

ZIP_DAY_KEY = ("zip_code", "incident_day")
INCIDENT_KEY = ("incident_id",)
RUN_KEY = ("street_block", "first_time")
MAX_RUN_GAP = "INTERVAL 24 HOURS"
# Maximum number of date ranges per batch to push down when scanning the stored runs.
MAX_SCAN_RANGES = 16


def prepare_arrivals(
    spark: SparkSession,
    input_path: str,
    layer_path: str,
    output_path: str,
    zip_key: str = ZIP_KEY,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Append new raw files to a Parquet table, keeping all columns and adding `ZIPCode`.

    Each file's own header is used to map its fields to the declared columns.
    """
    grid = ZoneGrid(read_zip_areas(spark, layer_path, zip_key), ["zip_code"])

    def transform_batch(lines: DataFrame) -> DataFrame:
        typed_df = cast_columns(
            parse_lines(lines, names=list(RAW_INCIDENT_COLUMNS)), RAW_INCIDENT_TYPES
        )
        return grid.join(typed_df).withColumnRenamed("zip_code", "ZIPCode")

    stream_df = to_file_lines(pace.reader(spark).text(input_path))
    return append_batches(stream_df, transform_batch, output_path, pace)


def count_zip_days(
    spark: SparkSession,
    input_path: str,
    layer_path: str,
    output_path: str,
    zip_key: str = ZIP_KEY,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Upsert daily incident and arrest counts per ZIP area into a table keyed by `ZIP_DAY_KEY`."""
    zip_areas = read_zip_areas(spark, layer_path, zip_key)
    stream_df = read_parquet_stream(
        spark, input_path, pace, "x", "y", "date_text", "arrest"
    )
    counts = (
        with_zip_code(filter_dated_incidents(stream_df), zip_areas)
        .groupBy("zip_code", incident_day())
        .agg(
            count("*").alias("incident_count"),
            count_if(is_arrest()).alias("arrest_count"),
        )
    )
    return upsert_stream(counts, output_path, ZIP_DAY_KEY, pace)


def keep_latest_versions(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Upsert each incident's latest record and `version_count`, keyed by `INCIDENT_KEY`.

    Duplicates affect the count but not which record is latest, so deduplication runs on the IDs
    alone and full records bypass those two shuffles.
    """
    stream_df = read_parquet_stream(spark, input_path, pace)
    payload_cols = (
        quoted(name)
        for name in stream_df.columns
        if name not in (*INCIDENT_KEY, *VERSION_COLUMNS)
    )
    # Version columns come first, so the maximum struct is the latest record.
    record = struct(*VERSION_COLUMNS, *payload_cols)
    # Rows with a null change_id count as one change but may differ, so keep their full record.
    null_id_record = when(isnull("change_id"), record).alias("record")
    changes = with_chunk_id(stream_df)
    deduped_df = deduplicate_stream(
        changes.select(*INCIDENT_KEY, "change_id", null_id_record), "change_id"
    )
    changes_with_id = changes.filter("change_id IS NOT NULL").repartition(
        *INCIDENT_KEY, "_piece"
    )
    latest_df = (
        deduped_df.select(*INCIDENT_KEY, "record", lit(True).alias("is_fresh"))
        .union(changes_with_id.select(*INCIDENT_KEY, record, lit(False)))
        .groupBy(*INCIDENT_KEY)
        .agg(
            F.max("record").alias("record"), count_if("is_fresh").alias("version_count")
        )
        .filter("version_count > 0")
        .select(*INCIDENT_KEY, "record.*", "version_count")
        .select(*map(quoted, stream_df.columns), "version_count")
    )
    return upsert_stream(latest_df, output_path, INCIDENT_KEY, pace)


def raise_range_alerts(
    spark: SparkSession,
    input_path: str,
    requests_path: str,
    output_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Append one alert for each match between a saved range request and an incident.

    The state store holds only the IDs of matching incidents, rather than all IDs or all alerts.
    """
    required_cols = ("incident_id", "case_number", "date_text", "x", "y")
    stream_df = read_parquet_stream(spark, input_path, pace, *required_cols)
    requests = spark.read.parquet(requests_path)
    matched_incidents = (
        match_requests(stream_df, requests)
        .select(*required_cols, "incident_time")
        .drop("date_text")
    )
    matches = match_requests(
        deduplicate_stream(matched_incidents, "incident_id"), requests
    )
    alerts = matches.select("request_id", "incident_id", "case_number", "incident_time")
    return append_stream(alerts, output_path, pace)


def score_arrivals(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Score updates with the saved classifier and append one prediction per `change_id`."""
    stream_df = read_parquet_stream(
        spark, input_path, pace, "change_id", "incident_id", *TEXT_COLUMNS
    )
    scored_df = ArrestClassifier.load(model_path).score(
        deduplicate_stream(stream_df, "change_id")
    )
    predictions = with_prediction(
        scored_df.select("change_id", "incident_id", "probability")
    )
    return append_stream(predictions, output_path, pace)


def track_block_runs(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Sessionize each block's incidents into runs and upsert them, keyed by `RUN_KEY`.

    Consecutive incidents in a run are at most 24 hours apart. Single-incident runs are also
    stored, since late data may extend or merge them. Runs are written in time order so that each
    batch reads only the files near its own dates.
    """
    stream_df = read_parquet_stream(
        spark, input_path, pace, "incident_id", "street_block", "date_text"
    )
    valid_df = filter_dated_incidents(
        stream_df.filter("street_block IS NOT NULL")
    ).drop("date_text")
    deduped_df = deduplicate_stream(valid_df, "incident_id")
    return upsert_stream(deduped_df, output_path, RUN_KEY, pace, _merge_runs)


def read_bursts(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored runs that contain at least two incidents."""
    runs = KeyedTable(spark, path, RUN_KEY).read()
    return runs.filter("incident_count > 1").drop("first_day", "last_day")


def _runs_near(stored: DataFrame, days: Measured) -> DataFrame:
    """Return the stored runs that a batch from `_build_daily_runs` could extend or merge."""
    time_bounds = days.frame.groupBy("street_block").agg(
        expr(f"min(first_time) - {MAX_RUN_GAP} AS since"),
        expr(f"max(last_time) + {MAX_RUN_GAP} AS until"),
    )
    candidates = lookup_join(
        stored.filter(_build_day_range_filter(days.statistics["days"])),
        time_bounds,
        ["street_block"],
    )
    return candidates.filter("last_time >= since AND first_time <= until").select(
        days.frame.columns
    )


def _build_day_range_filter(days: list[int]) -> Column:
    """Build a Parquet pushdown predicate that keeps all runs within one day of any of `days`."""
    days = sorted(days) or [0]
    gaps = sorted(
        nlargest(MAX_SCAN_RANGES - 1, pairwise(days), key=lambda gap: gap[1] - gap[0])
    )
    bounds = [days[0], *(day for gap in gaps for day in gap), days[-1]]
    predicates = (
        (col("last_day") >= start - 1) & (col("first_day") <= end + 1)
        for start, end in zip(bounds[0::2], bounds[1::2])
    )
    return reduce(operator.or_, predicates)


def _merge_runs(table: KeyedTable, batch: DataFrame, version: int) -> None:
    daily_runs = _build_daily_runs(batch)
    if not table.next_version():
        table.replace(_build_initial_runs(daily_runs.frame), version)
        return
    existing_runs = materialize(_runs_near(table.read(), daily_runs))
    merged_runs = _merge_adjacent_runs(existing_runs.union(daily_runs.frame))
    changes = materialize(set_differences(merged_runs, existing_runs, "new", "old"))
    new_runs, stale_runs = (
        changes.filter(col("side") == side).drop("side") for side in ("new", "old")
    )
    table.upsert(
        _range_partition_by_time(new_runs), removed_keys=stale_runs, version=version
    )


def _build_daily_runs(batch: DataFrame) -> Measured:
    """Convert a batch into runs that each fall within a single block and day.

    Skewed blocks are pre-aggregated to one run per day, capping their rows at the number of days.
    Other blocks rarely have two incidents in a day, so they skip the aggregation shuffle and
    each incident becomes its own run.
    """
    incidents = batch.select("street_block", "incident_time")
    incidents = materialize_with_stats(
        incidents, days=collect_set(_epoch_day("incident_time"))
    )
    skewed_blocks = _find_skewed_blocks(incidents)
    is_skewed = col("street_block").isin(skewed_blocks)
    singleton_runs = incidents.frame.filter(~is_skewed).selectExpr(
        "street_block",
        "incident_time AS first_time",
        "incident_time AS last_time",
        "1L AS incident_count",
    )
    daily_runs = incidents.frame.filter(is_skewed).groupBy(
        "street_block", incident_day()
    )
    daily_runs = daily_runs.agg(
        F.min("incident_time"), F.max("incident_time"), count("*")
    )
    return incidents.reshaped(
        singleton_runs.union(daily_runs.drop("incident_day"))
        if skewed_blocks
        else singleton_runs
    )


def _find_skewed_blocks(incidents: Measured) -> list[str]:
    """Return blocks with over a quarter of the average rows per task (at most about four per task).

    Sampling only affects how the work is distributed; every incident is still counted.
    """
    threshold = max(
        1, incidents.rows * HOT_KEY_SAMPLE_FRACTION / (4 * task_count(incidents.frame))
    )
    counts = (
        incidents.frame.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy("street_block")
        .count()
    )
    return [block for block, _ in counts.filter(col("count") > threshold).collect()]


def _build_initial_runs(days: DataFrame) -> DataFrame:
    """Build the runs for a new table, merging them in the shuffle that partitions them by month.

    Only runs that touch the first or last day of a month can cross a month boundary, so only
    those are shuffled again.
    """
    runs_with_month = days.withColumn("month", period_start("first_time", "month"))
    runs = materialize(
        _merge_adjacent_runs(
            runs_with_month.repartitionByRange("month", "street_block"), "month"
        )
    )
    at_month_boundary = expr(
        "day(first_time) = 1 OR date(last_time) = last_day(last_time)"
    )
    boundary_runs = _range_partition_by_time(
        _merge_adjacent_runs(runs.filter(at_month_boundary))
    )
    return _sort_and_add_day_columns(runs.filter(~at_month_boundary)).union(
        boundary_runs
    )


def _range_partition_by_time(runs: DataFrame) -> DataFrame:
    return _sort_and_add_day_columns(
        runs.repartitionByRange("first_time", "street_block")
    )


def _sort_and_add_day_columns(runs: DataFrame) -> DataFrame:
    day_cols = {
        f"{prefix}_day": _epoch_day(f"{prefix}_time") for prefix in ("first", "last")
    }
    return runs.sortWithinPartitions("first_time").withColumns(day_cols)


def _epoch_day(timestamp_col: str) -> Column:
    return unix_date(col(timestamp_col).cast("date"))


def _merge_adjacent_runs(runs: DataFrame, *partition_cols: str) -> DataFrame:
    """Merge each block's runs that overlap or are at most 24 hours apart.

    Runs with different `partition_cols` values are not merged. Each merged run is derived from
    the running aggregates at its last row and at the previous run's last row, so a task only
    needs to buffer a single sort.
    """
    block_window = Window.partitionBy(*partition_cols, "street_block").orderBy(
        "first_time"
    )
    cumulative_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    window_cols = {
        "earliest": F.min("first_time").over(cumulative_window),
        "reached": F.max("last_time").over(cumulative_window),
        "total": F.sum("incident_count").over(cumulative_window),
        "next_time": lead("first_time").over(block_window),
    }
    run_ends = runs.withColumns(window_cols).filter(
        f"next_time IS NULL OR next_time - reached > {MAX_RUN_GAP}"
    )
    return run_ends.select(
        "street_block",
        coalesce(lag("next_time").over(block_window), "earliest").alias("first_time"),
        col("reached").alias("last_time"),
        (col("total") - lag("total", default=0).over(block_window)).alias(
            "incident_count"
        ),
    )
