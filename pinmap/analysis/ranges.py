"""Date range and bounding box queries over incidents, and data extents for choosing bounds."""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    percentile_approx,
    when,
)

from pinmap.analysis.records import (
    filter_dated_incidents,
    incident_day,
    with_incident_time,
)
from pinmap.functions.columns import zero_if_null
from pinmap.functions.grid import BOX_COLUMNS, BoundingBox, cell_columns
from pinmap.functions.parsing import (
    date_argument,
    is_finite,
    number_argument,
    parse_date,
)
from pinmap.functions.periods import time_literal
from pinmap.operators.box_join import points_in_boxes

REPORT_COLUMNS = ("x", "y", "case_number AS CaseNumber", "date_text AS Date")
REPORT_SCHEMA = "x double, y double, CaseNumber string, Date string"
SUMMARY_CELL = 1 / 128


@dataclass(frozen=True)
class SpaceTimeRange:
    """An inclusive time range and a bounding box. Reversed bounds match nothing."""

    start: datetime
    end: datetime
    box: BoundingBox

    @classmethod
    def parse(
        cls, start: str, end: str, *bounds: float | str, whole_end_day: bool = False
    ) -> Self:
        """Parse a range from two `MM/dd/yyyy` dates and x_min, y_min, x_max, y_max.

        Dates resolve to midnight at the start of the day, so the rest of the end day is excluded
        unless `whole_end_day` is set.
        """
        end_time = date_argument(end)
        if whole_end_day:
            end_time = datetime.combine(end_time, datetime.max.time())
        return cls(
            date_argument(start), end_time, BoundingBox(*map(number_argument, bounds))
        )


def filter_by_range(incidents: DataFrame, query_range: SpaceTimeRange) -> DataFrame:
    """Return the incidents within `query_range`.

    The bounding box filter is pushed down to the scan, so timestamps are only parsed for rows
    inside it. If the store is partitioned by year, the dates also prune partitions.
    """
    if "incident_year" in incidents.columns:
        year_filter = col("incident_year").between(
            query_range.start.year, query_range.end.year
        )
        incidents = incidents.filter(year_filter)
    points = incidents.withColumns(
        {axis: col(axis).try_cast("double") for axis in "xy"}
    )
    time_filter = col("incident_time").between(
        time_literal(query_range.start), time_literal(query_range.end)
    )
    return with_incident_time(points.filter(query_range.box.holds())).filter(
        time_filter
    )


def compute_extent(incidents: DataFrame) -> DataFrame:
    """Return one row with the min and max finite x, finite y and valid time, and the row count."""
    x, y = (when(is_finite(axis), col(axis)) for axis in "xy")
    dimensions = {"X": x, "Y": y, "Date": col("incident_time")}
    bounds_aggs = [
        agg_fn(value).alias(prefix + name)
        for name, value in dimensions.items()
        for prefix, agg_fn in (("min", F.min), ("max", F.max))
    ]
    return with_incident_time(incidents).agg(
        *bounds_aggs, F.count("*").alias("row_count")
    )


def compute_yearly_extents(store: DataFrame) -> DataFrame:
    """Compute the row count, valid point count and extent for each `incident_year` of a store."""
    is_valid_point = is_finite("x", "y")
    bounds_aggs = [
        agg_fn(when(is_valid_point, col(axis))).alias(f"{prefix}_{axis}")
        for axis in "xy"
        for prefix, agg_fn in (("min", F.min), ("max", F.max))
    ]
    return store.groupBy("incident_year").agg(
        F.count("*").alias("row_count"),
        count_if(is_valid_point).alias("point_count"),
        *bounds_aggs,
        *_time_bounds_aggs(),
    )


def compute_robust_extents(
    incidents: DataFrame, group_key: str, tail_fraction: float = 0.01
) -> DataFrame:
    """Compute an outlier-resistant bounding box and centre per group from approximate quantiles."""
    probabilities = [tail_fraction, 0.5, 1 - tail_fraction]
    quantile_aggs = [
        percentile_approx(axis, probabilities, 10_000).alias(axis) for axis in "xy"
    ]
    points = incidents.filter(is_finite("x", "y"))
    quantiles = [
        col(axis)[index].alias(f"{axis}_{name}")
        for axis in "xy"
        for index, name in enumerate(("low", "mid", "high"))
    ]
    groups = points.groupBy(group_key).agg(
        F.count("*").alias("point_count"), *quantile_aggs
    )
    return groups.select(group_key, "point_count", *quantiles)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse the dates of saved requests into `start_time` and `end_time`, and add `is_valid`."""
    parsed = requests.select(
        "request_id",
        *BOX_COLUMNS,
        parse_date("start_date").alias("start_time"),
        parse_date("end_date").alias("end_time"),
    )
    is_valid = expr("start_time IS NOT NULL AND end_time IS NOT NULL") & is_finite(
        *BOX_COLUMNS
    )
    return parsed.withColumn("is_valid", coalesce(is_valid, lit(False)))


def match_requests(incidents: DataFrame, requests: DataFrame) -> DataFrame:
    """Join batch or streaming incidents to every valid saved request whose range contains them."""
    valid_requests = parse_requests(requests).filter("is_valid")
    matches = points_in_boxes(filter_dated_incidents(incidents), valid_requests)
    return matches.filter("incident_time BETWEEN start_time AND end_time")


def summarize_request_matches(matches: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's match count and time span. The count is null for invalid requests."""
    totals = matches.groupBy("request_id").agg(
        F.count("*").alias("matches"), *_time_bounds_aggs()
    )
    count = when(col("is_valid"), zero_if_null("matches")).alias("incident_count")
    joined = parse_requests(requests).join(totals, "request_id", "left")
    return joined.select("request_id", "is_valid", count, "first_time", "last_time")


def summarize_by_cell_and_day(
    incidents: DataFrame, cell_size: float = SUMMARY_CELL
) -> DataFrame:
    """Count incidents per day and grid cell, with the cell's centre as `x` and `y`."""
    valid_incidents = filter_dated_incidents(incidents.filter(is_finite("x", "y")))
    counts = valid_incidents.groupBy(*cell_columns(cell_size), incident_day()).count()
    centre = (((col(f"cell_{axis}") + 0.5) * cell_size).alias(axis) for axis in "xy")
    return counts.select(*centre, "incident_day", col("count").alias("incident_count"))


def estimate_request_counts(summary: DataFrame, requests: DataFrame) -> DataFrame:
    """Estimate each valid request's incident count from a summary. Only points within half a cell
    of the box boundary, or exactly at the midnight that ends the range, can be miscounted.
    """
    valid_requests = parse_requests(requests).filter("is_valid")
    totals = (
        points_in_boxes(summary, valid_requests)
        .filter("incident_day >= date(start_time) AND incident_day < date(end_time)")
        .groupBy("request_id")
        .agg(F.sum("incident_count").alias("total"))
    )
    estimate = zero_if_null("total").alias("incident_estimate")
    return valid_requests.join(totals, "request_id", "left").select(
        "request_id", estimate
    )


def _time_bounds_aggs() -> list[Column]:
    return [
        F.min("incident_time").alias("first_time"),
        F.max("incident_time").alias("last_time"),
    ]
