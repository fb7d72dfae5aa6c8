"""Audit the ZIP spatial join for dropped or duplicated rows, and impute missing ZIP codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
)

from pinmap.functions.parsing import is_finite
from pinmap.operators.joins import lookup_join
from pinmap.operators.nearest import nearest_boundary
from pinmap.operators.spatial_join import ZoneGrid
from pinmap.sources.scratch import materialize


def audit_zip_matches(
    incidents: DataFrame, zip_areas: DataFrame, by: str = "district"
) -> DataFrame:
    """Per group, count rows without coordinates and rows in zero, one or multiple ZIP areas."""
    tagged_df = ZoneGrid(zip_areas, ["zip_code"]).tag(incidents, "areas")
    has_coordinates = coalesce(is_finite("x", "y"), lit(False))
    match_count = array_size("areas")
    return tagged_df.groupBy(by).agg(
        count("*").alias("row_count"),
        count_if(~has_coordinates).alias("no_point"),
        count_if(has_coordinates & (match_count == 0)).alias("uncovered"),
        count_if(match_count == 1).alias("one_zip"),
        count_if(match_count > 1).alias("several_zips"),
        F.sum(match_count).alias("pair_count"),
    )


def impute_zip_by_block_mode(incidents: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Assign each unmatched incident the most frequent ZIP code on its street block.

    `support` is the block's incident count for that code; `block_total` is the sum over all codes.
    """
    grid = ZoneGrid(zip_areas, ["zip_code"])
    block_zip_counts = (
        grid.join(incidents.filter("street_block IS NOT NULL"))
        .groupBy("street_block", "zip_code")
        .agg(count_distinct("incident_id").alias("votes"))
    )
    block_modes = block_zip_counts.groupBy("street_block").agg(
        expr("min_by(zip_code, struct(-votes, zip_code)) AS zip_code"),
        F.max("votes").alias("support"),
        F.sum("votes").alias("block_total"),
    )
    unmatched_df = (
        _filter_unmatched(incidents, grid)
        .select("incident_id", "street_block")
        .distinct()
    )
    return (
        lookup_join(unmatched_df, block_modes, ["street_block"], "left")
        .drop("street_block")
        .fillna(0)
    )


def impute_zip_by_distance(
    incidents: DataFrame, zip_areas: DataFrame, max_distance: float
) -> DataFrame:
    """Assign each unmatched incident point the nearest ZIP area within `max_distance` degrees."""
    unmatched_df = _filter_unmatched(
        incidents.filter(is_finite("x", "y")), ZoneGrid(zip_areas, ["zip_code"])
    )
    unmatched_df = materialize(unmatched_df.select("incident_id", "x", "y").distinct())
    nearest_df = nearest_boundary(unmatched_df, zip_areas, "zip_code", max_distance)
    return nearest_df.select("incident_id", "zip_code", "distance")


def impute_zip_by_coordinate_swap(
    incidents: DataFrame, zip_areas: DataFrame
) -> DataFrame:
    """Return corrected points and ZIP codes for incidents that match only with `x`/`y` swapped."""
    grid = ZoneGrid(zip_areas, ["zip_code"])
    swapped_matches = _filter_unmatched(grid.join(incidents, x="y", y="x"), grid)
    return swapped_matches.selectExpr(
        "incident_id", "y AS x", "x AS y", "zip_code"
    ).distinct()


def diff_zip_assignments(
    incidents: DataFrame, old_areas: DataFrame, new_areas: DataFrame
) -> DataFrame:
    """Return (incident, ZIP code) pairs whose match count differs between two layer versions.

    Both versions are applied in one pass over the incidents, and only changed rows are shuffled.
    This is safe because rows sharing an `incident_id` are duplicates and get the same matches.
    """
    tagged_df = incidents.select("incident_id", "x", "y")
    for version, areas in (("old", old_areas), ("new", new_areas)):
        tagged_df = ZoneGrid(areas, ["zip_code"]).tag(tagged_df, version)
    is_old = col("place") < array_size("old")
    return (
        tagged_df.filter("old != new")
        .selectExpr("*", "posexplode(concat(old, new).zip_code) AS (place, zip_code)")
        .groupBy("incident_id", "zip_code")
        .agg(count_if(is_old).alias("old_count"), count_if(~is_old).alias("new_count"))
        .filter("old_count != new_count")
    )


def _filter_unmatched(incidents: DataFrame, grid: ZoneGrid) -> DataFrame:
    return grid.tag(incidents, "areas").filter("array_size(areas) = 0")
