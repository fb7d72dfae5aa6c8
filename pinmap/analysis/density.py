"""Incident density on square grids: counts, density surfaces, hotspot scores and samples."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    max_by,
    sqrt,
    stddev_pop,
    try_divide,
    xxhash64,
)

from pinmap.analysis.records import filter_dated_incidents, is_arrest
from pinmap.functions.columns import zero_if_null
from pinmap.functions.grid import (
    WORLD_BOUNDS,
    BoundingBox,
    cell_columns,
    explode_offsets,
)
from pinmap.functions.parsing import is_finite
from pinmap.functions.periods import period_start
from pinmap.operators.components import with_component
from pinmap.operators.joins import lookup_join
from pinmap.operators.ranking import with_running_totals, top_k
from pinmap.sources.scratch import materialize_with_stats

CELL_COLUMNS = ["cell_x", "cell_y"]


def count_by_cell(points: DataFrame, side: float) -> DataFrame:
    """Return `incident_count` for each non-empty grid cell of side length `side`."""
    valid_points = points.filter(is_finite("x", "y"))
    return valid_points.groupBy(*cell_columns(side)).agg(
        F.count("*").alias("incident_count")
    )


def build_tile_pyramid(incidents: DataFrame, max_zoom: int = 12) -> DataFrame:
    """Count incidents and arrests per cell of side `2 ** -zoom`, rolling up from `max_zoom`."""
    max_zoom_counts = (
        incidents.filter(WORLD_BOUNDS.holds())
        .groupBy(*cell_columns(2.0**-max_zoom))
        .agg(F.count("*").alias("incidents"), count_if(is_arrest()).alias("arrests"))
    )
    parent_cell_columns = (
        expr(f"shiftright({axis}, {max_zoom} - zoom) AS {axis}")
        for axis in CELL_COLUMNS
    )
    return (
        max_zoom_counts.selectExpr("*", f"explode(sequence(0, {max_zoom})) AS zoom")
        .groupBy("zoom", *parent_cell_columns)
        .agg(
            F.sum("incidents").alias("incident_count"),
            F.sum("arrests").alias("arrest_count"),
        )
    )


def compute_kernel_density(
    incidents: DataFrame, side: float, bandwidth: float
) -> DataFrame:
    """Compute quartic kernel density at cell centres strictly within `bandwidth` of an incident.

    Incidents are grouped by point before exploding to cells, and cell sums are partially
    aggregated before the shuffle.
    """
    point_cells = incidents.filter(WORLD_BOUNDS.holds()).groupBy("x", "y").count()
    for axis in "xy":
        min_cell = f"floor(({axis} - {bandwidth}D) / {side}D)"
        max_cell = f"floor(({axis} + {bandwidth}D) / {side}D)"
        offset = f"((cell_{axis} + 0.5D) * {side}D - {axis})"
        point_cells = point_cells.selectExpr(
            "*", f"explode(sequence({min_cell}, {max_cell})) AS cell_{axis}"
        )
        point_cells = point_cells.selectExpr(
            "*", f"{offset} * {offset} AS {axis}_squared"
        )
    distance_sq = col("x_squared") + col("y_squared")
    bandwidth_sq = bandwidth * bandwidth
    kernel_term = 1 - distance_sq / bandwidth_sq
    density = F.sum(col("count") * kernel_term * kernel_term).alias("heat")
    by_cell = point_cells.filter(distance_sq < bandwidth_sq).groupBy(CELL_COLUMNS)
    return by_cell.agg(F.sum("count").alias("incident_count"), density)


def compute_hotspot_scores(
    incidents: DataFrame, bbox: BoundingBox, side: float
) -> DataFrame:
    """Compute the Getis-Ord Gi* score for every cell in `bbox` over its 3x3 neighbourhood."""
    west = math.floor(bbox.x_min / side)
    south = math.floor(bbox.y_min / side)
    n_cols = math.ceil(bbox.x_max / side) - west
    n_rows = math.ceil(bbox.y_max / side) - south
    n_cells = n_cols * n_rows
    in_bounds = BoundingBox(west, south, west + n_cols - 1, south + n_rows - 1).holds(
        *CELL_COLUMNS
    )

    zero_counts = incidents.sparkSession.range(n_cells).selectExpr(
        f"{west} + id DIV {n_rows} AS cell_x",
        f"{south} + id % {n_rows} AS cell_y",
        "0L AS own",
    )
    counts = zero_counts.union(count_by_cell(incidents, side).filter(in_bounds))
    counts = materialize_with_stats(
        counts.groupBy(CELL_COLUMNS).agg(F.sum("own").alias("own")),
        mean=avg("own"),
        deviation=stddev_pop("own"),
    )
    n_local_cells = F.count("*")
    mean = counts.statistics["mean"]
    stddev = counts.statistics["deviation"]
    local_sum_stddev = stddev * sqrt(
        n_local_cells * (n_cells - n_local_cells) / max(n_cells - 1, 1)
    )
    return (
        counts.frame.withColumn("dx", explode_offsets(1))
        .withColumn("dy", explode_offsets(1))
        .selectExpr("cell_x + dx AS cell_x", "cell_y + dy AS cell_y", "dx", "dy", "own")
        .filter(in_bounds)
        .groupBy(CELL_COLUMNS)
        .agg(
            expr("sum(IF(dx = 0 AND dy = 0, own, 0)) AS incident_count"),
            F.sum("own").alias("local_count"),
            try_divide(F.sum("own") - mean * n_local_cells, local_sum_stddev).alias(
                "z_score"
            ),
        )
    )


def find_dense_regions(incidents: DataFrame, side: float, factor: int = 2) -> DataFrame:
    """Group adjacent dense cells into regions using connected components.

    A cell is dense if its count is at least `factor` times the mean of non-empty cells. Each
    region is identified by its first cell, ordered by `cell_x` and then `cell_y`.
    """
    occupied_cells = count_by_cell(incidents.filter(WORLD_BOUNDS.holds()), side)
    counts = materialize_with_stats(occupied_cells, total=F.sum("incident_count"))
    threshold = -(-factor * (counts.statistics["total"] or 0) // max(counts.rows, 1))
    # Cell ids sort by (cell_x, cell_y), so a component's minimum id identifies its region.
    x_stride, y_offset = 2**32, 2**31
    dense_cells = counts.frame.filter(col("incident_count") >= threshold).selectExpr(
        "*", f"cell_x * {x_stride} + cell_y + {y_offset} AS cell"
    )
    neighbour_offsets = explode(lit([1, x_stride - 1, x_stride, x_stride + 1]))
    candidate_edges = dense_cells.select(
        col("cell").alias("origin"), neighbour_offsets.alias("step")
    )
    candidate_edges = candidate_edges.selectExpr("origin", "origin + step AS cell")
    labelled_cells = with_component(
        dense_cells, "cell", candidate_edges.join(dense_cells.select("cell"), "cell")
    )
    regions = labelled_cells.groupBy("component").agg(
        F.count("*").alias("region_cells"),
        F.sum("incident_count").alias("region_incidents"),
    )
    return lookup_join(labelled_cells, regions, ["component"]).selectExpr(
        *CELL_COLUMNS,
        "incident_count",
        "shiftright(component, 32) AS region_x",
        f"pmod(component, {x_stride}) - {y_offset} AS region_y",
        "region_cells",
        "region_incidents",
    )


def count_by_month_and_cell(
    incidents: DataFrame, bbox: BoundingBox, side: float
) -> DataFrame:
    """Count incidents per `month_start` and cell in `bbox`, excluding its north and east edges."""
    in_bounds = bbox.holds() & (col("x") < bbox.x_max) & (col("y") < bbox.y_max)
    month = period_start("incident_time", "month").alias("month_start")
    by_month_and_cell = filter_dated_incidents(incidents.filter(in_bounds)).groupBy(
        month, *cell_columns(side)
    )
    return by_month_and_cell.agg(F.count("*").alias("incident_count"))


def patrol_cells(
    counts: DataFrame, n_cells: int, history_months: int = 12
) -> DataFrame:
    """Select each month's top `n_cells` cells by incident count over the prior `history_months`.

    `counts` is the output of `count_by_month_and_cell`.
    """
    exploded_counts = counts.selectExpr(
        "*", f"explode(sequence(1, {history_months})) AS ahead"
    )
    history = exploded_counts.groupBy(
        add_months("month_start", "ahead").alias("month_start"), *CELL_COLUMNS
    )
    history = history.agg(F.sum("incident_count").alias("past_count"))
    top_cells = top_k(
        history,
        ["month_start"],
        [desc("past_count"), *CELL_COLUMNS],
        n_cells,
        "cell_rank",
    )
    return top_cells.join(
        counts.select("month_start").distinct(), "month_start", "semi"
    )


def compute_hit_rates(counts: DataFrame, selected_cells: DataFrame) -> DataFrame:
    """Compute the share of each month's incidents that fall in that month's `selected_cells`."""
    by_month = counts.join(
        selected_cells, ["month_start", *CELL_COLUMNS], "full"
    ).groupBy("month_start")
    monthly_totals = by_month.agg(
        F.sum("incident_count").alias("incident_count"),
        F.count("cell_rank").cast("int").alias("cell_count"),
        zero_if_null(expr("sum(nvl2(cell_rank, incident_count, 0))")).alias(
            "hit_count"
        ),
    )
    return monthly_totals.withColumn(
        "hit_rate", col("hit_count") / col("incident_count")
    )


def compute_address_concentration(incidents: DataFrame) -> DataFrame:
    """Measure incident concentration at exact coordinates. Duplicate rows count once.

    Returns one row per distinct per-point incident count (`incidents_each`). The address and
    incident shares are cumulative over points with at least that many incidents.
    """
    by_address = incidents.filter(is_finite("x", "y")).groupBy("x", "y")
    address_counts = by_address.agg(
        count_distinct("incident_id").alias("incidents_each")
    )
    histogram = address_counts.groupBy("incidents_each").agg(
        F.count("*").alias("address_count"),
        F.sum("incidents_each").alias("incident_count"),
    )
    share_columns = {
        "address_share": "address_count",
        "incident_share": "incident_count",
    }
    histogram = materialize_with_stats(
        histogram, **{share: F.sum(count) for share, count in share_columns.items()}
    )
    running_totals = with_running_totals(
        histogram.frame, [desc("incidents_each")], **share_columns
    )
    return running_totals.withColumns(
        {share: col(share) / histogram.statistics[share] for share in share_columns}
    )


def stratified_sample(
    incidents: DataFrame, side: float, per_cell: int, seed: int
) -> DataFrame:
    """Sample up to `per_cell` incidents per cell, weighted by the inverse sampling fraction.

    Sampling uses a seeded hash of the id, so it is independent of row order and partitioning.
    """
    points = (
        incidents.filter(WORLD_BOUNDS.holds())
        .select("incident_id", "x", "y")
        .distinct()
    )
    points = points.select("*", *cell_columns(side))
    sample_key = xxhash64(lit(seed), "incident_id")
    sampled_df = top_k(
        points, CELL_COLUMNS, [sample_key, "incident_id"], per_cell, "place"
    )
    weight = f"count / least(count, {per_cell}) AS weight"
    sample_with_counts = sampled_df.join(
        points.groupBy(CELL_COLUMNS).count(), CELL_COLUMNS
    )
    return sample_with_counts.selectExpr("incident_id", "x", "y", *CELL_COLUMNS, weight)


def find_beat_conflicts(
    incidents: DataFrame, side: float, min_support: int = 5, min_percent: int = 75
) -> DataFrame:
    """Find incidents whose beat differs from their cell's majority beat (`usual_beat`).

    The majority beat's `support` must be at least `min_support` incidents and `min_percent`
    percent of `cell_total`. Incidents with a null beat or invalid coordinates are ignored, and
    duplicate rows count once.
    """
    if not 50 < min_percent <= 100:
        raise ValueError(
            "a usual beat must hold more than half of a cell, and at most all of it"
        )
    valid_df = incidents.filter(WORLD_BOUNDS.holds() & col("beat").isNotNull())
    incident_cells = valid_df.select("incident_id", "beat", *cell_columns(side))
    beat_counts = incident_cells.groupBy(*CELL_COLUMNS, "beat").agg(
        count_distinct("incident_id").alias("votes")
    )
    top_beats = beat_counts.groupBy(CELL_COLUMNS).agg(
        max_by("beat", "votes").alias("usual_beat"),
        F.max("votes").alias("support"),
        F.sum("votes").alias("cell_total"),
    )
    support = col("support")
    is_dominant = (support >= min_support) & (
        100 * support >= min_percent * col("cell_total")
    )
    conflicts = lookup_join(
        incident_cells, top_beats.filter(is_dominant), CELL_COLUMNS
    ).filter("beat != usual_beat")
    return conflicts.drop(*CELL_COLUMNS).distinct()
