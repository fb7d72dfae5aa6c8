"""Fixed-radius neighbour search without enumerating point pairs.

Points are heavily skewed towards individual addresses and blocks, so the number of pairs within
a radius grows quadratically. Each probe is instead joined to aggregates over groups of targets.
A group is all targets at the same coordinates or, in dense areas, a whole cell. Cells fully inside
the search radius are accepted in one step and cells outside it are pruned; only cells that
straddle the boundary are subdivided. Results are exact.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, expr

from pinmap.functions.grid import (
    merged_bounds,
    squared_distances_to_box,
    with_point_bounds,
)
from pinmap.operators.joins import lookup_join
from pinmap.sources.scratch import Measured, materialize, materialize_with_stats

DENSE_CELL_SETTING = "spark.pinmap.crowdedCellPoints"
# Above this many distinct points, subdividing a cell is cheaper than joining to each point.
DEFAULT_DENSE_CELL_POINTS = 128
SPLITS_PER_AXIS = 4
# Cells at this depth approach the limit of double precision, so their points are joined directly.
MAX_DEPTH = 16

SummariseFn = Callable[[DataFrame, list[str]], DataFrame]
JoinFn = Callable[..., DataFrame]


@dataclass(frozen=True)
class RadiusQuery:
    """Defines what to compute over the targets within a probe's search radius.

    - `summarise(targets, keys)` returns one row per group, with `merged_bounds()` and a summary.
    - `answer(matches)` computes the result from probes joined to summaries.
    - `relevant` is a SQL predicate on a probe and a summary; groups that fail it are skipped.
    - `narrow(results, candidates)` keeps only the cells that can still change the results. If
      set, `answer` must also accept its own output; otherwise `answer` must work row by row.
    """

    summarise: SummariseFn
    answer: Callable[[DataFrame], DataFrame]
    relevant: str = "true"
    narrow: Callable[[DataFrame, DataFrame], DataFrame] | None = None


def search_within(
    probes: DataFrame,
    targets: DataFrame,
    radius: float,
    query: RadiusQuery,
    keys: Sequence[str] = (),
    join: JoinFn = lookup_join,
) -> DataFrame:
    """Evaluate `query` over disjoint groups that make up the targets within `radius` of each probe.

    Both inputs must have finite `x` and `y`, and rows match only on equal `keys`. No group spans
    more than one `clique_cell`. `join` is the function used to join probes to groups; use
    `salted_join` when there are roughly as many groups as probes.
    """
    cell_keys = [*keys, "_cell_x", "_cell_y"]
    intersects, contained = (
        f"{d} <= {radius * radius}D" for d in squared_distances_to_box("x", "y")
    )

    def join_groups(
        probe_df: DataFrame,
        target_df: DataFrame,
        group_exprs: list[str],
        group_query: RadiusQuery,
    ) -> DataFrame:
        keyed_targets = target_df.selectExpr(
            "*", f"{group_exprs[0]} AS _part_x", f"{group_exprs[1]} AS _part_y"
        )
        summaries = group_query.summarise(
            keyed_targets, [*cell_keys, "_part_x", "_part_y"]
        )
        return (
            join(probe_df, summaries, cell_keys)
            .filter(intersects)
            .filter(group_query.relevant)
        )

    # Join keys reduce the targets per cell, so use larger cells: each probe overlaps fewer of them.
    cell_size = 2 * radius * (SPLITS_PER_AXIS if keys else 1)
    pending = explode_probe_cells(probes, radius, cell_size)
    targets = with_point_bounds(targets)
    matches, partial_result = [], None
    for depth in range(MAX_DEPTH + 1):
        gridded_targets = with_grid_cell(targets, cell_size)
        dense_cells = _find_dense_cells(gridded_targets, cell_keys)
        if not dense_cells.rows or depth == MAX_DEPTH:
            matches.append(join_groups(pending, gridded_targets, ["x", "y"], query))
            break
        if depth:
            # The final, largest set of subdivided cells is read only once and skips this step.
            materialized = materialize_with_stats(pending)
            if not materialized.rows:
                break
            pending = materialized.frame
        sparse_targets = lookup_join(gridded_targets, dense_cells, cell_keys, "anti")
        matches.append(join_groups(pending, sparse_targets, ["x", "y"], query))

        cell_size /= SPLITS_PER_AXIS
        subcell_exprs = [_cell(axis, cell_size) for axis in "xy"]
        targets = materialize(
            lookup_join(gridded_targets, dense_cells, cell_keys, "semi")
        )
        pending = lookup_join(pending, dense_cells, cell_keys, "semi")
        if cell_size > radius / 2:
            candidates = join_groups(
                pending, targets, subcell_exprs, _BOUNDS_ONLY_QUERY
            )
        else:
            joined = join_groups(pending, targets, subcell_exprs, query)
            matches.append(joined.filter(contained))
            candidates = joined.filter(f"NOT {contained}")
            if query.narrow:
                matches, partial_result = [], materialize(
                    _merge_results(query, matches, partial_result)
                )
                candidates = query.narrow(partial_result, candidates)
        pending = candidates.selectExpr(
            *probes.columns, "_part_x AS _cell_x", "_part_y AS _cell_y"
        )
    return _merge_results(query, matches, partial_result) if matches else partial_result


def make_summariser(*aggregates: Column) -> SummariseFn:
    """Build a `summarise` function from plain aggregate expressions."""
    return lambda targets, keys: targets.groupBy(*keys).agg(
        *merged_bounds(), *aggregates
    )


# Subcells larger than a clique cell are never accepted whole; their bounds only guide subdivision.
_BOUNDS_ONLY_QUERY = RadiusQuery(make_summariser(), answer=lambda matches: matches)


def clique_cell(radius: float) -> Column:
    """Return the point's cell on a grid where all points in a cell are within `radius` of each other."""
    return expr(f"struct({_cell('x', radius / 2)} AS x, {_cell('y', radius / 2)} AS y)")


def with_grid_cell(points: DataFrame, cell_size: float) -> DataFrame:
    """Add the `_cell_x` and `_cell_y` indices of the cell containing each point."""
    return points.withColumns(
        {f"_cell_{axis}": expr(_cell(axis, cell_size)) for axis in "xy"}
    )


def explode_probe_cells(
    probes: DataFrame, radius: float, cell_size: float
) -> DataFrame:
    """Explode each probe into one row per cell that intersects its search circle's bounding box."""
    for axis in "xy":
        # The margin allows for distances that are within the radius only after rounding.
        coords = (f"({axis} + {shift * radius}D)" for shift in (-1 - 1e-9, 0, 1 + 1e-9))
        cell_indices = f"array_distinct(array({', '.join(_cell(coord, cell_size) for coord in coords)}))"
        probes = probes.selectExpr("*", f"explode({cell_indices}) AS _cell_{axis}")
    return probes


def crowded_limit(df: DataFrame) -> int:
    """Return the maximum number of distinct targets per cell that a probe joins to directly."""
    return int(
        df.sparkSession.conf.get(DENSE_CELL_SETTING, str(DEFAULT_DENSE_CELL_POINTS))
    )


def _merge_results(
    query: RadiusQuery, matches: list[DataFrame], partial_result: DataFrame | None
) -> DataFrame:
    if not query.narrow:
        return reduce(DataFrame.unionByName, map(query.answer, matches))
    new_result = query.answer(reduce(DataFrame.unionByName, matches))
    return (
        new_result
        if partial_result is None
        else query.answer(new_result.unionByName(partial_result))
    )


def _find_dense_cells(points: DataFrame, cell_keys: list[str]) -> Measured:
    counts = points.groupBy(*cell_keys).agg(count_distinct("x", "y").alias("points"))
    return materialize_with_stats(
        counts.filter(col("points") > crowded_limit(points)).drop("points")
    )


def _cell(coordinate: str, cell_size: float) -> str:
    """Return SQL for a cell index, as a double to avoid 64-bit overflow on large coordinates."""
    scaled = f"({coordinate} / {cell_size}D)"
    return f"IF(abs({scaled}) < {2.0**53}D, double(floor({scaled})), {scaled})"
