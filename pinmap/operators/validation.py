"""Polygon geometry validation."""

from pyspark.sql import DataFrame

from pinmap.functions import geometry
from pinmap.operators.edges import find_self_intersections
from pinmap.operators.joins import lookup_join


def validate_polygons(polygons_df: DataFrame, key: str) -> DataFrame:
    """Return one (`key`, `problem`) row for each check that a polygon fails.

    - `no_geometry`: the geometry is missing or unusable; no other problems are reported.
    - `collapsed`: a ring has fewer than three distinct vertices; other checks skip such rings.
    - `unclosed`: a ring does not end on its first vertex.
    - `doubled_vertex`: a ring has consecutive duplicate vertices.
    - `crossing`: two edges cross at a point interior to both.
    - `direction`: a hole is clockwise or an outer ring is not; skipped if any edges cross.
    """
    usable_rings = "filter(rings, r -> array_size(array_distinct(r)) >= 3)"
    rings_df = polygons_df.selectExpr(
        key,
        "array_size(rings) AS stored_rings",
        f"explode(array(IF({geometry.has_geometry()}, {usable_rings}, NULL))) AS rings",
    )
    crossings_df = (
        find_self_intersections(rings_df, key)
        .selectExpr(key, "true AS crossed")
        .distinct()
    )
    has_duplicate_vertex = "array_size(filter(r, (v, i) -> v = get(r, i + 1))) > 0"
    is_misoriented = geometry.has_wrong_orientation("r", "rings")
    checks = {
        "no_geometry": "rings IS NULL",
        "collapsed": "array_size(rings) < stored_rings",
        "unclosed": f"exists(rings, r -> {geometry.is_unclosed('r')})",
        "doubled_vertex": f"exists(rings, r -> {has_duplicate_vertex})",
        "crossing": "crossed",
        "direction": f"crossed IS NULL AND exists(rings, r -> {is_misoriented})",
    }
    problems_sql = ", ".join(
        f"IF({cond}, '{problem}', NULL)" for problem, cond in checks.items()
    )
    joined_df = lookup_join(rings_df, crossings_df, [key], "left")
    return joined_df.selectExpr(
        key, f"explode(array_compact(array({problems_sql}))) AS problem"
    )
