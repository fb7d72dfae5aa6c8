"""Convert a layer of invalid and overlapping polygons into valid, non-overlapping polygons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pinmap.functions import geometry
from pinmap.operators.joins import lookup_join
from pinmap.operators.ownership import resolve_overlaps
from pinmap.operators.tracing import trace_rings
from pinmap.operators.validation import validate_polygons
from pinmap.sources.scratch import materialize, materialize_with_stats


def repair_polygons(polygons: DataFrame, key: str) -> DataFrame:
    """Return every row with repaired `rings` and a `repair` status.

    A polygon's interior is defined by the even-odd rule. Overlaps are assigned to the smaller
    polygon, with ties going to the lowest key, so a large lot gets holes where small lots overlap
    it. Only points exactly on a shared boundary still belong to two polygons.

    `repair` is `none`, `rebuilt` (same interior, valid rings), `trimmed` (overlap removed) or,
    with null rings, `duplicate`, `no_area` or `no_geometry`.
    """
    with_geometry = polygons.filter(geometry.has_geometry())
    deduplicated = materialize(
        with_geometry.groupBy("rings").agg(F.min(key).alias(key))
    )
    resolved = resolve_overlaps(deduplicated, key)
    repair_flags = validate_polygons(deduplicated, key).selectExpr(
        key, "false AS trimmed"
    )
    repair_flags = repair_flags.union(
        resolved.filter("direction = 0").selectExpr(key, "true")
    )
    to_repair = materialize_with_stats(
        repair_flags.groupBy(key).agg(F.max("trimmed").alias("trimmed"))
    )
    segments = lookup_join(resolved.filter("direction != 0"), to_repair, [key], "semi")
    traced = trace_rings(segments, key).withColumnRenamed("rings", "traced")
    repair_results = (
        deduplicated.selectExpr(key, "true AS original")
        .join(to_repair.frame, key, "left")
        .join(traced, key, "left")
    )
    repair_status = f"""CASE
        WHEN original IS NULL THEN IF({geometry.has_geometry()}, 'duplicate', 'no_geometry')
        WHEN trimmed IS NULL THEN 'none'
        WHEN traced IS NULL THEN 'no_area'
        ELSE IF(trimmed, 'trimmed', 'rebuilt')
    END"""
    return (
        polygons.join(repair_results, key, "left")
        .withColumn("repair", expr(repair_status))
        .withColumn("rings", expr("IF(repair = 'none', rings, traced)"))
        .select(*polygons.columns, "repair")
    )
