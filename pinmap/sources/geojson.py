"""Export polygon layers as a single-file GeoJSON FeatureCollection (RFC 7946) for web maps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

from pinmap.functions import geometry
from pinmap.functions.columns import evaluate_once, quoted
from pinmap.operators.simplify import simplify_rings
from pinmap.sources.files import Location, publish, staging_folder

OPENING = '{"type":"FeatureCollection","features":['
CLOSING = "]}"


def to_multipolygons(layer: DataFrame, tolerance: float) -> DataFrame:
    """Replace `rings` with MultiPolygon `coordinates`, simplified to within `tolerance`.

    Rings are classified as shells or holes before simplification. Winding order is set afterwards:
    counter-clockwise for shells, clockwise for holes. Missing geometry gives an empty MultiPolygon.
    """
    ring_exprs = {
        "rings": F.expr(f"coalesce({geometry.close_rings()}, array())"),
        "_around": F.expr(geometry.enclosing_ring_indices()),
        "_shells": F.expr(geometry.shell_indices("_around")),
    }
    classified_df = layer
    for name, expr in ring_exprs.items():
        classified_df = classified_df.withColumn(name, evaluate_once(expr))
    needs_reversal = f"{geometry.signed_area('r')} * IF(_shells[n] = n, 1, -1) < 0"
    oriented_ring = (
        f"transform(IF({needs_reversal}, reverse(r), r), v -> array(v.x, v.y))"
    )
    indexed_rings = f"transform(rings, (r, n) -> struct(n AS n, _shells[n] AS shell, {oriented_ring} AS path))"
    holes = "filter(_paths, hole -> hole.shell = own.n AND hole.n != own.n).path"
    shells = "filter(_paths, own -> own.shell = own.n)"
    return (
        classified_df.withColumn("rings", simplify_rings("rings", tolerance))
        .withColumn("_paths", evaluate_once(F.expr(indexed_rings)))
        .selectExpr(
            "*",
            f"transform({shells}, own -> concat(array(own.path), {holes})) coordinates",
        )
        .drop("_paths", *ring_exprs)
    )


def write_geojson(areas: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write `coordinates` as geometry and other columns as properties, then read the features back.

    A partial file is never visible. Raise FileExistsError if `path` exists and `replace` is false.
    """
    spark = areas.sparkSession
    property_cols = areas.drop("coordinates").columns
    target = Location(spark, path)
    if target.exists() and not replace:
        raise FileExistsError(f"{target} already exists")
    features = areas.select(
        lit("Feature").alias("type"),
        struct(*map(quoted, property_cols)).alias("properties"),
        struct(lit("MultiPolygon").alias("type"), "coordinates").alias("geometry"),
    )
    header_and_footer = spark.range(1).selectExpr(
        f"stack(2, 0, '{OPENING}', 2, '{CLOSING}') AS (part, text)"
    )
    lines = header_and_footer.union(features.selectExpr("1", "to_json(struct(*))"))
    needs_comma = "monotonically_increasing_id() > 1 AND part = 1"
    sorted_lines = lines.repartition(1).sortWithinPartitions("part", "text")
    with staging_folder(target) as staging_dir:
        lines_dir = staging_dir / "lines"
        sorted_lines.selectExpr(f"IF({needs_comma}, ',', '') || text").write.text(
            str(lines_dir)
        )
        (part_file,) = (name for name in lines_dir.names() if name.startswith("part-"))
        publish(lines_dir / part_file, target)
    schema = StructType().add("features", ArrayType(features.schema))
    feature_collection = spark.read.json(path, schema, multiLine=True, mode="FAILFAST")
    return feature_collection.select(inline("features")).select(
        "properties.*", "geometry"
    )
