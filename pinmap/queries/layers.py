"""Queries that ingest, validate, transform and export polygon layers."""

from dataclasses import astuple
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, try_divide

from pinmap.analysis.zones import apportion_counts_to_counties
from pinmap.functions import geometry
from pinmap.jobs import maps
from pinmap.operators.overlay import intersection_areas
from pinmap.operators.repair import repair_polygons
from pinmap.operators.simplify import simplified_vertices
from pinmap.operators.validation import validate_polygons
from pinmap.plans.concurrent import map_concurrently
from pinmap.queries import definitions as sql
from pinmap.queries.density import CITY_BOUNDS
from pinmap.sources.dataset import read_table, read_tables, table_path
from pinmap.sources.landing import restore_archives, extract_archive_id
from pinmap.sources.scratch import new_scratch_path

ARCHIVE_TABLES = ("layer_archives", "parcel_archives")
KEY_ATTRIBUTES = ("ZCTA5CE10", "GEOID", "PARCELNO")
NAME_ATTRIBUTES = ("NAME", "LANDUSE")
MIN_ZIP_SHARE = 0.001
SIMPLIFY_TOLERANCE = 1 / 128
SHAPE_COUNTS = (
    f"{geometry.ring_count()} AS ring_count",
    f"{geometry.vertex_count()} AS vertex_count",
)
AREA = f"{geometry.oriented_area()} AS area"
OUTLINE_MEASURES = (
    "* EXCEPT (rings)",
    f"coalesce({geometry.oriented_area()}, 0) AS area",
    f"coalesce({geometry.perimeter()}, 0) AS perimeter",
)


def ingest_polygon_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived layers and return each feature's key, name and geometry measures."""
    tables = (
        read_table(spark, data_dir, name).withColumn("source_table", lit(name))
        for name in ARCHIVE_TABLES
    )
    archives = reduce(DataFrame.unionByName, tables)

    def ingest_source(source: tuple[str, str]) -> DataFrame:
        layer_archives = archives.filter(
            (col("source_table") == source[0]) & (col("layer") == source[1])
        )
        scratch_dir = new_scratch_path(spark, "ingest")
        archive_dir = restore_archives(layer_archives, f"{scratch_dir}/archives")
        layer = maps.ingest_layer(
            spark, archive_dir, f"{scratch_dir}/layer", f"{scratch_dir}/unreadable"
        ).table
        features = layer.select(
            extract_archive_id("source_file").alias("archive_id"),
            "record_no",
            _coalesce_attributes(layer, KEY_ATTRIBUTES).alias("feature_key"),
            _coalesce_attributes(layer, NAME_ATTRIBUTES).alias("feature_name"),
            "rings",
        )
        return features.join(layer_archives.drop("archive_bytes"), "archive_id")

    sources = archives.select("source_table", "layer").distinct().collect()
    if not sources:
        raise ValueError(f"{data_dir} has no archives to ingest")
    named_bounds = zip(geometry.bounds(), ("min_x", "min_y", "max_x", "max_y"))
    return reduce(
        DataFrame.union, map_concurrently(spark, ingest_source, sources)
    ).selectExpr(
        *(
            "source_table",
            "archive_name",
            "record_no",
            "layer",
            "feature_key",
            "feature_name",
        ),
        *SHAPE_COUNTS,
        *(f"{bound} AS {name}" for bound, name in named_bounds),
        f"{geometry.perimeter()} AS perimeter",
    )


def export_parcel_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the parcels to shapefiles and read them back with their geometry measures."""
    output = new_scratch_path(spark, "parcel-shapefiles")
    return maps.export_layer(
        spark, table_path(data_dir, "parcels"), output
    ).table.selectExpr(
        "parcel_id",
        "land_use",
        *SHAPE_COUNTS,
        f"{geometry.clockwise_ring_count()} AS clockwise_rings",
        f"{geometry.perimeter()} AS perimeter",
    )


def validate_parcel_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per parcel and geometry validation error."""
    return validate_polygons(read_table(spark, data_dir, "parcels"), "parcel_id")


PARCEL_PROBLEMS_SQL = f"""
    WITH proper AS (
        SELECT parcel_id, len(rings) AS stored,
            [r FOR r IN rings IF len(list_distinct(r)) >= 3] AS rings
        FROM parcels WHERE {sql.HAS_GEOMETRY}),
    sides AS (FROM {sql.edges("proper", "parcel_id")}),
    crossed AS (
        SELECT DISTINCT parcel_id FROM sides s JOIN sides o USING (parcel_id)
        WHERE sign({sql.orientation("s.a", "s.b", "o.a")}) * sign({sql.orientation("s.a", "s.b", "o.b")}) < 0
            AND sign({sql.orientation("o.a", "o.b", "s.a")}) * sign({sql.orientation("o.a", "o.b", "s.b")}) < 0),
    enclosed AS (
        SELECT DISTINCT parcel_id, s.ring_no, o.ring_no AS around
        FROM sides s JOIN sides o USING (parcel_id) WHERE s.ring_no != o.ring_no
        GROUP BY parcel_id, s.ring_no, o.ring_no, s.a, s.b
        HAVING NOT bool_or({sql.on_edge("o.a", "o.b", "s.a")})
            AND count_if({sql.ray_crosses("o.a", "o.b", "s.a")}) % 2 = 1),
    depths AS (SELECT parcel_id, ring_no, count(*) AS depth FROM enclosed GROUP BY ALL),
    turning AS (
        SELECT parcel_id, ring_no, sum({sql.orientation("rings[ring_no][1]", "a", "b")}) AS area
        FROM sides JOIN proper USING (parcel_id) GROUP BY ALL)
    SELECT parcel_id, 'no_geometry' AS problem FROM parcels WHERE NOT {sql.HAS_GEOMETRY}
    UNION SELECT parcel_id, 'collapsed' FROM proper WHERE len(rings) < stored
    UNION SELECT parcel_id, 'unclosed' FROM proper, unnest(rings) AS u(r) WHERE r[1] != r[-1]
    UNION SELECT parcel_id, 'doubled_vertex'
        FROM proper, unnest(rings) AS u(r), unnest(range(1, len(r))) AS n(i) WHERE r[i] = r[i + 1]
    UNION SELECT parcel_id, 'crossing' FROM crossed
    UNION SELECT parcel_id, 'direction' FROM turning LEFT JOIN depths USING (parcel_id, ring_no)
        WHERE IF(depth % 2 = 1, -area, area) > 0 AND parcel_id NOT IN (FROM crossed)"""


def repair_parcel_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel with the repair applied and the resulting valid geometry as JSON."""
    return repair_polygons(
        read_table(spark, data_dir, "parcels"), "parcel_id"
    ).selectExpr(
        "* EXCEPT (rings)",
        *SHAPE_COUNTS,
        AREA,
        "to_json(rings) AS rings_json",
    )


def zip_county_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intersection area of each ZIP area and county, excluding slivers."""
    zip_areas, counties = read_tables(spark, data_dir, "zip_areas", "counties")
    overlaps = intersection_areas(zip_areas, "zip_code", counties, "geoid")
    zip_share = try_divide("shared_area", "left_area").alias("zip_share")
    return overlaps.select("zip_code", "geoid", "shared_area", zip_share).filter(
        zip_share >= MIN_ZIP_SHARE
    )


def zip_counts_by_county_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual county incident counts with area-weighted estimates from ZIP counts."""
    tables = read_tables(spark, data_dir, "incidents", "zip_areas", "counties")
    return apportion_counts_to_counties(*tables, zip_county_overlap(spark, data_dir))


def dissolve_counties_to_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve counties into states and return each state's post count, area and perimeter."""
    inputs = (table_path(data_dir, name) for name in ("posts", "counties"))
    result = maps.map_states(spark, *inputs, new_scratch_path(spark, "state-map"))
    return result.table.selectExpr(*OUTLINE_MEASURES)


def derive_beat_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive beat boundaries from the city's incidents and return their areas and perimeters."""
    source = table_path(data_dir, "incidents")
    output = new_scratch_path(spark, "beat-map")
    return maps.map_beats(
        spark, source, *astuple(CITY_BOUNDS), output
    ).table.selectExpr(*OUTLINE_MEASURES)


def simplify_zip_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify ZIP boundaries for a national-scale map and return the retained vertices."""
    zip_areas = read_table(spark, data_dir, "zip_areas")
    return simplified_vertices(zip_areas, "zip_code", SIMPLIFY_TOLERANCE)


def with_geometry_measures(layer: DataFrame) -> DataFrame:
    """Replace each feature's geometry with its ring count, vertex count and area."""
    return layer.selectExpr("* EXCEPT (rings)", *SHAPE_COUNTS, AREA)


def map_measures_sql(layer: str, key: str) -> str:
    """Build SQL for ring count, vertex count and area; rings must be closed and correctly oriented."""
    return f"""(
        SELECT {key}, count(DISTINCT ring_no)::INT AS ring_count, count(*)::INT AS vertex_count,
            sum((b.x - a.x) * (b.y + a.y)) / 2 AS area
        FROM {sql.edges(layer, key)} GROUP BY {key})"""


def _coalesce_attributes(layer: DataFrame, attributes: tuple[str, ...]) -> Column:
    existing_columns = (
        col(name).cast("string") for name in attributes if name in layer.columns
    )
    return coalesce(*existing_columns, lit(None).cast("string"))
