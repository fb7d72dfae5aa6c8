"""Jobs that ingest and export polygon layers and build choropleth maps."""

from pyspark.sql import DataFrame, SparkSession

from pinmap.analysis.zones import (
    build_beat_outlines,
    build_choropleth,
    build_state_outlines,
    with_zip_code,
)
from pinmap.functions.grid import BoundingBox
from pinmap.jobs.outcome import Outcome
from pinmap.jobs.posts import posts_with_keyword
from pinmap.operators.joins import spread
from pinmap.sources.dataset import (
    COUNTY_KEY,
    COUNTY_NAME,
    STATE_KEY,
    ZIP_KEY,
    read_incidents,
)
from pinmap.sources.files import validate_output_path
from pinmap.sources.geojson import to_multipolygons, write_geojson
from pinmap.sources.parquet import write_parquet
from pinmap.sources.scratch import materialize
from pinmap.sources.shapefile_reader import (
    inspect_shapefiles,
    open_layer,
    read_typed_records,
)
from pinmap.sources.shapefile_writer import write_shapefiles


def ingest_layer(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    unreadable_path: str,
    mode: str = "error",
) -> Outcome:
    """Convert a directory of shapefiles to one Parquet table, and record unreadable files."""
    files = inspect_shapefiles(spark, input_path)
    layer = write_parquet(
        read_typed_records(spark, input_path, files), output_path, mode
    )
    unreadable = files.frame.filter("problem IS NOT NULL").drop("fields")
    metrics = {"unreadable_files": files.statistics["unreadable"]}
    return Outcome(layer, write_parquet(unreadable, unreadable_path, mode), metrics)


def export_layer(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    file_sets: int = 0,
    replace: bool = False,
) -> Outcome:
    """Export a Parquet layer as `file_sets` shapefiles; by default, one per input partition."""
    validate_output_path(spark, output_path, input_path)
    layer = spark.read.parquet(input_path)
    return Outcome(write_shapefiles(layer, output_path, file_sets or None, replace))


def map_zip_counts(
    spark: SparkSession,
    input_path: str,
    layer_path: str,
    output_path: str,
    zip_key: str = ZIP_KEY,
    replace: bool = False,
) -> Outcome:
    """Write a shapefile of the ZIP areas that have prepared incidents, with their `count`."""
    validate_output_path(spark, output_path, input_path, layer_path)
    incidents = read_incidents(spark, input_path).withColumnRenamed(
        "zip_code", "ZIPCode"
    )
    layer = open_layer(spark, layer_path, [zip_key])
    areas = build_choropleth(
        incidents, layer.polygons.toDF("ZIPCode", "rings"), "ZIPCode"
    )
    return Outcome(_write_map(areas, output_path, replace), figures=layer.figures)


def map_keyword_counts(
    spark: SparkSession,
    input_path: str,
    keyword: str,
    layer_path: str,
    output_path: str,
    key: str = COUNTY_KEY,
    name: str = COUNTY_NAME,
    replace: bool = False,
) -> Outcome:
    """Write a shapefile of the counties with converted posts that contain `keyword`."""
    validate_output_path(spark, output_path, input_path, layer_path)
    posts = posts_with_keyword(spark, input_path, keyword)
    layer = open_layer(spark, layer_path, [key, name])
    counties = build_choropleth(
        posts, layer.polygons.toDF("CountyID", "NAME", "rings"), "CountyID"
    )
    return Outcome(_write_map(counties, output_path, replace), figures=layer.figures)


def map_zip_geojson(
    spark: SparkSession,
    input_path: str,
    layer_path: str,
    output_path: str,
    zip_key: str = ZIP_KEY,
    tolerance: float = 1 / 128,
    replace: bool = False,
) -> Outcome:
    """Write one GeoJSON file of the ZIP areas that cover incidents, with their `count`.

    Polygons are simplified to within `tolerance` degrees. Prepared incidents keep their ZIP code.
    """
    validate_output_path(spark, output_path, input_path, layer_path)
    incidents = read_incidents(spark, input_path)
    layer = open_layer(spark, layer_path, [zip_key])
    zip_areas = layer.polygons.toDF("zip_code", "rings")
    if "zip_code" not in incidents.columns:
        incidents = with_zip_code(incidents, zip_areas)
    areas = build_choropleth(incidents, zip_areas, "zip_code").withColumnRenamed(
        "zip_code", "ZIPCode"
    )
    simplified = to_multipolygons(spread(areas, "ZIPCode"), tolerance)
    return Outcome(
        write_geojson(simplified, output_path, replace), figures=layer.figures
    )


def map_states(
    spark: SparkSession,
    posts_path: str,
    layer_path: str,
    output_path: str,
    replace: bool = False,
) -> Outcome:
    """Dissolve a county layer into states and write a shapefile with their post counts."""
    validate_output_path(spark, output_path, posts_path, layer_path)
    layer = open_layer(spark, layer_path)
    counties = layer.polygons.withColumnsRenamed(
        {COUNTY_KEY: "geoid", STATE_KEY: "state_code"}
    )
    states = materialize(build_state_outlines(counties, spark.read.parquet(posts_path)))
    _write_map(
        states.withColumnRenamed("county_count", "counties"), output_path, replace
    )
    return Outcome(states, figures=layer.figures)


def map_beats(
    spark: SparkSession,
    input_path: str,
    x_min: float,
    y_min: float,
    x_max: float,
    y_max: float,
    output_path: str,
    replace: bool = False,
) -> Outcome:
    """Write a shapefile of patrol beat outlines derived from incidents within a bounding box."""
    validate_output_path(spark, output_path, input_path)
    bbox = BoundingBox(x_min, y_min, x_max, y_max)
    beats = materialize(build_beat_outlines(read_incidents(spark, input_path), bbox))
    _write_map(beats.withColumnRenamed("incident_count", "count"), output_path, replace)
    return Outcome(beats)


def _write_map(areas: DataFrame, path: str, replace: bool) -> DataFrame:
    """Write a single shapefile, since a map has one row per area regardless of point count."""
    return write_shapefiles(areas, path, file_sets=1, replace=replace)
