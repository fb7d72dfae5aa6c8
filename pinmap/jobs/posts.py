"""Jobs that spatially join geotagged posts to counties and count them by keyword."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from pinmap.functions.text import has_keyword, keywords
from pinmap.jobs.outcome import Outcome
from pinmap.operators.spatial_join import spatial_join
from pinmap.sources.dataset import COUNTY_KEY, COUNTY_NAME
from pinmap.sources.delimited import read_points
from pinmap.sources.files import validate_output_path
from pinmap.sources.parquet import write_parquet
from pinmap.sources.shapefile_reader import open_layer


def count_by_county(
    spark: SparkSession, input_path: str, layer_path: str, attribute: str = COUNTY_NAME
) -> Outcome:
    """Count raw posts per county name; counties that share a name are counted together."""
    layer = open_layer(spark, layer_path, [attribute])
    counties = layer.polygons.withColumnRenamed(attribute, "County")
    joined = spatial_join(
        _read_posts(spark, input_path).select("x", "y"), counties, ["County"]
    )
    counts = joined.groupBy("County").agg(count("*").alias("Count"))
    return Outcome(counts, counts, layer.figures)


def convert_posts(
    spark: SparkSession,
    input_path: str,
    layer_path: str,
    output_path: str,
    key: str = COUNTY_KEY,
) -> Outcome:
    """Convert raw posts to Parquet (`CountyID`, `keywords`, `Timestamp`) in overwrite mode."""
    validate_output_path(spark, output_path, input_path, layer_path)
    layer = open_layer(spark, layer_path, [key])
    converted = converted_posts(_read_posts(spark, input_path), layer.polygons, key)
    return Outcome(
        write_parquet(converted, output_path, "overwrite"), figures=layer.figures
    )


def converted_posts(
    posts: DataFrame,
    counties: DataFrame,
    key: str,
    text_col: str = "Text",
    time_col: str = "Timestamp",
) -> DataFrame:
    """Join posts to counties by `x` and `y`, returning one row per post and covering county."""
    joined = spatial_join(
        posts, counties.withColumnRenamed(key, "CountyID"), ["CountyID"]
    )
    return joined.select("CountyID", keywords(text_col), time_col).toDF(
        "CountyID", "keywords", "Timestamp"
    )


def count_by_keyword(spark: SparkSession, input_path: str, keyword: str) -> Outcome:
    """Count converted posts with an exact match for `keyword`, per county."""
    counts = posts_with_keyword(spark, input_path, keyword).groupBy("CountyID").count()
    return Outcome(counts, counts)


def posts_with_keyword(
    spark: SparkSession, converted_path: str, keyword: str
) -> DataFrame:
    """Read the converted posts with an exact match for `keyword`."""
    return spark.read.parquet(converted_path).filter(has_keyword("keywords", keyword))


def _read_posts(spark: SparkSession, path: str) -> DataFrame:
    return read_points(spark, path, "Longitude", "Latitude")
