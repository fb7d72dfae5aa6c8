"""Streaming job for posts. The job resumes from its checkpoint."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from pinmap.analysis.records import filter_dated_posts, with_keywords
from pinmap.functions.text import has_keyword
from pinmap.operators.spatial_join import spatial_join
from pinmap.sources.dataset import COUNTY_KEY
from pinmap.sources.delimited import with_coordinates
from pinmap.sources.shapefile_reader import read_layer
from pinmap.streaming.runner import (
    TriggerConfig,
    read_parquet_stream,
    upsert_stream,
    deduplicate_stream,
)

WINDOW_KEY = ("geoid", "window_start")


def track_keyword(
    spark: SparkSession,
    input_path: str,
    keyword: str,
    layer_path: str,
    output_path: str,
    key: str = COUNTY_KEY,
    days: int = 7,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Upsert counts of posts with `keyword` per county and sliding window, keyed by `WINDOW_KEY`.

    Windows are `days` days long and start every midnight. Redelivered posts are deduplicated;
    the state store holds only the IDs of posts that contain the keyword.
    """
    counties = read_layer(spark, layer_path, [key]).toDF("geoid", "rings")
    stream_df = with_keywords(read_parquet_stream(spark, input_path, pace))
    matched_posts = filter_dated_posts(
        stream_df.filter(has_keyword("keywords", keyword))
    )
    points = with_coordinates(matched_posts, "longitude", "latitude").select(
        "post_id", "post_time", "x", "y"
    )
    counts = (
        spatial_join(deduplicate_stream(points, "post_id"), counties, ["geoid"])
        .selectExpr("*", f"explode(sequence(0, {days - 1})) AS age")
        .groupBy("geoid", expr("date_sub(date(post_time), age) AS window_start"))
        .agg(count("*").alias("post_count"))
    )
    return upsert_stream(counts, output_path, WINDOW_KEY, pace)
