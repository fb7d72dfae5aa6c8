"""Stage dataset tables in shared scratch directories for jobs that read files."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from pinmap.analysis.records import get_located_posts
from pinmap.jobs.posts import converted_posts
from pinmap.sources.dataset import read_table, read_tables
from pinmap.sources.landing import restore_archives, restore_text_files
from pinmap.sources.scratch import new_scratch_path


def stage_text_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Restore text files from a table of lines to a new scratch directory and return its path."""
    return restore_text_files(
        read_table(spark, data_dir, table), new_scratch_path(spark, table)
    )


def stage_layer_archives(spark: SparkSession, data_dir: str, layer: str) -> str:
    """Write a layer's zipped shapefiles to a new scratch directory and return its path."""
    archives_df = read_table(spark, data_dir, "layer_archives").filter(
        col("layer") == layer
    )
    return restore_archives(archives_df, new_scratch_path(spark, "layer"))


def stage_converted_posts(spark: SparkSession, data_dir: str) -> str:
    """Write posts in the `convert-posts` format to a new scratch directory and return its path."""
    posts_df, counties_df = read_tables(spark, data_dir, "posts", "counties")
    converted_df = converted_posts(
        get_located_posts(posts_df), counties_df, "geoid", "post_text", "time_text"
    )
    converted_df.write.parquet(output_path := new_scratch_path(spark, "converted"))
    return output_path
