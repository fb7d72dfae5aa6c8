"""Derived incident and post columns shared across analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from pinmap.functions.columns import evaluate_once
from pinmap.functions.parsing import parse_incident_time, parse_post_time
from pinmap.functions.text import keywords
from pinmap.sources.delimited import with_coordinates

LABELS = ("false", "true")


def with_incident_time(incidents: DataFrame) -> DataFrame:
    """Add `incident_time` if the column is missing. It is null where `date_text` fails to parse."""
    if "incident_time" in incidents.columns:
        return incidents
    return incidents.withColumn(
        "incident_time", evaluate_once(parse_incident_time("date_text"))
    )


def filter_dated_incidents(incidents: DataFrame) -> DataFrame:
    """Return the incidents with a non-null `incident_time`."""
    return with_incident_time(incidents).filter("incident_time IS NOT NULL")


def incident_day() -> Column:
    """Return the date part of `incident_time`."""
    return col("incident_time").cast("date").alias("incident_day")


def is_labelled() -> Column:
    """Check whether `arrest` (string or boolean) is exactly `true` or `false`."""
    return col("arrest").cast("string").isin(*LABELS)


def is_arrest() -> Column:
    """Check whether `arrest` (string or boolean) is exactly `true`."""
    return col("arrest").cast("string") == "true"


def with_keywords(posts: DataFrame) -> DataFrame:
    """Add a `keywords` array extracted from each post's text."""
    return posts.withColumn("keywords", keywords("post_text"))


def get_located_posts(posts: DataFrame) -> DataFrame:
    """Return posts with `keywords`, `x` and `y` columns added."""
    return with_keywords(with_coordinates(posts, "longitude", "latitude"))


def filter_dated_posts(posts: DataFrame) -> DataFrame:
    """Parse `time_text` into `post_time` and drop posts where parsing fails."""
    parsed = posts.withColumn("post_time", evaluate_once(parse_post_time("time_text")))
    return parsed.filter("post_time IS NOT NULL")
