"""Keyword analysis queries over posts."""

from pyspark.sql import DataFrame, SparkSession

from pinmap.analysis import keywords
from pinmap.analysis.records import get_located_posts, with_keywords
from pinmap.functions.text import distinct_keywords
from pinmap.jobs.maps import map_keyword_counts
from pinmap.jobs.posts import count_by_keyword
from pinmap.ml.topics import county_topic_mix
from pinmap.operators.heavy_hitters import heavy_hitters
from pinmap.operators.spatial_join import spatial_join
from pinmap.queries import definitions as sql
from pinmap.queries.inputs import stage_converted_posts
from pinmap.queries.layers import with_geometry_measures, map_measures_sql
from pinmap.sources.dataset import read_table, read_tables, table_path
from pinmap.sources.parquet import write_parquet
from pinmap.sources.scratch import new_scratch_path

KEYWORD = "love"
MIN_KEYWORD_SUPPORT = 0.005
FREQUENCY_ERROR_BOUND = 0.0005


def count_keyword_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count converted posts containing the keyword "love" per county."""
    return count_by_keyword(
        spark, stage_converted_posts(spark, data_dir), KEYWORD
    ).table


KEYWORD_COUNTS_SQL = f"""
    SELECT geoid AS CountyID, count(*) AS count
    FROM {sql.COUNTY_POSTS} WHERE list_contains(words, 'love') GROUP BY geoid"""


def keyword_choropleth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a shapefile of "love" post counts per county and return its records."""
    posts_path = stage_converted_posts(spark, data_dir)
    counties_path = table_path(data_dir, "counties")
    output = new_scratch_path(spark, "keyword-map")
    result = map_keyword_counts(
        spark, posts_path, KEYWORD, counties_path, output, "geoid", "county_name"
    )
    return with_geometry_measures(result.table)


KEYWORD_MAP_SQL = f"""
    SELECT CountyID, county_name AS NAME, count, ring_count, vertex_count, area
    FROM ({KEYWORD_COUNTS_SQL}) JOIN counties ON geoid = CountyID
    JOIN {map_measures_sql("counties", "geoid")} USING (geoid)"""


def top_keywords_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all keyword counts to Parquet and return the top ten keywords per county."""
    counts = keywords.keyword_counts(_load_county_posts(spark, data_dir), "geoid")
    return keywords.get_top_keywords(
        write_parquet(counts, new_scratch_path(spark, "keyword-counts"))
    )


TOP_KEYWORDS_SQL = f"""
    SELECT geoid,
        row_number() OVER (PARTITION BY geoid ORDER BY count(*) DESC, keyword)::INT AS keyword_rank,
        keyword, count(*) AS post_count
    FROM (SELECT geoid, unnest(words) AS keyword FROM {sql.COUNTY_POSTS})
    GROUP BY geoid, keyword QUALIFY keyword_rank <= 10"""


def distinctive_keywords_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most overrepresented keywords per county, ranked by location quotient."""
    return keywords.find_distinctive_keywords(_load_county_posts(spark, data_dir))


DISTINCTIVE_KEYWORDS_SQL = f"""
    WITH pairs AS (
        SELECT *, count(*) OVER (PARTITION BY geoid) AS c, count(*) OVER () AS n
        FROM (SELECT DISTINCT post_id, geoid, words FROM {sql.COUNTY_POSTS})),
    counts AS (
        SELECT geoid, keyword, c, n, count(*) AS post_count,
            sum(count(*)) OVER (PARTITION BY keyword)::BIGINT AS keyword_total
        FROM (SELECT geoid, c, n, unnest(words) AS keyword FROM pairs) GROUP BY 1, 2, 3, 4)
    SELECT geoid, row_number() OVER (
            PARTITION BY geoid ORDER BY post_count / keyword_total DESC, post_count DESC, keyword
        )::INT AS keyword_rank,
        keyword, post_count, keyword_total, (post_count / c) / (keyword_total / n) AS quotient
    FROM counts WHERE post_count >= 5 QUALIFY keyword_rank <= 5"""


def trending_keywords_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten keywords by week-over-week increase in post count."""
    return keywords.find_trending_keywords(_posts(spark, data_dir))


TRENDING_KEYWORDS_SQL = f"""
    WITH weekly AS (
        SELECT date_trunc('week', t)::DATE AS week_start, keyword, count(DISTINCT post_id) AS n
        FROM (SELECT *, unnest(words) AS keyword FROM {sql.POSTS}) WHERE t IS NOT NULL GROUP BY ALL)
    SELECT cur.week_start, row_number() OVER (
            PARTITION BY cur.week_start ORDER BY cur.n - coalesce(prev.n, 0) DESC, cur.keyword
        )::INT AS keyword_rank,
        cur.keyword, cur.n AS post_count, coalesce(prev.n, 0) AS previous_count
    FROM weekly cur
    LEFT JOIN weekly prev ON prev.keyword = cur.keyword AND prev.week_start = cur.week_start - 7
    WHERE post_count > previous_count QUALIFY keyword_rank <= 10"""


def keyword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keyword pairs that co-occur in at least five posts."""
    return keywords.find_frequent_pairs(_posts(spark, data_dir))


KEYWORD_PAIRS_SQL = f"""
    WITH held AS (
        SELECT *, count(*) OVER (PARTITION BY keyword) AS total
        FROM (SELECT DISTINCT post_id, unnest(words) AS keyword FROM {sql.POSTS}))
    SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS post_count,
        count(*) * (SELECT count(DISTINCT post_id) FROM posts) / (a.total * b.total) AS lift
    FROM held a JOIN held b USING (post_id) WHERE a.keyword < b.keyword
    GROUP BY a.keyword, b.keyword, a.total, b.total HAVING count(*) >= 5"""


def keyword_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 12-topic model on the posts and return each county's topic distribution."""
    posts, counties = read_tables(spark, data_dir, "posts", "counties")
    return county_topic_mix(get_located_posts(posts), counties)


def approx_distinct_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct keyword counts at the county, state and national levels."""
    return keywords.estimate_vocabulary_sizes(
        _load_county_posts(spark, data_dir, "state_code")
    )


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keywords that appear in at least 0.5% of posts, with approximate counts."""
    post_keywords = _posts(spark, data_dir).select(
        distinct_keywords("keywords").alias("keywords")
    )
    frequent_keywords = heavy_hitters(
        post_keywords, "keywords", MIN_KEYWORD_SUPPORT, FREQUENCY_ERROR_BOUND
    )
    return frequent_keywords.toDF("keyword", "post_estimate")


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_keywords(read_table(spark, data_dir, "posts"))


def _load_county_posts(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    posts, counties = read_tables(spark, data_dir, "posts", "counties")
    return spatial_join(get_located_posts(posts), counties, ["geoid", *attributes])
