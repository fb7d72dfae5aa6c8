"""Keyword statistics for posts, overall and per county.

`posts` has a `keywords` array column; `county_posts` also has the `geoid` of a county containing
each post. A keyword counts once per post, however often it occurs, and empty keywords are
ignored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    lag,
    lit,
    posexplode_outer,
    sort_array,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from pinmap.analysis.records import filter_dated_posts
from pinmap.functions.columns import zero_if_null
from pinmap.functions.periods import period_start
from pinmap.functions.text import distinct_keywords
from pinmap.operators.joins import lookup_join, spread
from pinmap.operators.ranking import top_k
from pinmap.sources.scratch import Measured, materialize, materialize_with_stats

KEYWORDS_PER_BLOCK = 64
SKETCH_LG_NOM_ENTRIES = 14


def keyword_counts(posts: DataFrame, *group_columns: str) -> DataFrame:
    """Return `post_count` for each `keyword` within each group."""
    exploded_df = posts.select(
        *group_columns, explode(distinct_keywords("keywords")).alias("keyword")
    )
    return exploded_df.groupBy(*group_columns, "keyword").agg(
        F.count("*").alias("post_count")
    )


def get_top_keywords(county_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most frequent keywords per county, given `keyword_counts` by `geoid`."""
    ranked_df = top_k(
        county_counts, ["geoid"], [desc("post_count"), "keyword"], k, "keyword_rank"
    )
    return ranked_df.select("geoid", "keyword_rank", "keyword", "post_count")


def find_distinctive_keywords(
    county_posts: DataFrame, k: int = 5, min_count: int = 5
) -> DataFrame:
    """Return the top `k` keywords per county by location `quotient`."""
    posts = county_posts.select("post_id", "geoid", "keywords").distinct()
    # Append a null sentinel keyword to each post so the same pass also counts posts per county.
    keywords_with_sentinel = array_append(
        coalesce("keywords", array()), lit(None).cast("string")
    )
    counts = materialize_with_stats(
        keyword_counts(posts.withColumn("keywords", keywords_with_sentinel), "geoid"),
        posts=expr("sum(IF(keyword IS NULL, post_count, 0))"),
    )
    county_totals = counts.frame.filter("keyword IS NULL").selectExpr(
        "geoid", "post_count AS size"
    )
    count = col("post_count")
    total = col("keyword_total")
    candidates = (
        counts.frame.filter("keyword IS NOT NULL")
        .withColumn("keyword_total", F.sum(count).over(Window.partitionBy("keyword")))
        .filter(count >= min_count)
    )
    sort_keys = [(count / total).desc(), count.desc(), "keyword"]
    quotient = (count / col("size")) / (total / lit(counts.statistics["posts"]))
    return (
        top_k(candidates, ["geoid"], sort_keys, k, "keyword_rank")
        .join(county_totals, "geoid")
        .select(
            "geoid", "keyword_rank", "keyword", count, total, quotient.alias("quotient")
        )
    )


def find_trending_keywords(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return each calendar week's top `k` keywords by week-over-week increase in post count."""
    week = period_start("post_time", "week").alias("week_start")
    weekly_posts = (
        filter_dated_posts(posts).select("post_id", week, "keywords").distinct()
    )
    keyword_window = Window.partitionBy("keyword").orderBy("week_start")
    is_consecutive_week = (
        datediff("week_start", lag("week_start").over(keyword_window)) == 7
    )
    previous_count = when(
        is_consecutive_week, lag("post_count").over(keyword_window)
    ).otherwise(0)
    counts = keyword_counts(weekly_posts, "week_start").withColumn(
        "previous_count", previous_count
    )
    delta = col("post_count") - col("previous_count")
    ranked_df = top_k(
        counts.filter(delta > 0),
        ["week_start"],
        [delta.desc(), "keyword"],
        k,
        "keyword_rank",
    )
    return ranked_df.select(
        "week_start", "keyword_rank", "keyword", "post_count", "previous_count"
    )


def find_frequent_pairs(
    posts: DataFrame, min_support: int = 5, block: int = KEYWORDS_PER_BLOCK
) -> DataFrame:
    """Find keyword pairs that co-occur in at least `min_support` posts, with their `lift`.

    Keywords below `min_support` cannot form a frequent pair and are pruned first. Posts with the
    same remaining keywords are merged into one basket, and pair counts are aggregated map-side.
    Baskets with more than `block` keywords are split into blocks and distributed across tasks.
    """
    deduped_posts = posts.select(
        "post_id", distinct_keywords("keywords").alias("keywords")
    ).distinct()
    deduped_posts = materialize_with_stats(deduped_posts)
    frequent_keywords = keyword_counts(deduped_posts.frame).filter(
        col("post_count") >= min_support
    )
    frequent_keywords = materialize_with_stats(
        frequent_keywords.withColumnRenamed("post_count", "total")
    )
    pairs = _count_pairs(_build_baskets(deduped_posts.frame, frequent_keywords), block)
    pairs = pairs.filter(col("post_count") >= min_support)
    for suffix in "ab":
        totals = frequent_keywords.reshaped(
            frequent_keywords.frame.toDF(f"keyword_{suffix}", f"total_{suffix}")
        )
        pairs = lookup_join(pairs, totals, [f"keyword_{suffix}"])
    lift = f"post_count * {deduped_posts.rows}D / (double(total_a) * total_b) AS lift"
    return pairs.selectExpr("keyword_a", "keyword_b", "post_count", lift)


def estimate_vocabulary_sizes(county_posts: DataFrame) -> DataFrame:
    """Count posts and estimate distinct keywords per county, per `state_code` and nationwide.

    One theta sketch is built per county, then merged for states and the country. A sketch retains
    the smallest hashes, so it is exact for small vocabularies and, unlike `hll_sketch_agg`, gives
    the same estimate regardless of duplicates, row order or partitioning.
    """
    exploded_df = county_posts.select(
        "state_code", "geoid", posexplode_outer(array_remove("keywords", ""))
    )
    county_sketches = exploded_df.groupBy("state_code", "geoid").agg(
        count_if(zero_if_null("pos") == 0).alias("posts"),
        theta_sketch_agg("col", SKETCH_LG_NOM_ENTRIES).alias("sketch"),
    )
    rollup_df = county_sketches.rollup("state_code", "geoid").agg(
        expr(
            "array('county', 'state', NULL, 'country')[int(grouping_id())] AS area_level"
        ),
        F.sum("posts").alias("post_count"),
        theta_sketch_estimate(theta_union_agg("sketch", SKETCH_LG_NOM_ENTRIES)).alias(
            "keyword_estimate"
        ),
    )
    area_code = "coalesce(geoid, state_code, 'all') AS area_code"
    return rollup_df.selectExpr(
        "area_level", area_code, "post_count", "keyword_estimate"
    )


def _build_baskets(posts: DataFrame, frequent_keywords: Measured) -> DataFrame:
    """Return each sorted set of two or more frequent keywords (`words`) with its post `count`."""
    exploded_df = posts.selectExpr("post_id", "explode(keywords) AS keyword")
    return materialize(
        lookup_join(exploded_df, frequent_keywords, ["keyword"], "semi")
        .groupBy("post_id")
        .agg(sort_array(collect_list("keyword")).alias("words"))
        .filter("array_size(words) > 1")
        .groupBy("words")
        .count()
    )


def _count_pairs(baskets: DataFrame, block: int) -> DataFrame:
    """Count posts per keyword pair. Each row pairs only its first `block` words with later ones."""
    small_baskets = baskets.filter(f"array_size(words) <= {block}")
    basket_suffixes = (
        baskets.filter(f"array_size(words) > {block}")
        .selectExpr("*", f"explode(sequence(1, array_size(words), {block})) AS start")
        .selectExpr("slice(words, start, array_size(words)) AS words", "count")
    )
    return (
        small_baskets.unionByName(spread(basket_suffixes, "words"))
        .selectExpr("*", f"posexplode(slice(words, 1, {block})) AS (place, keyword_a)")
        .selectExpr(
            "*", "explode(slice(words, place + 2, array_size(words))) AS keyword_b"
        )
        .groupBy("keyword_a", "keyword_b")
        .agg(F.sum("count").alias("post_count"))
    )
