"""Tests that sketches, samples and summaries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from pinmap.analysis.density import stratified_sample
from pinmap.analysis.keywords import estimate_vocabulary_sizes
from pinmap.queries import definitions as sql
from pinmap.queries import density, keywords, ranges
from pinmap.sources.dataset import read_table
from tests.support import assert_same_rows, query_rows


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_vocabulary_sizes_are_within_five_percent(spark, data_dir):
    post_counts = Counter()
    vocabulary = defaultdict(set)
    county_posts_sql = f"SELECT geoid, state_code, words FROM {sql.COUNTY_POSTS} JOIN counties USING (geoid)"
    for geoid, state, words in query_rows(county_posts_sql, data_dir):
        for area in (("county", geoid), ("state", state), ("country", "all")):
            post_counts[area] += 1
            vocabulary[area].update(words or [])
    rows = keywords.approx_distinct_keywords(spark, data_dir).collect()
    actual = {row[:2]: row[2:] for row in rows}
    sizes = {
        area: pytest.approx(len(words), rel=0.05) for area, words in vocabulary.items()
    }
    assert actual == {area: (count, sizes[area]) for area, count in post_counts.items()}


def test_vocabulary_sizes_are_independent_of_duplicates_and_partitioning(spark):
    posts_df = spark.range(40_000).selectExpr(
        "string(id % 2) AS state_code",
        "string(id % 40) AS geoid",
        "array(string(id)) AS keywords",
    )
    duplicated_df = posts_df.union(posts_df).repartition(3)
    assert_same_rows(
        *(
            estimate_vocabulary_sizes(df).drop("post_count")
            for df in (posts_df, duplicated_df)
        )
    )


def test_finds_all_frequent_keywords_within_error_bound(spark, data_dir):
    posts = query_rows(f"SELECT words FROM {sql.POSTS}", data_dir)
    exact_counts = Counter(word for (words,) in posts for word in words or [])
    estimates = dict(keywords.approx_frequent_keywords(spark, data_dir).collect())
    assert {
        word for word, count in exact_counts.items() if count >= 0.005 * len(posts)
    } <= set(estimates)
    for word, estimate in estimates.items():
        assert exact_counts[word] >= 0.004 * len(posts)
        assert abs(estimate - exact_counts[word]) <= 0.001 * len(posts)


def test_district_extent_quantiles_are_within_rank_error(spark, data_dir):
    coordinates_sql = f"""
        SELECT district, list(x ORDER BY x), list(y ORDER BY y)
        FROM incidents WHERE {sql.HAS_COORDINATES} GROUP BY district"""
    actual = {
        row.district: row
        for row in ranges.approx_district_extents(spark, data_dir).collect()
    }
    for district, *columns in query_rows(coordinates_sql, data_dir):
        row = actual.pop(district)
        assert row.point_count == len(columns[0])
        tolerance = 0.001 * row.point_count + 1
        for values, estimates in zip(columns, (row[2:5], row[5:])):
            for quantile, estimate in zip((0.01, 0.5, 0.99), estimates):
                min_rank = bisect_left(values, estimate) + 1
                max_rank = bisect_right(values, estimate)
                assert (
                    min_rank <= max_rank
                    and min_rank - tolerance
                    <= quantile * len(values)
                    <= max_rank + tolerance
                )
    assert not actual


def test_range_estimates_are_bounded_by_inner_and_outer_range_counts(spark, data_dir):
    def build_count_sql(margin, extra_days):
        return f"""(
            SELECT count(*) FROM {sql.INCIDENTS_WITH_TIME} WHERE t >= t0 AND t < t1 + INTERVAL {extra_days} DAYS
                AND x BETWEEN x_min - {margin} AND x_max + {margin}
                AND y BETWEEN y_min - {margin} AND y_max + {margin}
                AND t0 <= t1 AND x_min <= x_max AND y_min <= y_max)"""

    counts_sql = f"{build_count_sql(-1 / 256, 0)}, {build_count_sql(1 / 256, 1)}"
    bounds = query_rows(
        f"SELECT request_id, {counts_sql} FROM {sql.REQUESTS} WHERE is_valid", data_dir
    )
    estimates = dict(ranges.approx_range_counts(spark, data_dir).collect())
    assert len(estimates) == len(bounds)
    assert all(
        lower <= estimates[request_id] <= upper for request_id, lower, upper in bounds
    )


def test_sample_keeps_sparse_cells_and_is_independent_of_partitioning(spark, data_dir):
    cell_counts_sql = f"""
        SELECT floor(x * 32), floor(y * 32), count(DISTINCT incident_id)
        FROM incidents WHERE {sql.VALID_LON_LAT} GROUP BY ALL"""
    sample = density.scatter_plot_sample(spark, data_dir).collect()
    weights = defaultdict(list)
    for row in sample:
        weights[row.cell_x, row.cell_y].append(row.weight)
    cell_counts = {
        (x, y): count for x, y, count in query_rows(cell_counts_sql, data_dir)
    }
    assert weights == {
        cell: [n / min(n, 20)] * min(n, 20) for cell, n in cell_counts.items()
    }
    assert len({row.incident_id for row in sample}) == len(sample)
    repartitioned_df = read_table(spark, data_dir, "incidents").repartition(5)
    assert set(
        stratified_sample(repartitioned_df, 1 / 32, 20, seed=42).collect()
    ) == set(sample)
    assert set(
        stratified_sample(repartitioned_df, 1 / 32, 20, seed=43).collect()
    ) != set(sample)
