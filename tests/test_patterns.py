"""Test that forecasts, clusters, topics and scans recover synthetic patterns or beat a baseline."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations, product

import numpy as np
import pytest

from pinmap.analysis.emerging import detect_emerging_hotspots
from pinmap.analysis.keywords import find_frequent_pairs
from pinmap.ml.forecast import forecast_holdout_year
from pinmap.ml.topics import SMOOTHING_POSTS, county_topic_mix, fit_topics
from pinmap.queries import calendar, density, keywords, zones
from pinmap.queries import definitions as sql
from pinmap.sources.dataset import read_table
from tests.support import assert_same_rows, make_layer, rectangle, query_rows

POST_SCHEMA = "post_id long, keywords array<string>"


@pytest.mark.parametrize("dataset", ["medium_data", "odd_data"])
def test_forecast_includes_actual_and_prior_year_counts(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    counts = Counter(
        query_rows(
            f"SELECT district, year(t), month(t) FROM {sql.INCIDENTS_WITH_TIME}",
            data_dir,
        )
    )
    rows = calendar.district_month_forecast(spark, data_dir).collect()
    assert set(Counter(row.district for row in rows).values()) == {12}
    for district, month, actual, year_ago, forecast in rows:
        assert actual == counts[district, month.year, month.month]
        assert year_ago == counts[district, month.year - 1, month.month]
        assert 0 <= forecast < float("inf")


def test_forecast_beats_seasonal_baseline_without_holdout_leakage(spark, medium_data):
    incidents = read_table(spark, medium_data, "incidents")
    result = forecast_holdout_year(incidents)
    error_exprs = (
        f"sum(abs({column} - actual_count))"
        for column in ("forecast", "year_ago_count")
    )
    model_error, baseline_error, year = result.selectExpr(
        *error_exprs, "max(year(month_start))"
    ).first()
    assert model_error <= 0.95 * baseline_error
    doubled_holdout = incidents.union(
        incidents.filter(incidents.date_text.contains(f"/{year} "))
    )
    assert_same_rows(
        forecast_holdout_year(doubled_holdout).drop("actual_count"),
        result.drop("actual_count"),
    )


@pytest.mark.parametrize("growth", [1.5, 1, 0.4])
def test_forecast_handles_steep_trends_and_partial_first_year(spark, growth):
    def monthly_count(year, month):
        return round((300 + 20 * month) * growth ** (year - 2019))

    months = [(2016, 11), (2016, 12), *product(range(2017, 2022), range(1, 13))]
    rows = [("01", datetime(*month, 1), monthly_count(*month)) for month in months]
    monthly = spark.createDataFrame(
        rows, "district string, incident_time timestamp_ntz, n int"
    )
    for row in forecast_holdout_year(
        monthly.selectExpr("*", "explode(sequence(1, n))")
    ).collect():
        assert row.forecast == pytest.approx(row.actual_count, rel=0.03)


@pytest.mark.parametrize("dataset", ["medium_data", "odd_data"])
def test_zip_areas_are_assigned_to_nearest_centroid(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    counts_by_zip = defaultdict(Counter)
    offense_query = f"SELECT zip_code, primary_type FROM {sql.PREPARED_INCIDENTS} WHERE primary_type IS NOT NULL"
    for code, offense in query_rows(offense_query, data_dir):
        counts_by_zip[code][offense] += 1
    rows = sorted(zones.zip_offense_profiles(spark, data_dir).collect())
    totals = sorted(
        (code, counts.total())
        for code, counts in counts_by_zip.items()
        if counts.total() >= 20
    )
    assert [row[:2] for row in rows] == totals
    labels = np.array([row.group_no for row in rows])
    assert list(dict.fromkeys(labels)) == list(range(min(len(rows), 5)))

    offenses = sorted(set().union(*counts_by_zip.values()))
    profiles = np.array(
        [
            [counts_by_zip[code][offense] / total for offense in offenses]
            for code, total in totals
        ]
    )
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    for row, profile in zip(rows, profiles):
        distances = np.linalg.norm(centroids - profile, axis=1)
        assert row.distance == pytest.approx(distances[row.group_no], abs=1e-7)
        assert row.distance <= distances.min() + 1e-7


@pytest.mark.parametrize("count", [400, 70_000])
def test_topic_model_recovers_known_topics_regardless_of_vocabulary_size(spark, count):
    rng = random.Random(0)
    true_topics = {
        "west": [f"sea{n}" for n in range(8)],
        "east": [f"ski{n}" for n in range(8)],
    }
    rows = [
        (
            post_id,
            [
                *rng.sample(true_topics["east" if post_id % 2 else "west"], 3),
                "love",
                f"#{post_id}",
            ],
        )
        for post_id in range(count)
    ]
    posts = spark.createDataFrame(
        [*rows, *rows[:9], (-1, None), (-2, [""])], POST_SCHEMA
    )
    posts = posts.selectExpr("*", "post_id % 2 + 0.5D AS x", "0.5D AS y")
    counties = {"west": [rectangle(0, 0, 1, 1)], "east": [rectangle(1, 0, 2, 1)]}
    topic_mix = county_topic_mix(
        posts, make_layer(spark, counties, "geoid"), topics=2, passes=8
    )
    dominant_topics = topic_mix.filter("topic_share > 0.95").collect()
    assert {
        row.geoid: sorted(row.topic_keywords.split(",")) for row in dominant_topics
    } == true_topics
    assert [row.post_count for row in dominant_topics] == [count / 2] * 2


def test_additional_passes_do_not_reshuffle_posts(spark, stored_plans):
    posts = spark.createDataFrame(
        [(n, [f"a{n % 3}", f"b{n % 5}"]) for n in range(30)], POST_SCHEMA
    )

    def count_shuffles(passes):
        stored_plans.clear()
        fit_topics(posts, topics=2, passes=passes, seed=0)
        return "".join(stored_plans).count("hashpartitioning(post")

    assert count_shuffles(3) == count_shuffles(1)


@pytest.mark.parametrize("common_bytes", [0, 150, 10_000], ids=["none", "some", "all"])
def test_topic_model_matches_reference_regardless_of_common_keyword_limit(
    spark, monkeypatch, common_bytes
):
    monkeypatch.setattr("pinmap.ml.vocabulary.COMMON_BYTES", common_bytes)
    rng = random.Random(0)
    documents = [
        sorted({f"é{int(rng.paretovariate(0.5))}" for _ in range(3)}) for _ in range(80)
    ]
    documents.append(["lone"])
    posts = spark.createDataFrame(list(enumerate(documents)), POST_SCHEMA)
    initial_model = fit_topics(posts, topics=3, passes=0, seed=0)
    vocabulary = initial_model.table.select("keyword", *initial_model.topics).collect()
    doc_term_matrix = np.array(
        [[row.keyword in document for row in vocabulary] for document in documents],
        float,
    )
    doc_freqs = doc_term_matrix.sum(axis=0)[:, None]
    topic_weights = np.array([row[1:] for row in vocabulary])
    posteriors = (
        doc_term_matrix
        @ (topic_weights / doc_freqs)
        / doc_term_matrix.sum(axis=1, keepdims=True)
    )
    evidence_weight = (doc_freqs - 1) / (doc_freqs - 1 + SMOOTHING_POSTS)
    for _ in range(3):
        totals = topic_weights.sum(axis=0) + 1
        log_lifts = np.log(
            evidence_weight * topic_weights / doc_freqs / (totals / totals.sum())
            + 1
            - evidence_weight
        )
        scores = np.exp(doc_term_matrix @ log_lifts) * (posteriors.sum(axis=0) + 1)
        posteriors = scores / scores.sum(axis=1, keepdims=True)
        topic_weights = doc_term_matrix.T @ posteriors

    model = fit_topics(posts, topics=3, passes=2, seed=0)
    actual = model.claims(posts.withColumn("number", posts.post_id))
    assert_same_rows(
        actual, [(post_id, *row) for post_id, row in enumerate(posteriors.tolist())]
    )
    assert model.table.count() == len(vocabulary)


def test_topic_shares_sum_to_one_for_each_county_with_keywords(spark, odd_data):
    expected_sql = f"""
        SELECT geoid, count(DISTINCT post_id), 1::DOUBLE
        FROM {sql.COUNTY_POSTS} WHERE len(words) > 0 GROUP BY geoid"""
    by_county = keywords.keyword_topics(spark, odd_data).groupBy("geoid", "post_count")
    assert_same_rows(by_county.sum("topic_share"), query_rows(expected_sql, odd_data))


def test_frequent_pairs_are_complete_for_posts_exceeding_block_size(spark):
    rng = random.Random(0)
    posts = [rng.sample("abcdefghijklmnop", rng.randint(1, 14)) for _ in range(40)]
    counts = Counter(pair for post in posts for pair in combinations(sorted(post), 2))
    actual = find_frequent_pairs(
        spark.createDataFrame(list(enumerate(posts)), POST_SCHEMA), 8, block=4
    )
    assert_same_rows(
        actual.drop("lift"), [(*pair, n) for pair, n in counts.items() if n >= 8]
    )


def test_hotspot_scan_detects_outbreak_and_ignores_purely_spatial_or_temporal_peaks(
    spark,
):
    rng = random.Random(0)
    first_monday = datetime(2020, 1, 6)

    def sample_baseline_cell():
        return (2, 2) if rng.random() < 0.3 else (rng.randrange(10), rng.randrange(10))

    weeks = [rng.randrange(60) for _ in range(6000)] + [30] * 300
    events = [(*sample_baseline_cell(), week) for week in weeks] + [(7, 7, 50)] * 25
    rows = [
        (
            incident_id,
            x + 0.5,
            y + 0.5,
            first_monday + timedelta(weeks=week, days=rng.randrange(7)),
        )
        for incident_id, (x, y, week) in enumerate(events)
    ]
    schema = "incident_id long, x double, y double, incident_time timestamp_ntz"
    incidents = spark.createDataFrame(
        [*rows, *rows[:1] * 50, (-1, None, 0.0, None)], schema
    )
    [hotspot] = detect_emerging_hotspots(incidents, side=1.0, alpha=0.001).collect()
    assert hotspot[:6] == (7.0, 7.0, 8.0, 8.0, date(2020, 12, 21), date(2020, 12, 27))
    assert hotspot.incident_count >= 25 and hotspot.expected_count < 2


def test_hotspot_scan_reports_only_significant_excess_counts(spark, medium_data):
    hotspots = density.emerging_hotspot_scan(spark, medium_data).collect()
    assert hotspots and all(
        r.incident_count > r.expected_count and r.p_value <= 0.05 for r in hotspots
    )
