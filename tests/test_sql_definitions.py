"""Test every query that can be expressed in SQL against its DuckDB definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pinmap.queries import (
    arrests,
    calendar,
    density,
    keywords,
    layers,
    neighbours,
    ranges,
    raw_files,
    streams,
    updates,
    zones,
)
from tests.support import assert_matches_sql

DEFINITIONS = {
    raw_files.infer_incident_schema: raw_files.COLUMN_PROFILES_SQL,
    raw_files.quarantine_incident_lines: raw_files.REJECTED_LINES_SQL,
    zones.tag_incidents_with_zip: zones.INCIDENT_ZIPS_SQL,
    zones.tag_incidents_with_parcel: zones.INCIDENT_PARCELS_SQL,
    zones.incidents_by_land_use: zones.LAND_USE_COUNTS_SQL,
    zones.zip_choropleth: zones.ZIP_MAP_SQL,
    zones.sql_over_prepared_incidents: zones.MENTIONS_SQL,
    zones.zip_match_audit: zones.MATCH_AUDIT_SQL,
    zones.zip_from_street_block: zones.BLOCK_VOTES_SQL,
    zones.nearest_zip_for_uncovered: zones.NEAREST_ZIPS_SQL,
    zones.zip_for_swapped_points: zones.SWAPPED_POINTS_SQL,
    zones.zip_monthly_trend: zones.ZIP_MONTHS_SQL,
    zones.zip_top_offense_types: zones.TOP_OFFENSE_TYPES_SQL,
    zones.zip_arrest_rates: zones.ARREST_RATES_SQL,
    zones.zip_density_classes: zones.DENSITY_CLASSES_SQL,
    zones.zip_neighbour_comparison: zones.NEIGHBOUR_MEANS_SQL,
    zones.incidents_by_county_and_zip: zones.COUNTY_ZIP_COUNTS_SQL,
    zones.incidents_and_posts_by_zip: zones.INCIDENT_AND_POST_COUNTS_SQL,
    keywords.count_keyword_by_county: keywords.KEYWORD_COUNTS_SQL,
    keywords.keyword_choropleth: keywords.KEYWORD_MAP_SQL,
    keywords.top_keywords_by_county: keywords.TOP_KEYWORDS_SQL,
    keywords.distinctive_keywords_by_county: keywords.DISTINCTIVE_KEYWORDS_SQL,
    keywords.trending_keywords_by_week: keywords.TRENDING_KEYWORDS_SQL,
    keywords.keyword_pairs: keywords.KEYWORD_PAIRS_SQL,
    calendar.incidents_per_year: calendar.YEARLY_COUNTS_SQL,
    calendar.incidents_per_month: calendar.MONTHLY_COUNTS_SQL,
    calendar.incidents_per_day: calendar.DAILY_COUNTS_SQL,
    calendar.weekday_hour_profile: calendar.WEEKDAY_HOUR_SHARES_SQL,
    calendar.district_daily_spikes: calendar.DAILY_SPIKES_SQL,
    ranges.range_report: ranges.RANGE_REPORT_SQL,
    ranges.report_monthly_trend: ranges.REPORT_TREND_SQL,
    ranges.report_location_density: ranges.REPORT_DENSITY_SQL,
    ranges.incident_extent: ranges.EXTENT_SQL,
    ranges.partition_incident_store: ranges.YEARLY_EXTENTS_SQL,
    ranges.batch_range_reports: ranges.REQUEST_TOTALS_SQL,
    arrests.incident_text_tokens: arrests.TOKEN_COUNTS_SQL,
    arrests.arrest_label_index: arrests.LABEL_INDEX_SQL,
    arrests.arrest_baseline_metrics: arrests.BASELINE_METRICS_SQL,
    arrests.arrest_threshold_curve: arrests.THRESHOLD_CURVE_SQL,
    layers.validate_parcel_polygons: layers.PARCEL_PROBLEMS_SQL,
    updates.incident_table_diff: updates.TABLE_DIFFERENCES_SQL,
    updates.merge_incident_updates: updates.MERGED_INCIDENTS_SQL,
    updates.refresh_daily_counts: updates.REFRESHED_COUNTS_SQL,
    updates.incident_correction_audit: updates.CORRECTED_COLUMNS_SQL,
    updates.incident_version_history: updates.VERSION_SPANS_SQL,
    updates.incidents_as_of: updates.AS_OF_SNAPSHOT_SQL,
    density.beat_boundary_conflicts: density.BEAT_CONFLICTS_SQL,
    density.hotspot_hit_rates: density.HIT_RATES_SQL,
    density.density_tile_pyramid: density.TILE_PYRAMID_SQL,
    density.incident_heat_surface: density.HEAT_SURFACE_SQL,
    density.grid_hotspot_scores: density.HOTSPOT_SCORES_SQL,
    density.hotspot_regions: density.DENSE_REGIONS_SQL,
    density.repeat_address_concentration: density.ADDRESS_CONCENTRATION_SQL,
    density.incident_centres: density.CENTRES_SQL,
    neighbours.posts_near_incidents: neighbours.FOLLOWING_POSTS_SQL,
    neighbours.near_repeat_incidents: neighbours.NEAR_REPEATS_SQL,
    neighbours.nearest_incidents: neighbours.NEAREST_INCIDENTS_SQL,
    neighbours.incident_density_clusters: neighbours.DENSITY_CLUSTERS_SQL,
    neighbours.incident_series: neighbours.SERIES_SQL,
    streams.stream_prepare_incidents: streams.PREPARED_ARRIVALS_SQL,
    streams.stream_zip_daily_counts: streams.ZIP_DAYS_SQL,
    streams.stream_keyword_by_county: streams.KEYWORD_WINDOWS_SQL,
    streams.stream_latest_incidents: streams.LATEST_VERSIONS_SQL,
    streams.stream_range_alerts: streams.RANGE_ALERTS_SQL,
    streams.stream_block_bursts: streams.BLOCK_BURSTS_SQL,
}


@pytest.fixture(scope="module")
def cases(spark, shuffling_spark, small_data, odd_data):
    """Give each case its own session, since queries may register their tables as temp views."""
    return {
        "sample": (spark, small_data),
        "odd": (spark.newSession(), odd_data),
        "odd-shuffled": (shuffling_spark, odd_data),
    }


@pytest.fixture(scope="module")
def results(request, cases):
    """Run the selected queries in a thread pool, since each one mostly waits on data this small."""

    def run_query(query, case):
        return query(*cases[case]).toArrow()

    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    pool = ThreadPoolExecutor(6)
    yield {
        test.name: pool.submit(run_query, **test.callspec.params)
        for test in module_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", ["sample", "odd", "odd-shuffled"])
@pytest.mark.parametrize("query", DEFINITIONS)
def test_query_matches_sql_definition(request, results, cases, query, case):
    _, data_dir = cases[case]
    assert_matches_sql(
        results[request.node.name].result(), DEFINITIONS[query], data_dir
    )
