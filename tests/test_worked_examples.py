"""Test the analyses on small inputs with hand-computed expected results."""

from datetime import date, datetime

import pyarrow.parquet as pq

from pinmap.analysis import corrections, coverage, density, zones
from pinmap.functions.geometry import RINGS_TYPE
from pinmap.functions.grid import BoundingBox
from pinmap.queries.density import BEAT_CONFLICTS_SQL, beat_boundary_conflicts
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_layer,
    rectangle,
    make_session,
)

POINT_SCHEMA = "incident_id long, x double, y double"
INCIDENT_SCHEMA = "incident_id long, beat string, updated_on timestamp_ntz"
MONDAY, TUESDAY, FRIDAY = (datetime(2021, 3, day) for day in (1, 2, 5))


def test_incident_is_counted_once_per_land_use(spark):
    squares = [("home", 0, 2), ("home", 1, 3), (None, 1, 2), ("park", 8, 9)]
    parcel_rows = [
        (land_use, [rectangle(low, low, high, high)]) for land_use, low, high in squares
    ]
    parcels_df = spark.createDataFrame(
        parcel_rows, f"land_use string, rings {RINGS_TYPE}"
    )
    rows = [(1, 1.5, 1.5, "true")] * 2
    rows += [(2, 0.0, 0.0, "Y"), (3, 3.0, 3.0, None), (4, 5.0, 5.0, "true")]
    incidents_df = spark.createDataFrame(rows, f"{POINT_SCHEMA}, arrest string")
    expected = [("home", 2, 3, 1, 1.5), (None, 1, 1, 1, 1.0), ("park", 1, 0, 0, 0.0)]
    assert_same_rows(zones.count_by_land_use(incidents_df, parcels_df), expected)


def test_coordinates_are_swapped_only_for_unmatched_points(spark):
    zip_areas_df = make_layer(spark, {"a": [rectangle(0, 0, 9, 2)]}, "zip_code")
    rows = [
        (1, 1.0, 8.0),
        (2, 1.0, 2.0),
        (3, 8.0, 1.0),
        (4, 8.0, 8.0),
        (5, None, 1.0),
    ] * 2
    actual_df = coverage.impute_zip_by_coordinate_swap(
        spark.createDataFrame(rows, POINT_SCHEMA), zip_areas_df
    )
    assert_same_rows(actual_df, [(1, 8.0, 1.0, "a")])


def test_address_concentration_reports_cumulative_shares(spark):
    x_coords = [0.0] * 4 + [1.0] * 2 + [2.0, 3.0, None]
    rows = [(incident_id, x, 0.0) for incident_id, x in enumerate(x_coords)]
    actual_df = density.compute_address_concentration(
        spark.createDataFrame(rows + rows[:1], POINT_SCHEMA)
    )
    assert_same_rows(
        actual_df, [(4, 1, 4, 0.25, 0.5), (2, 1, 2, 0.5, 0.75), (1, 2, 2, 1.0, 1.0)]
    )


def test_audit_distinguishes_changed_filled_and_cleared_values(spark):
    export_rows = [(1, "a", TUESDAY), (2, None, TUESDAY), (3, "a", None)]
    export_rows += [(4, "a", TUESDAY), (5, "a", MONDAY)]
    changes = [
        (1, "b", TUESDAY),
        (2, "b", FRIDAY),
        (3, None, MONDAY),
        (4, "stale", MONDAY),
    ]
    changes += [(5, "b", TUESDAY), (5, "a", FRIDAY), (6, "new", FRIDAY)]
    update_rows = [(*row, change_id) for change_id, row in enumerate(changes)]
    tables = (export_rows, INCIDENT_SCHEMA), (
        update_rows,
        f"{INCIDENT_SCHEMA}, change_id long",
    )
    audit_df = corrections.count_corrections_by_column(
        *(spark.createDataFrame(*table) for table in tables)
    )
    assert_same_rows(audit_df, [("beat", 3, 1, 1)])


def test_version_history_is_contiguous_across_partitions(spark):
    session = make_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    export_df = session.createDataFrame(
        [(1, "first", TUESDAY)] * 2 + [(2, None, None)], INCIDENT_SCHEMA
    )
    changes = [(1, "early", MONDAY, 99), *((1, "same", TUESDAY, i) for i in range(50))]
    updates_df = session.createDataFrame(
        changes * 2, f"{INCIDENT_SCHEMA}, change_id long"
    )
    expected = [
        (1, 1, 99, MONDAY, TUESDAY, False, "early"),
        (1, 2, None, TUESDAY, TUESDAY, False, "first"),
        *((1, i + 3, i, TUESDAY, TUESDAY, False, "same") for i in range(49)),
        (1, 52, 49, TUESDAY, None, True, "same"),
        (2, 1, None, None, None, True, None),
    ]
    assert_same_rows(corrections.build_version_history(export_df, updates_df), expected)


def test_patrol_cells_are_ranked_by_trailing_twelve_month_counts(spark):
    xs_by_month = {
        (2020, 1): [0.5, 0.5, 1.5],
        (2021, 1): [0.5, 1.5, 1.5, 1.5, 2.0],
        (2021, 2): [0.5],
    }
    rows = [
        (x, 0.5, datetime(*month, 9)) for month, xs in xs_by_month.items() for x in xs
    ]
    incidents_df = spark.createDataFrame(
        rows, "x double, y double, incident_time timestamp_ntz"
    )
    counts_df = density.count_by_month_and_cell(
        incidents_df, BoundingBox(0, 0, 2, 2), 1.0
    )
    expected = [
        (2020, 1, 3, 0, 0, 0.0),
        (2021, 1, 4, 1, 1, 0.25),
        (2021, 2, 1, 1, 0, 0.0),
    ]
    actual_df = density.compute_hit_rates(counts_df, density.patrol_cells(counts_df, 1))
    assert_same_rows(
        actual_df, [(date(year, month, 1), *rest) for year, month, *rest in expected]
    )


def test_as_of_snapshot_excludes_later_versions(shuffling_spark):
    export_rows = [
        (1, "a", MONDAY),
        (2, "a", None),
        (3, "a", FRIDAY),
        (4, "a", FRIDAY),
    ] * 2
    changes = [
        (1, "b", TUESDAY),
        (1, "c", TUESDAY),
        (2, "b", FRIDAY),
        (3, "old", MONDAY),
    ]
    update_rows = [(*row, change_id) for change_id, row in enumerate(changes)]
    tables = (export_rows, INCIDENT_SCHEMA), (
        update_rows,
        f"{INCIDENT_SCHEMA}, change_id long",
    )
    input_dfs = (shuffling_spark.createDataFrame(*table) for table in tables)
    expected = [(1, "c", TUESDAY, 1), (2, "a", None, None), (3, "old", MONDAY, 3)]
    assert_same_rows(corrections.get_versions_as_of(*input_dfs, TUESDAY), expected)


def test_beat_conflict_requires_a_dominant_beat_in_the_cell(spark):
    beats_by_x = {0.5: [*"aaab", None], 1.0: "aaabb", 2.5: "aab", None: "aaab"}
    points = [(x, 0.5, beat) for x, beats in beats_by_x.items() for beat in beats]
    rows = [(incident_id, *point) for incident_id, point in enumerate(points)]
    incidents_df = spark.createDataFrame(
        rows + rows[3:4] * 5, f"{POINT_SCHEMA}, beat string"
    )
    conflicts_df = density.find_beat_conflicts(
        incidents_df, 1.0, min_support=3, min_percent=65
    )
    assert_same_rows(conflicts_df, [(3, "b", "a", 3, 4)])


def test_query_and_sql_definition_detect_wrong_beat_codes(either_spark, tmp_path):
    beats_by_x = {-87.7: "aaaaaabc", -87.6: "aaaaabc", -87.5: "aaaab", 200.0: "aaaaaab"}
    points = [(x, 41.8, beat) for x, beats in beats_by_x.items() for beat in beats]
    rows = [(incident_id, *point) for incident_id, point in enumerate(points)] * 2
    incidents_df = either_spark.createDataFrame(rows, f"{POINT_SCHEMA}, beat string")
    pq.write_table(incidents_df.toArrow(), tmp_path / "incidents.parquet")
    conflicts_df = beat_boundary_conflicts(either_spark, str(tmp_path))
    assert_same_rows(conflicts_df, [(6, "b", "a", 6, 8), (7, "c", "a", 6, 8)])
    assert_matches_sql(conflicts_df.toArrow(), BEAT_CONFLICTS_SQL, tmp_path)
