"""Test the point-in-polygon join against a brute-force even-odd rule and check its query plans."""

import math
import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pinmap.operators import polygon_cells
from pinmap.operators.joins import BROADCAST_SETTING
from pinmap.operators.spatial_join import ZoneGrid, spatial_join
from pinmap.queries.zones import tag_incidents_with_zip, zip_revision_diff
from tests import odd_dataset
from tests.brute_force import covers
from tests.support import (
    assert_same_rows,
    make_layer,
    get_query_plan,
    rectangle,
    make_session,
)

HALF_STEP_COORDINATES = st.integers(-12, 12).map(lambda n: n / 2)
ARBITRARY_RINGS = st.lists(
    st.lists(st.tuples(HALF_STEP_COORDINATES, HALF_STEP_COORDINATES), max_size=12),
    max_size=3,
)


def make_grid_points(max_index, step):
    return list(product([i * step for i in range(-max_index, max_index + 1)], repeat=2))


def assert_join_matches_brute_force(spark, polygons, points):
    points_df = spark.createDataFrame(points, "x double, y double")
    expected = [
        (x, y, zone)
        for x, y in points
        for zone, rings in polygons.items()
        if covers(rings, x, y)
    ]
    grid = ZoneGrid(make_layer(spark, polygons), ["zone"])
    assert_same_rows(grid.join(points_df), expected)
    tagged_rows = grid.tag(points_df, "zones").collect()
    assert len(tagged_rows) == len(points)
    assert_same_rows(
        [(x, y, *zone) for x, y, zones in tagged_rows for zone in zones], expected
    )


def test_join_includes_boundaries_and_excludes_holes(spark):
    polygons = {
        "a": [rectangle(0, 0, 8, 8), rectangle(2, 2, 6, 6)],
        "b": [rectangle(8, 0, 16, 8)],
    }
    points = [
        ("inside", 1.0, 1.0),
        ("inside", 1.0, 1.0),
        ("outside", -1.0, 1.0),
        ("corner", 0.0, 8.0),
        ("border", 8.0, 3.0),
        ("hole", 4.0, 4.0),
        ("rim", 2.0, 4.0),
    ]
    points_df = spark.createDataFrame(points, "name string, x double, y double")
    assert_same_rows(
        spatial_join(points_df, make_layer(spark, polygons), ["zone"]).select(
            "name", "zone"
        ),
        [(name, "a") for name in ("inside", "inside", "corner", "border", "rim")]
        + [("border", "b")],
    )


def test_invalid_points_and_polygons_match_nothing(either_spark):
    square = rectangle(-1, -1, 1, 1)
    malformed = [
        None,
        [],
        [[]],
        [square, None],
        [[*square, None]],
        [[*square, (math.inf, 0.0)]],
    ]
    polygons = dict(enumerate([[square], [[], square], *malformed, [[(0.0, 0.0)]]]))
    edge_values = [None, math.nan, math.inf, -math.inf, 1e300, -1e300, 0.0]
    assert_join_matches_brute_force(
        either_spark, polygons, list(product(edge_values, repeat=2))
    )


def test_join_handles_self_intersecting_polygons_of_varied_sizes(either_spark):
    rng = random.Random(0)

    def make_random_ring():
        max_index = rng.choice([1, 4, 16])
        num_vertices = rng.choice([1, 2, 3, 5, 9, 40])
        return rng.choices(make_grid_points(max_index, 1.0), k=num_vertices)

    polygons = {
        zone: [make_random_ring() for _ in range(rng.randint(1, 3))]
        for zone in range(60)
    }
    assert_join_matches_brute_force(
        either_spark, polygons, make_grid_points(17, 1.0) + make_grid_points(9, 0.125)
    )


def test_polygons_with_many_vertices_are_tessellated_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(polygon_cells, "VERTICES_AT_ONCE", 500)
    rng = random.Random(1)

    def make_jagged_ring(num_vertices, radius):
        angles = (math.tau * i / num_vertices for i in range(num_vertices))
        polar_coords = ((angle, radius * rng.uniform(0.9, 1.1) * 8) for angle in angles)
        return [
            (round(r * math.cos(a)) / 8, round(r * math.sin(a)) / 8)
            for a, r in polar_coords
        ]

    polygons = {
        zone: [make_jagged_ring(150, 14), make_jagged_ring(40, 5)] for zone in range(24)
    }
    assert_join_matches_brute_force(
        spark, polygons | {24: [make_jagged_ring(1500, 12)]}, make_grid_points(16, 1.0)
    )


def test_join_handles_huge_and_tiny_polygons_in_one_layer(spark):
    tiny_square = rectangle(64, 32, 64 + 2.0**-30, 32 + 2.0**-30)
    polygons = {
        0: [rectangle(-180, -90, 180, 90)],
        1: [tiny_square],
        2: [rectangle(0, 0, 2**80, 2**80)],
    }
    nearby_points = [(64 + dx, 32 + dy) for dx, dy in make_grid_points(3, 2.0**-31)]
    assert_join_matches_brute_force(
        spark, polygons, [*nearby_points, (180.0, 90.0), (2.0**79, 1.0)]
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(shapes=st.lists(ARBITRARY_RINGS, min_size=8, max_size=20))
def test_join_follows_even_odd_rule_for_arbitrary_rings(spark, shapes):
    assert_join_matches_brute_force(
        spark, dict(enumerate(shapes)), make_grid_points(13, 0.5)
    )


def test_empty_layer_matches_nothing(spark):
    assert_join_matches_brute_force(spark, {}, [(0.0, 0.0)])


def test_join_keeps_duplicate_polygons_and_handles_special_column_names(spark):
    layer_df = make_layer(spark, {"a": [rectangle(0, 0, 2, 2)]})
    points_df = spark.createDataFrame(
        [(1.0, 1.0)], "`lon.deg` double, `lat deg` double"
    )
    joined_df = spatial_join(
        points_df, layer_df.union(layer_df), ["zone"], x="lon.deg", y="lat deg"
    )
    assert_same_rows(joined_df, [(1.0, 1.0, "a")] * 2)
    with pytest.raises(ValueError, match="already have"):
        spatial_join(joined_df, layer_df, ["zone"], x="lon.deg", y="lat deg")


def test_small_layer_uses_broadcast_join_without_shuffle_or_python_udf(
    spark, small_data, capsys
):
    plan = get_query_plan(tag_incidents_with_zip(spark, small_data), capsys)
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<incident_id:bigint,x:double,y:double>" in plan
    assert not [
        node for node in ("hashpartitioning", "NestedLoop", "Arrow") if node in plan
    ]


def test_large_layer_is_broadcast_after_pruning_to_occupied_cells(spark, capsys):
    session = make_session(spark, {BROADCAST_SETTING: "20000"})
    parcels = {
        n: [rectangle(-n / 8, 0, 2.0**-12 - n / 8, 2.0**-12)] for n in range(500)
    }
    polygons = parcels | {500: [rectangle(-2, -2, 2, 2)]}
    points = [(-n / 8, 2.0**-13) for n in (0, 1, 300)]
    assert_join_matches_brute_force(session, polygons, points)
    points_df = session.createDataFrame(points, "x double, y double")
    plan = get_query_plan(
        spatial_join(points_df, make_layer(session, polygons), ["zone"]), capsys
    )
    assert "Left keys [1]: [_cell" in plan and "SortMergeJoin" not in plan


def test_large_layer_uses_salted_sort_merge_join(shuffling_spark, small_data, capsys):
    plan = get_query_plan(tag_incidents_with_zip(shuffling_spark, small_data), capsys)
    assert "SortMergeJoin" in plan and "_salt" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_zip_revision_diff_reports_reassigned_incidents(spark, odd_data):
    counts = {}
    for revision, areas in enumerate(
        [odd_dataset.ZIP_AREAS, odd_dataset.REVISED_ZIP_AREAS]
    ):
        for row, (zip_code, *_, rings) in product(odd_dataset.INCIDENTS, areas):
            if covers(rings, row["x"], row["y"]):
                counts.setdefault((row["incident_id"], zip_code), [0, 0])[revision] += 1
    expected = [(*key, old, new) for key, (old, new) in counts.items() if old != new]
    assert_same_rows(zip_revision_diff(spark, odd_data), expected)
