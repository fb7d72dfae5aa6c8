"""Test polygon overlay, validation, repair and simplification."""

import math
import random
from collections import defaultdict
from itertools import pairwise, product

import pytest

from pinmap.functions import geometry
from pinmap.operators import ownership, sweep
from pinmap.operators.overlay import intersection_areas
from pinmap.operators.repair import repair_polygons
from pinmap.operators.simplify import simplified_vertices
from pinmap.operators.validation import validate_polygons
from pinmap.queries import layers
from pinmap.sources.scratch import materialize
from tests.brute_force import covers, distance_to_segment, ring_edges, signed_area
from tests.support import (
    rings_to_pairs,
    assert_same_rows,
    closed_ring,
    make_layer,
    rectangle,
    read_table_rows,
)


def clipped_area(ring, clip_ring):
    """Return the area of a ring inside a clockwise convex ring, using Sutherland-Hodgman clipping."""
    for (ax, ay), (bx, by) in pairwise(clip_ring):
        clipped = []
        for start, end in ring_edges(ring):
            start_side, end_side = (
                (bx - ax) * (y - ay) - (by - ay) * (x - ax) for x, y in (start, end)
            )
            if start_side <= 0:
                clipped.append(start)
            if start_side * end_side < 0:
                fraction = start_side / (start_side - end_side)
                clipped.append(
                    tuple(s + fraction * (e - s) for s, e in zip(start, end))
                )
        ring = clipped
    return abs(signed_area(ring))


def shortcut_error(ring, start, end):
    return max(
        distance_to_segment(vertex, ring[start], ring[end])
        for vertex in ring[start:end]
    )


def min_vertex_count(ring, tolerance):
    min_counts = [1]
    for end in range(1, len(ring)):
        starts = (
            start
            for start in range(end)
            if shortcut_error(ring, start, end) <= tolerance
        )
        min_counts.append(1 + min(min_counts[start] for start in starts))
    return max(min_counts[-1], min(len(ring), 4))


def assert_valid_simplification(polygons, vertices, tolerance):
    retained_indices = defaultdict(list)
    for key, ring_no, vertex_no, x, y in sorted(vertices):
        assert polygons[key][ring_no - 1][vertex_no - 1] == (x, y)
        retained_indices[key, ring_no].append(vertex_no - 1)
    for key, rings in polygons.items():
        for ring_no, ring in enumerate(rings or [], start=1):
            indices = retained_indices[key, ring_no]
            assert (indices[0], indices[-1]) == (0, len(ring) - 1)
            assert len(indices) >= min(len(ring), 4)
            assert all(
                shortcut_error(ring, *endpoints) <= tolerance
                for endpoints in pairwise(indices)
            )


def test_intersection_areas_match_reference_clipping(spark):
    rng = random.Random(0)

    def random_triangle():
        ring = closed_ring(
            *((rng.uniform(-9, 9), rng.uniform(-9, 9)) for _ in range(3))
        )
        return ring if signed_area(ring) < 0 else ring[::-1]

    left, right = ({zone: [random_triangle()] for zone in range(12)} for _ in range(2))
    areas = [
        (left_key, right_key, clipped_area(ring, clip_ring), -signed_area(ring))
        for (left_key, [ring]), (right_key, [clip_ring]) in product(
            left.items(), right.items()
        )
    ]
    actual = intersection_areas(
        make_layer(spark, left, "own"), "own", make_layer(spark, right), "zone"
    )
    assert_same_rows(
        actual.filter("shared_area > 1e-9"), [row for row in areas if row[2] > 1e-9]
    )


def test_zip_county_crosswalk_excludes_holes_and_adjacent_polygons(spark, odd_data):
    expected = []
    for zip_area, county in product(
        *(read_table_rows(odd_data, t) for t in ("zip_areas", "counties"))
    ):
        if zip_area["rings"] and county["rings"]:
            rings, [clip_ring] = rings_to_pairs(zip_area["rings"]), rings_to_pairs(
                county["rings"]
            )
            shared_area = sum(
                math.copysign(clipped_area(r, clip_ring), -signed_area(r))
                for r in rings
            )
            zip_share = shared_area / -sum(map(signed_area, rings))
            expected.append(
                (zip_area["zip_code"], county["geoid"], shared_area, zip_share)
            )
    overlapping = [row for row in expected if row[3] >= layers.MIN_ZIP_SHARE]
    assert_same_rows(layers.zip_county_overlap(spark, odd_data), overlapping)


def test_validation_detects_self_intersection_in_large_ring(spark):
    circle = [(math.cos(-step / 32), math.sin(-step / 32)) for step in range(200)]
    self_intersecting = [*circle[:50], circle[51], circle[50], *circle[52:]]
    layer = make_layer(
        spark,
        {"sound": [closed_ring(*circle)], "twisted": [closed_ring(*self_intersecting)]},
    )
    assert_same_rows(validate_polygons(layer, "zone"), [("twisted", "crossing")])


@pytest.fixture(params=["whole tiles", "small parts"])
def tiling(request, monkeypatch):
    """Use default limits, then ones that force refinement, salting and splitting on small layers."""
    if request.param == "small parts":
        monkeypatch.setattr(ownership, "TILE_VERTICES", 6)
        monkeypatch.setattr(ownership, "TILE_POLYGONS", 1)
        monkeypatch.setattr(sweep, "SWEPT_AT_ONCE", 10)
        monkeypatch.setattr(sweep, "ARRAY_LENGTH", 200)


def test_repair_assigns_each_point_to_smallest_covering_polygon(spark, tiling):
    rng = random.Random(0)

    def random_polygon():
        x = rng.randint(0, 30)
        y = rng.randint(0, 30)
        size = rng.choice([4, 8, 16])
        vertices = [
            (x + rng.randint(0, size), y + rng.randint(0, size)) for _ in range(5)
        ]
        return [closed_ring(*vertices)]

    def priority(zone):
        return max(max(axis) - min(axis) for axis in zip(*polygons[zone][0])), zone

    polygons = {zone: random_polygon() for zone in range(40)} | {
        40: [rectangle(5, 5, 40, 40)]
    }
    repaired = materialize(repair_polygons(make_layer(spark, polygons), "zone"))
    repaired_rings = {row.zone: rings_to_pairs(row.rings) for row in repaired.collect()}
    for x, y in ((rng.uniform(0, 46), rng.uniform(0, 46)) for _ in range(3000)):
        covering_zones = sorted(
            (z for z in polygons if covers(polygons[z], x, y)), key=priority
        )
        assert [
            zone for zone, rings in repaired_rings.items() if covers(rings, x, y)
        ] == covering_zones[:1]
    assert (
        validate_polygons(repaired.filter("rings IS NOT NULL"), "zone").collect() == []
    )


def test_repair_trims_overlap_from_many_offset_squares(spark):
    offset = 2.0**-10
    squares = {
        n: [rectangle(*(n * offset + bound for bound in (0, 0, 1, 1)))]
        for n in range(400)
    }
    repaired = repair_polygons(make_layer(spark, squares), "zone")
    actual = repaired.selectExpr(
        "zone", "repair", geometry.vertex_count(), geometry.oriented_area()
    )
    expected_trimmed = [
        (zone, "trimmed", 7, 1 - (1 - offset) ** 2) for zone in range(1, 400)
    ]
    assert_same_rows(actual, [(0, "none", 5, 1.0), *expected_trimmed])


def test_dissolve_removes_internal_boundaries_and_preserves_holes_and_islands(
    either_spark, tiling
):
    frame_sides = [
        rectangle(*bbox)
        for bbox in ((0, 0, 3, 1), (0, 2, 3, 3), (0, 1, 1, 2), (2, 0, 3, 3))
    ]
    triangles = [
        closed_ring((0, 0), (0, 4), (3, 0)),
        closed_ring((0, 4), (3, 0), (3, 4)),
    ]
    rings = [*frame_sides, *triangles, rectangle(9, 9, 10, 10)]
    polygons = dict(enumerate([[ring] for ring in rings] + [None, None]))
    layer = make_layer(either_spark, polygons).selectExpr("*", "zone DIV 4 AS state")
    metric_exprs = geometry.ring_count(), geometry.oriented_area(), geometry.perimeter()
    states = ownership.dissolve(layer, "zone", "state").selectExpr(
        "state", *metric_exprs
    )
    assert_same_rows(states, [(0, 2, 8.0, 16.0), (1, 2, 13.0, 18.0)])


def test_repair_labels_each_parcel_with_repair_type(spark, odd_data):
    rows = {
        row.parcel_id: row
        for row in layers.repair_parcel_polygons(spark, odd_data).collect()
    }
    ids_by_repair = defaultdict(set)
    for parcel_id, row in rows.items():
        ids_by_repair[row.repair].add(parcel_id)
    assert ids_by_repair == {
        "none": {1, 6},
        "duplicate": {2},
        "rebuilt": {3, 5, 8},
        "trimmed": {4, 2**62 + 1},
        "no_area": {7},
        "no_geometry": {9, 10, 11, 12},
    }
    assert [rows[key].area * 1024**2 for key in (3, 4, 5)] == pytest.approx(
        [1024, 768, 512]
    )


def test_simplification_retains_at_most_twice_the_minimum_vertex_count(spark):
    rng = random.Random(0)
    polar_coords = [(step / 10, rng.uniform(9, 10)) for step in range(62)]
    noisy_ring = closed_ring(
        *((r * math.cos(angle), r * math.sin(angle)) for angle, r in polar_coords)
    )
    polygons = {
        0: [noisy_ring, noisy_ring[:2]],
        1: [[(1.0, 1.0)] * 9],
        2: [noisy_ring[:-1]],
        3: None,
    }
    vertices = simplified_vertices(make_layer(spark, polygons), "zone", 0.6).collect()
    assert_valid_simplification(polygons, vertices, 0.6)
    rings = [ring for polygon in polygons.values() for ring in polygon or []]
    assert len(vertices) <= 2 * sum(min_vertex_count(ring, 0.6) for ring in rings)


def test_simplified_zip_areas_stay_within_tolerance(spark, small_data):
    source_rows = read_table_rows(small_data, "zip_areas")
    areas = {row["zip_code"]: rings_to_pairs(row["rings"]) for row in source_rows}
    vertices = layers.simplify_zip_outlines(spark, small_data).collect()
    assert_valid_simplification(areas, vertices, layers.SIMPLIFY_TOLERANCE)
