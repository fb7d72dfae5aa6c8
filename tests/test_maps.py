"""Tests for maps derived from layers and points: states, beats, GeoJSON and SQL over archives."""

import json
import math
import random
from collections import Counter
from itertools import permutations

import pytest

from pinmap.functions import geometry
from pinmap.jobs import maps, reports
from pinmap.queries import definitions as sql
from pinmap.queries import layers, zones
from pinmap.sources.dataset import table_path
from pinmap.sources.geojson import to_multipolygons, write_geojson
from tests import odd_dataset
from tests.brute_force import distance_to_segment, ring_edges, signed_area
from tests.shapefile_bytes import build_shapefile_archive, read_shapefile_folder
from tests.support import (
    rings_to_pairs,
    assert_same_rows,
    populate_folder,
    make_layer,
    rectangle,
    query_rows,
    read_table_rows,
)


def test_dissolve_preserves_area_and_removes_internal_borders(spark, small_data):
    counties = read_table_rows(small_data, "counties")
    expected = []
    post_counts_sql = f"""
        SELECT state_code, count(*)
        FROM (SELECT DISTINCT x, y, state_code FROM {sql.COUNTY_POSTS} JOIN counties USING (geoid))
        JOIN {sql.POSTS} USING (x, y) GROUP BY 1"""
    post_counts = dict(query_rows(post_counts_sql, small_data))
    for state, county_count in Counter(
        county["state_code"] for county in counties
    ).items():
        polygons = [
            c["rings"] for c in counties if c["state_code"] == state and c["rings"]
        ]
        rings = [ring for polygon in polygons for ring in rings_to_pairs(polygon)]
        edge_counts = Counter(
            tuple(sorted(edge)) for ring in rings for edge in ring_edges(ring)
        )
        perimeter = sum(
            math.dist(*edge) for edge, count in edge_counts.items() if count == 1
        )
        expected.append(
            (
                state,
                county_count,
                post_counts.get(state, 0),
                -sum(map(signed_area, rings)),
                perimeter,
            )
        )
    assert_same_rows(layers.dissolve_counties_to_states(spark, small_data), expected)


def test_map_states_writes_single_shapefile_of_dissolved_boundaries(
    spark, odd_data, tmp_path
):
    input_paths = (table_path(odd_data, name) for name in ("posts", "counties"))
    maps.map_states(spark, *input_paths, f"{tmp_path}/out")
    boundaries = {
        row["state_code"]: rings
        for row, rings in read_shapefile_folder(tmp_path / "out")
    }
    (ring,) = boundaries["01"]
    assert set(ring) == set(odd_dataset.box(0, 0, 256, 256)) and signed_area(ring) < 0
    assert len(list(tmp_path.glob("out/*.shp"))) == 1 and len(boundaries) == 2


def test_map_beats_writes_convex_hulls(either_spark, tmp_path):
    rng = random.Random(0)
    random_points = [(rng.randrange(30), rng.randrange(30)) for _ in range(60)]
    beats = {
        "007": random_points,
        "line": [(0, 0), (3, 4), (6, 8)],
        "dot": [(5, 5)] * 2,
        None: random_points,
    }
    rows = [
        (beat, *map(float, point)) for beat, points in beats.items() for point in points
    ]
    rows += [("007", 99.0, 0.0), ("007", math.nan, 1.0), ("nowhere", None, None)]
    either_spark.createDataFrame(rows, ["beat", "x", "y"]).write.parquet(
        f"{tmp_path}/in"
    )
    actual_df = maps.map_beats(
        either_spark, f"{tmp_path}/in", 0, 0, 29, 29, f"{tmp_path}/out"
    ).table

    def is_hull_edge(a, b):
        signed_areas = ((signed_area([a, b, point]), point) for point in random_points)
        return all(
            area < 0 or area == 0 and min(a, b) <= p <= max(a, b)
            for area, p in signed_areas
        )

    hull = {edge for edge in permutations(set(random_points), 2) if is_hull_edge(*edge)}
    rings_by_beat = {
        row["beat"]: rings for row, rings in read_shapefile_folder(tmp_path / "out")
    }
    assert set(ring_edges(rings_by_beat.pop("007")[0][:-1])) == hull
    assert rings_by_beat == {"line": None, "dot": None}
    expected = [
        ("007", 60, sum(math.dist(*e) for e in hull)),
        ("line", 3, 20.0),
        ("dot", 2, 0.0),
    ]
    assert_same_rows(
        actual_df.selectExpr("beat", "incident_count", geometry.perimeter()), expected
    )


def test_geojson_assigns_holes_to_polygons_and_fixes_winding_order(spark, tmp_path):
    outer_shell, outer_hole, inner_shell, inner_hole = (
        rectangle(n, n, 9 - n, 9 - n) for n in range(4)
    )
    noisy_shell = [outer_shell[0], (0.01, 4.0), *outer_shell[1:-1]]
    layer = make_layer(
        spark,
        {
            "007": [
                inner_hole,
                noisy_shell,
                inner_shell[::-1],
                outer_hole,
                outer_shell[:2],
            ],
            "none": None,
        },
    )
    written_df = write_geojson(to_multipolygons(layer, 0.1), f"{tmp_path}/map.geojson")
    collection = json.loads((tmp_path / "map.geojson").read_text())
    shapes = {
        f["properties"]["zone"]: f["geometry"]["coordinates"]
        for f in collection["features"]
    }
    expected = {
        "007": [[outer_shell[::-1], outer_hole], [inner_shell[::-1], inner_hole]],
        "none": [],
    }
    assert collection["type"] == "FeatureCollection" and shapes == json.loads(
        json.dumps(expected)
    )
    assert {
        row.zone: row.geometry.coordinates for row in written_df.collect()
    } == shapes


def test_empty_geojson_is_valid_and_overwrite_requires_replace(spark, tmp_path):
    path = tmp_path / "map.geojson"
    empty_df = to_multipolygons(make_layer(spark, {}), 0.1)
    path.write_text("earlier")
    with pytest.raises(FileExistsError):
        write_geojson(empty_df, str(path))
    assert write_geojson(empty_df, str(path), replace=True).isEmpty()
    assert json.loads(path.read_text()) == {"type": "FeatureCollection", "features": []}


def test_zip_choropleth_has_exact_counts_and_boundaries_within_tolerance(
    spark, small_data
):
    source_rings = {
        r["zip_code"]: rings_to_pairs(r["rings"])
        for r in read_table_rows(small_data, "zip_areas")
    }
    features = zones.zip_choropleth_geojson(spark, small_data).collect()
    counts = query_rows(
        f"SELECT zip_code, count(*) FROM {sql.PREPARED_INCIDENTS} GROUP BY 1",
        small_data,
    )
    assert_same_rows([feature[:2] for feature in features], counts)
    for zip_code, _, polygon_count, hole_count, vertex_count, geojson in features:
        rings = [
            list(map(tuple, r))
            for polygon in json.loads(geojson)["coordinates"]
            for r in polygon
        ]
        assert (polygon_count + hole_count, vertex_count) == (
            len(source_rings[zip_code]),
            sum(map(len, rings)),
        )
        assert polygon_count == sum(
            signed_area(ring) < 0 for ring in source_rings[zip_code]
        )
        edges = [edge for ring in rings for edge in ring_edges(ring)]
        for vertex in (vertex for ring in source_rings[zip_code] for vertex in ring):
            assert any(distance_to_segment(vertex, *edge) <= 1 / 128 for edge in edges)


def test_zip_counts_are_apportioned_to_counties_by_overlap(spark, odd_data):
    zip_counts = Counter(
        code
        for (code,) in query_rows(
            f"SELECT zip_code FROM {sql.PREPARED_INCIDENTS}", odd_data
        )
    )
    containment_sql = sql.point_in_polygon("incidents", "counties", "geoid")
    exact_counts = Counter(
        query_rows(
            f"SELECT geoid FROM incidents JOIN {containment_sql} USING (x, y)", odd_data
        )
    )
    estimates = Counter()
    for overlap in layers.zip_county_overlap(spark, odd_data).collect():
        estimates[overlap.geoid] += overlap.zip_share * zip_counts[overlap.zip_code]
    expected = [
        (
            geoid,
            name,
            float(estimates[geoid]),
            count,
            estimates[geoid] / count if count else None,
        )
        for geoid, name, *_ in odd_dataset.COUNTIES
        for count in [exact_counts[geoid,]]
    ]
    assert_same_rows(layers.zip_counts_by_county_share(spark, odd_data), expected)


def test_run_sql_joins_counts_to_shapefile_archives(spark, tmp_path):
    square = [rectangle(0, 0, 1, 1)]
    records = [("00601", "12", square), ("00601", "13", square), ("00602", "", None)]
    archive = build_shapefile_archive(
        {"ZCTA5CE10": "C", "ALAND10": "N"}, records, deleted=[1]
    )
    layer_path = populate_folder(
        tmp_path / "layer", {"a.zip": archive, "cut.zip": archive[:-30]}
    )
    prepared_df = spark.createDataFrame(
        [("00601",), ("00601",), ("00602",), ("601",)], ["ZIPCode"]
    )
    prepared_df.write.parquet(f"{tmp_path}/prepared")
    statement = """
        SELECT ZIPCode, n, ALAND10 + int(:extra), array_size(rings)
        FROM (SELECT ZIPCode, count(*) AS n FROM prepared_incidents GROUP BY 1)
        JOIN zip_areas ON ZIPCode = ZCTA5CE10"""
    result = reports.run_sql(
        spark, f"{tmp_path}/prepared", layer_path, statement, "extra=100"
    )
    assert_same_rows(result.table, [("00601", 2, 112, 1), ("00602", 1, None, None)])
    assert result.figures == {
        "unreadable_files": {"prepared_incidents": 0, "zip_areas": 1}
    }


def test_sql_over_shapefile_layers_counts_points_per_record(spark, small_data):
    counts_sql = f"""
        SELECT 'zip', zip_code, count(*) FROM {sql.PREPARED_INCIDENTS} GROUP BY 2
        UNION ALL SELECT 'county', geoid, count(*) FROM {sql.COUNTY_POSTS} GROUP BY 2"""
    point_counts = {
        (layer, key): count for layer, key, count in query_rows(counts_sql, small_data)
    }
    columns = ("layer", "feature_key", "feature_name", "ring_count", "vertex_count")
    records = layers.ingest_polygon_layers(spark, small_data).select(*columns).collect()
    actual_df = zones.sql_over_shapefile_layers(spark, small_data).select(
        *columns, "point_count"
    )
    assert_same_rows(
        actual_df,
        [(*row, point_counts[row[:2]]) for row in records if row[:2] in point_counts],
    )
