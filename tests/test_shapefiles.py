"""Test reading and writing polygon layers as shapefiles. The corrupt archives are synthetic."""

from contextlib import suppress
from datetime import date
from itertools import count
from pathlib import Path
from zipfile import ZipFile

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from pinmap.functions.geometry import RINGS_TYPE
from pinmap.jobs.maps import ingest_layer
from pinmap.jobs.prepare import prepare_incidents
from pinmap.queries.layers import export_parcel_layer, ingest_polygon_layers
from pinmap.sources import shapefile_writer
from pinmap.sources.files import Location
from pinmap.sources.shapefile_reader import read_layer
from pinmap.sources.shapefile_writer import write_shapefiles
from tests import brute_force, odd_dataset
from tests.shapefile_bytes import (
    build_shapefile_archive,
    read_shapefile_folder,
    build_shp,
    build_dbf,
    build_zip,
)
from tests.support import (
    rings_to_pairs,
    assert_same_rows,
    populate_folder,
    make_layer,
    rectangle,
)

SQUARE = rectangle(0, 0, 9, 9)
HOLE = rectangle(2, 2, 7, 7)[::-1]
ISLAND = rectangle(4, 4, 5, 5)


def test_ingest_pairs_shapes_with_typed_attributes_by_position(spark, tmp_path):
    records = [
        ("00601", "12", [SQUARE, HOLE]),
        ("00601", "13", [SQUARE]),
        ("", "", None),
        ("Añasco", str(2**62 + 1), [ISLAND]),
    ]
    archive = build_shapefile_archive({"KEY": "C", "LAND": "N"}, records, deleted=[1])
    source = populate_folder(tmp_path / "in", {"a layer.zip": archive})
    result = ingest_layer(spark, source, f"{tmp_path}/layer", f"{tmp_path}/unreadable")
    rows = [
        (r.record_no, r.KEY, r.LAND, rings_to_pairs(r.rings))
        for r in result.table.collect()
    ]
    assert sorted(rows) == [
        (1, "00601", 12, [SQUARE, HOLE]),
        (3, None, None, None),
        (4, "Añasco", 2**62 + 1, [ISLAND]),
    ]
    assert result.preview.isEmpty()


def test_ingest_skips_and_reports_corrupt_archives(spark, tmp_path):
    shp = build_shp([[SQUARE], [ISLAND]])
    dbf = build_dbf({"KEY": "C"}, [["a"], ["b"]])
    corrupt_archives = {
        "empty.zip": b"",
        "cut.zip": build_zip(shp=shp, dbf=dbf)[:-30],
        "no-table.zip": build_zip(shp=shp),
        "short-shapes.zip": build_zip(shp=shp[:-16], dbf=dbf),
        "short-table.zip": build_zip(shp=shp, dbf=dbf[:-3]),
        "uneven.zip": build_zip(shp=build_shp([[SQUARE]]), dbf=dbf),
    }
    source = populate_folder(
        tmp_path / "in", corrupt_archives | {"sound.zip": build_zip(shp=shp, dbf=dbf)}
    )
    result = ingest_layer(spark, source, f"{tmp_path}/layer", f"{tmp_path}/unreadable")
    assert_same_rows(result.table.select("KEY"), [("a",), ("b",)])
    error_rows = spark.read.parquet(f"{tmp_path}/unreadable").collect()
    assert sorted(Path(row.source_file).name for row in error_rows) == sorted(
        corrupt_archives
    )


def test_read_layer_uses_declared_encoding_and_raises_on_missing_attribute(
    spark, tmp_path
):
    dbf = build_dbf({"NAME": "C"}, [["Doña Ana"]], encoding="latin-1")
    archive = build_zip(shp=build_shp([[SQUARE]]), dbf=dbf, cpg="ISO-8859-1")
    path = f"{populate_folder(tmp_path, {'county.zip': archive})}/county.zip"
    assert read_layer(spark, path, ["NAME"]).first().NAME == "Doña Ana"
    with pytest.raises(PySparkException, match="no attribute GEOID"):
        read_layer(spark, path, ["GEOID"]).collect()


def test_read_layer_raises_on_empty_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="neither"):
        read_layer(spark, str(tmp_path), ["NAME"])


def test_export_closes_rings_and_normalizes_winding_order(spark, tmp_path):
    polygons = {
        "sound": [SQUARE, HOLE, ISLAND],
        "backwards": [HOLE[::-1], SQUARE[::-1], ISLAND[::-1]],
        "open": [SQUARE[:-1], HOLE[:2]],
        "collapsed": [SQUARE[:2]],
        "missing": None,
    }
    write_shapefiles(make_layer(spark, polygons), f"{tmp_path}/out", file_sets=1)
    assert {
        row["zone"]: rings for row, rings in read_shapefile_folder(tmp_path / "out")
    } == {
        "sound": [SQUARE, HOLE, ISLAND],
        "backwards": [HOLE, SQUARE, ISLAND],
        "open": [SQUARE],
        "collapsed": None,
        "missing": None,
    }


def test_attributes_round_trip_with_truncated_field_names(spark, tmp_path):
    schema = "incident_count long, incident_country string, rate double, ok boolean, day date"
    rows = [(-(2**63), "007 é", 0.1 + 0.2, True, date(2020, 2, 29)), (None,) * 5]
    layer = spark.createDataFrame(
        [(*r, [SQUARE]) for r in rows], f"{schema}, rings {RINGS_TYPE}"
    )
    exported = write_shapefiles(layer, f"{tmp_path}/my maps/é")
    assert exported.columns == [
        "incident_c",
        "incident_1",
        "rate",
        "ok",
        "day",
        "rings",
    ]
    assert_same_rows(exported.drop("rings"), rows)


def test_export_respects_file_set_count_and_size_limit(spark, tmp_path):
    polygons = {zone: [rectangle(zone, 0, zone + 1, 1)] for zone in range(40)}
    layer = make_layer(spark, polygons)
    write_shapefiles(layer, f"{tmp_path}/three", file_sets=3)
    write_shapefiles(layer, f"{tmp_path}/small", file_sets=1, max_file_bytes=1000)
    assert len(list(tmp_path.glob("three/*.shp"))) == 3
    assert max(file.stat().st_size for file in tmp_path.glob("small/*")) <= 1000
    for name in ("three", "small"):
        records = [
            (int(row["zone"]), rings)
            for row, rings in read_shapefile_folder(tmp_path / name)
        ]
        assert sorted(records) == list(polygons.items())


def test_export_overwrites_existing_output_only_when_replace_is_set(spark, tmp_path):
    path = f"{tmp_path}/out"
    layer = make_layer(spark, {"a": [SQUARE]})
    assert write_shapefiles(layer.limit(0), path).isEmpty()
    with pytest.raises(FileExistsError):
        write_shapefiles(layer, path)
    assert (
        len(list(Path(path).glob("*.shp"))) == 1 and read_shapefile_folder(path) == []
    )
    write_shapefiles(layer, path, replace=True)
    assert read_shapefile_folder(path) == [({"zone": "a"}, [SQUARE])]


def test_failed_export_leaves_no_partial_output(spark, tmp_path):
    layer = make_layer(
        spark, {name: [SQUARE] for name in ("a", "b", "c", "too long" * 40)}
    )
    with pytest.raises(PySparkException, match="longer than"):
        write_shapefiles(layer.coalesce(1), f"{tmp_path}/out", max_file_bytes=300)
    assert not list(tmp_path.iterdir())


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    def corrupt_first_attempt(batches):
        for batch in batches:
            yield batch
            if not TaskContext.get().attemptNumber():
                yield batch.assign(zone="too long" * 40)

    layer = make_layer(spark, {name: [SQUARE] for name in "abc"}).coalesce(1)
    flaky_layer = layer.mapInPandas(corrupt_first_attempt, layer.schema)
    write_shapefiles(flaky_layer, f"{tmp_path}/out", max_file_bytes=300)
    assert [row["zone"] for row, _ in read_shapefile_folder(tmp_path / "out")] == [
        "a",
        "b",
        "c",
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["out"]


def test_ingest_computes_geometry_metrics_for_archived_layers(spark, odd_data):
    def expected_rows(table, archive, layer, records, first_record_no=1):
        for record_no, (key, *name, rings) in enumerate(records, start=first_record_no):
            axes = list(zip(*(vertex for ring in rings or [] for vertex in ring)))
            bbox = [agg(axis) for agg in (min, max) for axis in axes]
            metrics = (
                (len(rings), len(axes[0]), *bbox, brute_force.perimeter(rings))
                if rings
                else ()
            )
            attributes = (key, "".join(name) or None)
            yield table, archive, record_no, layer, *attributes, *(
                metrics or (0, 0, *[None] * 5)
            )

    expected = [
        *expected_rows(
            "layer_archives", "zip-a.zip", "zip", odd_dataset.REVISED_ZIP_AREAS[:2], 2
        ),
        *expected_rows(
            "layer_archives", "zip-b.zip", "zip", odd_dataset.REVISED_ZIP_AREAS[2:]
        ),
        *expected_rows(
            "layer_archives", "county.zip", "county", odd_dataset.ARCHIVED_COUNTIES
        ),
        *expected_rows(
            "parcel_archives", "lots.zip", "parcel", odd_dataset.ARCHIVED_PARCELS
        ),
    ]
    assert_same_rows(ingest_polygon_layers(spark, odd_data), expected)


def test_all_parcels_round_trip_through_export(either_spark, odd_data):
    exported = export_parcel_layer(either_spark, odd_data)
    # Ring, vertex and clockwise ring counts for parcels that are not a single simple quadrilateral.
    count_overrides = {5: (1, 5, 0), 6: (2, 10, 1)} | dict.fromkeys(
        [7, 9, 10, 11, 12], (0, 0, 0)
    )
    expected = []
    for parcel_id, land_use, rings in odd_dataset.PARCELS:
        counts = count_overrides.get(parcel_id, (1, 5, 1))
        expected.append(
            (
                parcel_id,
                land_use,
                *counts,
                brute_force.perimeter(rings) if counts[0] else None,
            )
        )
    assert_same_rows(exported, expected)


def test_read_layer_supports_wide_schemas(spark, tmp_path):
    fields = {f"F{index}": "C" for index in range(1100)}
    layer_dir = populate_folder(
        tmp_path, {"wide.zip": build_shapefile_archive(fields, [(*fields, [SQUARE])])}
    )
    layer = read_layer(spark, layer_dir)
    assert len(layer.columns) == 1101 and layer.select("F1099").first().F1099 == "F1099"


def test_prepare_reads_all_shapefiles_in_archive_and_reports_unreadable_files(
    spark, tmp_path, caplog
):
    layer_dir = populate_folder(
        tmp_path / "layer", {"empty.zip": b"", "junk.zip": b"junk"}
    )
    with ZipFile(f"{layer_dir}/two.zip", "w") as archive:
        for name, ring in (("a", SQUARE), ("b", ISLAND)):
            archive.writestr(f"{name}.shp", build_shp([[ring]]))
            archive.writestr(f"{name}.DBF", build_dbf({"ZCTA5CE10": "C"}, [[name]]))
    raw_dir = populate_folder(tmp_path / "raw", {"incidents.csv": "x,y\n1,1\n4.5,4.5"})
    result = prepare_incidents(spark, raw_dir, layer_dir, f"{tmp_path}/out")
    assert_same_rows(result.table.drop("y"), [(1.0, "a"), (4.5, "a"), (4.5, "b")])
    assert result.figures == {"unreadable_files": 2}
    assert "empty.zip: empty file" in caplog.text


def test_single_shapefile_is_not_split_when_exceeding_task_buffer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(shapefile_writer, "CHUNK_BYTES", 500)
    polygons = {zone**5: [rectangle(zone, 0, zone + 1, 1)] for zone in range(41)}
    write_shapefiles(make_layer(spark, polygons), f"{tmp_path}/out", file_sets=1)
    assert len(list(tmp_path.glob("out/part-*"))) == 4
    assert {
        int(row["zone"]): rings
        for row, rings in read_shapefile_folder(tmp_path / "out")
    } == polygons


@pytest.mark.parametrize(
    "failing_move, survivors", [(0, "abc"), (1, "abc"), (None, "z")]
)
def test_replace_commits_new_layer_or_rolls_back(
    spark, tmp_path, failing_move, survivors
):
    path = f"{tmp_path}/out"
    move_counter = count()
    original_move_to = Location.move_to
    write_shapefiles(
        make_layer(spark, {name: [SQUARE] for name in "abc"}), path, file_sets=3
    )

    def flaky_move(source, target):
        if next(move_counter) == failing_move:
            raise OSError("stopped")
        original_move_to(source, target)

    with pytest.MonkeyPatch.context() as patch, suppress(OSError):
        patch.setattr(Location, "move_to", flaky_move)
        write_shapefiles(
            make_layer(spark, {"z": [ISLAND]}), path, file_sets=1, replace=True
        )
    expected = {name: [ISLAND if name == "z" else SQUARE] for name in survivors}
    assert {
        row["zone"]: rings for row, rings in read_shapefile_folder(path)
    } == expected
