"""Test raw-file jobs and job chains against plain Python reference implementations."""

import csv
from collections import Counter
from datetime import datetime

import pytest

from pinmap.jobs import posts, prepare, reports
from pinmap.plans import chains
from pinmap.queries import raw_files
from pinmap.queries.ranges import DOWNTOWN_2018_2019
from tests import odd_dataset
from tests.brute_force import covers, parse_decimal, parse_time_strict
from tests.shapefile_bytes import build_shapefile_archive, read_shapefile_folder
from tests.support import assert_same_rows, populate_folder


def parse_records(files, **dialect):
    for header, *lines in files.values():
        columns = [
            name.replace(" ", "").lower()
            for name in next(csv.reader([header], **dialect))
        ]
        for row in csv.DictReader(lines, columns, **dialect):
            yield {name: row[name] or None for name in columns}


def expected_prepared_rows():
    for row in parse_records(odd_dataset.INCIDENT_FILES):
        x = parse_decimal(row["x"])
        y = parse_decimal(row["y"])
        incident_id = int(row["id"]) if (row["id"] or "").isdigit() else None
        text_values = [
            row[name]
            for name in "casenumber date primarytype description arrest".split()
        ]
        for zip_code, rings in odd_dataset.REVISED_ZIP_AREAS:
            if covers(rings, x, y):
                yield incident_id, *text_values, x, y, zip_code


def match_posts_to_counties():
    for row in parse_records(
        odd_dataset.POST_FILES, delimiter="\t", quoting=csv.QUOTE_NONE
    ):
        for geoid, name, rings in odd_dataset.ARCHIVED_COUNTIES:
            if covers(
                rings, parse_decimal(row["longitude"]), parse_decimal(row["latitude"])
            ):
                yield geoid, name, row["text"] and row["text"].lower().split(","), row[
                    "timestamp"
                ]


def expected_chain_counts():
    counts = Counter()
    for _, _, date_text, *_, x, y, zip_code in expected_prepared_rows():
        time = parse_time_strict(date_text)
        year = str(time.year) if time else "unknown"
        counts.update([("prepared", "all"), ("zip", zip_code), ("year", year)])
        in_bbox = -87.875 <= x <= -87.625 and 41.625 <= y <= 41.875
        if in_bbox and time and datetime(2018, 1, 1) <= time <= datetime(2019, 12, 31):
            counts.update([("report", "all"), ("trend", f"{time:%Y-%m}")])
    return [(*key, count) for key, count in counts.items()]


def expected_keyword_counts(keywords):
    counts = Counter(
        (keyword, geoid, name)
        for geoid, name, post_keywords, _ in match_posts_to_counties()
        for keyword in set(keywords).intersection(post_keywords or [])
    )
    return [(*key, count) for key, count in counts.items()]


def write_raw_inputs(folder, files, fields, areas):
    file_contents = {name: "\n".join(lines) for name, lines in files.items()}
    archives = {"layer.zip": build_shapefile_archive(dict.fromkeys(fields, "C"), areas)}
    return populate_folder(folder / "raw", file_contents), populate_folder(
        folder / "layer", archives
    )


@pytest.fixture
def incident_inputs(tmp_path):
    areas = odd_dataset.REVISED_ZIP_AREAS
    return write_raw_inputs(tmp_path, odd_dataset.INCIDENT_FILES, ["ZCTA5CE10"], areas)


@pytest.fixture
def post_inputs(tmp_path):
    areas = odd_dataset.ARCHIVED_COUNTIES
    return write_raw_inputs(tmp_path, odd_dataset.POST_FILES, ["GEOID", "NAME"], areas)


def test_incidents_are_joined_to_every_covering_zip_area(either_spark, odd_data):
    assert_same_rows(
        raw_files.prepare_incidents(either_spark, odd_data), expected_prepared_rows()
    )


def test_prepare_preserves_all_columns_and_overwrites_on_rerun(
    spark, incident_inputs, tmp_path
):
    output = f"{tmp_path}/prepared"
    prepare.prepare_incidents(spark, *incident_inputs, output)
    assert len(list(tmp_path.glob("prepared/*.parquet"))) == 10
    table = prepare.prepare_incidents(
        spark, *incident_inputs, output, 2, infer_types=True
    ).table
    assert len(list(tmp_path.glob("prepared/*.parquet"))) == 2
    assert table.columns == [
        *odd_dataset.INCIDENT_HEADER.replace(" ", "").split(","),
        "ZIPCode",
    ]
    assert dict(table.dtypes)["Beat"] == "bigint"
    assert table.count() == len(list(expected_prepared_rows()))


def test_prepare_rejects_output_path_that_would_overwrite_input(
    spark, incident_inputs, tmp_path
):
    for output in (incident_inputs[0], f"{tmp_path}/"):
        with pytest.raises(ValueError, match="would replace"):
            prepare.prepare_incidents(spark, *incident_inputs, output)
    assert len(list(tmp_path.glob("raw/*"))) == len(odd_dataset.INCIDENT_FILES)


def test_counties_with_same_name_are_merged_unless_grouped_by_geoid(
    spark, odd_data, post_inputs
):
    by_name = Counter(name for _, name, _, _ in match_posts_to_counties())
    assert_same_rows(raw_files.count_posts_by_county(spark, odd_data), by_name.items())
    by_geoid = Counter(geoid for geoid, _, _, _ in match_posts_to_counties())
    assert_same_rows(
        posts.count_by_county(spark, *post_inputs, "GEOID").table, by_geoid.items()
    )


def test_convert_posts_returns_county_keywords_and_timestamp(spark, odd_data):
    expected = [
        (geoid, keywords and "|".join(keywords), keywords and len(keywords), time)
        for geoid, _, keywords, time in match_posts_to_counties()
    ]
    assert_same_rows(raw_files.convert_posts(spark, odd_data), expected)


def test_each_line_is_accepted_or_quarantined_with_first_validation_error(
    spark, tmp_path
):
    # Synthetic lines; all but the first are intentionally malformed.
    time = "01/05/2015 01:00:00 PM"
    reason_by_line = {
        f'7, 1.5 ,2,{time},"a, ""b"""': None,
        "": "blank",
        f'7,1,2,{time},a"b': "fields",
        f"7,1,2,{time}": "fields",
        "7.0,181,2,junk,a": "id",
        "7,181,2,junk,a": "point",
        "7,1,2,junk,a": "date",
    }
    header = "I D,x,y,Date,Block"
    raw_dir = populate_folder(
        tmp_path / "raw",
        {"a.csv": "\n".join([header, *reason_by_line]), "b.csv": header},
    )
    result = prepare.quarantine_files(
        spark, raw_dir, f"{tmp_path}/good", f"{tmp_path}/bad"
    )
    rejected = [
        (line_no, *entry)
        for line_no, entry in enumerate(reason_by_line.items(), start=2)
    ][1:]
    assert_same_rows(result.table.drop("file_name"), rejected)
    assert_same_rows(result.preview.select("accepted", "rejected"), [(1, 6), (0, 0)])
    accepted = spark.read.parquet(f"{tmp_path}/good").select(
        "ID", "x", "incident_time", "Block"
    )
    assert_same_rows(accepted, [(7, 1.5, datetime(2015, 1, 5, 13), 'a, "b"')])


def test_profiling_reports_type_mismatches_between_files(spark, tmp_path):
    raw_dir = populate_folder(
        tmp_path / "raw", {"a.csv": "Beat\n01\n", "b.csv": " Beat\n1\n\nn/a\n"}
    )
    result = prepare.profile_files(spark, raw_dir, f"{tmp_path}/profiles")
    assert_same_rows(result.preview, [("Beat", "integer", 1), ("Beat", "string", 1)])


def test_job_chain_row_counts_match_reference(spark, odd_data):
    assert_same_rows(
        raw_files.incident_jobs_chain(spark, odd_data), expected_chain_counts()
    )
    expected = expected_keyword_counts(raw_files.MAPPED_KEYWORDS)
    assert_same_rows(raw_files.post_jobs_chain(spark, odd_data), expected)


def test_incident_chain_stops_at_failed_stage_and_resumes_on_rerun(
    spark, incident_inputs, tmp_path
):
    def fail_after_partial_write(*_, **__):
        populate_folder(
            tmp_path / "out" / "report",
            {"part-0.csv": "x,y,CaseNumber,Date\n1,2,3,4\n"},
        )
        raise OSError("disk full")

    args = (*incident_inputs, *DOWNTOWN_2018_2019, f"{tmp_path}/out")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="disk full"
    ):
        patch.setattr(reports, "export_range", fail_after_partial_write)
        chains.incident_chain(spark, *args)
    resumed = chains.incident_chain(spark, *args)
    assert resumed.figures["ran"] == ["report", "trend"]
    assert_same_rows(resumed.table, expected_chain_counts())
    with pytest.raises(ValueError, match="other arguments"):
        chains.incident_chain(spark, *incident_inputs, "01/01/2017", *args[3:])


def test_post_chain_converts_once_and_generates_only_missing_maps(
    spark, post_inputs, tmp_path
):
    output = tmp_path / "out"
    chains.post_chain(spark, *post_inputs, str(output), "love")
    resumed = chains.post_chain(
        spark, *post_inputs, str(output), "love", "Love", "../'"
    )
    assert resumed.figures["ran"] == [
        chains.map_folder("Love"),
        chains.map_folder("../'"),
    ]
    assert_same_rows(resumed.table, expected_keyword_counts(["love"]))
    assert len(list(output.glob("maps/*/*.shp"))) == 3
    assert read_shapefile_folder(output / chains.map_folder("Love")) == []
