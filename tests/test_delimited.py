"""Tests for reading and writing delimited files. The malformed lines are synthetic."""

import gzip

import pytest

from pinmap.sources import delimited
from pinmap.sources.landing import restore_text_files
from tests.odd_dataset import SCHEMA_DRIFT_FILES
from tests.support import assert_same_rows, populate_folder, make_session


def test_clean_column_names_removes_spaces_and_rejects_collisions():
    assert delimited.clean_column_names([" Case Number ", "ID", ""]) == [
        "CaseNumber",
        "ID",
        "_c2",
    ]
    with pytest.raises(ValueError, match="collide"):
        delimited.clean_column_names(["A B", "ab"])


def test_fields_are_unquoted_but_not_trimmed(spark, tmp_path):
    text = '\ufeffa, b \n" x, ""y""", z \r\n\n#short\n,\n1,2,3\n'
    df = delimited.read_delimited(spark, populate_folder(tmp_path, {"one.csv": text}))
    assert df.columns == ["a", "b"]
    assert_same_rows(
        df, [(' x, "y"', " z "), ("#short", None), (None, None), ("1", "2")]
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "old file.csv": "a,b\n1,2\n",
        "new.csv.gz": gzip.compress(b"c,B,A\n3,4,5\n"),
        "no": "",
    }
    df = delimited.read_delimited(spark, populate_folder(tmp_path, files))
    assert_same_rows(df.select("a", "b", "c"), [("1", "2", None), ("5", "4", "3")])


def test_tsv_points_are_read_with_quoting_disabled(spark, tmp_path):
    folder = populate_folder(
        tmp_path, {"p.tsv": 'Text\tLat\tLon\n"a,b\t 1e1 \t2\nc"\t1,5\t2\n'}
    )
    points = delimited.read_points(spark, folder, "Lon", "Lat")
    assert_same_rows(
        points.select("Text", "x", "y"), [('"a,b', 2.0, 10.0), ('c"', 2.0, None)]
    )


def test_types_are_inferred_from_all_rows(spark, tmp_path):
    folder = populate_folder(
        tmp_path, {"t.csv": "i,d,b,s,e\n1,1,true,1,\n-2,2.5,FALSE,x,\n"}
    )
    raw_df = delimited.read_delimited(spark, folder)
    typed_df = delimited.cast_columns(raw_df, delimited.infer_column_types(raw_df))
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert_same_rows(typed_df, [(1, 1.0, True, "1", None), (-2, 2.5, False, "x", None)])


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [None, "", " padded ", 'a,"b"', "back\\slash", "two\nlines", "é"]
    schema = "text string, number double"
    df = spark.createDataFrame([(text, 0.1 + 0.2) for text in texts], schema)
    delimited.write_csv(df, f"{tmp_path}/out")
    assert_same_rows(delimited.read_csv(spark, f"{tmp_path}/out", schema), df)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    session = make_session(spark, {"spark.sql.files.maxPartitionBytes": "200"})
    lines = ["" if i % 10 == 5 else f"line {i}" for i in range(1, 200)]
    numbered_df = delimited.read_lines(
        session, populate_folder(tmp_path, {"long": "\n".join(lines)})
    )
    assert_same_rows(numbered_df.drop("file_name"), enumerate(lines, start=1))


def test_large_file_is_restored_as_part_files_with_headers(spark, tmp_path):
    lines = spark.range(1, 26).selectExpr(
        "'a/b: c.csv' AS file_name",
        "id AS line_no",
        "IF(id = 1, 'n', string(id)) AS line_text",
    )
    folder = restore_text_files(lines, f"{tmp_path}/raw", piece_lines=10)
    assert len(list(tmp_path.rglob("part-*"))) == 3
    assert_same_rows(
        delimited.read_delimited(spark, folder), [(str(n),) for n in range(2, 26)]
    )


def test_handles_many_header_variants_and_extra_fields(either_spark, tmp_path):
    df = delimited.read_delimited(
        either_spark, populate_folder(tmp_path, SCHEMA_DRIFT_FILES)
    )
    assert sorted(df.columns) == ["ID", "x", "y"]
    assert_same_rows(
        df.select("ID", "x", "y"), [(str(n), "0.5", "1.5") for n in range(302)]
    )


def test_rejects_column_name_collisions_and_missing_headers(spark, tmp_path):
    with pytest.raises(ValueError, match="none of the files"):
        delimited.read_delimited(spark, populate_folder(tmp_path, {"blank.csv": "\n"}))
    with pytest.raises(ValueError, match="twice.csv: column names collide"):
        delimited.read_delimited(
            spark, populate_folder(tmp_path, {"twice.csv": "a b,AB\n1,2"})
        )
