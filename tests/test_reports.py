"""Test the output files, previews and metrics of the report jobs."""

import csv

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from pinmap.analysis.ranges import SpaceTimeRange, filter_by_range
from pinmap.jobs import reports, stores
from pinmap.queries.ranges import DOWNTOWN_2018_2019
from pinmap.sources.dataset import table_path
from tests.support import assert_same_rows, get_query_plan

INCIDENTS = [
    (0.0, 0.0, "on the corner", "01/01/2015 12:00:00 AM"),
    (1.0, 1.0, None, "02/01/2015 12:00:00 AM"),
    (1.0, 1.0, "on the end day", "02/01/2015 12:00:01 AM"),
    (1.5, 1.0, "outside", "10/01/2015 01:00:00 PM"),
    (1.0, 1.0, "undated", "junk"),
]
JANUARY = ("01/01/2015", "02/01/2015", 0, 0, 1, 1)


@pytest.fixture(scope="module")
def prepared(spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('reports')}/prepared"
    schema = "x double, y double, CaseNumber string, Date string"
    spark.createDataFrame(INCIDENTS, schema).write.parquet(path)
    return path


def read_csv_rows(folder):
    rows_per_file = [
        list(csv.reader(file.read_text().splitlines())) for file in folder.glob("*.csv")
    ]
    assert rows_per_file and all(
        rows[0] == ["x", "y", "CaseNumber", "Date"] for rows in rows_per_file
    )
    return sorted(row for rows in rows_per_file for row in rows[1:])


def test_period_counts_are_sorted_chronologically_or_by_label(
    spark, prepared, tmp_path
):
    sort_orders = {
        False: ["2015-1", "2015-2", "2015-10"],
        True: ["2015-1", "2015-10", "2015-2"],
    }
    for by_label, labels in sort_orders.items():
        result = reports.count_by_period(
            spark, prepared, "MONTH", f"{tmp_path}/out", by_label
        )
        assert pq.read_table(tmp_path / "out")["TimePeriod"].to_pylist() == [
            None,
            *labels,
        ]
        assert [row.TimePeriod for row in result.preview.collect()] == [None, *labels]


def test_export_range_ends_at_midnight_and_does_not_overwrite_by_default(
    spark, prepared, tmp_path
):
    output = f"{tmp_path}/out"
    assert reports.export_range(spark, prepared, *JANUARY, output).figures == {
        "total": 2
    }
    with pytest.raises(AnalysisException, match="already exists"):
        reports.export_range(spark, prepared, *JANUARY, output, whole_end_day=True)
    assert read_csv_rows(tmp_path / "out") == [
        ["0.0", "0.0", "on the corner", "01/01/2015 12:00:00 AM"],
        ["1.0", "1.0", "", "02/01/2015 12:00:00 AM"],
    ]
    with_end_day = reports.export_range(
        spark, prepared, *JANUARY, output, "overwrite", True
    )
    assert with_end_day.figures == {"total": 3}


def test_reversed_bounds_produce_empty_report_and_summaries(spark, prepared, tmp_path):
    output = f"{tmp_path}/out"
    reports.export_range(spark, prepared, *JANUARY[:2], 1, 1, 0, 0, output)
    assert read_csv_rows(tmp_path / "out") == []
    assert reports.report_trend(spark, output).table.isEmpty()
    assert reports.report_density(spark, output, 0.5).table.isEmpty()


def test_export_requests_writes_one_partition_per_valid_request(
    spark, odd_data, tmp_path
):
    inputs = (table_path(odd_data, name) for name in ("incidents", "report_requests"))
    totals = reports.export_requests(spark, *inputs, f"{tmp_path}/out").table.filter(
        "is_valid"
    )
    row_counts = {
        folder.name: len(read_csv_rows(folder))
        for folder in tmp_path.glob("out/request_id=*")
    }
    assert row_counts == {
        f"request_id={r.request_id}": r.incident_count for r in totals.collect()
    }
    assert len(row_counts) == 6


def test_range_filter_prunes_year_partitions_and_pushes_down_predicates(
    spark, small_data, tmp_path, capsys
):
    source = table_path(small_data, "incidents")
    query_range = SpaceTimeRange.parse(*DOWNTOWN_2018_2019)
    for _ in range(2):
        partitioned = stores.store_by_year(spark, source, f"{tmp_path}/store").table
    matches = filter_by_range(partitioned, query_range).select("incident_id")
    plan = get_query_plan(matches, capsys)
    assert "<= 2019)" in plan.split("PartitionFilters:")[1].splitlines()[0]
    assert (
        "LessThanOrEqual(x,-87.625)" in plan
        and "LessThanOrEqual(incident_time," in plan
    )
    assert_same_rows(
        matches,
        filter_by_range(spark.read.parquet(source), query_range).select("incident_id"),
    )


def test_compare_tables_reports_equality_and_differences(spark, odd_data):
    incidents_path, updates_path = (
        table_path(odd_data, name) for name in ("incidents", "incident_updates")
    )
    assert reports.compare_tables(spark, incidents_path, incidents_path).figures[
        "equal"
    ]
    diff = reports.compare_tables(spark, incidents_path, updates_path)
    assert not diff.figures["equal"]
    assert_same_rows(diff.preview.groupBy("side").count(), [("left", 5), ("right", 5)])


def test_sql_parameters_are_bound_as_literals(spark, prepared, odd_data):
    statement = "SELECT count(*) FROM prepared_incidents WHERE CaseNumber = :case"
    layer_path = table_path(odd_data, "zip_areas")
    for value, count in (("outside", 1), ("' OR 'a'='a", 0)):
        result = reports.run_sql(
            spark, prepared, layer_path, statement, f"case={value}"
        ).table
        assert_same_rows(result, [(count,)])
