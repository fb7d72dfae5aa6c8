"""Test that each stream matches the batch result after incremental input and a batch replay."""

import os
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from pinmap.jobs.arrests import train_classifier
from pinmap.ml.classifier import ArrestClassifier
from pinmap.queries import streams
from pinmap.sources.dataset import read_table, table_path
from pinmap.sources.keyed_table import KeyedTable
from pinmap.streaming import incidents, posts, runner
from pinmap.streaming.runner import STATE_PARTITIONS_SETTING, TriggerConfig
from tests import odd_dataset
from tests.brute_force import roc_area, baseline_roc_auc
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    populate_folder,
    make_layer,
    get_query_plan,
    rectangle,
    make_session,
    get_shuffle_write_total,
    read_table_rows,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
CHANGE_SCHEMA = (
    "change_id long, incident_id long, description string, updated_on timestamp_ntz"
)
REPORT_SCHEMA = "incident_id long, street_block string, date_text string"


def split_into_files(data_dir, table_name, folder):
    """Split a table into three Parquet files. Rows are unordered, so many arrive late or twice."""
    table = pq.read_table(table_path(data_dir, table_name))
    for file_index, row_indices in enumerate(np.array_split(range(table.num_rows), 3)):
        pq.write_table(table.take(row_indices), folder / f"{file_index}.parquet")
    return {file.name: file.read_bytes() for file in sorted(folder.glob("*.parquet"))}


def append_input_and_run(job, spark, folder, rows, schema):
    """Add one input file, run the job on all available data and return its output path."""
    source_dir = populate_folder(folder / "in", {})
    output_dir = f"{folder}/out"
    table = spark.createDataFrame(rows, schema).toArrow()
    pq.write_table(table, f"{source_dir}/{len(os.listdir(source_dir))}.parquet")
    job(spark, source_dir, output_dir).awaitTermination()
    return output_dir


def apply_changes(spark, folder, changes):
    output_dir = append_input_and_run(
        incidents.keep_latest_versions, spark, folder, changes, CHANGE_SCHEMA
    )
    return KeyedTable(spark, output_dir, incidents.INCIDENT_KEY).read()


def apply_reports(spark, folder, reports):
    rows = [(*fields, ts and f"{ts:%m/%d/%Y %I:%M:%S %p}") for *fields, ts in reports]
    output_dir = append_input_and_run(
        incidents.track_block_runs, spark, folder, rows, REPORT_SCHEMA
    )
    return (
        KeyedTable(spark, output_dir, incidents.RUN_KEY)
        .read()
        .drop("first_day", "last_day")
    )


def make_periodic_reports(count=4000):
    """Generate one report every five hours, assigning street blocks round-robin."""
    start = datetime(2020, 1, 1)
    return [
        (n, f"block {n % 400}", start + timedelta(hours=5 * n)) for n in range(count)
    ]


def run_with_restart(start_query, files, folder):
    """Simulate a crash between writing and committing the second micro-batch, then restart.

    The last file's modification time is backdated by a year, as after a rename or a backfill.
    """
    source_dir = folder / "arrivals"
    output_dir = folder / "output"
    *initial_files, late_file = files.items()
    start_query(
        populate_folder(source_dir, dict(initial_files)), str(output_dir)
    ).awaitTermination()
    for commit_file in ("1", ".1.crc"):
        (output_dir / "_progress" / "commits" / commit_file).unlink()
    populate_folder(source_dir, dict([late_file]))
    os.utime(
        source_dir / late_file[0],
        ((datetime.now() - timedelta(days=365)).timestamp(),) * 2,
    )
    start_query(str(source_dir), str(output_dir)).awaitTermination()
    return str(output_dir)


def test_incoming_files_are_prepared_exactly_once(spark, odd_data, tmp_path):
    def start_query(source_dir, output_dir):
        layer_path = table_path(odd_data, "zip_areas")
        return incidents.prepare_arrivals(
            spark, source_dir, layer_path, output_dir, "zip_code", ONE_FILE_PER_BATCH
        )

    files = {
        name: "\n".join(lines) for name, lines in odd_dataset.INCIDENT_FILES.items()
    }
    prepared_df = spark.read.parquet(run_with_restart(start_query, files, tmp_path))
    actual_df = prepared_df.select("ID", "CaseNumber", "Date", "PrimaryType", "ZIPCode")
    assert_matches_sql(actual_df.toArrow(), streams.PREPARED_ARRIVALS_SQL, odd_data)


def test_daily_counts_include_late_reports(spark, odd_data, tmp_path):
    def start_query(source_dir, output_dir):
        layer_path = table_path(odd_data, "zip_areas")
        return incidents.count_zip_days(
            spark, source_dir, layer_path, output_dir, "zip_code", ONE_FILE_PER_BATCH
        )

    output_dir = run_with_restart(
        start_query, split_into_files(odd_data, "incidents", tmp_path), tmp_path
    )
    table = KeyedTable(spark, output_dir, incidents.ZIP_DAY_KEY)
    assert table.next_version() == 3
    assert_matches_sql(table.read().toArrow(), streams.ZIP_DAYS_SQL, odd_data)


def test_redelivered_posts_are_deduplicated(spark, odd_data, tmp_path):
    def start_query(source_dir, output_dir):
        layer_path = table_path(odd_data, "counties")
        return posts.track_keyword(
            spark,
            source_dir,
            "love",
            layer_path,
            output_dir,
            "geoid",
            pace=ONE_FILE_PER_BATCH,
        )

    output_dir = run_with_restart(
        start_query, split_into_files(odd_data, "posts", tmp_path), tmp_path
    )
    windows_df = KeyedTable(spark, output_dir, posts.WINDOW_KEY).read()
    assert_matches_sql(windows_df.toArrow(), streams.KEYWORD_WINDOWS_SQL, odd_data)


def test_older_version_never_overwrites_newer_version(spark, odd_data, tmp_path):
    def start_query(source_dir, output_dir):
        return incidents.keep_latest_versions(
            spark, source_dir, output_dir, ONE_FILE_PER_BATCH
        )

    output_dir = run_with_restart(
        start_query, split_into_files(odd_data, "incident_updates", tmp_path), tmp_path
    )
    columns = "incident_id change_id updated_on date_text primary_type arrest version_count".split()
    latest_df = (
        KeyedTable(spark, output_dir, incidents.INCIDENT_KEY).read().select(columns)
    )
    assert_matches_sql(latest_df.toArrow(), streams.LATEST_VERSIONS_SQL, odd_data)


def test_deduplication_does_not_shuffle_full_records(spark, tmp_path):
    # Use random synthetic descriptions so that shuffle compression cannot shrink them.
    rng = np.random.default_rng(0)
    updated_on = datetime(2020, 1, 1)
    changes = [(i, i, rng.bytes(2000).hex(), updated_on) for i in range(300)]
    bytes_before = get_shuffle_write_total(spark, "Bytes")
    latest_df = apply_changes(spark, tmp_path, changes)
    assert (
        0
        < get_shuffle_write_total(spark, "Bytes") - bytes_before
        < 2.5 * sum(len(row[2]) for row in changes)
    )
    assert_same_rows(latest_df, [(*row, 1) for row in changes])


def test_ids_and_records_share_one_file_source(spark, odd_data, tmp_path):
    source_path = table_path(odd_data, "incident_updates")
    query = incidents.keep_latest_versions(spark, source_path, str(tmp_path))
    query.awaitTermination()
    assert len(query.recentProgress[0].sources) == 1


def test_latest_versions_handle_empty_batches_duplicates_and_nulls(spark, tmp_path):
    early = datetime(2020, 1, 1)
    late = datetime(2020, 1, 2)
    assert apply_changes(spark, tmp_path, []).isEmpty()
    initial_rows = [
        (1, 1, "z", late),
        (2, 1, None, late),
        (3, None, "", None),
        (None, 2, "a", early),
    ]
    apply_changes(spark, tmp_path, initial_rows * 2)
    stale_rows = [(4, 1, "y", early), (5, 1, "x", None), (0, None, "w", None)]
    duplicate_id_rows = [(None, 2, "b", late), (None, 3, "c", late), (1, 4, "d", late)]
    assert_same_rows(
        apply_changes(spark, tmp_path, initial_rows + stale_rows + duplicate_id_rows),
        [(2, 1, None, late, 4), (3, None, "", None, 2), (None, 2, "a", early, 1)],
    )


def test_hot_key_is_distributed_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "PIECE_ROWS", 10)
    session = make_session(spark, {"spark.sql.adaptive.enabled": "false"})
    pq.write_table(
        pa.table({"incident_id": [7] * 4000}), path := f"{tmp_path}/flood.parquet"
    )
    repartitioned_df = runner.with_chunk_id(session.read.parquet(path)).repartition(
        "incident_id", "_piece"
    )
    partition_sizes = (
        repartitioned_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 1000


def test_alerts_are_emitted_exactly_once(spark, odd_data, tmp_path):
    def start_query(source_dir, output_dir):
        requests_path = table_path(odd_data, "report_requests")
        return incidents.raise_range_alerts(
            spark, source_dir, requests_path, output_dir, ONE_FILE_PER_BATCH
        )

    output_dir = run_with_restart(
        start_query, split_into_files(odd_data, "incidents", tmp_path), tmp_path
    )
    assert_matches_sql(
        spark.read.parquet(output_dir).toArrow(), streams.RANGE_ALERTS_SQL, odd_data
    )


def test_late_reports_merge_into_existing_runs(spark, odd_data, tmp_path):
    def start_query(source_dir, output_dir):
        return incidents.track_block_runs(
            spark, source_dir, output_dir, ONE_FILE_PER_BATCH
        )

    output_dir = run_with_restart(
        start_query, split_into_files(odd_data, "incidents", tmp_path), tmp_path
    )
    bursts_df = incidents.read_bursts(spark, output_dir)
    assert_matches_sql(bursts_df.toArrow(), streams.BLOCK_BURSTS_SQL, odd_data)


def test_streaming_scores_match_batch_scores(spark, odd_data, tmp_path):
    model_path = f"{tmp_path}/model"
    train_classifier(spark, table_path(odd_data, "incidents"), model_path)

    def start_query(source_dir, output_dir):
        return incidents.score_arrivals(
            spark, source_dir, model_path, output_dir, ONE_FILE_PER_BATCH
        )

    output_dir = run_with_restart(
        start_query, split_into_files(odd_data, "incident_updates", tmp_path), tmp_path
    )
    updates_df = (
        read_table(spark, odd_data, "incident_updates").drop("arrest").distinct()
    )
    scored_df = ArrestClassifier.load(model_path).score(updates_df)
    expected_df = scored_df.selectExpr(
        "change_id", "incident_id", "probability", "probability > 0.5"
    )
    assert_same_rows(spark.read.parquet(output_dir), expected_df)
    assert_same_rows(streams.stream_arrest_scoring(spark, odd_data), expected_df)


def test_streaming_auc_is_comparable_to_offense_type_baseline(spark, medium_data):
    scored_df = streams.stream_arrest_scoring(spark, medium_data)
    scores = dict(scored_df.select("change_id", "probability").collect())
    train, test = (
        [
            row
            for row in read_table_rows(medium_data, name)
            if row["arrest"] in ("true", "false")
        ]
        for name in ("incidents", "incident_updates")
    )
    auc = roc_area(
        [scores[r["change_id"]] for r in test], [r["arrest"] == "true" for r in test]
    )
    assert (
        len(test) >= 1000
        and auc >= baseline_roc_auc(train, test, "primary_type") - 0.02
    )


def test_schema_drift_is_handled_with_per_file_headers(spark, tmp_path):
    source_dir = populate_folder(tmp_path / "in", odd_dataset.SCHEMA_DRIFT_FILES)
    output_dir = f"{tmp_path}/out"
    make_layer(spark, {"a": [rectangle(0, 1, 1, 2)]}).write.parquet(
        layer_path := f"{tmp_path}/layer"
    )
    incidents.prepare_arrivals(
        spark, source_dir, layer_path, output_dir, "zone"
    ).awaitTermination()
    actual_df = spark.read.parquet(output_dir).select("ID", "x", "Date", "ZIPCode")
    assert_same_rows(
        actual_df, [(incident_id, 0.5, None, "a") for incident_id in range(302)]
    )


def test_state_uses_configured_partitions_and_stores_only_alerted_ids(
    spark, odd_data, tmp_path, capsys
):
    session = make_session(spark, {STATE_PARTITIONS_SETTING: "3"})
    input_paths = (
        table_path(odd_data, name) for name in ("incidents", "report_requests")
    )
    query = incidents.raise_range_alerts(session, *input_paths, str(tmp_path))
    query.awaitTermination()
    assert len(list(tmp_path.glob("_progress/state/0/[0-9]*"))) == 3
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"
    alerted_id_count = (
        spark.read.parquet(str(tmp_path)).select("incident_id").distinct().count()
    )
    state_rows_updated = [
        op.numRowsUpdated for op in query.recentProgress[0].stateOperators
    ]
    assert state_rows_updated == [alerted_id_count] * 2
    query.explain()
    plan = capsys.readouterr().out
    assert (
        "StreamingDeduplicate" in plan and "Arrow" not in plan and "Python" not in plan
    )


def test_cluster_defaults_to_1024_state_partitions_despite_few_initial_cores(
    spark, monkeypatch
):
    monkeypatch.setattr(runner, "is_local", lambda _: False)
    assert runner.get_state_partitions(spark) == 1024


def test_small_batch_reads_only_adjacent_runs(spark, tmp_path, monkeypatch, capsys):
    def ingest_batch(name, hours):
        timestamps = [
            f"{datetime(2020, 1, 1) + timedelta(hours=h):%m/%d/%Y %I:%M:%S %p}"
            for h in hours
        ]
        columns = {
            "incident_id": hours,
            "street_block": ["A"] * len(hours),
            "date_text": timestamps,
        }
        pq.write_table(
            pa.table(columns), f"{populate_folder(tmp_path / 'in', {})}/{name}.parquet"
        )
        incidents.track_block_runs(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        ).awaitTermination()

    ingest_batch("history", list(range(0, 24_000, 48)))
    captured_dfs = []
    original_runs_near = incidents._runs_near
    monkeypatch.setattr(
        incidents,
        "_runs_near",
        lambda *args: captured_dfs.append(original_runs_near(*args))
        or captured_dfs[-1],
    )
    ingest_batch("late", [504])
    assert captured_dfs[0].count() == 2
    assert "GreaterThanOrEqual(last_day,18282)" in get_query_plan(
        captured_dfs[0], capsys
    )
    expected_burst = ("A", datetime(2020, 1, 21), datetime(2020, 1, 23), 3)
    assert_same_rows(incidents.read_bursts(spark, f"{tmp_path}/out"), [expected_burst])


def test_runs_are_merged_and_clustered_by_time_in_one_shuffle(spark, tmp_path):
    reports = make_periodic_reports()
    records_before = get_shuffle_write_total(spark, "Records")
    runs_df = apply_reports(spark, tmp_path, reports)
    # The bound also allows for two earlier shuffles that deduplicate the input.
    assert (
        0
        < get_shuffle_write_total(spark, "Records") - records_before
        < 3.5 * len(reports)
    )
    assert_same_rows(runs_df, [(block, ts, ts, 1) for _, block, ts in reports])
    files = list(tmp_path.glob("out/*.full/*.parquet"))
    assert len(files) >= 8
    for times in (pq.read_table(file)["first_time"].to_pylist() for file in files):
        assert times == sorted(times) and times[-1] - times[0] < timedelta(days=200)


def test_only_hot_blocks_are_preaggregated_into_daily_runs(spark, tmp_path):
    start = datetime(2020, 1, 31)
    sparse_reports = make_periodic_reports()
    hot_block_reports = [
        (-1 - n, "busy", start + timedelta(minutes=2 * n)) for n in range(1000)
    ]
    schema = "incident_id long, street_block string, incident_time timestamp_ntz"
    batch_df = spark.createDataFrame(sparse_reports + hot_block_reports, schema)
    records_before = get_shuffle_write_total(spark, "Records")
    assert (
        incidents._build_daily_runs(batch_df).frame.count() == len(sparse_reports) + 2
    )
    assert (
        get_shuffle_write_total(spark, "Records") - records_before
        < len(sparse_reports) / 10
    )
    bursts_df = apply_reports(
        spark, tmp_path, sparse_reports + hot_block_reports[::2]
    ).filter("incident_count > 1")
    assert_same_rows(bursts_df, [("busy", start, hot_block_reports[-2][2], 500)])
    bursts_df = apply_reports(spark, tmp_path, hot_block_reports).filter(
        "incident_count > 1"
    )
    assert_same_rows(bursts_df, [("busy", start, hot_block_reports[-1][2], 1000)])


def test_runs_span_months_with_empty_batches_duplicates_and_nulls(spark, tmp_path):
    day = timedelta(days=1)
    second = timedelta(seconds=1)
    start = datetime(2019, 12, 20)
    march = datetime(2020, 3, 1)
    events = [("long", start + n * day) for n in range(80)]
    events += [("", march - day), ("", march), ("late", march - second)]
    events += [
        ("late", march + day - second),
        ("apart", march - day),
        ("apart", march + second),
    ]
    events += [("tied", start), ("tied", start), ("tied", None), (None, start)]
    reports = [(n, *event) for n, event in enumerate(events)] + [(None, "tied", start)]
    expected = [
        ("long", start, start + 79 * day, 80),
        ("", march - day, march, 2),
        ("late", march - second, march + day - second, 2),
        ("apart", march - day, march - day, 1),
        ("apart", march + second, march + second, 1),
        ("tied", start, start, 3),
    ]
    assert_same_rows(apply_reports(spark, tmp_path / "at-once", reports * 2), expected)
    assert apply_reports(spark, tmp_path / "later", []).isEmpty()
    assert_same_rows(apply_reports(spark, tmp_path / "later", reports * 2), expected)
