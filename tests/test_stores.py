"""Test stored tables (batching, replays, failure recovery) and the shared scratch directory."""

import random
from pathlib import Path
from unittest.mock import Mock

import pytest

from pinmap.jobs import stores
from pinmap.queries.updates import MERGED_INCIDENTS_SQL, REFRESHED_COUNTS_SQL
from pinmap.sources import scratch
from pinmap.sources.dataset import read_table, table_path
from pinmap.sources.keyed_table import KeyedTable
from tests import odd_dataset
from tests.support import assert_matches_sql, assert_same_rows, populate_folder

CURRENT_COUNTS_SQL = f"""
    SELECT incident_day, count_after AS incident_count
    FROM ({REFRESHED_COUNTS_SQL}) WHERE count_after > 0"""


def pairs(spark, *rows):
    return spark.createDataFrame(rows, "key string, value int")


@pytest.fixture
def deliveries(spark, odd_data):
    """Return the incident updates in random order, split into two batches."""
    rows = random.Random(0).sample(odd_dataset.UPDATES, len(odd_dataset.UPDATES))
    schema = read_table(spark, odd_data, "incident_updates").schema
    return [
        spark.createDataFrame(batch_rows, schema)
        for batch_rows in (rows[::2], rows[1::2])
    ]


@pytest.mark.parametrize(
    ("compact_after", "other_rows", "live_kinds"),
    [
        (16, 0, [".changes", ".changes", ".changes", ".full"]),
        (2, 0, [".changes", ".full"]),
        (2, 20_000, [".merged", ".full"]),
    ],
    ids=["uncompacted", "small table rewritten", "large table kept"],
)
def test_upsert_replaces_all_rows_for_a_key(
    spark, tmp_path, compact_after, other_rows, live_kinds
):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after)
    filler_rows = [(str(i), i) for i in range(other_rows)]
    initial_rows = [("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5), *filler_rows]
    table.upsert(pairs(spark, *initial_rows))
    table.upsert(
        pairs(spark, ("a", 6), (None, 0)), removed_keys=pairs(spark, ("b", 0), ("a", 0))
    )
    table.upsert(pairs(spark, ("d", 8), ("d", 9)))
    table.upsert(pairs(spark, (None, 7)))
    assert_same_rows(
        table.read(), [("a", 6), ("c", 4), (None, 7), ("d", 8), ("d", 9), *filler_rows]
    )
    assert_same_rows(table.read(before=1), initial_rows)
    assert [Path(path).suffix for path in table.live_paths()] == live_kinds


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(pairs(spark, ("a", 1)))
    # Simulate a partial file left by an uncommitted write.
    populate_folder(tmp_path / "000000000001.changes", {"part-0.parquet": b"PAR1"})
    assert_same_rows(table.read(), [("a", 1)])
    table.upsert(pairs(spark, ("a", 2)))
    assert_same_rows(table.read(), [("a", 2)])


def test_merge_is_idempotent_and_independent_of_order_and_batching(
    spark, odd_data, deliveries, tmp_path
):
    export_df = read_table(spark, odd_data, "incidents")
    store = stores.PreparedStore(
        str(tmp_path), read_table(spark, odd_data, "zip_areas")
    )
    store.load(export_df)
    assert all(store.merge(batch_df) for batch_df in deliveries)
    assert store.merge(deliveries[0]) == 0
    merged_df = store.read()
    assert set(merged_df.columns) == {*export_df.columns, "change_id", "zip_code"}
    columns = "incident_id zip_code change_id date_text primary_type arrest updated_on".split()
    assert_matches_sql(
        merged_df.select(columns).toArrow(), MERGED_INCIDENTS_SQL, odd_data
    )


def test_daily_counts_recover_from_failure_between_writes(
    spark, odd_data, deliveries, tmp_path
):
    counts = stores.DailyCounts(spark, str(tmp_path))
    counts.load(read_table(spark, odd_data, "incidents"))
    counts.apply(deliveries[0])
    rows_before_failure = counts.read().collect()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "upsert", Mock(side_effect=OSError))
        counts.apply(deliveries[1])
    assert_same_rows(counts.read(), rows_before_failure)

    counts.apply(deliveries[1])
    replay_result = stores.refresh_counts(
        spark, table_path(odd_data, "incident_updates"), str(tmp_path)
    )
    assert replay_result.figures == {"applied": 0}
    assert_matches_sql(replay_result.table.toArrow(), CURRENT_COUNTS_SQL, odd_data)


def test_materialize_reports_stats_and_checkpoints_to_shared_dir(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized = scratch.materialize_with_stats(
        spark.range(100).selectExpr("repeat('a', 1000) AS text")
    )
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized.rows == 100 and 100_000 <= materialized.size_bytes <= 110_000
    assert Path(scratch.new_scratch_path(spark, "output")).parent == checkpoint_dir


def test_checkpoint_dir_is_required_on_a_cluster():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.get_scratch_root(cluster_session)
