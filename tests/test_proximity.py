"""Test proximity searches that expand dense cells incrementally against all-pairs reference SQL."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pinmap.analysis.neighbours import find_near_repeats
from pinmap.operators import event_counts
from pinmap.operators.proximity import DENSE_CELL_SETTING
from pinmap.queries import neighbours
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_broadcast_columns,
    get_query_plan,
    make_session,
    get_shuffle_write_total,
)

STEP = 2.0**-16
INCIDENT_SCHEMA = (
    "incident_id long, primary_type string, x double, y double, date_text string"
)


def make_clustered_rows(seed, count, scale):
    """Yield (id, x, y, time) rows in clusters about one search radius apart."""
    rng = random.Random(seed)
    centres = [(rng.randrange(-400, 400), rng.randrange(-400, 400)) for _ in range(24)]
    for row_id in rng.sample(range(10 * count), count):
        (x, y), spread = rng.choice(centres), rng.choice([0, 4, 4, 16, 16, 200])
        x, y = (
            STEP * scale * (centre + rng.randint(-spread, spread)) for centre in (x, y)
        )
        yield row_id, x, y, datetime(2021, 3, 1) + timedelta(
            hours=12 * rng.randrange(24)
        )


def rows_shuffled_per_event(session, count=2000):
    """Return shuffle records written per event when each sparse event matches exactly one probe."""
    rng = random.Random(2)
    rows = [
        (n, rng.uniform(0, 1e5), rng.uniform(0, 1e5), 997 * n) for n in range(count)
    ]
    events = session.createDataFrame(
        rows, "event_id long, x double, y double, second long"
    )
    probes = events.selectExpr("event_id AS probe", "x", "y", "second - 50 AS since")
    records_before = get_shuffle_write_total(session, "Records")
    actual = event_counts.count_events_within(probes, events, radius=1.0, span=100)
    assert_same_rows(
        actual.select("probe", "matches", "last_id"), [(n, 1, n) for n in range(count)]
    )
    return (get_shuffle_write_total(session, "Records") - records_before) / count


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory):
    incidents = [
        (
            incident_id,
            "THEFT" if incident_id % 9 else "ARSON",
            x,
            y,
            f"{time:%m/%d/%Y %I:%M:%S %p}",
        )
        for incident_id, x, y, time in make_clustered_rows(0, 900, scale=1)
    ]
    posts = [
        (post_id, "love", str(x), str(y), str(time))
        for post_id, x, y, time in make_clustered_rows(1, 900, scale=3)
    ]
    data_dir = tmp_path_factory.mktemp("crowded")
    for name, columns, rows in (
        ("incidents", "incident_id primary_type x y date_text", incidents),
        ("posts", "post_id post_text longitude latitude time_text", posts),
    ):
        table = pa.table(list(zip(*rows, *rows[:50])), names=columns.split())
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (neighbours.near_repeat_incidents, neighbours.NEAR_REPEATS_SQL),
        (neighbours.posts_near_incidents, neighbours.FOLLOWING_POSTS_SQL),
        (neighbours.incident_density_clusters, neighbours.DENSITY_CLUSTERS_SQL),
        (neighbours.incident_series, neighbours.SERIES_SQL),
    ],
    ids=["near repeats", "following posts", "density clusters", "series"],
)
def test_dense_cell_expansion_does_not_drop_or_duplicate_rows(
    spark, crowded_data, query, definition
):
    session = make_session(spark, {DENSE_CELL_SETTING: "4"})
    result = query(session, crowded_data).toArrow()
    assert result.num_rows
    assert_matches_sql(result, definition, crowded_data)


def test_incident_series_does_not_broadcast_incidents(
    spark, crowded_data, stored_plans, capsys
):
    series = neighbours.incident_series(
        make_session(spark, {DENSE_CELL_SETTING: "16"}), crowded_data
    )
    hot_key_cols = {"_hot", "_ways"}
    dense_cell_cols = {"primary_type", "slot", "_cell_x", "_cell_y"}
    assert (
        get_broadcast_columns(*stored_plans, get_query_plan(series, capsys))
        == hot_key_cols | dense_cell_cols
    )
    assert_matches_sql(series.toArrow(), neighbours.SERIES_SQL, crowded_data)


@pytest.mark.parametrize("windows", [1, 2])
def test_dense_cell_counts_are_exact_across_small_tiles(
    shuffling_spark, crowded_data, monkeypatch, capsys, windows
):
    monkeypatch.setattr(event_counts, "SLOT_WINDOWS", windows)
    monkeypatch.setattr(event_counts, "TILE_ROWS", 40)
    monkeypatch.setattr(event_counts, "LEAF_EVENTS", 3)
    monkeypatch.setattr(event_counts, "crowded_limit", lambda _: 60)
    result = neighbours.near_repeat_incidents(shuffling_spark, crowded_data)
    assert "FlatMapGroupsInArrow" in get_query_plan(result, capsys)
    assert_matches_sql(result.toArrow(), neighbours.NEAR_REPEATS_SQL, crowded_data)


def test_near_repeats_are_counted_across_dense_and_sparse_time_slots(spark, capsys):
    # Events occur every 5 hours across the Unix epoch, where slot numbers change sign, then every 84.
    hours = [*range(-1500, 1400, 5), *range(1400, 4500, 84)]
    rows = [
        (
            h,
            "THEFT",
            0.0,
            0.0,
            f"{datetime(1970, 1, 1) + timedelta(hours=h):%m/%d/%Y %I:%M:%S %p}",
        )
        for h in hours
    ]
    incidents = make_session(spark, {DENSE_CELL_SETTING: "4"}).createDataFrame(
        rows, INCIDENT_SCHEMA
    )
    result = find_near_repeats(incidents, radius=1 / 512, hours=168)
    assert "FlatMapGroupsInArrow" in get_query_plan(result, capsys)
    prior_events = {
        h: [other for other in hours if 0 < h - other <= 168] for h in hours[1:]
    }
    assert_same_rows(
        result,
        [(h, len(e), e[-1], 3600 * (h - e[-1])) for h, e in prior_events.items()],
    )


def test_small_sparse_input_is_shuffled_only_to_compute_cell_counts(spark):
    assert 0 < rows_shuffled_per_event(spark) < 1.5


def test_probes_are_shuffled_to_fewer_than_two_cells_on_average(shuffling_spark):
    # Each event is shuffled twice: once to compute cell counts and once to join with the probes.
    assert 1 < rows_shuffled_per_event(shuffling_spark) - 2 < 2


def test_near_repeats_handle_null_duplicate_and_simultaneous_rows(either_spark):
    def make_row(incident_id, day, x=0.0, offense="THEFT"):
        return incident_id, offense, x, 0.0, day and f"03/{day:02}/2021 01:00:00 PM"

    def run_near_repeats(rows):
        return find_near_repeats(
            either_spark.createDataFrame(rows, INCIDENT_SCHEMA), 1 / 512, 168
        )

    seconds_per_day = 86_400
    simultaneous = [
        make_row(2, 1),
        make_row(1, 1),
        make_row(1, 1),
        make_row(3, 8, x=-1 / 512),
        make_row(4, 9),
    ]
    invalid = [
        make_row(5, 2, offense=None),
        make_row(6, None),
        make_row(7, 2, x=None),
        make_row(8, 2, x=float("nan")),
    ]
    empty_offense = [
        make_row(None, 1, offense=""),
        make_row(9, 1, offense=""),
        make_row(10, 2, offense=""),
    ]
    assert_same_rows(
        run_near_repeats(simultaneous + invalid + empty_offense),
        [
            (3, 2, 1, 7 * seconds_per_day),
            (4, 1, 3, seconds_per_day),
            (10, 2, 9, seconds_per_day),
        ],
    )
    assert run_near_repeats([]).isEmpty()
