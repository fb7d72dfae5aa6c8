"""Tests for the generic operators against plain Python reference results."""

import random
from collections import Counter
from itertools import accumulate, product

import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, spark_partition_id, xxhash64

from pinmap.operators.box_join import points_in_boxes
from pinmap.operators.components import connected_components, with_component
from pinmap.operators.diff import count_differences, set_differences
from pinmap.operators.heavy_hitters import heavy_hitters
from pinmap.operators.joins import BROADCAST_SETTING, lookup_join, salted_join
from pinmap.operators.ranking import hash_sample, with_running_totals, top_k
from pinmap.operators.tiles import map_tiles
from pinmap.sources.scratch import compact_partitions
from tests.support import (
    assert_same_rows,
    get_broadcast_columns,
    get_query_plan,
    make_session,
)

BOX_SCHEMA = "box long, x_min double, y_min double, x_max double, y_max double"


@pytest.fixture(scope="module")
def fixed_width_spark(spark):
    """Return a session with AQE disabled, so its eight shuffle partitions are never coalesced."""
    return make_session(spark, {"spark.sql.adaptive.enabled": "false"})


def random_boxes(count):
    rng = random.Random(0)
    for box_id in range(count):
        x = rng.randint(-32, 32) / 4
        y = rng.randint(-32, 32) / 4
        width, height = rng.choices([0, 0.25, 1, 3, 50], k=2)
        yield box_id, x, y, x + width, y + height


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(3000).selectExpr(
        "IF(id < 1000, 7, nullif(id % 40, 3)) AS key", "id"
    )
    lookup_df = spark.range(60).selectExpr("nullif(id % 30, 5) AS key", "id AS value")
    assert_same_rows(
        salted_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_join_spreads_hot_key_across_partitions(fixed_width_spark, hot_key):
    df = fixed_width_spark.range(80_000).selectExpr(
        f"IF(id < 60000, {hot_key}, id) AS key", "id"
    )
    lookup_df = fixed_width_spark.range(100).toDF("key")
    partition_sizes = (
        salted_join(df, lookup_df, ["key"], "left")
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(size for _, size in partition_sizes.collect()) < 30_000


def test_lookup_join_broadcasts_only_below_size_threshold(spark, capsys):
    session = make_session(spark, {BROADCAST_SETTING: "50000"})
    df = session.range(10)
    for text_length, is_shuffled in ((10, False), (1000, True)):
        lookup_df = session.range(100).selectExpr(
            "id", f"array(repeat('a', {text_length})) AS texts"
        )
        assert (
            "SortMergeJoin"
            in get_query_plan(lookup_join(df, lookup_df, ["id"]), capsys)
        ) == is_shuffled


def test_running_totals_accumulate_across_partitions(fixed_width_spark, capsys):
    df = fixed_width_spark.range(500).selectExpr("id", "id % 7 AS value")
    totals = with_running_totals(df, [desc("id")], total="value")
    ids = range(499, -1, -1)
    assert_same_rows(totals.drop("value"), zip(ids, accumulate(i % 7 for i in ids)))
    assert "SinglePartition" not in get_query_plan(totals, capsys)


def test_top_k_applies_partial_limit_before_shuffle(spark, capsys):
    df = spark.range(100).selectExpr("id % 2 AS parity", "id")
    top_df = top_k(df, ["parity"], [desc("id")], 2, "place")
    assert "Partial" in get_query_plan(top_df, capsys)
    assert_same_rows(top_df, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])


def test_connected_components_merges_chains_and_stars_across_partitions(
    fixed_width_spark,
):
    chain = random.Random(0).sample(range(-100, 100), 200)
    star = range(1000, 1200)
    edges = [*zip(chain, chain[1:]), *((2**62, leaf) for leaf in star), (500, 500)]
    edges_df = fixed_width_spark.createDataFrame(edges + edges[:5], "a long, b long")
    expected = [(node, -100) for node in chain] + [
        (node, 1000) for node in (*star, 2**62)
    ]
    assert_same_rows(connected_components(edges_df, chunk_links=64), expected)


def test_component_labels_are_not_broadcast(spark, stored_plans, capsys):
    edges_df = spark.range(6).selectExpr("2 * id", "2 * id + 1")
    multi_pass_df = connected_components(edges_df, chunk_links=4)
    labelled_df = with_component(spark.range(13), "id", edges_df)
    plans = [
        *stored_plans,
        get_query_plan(multi_pass_df, capsys),
        get_query_plan(labelled_df, capsys),
    ]
    assert get_broadcast_columns(*plans) == {"_hot", "_ways"}
    assert_same_rows(labelled_df, [(node, node - node % 2) for node in range(13)])


def test_empty_edge_list_returns_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_points_in_boxes_handles_mixed_box_sizes(spark):
    boxes = [*random_boxes(60), (60, 1.0, 0.0, -1.0, 5.0)]
    points = list(product([i / 2 for i in range(-18, 19)], repeat=2))
    actual_df = points_in_boxes(
        spark.createDataFrame([*points, (None, 0.0)], "x double, y double"),
        spark.createDataFrame([*boxes, (61, None, 0.0, 1.0, 1.0)], BOX_SCHEMA),
    )
    expected = [
        (x, y, box_id)
        for (x, y), (box_id, x_min, y_min, x_max, y_max) in product(points, boxes)
        if x_min <= x <= x_max and y_min <= y <= y_max
    ]
    assert_same_rows(actual_df.select("x", "y", "box"), expected)


def test_duplicates_affect_count_differences_but_not_set_differences(spark):
    edge_cases = [(None, float("nan")), ("", None)]
    left_df = spark.createDataFrame(
        [("a", 1.0), ("a", 1.0), *edge_cases], "`a b` string, v double"
    )
    right_df = spark.createDataFrame([("a", 1.0), *edge_cases], left_df.schema).select(
        "v", "a b"
    )
    assert set_differences(left_df, right_df).isEmpty()
    assert_same_rows(
        count_differences(left_df, right_df, "old", "new"), [("a", 1.0, 2, 1)]
    )


def test_heavy_hitters_are_within_error_bound(spark):
    rng = random.Random(0)
    baskets = [
        {str(int(rng.paretovariate(0.5))) for _ in range(3)} for _ in range(8000)
    ]
    df = spark.createDataFrame(
        [(list(b),) for b in baskets] + [(None,)], "items array<string>"
    )
    exact_counts = Counter(item for basket in baskets for item in basket)
    row_count = len(baskets) + 1
    estimates = dict(heavy_hitters(df, "items", share=0.02, error=0.005).collect())
    assert {
        item for item, count in exact_counts.items() if count >= 0.02 * row_count
    } <= set(estimates)
    assert all(
        0 <= exact_counts[item] - estimate <= 0.005 * row_count
        for item, estimate in estimates.items()
    )
    assert min(exact_counts[item] for item in estimates) >= 0.015 * row_count


@pytest.mark.parametrize("available", [0, 7, 5000])
def test_hash_sample_selects_keys_with_smallest_hashes(spark, available):
    df = spark.range(available)
    expected_df = df.orderBy(xxhash64("id")).limit(20)
    assert_same_rows(hash_sample(df.repartition(5), "id", available, 20), expected_df)


@pytest.mark.parametrize(
    "share", [0.1, 1.0], ids=["several rows a block", "some blocks empty"]
)
def test_map_tiles_processes_each_pair_once_in_bounded_tiles(either_spark, share):
    def cross_join_tile(left, right):
        assert 0 < len(left) <= 25 and 0 < len(right) <= 25
        return pa.table(list(zip(*product(left["id"], right["id"]))), ["a", "b"])

    df = either_spark.range(90).selectExpr(
        "id",
        "id > 59 AS kind",
        "id % 2 = 0 AND id < 62 AS is_left",
        f"{share}D AS share",
    )
    actual_df = map_tiles(df, ["kind"], "id", cross_join_tile, "a long, b long")
    left_df = df.filter("is_left").alias("l")
    right_df = df.filter("NOT is_left").alias("r")
    assert_same_rows(actual_df, left_df.join(right_df, "kind").select("l.id", "r.id"))


@pytest.mark.parametrize("width, partitions", [(8, 3), (200, 8), (3200, 100)])
def test_compaction_scales_with_shuffle_partitions_at_fixed_core_count(
    spark, width, partitions
):
    session = make_session(spark, {"spark.sql.shuffle.partitions": str(width)})
    partition_ids = compact_partitions(session.range(0, 3000, 1, 3)).select(
        spark_partition_id()
    )
    assert len(set(partition_ids.collect())) == partitions
