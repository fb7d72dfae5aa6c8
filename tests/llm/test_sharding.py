import random
from collections import Counter, defaultdict
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from pinmap.llm.best_fit import pack_bins, pack_bins_evenly
from pinmap.llm.queries import balanced_shards
from pinmap.llm.sharding import assign_shards, record_size, text_digest, write_shards
from tests.llm.corpora import corpus, with_conflicting_columns
from tests.support import make_session, read_table_rows

SIZES = st.lists(st.integers(0, 60), max_size=80).map(
    lambda sizes: sorted(sizes, reverse=True)
)


def reference_bin_packing(sizes, capacity):
    """Return each item's bin using brute-force best fit. Expects sizes in descending order."""
    free_space, assignments = [], []
    for size in sizes:
        candidates = [
            (space, bin_id) for bin_id, space in enumerate(free_space) if space >= size
        ]
        assignments.append(min(candidates)[1] if candidates else len(free_space))
        free_space += [] if candidates else [capacity]
        free_space[assignments[-1]] -= size
    return assignments


def expand_bin_runs(runs):
    return [bin_id for bin_id, count in runs for _ in range(count)]


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(SIZES, st.integers(1, 100))
def test_run_length_packing_matches_per_item_reference(sizes, capacity):
    runs = pack_bins(list(Counter(sizes).items()), capacity)
    assert expand_bin_runs(runs) == reference_bin_packing(sizes, capacity)


@given(SIZES, st.integers(1, 9))
def test_even_packing_exceeds_mean_load_by_at_most_one_item(sizes, num_bins):
    loads = Counter()
    for size, bin_id in zip(
        sizes,
        expand_bin_runs(pack_bins_evenly(Counter(sizes).items(), num_bins)),
        strict=True,
    ):
        loads[bin_id] += size
    assert set(loads) <= set(range(num_bins))
    assert all(load <= sum(sizes) / num_bins + sizes[0] for load in loads.values())


def test_even_packing_isolates_oversized_item_and_balances_other_bins():
    counts = Counter(expand_bin_runs(pack_bins_evenly([(10**6, 1), (7, 1000)], 25)))
    assert counts.pop(0) == 1 and len(counts) == 24 and set(counts.values()) == {41, 42}


def test_shard_assignment_matches_best_fit_decreasing(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (n, rng.randrange(200) if n % 3 else 0, rng.randrange(40)) for n in range(900)
    ]
    group_sizes = Counter()
    for _, group, size in rows:
        group_sizes[group] += size
    sorted_groups = sorted(group_sizes, key=lambda group: (-group_sizes[group], group))
    expected = dict(
        zip(
            sorted_groups,
            reference_bin_packing([group_sizes[g] for g in sorted_groups], 500),
        )
    )
    df = spark.createDataFrame(rows, "doc_id long, site int, bytes int")
    sharded_df = assign_shards(df, "site", "bytes", capacity=500)
    actual = sharded_df.collect()
    assert len(actual) == 900 and all(row.shard == expected[row.site] for row in actual)
    assert_contiguous_slots(actual)
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        (file,) = shard_dir.glob("*.parquet")
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == list(range(len(slots)))


def test_assigns_slot_to_every_edge_case_row(shuffling_spark):
    rows = [
        (0, None),
        (1, ""),
        (2, "é"),
        (2, "é"),
        (None, "é"),
        (3, "x" * 3_000_001),
        (4, "y"),
    ]
    documents = with_conflicting_columns(corpus(shuffling_spark, rows))
    sharded_df = assign_shards(documents, text_digest(), record_size(), shards=6)
    actual = sharded_df.collect()
    assert sharded_df.columns == [c for c in documents.columns if c != "shard"] + [
        "shard",
        "slot",
    ]
    expected = [(0, 2), (1, 2), (2, 1), (2, 1), (3, 0), (4, 3), (None, 1)]
    assert sorted(((row.doc_id, row.shard) for row in actual), key=str) == expected
    assert_contiguous_slots(actual)


def test_assigns_shards_for_null_groups_and_sizes(spark):
    df = spark.createDataFrame(
        [(0, None, None), (1, None, -5)], "doc_id long, g int, s int"
    )
    actual = assign_shards(df, "g", "s", capacity=10).select("doc_id", "shard", "slot")
    assert sorted(map(tuple, actual.collect())) == [(0, 0, 0), (1, 0, 1)]


def test_empty_input_returns_no_rows_and_conflicting_options_raise(spark):
    assert (
        assign_shards(corpus(spark, []), "text", record_size(), shards=3).collect()
        == []
    )
    with pytest.raises(ValueError, match="either"):
        assign_shards(corpus(spark, []), "text", record_size(), shards=3, capacity=9)


def test_sample_corpus_is_balanced_across_24_shards(spark, medium_data):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(medium_data, "documents")
    }
    actual = balanced_shards(spark, medium_data).collect()
    loads = Counter()
    for row in actual:
        assert (row.size, row.text_crc32) == (
            len(texts[row.doc_id]) + 8,
            crc32(texts[row.doc_id]),
        )
        loads[row.shard] += row.size
    assert len(actual) == len(texts) and sorted(loads) == list(range(24))
    assert max(loads.values()) < 1.001 * min(loads.values())
    assert len({(texts[row.doc_id], row.shard) for row in actual}) == len(
        set(texts.values())
    )
    assert_contiguous_slots(actual)


def test_skewed_group_is_assigned_and_written_by_multiple_tasks(spark, tmp_path):
    session = make_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    skewed_df = session.range(9000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, id, -1) AS site"
    )
    sharded_df = assign_shards(skewed_df, "site", lit(1), shards=3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    parts = [pq.ParquetFile(file).read().to_pylist() for file in files]
    written = [(row["slot"], row["doc_id"]) for part in parts for row in part]
    assert written == list(enumerate(doc_id for doc_id in range(9000) if doc_id % 3))
    assert max(map(len, parts)) < 2000
