"""Assign rows to shards without splitting groups, using best-fit-decreasing bin packing.

Spark computes the group sizes and ranks the groups. The packing step needs only a histogram of
those sizes (see `best_fit`) and maps each range of ranks to a shard. Sizes are rounded up to 16
significant bits, which bounds the histogram at 1.7 million entries for any corpus and leaves at
most 0.004% of a shard unused.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    greatest,
    length,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
)

from pinmap.functions.columns import ColumnOrName, column, quoted
from pinmap.llm.batches import to_utf8_bytes
from pinmap.llm.best_fit import Runs, pack_bins, pack_bins_evenly
from pinmap.operators.joins import lookup_join, salted_join
from pinmap.operators.ranking import with_running_totals
from pinmap.sources.scratch import compact_partitions, materialize

RECORD_OVERHEAD_BYTES = 8
SIZE_BITS = 16


def record_size(text: ColumnOrName = "text") -> Column:
    """Return a record's size in bytes: the UTF-8 text (0 if null) plus a length field."""
    return length(to_utf8_bytes(text)).cast("long") + RECORD_OVERHEAD_BYTES


def text_digest(text: ColumnOrName = "text") -> Column:
    """Return a 16-byte content hash of the text. Null is treated as an empty string."""
    return substring(unhex(sha2(to_utf8_bytes(text), 256)), 1, 16)


def assign_shards(
    df: DataFrame,
    group_key: ColumnOrName,
    size: ColumnOrName,
    *,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add or replace `shard` (zero-based) and `slot` (zero-based and contiguous within a shard).

    Pass either `capacity`, to use as few shards of that size as best fit allows, or `shards`, to
    balance rows across a fixed number of shards. Rows with the same `group_key` get consecutive
    slots in one shard, ordered by `doc_id`; an oversized group gets its own shard. Ties in group
    size are broken by key, so the result does not depend on input partitioning or row order.

    Null keys form a regular group, and a null or negative size counts as 0. Duplicate rows and
    rows with a null ID each get a slot. Empty input returns an empty result. All columns are
    shuffled, so drop unneeded columns first if only the assignment is required.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    row_struct = struct(*map(quoted, df.columns)).alias("row")
    row_size = greatest(column(size).cast("long"), lit(0)).alias("size")
    records = df.select(
        row_struct, struct(column(group_key).alias("value")).alias("key"), row_size
    )
    records = materialize(records)
    groups = records.groupBy("key").agg(_round_up_size(F.sum("size")).alias("size"))
    groups = materialize(compact_partitions(groups))
    counts = groups.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    histogram = list(zip(*(values.to_pylist() for values in counts.columns)))
    runs = (
        pack_bins(histogram, capacity)
        if capacity
        else pack_bins_evenly(histogram, shards)
    )

    ranked = with_running_totals(groups, [desc("size"), "key"], rank=lit(1))
    group_shards = ranked.select("key", "rank", _rank_to_shard(df, runs).alias("shard"))
    assigned = salted_join(records, group_shards, ["key"]).select(
        "row", "shard", "rank"
    )
    numbered = with_running_totals(
        assigned, ["shard", "rank", "row.doc_id"], position=lit(1)
    )
    shard_offsets = numbered.groupBy("shard").agg(F.min("position").alias("first"))
    input_cols = (
        col("row")[n].alias(n) for n in df.columns if n.lower() not in ("shard", "slot")
    )
    slot = (col("position") - col("first")).alias("slot")
    return lookup_join(numbered, shard_offsets, ["shard"]).select(
        *input_cols, "shard", slot
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write rows to Parquet, partitioned by `shard` and sorted by `slot`.

    Each file holds a contiguous range of slots, and files are numbered in slot order, so a large
    shard can be written by multiple tasks.
    """
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _round_up_size(size: Column) -> Column:
    excess_bits = greatest(length(F.bin(size)) - SIZE_BITS, lit(0))
    step = F.pow(lit(2), excess_bits).cast("long")
    return size + pmod(-size, step)


def _rank_to_shard(df: DataFrame, runs: Runs) -> Column:
    """Map each group's `rank` to its shard. There is one run per size plus a few per shard."""
    shards, lengths = np.array(runs, np.int64).reshape(-1, 2).T
    plan = df.sparkSession.sparkContext.broadcast(
        (shards.astype(np.int32), np.cumsum(lengths))
    )

    def lookup_shards(ranks: pa.Array) -> pa.Array:
        shard_ids, last_ranks = plan.value
        return pa.array(shard_ids[np.searchsorted(last_ranks, ranks.to_numpy())])

    return arrow_udf(lookup_shards, "int")("rank")
