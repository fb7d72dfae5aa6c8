"""Top-k, row numbering and running totals without moving a whole table or group into one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from pinmap.functions.columns import ColumnOrName, column, zero_if_null
from pinmap.operators.joins import lookup_join
from pinmap.sources.scratch import materialize

OVERSAMPLING_MARGIN = 64


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based rank in `rank_col`.

    Spark recognises this pattern and keeps only `k` rows per group in each task before the
    shuffle, so a large group is never shuffled in full to one partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def hash_sample(df: DataFrame, key: str, row_count: int, sample_size: int) -> DataFrame:
    """Return the `sample_size` rows with the lowest key hashes, out of `row_count` uniquely keyed rows.

    A limit alone would fetch `sample_size` rows from every task, so most are filtered out first.
    """
    normalized_hash = xxhash64(key) / 2.0**64 + 0.5
    candidates = df.filter(
        normalized_hash * row_count <= 2 * sample_size + OVERSAMPLING_MARGIN
    )
    return candidates.orderBy(normalized_hash, key).limit(sample_size)


def with_running_totals(
    df: DataFrame, order_by: Sequence[ColumnOrName], **totals: ColumnOrName
) -> DataFrame:
    """Add an inclusive running total of each integer column in `totals`, named after its keyword.

    The input is range-partitioned by `order_by`. Each partition computes a local running total
    and offsets it by the sums of the preceding partitions.
    """
    value_cols = {f"_term_{name}": column(value) for name, value in totals.items()}
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned.withColumns(value_cols))
    sums = {
        row[0]: row[1:]
        for row in partitioned.groupBy("_range").sum(*value_cols).collect()
    }
    partition_ids = range(max(sums, default=0))
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns = {}
    for index, (name, value_col) in enumerate(zip(totals, value_cols)):
        offsets = accumulate(
            (sums[p][index] or 0 if p in sums else 0 for p in partition_ids), initial=0
        )
        offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")
        columns[name] = offset + F.sum(value_col).over(running_window)
    return partitioned.withColumns(columns).drop("_range", *value_cols)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in the given order."""
    numbered = with_running_totals(df, order_by, **{output_col: lit(1)})
    return numbered.withColumn(output_col, col(output_col).cast("int"))


def with_row_number_and_lead(
    df: DataFrame, key: str, order_by: Sequence[str], row_number_col: str, lead_col: str
) -> DataFrame:
    """Add a 1-based row number per group and a struct of the next row's `order_by` values.

    `key` must be non-null and `order_by` must be unique within a group. Range partitioning avoids
    moving a whole group into one task; the few groups that span partitions get row offsets.
    """
    partitioned = df.repartitionByRange(key, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    sort_key = struct(*order_by)
    key_bounds = partitioned.groupBy("_range").agg(
        array(F.min(key), F.max(key)).alias("ends")
    )
    boundary_rows = lookup_join(
        partitioned, key_bounds.select(explode("ends").alias(key)), [key], "semi"
    )
    group_stats = boundary_rows.groupBy(key, "_range").agg(
        count("*").alias("n"), F.min(sort_key).alias("first")
    )
    group_window = Window.partitionBy(key).orderBy("_range")
    row_offset = F.sum("n").over(group_window) - col("n")
    next_sort_key = lead("first").over(group_window)
    adjustments = group_stats.select(
        key, "_range", row_offset.alias("_before"), next_sort_key.alias("_after")
    )
    local_window = Window.partitionBy(key, "_range").orderBy(*order_by)
    new_columns = {
        row_number_col: (
            F.row_number().over(local_window) + zero_if_null("_before")
        ).cast("int"),
        lead_col: coalesce(lead(sort_key).over(local_window), "_after"),
    }
    joined = lookup_join(partitioned, adjustments, [key, "_range"], "left")
    return joined.withColumns(new_columns).drop("_range", "_before", "_after")
