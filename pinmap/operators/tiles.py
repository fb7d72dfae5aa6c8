"""Pairwise comparison of the rows in a group, partitioned into tiles of bounded size.

Each tile is processed in a single task, so neither a whole group nor its row pairs need to be
materialized or shuffled.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, explode, expr, least, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from pinmap.operators.joins import lookup_join, spread

Schema = StructType | str


def block_count(share: Column) -> Column:
    """Return an aggregate for a group's block count, where each row fills `share` of a block."""
    return ceil(F.sum(least(share, lit(1.0)))).cast("int")


def map_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: Schema,
) -> DataFrame:
    """Apply `compare` per tile, covering each left-right row pair in a group exactly once.

    `df` must contain the boolean `is_left` and `share`, the fraction of a block that the row fills.
    Each side of a group is hash-partitioned into blocks by `key`, and each left-right pair of
    blocks forms a tile. `compare` is never called with an empty side.
    """
    shares = expr("if(is_left, share, 0)"), expr("if(is_left, 0, share)")
    counts_df = (
        df.groupBy(*group_cols)
        .agg(*map(block_count, shares))
        .toDF(*group_cols, "_lefts", "_rights")
    )
    sized_df = lookup_join(
        df, counts_df.filter("_lefts > 0 AND _rights > 0"), group_cols
    )
    own_block = pmod(xxhash64(key), expr("if(is_left, _lefts, _rights)"))
    other_block = explode(expr("sequence(0, if(is_left, _rights, _lefts) - 1)"))
    tile_id = expr(
        "if(is_left, _own * _rights + _other, bigint(_other) * _rights + _own)"
    )
    replicated_df = sized_df.withColumn("_own", own_block).withColumn(
        "_other", other_block
    )
    tiled_df = replicated_df.select(*df.columns, tile_id.alias("_tile")).drop("share")

    def compare_tile(table: pa.Table) -> pa.Table:
        is_left = table["is_left"].to_numpy()
        if is_left.all() or not is_left.any():
            return pa.table({})
        return compare(table.filter(is_left), table.filter(~is_left))

    return map_groups(tiled_df, [*group_cols, "_tile"], compare_tile, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: Schema,
) -> DataFrame:
    """Apply `func` per group, repartitioning so that small, CPU-heavy groups use all cores."""
    return spread(df, *keys).groupBy(*keys).applyInArrow(func, schema)
