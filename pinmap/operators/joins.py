"""Equi-joins of a large, possibly skewed table with a lookup table of any size."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import NumericType

from pinmap.functions.columns import quoted
from pinmap.sources.scratch import (
    Measured,
    compact_partitions,
    materialize,
    materialize_with_stats,
)

BROADCAST_SETTING = "spark.pinmap.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 96 << 20
HOT_KEY_SAMPLE_FRACTION = 0.02
STREAM_SALT_BUCKETS = 8

log = logging.getLogger(__name__)


def fits_broadcast(table: Measured) -> bool:
    """Return whether the table's measured size is within the broadcast threshold."""
    threshold = table.frame.sparkSession.conf.get(
        BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return table.size_bytes <= int(threshold)


def lookup_join(
    rows: DataFrame,
    table: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to the lookup `table` with an `inner`, `left`, `semi` or `anti` join.

    The table's size is measured first. A small table is broadcast to avoid shuffling `rows`; a
    large one uses a salted join that distributes the hot keys of `rows` across many tasks.
    """
    if isinstance(table, DataFrame):
        table = materialize_with_stats(compact_partitions(table))
    if fits_broadcast(table):
        return rows.join(broadcast(table.frame), list(keys), how)
    log.info(
        "shuffling on %s: %d bytes are too many to broadcast", keys, table.size_bytes
    )
    return salted_join(rows, table.frame, keys, how, key_counts)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Shuffle-join after salting the hot keys of `rows` and replicating `table` rows per salt.

    Sampling affects only the partitioning; every row is joined. A stream cannot be sampled, so
    all of its keys are salted. Pass `key_counts`, the keys of `rows` with their `count`, to skip
    the sampling pass.
    """
    if rows.isStreaming:
        rows, table = (
            df.withColumn("_ways", lit(STREAM_SALT_BUCKETS)) for df in (rows, table)
        )
    else:
        if key_counts is None:
            key_counts = (
                rows.select(*keys)
                .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
                .groupBy(*keys)
                .count()
            )
        hot_keys = broadcast(_find_hot_keys(key_counts, keys))
        rows, table = (
            df.join(hot_keys, struct(*keys) == col("_hot"), "left").drop("_hot")
            for df in (rows, table)
        )
    num_salts = coalesce("_ways", lit(1))
    rows = rows.withColumn("_salt", pmod(_row_hash(rows), num_salts)).drop("_ways")
    table = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))).drop(
        "_ways"
    )
    return rows.join(table.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def spread(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition across all cores, for data that is small on disk but expensive to process."""
    return rows.repartition(task_count(rows), *keys)


def task_count(rows: DataFrame) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    spark = rows.sparkSession
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(int(shuffle_partitions or 1), spark.sparkContext.defaultParallelism)


def _find_hot_keys(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find keys, including null, with over a quarter of the average row count per task.

    This threshold yields at most four hot keys per task.
    """
    counts = key_counts.select(struct(*keys).alias("_hot"), "count")
    total = counts.agg(F.sum("count")).scalar()
    num_salts = ceil(col("count") * 4 * task_count(counts) / total).cast("int")
    return materialize(
        counts.select("_hot", num_salts.alias("_ways")).filter(col("_ways") > 1)
    )


def _row_hash(rows: DataFrame) -> Column:
    """Hash the partition ID and numeric columns.

    The hash differs for duplicate rows in different partitions but is stable across task retries.
    """
    numeric_cols = [
        quoted(f.name) for f in rows.schema if isinstance(f.dataType, NumericType)
    ]
    return F.hash(spark_partition_id(), *numeric_cols)
