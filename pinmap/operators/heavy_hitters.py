"""Single-pass, bounded-memory frequent items using lossy counting (Manku and Motwani, 2002)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pinmap.sources.scratch import materialize_with_stats


def heavy_hitters(
    df: DataFrame, items_col: str, share: float, error: float
) -> DataFrame:
    """Return `item` and its count `estimate` for strings found in at least `share` of the rows.

    `items_col` holds arrays of distinct, non-null strings. With n rows, an estimate never
    overcounts and undercounts by at most `error * n`, and nothing below `(share - error) * n` is
    reported. Each task prunes its counters before emitting them, so the long tail is not shuffled.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("item", pa.string()), ("estimate", pa.int64())])
        counters = schema.empty_table()
        row_count = 0
        total_decrement = 0
        for batch in batches:
            batch_counts = pa.table(
                pc.value_counts(batch.column(0).flatten()).flatten(), schema=schema
            )
            merged = pa.concat_tables([counters, batch_counts]).group_by(
                "item", use_threads=False
            )
            merged = merged.aggregate([("estimate", "sum")])
            row_count += batch.num_rows
            decrement = math.floor(row_count * error) - total_decrement
            total_decrement += decrement
            estimates = merged["estimate_sum"].to_numpy().astype(np.int64) - decrement
            counters = pa.table([merged["item"], estimates], schema=schema).filter(
                pa.array(estimates > 0)
            )
        yield from counters.to_batches()
        yield pa.record_batch([[None], [row_count]], schema=schema)

    counters = df.select(items_col).mapInArrow(
        count_partition, "item string, estimate long"
    )
    totals = materialize_with_stats(
        counters.groupBy("item").agg(F.sum("estimate").alias("estimate")),
        seen=expr("sum(IF(item IS NULL, estimate, 0))"),
    )
    threshold = (share - error) * (totals.statistics["seen"] or 0)
    return totals.frame.filter(col("item").isNotNull() & (col("estimate") >= threshold))
