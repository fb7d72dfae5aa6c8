"""Store intermediate results in a shared scratch directory so they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
)

from pinmap.functions.columns import quoted

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
WORD_BYTES = 8
COMPACTED_PARTITIONS = 32


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        root = _create_temp_dir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Compute `frame` once and truncate its lineage with a reliable checkpoint."""
    get_scratch_root(frame.sparkSession)
    return frame.checkpoint()


def compact_partitions(frame: DataFrame) -> DataFrame:
    """Reduce the partition count of a DataFrame with narrow rows before materializing it.

    Writing directly after a large shuffle would produce thousands of nearly empty files. The
    target is one partition per core, or more if the shuffle partition count indicates a large
    dataset: with dynamic allocation, the cluster may currently have as few as two cores.
    """
    spark = frame.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        shuffle_partitions // COMPACTED_PARTITIONS,
    )
    return (
        frame.repartition(num_partitions)
        if shuffle_partitions > num_partitions
        else frame
    )


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its row count, in-memory size and additional statistics."""

    frame: DataFrame
    rows: int
    size_bytes: int
    statistics: dict[str, Any]

    def reshaped(self, frame: DataFrame) -> "Measured":
        """Wrap a filtered or regrouped version of the data, keeping the stats as upper bounds."""
        return replace(self, frame=frame)


def materialize_with_stats(frame: DataFrame, **aggregates: Column) -> Measured:
    """Materialize `frame` and compute its size and the given aggregates from the checkpoint."""
    row_size_expr = " + ".join(
        _value_size_expr(quoted(f.name), f.dataType) for f in frame.schema
    )
    size_aggs = expr("count(*) AS _rows"), expr(f"sum({row_size_expr}) AS _bytes")
    extra_aggs = (agg.alias(name) for name, agg in aggregates.items())
    materialized_df = materialize(frame)
    (row,) = materialized_df.agg(*size_aggs, *extra_aggs).collect()
    stats = row.asDict()
    return Measured(
        materialized_df, stats.pop("_rows"), stats.pop("_bytes") or 0, stats
    )


def _create_temp_dir() -> str:
    """Create a local temporary directory that is deleted on process exit."""
    temp_dir = tempfile.mkdtemp(prefix="pinmap-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def _fixed_width_bytes(data_type: DataType) -> int | None:
    if isinstance(data_type, StructType):
        widths = [_fixed_width_bytes(field.dataType) for field in data_type]
        return None if None in widths else 2 * WORD_BYTES + sum(widths)
    var_width_types = (StringType, BinaryType, ArrayType, MapType, UserDefinedType)
    return None if isinstance(data_type, var_width_types) else WORD_BYTES


def _value_size_expr(value_expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes in an in-memory row."""
    if fixed_width := _fixed_width_bytes(data_type):
        return f"{fixed_width}L"
    if isinstance(data_type, StructType):
        size_expr = " + ".join(
            _value_size_expr(f"{value_expr}.{quoted(f.name)}", f.dataType)
            for f in data_type
        )
    elif isinstance(data_type, ArrayType) and (
        width := _fixed_width_bytes(data_type.elementType)
    ):
        size_expr = f"array_size({value_expr}) * {width}L"
    elif isinstance(data_type, ArrayType):
        item_size_expr = _value_size_expr("item", data_type.elementType)
        size_expr = (
            f"aggregate({value_expr}, 0L, (total, item) -> total + {item_size_expr})"
        )
    else:
        size_expr = f"octet_length(string({value_expr}))"
    return f"(coalesce({size_expr}, 0L) + {2 * WORD_BYTES})"
