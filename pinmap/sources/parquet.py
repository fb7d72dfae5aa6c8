"""The Parquet sink."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pinmap.functions.columns import quoted


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "error",
    files: int | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write `df` as Parquet and read it back, so downstream steps do not recompute it.

    Setting `files` repartitions the data, which costs a shuffle. Otherwise each task writes a file.
    """
    output_df = df if files is None else df.repartition(files)
    output_df.write.parquet(path, mode=mode, partitionBy=list(partition_by) or None)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*map(quoted, df.columns)) if partition_by else written_df
