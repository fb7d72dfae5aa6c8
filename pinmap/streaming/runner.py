"""Shared sources, sinks and settings for the streaming jobs.

No stream uses a watermark: reports can arrive months late, duplicates can be arbitrarily far apart,
and late data must not be dropped. State is therefore unbounded, so it is stored on disk in RocksDB
instead of on the heap.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from pinmap.sources.files import Location, staging_folder
from pinmap.sources.keyed_table import KeyedTable
from pinmap.sources.scratch import is_local

STATE_PARTITIONS_SETTING = "spark.pinmap.streamStatePartitions"
CLUSTER_STATE_PARTITIONS = 1024
LOCAL_STATE_PARTITIONS = 8
# By default, Spark silently skips files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"
PIECE_ROWS = 4096
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

MergeFunction = Callable[[KeyedTable, DataFrame, int], None]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a stream.

    Without an `interval` (e.g. `1 minute`), the stream processes all available files and stops.
    A backlog is processed in micro-batches of at most `files_per_batch` files.
    """

    interval: str | None = None
    files_per_batch: int = 4096

    def reader(self, spark: SparkSession) -> DataStreamReader:
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch,
            maxFileAge=MAX_FILE_AGE,
            recursiveFileLookup=True,
        )


def read_parquet_stream(
    spark: SparkSession, path: str, pace: TriggerConfig, *columns: str
) -> DataFrame:
    """Stream existing and new Parquet files at `path`, selecting `columns` (all by default).

    At least one file must already exist so the schema can be inferred.
    """
    schema = (
        spark.read.parquet(path, recursiveFileLookup=True)
        .select(*columns or "*")
        .schema
    )
    # The file source requires a directory or a glob; using a glob also supports a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return pace.reader(spark).schema(schema).parquet(f"{parent}{separator}{{{name}}}")


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by `key`, keeping the first row to arrive.

    Spark would shuffle every duplicate to the task that holds its key's state. Deduplicating
    within each input split first spreads a heavily duplicated record across many tasks.
    """
    split_deduped_df = df.withColumn("_split", spark_partition_id()).dropDuplicates(
        [key, "_split"]
    )
    return split_deduped_df.drop("_split").dropDuplicates([key])


def with_chunk_id(df: DataFrame) -> DataFrame:
    """Add `_piece`, an ID for each small row range of a file, to a `read_parquet_stream` result.

    Partitioning by a key and the chunk ID avoids skew, so no task has to sort an entire input
    split or all rows of a hot key. Call this before the stream branches: otherwise Spark lists
    files separately for each branch, and the branches may see a new file in different batches.
    """
    chunk_id = expr(f"hash(_metadata.file_path, _metadata.row_index DIV {PIECE_ROWS})")
    return df.withColumn("_piece", chunk_id)


def append_stream(
    df: DataFrame, output_path: str, pace: TriggerConfig
) -> StreamingQuery:
    """Append a stream to a Parquet table, exactly once."""
    writer = df.writeStream.format("parquet").option("path", output_path)
    return _start_query(df.sparkSession, writer, output_path, pace)


def append_batches(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output_path: str,
    pace: TriggerConfig,
) -> StreamingQuery:
    """Apply `transform` to each micro-batch and append the result to a Parquet table, exactly once.

    Each batch is committed by a single rename to `batch=<batch_id>`, and is skipped if that
    directory already exists.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        target = Location(batch_df.sparkSession, output_path) / f"batch={batch_id}"
        if not target.exists():
            with staging_folder(target) as staging:
                transform(batch_df).write.parquet(str(staging / "rows"))
                (staging / "rows").move_to(target)

    return _start_query(
        df.sparkSession, df.writeStream.foreachBatch(write_batch), output_path, pace
    )


def upsert_stream(
    df: DataFrame,
    output_path: str,
    keys: Sequence[str],
    pace: TriggerConfig,
    merge: MergeFunction | None = None,
) -> StreamingQuery:
    """Upsert a stream's changed rows into a `KeyedTable`, exactly once.

    The batch ID is used as the table version, so a batch replayed after a restart is not
    applied twice. If provided, `merge(table, batch_df, version)` replaces the default upsert.
    """

    def write_batch(batch_df: DataFrame, version: int) -> None:
        table = KeyedTable(batch_df.sparkSession, output_path, keys)
        if version < table.next_version():
            # Spark only commits a batch's state if the batch is evaluated.
            batch_df.write.save(format="noop", mode="append")
        elif merge:
            merge(table, batch_df, version)
        else:
            table.upsert(batch_df, version=version)

    writer = df.writeStream.outputMode("update").foreachBatch(write_batch)
    return _start_query(df.sparkSession, writer, output_path, pace)


def get_state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions for a new stream, which cannot be changed later.

    The default leaves headroom, since the cluster may scale well beyond its initial core count.
    """
    min_partitions = (
        LOCAL_STATE_PARTITIONS if is_local(spark) else CLUSTER_STATE_PARTITIONS
    )
    default = max(min_partitions, spark.sparkContext.defaultParallelism)
    return int(spark.conf.get(STATE_PARTITIONS_SETTING, str(default)))


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, output_path: str, pace: TriggerConfig
) -> StreamingQuery:
    """Start the query with its checkpoint inside the output directory, so the two stay together."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", f"{output_path}/_progress"
    )
    state_settings = {
        key: spark.conf.get(key, None) or value for key, value in STATE_SETTINGS.items()
    }
    with _override_settings(
        spark,
        state_settings
        | {"spark.sql.shuffle.partitions": str(get_state_partitions(spark))},
    ):
        return writer.start()


@contextmanager
def _override_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings so a streaming query can copy them on startup."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
