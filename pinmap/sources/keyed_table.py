"""A merge-on-read Parquet table that supports upserts without a full rewrite.

Each write creates a versioned directory: `<version>.full` is a full snapshot, `<version>.changes`
is a delta with the rows of the keys changed by one write, and `<version>.merged` compacts all
deltas since the last snapshot. A directory is visible only after Spark commits it, so readers
never see a partial write and an interrupted write can be retried. Superseded directories are
not deleted; `live_paths` lists the ones that must be retained.
"""

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from pinmap.operators.joins import lookup_join
from pinmap.sources.files import Location

FULL = "full"
MERGED = "merged"
CHANGES = "changes"
COMPACTION_THRESHOLD = 16
# Compaction rewrites the full table only when the deltas reach this fraction of the snapshot size.
REWRITE_FRACTION = 0.25


class _TableDirectory(NamedTuple):
    version: int
    kind: str


class KeyedTable:
    """A versioned table at `path`. A key may have several rows, always replaced together."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_cols: Sequence[str],
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._keys = list(key_cols)
        self._compact_after = compact_after

    def next_version(self) -> int:
        """Return the next version number, or 0 if the table has not been written yet."""
        live_dirs = self._live_folders()
        return live_dirs[0].version + 1 if live_dirs else 0

    def live_paths(self) -> list[str]:
        """Return the directories that make up the current table, newest first."""
        return [self._path(folder) for folder in self._live_folders()]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version `before`."""
        live_dirs = self._live_folders(before)
        if not live_dirs:
            raise FileNotFoundError(f"no table has been written to {self._root}")
        snapshot = self._spark.read.parquet(self._path(live_dirs.pop()))
        if not live_dirs:
            return snapshot
        changes = self._read_changes(live_dirs, snapshot.schema)
        base_df = snapshot.withColumns({"_removed": lit(False), "_version": lit(-1)})
        latest_df = self._unsuperseded(base_df.unionByName(changes), changes)
        return latest_df.filter("NOT _removed").drop("_removed")

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table contents by writing `df` as a full snapshot."""
        self._write(
            df,
            _TableDirectory(self.next_version() if version is None else version, FULL),
        )

    def upsert(
        self,
        df: DataFrame,
        removed_keys: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Upsert `df` by key and delete any `removed_keys` that are not also in `df`."""
        version = self.next_version() if version is None else version
        live_dirs = self._live_folders(before=version)
        if not live_dirs:
            self.replace(df, version)
            return
        changes = df.withColumn("_removed", lit(False))
        if removed_keys is not None:
            tombstones = removed_keys.select(*self._keys, lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(changes, _TableDirectory(version, CHANGES))
        if len(live_dirs) >= self._compact_after:
            self._compact(version, df.schema)

    def _compact(self, version: int, schema: StructType) -> None:
        live_dirs = self._live_folders()
        *delta_sizes, snapshot_size = (
            Location(self._spark, self._path(folder)).size() for folder in live_dirs
        )
        if sum(delta_sizes) >= REWRITE_FRACTION * snapshot_size:
            self.replace(self.read(), version)
        else:
            changes = self._read_changes(live_dirs[:-1], schema)
            self._write(
                self._unsuperseded(changes, changes), _TableDirectory(version, MERGED)
            )

    def _read_changes(
        self, delta_dirs: Sequence[_TableDirectory], schema: StructType
    ) -> DataFrame:
        reader = self._spark.read.schema(
            StructType(list(schema)).add("_removed", "boolean")
        )
        delta_dfs = (
            reader.parquet(self._path(folder)).withColumn(
                "_version", lit(folder.version)
            )
            for folder in delta_dirs
        )
        return reduce(DataFrame.union, delta_dfs)

    def _unsuperseded(self, df: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key has no later version in `changes`."""
        join_key = struct(*self._keys).alias("_key")
        latest_versions = changes.groupBy(join_key).agg(
            F.max("_version").alias("_newest")
        )
        return (
            lookup_join(df.select("*", join_key), latest_versions, ["_key"], "left")
            .filter("_version = coalesce(_newest, _version)")
            .drop("_key", "_version", "_newest")
        )

    def _write(self, df: DataFrame, folder: _TableDirectory) -> None:
        df.write.parquet(self._path(folder), mode="overwrite")

    def _path(self, folder: _TableDirectory) -> str:
        return f"{self._root}/{folder.version:012}.{folder.kind}"

    def _live_folders(self, before: int | None = None) -> list[_TableDirectory]:
        """List committed directories from newest to the last snapshot, skipping superseded ones."""
        live_dirs = []
        for name in reversed(self._root.names()):
            kind_pattern = (
                FULL
                if live_dirs and live_dirs[-1].kind == MERGED
                else f"{FULL}|{MERGED}|{CHANGES}"
            )
            match = re.fullmatch(rf"(\d+)\.({kind_pattern})", name)
            if not match or (before is not None and int(match[1]) >= before):
                continue
            if (self._root / name).is_complete():
                live_dirs.append(_TableDirectory(int(match[1]), match[2]))
                if match[2] == FULL:
                    break
        return live_dirs
