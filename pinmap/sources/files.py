"""File system utilities that complement Spark's readers and writers.

The driver uses the Hadoop FileSystem API, so it resolves paths exactly as Spark does. Python
workers have no Hadoop client, so they open fully qualified URIs through Arrow.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import dirname
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Location:
    """A file or directory on any Hadoop-compatible file system available to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    @property
    def uri(self) -> str:
        return self._path.toUri().toASCIIString()

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Location:
        return Location(self._spark, self._path.getParent().toString())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def is_complete(self) -> bool:
        """Return whether this directory has the `_SUCCESS` marker of a committed write."""
        return (self / SUCCESS_MARKER).exists()

    def mark_complete(self) -> None:
        self._system.create((self / SUCCESS_MARKER)._path).close()

    def move_to(self, target: Location) -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")


def validate_output_path(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Reject an output path that equals or contains an input, which an overwrite would delete."""
    output_prefix = f"{str(Location(spark, output_path)).rstrip('/')}/"
    for path in input_paths:
        if f"{Location(spark, path)}/".startswith(output_prefix):
            raise ValueError(f"the output {output_path} would replace the input {path}")


@contextmanager
def staging_folder(target: Location) -> Iterator[Location]:
    """Create a hidden staging directory next to `target` and delete it recursively on exit."""
    staging_dir = target.parent / f".staging-{uuid.uuid4().hex}"
    staging_dir.make_folder()
    try:
        yield staging_dir
    finally:
        staging_dir._system.delete(staging_dir._path, True)


def publish(source: Location, target: Location) -> None:
    """Move a staged file or directory to `target` so readers never see a mix of old and new data.

    An existing target is not deleted. It is kept as a hidden backup in the same parent directory.
    """
    if not target.exists():
        source.move_to(target)
        return
    backup = target.parent / f".{target.name}.replaced-{uuid.uuid4().hex}"
    target.move_to(backup)
    try:
        source.move_to(target)
    except BaseException:
        backup.move_to(target)
        raise


def resolve_arrow_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow file system and path."""
    parts = urlsplit(uri)
    if parts.scheme == "file":
        return pyarrow.fs.LocalFileSystem(), unquote(parts.path)
    scheme = "s3" if parts.scheme == "s3a" else parts.scheme
    return pyarrow.fs.FileSystem.from_uri(parts._replace(scheme=scheme).geturl())


def write_from_task(uri: str, content: bytes) -> None:
    """Write a file atomically via a temporary file, so repeated task attempts are safe."""
    fs, path = resolve_arrow_file_system(uri)
    fs.create_dir(dirname(path))
    temp_path = f"{dirname(path)}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content)
    fs.move(temp_path, path)


def write_files(files: DataFrame, folder: str) -> None:
    """Write each (relative path, content) row as a file under `folder` from the executors."""
    target = Location(files.sparkSession, folder)
    target.make_folder()
    base_uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                write_from_task(f"{base_uri}/{quote(name.as_py())}", content.as_py())
            yield pa.record_batch({"files": [batch.num_rows]})

    file_counts = files.toDF("name", "content").mapInArrow(
        write_partition, "files long"
    )
    file_counts.write.save(format="noop", mode="append")
