"""Read polygon layers from directories of zipped or unzipped shapefiles, decoding on executors.

Archives are not splittable, so each is read by a single task. Frequently used layers are best
ingested once as Parquet; `read_layer` accepts both formats.
"""

import codecs
import io
import logging
import struct
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from posixpath import splitext
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    map_contains_key,
    raise_error,
    regexp_replace,
    when,
)

from pinmap.functions.columns import quoted
from pinmap.functions.geometry import RINGS_TYPE
from pinmap.sources.files import Location, resolve_arrow_file_system
from pinmap.sources.scratch import Measured, materialize_with_stats
from pinmap.sources.shapefile_records import Field, Shape, decode_shapes, decode_table

RECORD_SCHEMA = (
    f"file string, record_no int, attributes map<string,string>, rings {RINGS_TYPE}"
)
FILE_SCHEMA = "source_file string, fields map<string,string>, problem string"
STRING_MAP_TYPE = pa.map_(pa.string(), pa.string())
MEMBER_EXTENSIONS = (".shp", ".dbf", ".cpg")
ARCHIVE_GLOB = "*.{zip,ZIP}"
SHP_GLOB = "*.shp"
RECORDS_PER_BATCH = 512
CORRUPT_FILE_ERRORS = (
    ValueError,
    EOFError,
    RuntimeError,
    struct.error,
    zipfile.BadZipFile,
    zlib.error,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Layer:
    """A layer's `polygons` and the number of unreadable files that were skipped."""

    polygons: DataFrame
    unreadable_files: int = 0

    @property
    def figures(self) -> dict[str, int]:
        """Metrics reported by jobs that use this layer."""
        return {"unreadable_files": self.unreadable_files}


def open_layer(
    spark: SparkSession, path: str, attributes: Sequence[str] | None = None
) -> Layer:
    """Load the shapefile or Parquet layer at `path`, logging a warning if files are skipped.

    The polygons contain `rings` and the requested attributes, read as strings from shapefiles.
    If `attributes` is omitted, all stored attributes are returned with their declared types.
    """
    if _list_files(spark, path, "*.{zip,ZIP,shp}").isEmpty():
        try:
            df = spark.read.parquet(path)
        except AnalysisException as error:
            raise FileNotFoundError(
                f"{path} holds neither shapefiles nor Parquet"
            ) from error
        return Layer(df.select(*map(quoted, attributes), "rings") if attributes else df)
    files = inspect_shapefiles(spark, path)
    if num_skipped := files.statistics["unreadable"]:
        log.warning(
            "skipping %d unreadable files, e.g. %s",
            num_skipped,
            files.statistics["example"],
        )
    if attributes:
        polygons = read_shapefiles(spark, path, attributes)
    else:
        polygons = read_typed_records(spark, path, files).drop(
            "source_file", "record_no"
        )
    # Each archive is decoded by a single task, so rebalance by size to spread downstream work.
    return Layer(polygons.hint("rebalance"), num_skipped)


def read_layer(
    spark: SparkSession, path: str, attributes: Sequence[str] | None = None
) -> DataFrame:
    """Load a layer with `open_layer` and return its polygons."""
    return open_layer(spark, path, attributes).polygons


def inspect_shapefiles(spark: SparkSession, path: str) -> Measured:
    """List each `source_file` under `path` with its schema (`fields`) or read error (`problem`)."""
    file_info = _read_file_contents(spark, path).mapInArrow(
        _inspect_batches, FILE_SCHEMA
    )
    # Spark's scan skips zero-byte files, so find them in a separate task.
    root_df = spark.range(1, numPartitions=1).select(
        lit(Location(spark, path).uri).alias("uri")
    )
    files = file_info.union(root_df.mapInArrow(_find_empty_archives, FILE_SCHEMA))
    sample_error = F.min(concat("source_file", lit(": "), "problem"))
    return materialize_with_stats(
        files, unreadable=count("problem"), example=sample_error
    )


def scan_shapefiles(spark: SparkSession, path: str) -> DataFrame:
    """Read all non-deleted records from readable files under `path`, with string `attributes`.

    Records are numbered from 1 within each file, counting deleted records. Multiple shapefiles
    in one archive are concatenated in name order.
    """
    return _read_file_contents(spark, path).mapInArrow(_decode_batches, RECORD_SCHEMA)


def read_shapefiles(
    spark: SparkSession, path: str, attributes: Sequence[str]
) -> DataFrame:
    """Read `attributes` as strings, plus `rings`, skipping deleted records and unreadable files."""

    def require_attribute(name: str) -> Column:
        error = raise_error(concat(lit(f"no attribute {name} in "), "file"))
        is_present = map_contains_key("attributes", name)
        return when(is_present, col("attributes")[name]).otherwise(error).alias(name)

    return scan_shapefiles(spark, path).select(
        *map(require_attribute, attributes), "rings"
    )


def read_typed_records(spark: SparkSession, path: str, files: Measured) -> DataFrame:
    """Read `source_file`, `record_no`, a typed column for each field in `files`, and `rings`.

    Fields with conflicting types across files fall back to string.
    """
    field_types = (
        files.frame.select(explode("fields")).groupBy("key").agg(collect_set("value"))
    )
    columns = [
        cast_attribute(
            col("attributes")[name], types[0] if len(types) == 1 else "string"
        ).alias(name)
        for name, types in sorted(field_types.collect())
    ]
    records = scan_shapefiles(spark, path)
    return records.select(
        col("file").alias("source_file"), "record_no", *columns, "rings"
    )


def cast_attribute(attribute: Column, data_type: str) -> Column:
    """Cast a string attribute to a Spark type, returning null if the cast fails."""
    if data_type == "date":
        attribute = regexp_replace(attribute, r"^(\d{4})(\d\d)(\d\d)$", "$1-$2-$3")
    return attribute.try_cast(data_type)


def _list_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    return spark.read.load(
        path, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )


def _read_file_contents(spark: SparkSession, path: str) -> DataFrame:
    """Return the path and content of each archive, and only the path of each unzipped shapefile."""
    archives = _list_files(spark, path, ARCHIVE_GLOB).select(
        "_metadata.file_path", "content"
    )
    shp_files = _list_files(spark, path, SHP_GLOB).select("_metadata.file_path")
    return archives.unionByName(shp_files, allowMissingColumns=True)


def _parse_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, list[tuple], str | None]]:
    """Yield each file's URI, decoded shapefiles (empty on failure) and error message, if any."""
    for batch in batches:
        for uri, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            try:
                file_sets = (
                    _unzip(content.as_py())
                    if content.is_valid
                    else [_read_unzipped_members(uri)]
                )
                shapefiles, error_msg = [
                    _decode_members(members) for members in file_sets
                ], None
            except CORRUPT_FILE_ERRORS as error:
                shapefiles, error_msg = [], str(error)
            yield uri, shapefiles, error_msg


def _inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri, shapefiles, error_msg in _parse_files(batches):
        types = {}
        for field in (field for fields, _ in shapefiles for field in fields):
            type_matches = types.get(field.name, field.spark_type) == field.spark_type
            types[field.name] = field.spark_type if type_matches else "string"
        yield _build_file_info_batch(uri, types, error_msg)


def _find_empty_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch.column(0).to_pylist()):
        fs, path = resolve_arrow_file_system(uri)
        file_infos = [fs.get_file_info(path)]
        if file_infos[0].type == pyarrow.fs.FileType.Directory:
            file_infos = fs.get_file_info(pyarrow.fs.FileSelector(path, recursive=True))
        for file in file_infos:
            if file.size == 0 and file.path.endswith((".zip", ".ZIP")):
                yield _build_file_info_batch(
                    uri + quote(file.path.removeprefix(path)), {}, "empty file"
                )


def _build_file_info_batch(
    uri: str, types: dict[str, str], error_msg: str | None
) -> pa.RecordBatch:
    fields = pa.array([list(types.items())], STRING_MAP_TYPE)
    errors = pa.array([error_msg], pa.string())
    return pa.record_batch({"source_file": [uri], "fields": fields, "problem": errors})


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri, shapefiles, _ in _parse_files(batches):
        records = (
            (fields, *record)
            for fields, shp_records in shapefiles
            for record in shp_records
        )
        active_records = (
            (
                record_no,
                [(field.name, value) for field, value in zip(fields, row)],
                shape,
            )
            for record_no, (fields, row, shape) in enumerate(records, start=1)
            if row is not None
        )
        for chunk in batched(active_records, RECORDS_PER_BATCH):
            yield _to_record_batch(uri, *zip(*chunk))


def _unzip(content: bytes) -> list[dict[str, bytes]]:
    """Extract each shapefile's member files, keyed by extension.

    Base names only need to match when the archive contains multiple shapefiles.
    """
    file_sets = defaultdict(dict)
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for name in sorted(archive.namelist()):
            stem, extension = splitext(name.lower())
            if extension in MEMBER_EXTENSIONS and not name.startswith("__MACOSX/"):
                file_sets[stem][extension] = archive.read(name)
    shapefiles = [members for members in file_sets.values() if ".shp" in members]
    if len(shapefiles) > 1:
        return shapefiles
    return [
        {
            ext: data
            for members in (*file_sets.values(), *shapefiles)
            for ext, data in members.items()
        }
    ]


def _read_unzipped_members(uri: str) -> dict[str, bytes]:
    fs, path = resolve_arrow_file_system(uri)
    members = {}
    for extension in MEMBER_EXTENSIONS:
        member_path = splitext(path)[0] + extension
        if fs.get_file_info(member_path).is_file:
            with fs.open_input_stream(member_path) as stream:
                members[extension] = stream.read()
    return members


def _decode_members(members: dict[str, bytes]) -> tuple[list[Field], list[tuple]]:
    for extension in (".shp", ".dbf"):
        if extension not in members:
            raise ValueError(f"no {extension} file")
    try:
        encoding = codecs.lookup(members[".cpg"].decode("ascii", "ignore").strip()).name
    except LookupError:
        encoding = "utf-8"
    shapes = decode_shapes(members[".shp"])
    fields, rows = decode_table(members[".dbf"], encoding)
    if len(shapes) != len(rows):
        raise ValueError(f"{len(shapes)} shapes but {len(rows)} attribute rows")
    return fields, list(zip(rows, shapes))


def _to_record_batch(
    uri: str, record_numbers: Sequence, attributes: Sequence, shapes: Sequence
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "file": pa.repeat(uri, len(record_numbers)),
            "record_no": pa.array(record_numbers, pa.int32()),
            "attributes": pa.array(attributes, STRING_MAP_TYPE),
            "rings": _to_rings_array(shapes),
        }
    )


def _to_rings_array(shapes: Sequence[Shape]) -> pa.ListArray:
    ring_offsets, shape_offsets, coord_arrays, num_vertices = (
        [],
        [0],
        [np.empty((0, 2))],
        0,
    )
    for shape in shapes:
        if shape is not None:
            offsets, coords = shape
            ring_offsets += [num_vertices + offset for offset in offsets]
            coord_arrays.append(coords)
            num_vertices += len(coords)
        shape_offsets.append(len(ring_offsets))
    vertices = pa.StructArray.from_arrays(
        list(np.concatenate(coord_arrays).T), ["x", "y"]
    )
    rings = pa.ListArray.from_arrays([*ring_offsets, num_vertices], vertices)
    null_mask = pa.array([shape is None for shape in shapes])
    return pa.ListArray.from_arrays(shape_offsets, rings, mask=null_mask)
