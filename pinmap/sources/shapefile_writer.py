"""Write polygon layers as directories of shapefiles, with one or more file sets per task."""

import marshal
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, spark_partition_id
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
)

from pinmap.functions import geometry
from pinmap.functions.columns import quoted
from pinmap.sources.files import (
    Location,
    publish,
    staging_folder,
    resolve_arrow_file_system,
)
from pinmap.sources.scratch import materialize_with_stats
from pinmap.sources.shapefile_reader import cast_attribute, read_shapefiles
from pinmap.sources.shapefile_records import (
    MAX_FIELD_NAME_BYTES,
    Field,
    ShapefileLayout,
    Record,
    Shape,
    encode_shape,
)

FORMAT_LIMIT_BYTES = 2**31 - 1
CHUNK_BYTES = 16 << 20
EXTENSIONS = ("shp", "shx", "dbf", "cpg")
READY_DIR = "ready"


def write_shapefiles(
    layer: DataFrame,
    path: str,
    file_sets: int | None = None,
    replace: bool = False,
    max_file_bytes: int = FORMAT_LIMIT_BYTES,
) -> DataFrame:
    """Write `rings` as shapes and all other columns as attributes; return the layer as stored.

    Rings are closed and oriented as the format requires; rows without valid rings get a null
    shape. Writes `file_sets` file sets, or one per partition by default, rolling over to a new
    set when a file would exceed `max_file_bytes`. An empty layer produces one empty file set.

    Tasks write uniquely named files to a staging directory. Only output from successful tasks
    is committed, then published to `path` in a single rename. An existing `path` is an error
    unless `replace` is set, which overwrites the whole directory (see `publish`).
    """
    if max_file_bytes > FORMAT_LIMIT_BYTES:
        raise ValueError("a shapefile's files must stay under 2 GB")
    target = Location(layer.sparkSession, path)
    if target.exists() and not replace:
        raise FileExistsError(f"{target} already exists")
    columns = [column for column in layer.schema if column.name != "rings"]
    fields = [
        _to_dbf_field(name, c.dataType)
        for name, c in zip(shorten_field_names(columns), columns)
    ]
    attributes = [quoted(column.name) for column in columns]
    records = (
        (layer if file_sets is None else layer.repartition(file_sets))
        .selectExpr(f"{geometry.close_rings()} AS rings", *attributes)
        .selectExpr(f"{geometry.orient_rings()} AS rings", *attributes)
    )
    with staging_folder(target) as staging:
        write_partition = partial(
            _write_file_sets, fields=fields, folder=staging.uri, limit=max_file_bytes
        )
        part_name = format_string("part-%05d-%03d", spark_partition_id(), "number")
        staged = materialize_with_stats(
            records.mapInArrow(write_partition, "stem string, number long").select(
                "stem", part_name
            )
        )
        (staging / READY_DIR).make_folder()
        if staged.rows:
            commits = staged.frame.mapInArrow(
                partial(_commit_file_sets, staging.uri), "sets long"
            )
            commits.write.save(format="noop", mode="append")
        else:
            _commit_file_set(
                staging.uri,
                _PendingFileSet(fields, staging.uri, max_file_bytes).save(),
                "part-empty",
            )
        (staging / READY_DIR).mark_complete()
        publish(staging / READY_DIR, target)
    written_df = read_shapefiles(
        layer.sparkSession, path, [field.name for field in fields]
    )
    typed_cols = (
        cast_attribute(col(f.name), c.dataType.simpleString())
        for f, c in zip(fields, columns)
    )
    return written_df.select(*typed_cols, "rings").toDF(*written_df.columns)


def shorten_field_names(columns: Sequence[StructField]) -> list[str]:
    """Return unique ASCII names of at most ten characters, adding a numeric suffix on collision."""
    names: dict[str, str] = {}
    for column in columns:
        sanitized = re.sub(r"\W", "_", column.name, flags=re.ASCII)
        suffixes = (f"_{index}" if index else "" for index in count())
        candidates = (
            sanitized[: MAX_FIELD_NAME_BYTES - len(suffix)] + suffix
            for suffix in suffixes
        )
        name = next(
            candidate for candidate in candidates if candidate.upper() not in names
        )
        names[name.upper()] = name
    return list(names.values())


def _to_dbf_field(name: str, kind: DataType) -> Field:
    match kind:
        case StringType():
            return Field(name, "C")
        case IntegralType():
            return Field(name, "N")
        case FractionalType():
            return Field(name, "N", decimals=15)
        case BooleanType():
            return Field(name, "L")
        case DateType():
            return Field(name, "D")
    raise TypeError(f"a shapefile cannot hold {name} of type {kind.simpleString()}")


class _PendingFileSet:
    """Buffers a file set's records, spilling to `folder`, until its headers can be written."""

    def __init__(self, fields: Sequence[Field], folder: str, limit: int):
        self.layout = ShapefileLayout(fields, limit)
        self._stem = uuid.uuid4().hex
        self._system, self._path = resolve_arrow_file_system(f"{folder}/{self._stem}")
        self._held: list[Record] = []
        self._held_bytes = self._spilled = 0

    def add(self, shape: bytes, values: Sequence[bytes]) -> bool:
        """Add a record, or return False if a file would exceed the size limit."""
        if not self.layout.admit(shape, values):
            return False
        self._held.append((shape, values))
        self._held_bytes += len(shape) + sum(map(len, values))
        if self._held_bytes >= CHUNK_BYTES:
            with self._system.open_output_stream(
                f"{self._path}.{self._spilled}"
            ) as stream:
                stream.write(marshal.dumps(self._held))
            self._held, self._held_bytes, self._spilled = [], 0, self._spilled + 1
        return True

    def save(self) -> str:
        """Write the files and return their shared base name."""
        with ExitStack() as stack:
            outputs = (
                self._system.open_output_stream(f"{self._path}.{e}") for e in EXTENSIONS
            )
            streams = dict(zip(EXTENSIONS, map(stack.enter_context, outputs)))
            for contents in self.layout.contents(self._chunks()):
                for extension, content in contents.items():
                    streams[extension].write(content)
        return self._stem

    def _chunks(self) -> Iterator[list[Record]]:
        for spill_index in range(self._spilled):
            with self._system.open_input_stream(
                f"{self._path}.{spill_index}"
            ) as stream:
                yield marshal.loads(stream.read())
        yield self._held


def _write_file_sets(
    batches: Iterator[pa.RecordBatch], fields: Sequence[Field], folder: str, limit: int
) -> Iterator[pa.RecordBatch]:
    stems = []
    file_set = _PendingFileSet(fields, folder, limit)
    for batch in batches:
        values = [
            map(f.encode, c.to_pylist()) for f, c in zip(fields, batch.columns[1:])
        ]
        for shape, *row in zip(
            map(encode_shape, _iter_shapes(batch.column(0))), *values
        ):
            while not file_set.add(shape, row):
                if not file_set.layout:
                    raise ValueError(f"a single record needs more than {limit} bytes")
                stems.append(file_set.save())
                file_set = _PendingFileSet(fields, folder, limit)
    if file_set.layout:
        stems.append(file_set.save())
        yield pa.record_batch({"stem": stems, "number": range(len(stems))})


def _commit_file_sets(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for stem, part_name in zip(*batch.to_pydict().values()):
            _commit_file_set(folder, stem, part_name)
        yield pa.record_batch({"sets": [batch.num_rows]})


def _commit_file_set(folder: str, stem: str, part_name: str) -> None:
    """Rename a staged file set to its final name. Idempotent: retries skip files already moved."""
    fs, path = resolve_arrow_file_system(folder)
    for extension in EXTENSIONS:
        target_path = f"{path}/{READY_DIR}/{part_name}.{extension}"
        if not fs.get_file_info(target_path).is_file:
            fs.move(f"{path}/{stem}.{extension}", target_path)


def _iter_shapes(polygons: pa.ListArray) -> Iterator[Shape]:
    shape_offsets, ring_offsets = (
        list_array.offsets.to_numpy().tolist()
        for list_array in (polygons, polygons.values)
    )
    axes = polygons.values.values.flatten()
    vertices = np.column_stack([axis.to_numpy(zero_copy_only=False) for axis in axes])
    for start, end in pairwise(shape_offsets):
        if start == end:
            yield None
        else:
            offsets = [
                offset - ring_offsets[start] for offset in ring_offsets[start:end]
            ]
            yield offsets, vertices[ring_offsets[start] : ring_offsets[end]]
