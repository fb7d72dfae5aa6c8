"""Encode and decode polygon shapefiles per the ESRI Shapefile Technical Description (1998).

Supports only what polygon layers need: polygon shapes, null shapes and flat attribute tables.
"""

import math
import struct
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

FILE_CODE = 9994
VERSION = 1000
HEADER_BYTES = 100
NULL_SHAPE = 0
POLYGON = 5
# PolygonZ and PolygonM records start with the Polygon layout; their Z and M values are ignored.
POLYGON_SHAPE_TYPES = (POLYGON, 15, 25)
MAX_FIELD_NAME_BYTES = 10
MAX_TEXT_BYTES = 254
DELETED_FLAG = ord("*")
VERTEX_DTYPE = np.dtype("<2f8")

# Ring start offsets and the (x, y) coordinates of all vertices; None for a null shape.
Shape = tuple[Sequence[int], np.ndarray] | None
# An encoded shape and its encoded attributes.
Record = tuple[bytes, Sequence[bytes]]


@dataclass(frozen=True)
class Field:
    """A column of the attribute table: Character, Numeric, Float, Logical or Date."""

    name: str
    code: str
    decimals: int = 0

    @property
    def spark_type(self) -> str:
        if self.code == "N" and not self.decimals:
            return "bigint"
        return {"N": "double", "F": "double", "L": "boolean", "D": "date"}.get(
            self.code, "string"
        )

    def encode(self, value: object) -> bytes:
        if value is None or (isinstance(value, float) and not math.isfinite(value)):
            return b""
        if self.code == "L":
            return b"T" if value else b"F"
        encoded = (
            str(value).replace("-", "") if self.code == "D" else str(value)
        ).encode()
        if len(encoded) > MAX_TEXT_BYTES:
            raise ValueError(
                f"a value of {self.name} is longer than {MAX_TEXT_BYTES} bytes"
            )
        return encoded


def decode_shapes(shp: bytes) -> list[Shape]:
    """Decode all shapes in a `.shp` file as zero-copy views. Raise if truncated or corrupt."""
    file_code, num_words = struct.unpack_from(">i20xi", shp)
    if file_code != FILE_CODE or not HEADER_BYTES <= 2 * num_words <= len(shp):
        raise ValueError("the .shp file is not whole")
    content = memoryview(shp)[: 2 * num_words]
    shapes = []
    offset = HEADER_BYTES
    while offset < len(content):
        length = 2 * struct.unpack_from(">4xI", content, offset)[0]
        record = content[offset + 8 : offset + 8 + length]
        offset += 8 + length
        (shape_type,) = struct.unpack_from("<i", record)
        if shape_type == NULL_SHAPE:
            shapes.append(None)
            continue
        if shape_type not in POLYGON_SHAPE_TYPES:
            raise ValueError(f"shape type {shape_type} is not a polygon")
        num_rings, num_vertices = struct.unpack_from("<2I", record, 36)
        ring_offsets = struct.unpack_from(f"<{num_rings}i", record, 44)
        ring_bounds = [*ring_offsets, num_vertices]
        if ring_bounds[0] != 0 or ring_bounds != sorted(ring_bounds):
            raise ValueError("a shape's rings are out of order")
        shapes.append(
            (
                ring_offsets,
                np.frombuffer(record, VERTEX_DTYPE, num_vertices, 44 + 4 * num_rings),
            )
        )
    return shapes


def decode_table(
    dbf: bytes, encoding: str
) -> tuple[list[Field], list[list[str | None] | None]]:
    """Decode a `.dbf` file into fields and rows of unpadded strings. Deleted rows are None."""
    num_rows, header_bytes, row_bytes = struct.unpack_from("<4xIHH", dbf)
    if not row_bytes or header_bytes + num_rows * row_bytes > len(dbf):
        raise ValueError("the .dbf file is not whole")
    fields, spans, end = [], [], 1
    for offset in range(32, header_bytes - 32, 32):
        if dbf[offset] == ord("\r"):
            break
        name, code, width, decimals = struct.unpack_from("<11sc4xBB", dbf, offset)
        fields.append(
            Field(name.split(b"\0")[0].decode(encoding), code.decode(), decimals)
        )
        spans.append(
            (slice(end, end + width), bytes.rstrip if code == b"C" else bytes.strip)
        )
        end += width

    def decode_row(row: bytes) -> list[str | None]:
        return [
            trim(row[span], b" \0").decode(encoding, "replace") or None
            for span, trim in spans
        ]

    row_offsets = range(header_bytes, header_bytes + num_rows * row_bytes, row_bytes)
    rows = (dbf[start : start + row_bytes] for start in row_offsets)
    return fields, [None if row[0] == DELETED_FLAG else decode_row(row) for row in rows]


def encode_shape(shape: Shape) -> bytes:
    """Encode a shape as the content of a `.shp` record."""
    if shape is None:
        return struct.pack("<i", NULL_SHAPE)
    offsets, vertices = shape
    xs, ys = vertices.T.tolist()
    bbox = min(xs), min(ys), max(xs), max(ys)
    header = struct.pack(
        f"<i4d2i{len(offsets)}i", POLYGON, *bbox, len(offsets), len(vertices), *offsets
    )
    return header + vertices.astype("<f8").tobytes()


class ShapefileLayout:
    """Header metadata for one shapefile, accumulated over all of its records."""

    def __init__(self, fields: Sequence[Field], max_file_bytes: int):
        self._fields = fields
        self._limit = max_file_bytes
        self._widths = [field.decimals + 2 if field.decimals else 1 for field in fields]
        self._shp_bytes = HEADER_BYTES
        self._count = 0
        self._extent: tuple[float, ...] = ()

    def __len__(self) -> int:
        return self._count

    def admit(self, shape: bytes, values: Sequence[bytes]) -> bool:
        """Add a record to the layout, or return False if a file would exceed the size limit."""
        widths = [max(width, len(value)) for width, value in zip(self._widths, values)]
        shp_bytes = self._shp_bytes + 8 + len(shape)
        dbf_bytes = 34 + 32 * len(widths) + (len(self) + 1) * (1 + sum(widths))
        if max(shp_bytes, dbf_bytes) > self._limit:
            return False
        self._widths, self._shp_bytes, self._count = widths, shp_bytes, self._count + 1
        if len(shape) > 4:
            bbox = struct.unpack_from("<4d", shape, 4)
            extent = self._extent or bbox
            self._extent = (
                *map(min, extent[:2], bbox[:2]),
                *map(max, extent[2:], bbox[2:]),
            )
        return True

    def contents(
        self, chunks: Iterable[Sequence[Record]]
    ) -> Iterator[dict[str, bytes]]:
        """Yield successive byte chunks for each file, keyed by extension.

        `chunks` must contain the records accepted by `admit`, in the same order.
        """
        yield {
            "shp": self._shape_header(self._shp_bytes),
            "shx": self._shape_header(HEADER_BYTES + 8 * len(self)),
            "dbf": self._table_header(),
            "cpg": b"UTF-8",
        }
        pad_fns = [
            bytes.ljust if field.code == "C" else bytes.rjust for field in self._fields
        ]
        record_no, offset = 1, HEADER_BYTES
        for records in chunks:
            shp, shx, dbf = [], [], []
            for shape, row in records:
                shp += [struct.pack(">2i", record_no, len(shape) // 2), shape]
                shx.append(struct.pack(">2i", offset // 2, len(shape) // 2))
                dbf += [
                    b" ",
                    *(
                        pad(value, n)
                        for pad, value, n in zip(pad_fns, row, self._widths)
                    ),
                ]
                record_no = record_no + 1
                offset = offset + 8 + len(shape)
            yield {"shp": b"".join(shp), "shx": b"".join(shx), "dbf": b"".join(dbf)}
        yield {"dbf": b"\x1a"}

    def _shape_header(self, file_bytes: int) -> bytes:
        metadata = struct.pack(
            "<2i4d32x", VERSION, POLYGON, *(self._extent or (0,) * 4)
        )
        return struct.pack(">i20xi", FILE_CODE, file_bytes // 2) + metadata

    def _table_header(self) -> bytes:
        sizes = (len(self), 33 + 32 * len(self._fields), 1 + sum(self._widths))
        # dBASE III header, with the date fixed at 2000-01-01 to keep the output deterministic.
        parts = [struct.pack("<4BIHH20x", 3, 100, 1, 1, *sizes)]
        for field, width in zip(self._fields, self._widths):
            descriptor = (
                field.name.encode(),
                field.code.encode(),
                width,
                field.decimals,
            )
            parts.append(struct.pack("<11sc4xBB14x", *descriptor))
        return b"".join([*parts, b"\r"])
