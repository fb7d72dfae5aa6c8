"""Independent shapefile builders and parsers, implemented directly from the specification.

A round-trip test using only the library would miss bugs shared by its reader and writer.
"""

import io
import zipfile
from itertools import accumulate, pairwise
from pathlib import Path
from struct import pack, unpack_from

FIELD_WIDTH = 24


def build_shp(shapes):
    records = b""
    for record_number, rings in enumerate(shapes, start=1):
        content = pack("<i", 0)
        if rings:
            *part_offsets, num_points = accumulate(map(len, rings), initial=0)
            content = pack(
                f"<i32x2i{len(rings)}i", 5, len(rings), num_points, *part_offsets
            )
            content += b"".join(
                pack("<2d", *vertex) for ring in rings for vertex in ring
            )
        records += pack(">2i", record_number, len(content) // 2) + content
    return (
        pack(">i20xi", 9994, 50 + len(records) // 2) + pack("<2i64x", 1000, 5) + records
    )


def build_dbf(fields, rows, deleted=(), encoding="utf-8"):
    """Build a DBF file. `fields` maps names to type codes; `deleted` lists zero-based row indices."""
    dbf = pack(
        "<B3xIHH20x", 3, len(rows), 33 + 32 * len(fields), 1 + FIELD_WIDTH * len(fields)
    )
    for name, type_code in fields.items():
        dbf += pack("<11sc4xB15x", name.encode(), type_code.encode(), FIELD_WIDTH)
    dbf += b"\r"
    for row_index, row in enumerate(rows):
        dbf += b"*" if row_index in deleted else b" "
        for type_code, value in zip(fields.values(), row):
            encoded = value.encode(encoding)
            dbf += (
                encoded.ljust(FIELD_WIDTH)
                if type_code == "C"
                else encoded.rjust(FIELD_WIDTH)
            )
    return dbf


def build_zip(**members):
    """Build a ZIP archive with one `layer.<extension>` member per keyword argument."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for extension, member in members.items():
            archive.writestr(f"layer.{extension}", member)
    return buffer.getvalue()


def build_shapefile_archive(fields, records, deleted=()):
    """Build a zipped shapefile from `(*attributes, rings)` records."""
    shapes = [record[-1] for record in records]
    rows = [record[:-1] for record in records]
    return build_zip(
        shp=build_shp(shapes), dbf=build_dbf(fields, rows, deleted), cpg="UTF-8"
    )


def read_shapefile_folder(folder):
    """Read all records as `(attributes, rings)`, validating headers, index entries and bounding boxes."""
    shp_paths = sorted(Path(folder).glob("*.shp"))
    return [
        record
        for path in shp_paths
        for record in zip(_rows(path), _read_shapes(path), strict=True)
    ]


def _read_shapes(path):
    shp = path.read_bytes()
    shx = path.with_suffix(".shx").read_bytes()
    for file_bytes in (shp, shx):
        assert unpack_from(">i20xi", file_bytes) == (9994, len(file_bytes) // 2)
        assert unpack_from("<2i", file_bytes, 28) == (1000, 5)
    all_vertices = []
    for record_number, entry_offset in enumerate(range(100, len(shx), 8), start=1):
        offset, num_words = unpack_from(">2i", shx, entry_offset)
        assert unpack_from(">2i", shp, 2 * offset) == (record_number, num_words)
        content = shp[2 * offset + 8 :][: 2 * num_words]
        if content == pack("<i", 0):
            yield None
            continue
        shape_type, *bbox, num_parts, num_points = unpack_from("<i4d2i", content)
        vertices = [
            unpack_from("<2d", content, 44 + 4 * num_parts + 16 * n)
            for n in range(num_points)
        ]
        assert (shape_type, bbox) == (5, _bounding_box(vertices))
        all_vertices += vertices
        part_offsets = unpack_from(f"<{num_parts}i", content, 44)
        yield [
            vertices[start:end] for start, end in pairwise([*part_offsets, num_points])
        ]
    assert list(unpack_from("<4d", shp, 36)) == _bounding_box(all_vertices or [(0, 0)])


def _bounding_box(vertices):
    return [
        aggregate(coordinates)
        for aggregate in (min, max)
        for coordinates in zip(*vertices)
    ]


def _rows(path):
    dbf = path.with_suffix(".dbf").read_bytes()
    num_rows, header_bytes, row_bytes = unpack_from("<4xIHH", dbf)
    assert (
        dbf[header_bytes - 1] == 0x0D
        and dbf[header_bytes + num_rows * row_bytes :] == b"\x1a"
    )
    fields = [
        unpack_from("<11s5xB", dbf, offset)
        for offset in range(32, header_bytes - 1, 32)
    ]
    body = io.BytesIO(dbf[header_bytes:])
    for _ in range(num_rows):
        assert body.read(1) == b" "
        yield {
            name.rstrip(b"\0").decode(): body.read(width).decode().strip()
            for name, width in fields
        }
