"""A small dataset of edge cases. All records and malformed lines are synthetic test data.

Coordinates lie on a 1/1024-degree grid, so floating-point arithmetic on them is exact and many
points fall on polygon boundaries, vertices and grid lines.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.shapefile_bytes import build_shapefile_archive, build_shp, build_zip
from tests.support import closed_ring, rectangle

INCIDENT_HEADER = (
    "x,y,ID,Case Number,Date,Block,Offense Code,Primary Type,Description,"
    "Location Description,Arrest,Domestic,Beat,District"
)
# Incidents 0-301 at one point: 300 header variants, reordered columns and a row with extra fields.
SCHEMA_DRIFT_FILES = {
    **{f"{i}.csv": f"x,y,I{' ' * i}D\n0.5,1.5,{i}" for i in range(300)},
    "reordered.csv": "ID,y,x\n300,1.5,0.5",
    "overlong.csv": "x,y,ID\n0.5,1.5,301" + ',"surplus"' * 21_000,
}
PRIMARY_TYPES = [
    "THEFT",
    "THEFT",
    "THEFT",
    "theft ",
    "BATTERY",
    "NARCOTICS",
    "ÉMEUTE",
    "",
    None,
]
DESCRIPTIONS = [
    "OVER $500",
    'KNIFE 3"',
    "A,  B\tC ",
    " ",
    "NO\u00a0BREAK",
    "to to",
    "",
    None,
]
LABELS = ["true", "true", "false", "false", "false", "TRUE", "Y", "", None]
EDGE_CASE_TIMES = [
    "01/01/2018 12:00:00 AM",
    "12/31/2019 12:00:00 am",
    "12/31/2019 12:00:01 AM",
    "03/11/2018 02:30:00 AM",
    "10/10/2017 12:00:00 PM",
    "1/5/2018 01:00:00 AM",
    "02/30/2018 01:00:00 AM",
    "01/05/2018 13:00:00 PM",
    "junk",
    None,
]
EDGE_CASE_POINTS = [
    (None, 41.7),
    (math.nan, 41.7),
    (-87.8, math.inf),
    (0.0, 0.0),
    (41.7, -87.8),
]
KEYWORDS = [
    "love",
    "LOVE",
    " love",
    "rain",
    "it's",
    "café",
    "cafe\u0301",
    "police",
    "雨",
    "",
]
EDGE_CASE_NUMBERS = ["NaN", "Infinity", "41,7", "41.7d", "", None]
RINGS_ARROW_TYPE = pa.list_(
    pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())]))
)


def grid_point(column, row):
    return -87.875 + column / 1024, 41.625 + row / 1024


def box(west, south, east, north):
    return rectangle(*grid_point(west, south), *grid_point(east, north))


def ring(*vertices):
    return closed_ring(*(grid_point(*vertex) for vertex in vertices))


ZIP_AREAS = [
    ("00601", 2_000_000, [box(0, 0, 128, 128), box(32, 32, 96, 96)[::-1]]),
    ("00602", 1_000_000, [box(128, 0, 256, 128)]),
    ("00603", 0, [box(32, 32, 64, 64), box(288, 0, 320, 32)]),
    ("00604", None, [ring((256, 128), (192, 256), (256, 192), (320, 256))]),
    ("00605", 5, None),
    ("00606", 7, [box(900, 900, 910, 910)]),
]
COUNTIES = [
    ("01001", "Doña Ana", "01", 10, [ring((0, 0), (0, 256), (256, 0))]),
    ("01003", "O'Brien", "01", 20, [ring((0, 256), (256, 256), (256, 0))]),
    ("02001", "O'Brien", "02", 30, [box(256, 0, 304, 256)]),
    ("02003", "o'brien", "02", None, None),
]
PARCELS = [
    (1, "home", [box(0, 0, 16, 16)]),
    (2, None, [box(0, 0, 16, 16)]),
    (3, "café", [box(32, 0, 64, 32)[:-1]]),
    (4, "shop", [box(48, 16, 80, 48)[::-1]]),
    (5, "park", [ring((96, 0), (128, 32), (128, 0), (96, 32))]),
    (6, "yard", [box(16, 80, 48, 112)[::-1], box(0, 64, 64, 128)]),
    (7, "path", [ring((128, 128), (160, 128))]),
    (8, "home", [ring((192, 0), (192, 32), (192, 32), (224, 0))]),
    (9, "home", None),
    (10, "home", []),
    (11, "home", [box(0, 0, 8, 8), None]),
    (12, "home", [closed_ring(grid_point(0, 0), (math.nan, 41.7), grid_point(8, 0))]),
    (2**62 + 1, "farm", [box(-16, -16, 144, 144)]),
]
REVISED_ZIP_AREAS = [
    ("00601", [box(0, 0, 144, 128)]),
    ("00602", [box(144, 0, 256, 128)]),
    ("00602", [box(192, 128, 256, 160)]),
    ("00607", None),
]
ARCHIVED_COUNTIES = [(geoid, name, rings) for geoid, name, _, _, rings in COUNTIES]
ARCHIVED_PARCELS = [
    ("0007", "", [box(0, 0, 8, 8), box(2, 2, 4, 4)[::-1]]),
    ("0008", "café", None),
]
REQUESTS = [
    (1, "01/01/2018", "12/31/2019", *grid_point(0, 0), *grid_point(256, 256)),
    (2, "01/01/2018", "12/31/2019", *grid_point(0, 0), *grid_point(256, 256)),
    (3, "01/01/2000", "01/01/2030", -180.0, -90.0, 180.0, 90.0),
    (4, "01/01/2018", "03/01/2018", *grid_point(128, 64), *grid_point(128, 64)),
    (5, "12/31/2019", "01/01/2018", *grid_point(0, 0), *grid_point(256, 256)),
    (6, "01/01/2018", "12/31/2019", *grid_point(256, 0), *grid_point(0, 256)),
    (7, "1/1/2018", "12/31/2019", *grid_point(0, 0), *grid_point(64, 64)),
    (8, "01/01/2018", None, *grid_point(0, 0), *grid_point(64, 64)),
    (9, "01/01/2018", "12/31/2019", None, 41.0, math.nan, 42.0),
]


def _random_point(rng):
    """Return a random grid point. About a third cluster around one hotspot on a boundary."""
    if rng.random() < 1 / 3:
        return grid_point(128 + rng.randint(-3, 3), 64 + rng.randint(-3, 3))
    return grid_point(16 * rng.randint(-1, 21), 16 * rng.randint(-1, 17))


def _time(rng):
    return datetime(2018, 1, 1) + timedelta(hours=12 * rng.randrange(160))


def _maybe_edge_case(rng, value, edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.15 else value


def _random_incident(rng, incident_id):
    x, y = _maybe_edge_case(rng, _random_point(rng), EDGE_CASE_POINTS)
    return {
        "incident_id": incident_id,
        "case_number": _maybe_edge_case(
            rng, f"HX{incident_id}", [' A, "B" ', "", None]
        ),
        "date_text": _maybe_edge_case(
            rng, f"{_time(rng):%m/%d/%Y %I:%M:%S %p}", EDGE_CASE_TIMES
        ),
        "street_block": rng.choice(
            ["001XX ELM ST", "001xx elm st", "002XX OAK AV", None]
        ),
        "offense_code": "0820",
        "primary_type": rng.choice(PRIMARY_TYPES),
        "description": rng.choice(DESCRIPTIONS),
        "location_description": rng.choice(["STREET", None]),
        "arrest": rng.choice(LABELS),
        "domestic": rng.choice(LABELS),
        "beat": "0101",
        "district": rng.choice(["001", "001", "002", None]),
        "x": x,
        "y": y,
        "updated_on": datetime(2020, 1, rng.randint(1, 3)),
    }


def _random_post(rng, post_id):
    x, y = _random_point(rng)
    text = ",".join(rng.choices(KEYWORDS, k=rng.randint(1, 5)))
    return {
        "post_id": post_id,
        "time_text": _maybe_edge_case(
            rng, str(_time(rng)), ["2018-1-5 01:00:00", "soon", "", None]
        ),
        "post_text": _maybe_edge_case(rng, text, ["", '"love', None]),
        "latitude": _maybe_edge_case(
            rng, rng.choice([f"{y}", f" {y} ", f"{y:.15e}"]), EDGE_CASE_NUMBERS
        ),
        "longitude": str(x),
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 20
    return rng.sample(rows, len(rows))


def _make_incidents(rng):
    rows = [
        _random_incident(rng, incident_id)
        for incident_id in [*range(1, 400), -5, 2**62]
    ]
    return _with_duplicates(
        rng, rows + [_random_incident(rng, 400) | {"updated_on": None}]
    )


def _make_updates(rng):
    corrections = [_random_incident(rng, rng.randint(380, 420)) for _ in range(120)]
    unchanged = [row for row in INCIDENTS[:30] if row["updated_on"]]
    rows = [{"change_id": n} | row for n, row in enumerate(corrections + unchanged)]
    return _with_duplicates(rng, rows)


def _make_incident_lines(rng):
    buffer = io.StringIO()
    for incident_id in range(2**40, 2**40 + 80):
        *fields, x, y, _ = _random_incident(rng, incident_id).values()
        csv.writer(buffer).writerow([x, y, *fields])
    lines, (x, y) = buffer.getvalue().splitlines(), grid_point(128, 16)
    malformed_lines = [
        "",
        "junk",
        f" {x} ,{y},7",
        f"{x},{y},seven,HX7",
        f"{lines[0]},surplus",
    ]
    return lines + malformed_lines + lines[:3]


def _make_post_lines(rng):
    rows = (list(_random_post(rng, 0).values())[1:] for _ in range(100))
    lines, (x, y) = [
        "\t".join(value or "" for value in row) for row in rows
    ], grid_point(256, 16)
    return lines + ["", "soon\tlove", f"\t\t{y}\t{x}\tsurplus"] + lines[:3]


INCIDENTS = _make_incidents(random.Random(1))
UPDATES = _make_updates(random.Random(2))
POSTS = _with_duplicates(
    random.Random(3), [_random_post(random.Random(n), n) for n in range(300)]
)
INCIDENT_FILES = {
    "plain.csv": [INCIDENT_HEADER, *_make_incident_lines(random.Random(4))],
    "spaced out.csv": [
        INCIDENT_HEADER.replace(",", " , "),
        *_make_incident_lines(random.Random(5)),
    ],
    "bare.csv": [INCIDENT_HEADER],
}
POST_FILES = {
    "plain.tsv": [
        "Timestamp\tText\tLatitude\tLongitude",
        *_make_post_lines(random.Random(6)),
    ],
    "lower.tsv": [
        "timestamp\ttext\tlatitude\tlongitude",
        *_make_post_lines(random.Random(7)),
    ],
    "bare.tsv": ["Timestamp\tText\tLatitude\tLongitude"],
}


def _make_layer_archives():
    zip_fields = {"ZCTA5CE10": "C"}
    deleted_record = ("00601", [box(0, 0, 512, 512)])
    first_archive = build_shapefile_archive(
        zip_fields, [deleted_record, *REVISED_ZIP_AREAS[:2]], deleted=[0]
    )
    return [
        (1, "zip-a.zip", "zip", first_archive),
        (
            2,
            "zip-b.zip",
            "zip",
            build_shapefile_archive(zip_fields, REVISED_ZIP_AREAS[2:]),
        ),
        (3, "cut-off.zip", "zip", first_archive[:-40]),
        (
            4,
            "county.zip",
            "county",
            build_shapefile_archive({"GEOID": "C", "NAME": "C"}, ARCHIVED_COUNTIES),
        ),
        (5, "no-table.zip", "county", build_zip(shp=build_shp([deleted_record[1]]))),
    ]


def _make_parcel_archives():
    archive = build_shapefile_archive(
        {"PARCELNO": "C", "LANDUSE": "C"}, ARCHIVED_PARCELS
    )
    return [(1, "lots.zip", "parcel", archive), (2, "empty.zip", "parcel", b"")]


def _number_lines(files):
    lines = (
        (name, *line)
        for name, texts in files.items()
        for line in enumerate(texts, start=1)
    )
    return [(line_id, *line) for line_id, line in enumerate(lines)][::-1]


def _table(column_names, rows):
    columns = zip(column_names.split(), zip(*rows))
    return pa.table(
        {
            n: pa.array(values, RINGS_ARROW_TYPE if n == "rings" else None)
            for n, values in columns
        }
    )


def write(folder):
    line_columns = "line_id file_name line_no line_text"
    archive_columns = "archive_id archive_name layer archive_bytes"
    request_columns = "request_id start_date end_date x_min y_min x_max y_max"
    tables = {
        "incidents": pa.Table.from_pylist(INCIDENTS),
        "incident_updates": pa.Table.from_pylist(UPDATES),
        "posts": pa.Table.from_pylist(POSTS),
        "incident_lines": _table(line_columns, _number_lines(INCIDENT_FILES)),
        "post_lines": _table(line_columns, _number_lines(POST_FILES)),
        "zip_areas": _table("zip_code land_area rings", ZIP_AREAS),
        "counties": _table("geoid county_name state_code land_area rings", COUNTIES),
        "parcels": _table("parcel_id land_use rings", PARCELS),
        "layer_archives": _table(archive_columns, _make_layer_archives()),
        "parcel_archives": _table(archive_columns, _make_parcel_archives()),
        "report_requests": _table(request_columns, REQUESTS),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
