"""Helpers for building small test inputs and comparing results."""

import math
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from pinmap.functions.geometry import RINGS_TYPE


def make_session(spark, settings):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def rectangle(x_min, y_min, x_max, y_max):
    """Return a rectangle as a closed, clockwise ring."""
    return closed_ring((x_min, y_min), (x_min, y_max), (x_max, y_max), (x_max, y_min))


def closed_ring(*vertices):
    return [(float(x), float(y)) for x, y in (*vertices, vertices[0])]


def make_layer(spark, polygons, key="zone"):
    """Create a polygon layer DataFrame from a mapping of integer or string keys to rings."""
    key_type = (
        "string"
        if any(isinstance(polygon_id, str) for polygon_id in polygons)
        else "long"
    )
    return spark.createDataFrame(
        list(polygons.items()), f"{key} {key_type}, rings {RINGS_TYPE}"
    )


def rings_to_pairs(rings):
    """Convert ring vertices from Spark or Arrow structs to `(x, y)` tuples."""
    return rings and [[(vertex["x"], vertex["y"]) for vertex in ring] for ring in rings]


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def populate_folder(folder: Path, files):
    """Write `files`, a mapping of file names to text or bytes, and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def get_shuffle_write_total(spark, unit):
    """Return a local session's cumulative shuffle write metric. `unit` is `Records` or `Bytes`."""
    metrics = spark.sparkContext._jsc.sc().env().metricsSystem()
    registry = metrics.getSourcesByName("executor").head().metricRegistry()
    return registry.counter(f"shuffle{unit}Written").getCount()


def get_broadcast_columns(*plans):
    inputs = re.findall(r"BroadcastExchange\nInput .*", "".join(plans))
    return set(re.findall(r"(\w+)#\d", "".join(inputs)))


def assert_same_rows(actual, expected):
    """Assert that DataFrames or lists of tuples are equal as multisets, with a float tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        approx_row = tuple(_approx_if_float(value) for value in expected_row)
        assert (
            actual_row == approx_row
        ), f"found {actual_row} in place of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows in place of {len(expected)}"


def assert_matches_sql(actual, sql, data_dir):
    """Assert that an Arrow table's schema and rows match a DuckDB query over `data_dir`."""
    expected = _query_table(sql, data_dir)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"found {schemas[0]} in place of {schemas[1]}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def query_rows(sql, data_dir):
    return _to_tuples(_query_table(sql, data_dir))


def _query_table(sql, data_dir):
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _approx_if_float(value):
    is_float = isinstance(value, float)
    return pytest.approx(value, rel=1e-9, abs=1e-12, nan_ok=True) if is_float else value


def _sorted_rows(rows):
    def sort_key(row):
        exact_values = [None if isinstance(value, float) else value for value in row]
        floats = (value for value in row if isinstance(value, float))
        return repr(exact_values), [
            (1, 0) if math.isnan(v) else (0, round(v, 9)) for v in floats
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )
