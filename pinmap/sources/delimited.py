"""Readers and writers for delimited files (CSV and TSV) with headers."""

import csv
import io
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count,
    get,
    lit,
    lower,
    nullif,
    posexplode,
    struct,
    transform,
)

from pinmap.functions.columns import evaluate_once, quoted
from pinmap.functions.parsing import (
    inferred_type,
    parse_boolean,
    parse_decimal,
    parse_integer,
)
from pinmap.operators.joins import lookup_join
from pinmap.operators.raw_lines import unquoted, split_raw_fields
from pinmap.sources.files import resolve_arrow_file_system, write_files
from pinmap.sources.scratch import Measured, materialize, materialize_with_stats

# Multiline CSV is not splittable, so one task reads each file. This limit keeps the files small.
MAX_RECORDS_PER_FILE = 1_000_000
PARSERS = {"integer": parse_integer, "double": parse_decimal, "boolean": parse_boolean}


@dataclass(frozen=True)
class Dialect:
    """A field separator and whether fields may be double-quoted, with quotes escaped as `""`."""

    separator: str
    quoting: bool

    @property
    def options(self) -> dict[str, str]:
        quote = '"' if self.quoting else ""
        return {
            "header": "true",
            "sep": self.separator,
            "quote": quote,
            "escape": quote,
        }

    def split(self, line: str) -> list[str]:
        quoting = csv.QUOTE_MINIMAL if self.quoting else csv.QUOTE_NONE
        return next(csv.reader([line], delimiter=self.separator, quoting=quoting))


CSV_DIALECT = Dialect(",", quoting=True)
TSV_DIALECT = Dialect("\t", quoting=False)


def clean_column_names(names: Sequence[str]) -> list[str]:
    """Trim column names and remove spaces. Raise ValueError on case-insensitive collisions."""
    cleaned_names = [
        name.strip().replace(" ", "") or f"_c{i}" for i, name in enumerate(names)
    ]
    name_counts = Counter(name.lower() for name in cleaned_names)
    if collisions := [
        name
        for name, cleaned in zip(names, cleaned_names)
        if name_counts[cleaned.lower()] > 1
    ]:
        raise ValueError(f"column names collide once cleaned: {collisions}")
    return cleaned_names


def read_delimited(
    spark: SparkSession, path: str, dialect: Dialect = CSV_DIALECT
) -> DataFrame:
    """Read all files under `path` as string columns with cleaned names (see `parse_lines`)."""
    reader = spark.read.option("recursiveFileLookup", True)
    files = reader.load(path, "binaryFile").select("_metadata.file_path")
    return parse_lines(to_file_lines(reader.text(path)), dialect, files=files)


def to_file_lines(text_df: DataFrame) -> DataFrame:
    """Project a batch or streaming text source to the schema that `parse_lines` expects."""
    return text_df.selectExpr("_metadata.file_path AS _file", "value AS _line")


def parse_lines(
    lines: DataFrame,
    dialect: Dialect = CSV_DIALECT,
    names: Sequence[str] | None = None,
    files: DataFrame | None = None,
) -> DataFrame:
    """Parse lines into the string columns in `names`, by default the union of all cleaned headers.

    Spark's CSV reader applies one file's header to all files by position. This resolves columns
    case-insensitively against each file's own header, so files may reorder, add or drop columns.
    Empty and missing fields become null and extra fields are ignored. Blank lines and repeated
    headers are skipped. Pass the source paths as `files` to avoid an extra scan of `lines`.
    """
    files = lines.select("_file").distinct() if files is None else files
    schema = "_file string, _header string, _names array<string>, _problem string"
    headers = files.mapInArrow(partial(_read_headers, dialect), schema)
    headers = materialize_with_stats(
        headers, problem=F.min("_problem"), low=F.min("_names"), high=F.max("_names")
    )
    if header_error := headers.statistics["problem"]:
        raise ValueError(header_error)
    if not (names := names or _merge_column_names(headers)):
        raise ValueError("none of the files has a header")

    lowercase_names = transform("_names", lambda name: lower(name))
    positions = (
        array_position("_names", lower(lit(name))).cast("int") - 1 for name in names
    )
    layouts = headers.frame.withColumn("_names", lowercase_names)
    layouts = layouts.select("_file", "_header", array(*positions).alias("_places"))
    records = lookup_join(
        lines.filter("trim(_line) != ''"), headers.reshaped(layouts), ["_file"]
    )
    fields = evaluate_once(
        split_raw_fields("_line", dialect.separator, dialect.quoting)
    ).alias("_fields")

    def extract_field(index: int) -> Column:
        field = get("_fields", col("_places")[index])
        return nullif(unquoted(field) if dialect.quoting else field, lit(""))

    tokenized_df = records.filter("_line != _header").select("_places", fields)
    return tokenized_df.select(
        *(extract_field(index).alias(name) for index, name in enumerate(names))
    )


def infer_column_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type for each string column in a single pass over all rows."""
    type_exprs = (inferred_type(quoted(name)).alias(name) for name in df.columns)
    return df.agg(*type_exprs).first().asDict()


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast the given string columns, if present, to `integer`, `double`, `boolean` or `string`."""
    target_types = {
        name.lower(): dtype for name, dtype in column_types.items() if dtype != "string"
    }
    for name in df.columns:
        if dtype := target_types.get(name.lower()):
            df = df.withColumn(name, evaluate_once(PARSERS[dtype](quoted(name))))
    return df


def with_coordinates(df: DataFrame, lon_col: str, lat_col: str) -> DataFrame:
    """Add `x` and `y` parsed from two string columns. Invalid decimal numbers become null."""
    df = df.withColumn("x", evaluate_once(parse_decimal(quoted(lon_col))))
    return df.withColumn("y", evaluate_once(parse_decimal(quoted(lat_col))))


def read_points(
    spark: SparkSession,
    path: str,
    lon_col: str,
    lat_col: str,
    dialect: Dialect = TSV_DIALECT,
) -> DataFrame:
    """Read delimited files and parse the longitude and latitude columns into `x` and `y`."""
    return with_coordinates(read_delimited(spark, path, dialect), lon_col, lat_col)


def write_csv(
    df: DataFrame, path: str, mode: str = "error", partition_by: Sequence[str] = ()
) -> None:
    """Write CSV files with headers, preserving leading and trailing whitespace in values."""
    writer = df.write.options(
        maxRecordsPerFile=MAX_RECORDS_PER_FILE, **CSV_DIALECT.options
    )
    writer.partitionBy(*partition_by).csv(
        path, mode=mode, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def write_empty_partitions(
    partition_values: DataFrame, names: Sequence[str], path: str
) -> None:
    """Add a header-only partition to `write_csv` output for each row of a one-column DataFrame."""
    (partition_col,) = partition_values.columns
    file_path = concat(
        lit(f"{partition_col}="),
        col(partition_col).cast("string"),
        lit("/part-empty.csv"),
    )
    write_files(
        partition_values.select(file_path, lit(f"{','.join(names)}\n".encode())), path
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of `write_csv`, failing if a header does not match `schema`."""
    # Spark reads a quoted empty field as null unless `nullValue` is set to something else.
    return spark.read.options(**CSV_DIALECT.options).csv(
        path, schema=schema, enforceSchema=False, nullValue="\0", multiLine=True
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under `path` as rows of `file_name`, 1-based `line_no` and `line_text`.

    Large files are still read in parallel: each line number is the line's position within its
    input split plus the line count of the preceding splits.
    """
    lines = spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS serial",
        "value AS line_text",
    )
    # Input splits depend on cluster size, so a second scan could split the files differently.
    lines = materialize(lines)
    split_stats = lines.groupBy("file_name", "split").agg(
        F.max("serial").alias("last_serial"), count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split"))
    offsets = split_stats.withColumn("shift", last_line_no - col("last_serial"))
    lines_with_offsets = lookup_join(lines, offsets, ["file_name", "split"])
    return lines_with_offsets.selectExpr(
        "file_name", "serial + shift AS line_no", "line_text"
    )


def _merge_column_names(headers: Measured) -> list[str] | None:
    """Deduplicate names across all headers, ignoring case, and order them by earliest position."""
    if headers.statistics["low"] == headers.statistics["high"]:
        return headers.statistics["low"]
    names = headers.frame.select(posexplode("_names").alias("place", "name"))
    first_positions = names.groupBy(lower("name")).agg(
        F.min(struct("place", "name")).alias("first")
    )
    return [name for _, name in sorted(first_positions.select("first.*").collect())]


def _read_headers(
    dialect: Dialect, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each file's header and cleaned column names without scanning the whole file."""
    string_type = pa.string()
    schema = pa.schema(
        {
            "_file": string_type,
            "_header": string_type,
            "_names": pa.list_(string_type),
            "_problem": string_type,
        }
    )
    for batch in batches:
        rows = []
        for uri in batch.column(0).to_pylist():
            if header := _read_first_line(uri):
                try:
                    parse_result = {"_names": clean_column_names(dialect.split(header))}
                except ValueError as error:
                    parse_result = {"_problem": f"{uri}: {error}"}
                rows.append({"_file": uri, "_header": header} | parse_result)
        yield pa.RecordBatch.from_pylist(rows, schema)


def _read_first_line(uri: str) -> str | None:
    fs, path = resolve_arrow_file_system(uri)
    with io.TextIOWrapper(fs.open_input_stream(path), "utf-8-sig", "replace") as stream:
        return next((line.rstrip("\n") for line in stream if line.strip()), None)
