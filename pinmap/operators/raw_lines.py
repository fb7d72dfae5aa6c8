"""Profile and validate CSV files represented as `file_name`, `line_no` and `line_text` rows.

Line 1 of each file is its header. A file's lines are never moved into a single partition: they
are either joined to the header or counted within their existing partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

from pinmap.functions import parsing
from pinmap.functions.columns import ColumnOrName, column, evaluate_once, zero_if_null
from pinmap.operators.joins import lookup_join

QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
VALID_FIELD = rf'(?:{QUOTED_FIELD}|[^",]*+)'


def split_raw_fields(
    line: ColumnOrName, separator: str = ",", quoting: bool = True
) -> Column:
    """Split a line into fields, preserving their quotes."""
    line, escaped_sep = column(line), f"\\{separator}"
    simple_split = split(line, escaped_sep)
    if not quoting:
        return simple_split
    field_pattern = lit(f"({QUOTED_FIELD}|[^{escaped_sep}]*+){escaped_sep}")
    quote_aware_split = regexp_extract_all(concat(line, lit(separator)), field_pattern)
    return when(line.contains('"'), quote_aware_split).otherwise(simple_split)


def unquoted(field: Column) -> Column:
    """If a field is quoted, strip the enclosing quotes and unescape doubled quotes."""
    inner = substr(field, lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & parsing.is_full_match(field, QUOTED_FIELD)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into unquoted fields."""
    return transform(split_raw_fields(line), unquoted)


def has_valid_quoting(line: ColumnOrName) -> Column:
    """Check that quotes only enclose whole fields or are doubled inside quoted fields."""
    is_valid = parsing.is_full_match(line, f"{VALID_FIELD}(?:,{VALID_FIELD})*+")
    return ~column(line).contains('"') | is_valid


def clean_name(name: ColumnOrName) -> Column:
    """Trim a header field and remove its spaces."""
    return regexp_replace(name, r"^\s+|\s+$| ", "")


def with_fields(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the data lines with a column for each cleaned header name in `names`.

    Empty and missing fields are null. `is_whole` is true if a line has valid quoting and the same
    number of fields as its header.
    """
    header_names = transform(split_fields("line_text"), clean_name).alias("names")
    field_indices = array(
        *(array_position("names", name).cast("int") - 1 for name in names)
    )
    headers = lines.filter("line_no = 1").select("file_name", header_names)
    headers = headers.withColumns(
        {"places": field_indices, "width": array_size("names")}
    ).drop("names")
    data_lines = lookup_join(
        lines.filter("line_no > 1"), headers, ["file_name"], "left"
    )
    fields = (
        expr(f"nullif(get(fields, places[{i}]), '')").alias(n)
        for i, n in enumerate(names)
    )
    is_well_formed = expr("array_size(fields) <=> width") & has_valid_quoting(
        "line_text"
    )
    parsed = data_lines.withColumn("fields", evaluate_once(split_fields("line_text")))
    return parsed.select(*lines.columns, *fields, is_well_formed.alias("is_whole"))


def profile_columns(lines: DataFrame) -> DataFrame:
    """Return the raw and cleaned name, narrowest inferred type and `null_count` per file and column."""
    fields = posexplode(split_fields("line_text")).alias("index", "value")
    value = col("value")
    column_stats = (
        lines.filter("line_no > 1 AND line_text != ''")
        .select("file_name", fields)
        .groupBy("file_name", "index")
        .agg(
            count("*").alias("lines"),
            count_if(value != "").alias("filled"),
            parsing.inferred_type(value).alias("kind"),
        )
    )
    # Every line has a first field, so the maximum count equals the file's data line count.
    line_count = zero_if_null(F.max("lines").over(Window.partitionBy("file_name")))
    header = lines.filter("line_no = 1").select("file_name", fields)
    return header.join(column_stats, ["file_name", "index"], "left").select(
        "file_name",
        (col("index") + 1).alias("position"),
        value.alias("raw_name"),
        clean_name(value).alias("clean_name"),
        coalesce("kind", lit("string")).alias("inferred_type"),
        (line_count - zero_if_null("filled")).alias("null_count"),
    )
