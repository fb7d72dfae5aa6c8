"""Jobs that load raw incident files into tables for downstream jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, when

from pinmap.functions.columns import evaluate_once
from pinmap.functions.grid import WORLD_BOUNDS
from pinmap.functions.parsing import parse_incident_time
from pinmap.jobs.outcome import Outcome
from pinmap.operators import raw_lines
from pinmap.operators.spatial_join import spatial_join
from pinmap.sources.dataset import RAW_INCIDENT_COLUMNS, RAW_INCIDENT_TYPES, ZIP_KEY
from pinmap.sources.delimited import (
    infer_column_types,
    read_delimited,
    read_lines,
    cast_columns,
)
from pinmap.sources.files import validate_output_path
from pinmap.sources.parquet import write_parquet
from pinmap.sources.scratch import materialize
from pinmap.sources.shapefile_reader import open_layer

PREVIEW_FILES = 100


def prepare_incidents(
    spark: SparkSession,
    input_path: str,
    layer_path: str,
    output_path: str,
    files: int = 10,
    zip_key: str = ZIP_KEY,
    infer_types: bool = False,
) -> Outcome:
    """Convert raw incident files to Parquet, with clean column names and each point's `ZIPCode`.

    Overwrites the output with one row per input line and covering area. `x`, `y` and `ID` are
    numeric. Other columns remain strings unless `infer_types` is set, which costs an extra scan.
    With `files=0`, recommended for large inputs, each task writes its own file without a shuffle.
    """
    validate_output_path(spark, output_path, input_path, layer_path)
    raw_incidents = read_delimited(spark, input_path)
    types = (
        infer_column_types(raw_incidents) if infer_types else {}
    ) | RAW_INCIDENT_TYPES
    layer = open_layer(spark, layer_path, [zip_key])
    areas = layer.polygons.toDF("ZIPCode", "rings")
    prepared = spatial_join(cast_columns(raw_incidents, types), areas, ["ZIPCode"])
    stored = write_parquet(prepared, output_path, "overwrite", files or None)
    return Outcome(stored, figures=layer.figures)


def profile_files(
    spark: SparkSession, input_path: str, output_path: str, mode: str = "error"
) -> Outcome:
    """Write each raw file's column names and inferred types, and report schema differences."""
    lines = read_lines(spark, input_path)
    profiles = write_parquet(raw_lines.profile_columns(lines), output_path, mode)
    type_counts = profiles.groupBy("clean_name", "inferred_type").agg(
        count("*").alias("files")
    )
    return Outcome(profiles, type_counts.orderBy("clean_name", "inferred_type"))


def quarantine_files(
    spark: SparkSession,
    input_path: str,
    accepted_path: str,
    quarantine_path: str,
    mode: str = "error",
) -> Outcome:
    """Load valid lines from raw incident files, and quarantine invalid ones with a reason."""
    return quarantine_lines(
        read_lines(spark, input_path), accepted_path, quarantine_path, mode
    )


def quarantine_lines(
    lines: DataFrame, accepted_path: str, quarantine_path: str, mode: str = "error"
) -> Outcome:
    """Write accepted lines as a typed table; write and return the rejected ones.

    Under `quarantine_path`, `lines` holds the rejected lines and `counts` holds the accepted and
    rejected counts per file.
    """
    lineage_cols = ["file_name", "line_no"]
    fields = list(RAW_INCIDENT_COLUMNS)
    typed = cast_columns(raw_lines.with_fields(lines, fields), RAW_INCIDENT_TYPES)
    validated = typed.withColumn(
        "incident_time", evaluate_once(parse_incident_time("Date"))
    )
    validated = validated.withColumn("reason", _rejection_reason())
    # The raw text is only needed downstream for rejected lines.
    rejected_text = when(col("reason").isNotNull(), col("line_text")).alias("line_text")
    validated = materialize(
        validated.select(
            *lineage_cols, *fields, "incident_time", rejected_text, "reason"
        )
    )

    write_parquet(
        validated.filter("reason IS NULL").drop("line_text", "reason"),
        accepted_path,
        mode,
    )
    rejected = validated.filter("reason IS NOT NULL").select(
        *lineage_cols, "line_text", "reason"
    )
    counts = validated.groupBy("file_name").agg(
        expr("count_if(reason IS NULL) AS accepted"), count("reason").alias("rejected")
    )
    files = lines.filter("line_no = 1").select("file_name")
    counts = files.join(counts, "file_name", "full").fillna(0)
    counts = write_parquet(counts, f"{quarantine_path}/counts", mode)
    most_rejected = counts.orderBy(desc("rejected"), "file_name").limit(PREVIEW_FILES)
    return Outcome(
        write_parquet(rejected, f"{quarantine_path}/lines", mode), most_rejected
    )


def _rejection_reason() -> Column:
    """Return the reason for the first failed validation check, or null if the line is valid."""
    return (
        when(col("line_text") == "", "blank")
        .when(~col("is_whole"), "fields")
        .when(col("ID").isNull(), "id")
        .when(~coalesce(WORLD_BOUNDS.holds(), lit(False)), "point")
        .when(col("incident_time").isNull(), "date")
    )
