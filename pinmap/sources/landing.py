"""Restore raw files from dataset tables to landing directories for file-based jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract

from pinmap.sources.files import write_files

LINES_PER_CHUNK = 500_000


def restore_text_files(
    lines: DataFrame, folder: str, piece_lines: int = LINES_PER_CHUNK
) -> str:
    """Write rows of `file_name`, `line_no` and `line_text` as files under `folder`.

    Large files are split into chunks and written in parallel. Each chunk starts with the header.
    """
    chunk_expr = f"line_no DIV {piece_lines} AS piece"
    chunked_lines = lines.selectExpr("file_name", chunk_expr, "line_no", "line_text")
    headerless_chunks = chunked_lines.filter(col("line_no") >= piece_lines).select(
        "file_name", "piece"
    )
    headers = (
        chunked_lines.filter("line_no = 1")
        .drop("piece")
        .join(headerless_chunks.distinct(), "file_name")
    )
    output_lines = chunked_lines.unionByName(headers).selectExpr(
        "concat(file_name, '-', piece) AS piece", "line_no", "line_text"
    )
    sorted_lines = output_lines.repartition("piece").sortWithinPartitions(
        "piece", "line_no"
    )
    sorted_lines.drop("line_no").write.partitionBy("piece").text(folder)
    return folder


def restore_archives(archives: DataFrame, folder: str) -> str:
    """Write each row's `archive_bytes` to `folder` as `<archive_id>.zip`."""
    write_files(
        archives.selectExpr("concat(archive_id, '.zip')", "archive_bytes"), folder
    )
    return folder


def extract_archive_id(path_col: str) -> Column:
    """Extract the `archive_id` from the path of a restored archive."""
    return regexp_extract(path_col, r"/(-?\d+)\.zip$", 1).cast("long")
