"""Queries that process raw incident and post files."""

from pyspark.sql import DataFrame, SparkSession

from pinmap.jobs import posts, prepare
from pinmap.operators.raw_lines import profile_columns
from pinmap.plans.chains import incident_chain, post_chain
from pinmap.queries import definitions as sql
from pinmap.queries.inputs import stage_layer_archives, stage_text_files
from pinmap.queries.ranges import DOWNTOWN_2018_2019
from pinmap.sources.dataset import read_table
from pinmap.sources.scratch import new_scratch_path

MAPPED_KEYWORDS = ("love", "rain", "it's", "café", "Love")


def prepare_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich raw incidents with ZIP codes, write them and return the main columns."""
    inputs = _stage_incident_inputs(spark, data_dir)
    output = new_scratch_path(spark, "prepared")
    prepared_incidents = prepare.prepare_incidents(
        spark, *inputs, output, files=0
    ).table
    return prepared_incidents.select(
        "ID",
        "CaseNumber",
        "Date",
        "PrimaryType",
        "Description",
        "Arrest",
        "x",
        "y",
        "ZIPCode",
    )


def count_posts_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw posts per county name."""
    return posts.count_by_county(spark, *_stage_post_inputs(spark, data_dir)).table


def convert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich raw posts with county IDs, write them and return them with pipe-delimited keywords."""
    output = new_scratch_path(spark, "converted")
    return posts.convert_posts(
        spark, *_stage_post_inputs(spark, data_dir), output
    ).table.selectExpr(
        "CountyID",
        "array_join(keywords, '|') AS keyword_list",
        "array_size(keywords) AS keyword_count",
        "Timestamp",
    )


def incident_jobs_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incident pipeline and return a summary of each stage's output."""
    inputs = _stage_incident_inputs(spark, data_dir)
    output = new_scratch_path(spark, "incident-chain")
    return incident_chain(spark, *inputs, *DOWNTOWN_2018_2019, output).table


def post_jobs_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the post pipeline for five keywords and return the county map records."""
    inputs = _stage_post_inputs(spark, data_dir)
    output = new_scratch_path(spark, "post-chain")
    return post_chain(spark, *inputs, output, *MAPPED_KEYWORDS).table


def infer_incident_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names and inferred types of each raw incident file."""
    return profile_columns(read_table(spark, data_dir, "incident_lines"))


COLUMN_PROFILES_SQL = f"""
    WITH header AS (
        SELECT file_name, unnest(fields) AS raw_name,
            generate_subscripts(fields, 1)::INT AS position
        FROM {sql.SPLIT_LINES} WHERE line_no = 1),
    cells AS (
        SELECT header.*, line_no, nullif(fields[position], '') AS v
        FROM header LEFT JOIN (FROM {sql.DATA_LINES} WHERE line_text != '') USING (file_name))
    SELECT file_name, position, raw_name, replace(raw_name, ' ', '') AS clean_name,
        CASE count(v)
            WHEN 0 THEN 'string'
            WHEN count({sql.integer("v")}) THEN 'integer'
            WHEN count({sql.parse_decimal("v")}) + count_if(v = 'NaN') THEN 'double'
            WHEN count_if(lower(v) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string'
        END AS inferred_type,
        count(line_no) - count(v) AS null_count
    FROM cells GROUP BY file_name, position, raw_name"""


def quarantine_incident_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw incident lines and return them with their rejection reasons."""
    lines = read_table(spark, data_dir, "incident_lines")
    output = new_scratch_path(spark, "intake")
    return prepare.quarantine_lines(
        lines, f"{output}/accepted", f"{output}/quarantine"
    ).table


REJECTED_LINES_SQL = f"""
    SELECT file_name, line_no, line_text, CASE
        WHEN line_text = '' THEN 'blank'
        WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
            OR len(fields) != len(headings) THEN 'fields'
        WHEN {sql.integer(sql.field("ID"))} IS NULL THEN 'id'
        WHEN ({sql.VALID_LON_LAT}) IS NOT TRUE THEN 'point'
        WHEN {sql.incident_time(sql.field("Date"))} IS NULL THEN 'date'
    END AS reason
    FROM (
        SELECT *, {sql.parse_decimal(sql.field("x"))} AS x, {sql.parse_decimal(sql.field("y"))} AS y
        FROM {sql.DATA_LINES})
    WHERE reason IS NOT NULL"""


def _stage_incident_inputs(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return stage_text_files(spark, data_dir, "incident_lines"), stage_layer_archives(
        spark, data_dir, "zip"
    )


def _stage_post_inputs(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return stage_text_files(spark, data_dir, "post_lines"), stage_layer_archives(
        spark, data_dir, "county"
    )
