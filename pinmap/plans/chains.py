"""End-to-end incident and post pipelines, from raw files to maps and reports.

A stage is complete once its output directory has been committed. A rerun skips completed stages
and runs the rest. An error in any stage fails the run.
"""

import hashlib
import logging
import operator
import re
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pinmap.analysis.ranges import REPORT_SCHEMA, SpaceTimeRange
from pinmap.jobs import maps, posts, prepare, reports
from pinmap.jobs.outcome import Outcome
from pinmap.plans.concurrent import map_concurrently
from pinmap.sources.delimited import read_csv
from pinmap.sources.files import Location
from pinmap.sources.shapefile_reader import read_shapefiles

ARGUMENTS_MARKER_PREFIX = "_arguments-"

log = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession, root: str, arguments: tuple, *steps: Mapping[str, Callable]
) -> list[str]:
    """Run each stage whose output under `root` is incomplete, and return those stages' names.

    Steps run sequentially. Stages within a step must be independent, as they run concurrently.
    A run can only resume from outputs that were written with the same `arguments`.
    """
    root_dir = Location(spark, root)
    marker = ARGUMENTS_MARKER_PREFIX + _digest(repr(arguments))
    if any(
        name.startswith(ARGUMENTS_MARKER_PREFIX) and name != marker
        for name in root_dir.names()
    ):
        raise ValueError(f"{root} holds the outputs of a run with other arguments")
    executed = []
    for step in steps:
        pending = [stage for stage in step if not (root_dir / stage).is_complete()]
        log.info("of the stages %s, running %s", list(step), pending)
        jobs = (
            partial(step[stage], output_path=f"{root}/{stage}") for stage in pending
        )
        map_concurrently(spark, operator.call, jobs)
        (root_dir / marker).make_folder()
        executed += pending
    return executed


def incident_chain(
    spark: SparkSession,
    input_path: str,
    layer_path: str,
    start: str,
    end: str,
    x_min: float,
    y_min: float,
    x_max: float,
    y_max: float,
    output_path: str,
) -> Outcome:
    """Prepare raw incidents, then write the ZIP map, yearly counts, a report and its trend."""
    bounds = (start, end, x_min, y_min, x_max, y_max)
    # Fail fast on invalid arguments, before the long-running first stage.
    report_range = SpaceTimeRange.parse(*bounds)
    prepared_path = f"{output_path}/prepared"
    report_path = f"{output_path}/report"
    executed = run_stages(
        spark,
        output_path,
        (input_path, layer_path, report_range),
        {
            "prepared": partial(
                prepare.prepare_incidents, spark, input_path, layer_path, files=0
            )
        },
        {
            "zip": partial(
                maps.map_zip_counts, spark, prepared_path, layer_path, replace=True
            )
        },
        {"year": partial(reports.count_by_period, spark, prepared_path, "year")},
        {
            "report": partial(
                reports.export_range, spark, prepared_path, *bounds, mode="overwrite"
            )
        },
        {"trend": partial(reports.report_trend, spark, report_path, mode="overwrite")},
    )
    counts_df = incident_chain_counts(spark, output_path)
    return Outcome(counts_df, counts_df.orderBy("stage", "item"), {"ran": executed})


def incident_chain_counts(spark: SparkSession, root: str) -> DataFrame:
    """Return incident counts by `stage` and `item`, for reconciling the outputs."""
    read = spark.read.parquet
    counts_by_stage = {
        "prepared": read(f"{root}/prepared").selectExpr("'all'", "count(*)"),
        "zip": read_shapefiles(spark, f"{root}/zip", ["ZIPCode", "count"])
        .selectExpr("ZIPCode", "bigint(count)")
        .distinct(),
        "year": read(f"{root}/year").selectExpr(
            "nvl(string(TimePeriod), 'unknown')", "CrimeCount"
        ),
        "report": read_csv(spark, f"{root}/report", REPORT_SCHEMA).selectExpr(
            "'all'", "count(*)"
        ),
        "trend": read(f"{root}/trend").select("month_label", "incident_count"),
    }
    stage_dfs = (df.select(lit(stage), "*") for stage, df in counts_by_stage.items())
    return reduce(DataFrame.union, stage_dfs).toDF("stage", "item", "row_count")


def post_chain(
    spark: SparkSession,
    input_path: str,
    layer_path: str,
    output_path: str,
    *keywords: str,
) -> Outcome:
    """Convert raw posts once, then write a county map for each keyword."""
    if not keywords:
        raise ValueError("give at least one keyword")
    converted_path = f"{output_path}/converted"
    map_dirs = {keyword: map_folder(keyword) for keyword in keywords}
    write_map = partial(
        maps.map_keyword_counts,
        spark,
        converted_path,
        layer_path=layer_path,
        replace=True,
    )
    executed = run_stages(
        spark,
        output_path,
        (input_path, layer_path),
        {"converted": partial(posts.convert_posts, spark, input_path, layer_path)},
        {map_dir: partial(write_map, keyword) for keyword, map_dir in map_dirs.items()},
    )
    map_dfs = (
        read_shapefiles(
            spark, f"{output_path}/{map_dir}", ["CountyID", "NAME", "count"]
        ).select(
            lit(keyword).alias("keyword"), "CountyID", "NAME", col("count").cast("long")
        )
        for keyword, map_dir in map_dirs.items()
    )
    return Outcome(
        reduce(DataFrame.union, map_dfs), figures={"ran": executed, "maps": map_dirs}
    )


def map_folder(keyword: str) -> str:
    """Return a sanitized directory for a keyword, unique even on case-insensitive file systems."""
    slug = re.sub(r"[^a-z0-9]", "", keyword.lower())[:40]
    return f"maps/{slug}-{_digest(keyword)}"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]
