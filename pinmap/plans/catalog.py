"""Registry of jobs and queries, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pinmap import queries
from pinmap.jobs import arrests, maps, posts, prepare, reports, stores
from pinmap.jobs.outcome import Outcome
from pinmap.plans import chains
from pinmap.sources.parquet import write_parquet
from pinmap.streaming import incidents as incident_streams
from pinmap.streaming import posts as post_streams

QUERY_PREVIEW_ROWS = 20


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public `(spark, data_dir) -> DataFrame` functions in `pinmap.queries` by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, query in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(query)
            interface = list(signature.parameters), signature.return_annotation
            if interface == (["spark", "data_dir"], DataFrame) and not name.startswith(
                "_"
            ):
                registry[name] = query
    return registry


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str = ""
) -> Outcome:
    """Run a predefined query on a dataset directory and optionally write the result as Parquet."""
    result_df = _get_by_name(discover_queries(), name, "query")(spark, data_dir)
    result_df = write_parquet(result_df, output_path) if output_path else result_df
    return Outcome(result_df, result_df.limit(QUERY_PREVIEW_ROWS))


JOBS: dict[str, Callable[..., Outcome | StreamingQuery]] = {
    "prepare-incidents": prepare.prepare_incidents,
    "profile-files": prepare.profile_files,
    "quarantine-files": prepare.quarantine_files,
    "count-by-period": reports.count_by_period,
    "export-range": reports.export_range,
    "export-requests": reports.export_requests,
    "report-trend": reports.report_trend,
    "report-density": reports.report_density,
    "find-extent": reports.find_extent,
    "compare-tables": reports.compare_tables,
    "sql": reports.run_sql,
    "sql-tables": reports.query_tables,
    "plan-patrols": reports.plan_patrols,
    "count-by-county": posts.count_by_county,
    "convert-posts": posts.convert_posts,
    "count-by-keyword": posts.count_by_keyword,
    "ingest-layer": maps.ingest_layer,
    "export-layer": maps.export_layer,
    "map-zip-counts": maps.map_zip_counts,
    "map-keyword-counts": maps.map_keyword_counts,
    "map-zip-geojson": maps.map_zip_geojson,
    "map-states": maps.map_states,
    "map-beats": maps.map_beats,
    "merge-updates": stores.merge_updates,
    "refresh-counts": stores.refresh_counts,
    "store-by-year": stores.store_by_year,
    "summarise-ranges": stores.summarise_ranges,
    "estimate-ranges": stores.estimate_ranges,
    "predict-arrests": arrests.predict_arrests,
    "train-classifier": arrests.train_classifier,
    "backtest-classifier": arrests.backtest_classifier,
    "incident-chain": chains.incident_chain,
    "post-chain": chains.post_chain,
    "stream-prepare": incident_streams.prepare_arrivals,
    "stream-zip-days": incident_streams.count_zip_days,
    "stream-latest": incident_streams.keep_latest_versions,
    "stream-alerts": incident_streams.raise_range_alerts,
    "stream-block-runs": incident_streams.track_block_runs,
    "stream-scores": incident_streams.score_arrivals,
    "stream-keyword": post_streams.track_keyword,
    "query": run_query,
}


def run_job(
    spark: SparkSession, job: str, /, *args: Any, **kwargs: Any
) -> Outcome | StreamingQuery:
    """Run the named job from `JOBS`. Streaming jobs return an active `StreamingQuery`."""
    return _get_by_name(JOBS, job, "job")(spark, *args, **kwargs)


def _get_by_name(registry: Mapping[str, Callable], name: str, kind: str) -> Callable:
    if name not in registry:
        raise ValueError(
            f"unknown {kind} {name!r}; choose from {', '.join(sorted(registry))}"
        )
    return registry[name]
