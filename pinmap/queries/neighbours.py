"""Proximity queries for incidents near other incidents, posts or a query point."""

from pyspark.sql import DataFrame, SparkSession

from pinmap.analysis import neighbours
from pinmap.queries import definitions as sql
from pinmap.sources.dataset import read_table, read_tables

_EVENTS_SQL = f"""(
    SELECT DISTINCT incident_id, primary_type, x, y, t
    FROM {sql.INCIDENTS_WITH_TIME} WHERE {sql.HAS_COORDINATES} AND t IS NOT NULL)"""


def posts_near_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents followed by a nearby post within 24 hours, per offense type."""
    incidents, posts = read_tables(spark, data_dir, "incidents", "posts")
    return neighbours.count_incidents_followed_by_posts(
        incidents, posts, radius=1 / 64, hours=24
    )


FOLLOWING_POSTS_SQL = f"""
    WITH pairs AS (
        SELECT incident_id, count(*) AS n
        FROM {_EVENTS_SQL} i JOIN (SELECT DISTINCT post_id, x, y, t FROM {sql.POSTS}) p
            ON p.t BETWEEN i.t AND i.t + INTERVAL 24 HOURS AND {sql.near("i", "p", 1 / 64)}
        GROUP BY incident_id)
    SELECT primary_type, count(*) AS incident_count, count(n) AS followed_count,
        coalesce(sum(n), 0)::BIGINT AS pair_count
    FROM {_EVENTS_SQL} LEFT JOIN pairs USING (incident_id) GROUP BY primary_type"""


def near_repeat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents that occur within a week after a nearby incident of the same type."""
    incidents = read_table(spark, data_dir, "incidents")
    return neighbours.find_near_repeats(incidents, radius=1 / 512, hours=168)


NEAR_REPEATS_SQL = f"""
    SELECT i.incident_id, count(*) AS forerunner_count,
        first(f.incident_id ORDER BY f.t DESC, f.incident_id) AS latest_id,
        min(date_diff('second', f.t, i.t)) AS gap_seconds
    FROM {_EVENTS_SQL} i JOIN {_EVENTS_SQL} f USING (primary_type)
    WHERE f.t < i.t AND f.t >= i.t - INTERVAL 168 HOURS AND {sql.near("i", "f", 1 / 512)}
    GROUP BY i.incident_id"""


def nearest_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten incidents nearest to the centre of each report request's bounding box."""
    incidents, requests = read_tables(spark, data_dir, "incidents", "report_requests")
    return neighbours.find_nearest_incidents(incidents, requests, k=10)


NEAREST_INCIDENTS_SQL = f"""
    SELECT request_id,
        row_number() OVER (PARTITION BY request_id ORDER BY distance, incident_id)::INT
            AS distance_rank,
        incident_id, distance
    FROM (
        SELECT request_id, (x_min + x_max) / 2 AS cx, (y_min + y_max) / 2 AS cy
        FROM report_requests WHERE isfinite(cx) AND isfinite(cy)
    ), LATERAL (
        SELECT DISTINCT incident_id, sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy)) AS distance
        FROM incidents WHERE {sql.HAS_COORDINATES} ORDER BY distance, incident_id LIMIT 10)"""


def incident_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster geolocated incidents with DBSCAN, labelling each as core, border or noise."""
    incidents = read_table(spark, data_dir, "incidents")
    return neighbours.cluster_by_density(
        incidents, radius=1 / 512, at_least=5, one_in=2000
    )


DENSITY_CLUSTERS_SQL = f"""
    WITH points AS (SELECT DISTINCT incident_id, x, y FROM incidents WHERE {sql.HAS_COORDINATES}),
    sites AS (SELECT x, y, min(incident_id) AS node, count(*) AS n FROM points GROUP BY x, y),
    pairs AS MATERIALIZED (
        SELECT p.node AS a, q.node AS b, q.n
        FROM sites p JOIN sites q ON {sql.near("p", "q", 1 / 512)}),
    cores AS (
        SELECT a AS node FROM pairs GROUP BY a
        HAVING sum(n) >= 5 AND 2000 * sum(n) >= (SELECT count(*) FROM points)),
    links AS MATERIALIZED (SELECT a, b FROM pairs WHERE a IN (FROM cores) AND b IN (FROM cores)),
    clusters AS (
        SELECT a AS node, min(component) AS cluster_id
        FROM pairs JOIN {sql.components("cores", "links")} c ON c.node = b GROUP BY a)
    SELECT incident_id, CASE
        WHEN node IN (FROM cores) THEN 'core' WHEN cluster_id IS NULL THEN 'noise' ELSE 'border'
    END AS point_kind, cluster_id
    FROM points JOIN sites USING (x, y) LEFT JOIN clusters USING (node)"""


def incident_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incidents of the same type into connected components by proximity in space and time."""
    return neighbours.series(
        read_table(spark, data_dir, "incidents"), radius=1 / 1024, hours=72
    )


SERIES_SQL = f"""
    WITH links AS MATERIALIZED (
        SELECT p.incident_id AS a, q.incident_id AS b
        FROM {_EVENTS_SQL} p JOIN {_EVENTS_SQL} q USING (primary_type)
        WHERE a != b AND q.t BETWEEN p.t - INTERVAL 72 HOURS AND p.t + INTERVAL 72 HOURS
            AND {sql.near("p", "q", 1 / 1024)})
    SELECT incident_id, component AS series_id, count(*) OVER chain AS series_size,
        min(t) OVER chain AS first_time, max(t) OVER chain AS last_time
    FROM {_EVENTS_SQL}
    JOIN {sql.components("(SELECT DISTINCT a AS node FROM links)", "links")} ON node = incident_id
    WINDOW chain AS (PARTITION BY component)"""
