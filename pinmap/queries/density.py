"""Queries on the spatial density of incidents."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from pinmap.analysis import density
from pinmap.analysis.emerging import detect_emerging_hotspots
from pinmap.functions.grid import BoundingBox
from pinmap.jobs.reports import plan_patrols
from pinmap.ml.clustering import fit_kmeans_centres
from pinmap.queries import definitions as sql
from pinmap.sources.dataset import read_table, table_path
from pinmap.sources.scratch import new_scratch_path

CITY_BOUNDS = BoundingBox(-88.25, 41.25, -87.25, 42.25)
KMEANS_ITERATIONS = 10


def density_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents and arrests per grid cell at zoom levels 0 to 12."""
    return density.build_tile_pyramid(read_table(spark, data_dir, "incidents"))


TILE_PYRAMID_SQL = f"""
    SELECT zoom::INT AS zoom, floor(x * 2 ** zoom)::BIGINT AS cell_x,
        floor(y * 2 ** zoom)::BIGINT AS cell_y,
        count(*) AS incident_count, count(*) FILTER (arrest = 'true') AS arrest_count
    FROM (SELECT x, y, arrest, unnest(range(13)) AS zoom FROM incidents WHERE {sql.VALID_LON_LAT})
    GROUP BY ALL"""


def incident_heat_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density heatmap of incidents on a fine grid."""
    incidents_df = read_table(spark, data_dir, "incidents")
    return density.compute_kernel_density(incidents_df, side=1 / 512, bandwidth=1 / 128)


HEAT_SURFACE_SQL = f"""
    WITH across AS (
        SELECT x, y, floor(x * 512)::BIGINT + unnest(range(-5, 6)) AS cell_x
        FROM incidents WHERE {sql.VALID_LON_LAT}),
    around AS (SELECT *, floor(y * 512)::BIGINT + unnest(range(-5, 6)) AS cell_y FROM across)
    SELECT cell_x, cell_y, count(*) AS incident_count, sum((1 - ratio) ** 2) AS heat
    FROM (
        SELECT *, (((cell_x + 0.5) / 512 - x) ** 2 + ((cell_y + 0.5) / 512 - y) ** 2)
            * 128 * 128 AS ratio
        FROM around)
    WHERE ratio < 1 GROUP BY ALL"""


def grid_hotspot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city grid cell's hotspot z-score from its own and adjacent incident counts."""
    return density.compute_hotspot_scores(
        read_table(spark, data_dir, "incidents"), CITY_BOUNDS, side=1 / 128
    )


HOTSPOT_SCORES_SQL = """
    WITH cells AS (
        SELECT cell_x, cell_y, count(x) AS n
        FROM (SELECT -11296 + i // 128 AS cell_x, 5280 + i % 128 AS cell_y FROM range(16384) r(i))
        LEFT JOIN incidents ON floor(x * 128) = cell_x AND floor(y * 128) = cell_y GROUP BY ALL)
    SELECT own.cell_x, own.cell_y, own.n AS incident_count, sum(other.n)::BIGINT AS local_count,
        (sum(other.n) - (SELECT avg(n) FROM cells) * count(*))
            / (SELECT nullif(stddev_pop(n), 0) FROM cells)
            / sqrt(count(*) * (16384 - count(*)) / 16383) AS z_score
    FROM (SELECT *, unnest(range(9)) AS step FROM cells) own JOIN cells other
        ON other.cell_x = own.cell_x + step // 3 - 1 AND other.cell_y = own.cell_y + step % 3 - 1
    GROUP BY own.cell_x, own.cell_y, own.n"""


def hotspot_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's share of incidents in the top 100 city cells of the prior 12 months."""
    input_path = table_path(data_dir, "incidents")
    output_path = new_scratch_path(spark, "patrol-cells")
    return plan_patrols(spark, input_path, *astuple(CITY_BOUNDS), output_path).table


HIT_RATES_SQL = f"""
    WITH counts AS (
        SELECT date_trunc('month', t)::DATE AS month_start, floor(x * 128) AS cell_x,
            floor(y * 128) AS cell_y, count(*) AS n
        FROM {sql.INCIDENTS_WITH_TIME}
        WHERE t IS NOT NULL AND cell_x BETWEEN -11296 AND -11169 AND cell_y BETWEEN 5280 AND 5407
        GROUP BY ALL),
    months AS (SELECT month_start, sum(n)::BIGINT AS incident_count FROM counts GROUP BY ALL),
    chosen AS (
        SELECT m.month_start, cell_x, cell_y
        FROM months m JOIN counts c
            ON date_diff('month', c.month_start, m.month_start) BETWEEN 1 AND 12
        GROUP BY m.month_start, cell_x, cell_y
        QUALIFY row_number() OVER (
            PARTITION BY m.month_start ORDER BY sum(n) DESC, cell_x, cell_y) <= 100)
    SELECT month_start, incident_count, count(chosen.cell_x)::INT AS cell_count,
        coalesce(sum(n), 0)::BIGINT AS hit_count, hit_count / incident_count AS hit_rate
    FROM months LEFT JOIN chosen USING (month_start)
    LEFT JOIN counts USING (month_start, cell_x, cell_y) GROUP BY month_start, incident_count"""


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent dense grid cells into connected regions."""
    return density.find_dense_regions(
        read_table(spark, data_dir, "incidents"), side=1 / 256
    )


DENSE_REGIONS_SQL = f"""
    WITH dense AS (
        SELECT floor(x * 256)::BIGINT AS cell_x, floor(y * 256)::BIGINT AS cell_y,
            count(*) AS incident_count, row_number() OVER (ORDER BY cell_x, cell_y) AS node
        FROM incidents WHERE {sql.VALID_LON_LAT} GROUP BY 1, 2
        QUALIFY count(*) * count(*) OVER () >= 2 * sum(count(*)) OVER ()),
    links AS MATERIALIZED (
        SELECT p.node AS a, q.node AS b FROM dense p JOIN dense q
        ON q.cell_x BETWEEN p.cell_x - 1 AND p.cell_x + 1 AND abs(q.cell_y - p.cell_y) <= 1)
    SELECT cell_x, cell_y, incident_count,
        arg_min(cell_x, node) OVER region AS region_x,
        arg_min(cell_y, node) OVER region AS region_y,
        count(*) OVER region AS region_cells,
        sum(incident_count) OVER region::BIGINT AS region_incidents
    FROM dense JOIN {sql.components("dense", "links")} USING (node)
    WINDOW region AS (PARTITION BY component)"""


def emerging_hotspot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations and weeks with counts far above what history and the city trend predict."""
    return detect_emerging_hotspots(
        read_table(spark, data_dir, "incidents"), side=1 / 128
    )


def repeat_address_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of incidents at the addresses with the highest counts."""
    return density.compute_address_concentration(
        read_table(spark, data_dir, "incidents")
    )


ADDRESS_CONCENTRATION_SQL = f"""
    SELECT n AS incidents_each, count(*) AS address_count, sum(n)::BIGINT AS incident_count,
        sum(count(*)) OVER (ORDER BY n DESC) / sum(count(*)) OVER () AS address_share,
        sum(sum(n)) OVER (ORDER BY n DESC) / sum(sum(n)) OVER () AS incident_share
    FROM (SELECT count(DISTINCT incident_id) AS n FROM incidents WHERE {sql.HAS_COORDINATES} GROUP BY x, y)
    GROUP BY n"""


def scatter_plot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 weighted incidents per grid cell, so sparse areas stay visible in plots."""
    incidents_df = read_table(spark, data_dir, "incidents")
    return density.stratified_sample(incidents_df, side=1 / 32, per_cell=20, seed=42)


def incident_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 16 k-means cluster centres to the city's incident locations."""
    incidents_df = read_table(spark, data_dir, "incidents")
    return fit_kmeans_centres(
        incidents_df, CITY_BOUNDS, across=4, iterations=KMEANS_ITERATIONS
    )


def _kmeans_iteration_sql(step: int) -> str:
    return f"""
        members_{step} AS MATERIALIZED (
            SELECT *, (
                SELECT arg_min(c.centre_no, ((p.x - c.x) ** 2 + (p.y - c.y) ** 2, c.centre_no))
                FROM centres_{step} c) AS centre_no
            FROM points p),
        centres_{step + 1} AS MATERIALIZED (
            SELECT centre_no, coalesce(avg(p.x), c.x) AS x, coalesce(avg(p.y), c.y) AS y
            FROM centres_{step} c LEFT JOIN members_{step} p USING (centre_no)
            GROUP BY centre_no, c.x, c.y)"""


CENTRES_SQL = f"""
    WITH points AS (
        SELECT x, y FROM incidents WHERE x BETWEEN -88.25 AND -87.25 AND y BETWEEN 41.25 AND 42.25),
    centres_0 AS (
        SELECT i::INT AS centre_no, -88.125 + (i // 4) / 4 AS x, 41.375 + (i % 4) / 4 AS y
        FROM range(16) r(i)),
    {",".join(map(_kmeans_iteration_sql, range(KMEANS_ITERATIONS + 1)))}
    SELECT centre_no, c.x, c.y, count(p.x) AS incident_count,
        avg(sqrt((p.x - c.x) ** 2 + (p.y - c.y) ** 2)) AS mean_distance
    FROM centres_{KMEANS_ITERATIONS} c LEFT JOIN members_{KMEANS_ITERATIONS} p USING (centre_no)
    GROUP BY centre_no, c.x, c.y"""


def beat_boundary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents whose beat differs from the dominant beat in their grid cell.

    Use this to check beat codes before deriving beat boundaries.
    """
    return density.find_beat_conflicts(
        read_table(spark, data_dir, "incidents"), side=1 / 256
    )


BEAT_CONFLICTS_SQL = f"""
    WITH placed AS (
        SELECT DISTINCT incident_id, beat, floor(x * 256) AS cell_x, floor(y * 256) AS cell_y
        FROM incidents WHERE {sql.VALID_LON_LAT} AND beat IS NOT NULL),
    voted AS (SELECT *, mode(beat) OVER (PARTITION BY cell_x, cell_y) AS usual_beat FROM placed)
    SELECT incident_id, beat, usual_beat,
        count(*) FILTER (beat = usual_beat) OVER cell AS support, count(*) OVER cell AS cell_total
    FROM voted WINDOW cell AS (PARTITION BY cell_x, cell_y)
    QUALIFY beat != usual_beat AND support >= 5 AND 4 * support >= 3 * cell_total"""
