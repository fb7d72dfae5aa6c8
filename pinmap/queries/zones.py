"""Queries that spatially join incidents to ZIP areas, counties and parcels."""

from pyspark.sql import DataFrame, SparkSession

from pinmap.analysis import coverage, zones
from pinmap.jobs.maps import map_zip_counts, map_zip_geojson
from pinmap.jobs.reports import execute_sql, query_tables
from pinmap.ml.clustering import cluster_offense_profiles
from pinmap.operators.spatial_join import spatial_join
from pinmap.queries import definitions as sql
from pinmap.queries.inputs import stage_converted_posts, stage_layer_archives
from pinmap.queries.layers import with_geometry_measures, map_measures_sql
from pinmap.sources.dataset import read_table, read_tables, read_zip_areas, table_path
from pinmap.sources.parquet import write_parquet
from pinmap.sources.scratch import new_scratch_path

MAX_SNAP_DISTANCE = 1 / 16

MENTIONS_STATEMENT = """
    SELECT zip_code, primary_type, incident_count, land_area
    FROM (
        SELECT zip_code, primary_type, count(*) AS incident_count
        FROM prepared_incidents WHERE contains(description, :text)
        GROUP BY zip_code, primary_type
    ) JOIN zip_areas USING (zip_code)"""

LAYER_COUNTS_STATEMENT = """
    SELECT * EXCEPT (rings), coalesce(array_size(rings), 0) AS ring_count,
        coalesce(array_size(flatten(rings)), 0) AS vertex_count
    FROM (
        SELECT 'zip' AS layer, ZCTA5CE10 AS feature_key, string(NULL) AS feature_name,
            string(NULL) AS state_code, bigint(ALAND10) AS land_area, point_count, rings
        FROM (SELECT ZIPCode, count(*) AS point_count FROM prepared_incidents GROUP BY ZIPCode)
        JOIN zip_layer ON ZIPCode = ZCTA5CE10
        UNION ALL
        SELECT 'county', GEOID, NAME, STATEFP, bigint(ALAND), point_count, rings
        FROM (SELECT CountyID, count(*) AS point_count FROM converted_posts GROUP BY CountyID)
        JOIN county_layer ON CountyID = GEOID)"""

_ZIP_COUNTS_SQL = f"(SELECT zip_code, count(*) AS incident_count FROM {sql.PREPARED_INCIDENTS} GROUP BY 1)"


def tag_incidents_with_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incident to every ZIP area that covers it."""
    return _prepared(spark, data_dir).select("incident_id", "zip_code")


INCIDENT_ZIPS_SQL = f"SELECT incident_id, zip_code FROM {sql.PREPARED_INCIDENTS}"


def tag_incidents_with_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incident to every parcel that covers it."""
    incidents, parcels = read_tables(spark, data_dir, "incidents", "parcels")
    attributes = ["parcel_id", "land_use"]
    return spatial_join(incidents, parcels, attributes).select(
        "incident_id", *attributes
    )


INCIDENT_PARCELS_SQL = f"""
    SELECT incident_id, parcel_id, land_use
    FROM incidents JOIN {sql.point_in_polygon("incidents", "parcels", "parcel_id")} USING (x, y)
    JOIN parcels USING (parcel_id)"""


def incidents_by_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents and parcels by land use."""
    return zones.count_by_land_use(
        *read_tables(spark, data_dir, "incidents", "parcels")
    )


LAND_USE_COUNTS_SQL = f"""
    SELECT land_use, count(DISTINCT parcel_id) AS parcel_count,
        count(DISTINCT incident_id) AS incident_count,
        count(DISTINCT incident_id) FILTER (arrest = 'true') AS arrest_count,
        incident_count / parcel_count AS incidents_per_parcel
    FROM parcels LEFT JOIN {sql.point_in_polygon("incidents", "parcels", "parcel_id")} USING (parcel_id)
    LEFT JOIN incidents USING (x, y) GROUP BY land_use"""


def zip_choropleth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a choropleth shapefile of incident counts per ZIP area and return its records."""
    output_path = new_scratch_path(spark, "zip-map")
    layer_path = table_path(data_dir, "zip_areas")
    result = map_zip_counts(
        spark,
        _stage_prepared_incidents(spark, data_dir),
        layer_path,
        output_path,
        "zip_code",
    )
    return with_geometry_measures(result.table)


ZIP_MAP_SQL = f"""
    SELECT zip_code AS ZIPCode, incident_count AS count, ring_count, vertex_count, area
    FROM {_ZIP_COUNTS_SQL} JOIN {map_measures_sql("zip_areas", "zip_code")} USING (zip_code)"""


def zip_choropleth_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write incident counts and simplified ZIP polygons as GeoJSON and return the features."""
    input_paths = (table_path(data_dir, name) for name in ("incidents", "zip_areas"))
    output_path = f"{new_scratch_path(spark, 'web-map')}/zip-counts.geojson"
    return map_zip_geojson(
        spark, *input_paths, output_path, "zip_code"
    ).table.selectExpr(
        "ZIPCode",
        "count",
        "size(geometry.coordinates) AS polygon_count",
        "size(flatten(geometry.coordinates)) - size(geometry.coordinates) AS hole_count",
        "size(flatten(flatten(geometry.coordinates))) AS vertex_count",
        "to_json(geometry) AS geometry",
    )


def sql_over_shapefile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ad hoc SQL that joins incident and post counts to directories of zipped shapefiles."""
    table_specs = (
        f"prepared_incidents={_stage_prepared_incidents(spark, data_dir)}",
        f"converted_posts={stage_converted_posts(spark, data_dir)}",
        *(
            f"{name}_layer={stage_layer_archives(spark, data_dir, name)}"
            for name in ("zip", "county")
        ),
    )
    return query_tables(spark, LAYER_COUNTS_STATEMENT, *table_specs).table


def sql_over_prepared_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ad hoc SQL that counts incidents with `3"` in the description, by ZIP area and type."""
    incidents, zip_areas = _read_incidents_and_zip_areas(spark, data_dir)
    prepared_incidents = zones.with_zip_code(incidents, zip_areas)
    tables = {"prepared_incidents": prepared_incidents, "zip_areas": zip_areas}
    return execute_sql(MENTIONS_STATEMENT, tables, {"text": '3"'})


MENTIONS_SQL = f"""
    SELECT zip_code, primary_type, count(*) AS incident_count, land_area
    FROM {sql.PREPARED_INCIDENTS} JOIN zip_areas USING (zip_code)
    WHERE contains(description, '3"') GROUP BY ALL"""


def zip_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents whose ZIP assignments change under the revised ZIP layer."""
    revised_areas = read_zip_areas(spark, stage_layer_archives(spark, data_dir, "zip"))
    return coverage.diff_zip_assignments(
        *_read_incidents_and_zip_areas(spark, data_dir), revised_areas
    )


def zip_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incidents that the ZIP join drops or duplicates, by district and cause."""
    return coverage.audit_zip_matches(*_read_incidents_and_zip_areas(spark, data_dir))


MATCH_AUDIT_SQL = f"""
    SELECT district, count(*) AS row_count,
        count(*) FILTER (({sql.HAS_COORDINATES}) IS NOT TRUE) AS no_point,
        count(*) FILTER ({sql.HAS_COORDINATES} AND n IS NULL) AS uncovered,
        count(*) FILTER (n = 1) AS one_zip, count(*) FILTER (n > 1) AS several_zips,
        coalesce(sum(n), 0)::BIGINT AS pair_count
    FROM incidents
    LEFT JOIN (SELECT x, y, count(*) AS n FROM {sql.ZIP_MATCHES} GROUP BY ALL) USING (x, y)
    GROUP BY district"""


def zip_from_street_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each unmatched incident's ZIP code as the most frequent one on its street block."""
    return coverage.impute_zip_by_block_mode(
        *_read_incidents_and_zip_areas(spark, data_dir)
    )


BLOCK_VOTES_SQL = f"""
    WITH tagged AS (
        SELECT DISTINCT incident_id, street_block, zip_code
        FROM incidents LEFT JOIN {sql.ZIP_MATCHES} USING (x, y)),
    winners AS (
        SELECT street_block, zip_code, count(*) AS support,
            sum(count(*)) OVER (PARTITION BY street_block) AS total
        FROM tagged WHERE zip_code IS NOT NULL GROUP BY street_block, zip_code
        QUALIFY row_number() OVER (PARTITION BY street_block ORDER BY support DESC, zip_code) = 1)
    SELECT incident_id, winners.zip_code, coalesce(support, 0) AS support,
        coalesce(total, 0)::BIGINT AS block_total
    FROM tagged LEFT JOIN winners USING (street_block) WHERE tagged.zip_code IS NULL"""


def nearest_zip_for_uncovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest ZIP area within `MAX_SNAP_DISTANCE` of each unmatched incident."""
    return coverage.impute_zip_by_distance(
        *_read_incidents_and_zip_areas(spark, data_dir), MAX_SNAP_DISTANCE
    )


NEAREST_ZIPS_SQL = f"""
    WITH lost AS (
        SELECT DISTINCT incident_id, x, y
        FROM incidents ANTI JOIN {sql.ZIP_MATCHES} USING (x, y) WHERE {sql.HAS_COORDINATES}),
    offsets AS (
        SELECT x, y, zip_code, x - a.x AS px, y - a.y AS py, b.x - a.x AS dx, b.y - a.y AS dy,
            IF(a = b, 0, least(greatest((px * dx + py * dy) / (dx * dx + dy * dy), 0), 1)) AS along
        FROM (SELECT DISTINCT x, y FROM lost) JOIN {sql.edges("zip_areas", "zip_code")}
            ON x BETWEEN least(a.x, b.x) - 0.07 AND greatest(a.x, b.x) + 0.07),
    gaps AS (
        SELECT x, y, zip_code, min(sqrt((px - along * dx) ** 2 + (py - along * dy) ** 2)) AS gap
        FROM offsets GROUP BY x, y, zip_code
        QUALIFY gap <= min(gap) OVER (PARTITION BY x, y) + 1e-12)
    SELECT incident_id, zip_code, distance
    FROM lost LEFT JOIN (
        SELECT x, y, min(zip_code) AS zip_code, min(gap) AS distance
        FROM gaps GROUP BY x, y HAVING distance <= 1 / 16) USING (x, y)"""


def zip_for_swapped_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct incidents with swapped latitude and longitude and assign their ZIP codes."""
    return coverage.impute_zip_by_coordinate_swap(
        *_read_incidents_and_zip_areas(spark, data_dir)
    )


SWAPPED_POINTS_SQL = f"""
    WITH swapped AS (
        SELECT DISTINCT incident_id, y AS x, x AS y
        FROM incidents ANTI JOIN {sql.ZIP_MATCHES} USING (x, y))
    FROM swapped JOIN {sql.point_in_polygon("swapped", "zip_areas", "zip_code")} USING (x, y)"""


def zip_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly time series per ZIP area with a year-over-year comparison."""
    return zones.build_monthly_series(_prepared(spark, data_dir))


ZIP_MONTHS_SQL = f"""
    WITH counts AS (
        SELECT zip_code, date_trunc('month', t)::DATE AS month_start, count(*) AS n
        FROM {sql.PREPARED_INCIDENTS} WHERE t IS NOT NULL GROUP BY ALL),
    calendar AS (
        SELECT zip_code, unnest((
            SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM counts
        ))::DATE AS month_start
        FROM (SELECT DISTINCT zip_code FROM counts))
    SELECT zip_code, month_start, coalesce(n, 0) AS incident_count,
        lag(incident_count, 12) OVER series AS year_ago_count,
        sum(incident_count) OVER (series ROWS 11 PRECEDING)::BIGINT AS trailing_count
    FROM calendar LEFT JOIN counts USING (zip_code, month_start)
    WINDOW series AS (PARTITION BY zip_code ORDER BY month_start)"""


def zip_top_offense_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent offense types in each ZIP area."""
    return zones.get_top_offense_types(_prepared(spark, data_dir))


TOP_OFFENSE_TYPES_SQL = f"""
    SELECT zip_code,
        row_number() OVER (PARTITION BY zip_code ORDER BY count(*) DESC, primary_type)::INT
            AS type_rank,
        primary_type, count(*) AS incident_count,
        count(*) / sum(count(*)) OVER (PARTITION BY zip_code) AS share
    FROM {sql.PREPARED_INCIDENTS} WHERE primary_type IS NOT NULL
    GROUP BY zip_code, primary_type QUALIFY type_rank <= 3"""


def zip_arrest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ZIP area's yearly arrest rate with the overall rate."""
    return zones.compute_yearly_arrest_rates(_prepared(spark, data_dir))


ARREST_RATES_SQL = f"""
    SELECT *, arrest_count / nullif(labelled_count, 0) AS arrest_rate,
        sum(arrest_count) OVER yearly / nullif(sum(labelled_count) OVER yearly, 0) AS overall_rate
    FROM (
        SELECT zip_code, year(t)::INT AS incident_year, count(*) AS incident_count,
            count(*) FILTER ({sql.HAS_LABEL}) AS labelled_count,
            count(*) FILTER (arrest = 'true') AS arrest_count
        FROM {sql.PREPARED_INCIDENTS} GROUP BY ALL)
    WINDOW yearly AS (PARTITION BY incident_year)"""


def zip_density_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin ZIP areas into five choropleth classes by incidents per square kilometre."""
    incidents, zip_areas = _read_incidents_and_zip_areas(spark, data_dir)
    return zones.classify_density(zones.with_zip_code(incidents, zip_areas), zip_areas)


DENSITY_CLASSES_SQL = f"""
    SELECT *, IF(density IS NULL, NULL,
        1 + 5 * (rank() OVER (ORDER BY density NULLS LAST) - 1) // count(density) OVER ()
    )::INT AS map_class
    FROM (
        SELECT zip_code, incident_count,
            IF(land_area > 0, incident_count * 1e6 / land_area, NULL) AS density
        FROM {_ZIP_COUNTS_SQL} JOIN zip_areas USING (zip_code))"""


def zip_neighbour_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ZIP area's incident count with the mean of its adjacent areas."""
    incidents, zip_areas = _read_incidents_and_zip_areas(spark, data_dir)
    return zones.compare_with_neighbours(
        zones.with_zip_code(incidents, zip_areas), zip_areas
    )


NEIGHBOUR_MEANS_SQL = f"""
    WITH counts AS (
        SELECT zip_code, coalesce(incident_count, 0) AS incident_count
        FROM zip_areas LEFT JOIN {_ZIP_COUNTS_SQL} USING (zip_code)),
    sides AS (
        SELECT * FROM {sql.edges("zip_areas", "zip_code")},
        generate_series(floor(least(a.x, b.x) * 128)::INT, floor(greatest(a.x, b.x) * 128)::INT)
            AS across(i),
        generate_series(floor(least(a.y, b.y) * 128)::INT, floor(greatest(a.y, b.y) * 128)::INT)
            AS upwards(j)),
    touching AS (
        SELECT DISTINCT s.zip_code, o.zip_code AS neighbour FROM sides s JOIN sides o USING (i, j)
        WHERE s.zip_code != o.zip_code AND (
            {sql.on_edge("s.a", "s.b", "o.a")} OR {sql.on_edge("o.a", "o.b", "s.a")}
            OR sign({sql.orientation("s.a", "s.b", "o.a")}) * sign({sql.orientation("s.a", "s.b", "o.b")}) < 0
            AND sign({sql.orientation("o.a", "o.b", "s.a")}) * sign({sql.orientation("o.a", "o.b", "s.b")}) < 0))
    SELECT own.*, count(neighbour)::INT AS neighbour_count,
        avg(other.incident_count) AS neighbour_mean
    FROM counts own LEFT JOIN touching USING (zip_code)
    LEFT JOIN counts other ON other.zip_code = neighbour GROUP BY ALL"""


def incidents_by_county_and_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by county and ZIP area, with county totals."""
    tables = read_tables(spark, data_dir, "incidents", "counties", "zip_areas")
    return zones.count_by_county_and_zip(*tables)


COUNTY_ZIP_COUNTS_SQL = f"""
    WITH placed AS (
        FROM incidents JOIN {sql.point_in_polygon("incidents", "counties", "geoid")} USING (x, y))
    SELECT geoid, zip_code, false AS is_total, count(*) AS incident_count
    FROM placed LEFT JOIN {sql.ZIP_MATCHES} USING (x, y) GROUP BY geoid, zip_code
    UNION ALL SELECT geoid, NULL, true, count(*) FROM placed GROUP BY geoid"""


def incidents_and_posts_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents, posts and posts containing the keyword "police" for every ZIP area."""
    incidents, zip_areas = _read_incidents_and_zip_areas(spark, data_dir)
    posts = read_table(spark, data_dir, "posts")
    return zones.count_incidents_and_posts(incidents, posts, zip_areas, "police")


INCIDENT_AND_POST_COUNTS_SQL = f"""
    SELECT zip_code, coalesce(incident_count, 0) AS incident_count, coalesce(n, 0) AS post_count,
        coalesce(holding, 0) AS keyword_count, holding / n AS keyword_share
    FROM zip_areas LEFT JOIN {_ZIP_COUNTS_SQL} USING (zip_code) LEFT JOIN (
        SELECT zip_code, count(*) AS n, count(*) FILTER (list_contains(words, 'police')) AS holding
        FROM {sql.POSTS} JOIN {sql.point_in_polygon(sql.POSTS, "zip_areas", "zip_code")} USING (x, y)
        GROUP BY zip_code) USING (zip_code)"""


def zip_offense_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ZIP areas into five clusters by offense type distribution."""
    return cluster_offense_profiles(_prepared(spark, data_dir))


def _read_incidents_and_zip_areas(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, "incidents", "zip_areas")


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.with_zip_code(*_read_incidents_and_zip_areas(spark, data_dir))


def _stage_prepared_incidents(spark: SparkSession, data_dir: str) -> str:
    staging_path = new_scratch_path(spark, "prepared")
    write_parquet(
        tag_incidents_with_zip(spark, data_dir).toDF("ID", "ZIPCode"), staging_path
    )
    return staging_path
