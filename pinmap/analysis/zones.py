"""Incident aggregations by ZIP area, county and land use.

`prepared` incidents have a `zip_code`, with one row for each area that covers them. Rows are
always aggregated before being joined back to the polygon layer, so geometry is never grouped,
and window functions run over counts rather than individual incidents.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    lag,
    lit,
    sequence,
    try_divide,
    when,
    year,
)

from pinmap.analysis.records import (
    filter_dated_incidents,
    is_arrest,
    is_labelled,
    get_located_posts,
    with_incident_time,
)
from pinmap.functions.columns import zero_if_null
from pinmap.functions.grid import BoundingBox
from pinmap.functions.periods import period_start
from pinmap.functions.text import has_keyword
from pinmap.operators.edges import find_touching_polygons
from pinmap.operators.hulls import convex_hulls
from pinmap.operators.ownership import dissolve
from pinmap.operators.ranking import with_running_totals, top_k
from pinmap.operators.spatial_join import ZoneGrid, spatial_join
from pinmap.sources.scratch import materialize, materialize_with_stats

SQUARE_METRES_PER_KM2 = 1e6


def with_zip_code(incidents: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Prepare incidents by adding `zip_code`, with one row per ZIP area that covers the point."""
    return spatial_join(incidents, zip_areas, ["zip_code"])


def count_by_zip(prepared: DataFrame, *extra_keys: str) -> DataFrame:
    """Count incidents by `zip_code` and `extra_keys`. Areas without incidents are omitted."""
    return prepared.groupBy("zip_code", *extra_keys).agg(
        count("*").alias("incident_count")
    )


def build_choropleth(df: DataFrame, layer: DataFrame, join_key: str) -> DataFrame:
    """Return the polygons whose `join_key` occurs in `df`, with the `count` of matching rows."""
    return layer.join(df.groupBy(join_key).count(), join_key)


def apportion_counts_to_counties(
    incidents: DataFrame,
    zip_areas: DataFrame,
    counties: DataFrame,
    crosswalk: DataFrame,
) -> DataFrame:
    """Estimate county counts from ZIP counts weighted by `zip_share`, alongside actual counts."""
    addresses = materialize(incidents.groupBy("x", "y").count())
    zip_counts, county_counts = (
        spatial_join(addresses, layer, [key])
        .groupBy(key)
        .agg(F.sum("count").alias("count"))
        for layer, key in ((zip_areas, "zip_code"), (counties, "geoid"))
    )
    apportioned = crosswalk.join(zip_counts, "zip_code").groupBy("geoid")
    apportioned = apportioned.agg(
        F.sum(col("zip_share") * col("count")).alias("carried")
    )
    joined = counties.join(apportioned, "geoid", "left").join(
        county_counts, "geoid", "left"
    )
    estimate = zero_if_null("carried")
    return joined.select(
        "geoid",
        "county_name",
        estimate.alias("estimated_count"),
        zero_if_null("count").alias("true_count"),
        (estimate / col("count")).alias("estimate_ratio"),
    )


def build_state_outlines(counties: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the county count, post count and dissolved county geometry for each `state_code`."""
    points = get_located_posts(posts).select("x", "y")
    tagged = ZoneGrid(counties, ["state_code"]).tag(points, "counties")
    post_states = tagged.select(
        explode(array_distinct("counties.state_code")).alias("state_code")
    )
    return (
        counties.groupBy("state_code")
        .agg(count("*").cast("int").alias("county_count"))
        .join(post_states.groupBy("state_code").count(), "state_code", "left")
        .join(dissolve(counties, "geoid", "state_code"), "state_code", "left")
        .select(
            "state_code",
            "county_count",
            zero_if_null("count").alias("post_count"),
            "rings",
        )
    )


def build_beat_outlines(incidents: DataFrame, city_bounds: BoundingBox) -> DataFrame:
    """Return the count and convex hull of each `beat`'s incidents within `city_bounds`."""
    city_incidents = incidents.filter(city_bounds.holds() & col("beat").isNotNull())
    counts = city_incidents.groupBy("beat").agg(count("*").alias("incident_count"))
    return counts.join(convex_hulls(city_incidents, "beat"), "beat")


def build_monthly_series(prepared: DataFrame) -> DataFrame:
    """Build zero-filled monthly counts per area, with prior-year and trailing 12-month counts."""
    month = period_start("incident_time", "month")
    counts = materialize_with_stats(
        count_by_zip(
            filter_dated_incidents(prepared).withColumn("month_start", month),
            "month_start",
        ),
        first=F.min("month_start").cast("string"),
        last=F.max("month_start").cast("string"),
    )
    first_month, last_month = (
        lit(counts.statistics[stat]).cast("date") for stat in ("first", "last")
    )
    months = explode(sequence(first_month, last_month, expr("INTERVAL 1 MONTH")))
    date_spine = (
        counts.frame.select("zip_code").distinct().withColumn("month_start", months)
    )
    zip_window = Window.partitionBy("zip_code").orderBy("month_start")
    return (
        date_spine.join(counts.frame, ["zip_code", "month_start"], "left")
        .withColumn("incident_count", zero_if_null("incident_count"))
        .withColumn("year_ago_count", lag("incident_count", 12).over(zip_window))
        .withColumn(
            "trailing_count",
            F.sum("incident_count").over(zip_window.rowsBetween(-11, 0)),
        )
    )


def compute_offense_type_shares(prepared: DataFrame) -> DataFrame:
    """Compute each offense type's count and `share` of the `area_count`, excluding null types."""
    counts = count_by_zip(prepared.filter("primary_type IS NOT NULL"), "primary_type")
    total = F.sum("incident_count").over(Window.partitionBy("zip_code"))
    return counts.withColumns(
        {"area_count": total, "share": col("incident_count") / total}
    )


def get_top_offense_types(prepared: DataFrame, k: int = 3) -> DataFrame:
    """Return the `k` most frequent offense types in each area."""
    order = [desc("incident_count"), "primary_type"]
    ranked = top_k(
        compute_offense_type_shares(prepared), ["zip_code"], order, k, "type_rank"
    )
    return ranked.select(
        "zip_code", "type_rank", "primary_type", "incident_count", "share"
    )


def compute_yearly_arrest_rates(prepared: DataFrame) -> DataFrame:
    """Compute the yearly arrest rate among labelled incidents, per area and across all areas."""
    counts = (
        with_incident_time(prepared)
        .groupBy("zip_code", year("incident_time").alias("incident_year"))
        .agg(
            count("*").alias("incident_count"),
            count_if(is_labelled()).alias("labelled_count"),
            count_if(is_arrest()).alias("arrest_count"),
        )
    )
    year_window = Window.partitionBy("incident_year")
    overall_rate = try_divide(
        F.sum("arrest_count").over(year_window),
        F.sum("labelled_count").over(year_window),
    )
    area_rate = try_divide("arrest_count", "labelled_count")
    return counts.withColumns({"arrest_rate": area_rate, "overall_rate": overall_rate})


def classify_density(
    prepared: DataFrame, zip_areas: DataFrame, num_classes: int = 5
) -> DataFrame:
    """Compute incidents per square kilometre and assign quantile classes. Ties share a class."""
    land_area = col("land_area")
    density = when(
        land_area > 0, col("incident_count") * SQUARE_METRES_PER_KM2 / land_area
    )
    areas = count_by_zip(prepared).join(
        zip_areas.select("zip_code", "land_area"), "zip_code"
    )
    areas = materialize_with_stats(
        areas.withColumn("density", density), ranked=count("density")
    )
    density_counts = (
        areas.frame.filter("density IS NOT NULL").groupBy("density").count()
    )
    map_class = f"int(1 + {num_classes} * (so_far - count) DIV {max(areas.statistics['ranked'], 1)})"
    density_counts = with_running_totals(density_counts, ["density"], so_far="count")
    joined = areas.frame.join(density_counts, "density", "left")
    return joined.selectExpr(
        "zip_code", "incident_count", "density", f"{map_class} AS map_class"
    )


def compare_with_neighbours(prepared: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Return each area's incident count, its number of adjacent areas and their mean count."""
    counts = zip_areas.select("zip_code").join(
        count_by_zip(prepared), "zip_code", "left"
    )
    counts = materialize(counts.fillna(0))
    neighbour_stats = (
        find_touching_polygons(zip_areas, "zip_code")
        .join(counts.toDF("neighbour", "theirs"), "neighbour")
        .groupBy("zip_code")
        .agg(
            expr("int(count(*)) AS neighbour_count"),
            avg("theirs").alias("neighbour_mean"),
        )
    )
    return counts.join(neighbour_stats, "zip_code", "left").fillna(0, "neighbour_count")


def count_by_county_and_zip(
    incidents: DataFrame, counties: DataFrame, zip_areas: DataFrame
) -> DataFrame:
    """Count incidents per county and ZIP area (null if none), with county totals, in one pass."""
    county_incidents = spatial_join(incidents.select("x", "y"), counties, ["geoid"])
    tagged = ZoneGrid(zip_areas, ["zip_code"]).tag(county_incidents, "areas")
    combinations = tagged.groupBy("geoid", col("areas.zip_code").alias("codes")).count()
    return (
        combinations.withColumn("is_total", explode(lit([False, True])))
        .withColumn("zip_code", explode_outer(when(~col("is_total"), col("codes"))))
        .groupBy("geoid", "zip_code", "is_total")
        .agg(F.sum("count").alias("incident_count"))
    )


def count_incidents_and_posts(
    incidents: DataFrame, posts: DataFrame, zip_areas: DataFrame, keyword: str
) -> DataFrame:
    """Count incidents, posts and posts containing `keyword` for every ZIP area."""
    grid = ZoneGrid(zip_areas, ["zip_code"])
    post_counts = (
        grid.join(get_located_posts(posts))
        .groupBy("zip_code")
        .agg(
            count("*").alias("post_count"),
            count_if(has_keyword("keywords", keyword)).alias("keyword_count"),
        )
    )
    return (
        zip_areas.select("zip_code")
        .join(count_by_zip(grid.join(incidents)), "zip_code", "left")
        .join(post_counts, "zip_code", "left")
        .fillna(0)
        .withColumn("keyword_share", try_divide("keyword_count", "post_count"))
    )


def count_by_land_use(incidents: DataFrame, parcels: DataFrame) -> DataFrame:
    """Count parcels, incidents and arrests for each land use.

    Parcels can overlap, so incidents are deduplicated within each land use.
    """
    matches = spatial_join(incidents, parcels, ["land_use"])
    matches = matches.select("land_use", "incident_id", "arrest").distinct()
    combined = matches.unionByName(parcels.select("land_use"), allowMissingColumns=True)
    counts = combined.groupBy("land_use").agg(
        count_if(col("incident_id").isNull()).alias("parcel_count"),
        count("incident_id").alias("incident_count"),
        count_if(is_arrest()).alias("arrest_count"),
    )
    return counts.withColumn(
        "incidents_per_parcel", expr("incident_count / parcel_count")
    )
