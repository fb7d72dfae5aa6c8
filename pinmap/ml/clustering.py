"""K-means clustering of incident locations and ZIP code offense profiles."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, from_json, lit
from pyspark.sql.types import StructType

from pinmap.analysis.zones import compute_offense_type_shares
from pinmap.functions.grid import BoundingBox
from pinmap.ml.fitting import coalesce_for_training
from pinmap.operators.joins import lookup_join
from pinmap.operators.ranking import with_global_row_number
from pinmap.sources.scratch import materialize, materialize_with_stats

Point = tuple[float, float]
KMEANS_ATTEMPTS = 10
KMEANS_ITERATIONS = 300


def fit_kmeans_centres(
    incidents: DataFrame, bbox: BoundingBox, across: int, iterations: int
) -> DataFrame:
    """Run Lloyd's k-means on incidents in `bbox`, from a uniform `across` x `across` grid.

    MLlib does not accept initial centres, so each iteration is one aggregation over the distinct
    coordinates, returning one row per centre. Centres of empty clusters are left unchanged.
    """
    width = (bbox.x_max - bbox.x_min) / across
    height = (bbox.y_max - bbox.y_min) / across
    offsets = [index + 0.5 for index in range(across)]
    centres = [
        (bbox.x_min + i * width, bbox.y_min + j * height)
        for i in offsets
        for j in offsets
    ]
    # Non-nullable columns keep the generated distance method small enough for the JVM to compile.
    points = materialize(
        incidents.filter(bbox.holds()).groupBy("x", "y").count().fillna(0)
    )
    means = [expr(f"sum({axis} * count) / sum(count)") for axis in "xy"]
    for _ in range(iterations):
        for centre_no, x, y in (
            _group_by_nearest_centre(points, centres).agg(*means).collect()
        ):
            centres[centre_no] = x, y

    cluster_stats = _group_by_nearest_centre(points, centres).agg(
        F.sum("count").alias("incident_count"),
        expr("sum(sqrt(array_min(squares)) * count) / sum(count) AS mean_distance"),
    )
    rows = [(centre_no, *centre) for centre_no, centre in enumerate(centres)]
    centres_df = incidents.sparkSession.createDataFrame(
        rows, "centre_no int, x double, y double"
    )
    return centres_df.join(cluster_stats, "centre_no", "left").fillna(
        0, "incident_count"
    )


def cluster_offense_profiles(
    incidents: DataFrame, num_clusters: int = 5, min_incidents: int = 20, seed: int = 0
) -> DataFrame:
    """Cluster ZIP codes by their offense type distribution.

    Only ZIP codes with at least `min_incidents` incidents of a known type are included. Clusters
    are numbered in order of their smallest `zip_code`; `distance` is the Euclidean distance to
    the cluster's mean profile.
    """
    shares = materialize(
        compute_offense_type_shares(incidents).filter(
            col("area_count") >= min_incidents
        )
    )
    assignments = materialize(
        _fit_kmeans_with_retries(_profile_vectors(shares), num_clusters, seed)
    )
    clusters = assignments.groupBy("prediction").agg(
        F.min("zip_code").alias("first"), count("*").alias("size")
    )
    numbered = with_global_row_number(clusters, ["first"], "place").selectExpr(
        "*", "place - 1 AS group_no"
    )
    return _distances_to_mean(
        shares.join(assignments, "zip_code").join(numbered, "prediction")
    )


def _group_by_nearest_centre(
    points: DataFrame, centres: Sequence[Point]
) -> GroupedData:
    sq_distances = (
        f"(x - {x!r}D) * (x - {x!r}D) + (y - {y!r}D) * (y - {y!r}D)" for x, y in centres
    )
    with_distances = points.selectExpr(
        "*", f"array({', '.join(sq_distances)}) AS squares"
    )
    nearest = expr("int(array_position(squares, array_min(squares))) - 1")
    return with_distances.groupBy(nearest.alias("centre_no"))


def _profile_vectors(shares: DataFrame) -> DataFrame:
    """Build sparse `features` from each `zip_code`'s shares, sorted for seeded reproducibility."""
    offense_types = shares.select("primary_type").distinct()
    type_index = materialize_with_stats(
        with_global_row_number(offense_types, ["primary_type"], "slot")
    )
    profiles = materialize_with_stats(
        lookup_join(shares, type_index, ["primary_type"])
        .groupBy("zip_code")
        .agg(expr("sort_array(collect_list(struct(slot, share))) AS entries"))
        .orderBy("zip_code")
    )
    # Spark has no built-in function to construct a sparse vector, but it can parse one from JSON.
    size = type_index.rows + 1
    fields = (
        f"0 AS type, {size} AS size, entries.slot AS indices, entries.share AS values"
    )
    vector_json = expr(f"to_json(struct(struct({fields}) AS features))")
    vector = from_json(vector_json, StructType().add("features", VectorUDT()))[
        "features"
    ]
    return materialize(
        coalesce_for_training(profiles).select("zip_code", vector.alias("features"))
    )


def _fit_kmeans_with_retries(
    profiles: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    """Return `zip_code` and `prediction`, retrying with a new seed if any cluster is empty."""
    k = profiles.select("features").distinct().limit(num_clusters).count()
    if k < 2:
        return profiles.select("zip_code", lit(0).alias("prediction"))
    for attempt in range(KMEANS_ATTEMPTS):
        model = KMeans(
            k=k,
            seed=seed + attempt,
            initSteps=2 + attempt,
            tol=0.0,
            maxIter=KMEANS_ITERATIONS,
        ).fit(profiles)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(profiles).drop("features")
    raise RuntimeError(f"k-means did not fill {k} groups in {KMEANS_ATTEMPTS} attempts")


def _distances_to_mean(members: DataFrame) -> DataFrame:
    """Compute each ZIP code's Euclidean distance to its cluster mean.

    Starts from the mean's squared norm and corrects it for the offense types in that ZIP code.
    """
    means = members.groupBy("group_no", "primary_type").agg(
        expr("sum(share / size) AS mean")
    )
    squared_norms = means.groupBy("group_no").agg(
        expr("sum(mean * mean) AS squared_length")
    )
    return (
        members.join(means, ["group_no", "primary_type"])
        .groupBy("zip_code", col("area_count").alias("incident_count"), "group_no")
        .agg(expr("sum(share * (share - 2 * mean)) AS correction"))
        .join(squared_norms, "group_no")
        .withColumn("distance", expr("sqrt(greatest(squared_length + correction, 0))"))
        .select("zip_code", "incident_count", "group_no", "distance")
    )
