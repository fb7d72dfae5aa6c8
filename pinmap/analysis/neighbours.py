"""Spatial and temporal proximity analyses between incidents, and between incidents and posts.

Distances are in planar degrees and thresholds are inclusive. Duplicate rows are counted once.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    isnull,
    lit,
)

from pinmap.analysis.records import (
    filter_dated_incidents,
    filter_dated_posts,
    get_located_posts,
)
from pinmap.functions.columns import zero_if_null
from pinmap.functions.grid import BOX_COLUMNS
from pinmap.functions.parsing import is_finite
from pinmap.functions.periods import (
    SECONDS_PER_HOUR,
    to_epoch_seconds,
    from_epoch_seconds,
)
from pinmap.operators.components import with_component
from pinmap.operators.event_counts import count_events_within
from pinmap.operators.joins import lookup_join, salted_join
from pinmap.operators.nearest import nearest_points
from pinmap.operators.proximity import (
    JoinFn,
    RadiusQuery,
    make_summariser,
    search_within,
    clique_cell,
)
from pinmap.sources.scratch import (
    compact_partitions,
    materialize,
    materialize_with_stats,
)

ID_SPLIT_BASE = 2**32


def find_near_repeats(incidents: DataFrame, radius: float, hours: int) -> DataFrame:
    """Find incidents strictly later than another of the same type within `radius` and `hours`.

    Each row has the number of such prior incidents, plus the id of and time gap to the latest.
    """
    window_seconds = hours * SECONDS_PER_HOUR
    events = _materialize_distinct_events(incidents.filter("primary_type IS NOT NULL"))
    probes = events.selectExpr(
        "incident_id", "primary_type", "x", "y", f"second - {window_seconds} AS since"
    )
    prior_events = events.withColumnRenamed("incident_id", "event_id")
    # min() over a struct would force a sort-based aggregation of all matches. Pack the gap and
    # the id's low 32 bits into one long, so only the few distinct high halves compare as structs.
    packed = f"(since + {window_seconds} - last_second) * {ID_SPLIT_BASE} + pmod(last_id, {ID_SPLIT_BASE})"
    latest = f"min(struct(packed DIV {ID_SPLIT_BASE} AS gap, high + packed % {ID_SPLIT_BASE} AS id)) AS latest"
    return (
        count_events_within(
            probes, prior_events, radius, window_seconds, ["primary_type"]
        )
        .groupBy(
            "incident_id", expr(f"last_id - pmod(last_id, {ID_SPLIT_BASE}) AS high")
        )
        .agg(F.sum("matches").alias("matches"), expr(f"min({packed}) AS packed"))
        .groupBy("incident_id")
        .agg(F.sum("matches").alias("forerunner_count"), expr(latest))
        .selectExpr(
            "* EXCEPT (latest)", "latest.id AS latest_id", "latest.gap AS gap_seconds"
        )
    )


def count_incidents_followed_by_posts(
    incidents: DataFrame, posts: DataFrame, radius: float, hours: int
) -> DataFrame:
    """Count incidents followed by a post within `radius` and `hours`, per offense type."""
    probes = _materialize_distinct_events(incidents).withColumnRenamed(
        "second", "since"
    )
    events = filter_dated_posts(get_located_posts(posts)).filter(is_finite("x", "y"))
    events = events.select(
        "post_id", "x", "y", to_epoch_seconds("post_time").alias("second")
    )
    events = events.withColumnRenamed("post_id", "event_id").distinct()
    events, window_seconds = (
        materialize_with_stats(events, first=F.min("second"), last=F.max("second")),
        hours * SECONDS_PER_HOUR,
    )
    min_time, max_time = (
        lit(events.statistics[stat]).cast("long") for stat in ("first", "last")
    )
    candidates = probes.filter(
        col("since").between(min_time - window_seconds, max_time)
    )
    pair_counts = (
        count_events_within(candidates, events.frame, radius, window_seconds + 1)
        .groupBy("incident_id", "primary_type")
        .agg(F.sum("matches").alias("pairs"))
    )
    combined = pair_counts.unionByName(probes, allowMissingColumns=True)
    return combined.groupBy("primary_type").agg(
        count_if(col("pairs").isNull()).alias("incident_count"),
        count("pairs").alias("followed_count"),
        zero_if_null(F.sum("pairs")).alias("pair_count"),
    )


def find_nearest_incidents(
    incidents: DataFrame, requests: DataFrame, k: int
) -> DataFrame:
    """Find the `k` incidents nearest to the centre of each request's bounding box."""
    centres = requests.filter(is_finite(*BOX_COLUMNS)).selectExpr(
        "request_id", "(x_min + x_max) / 2 AS x", "(y_min + y_max) / 2 AS y"
    )
    nearest = nearest_points(centres, incidents, "request_id", "incident_id", k)
    return nearest.select("request_id", "distance_rank", "incident_id", "distance")


def cluster_by_density(
    incidents: DataFrame, radius: float, at_least: int, one_in: int
) -> DataFrame:
    """Cluster incidents with DBSCAN, processing each distinct address once.

    A `core` incident has at least `max(at_least, total / one_in)` incidents within `radius`.
    A cluster's id is its minimum core incident id. A `border` incident takes the minimum cluster
    id within `radius`, and all other incidents are `noise`.
    """
    points = (
        incidents.filter(is_finite("x", "y")).select("incident_id", "x", "y").distinct()
    )
    points = materialize_with_stats(points)
    addresses = points.frame.groupBy("x", "y").agg(
        F.min("incident_id").alias("address"), count("*").alias("weight")
    )
    addresses = materialize(addresses)
    min_points = max(at_least, math.ceil(points.rows / one_in))
    assignments = _cluster_addresses(
        addresses, _find_core_addresses(addresses, radius, min_points), radius
    )
    point_kind = "CASE WHEN is_core THEN 'core' WHEN cluster_id IS NULL THEN 'noise' ELSE 'border' END"
    labelled = lookup_join(points.frame, assignments, ["x", "y"])
    return labelled.selectExpr(
        "incident_id", f"{point_kind} AS point_kind", "cluster_id"
    )


def series(incidents: DataFrame, radius: float, hours: int) -> DataFrame:
    """Find series: connected components of same-type incidents within `radius` and `hours`.

    A series is identified by its minimum incident id. Incidents that share a type, clique cell
    and time slot of `hours` are all connected, so they collapse into one graph node (`knot`).
    Two addresses within `radius` are linked if they have incidents in the same slot, or if the
    last incident of one slot is within `hours` of the first incident of the next.

    Nodes, links and series grow faster than incidents as density rises, so none is broadcast.
    """
    window_seconds = hours * SECONDS_PER_HOUR
    address_keys = ["primary_type", "slot", "x", "y", "knot"]
    events = _with_spacetime_groups(
        _select_timed_points(incidents.filter("primary_type IS NOT NULL")),
        radius,
        window_seconds,
    )
    # Most rows are singleton nodes. Only the others can be duplicates or share an address.
    singletons = events.filter("is_alone")
    non_singletons = events.filter("NOT is_alone")

    first_events = non_singletons.groupBy(address_keys).agg(
        F.min("second").alias("second")
    )
    probes = (
        first_events.unionByName(singletons.select(*address_keys, "second"))
        .selectExpr(
            "* EXCEPT (knot, second)",
            "knot AS seeker",
            f"second - {window_seconds} AS since",
        )
        .withColumn("slot", expr("explode(array(slot, slot - 1))"))
    )
    neighbour_query = RadiusQuery(
        make_summariser(F.min("knot").alias("knot"), F.max("second").alias("latest")),
        answer=lambda matches: matches.select("seeker", "knot").distinct(),
        relevant="latest >= since AND seeker != knot",
        narrow=partial(_filter_unlinked, join=salted_join),
    )
    join_keys = ["primary_type", "slot"]
    links = search_within(
        probes, events, radius, neighbour_query, join_keys, join=salted_join
    )
    members = (
        non_singletons.distinct()
        .unionByName(singletons)
        .select("incident_id", "second", "knot")
    )
    members = with_component(members, "knot", links).withColumnRenamed(
        "component", "series_id"
    )
    members = materialize(members.drop("knot"))
    series_stats = members.groupBy("series_id").agg(
        count("*").alias("series_size"),
        from_epoch_seconds(F.min("second")).alias("first_time"),
        from_epoch_seconds(F.max("second")).alias("last_time"),
    )
    joined = salted_join(members, series_stats.filter("series_size > 1"), ["series_id"])
    return joined.select(
        "incident_id", "series_id", "series_size", "first_time", "last_time"
    )


def _materialize_distinct_events(incidents: DataFrame) -> DataFrame:
    return materialize(_select_timed_points(incidents).distinct())


def _select_timed_points(incidents: DataFrame) -> DataFrame:
    epoch_seconds = to_epoch_seconds("incident_time").alias("second")
    valid_incidents = filter_dated_incidents(incidents.filter(is_finite("x", "y")))
    return valid_incidents.select(
        "incident_id", "primary_type", "x", "y", epoch_seconds
    )


def _with_spacetime_groups(
    events: DataFrame, radius: float, window_seconds: int
) -> DataFrame:
    """Add the time `slot`, the group's minimum id (`knot`) and a singleton flag (`is_alone`)."""
    group_keys = ["primary_type", "slot", "cell"]
    slot = floor(col("second") / window_seconds)
    events = events.withColumns({"slot": slot, "cell": clique_cell(radius)})
    groups = events.groupBy(group_keys).agg(
        F.min("incident_id").alias("knot"), count("*").alias("count")
    )
    multi_row_groups = materialize(compact_partitions(groups.filter("count > 1")))
    labelled = salted_join(
        events, multi_row_groups, group_keys, "left", key_counts=multi_row_groups
    ).withColumns(
        {"knot": coalesce("knot", "incident_id"), "is_alone": isnull("count")}
    )
    return materialize(labelled.drop("cell", "count"))


def _find_core_addresses(
    addresses: DataFrame, radius: float, min_points: int
) -> DataFrame:
    """Find addresses with at least `min_points` incidents within `radius`.

    Counting stops early for an address once its lower and upper bounds determine the result.
    """

    probes = addresses.drop("weight")

    def sum_neighbour_counts(matches: DataFrame) -> DataFrame:
        return matches.groupBy(probes.columns).agg(F.sum("nearby").alias("nearby"))

    def filter_unresolved(totals: DataFrame, undecided: DataFrame) -> DataFrame:
        confirmed = totals.selectExpr("address", "nearby AS least", "nearby AS most")
        bounds = confirmed.union(
            undecided.selectExpr("address", "0", "nearby")
        ).groupBy("address")
        statuses = bounds.agg(
            expr(f"sum(least) < {min_points} AND sum(most) >= {min_points} AS open")
        )
        return lookup_join(undecided, statuses.filter("open"), ["address"], "semi")

    count_query = RadiusQuery(
        make_summariser(F.sum("weight").alias("nearby")),
        sum_neighbour_counts,
        narrow=filter_unresolved,
    )
    totals = search_within(probes, addresses, radius, count_query)
    return totals.filter(col("nearby") >= min_points).drop("nearby")


def _cluster_addresses(
    addresses: DataFrame, cores: DataFrame, radius: float
) -> DataFrame:
    """Return `x`, `y`, `is_core` and `cluster_id` for every address.

    Core addresses in the same clique cell are all within `radius` of each other, so they collapse
    into one graph node (`knot`). This keeps the graph small regardless of density.
    """
    cores = materialize(cores.withColumn("cell", clique_cell(radius)))
    nodes = cores.groupBy("cell").agg(F.min("address").alias("knot"))
    cores = lookup_join(cores, nodes, ["cell"]).drop("cell")

    # Probes are keyed by node id for core addresses and by address id for all others.
    probes = addresses.join(
        cores.select("address", "knot"), "address", "left"
    ).selectExpr(
        "x", "y", "coalesce(knot, address) AS seeker", "knot IS NOT NULL AS is_core"
    )
    probes = materialize(probes)
    neighbour_query = RadiusQuery(
        make_summariser(F.min("knot").alias("knot")),
        answer=lambda matches: matches.select("seeker", "is_core", "knot").distinct(),
        narrow=_filter_unlinked,
    )
    links = materialize(search_within(probes, cores, radius, neighbour_query))
    clusters = (
        with_component(links, "knot", links.filter("is_core").select("seeker", "knot"))
        .groupBy("seeker")
        .agg(F.min("component").alias("cluster_id"))
    )
    return lookup_join(probes, clusters, ["seeker"], "left").drop("seeker")


def _filter_unlinked(
    links: DataFrame, undecided: DataFrame, join: JoinFn = lookup_join
) -> DataFrame:
    """Drop candidate (`seeker`, `knot`) pairs that are already linked, as one link is enough."""
    return join(undecided, links, ["seeker", "knot"], "anti")
