"""Incident versioning: find the updates that supersede stored records and what they change.

Versions are ordered by `updated_on`, with `change_id` as the tiebreaker. Nulls sort as oldest,
and records from the initial export have no `change_id`.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, max_by, struct

from pinmap.functions.columns import quoted
from pinmap.operators.joins import lookup_join
from pinmap.operators.ranking import with_row_number_and_lead
from pinmap.sources.scratch import materialize

ID = ["incident_id"]
VERSION_COLUMNS = ["updated_on", "change_id"]


def to_initial_versions(incidents: DataFrame) -> DataFrame:
    """Add a null `change_id` so the initial export matches the update schema."""
    return incidents.withColumn("change_id", lit(None).cast("long"))


def get_newer_versions(updates: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return each incident's latest update if it is new or supersedes the stored row.

    The stored row is attached as the `stored` struct. For small batches, the update ids are
    broadcast so the stored table is scanned without a shuffle.
    """
    version = struct(*VERSION_COLUMNS)
    latest_updates = updates.groupBy(ID).agg(
        max_by(struct("*"), version).alias("newest")
    )
    latest_updates = materialize(latest_updates.select("newest.*"))
    matched_df = lookup_join(
        stored_df, latest_updates.select(ID), ID, "semi"
    ).distinct()
    joined_df = latest_updates.join(
        matched_df.select(*ID, struct("*").alias("stored")), ID, "left"
    )
    stored_version = struct(*(f"stored.{name}" for name in VERSION_COLUMNS))
    return joined_df.filter(col("stored").isNull() | (version > stored_version))


def build_version_history(incidents: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of distinct versions, with `version_no` and validity intervals.

    `valid_until` is the next version's `valid_from`, so an incident's intervals have no overlaps
    or gaps. It is null for the version flagged `is_current`.
    """
    versions = materialize(
        to_initial_versions(incidents).unionByName(updates).distinct()
    )
    return with_row_number_and_lead(
        versions, "incident_id", VERSION_COLUMNS, "version_no", "following"
    ).selectExpr(
        *ID,
        "version_no",
        "change_id",
        "updated_on AS valid_from",
        "following.updated_on AS valid_until",
        "following IS NULL AS is_current",
        *(
            quoted(name)
            for name in incidents.columns
            if name not in ID + VERSION_COLUMNS
        ),
    )


def get_versions_as_of(
    incidents: DataFrame, updates: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each incident's version at wall-clock time `as_of`, including its `change_id`.

    A version is effective from its `updated_on` (inclusive), or from the beginning if that is
    null. Incidents that only have later versions are excluded.
    """
    cutoff = lit(as_of.isoformat()).cast("timestamp_ntz")
    versions = to_initial_versions(incidents).unionByName(updates)
    eligible_versions = versions.filter(
        col("updated_on").isNull() | (col("updated_on") <= cutoff)
    )
    latest_version = max_by(struct("*"), struct(*VERSION_COLUMNS)).alias("newest")
    return eligible_versions.groupBy(ID).agg(latest_version).select("newest.*")


def count_corrections_by_column(incidents: DataFrame, updates: DataFrame) -> DataFrame:
    """For each column, count incidents whose current value differs from the initial export.

    Of those, `filled_count` changed from null and `cleared_count` changed to null. The counts
    indicate how reliable each column is in a report based on the export alone.
    """

    def count_changes(name: str) -> Column:
        old = col("stored")[name]
        new = col(quoted(name))
        return struct(
            lit(name).alias("column_name"),
            count_if(~old.eqNullSafe(new)).alias("changed_count"),
            count_if(old.isNull() & new.isNotNull()).alias("filled_count"),
            count_if(old.isNotNull() & new.isNull()).alias("cleared_count"),
        )

    change_counts = [
        count_changes(name)
        for name in incidents.columns
        if name not in ID + VERSION_COLUMNS
    ]
    updated_df = get_newer_versions(updates, to_initial_versions(incidents)).filter(
        "stored IS NOT NULL"
    )
    return updated_df.agg(array(*change_counts).alias("tallies")).select(
        inline("tallies")
    )
