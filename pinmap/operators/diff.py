"""Two-way comparison of DataFrames in a single shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from pinmap.functions.columns import quoted


def count_differences(
    left: DataFrame, right: DataFrame, left_count_col: str, right_count_col: str
) -> DataFrame:
    """Return each distinct row whose count differs between the inputs, with both counts.

    Columns are matched by name. Null equals null and NaN equals NaN. Duplicates are partially
    aggregated within each task, so a heavily duplicated row does not skew the shuffle.
    """
    combined = left.selectExpr("*", "true AS _left")
    combined = combined.unionByName(right.selectExpr("*", "false AS _left"))
    counts = combined.groupBy(*map(quoted, left.columns)).agg(
        count_if("_left").alias(left_count_col),
        count_if(~col("_left")).alias(right_count_col),
    )
    return counts.filter(col(left_count_col) != col(right_count_col))


def set_differences(
    left: DataFrame,
    right: DataFrame,
    left_name: str = "left",
    right_name: str = "right",
) -> DataFrame:
    """Return the distinct rows found in only one input, with that input's name as `side`."""
    counts = count_differences(left, right, "_in_left", "_in_right")
    side = when(col("_in_left") > 0, left_name).otherwise(right_name).alias("side")
    return counts.filter("least(_in_left, _in_right) = 0").select(
        side, *map(quoted, left.columns)
    )
