"""Small helpers for writing column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, explode, lit

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, or return a `Column` unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote and escape a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive `select` or `withColumn` expression so downstream filters reuse its result.

    Catalyst pushes a filter below a projection by inlining the projected expression into every
    comparison. It cannot push one below a generator, so the value is computed once per row.
    """
    return explode(array(value))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0, e.g. in a count after an outer join or an empty sum."""
    return coalesce(column(value), lit(0))
