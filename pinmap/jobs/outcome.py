"""The result type returned by jobs."""

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Outcome:
    """A job's output table (as stored, if written), optional preview and summary metrics."""

    table: DataFrame
    preview: DataFrame | None = None
    figures: dict[str, Any] = field(default_factory=dict)
