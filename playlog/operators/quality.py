"""Data tests that report and never filter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Timeline columns that must be filled.
TIMELINE_NOT_NULL = ("played_at", "track_name", "artist_name")


def check_not_null(df: DataFrame, columns: Sequence[str] = TIMELINE_NOT_NULL) -> DataFrame:
    """One row per tested column: ``column_name, failures, passed``.

    All columns are counted in one aggregation pass; '' is not NULL.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
    rows = counts.unpivot([], list(columns), "column_name", "failures")
    return rows.select("column_name", F.col("failures").cast("long").alias("failures"),
                       (F.col("failures") == 0).alias("passed"))
