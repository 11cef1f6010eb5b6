"""Stored Parquet tables with declared column types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, cast to their declared types.

    Raises ``ValueError`` when a column is missing, before anything is written.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def replace_table(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Full refresh: the table at ``path`` afterwards holds exactly ``df``'s rows.

    Input is validated first; an empty input leaves an empty table that still
    carries the typed columns.
    """
    conform(df, schema).write.mode("overwrite").parquet(path)


def append_rows(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Append ``df`` to the table, matching columns by name and casting to the table's types."""
    conform(df, schema).write.mode("append").parquet(path)


def write_clustered(df: DataFrame, path: str, by: Sequence[str], schema: T.StructType,
                    files: int | None = None) -> None:
    """Replace the table with rows range-partitioned and sorted on ``by``.

    Each file holds one sorted key range and ranges do not overlap, so Parquet
    min/max statistics let a lookup on ``by`` skip whole files and row groups.
    """
    data = conform(df, schema)
    cols = [F.col(c) for c in by]
    # Without an explicit count the range shuffle uses spark.sql.shuffle.partitions,
    # and adaptive execution merges neighbouring ranges that come out small.
    ranged = data.repartitionByRange(files, *cols) if files else data.repartitionByRange(*cols)
    ranged.sortWithinPartitions(*cols).write.mode("overwrite").parquet(path)
