"""Several stored tables that change together.

Each refresh writes its tables into a folder of its own.  A pointer, written last and in
one file, makes that folder the current one.  Until then readers find the earlier
tables, so a refresh that fails changes nothing and can simply run again.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.sources.tables import read_or_empty

_POINTER = "version string"


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """A fresh folder for the next tables of ``folder``; it becomes current when the block ends without an error."""
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"  # sorts by time
    yield f"{folder}/versions/{version}"
    spark.createDataFrame([(version,)], _POINTER).coalesce(1).write.mode("append").parquet(f"{folder}/current")


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The folder of the current tables; None before the first refresh."""
    newest = read_or_empty(spark, f"{folder}/current", _POINTER).agg(F.max("version")).first()[0]
    return newest and f"{folder}/versions/{newest}"


def read_current_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """A table of the last complete refresh; no rows before the first one.

    The result keeps to the version it was opened on, also while a refresh is published.
    """
    version = current_version(spark, folder)
    return read_or_empty(spark, f"{version}/{name}", schema) if version else spark.createDataFrame([], schema)
