"""Shared pieces of the end-to-end jobs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from playlog.session import configure
from playlog.sources import read_tables

#: The moment the raw tables were captured.  Syncs run "now" at this instant,
#: and loads that stamp their output use it so reruns give identical rows.
SNAPSHOT_TIME = datetime(2025, 1, 17, 20, 0, 0, tzinfo=timezone.utc)


def raw_inputs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Configure the session and open the raw tables in ``tables_dir``."""
    configure(spark)
    return read_tables(spark, tables_dir)


def spill(df: DataFrame) -> DataFrame:
    """Keep a DataFrame that several writes consume on executor disks for the job."""
    return df.persist(StorageLevel.DISK_ONLY)
