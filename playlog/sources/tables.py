"""Scans of stored Parquet tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Raw input tables of the pipeline.
RAW_TABLES = ("feed_items", "play_batches", "export_files", "track_docs",
              "track_catalog", "sync_cursors")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str, **options) -> DataFrame:
    """The Parquet files below ``path``, or no rows if nothing was ever written there."""
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_tables(spark: SparkSession, folder: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    """``{name: DataFrame}`` for the ``<folder>/<name>.parquet`` tables."""
    base = folder.rstrip("/")
    return {name: read_table(spark, f"{base}/{name}.parquet") for name in names}


def spread_objects(objects: DataFrame, key: str) -> DataFrame:
    """Spread raw objects over at least as many tasks as the cluster has cores.

    Object bodies are parsed one per row, so a listing whose rows arrive in fewer
    partitions than cores would parse serially.  Only then are rows
    hash-partitioned by ``key``; a large listing already has enough splits and is
    left untouched, with no shuffle.
    """
    cores, splits = objects.sparkSession.sparkContext.defaultParallelism, objects.rdd.getNumPartitions()
    if splits >= cores and (not objects.inputFiles() or _is_even(objects, cores)):
        return objects
    return objects.repartition(max(cores, splits), key)


def _is_even(stored: DataFrame, cores: int) -> bool:
    """Whether no task gets more than twice a core's share of the rows.

    A file is cut into splits by its size, but all rows of a row group go to one of
    them, so most splits of a file with few row groups are empty.  Counting reads no bodies.
    """
    rows = stored.groupBy(F.spark_partition_id()).count().agg(F.max("count").alias("most"), F.sum("count").alias("all")).first()
    return not rows["all"] or rows["most"] * cores <= 2 * rows["all"]
