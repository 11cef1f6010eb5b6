"""Pieces the corpus operators share: word rules, stored tables, value binding."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.session import scratch_dir

#: A word is a run of characters other than the six ASCII white-space ones.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows and bytes per batch handed to Python workers, so that a batch of long texts or large groups stays small.
BATCH_ROWS, BATCH_BYTES = 500, 4 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder, with batches sized for long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then neither recompute it nor depend on executors staying
    alive, and the planner knows its true size when it picks a join.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` evaluated once per row however often it is used."""
    return F.transform(F.array(value), body)[0]


def unused_name(name: str, docs: DataFrame) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def empty_if_null(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


_kept: dict[Hashable, Any] = {}


def keep_in_worker(key: Hashable, make: Callable[[], Any]) -> Any:
    """An object that the Python worker keeps for its next tasks, made on first use.

    Spark hands its workers on from one operator to the next, so each keeps one object
    at a time: a new one takes the place of the last.
    """
    if key not in _kept:
        free_worker()
        _kept[key] = make()
    return _kept[key]


def free_worker() -> None:
    """Give back what an earlier operator left in this Python worker."""
    _kept.clear()
    pa.default_memory_pool().release_unused()
