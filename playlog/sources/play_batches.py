"""Landed raw play batch objects: ``{"items": [...]}`` envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.sources.tables import spread_objects

from playlog.schemas import PLAY_BATCH


def play_batch_objects(objects: DataFrame) -> DataFrame:
    """The objects a play load reads: keys ending in ``.json``, case-sensitive.

    Base names starting with ``_`` are read too; ``.JSON``, ``.json.tmp`` and
    other names are not.
    """
    return objects.where(F.col("object_key").endswith(".json"))


def read_play_batches(objects: DataFrame) -> DataFrame:
    """One row per read object, with its parsed ``items`` array.

    ``valid`` is true when the body is a JSON object whose ``items`` is an
    array; ``items`` and ``n_items`` are NULL otherwise.  Truncated or
    non-object bodies therefore show up as invalid rows, never as errors.
    """
    parsed = spread_objects(play_batch_objects(objects), "object_key").withColumn(
        "items", F.from_json(F.col("body"), PLAY_BATCH).getField("items"))
    return parsed.select(
        "object_key", "listener_id", "last_modified",
        F.col("items").isNotNull().alias("valid"),
        F.size("items").cast("int").alias("n_items"),
        "items",
    ).withColumn("n_items", F.when(F.col("valid"), F.col("n_items")))
