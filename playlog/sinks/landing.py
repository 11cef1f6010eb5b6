"""A landing zone of raw objects.

Each object is one row (key, owner, upload time, body text and any extra columns).  A
landing writes all its objects into shared Parquet files, whose number depends on their
bytes, under ``objects/landing=<id>``.  Ids sort by time.  An object landed again under
the same key replaces the earlier one when the zone is read, as in an object store.
Spark publishes a write only when the whole job succeeds, so a failed landing leaves
nothing.

Small objects can be merged later (:func:`merge_landed_objects`).  The merged contents of
the zone lie under ``merged/version=<id>``, and a one-row manifest, written last, says
which landings they stand for.  Readers follow the newest manifest.  Files of earlier
landings stay, for streams that still have to read them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.schemas import OBJECTS
from playlog.sources.tables import read_or_empty

KEY, LANDING, VERSION = "object_key", "landing", "version"
#: On merged objects: the keys of the objects whose content they hold.
HOLDS = "holds"
#: In place of a landing: objects carried over by a merge come before all landings, merged keys behind them.
_CARRIED, _HELD = "", "held"
_MANIFEST = "version string, landings array<string>"


def _new_id() -> str:
    return f"at-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def landed_files(path: str) -> str:
    """The folder below a zone in which landings appear, for streams that follow them."""
    return f"{path}/objects"


def land_objects(objects: DataFrame, path: str, grouped: bool = False) -> None:
    """Write ``objects`` (one row per object, ``object_key`` unique) into the zone at ``path``.

    Objects already there under other keys stay as they are.  ``grouped`` says that the
    objects come straight out of a grouping, whose shuffle has sized the files already.
    """
    (objects if grouped else objects.hint("rebalance")).write.parquet(f"{landed_files(path)}/{LANDING}={_new_id()}")


def _repeated(names: DataFrame) -> DataFrame:
    """Keys that landed more than once, with the ``latest`` landing of each."""
    return names.groupBy(KEY).agg(F.max(LANDING).alias("latest"), F.min(LANDING).alias("first")).where("latest > first").select(KEY, "latest")


def _contents(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame, list[str]]:
    """The zone's present objects with ``holds``; all landings not merged yet; the names of the merged ones."""
    key, landing, held_keys = (T.StructField(KEY, T.StringType()), T.StructField(LANDING, T.StringType()), T.StructField(HOLDS, T.ArrayType(T.StringType())))
    fields = [f for f in schema.fields if f.name not in (KEY, LANDING)]
    manifest = read_or_empty(spark, f"{path}/manifests", _MANIFEST).orderBy(F.desc(VERSION)).first()
    merged_landings = manifest["landings"] if manifest else []
    landed = read_or_empty(spark, landed_files(path), T.StructType([key, *fields, landing])).where(~F.col(LANDING).isin(merged_landings))
    everything, names = landed.withColumn(HOLDS, F.lit(None).cast(held_keys.dataType)), landed.select(KEY, LANDING)
    if manifest:
        merged = read_or_empty(spark, f"{path}/merged/{VERSION}={manifest[VERSION]}", T.StructType([key, *fields, held_keys]))
        # What a merged object holds has landed, and landing it once more adds nothing.
        names = (names.unionByName(merged.select(F.explode(HOLDS).alias(KEY), F.lit(_HELD).alias(LANDING)))
                 .unionByName(merged.select(KEY, F.lit(_CARRIED).alias(LANDING))))
        everything = everything.unionByName(merged.withColumn(LANDING, F.lit(_CARRIED)))
    # Only keys are grouped here, and hardly any lands twice, so bodies are rarely moved.
    if not _repeated(names).isEmpty():
        # A rerun replaces whole landings as a rule; their files are not read at all.
        latest = names.groupBy(KEY).agg(F.max(LANDING).alias(LANDING)).select(LANDING).distinct()
        in_use = F.col(LANDING).isin([r[LANDING] for r in latest.collect()])
        everything, repeated = everything.where(in_use), _repeated(names.where(in_use))
        if not repeated.isEmpty():
            everything = everything.join(repeated, KEY, "left").where(F.col("latest").isNull() | (F.col(LANDING) == F.col("latest")))
    return everything.select(KEY, *[f.name for f in fields], HOLDS), landed, merged_landings


def read_landed_objects(spark: SparkSession, path: str, schema: T.StructType = OBJECTS) -> DataFrame:
    """The objects of the zone at ``path``; an empty listing if nothing was landed yet."""
    return _contents(spark, path, schema)[0].select(*[f.name for f in schema.fields])


def merge_landed_objects(spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], schema: T.StructType = OBJECTS) -> None:
    """Replace the zone's contents by ``merge(contents)``, all at once.

    ``merge`` gets the present objects with a column ``holds`` (null, or the keys merged
    into an object before) and returns them with some of them merged and ``holds`` set.  The new
    contents are complete before the manifest makes them count, so a merge that fails
    half-way changes nothing and can simply run again.
    """
    contents, landed, merged_before = _contents(spark, path, schema)
    landings = [r[LANDING] for r in landed.select(LANDING).distinct().collect()]  # one per landing, not per object
    version = _new_id()
    merge(contents).hint("rebalance").write.parquet(f"{path}/merged/{VERSION}={version}")
    spark.createDataFrame([(version, merged_before + landings)], _MANIFEST).coalesce(1).write.mode("append").parquet(f"{path}/manifests")
