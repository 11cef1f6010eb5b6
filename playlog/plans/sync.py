"""Cursor-based sync of the play feed into landed raw batch objects.

A sync pulls each listener's visible feed plays between its saved cursor and
``now``, keeps whole 50-item pages newest first within a soft byte cap, lands
one ``{"items": [...]}`` object per listener, and only then saves the new
cursors.  Object names carry both ends of the synced range, so a sync never
overwrites an earlier batch, and a rerun after a failed landing recomputes
the same names and replaces whatever it wrote before.  Finally the
recent-plays table is rebuilt from every landed object.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.functions import encode_json, from_epoch_ms, play_batch_key
from playlog.operators.cursor import (
    MAX_BATCH_BYTES, PAGE_SIZE, epoch_ms, feed_item, number_pages, since_bound, split_by_budget, sync_since, take_within_budget,
    visible_feed,
)
from playlog.operators.loads import load_recent_plays
from playlog.plans.common import SNAPSHOT_TIME, raw_inputs, spill
from playlog.plans.loads import load_recent_plays_job
from playlog.schemas import OBJECTS
from playlog.session import scratch_dir
from playlog.sinks import land_objects, read_landed_objects

#: A landed batch object with the range it covers and what it holds.
BATCH_OBJECTS = T.StructType(OBJECTS.fields + [
    T.StructField("run_id", T.StringType()),
    T.StructField("since_ms", T.LongType()),
    T.StructField("until_ms", T.LongType()),
    T.StructField("n_items", T.LongType()),
    T.StructField("oldest_ms", T.LongType()),
    T.StructField("newest_ms", T.LongType()),
])

#: Saved sync state per listener.  ``drain_until_ms``, ``drain_skip`` and
#: ``pending_cursor_ms`` are set while a range cut short by the byte cap is still
#: being drained: the oldest taken instant, how many of its plays were taken, and
#: the cursor to save once nothing older is left.
CURSORS = T.StructType([
    T.StructField("listener_id", T.LongType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("cursor_ms", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("drain_until_ms", T.LongType()),
    T.StructField("drain_skip", T.LongType()),
    T.StructField("pending_cursor_ms", T.LongType()),
])

Lander = Callable[[DataFrame, str], None]


def with_state_columns(cursors: DataFrame) -> DataFrame:
    """Saved cursors in the ``CURSORS`` layout, adding empty drain columns if absent."""
    cols = []
    for f in CURSORS.fields:
        c = F.col(f.name) if f.name in cursors.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return cursors.select(*cols)


def batch_range(feed: DataFrame, state: DataFrame, now: datetime, restart: bool) -> DataFrame:
    """Visible feed rows of each listener with ``since < played_ms < until``.

    ``until`` is ``now``.  While a cut range is being drained it is the oldest
    taken instant, whose rows are included, and ``skip_rows`` says how many of
    them were taken already.  A restart ignores a drain in progress.
    """
    now_ms = F.lit(epoch_ms(now)).cast("long")
    nothing = F.lit(None).cast("long")
    bounds = state.select(
        "listener_id", sync_since(state, restart).alias("since_ms"),
        (now_ms if restart else F.coalesce(F.col("drain_until_ms"), now_ms)).alias("until_ms"),
        (nothing if restart else F.col("drain_skip")).alias("skip_rows"))
    return (visible_feed(feed.where(since_bound(state, restart)), now).where(F.col("played_ms") < now_ms)
            .join(bounds, "listener_id")
            .where((F.col("played_ms") > F.col("since_ms"))
                   & ((F.col("played_ms") < F.col("until_ms"))
                      | (F.col("skip_rows").isNotNull() & (F.col("played_ms") == F.col("until_ms"))))))


def envelope(item_json: Column, order: Column) -> Column:
    """``{"items": [...]}`` from collected items, ordered by ``order`` descending, then by the item."""
    items = F.sort_array(F.collect_list(F.struct(order.alias("k"), item_json.alias("j"))), asc=False)
    return F.concat(F.lit('{"items": ['), F.array_join(F.transform(items, lambda x: x["j"]), ", "),
                    F.lit("]}"))


def batch_objects(taken: DataFrame, now: datetime, run_id: str, *more: Column) -> DataFrame:
    """One landed object per listener (and ``batch``, if there are several) from its taken items, items newest first.

    The object is bounded by the batch byte cap, so it fits in one task.  The
    name of an object that continues a cut range also tells where it continues,
    so that no two of them share a name.  ``more`` aggregates are added as columns.
    """
    skip = F.first("skip_rows") if "skip_rows" in taken.columns else F.lit(None)
    grouped = taken.groupBy("listener_id", *[c for c in taken.columns if c == "batch"]).agg(
        F.first("since_ms").alias("since_ms"), F.first("until_ms").alias("until_ms"),
        skip.cast("long").alias("_skip"),
        F.count(F.lit(1)).alias("n_items"), F.min("played_ms").alias("oldest_ms"),
        F.max("played_ms").alias("newest_ms"), envelope(F.col("item_json"), F.col("played_ms")).alias("body"),
        *more)
    key = play_batch_key(F.col("listener_id"), from_epoch_ms(F.col("since_ms")),
                         from_epoch_ms(F.col("until_ms")))
    continued = F.concat(F.regexp_replace(key, r"\.json$", ""), F.lit("_from_"), F.col("until_ms").cast("string"),
                         F.lit("_"), F.col("_skip").cast("string"), F.lit(".json"))
    return grouped.withColumns({
        "object_key": F.coalesce(continued, key), "last_modified": F.lit(now).cast("timestamp"),
        "run_id": F.lit(run_id)}).drop("_skip")


def sync_run(feed: DataFrame, state: DataFrame, landing: str, now: datetime, restart: bool = False,
             max_bytes: int = MAX_BATCH_BYTES, page_size: int = PAGE_SIZE,
             land: Lander = land_objects, drain: bool = False) -> DataFrame:
    """Land one capped batch per listener; return what landed, with ``cut`` per object.

    ``cut`` is true when an object leaves older rows of the range untaken, and
    ``tied`` counts the taken rows of the oldest taken instant.  The run's
    objects are spilled to executor disk while they are landed and summarised,
    so the summary (one row per landed object) describes exactly what landed
    and the feed is scanned once.  With ``drain`` the batches that follow a cut
    one land too, each as an object of its own, so a long backlog takes no more
    passes over the feed than a short one.
    """
    items = batch_range(feed, state, now, restart)
    if drain:
        items = spill(number_pages(items, page_size).drop("track", "played_at", "played_ts", "available_at"))
        taken = split_by_budget(items, max_bytes)
    else:
        taken = take_within_budget(items, max_bytes, page_size)
    objects = spill(batch_objects(taken, now, uuid.uuid4().hex, (~F.bool_or("is_last")).alias("cut"),
                                  F.max_by("tie_position", "position").cast("long").alias("tied")))
    try:
        land(objects.select(*[f.name for f in BATCH_OBJECTS.fields]), landing)
        summary = spill(objects.drop("body"))
        summary.count()
    finally:
        objects.unpersist()
        if drain:
            items.unpersist()
    return summary


def advance_state(state: DataFrame, landed: DataFrame, now: datetime, restart: bool = False) -> DataFrame:
    """Saved state after a run.

    A finished range moves the cursor to its newest play.  A cut range remembers
    where it stopped and waits to move the cursor; after a restart it goes on
    down to the fixed start.  A drain that finds no more rows is finished too.
    """
    run = landed.groupBy("listener_id").agg(
        F.bool_and("cut").alias("cut"), F.min_by("tied", F.struct("oldest_ms", -F.col("tied"))).alias("tied"),
        F.min("oldest_ms").alias("oldest_ms"), F.max("newest_ms").alias("newest_ms"))
    j = state.join(run, "listener_id", "left")
    synced = F.col("newest_ms").isNotNull()
    cut = synced & F.col("cut")
    pending = F.lit(None).cast("long") if restart else F.col("pending_cursor_ms")
    target = F.coalesce(pending, F.col("newest_ms"), F.col("cursor_ms"))
    while_cut = F.lit(None).cast("long") if restart else F.col("cursor_ms")
    return j.select(
        "listener_id", "start_ms",
        F.when(cut, while_cut).otherwise(target).alias("cursor_ms"),
        F.when(synced, F.lit(now).cast("timestamp")).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(cut, F.col("oldest_ms")).alias("drain_until_ms"),
        F.when(cut, F.col("tied")).alias("drain_skip"),
        F.when(cut, target).alias("pending_cursor_ms"),
    )


def save_state(state: DataFrame, path: str) -> DataFrame:
    """Write a new version of the cursor table and return it read back."""
    state.select(*[F.col(f.name).cast(f.dataType) for f in CURSORS.fields]).write.mode(
        "overwrite").parquet(path)
    return state.sparkSession.read.parquet(path)


def rebuild_recent_plays(spark: SparkSession, existing: DataFrame | None, landing: str,
                         target: str, quarantine: str) -> None:
    """Rebuild recent plays from every landed object (given listing plus landing zone)."""
    landed = read_landed_objects(spark, landing)
    objects = landed if existing is None else existing.select(*landed.columns).unionByName(landed)
    load_recent_plays_job(objects, target, quarantine)


def sync_recent_plays(feed: DataFrame, cursors: DataFrame, landing: str, state_dir: str,
                      now: datetime, restart: bool = False, max_bytes: int = MAX_BATCH_BYTES,
                      page_size: int = PAGE_SIZE, land: Lander = land_objects) -> tuple[DataFrame, DataFrame]:
    """One sync: land a batch per listener, then save cursors.  Returns (summary, new cursors).

    The summary has one row per listener that landed a batch: ``since_ms,
    n_items, oldest_ms, cursor_ms, batch_key``.  Cursors are written only after
    the landing succeeded; if it fails, the exception propagates and the saved
    cursors stay as they were.
    """
    state = with_state_columns(cursors)
    landed = sync_run(feed, state, landing, now, restart, max_bytes, page_size, land)
    new_state = save_state(advance_state(state, landed, now, restart), f"{state_dir}/{uuid.uuid4().hex}")
    summary = landed.select("listener_id", "since_ms", "n_items", "oldest_ms",
                            F.col("newest_ms").alias("cursor_ms"),
                            F.col("object_key").alias("batch_key"))
    return summary, new_state


def sync_until_caught_up(feed: DataFrame, cursors: DataFrame, landing: str, state_dir: str,
                         now: datetime, max_bytes: int, page_size: int = PAGE_SIZE) -> tuple[DataFrame, DataFrame]:
    """Repeat capped syncs until a run lands nothing.  Returns (per-listener totals, cursors).

    A batch cut short by the cap is followed by batches that drain the gap below
    its oldest play; the cursor moves to the newest play of the first batch only
    once the gap is empty, so every feed row of the range lands exactly once.
    All batches of a gap are worked out and landed together.  One summary row per
    landed object goes to a run log beside the cursor versions; the totals come
    from that log, and ``runs`` counts a listener's batches.
    """
    spark = feed.sparkSession
    state_dir = f"{state_dir}/{uuid.uuid4().hex}"  # each call counts its own runs
    state = save_state(with_state_columns(cursors), f"{state_dir}/0")
    log = f"{state_dir}/runs"
    for run in itertools.count(1):
        landed = sync_run(feed, state, landing, now, False, max_bytes, page_size, drain=True)
        idle = landed.isEmpty() and state.where(F.col("drain_until_ms").isNotNull()).isEmpty()
        if not idle:
            landed.select("listener_id", "object_key", "n_items").write.mode("append").parquet(log)
            state = save_state(advance_state(state, landed, now), f"{state_dir}/{run}")
        landed.unpersist()
        if idle:
            break
    try:
        landed_all = spark.read.parquet(log)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        landed_all = spark.createDataFrame([], "listener_id bigint, object_key string, n_items bigint")
    totals = landed_all.groupBy("listener_id").agg(
        F.sum("n_items").cast("long").alias("n_items"),
        F.count(F.lit(1)).cast("int").alias("runs"))
    result = totals.join(state.select("listener_id", "cursor_ms"), "listener_id")
    return result.select("listener_id", "n_items", "cursor_ms", "runs"), state


# Runners over a folder of raw tables ------------------------------------------

def _sync(spark: SparkSession, tables_dir: str, restart: bool) -> DataFrame:
    t = raw_inputs(spark, tables_dir)
    base = scratch_dir(spark, "sync")
    summary, _ = sync_recent_plays(t["feed_items"], t["sync_cursors"], f"{base}/landing",
                                   f"{base}/cursors", SNAPSHOT_TIME, restart)
    summary = summary.cache()
    summary.count()
    rebuild_recent_plays(spark, t["play_batches"], f"{base}/landing", f"{base}/recent_plays",
                         f"{base}/quarantine")
    return summary


def run_sync_recent_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sync of every listener as of the snapshot time; the landed batches' summary."""
    return _sync(spark, tables_dir, restart=False)


def run_sync_recent_plays_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A restarted sync from each listener's fixed start; the landed batches' summary."""
    return _sync(spark, tables_dir, restart=True)


#: Byte cap of the catch-up runs: small, so a backlog takes several runs.
CATCH_UP_BYTES = 65536


def run_sync_until_caught_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = raw_inputs(spark, tables_dir)
    base = scratch_dir(spark, "catch-up")
    result, _ = sync_until_caught_up(t["feed_items"], t["sync_cursors"], f"{base}/landing",
                                     f"{base}/cursors", SNAPSHOT_TIME, CATCH_UP_BYTES)
    return result


#: Fixed sync start used to name a landing of a listener's whole feed.
FEED_START = datetime(2024, 1, 1, 6, 0, 0)


def write_play_batch(feed: DataFrame, landing: str, since: datetime, now: datetime) -> None:
    """Land each listener's visible feed rows as one batch object ``plays_<since>_<now>.json``.

    Items are written newest first with null fields; landing again replaces
    only objects of the same names.
    """
    rows = visible_feed(feed, now).withColumn("item_json", encode_json(feed_item()))
    rows = (rows.withColumn("since_ms", F.lit(epoch_ms(since)).cast("long"))
                .withColumn("until_ms", F.lit(epoch_ms(now)).cast("long"))
                .withColumn("played_ms", F.coalesce(F.col("played_ms"), F.lit(-1))))
    objects = batch_objects(rows, now, uuid.uuid4().hex)
    land_objects(objects.select(*[f.name for f in OBJECTS.fields]), landing, grouped=True)


def run_write_play_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every listener's feed as one batch object (twice), then load the objects back."""
    t = raw_inputs(spark, tables_dir)
    landing = scratch_dir(spark, "feed-landing")
    for _ in range(2):
        write_play_batch(t["feed_items"], landing, FEED_START, SNAPSHOT_TIME)
    return load_recent_plays(read_landed_objects(spark, landing))
