"""Runners of the cursor operators over the raw feed and the saved cursors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.operators import cursor
from playlog.operators.flatten import flatten_plays
from playlog.operators.loads import load_recent_plays
from playlog.plans.common import SNAPSHOT_TIME, raw_inputs
from playlog.plans.sync import CATCH_UP_BYTES


def run_extract_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = raw_inputs(spark, tables_dir)
    return cursor.extract_since(t["feed_items"], t["sync_cursors"], SNAPSHOT_TIME)


def run_advance_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = raw_inputs(spark, tables_dir)
    batch = cursor.extract_since(t["feed_items"], t["sync_cursors"], SNAPSHOT_TIME)
    return cursor.advance_cursor(t["sync_cursors"], batch)


def run_latest_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = raw_inputs(spark, tables_dir)
    return cursor.latest_page(t["feed_items"], t["sync_cursors"], SNAPSHOT_TIME)


def run_take_within_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages each listener's next sync would take under a small byte cap."""
    t = raw_inputs(spark, tables_dir)
    items = cursor.feed_in_range(t["feed_items"], t["sync_cursors"], SNAPSHOT_TIME)
    taken = cursor.take_within_budget(items, CATCH_UP_BYTES)
    return taken.select("listener_id", "page", F.col("played_ts").alias("played_at"),
                        F.col("track.id").alias("track_id"), F.col("track.name").alias("track_name"),
                        "item_bytes", "bytes_before")


def missed_late_plays(feed: DataFrame, cursors: DataFrame, recent: DataFrame, now) -> DataFrame:
    """Visible feed plays at or before each saved cursor that no loaded batch row holds.

    Rows match on listener, instant and track id, a NULL id matching a NULL id;
    these are mostly late plays that became visible after the cursor passed them.
    """
    saved = cursors.where(F.col("cursor_ms").isNotNull()).select("listener_id", "cursor_ms")
    rows = (cursor.visible_feed(feed, now).join(saved, "listener_id")
            .where(F.col("played_ms") <= F.col("cursor_ms")))
    flat = flatten_plays(rows)
    held = recent.select("listener_id", "played_at", "track_id").distinct()
    cond = [flat["listener_id"] == held["listener_id"], flat["played_at"] == held["played_at"],
            flat["track_id"].eqNullSafe(held["track_id"])]
    return flat.join(held, cond, "left_anti")


def run_missed_late_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = raw_inputs(spark, tables_dir)
    return missed_late_plays(t["feed_items"], t["sync_cursors"],
                             load_recent_plays(t["play_batches"]), SNAPSHOT_TIME)


def sync_health(feed: DataFrame, cursors: DataFrame, recent: DataFrame, now) -> DataFrame:
    """Per listener: how far its sync is behind and what it has missed, as of ``now``.

    ``cursor_age_ms`` is the time since the newest landed play (NULL if never
    synced); ``pending_plays`` the visible plays the next sync would pull;
    ``missed_late_plays`` the visible plays at or before the cursor that no
    landed batch holds; ``landed_plays`` the plays loaded from landed batches.
    Each count is a per-listener aggregate joined to the cursor table.
    """
    now_ms = cursor.epoch_ms(now)
    pending = (cursor.extract_since(feed, cursors, now).groupBy("listener_id")
               .agg(F.count(F.lit(1)).alias("pending_plays")))
    missed = (missed_late_plays(feed, cursors, recent, now).groupBy("listener_id")
              .agg(F.count(F.lit(1)).alias("missed_late_plays")))
    landed = recent.groupBy("listener_id").agg(F.count(F.lit(1)).alias("landed_plays"))
    out = (cursors.select("listener_id", "cursor_ms")
           .join(pending, "listener_id", "left").join(missed, "listener_id", "left")
           .join(landed, "listener_id", "left"))
    return out.select(
        "listener_id", "cursor_ms", (F.lit(now_ms) - F.col("cursor_ms")).alias("cursor_age_ms"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("pending_plays", "missed_late_plays", "landed_plays")])


def run_sync_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = raw_inputs(spark, tables_dir)
    return sync_health(t["feed_items"], t["sync_cursors"], load_recent_plays(t["play_batches"]),
                       SNAPSHOT_TIME)
