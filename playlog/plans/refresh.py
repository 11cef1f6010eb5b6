"""Refresh all stored tables together, from raw objects alone or with the whole chain before it.

Tables are written beside the present ones and take their place all at once, when the
last of them is complete (see :mod:`playlog.sinks.versions`).
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.operators.reports import timeline_with_tracks
from playlog.plans.common import SNAPSHOT_TIME, raw_inputs
from playlog.plans.enrichment import landed_listing, read_landed_docs, run_enrichment
from playlog.plans.loads import load_history_job, load_recent_plays_job, load_tracks_job
from playlog.plans.sync import sync_recent_plays
from playlog.plans.timeline import store_timeline
from playlog.session import scratch_dir
from playlog.sinks import read_landed_objects
from playlog.sinks.versions import new_version


class Refresh(NamedTuple):
    """What a refresh leaves: the detailed timeline, cursors for the next one, ids without details, data test rows."""

    plays: DataFrame
    cursors: DataFrame
    missed: DataFrame
    checks: DataFrame


def _build_plays(spark: SparkSession, batches: DataFrame, exports: DataFrame, tables: str) -> DataFrame:
    """Write both play tables and the timeline to the folder ``tables``; returns the rows of the timeline's data test."""
    load_recent_plays_job(batches, f"{tables}/recent_plays", f"{tables}/rejected_plays")
    load_history_job(exports, f"{tables}/historical_plays", f"{tables}/rejected_history")
    return store_timeline(spark.read.parquet(f"{tables}/historical_plays"), spark.read.parquet(f"{tables}/recent_plays"),
                          f"{tables}/all_plays", f"{tables}/checks")


def refresh_tables(batches: DataFrame, exports: DataFrame, docs: DataFrame, folder: str, now: datetime) -> None:
    """Rebuild recent plays, historical plays, timeline and track dimension from raw objects.

    If any of them fails, readers of ``folder`` go on finding all earlier tables.
    """
    spark = batches.sparkSession
    with new_version(spark, folder) as tables:
        _build_plays(spark, batches, exports, tables)
        load_tracks_job(docs, f"{tables}/all_tracks", f"{tables}/rejected_track_docs", now)


def refresh_all_tables(raw: dict[str, DataFrame], cursors: DataFrame, folder: str, now: datetime) -> Refresh:
    """Bring every table of ``folder`` up to ``now``.

    New feed plays land beside the given batch objects and found track documents
    beside the given ones; all tables are then rebuilt in full, so tracks first
    played in the new plays have details at once.  Rejects go to ``rejected_*``
    tables.  Run again with the returned cursors, it only lands what is new.
    """
    spark = cursors.sparkSession
    landing, found = f"{folder}/play_batches", f"{folder}/track_docs"
    _, saved = sync_recent_plays(raw["feed_items"], cursors, landing, f"{folder}/cursors", now)
    landed = read_landed_objects(spark, landing)
    with new_version(spark, folder) as tables:
        checks = _build_plays(spark, raw["play_batches"].select(*landed.columns).unionByName(landed), raw["export_files"], tables)
        plays = spark.read.parquet(f"{tables}/all_plays")
        lookups = run_enrichment(plays, landed_listing(spark, raw["track_docs"], found), raw["track_catalog"], found, now)
        columns = ["object_key", "last_modified", "body"]
        docs = raw["track_docs"].select(columns).unionByName(read_landed_docs(spark, found).select(columns))
        load_tracks_job(docs, f"{tables}/all_tracks", f"{tables}/rejected_track_docs", now)
    return Refresh(timeline_with_tracks(plays, spark.read.parquet(f"{tables}/all_tracks")), saved,
                   lookups.where(~F.col("found")).select("track_id"), checks)


def run_refresh_all_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The timeline with track details after one refresh at the snapshot time."""
    raw = raw_inputs(spark, tables_dir)
    return refresh_all_tables(raw, raw["sync_cursors"], scratch_dir(spark, "refresh"), SNAPSHOT_TIME).plays
