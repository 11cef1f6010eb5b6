"""Play counts, lookup priority and the catalog lookup of tracks not fetched yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.operators.flatten import flatten_tracks
from playlog.operators.ranking import row_numbers


def require_track_id(plays: DataFrame) -> DataFrame:
    """Plays with a track id; '' is an id like any other."""
    return plays.where(F.col("track_id").isNotNull())


def track_play_counts(timeline: DataFrame) -> DataFrame:
    """Plays per (track_id, track_name) over all listeners; NULL ids left out.

    An id seen under two names gives two rows.  Partial aggregation before the
    shuffle keeps a very popular track from loading one task.
    """
    return (require_track_id(timeline)
            .groupBy("track_id", "track_name").agg(F.count(F.lit(1)).alias("play_count")))


def listener_track_play_counts(timeline: DataFrame) -> DataFrame:
    """Plays per (listener_id, track_id, track_name); NULL ids left out."""
    return (require_track_id(timeline)
            .groupBy("listener_id", "track_id", "track_name")
            .agg(F.count(F.lit(1)).alias("play_count")))


def lookup_order() -> list:
    """Most played first, then by id, then by name with NULLs last."""
    return [F.col("play_count").desc(), F.col("track_id").asc(), F.col("track_name").asc_nulls_last()]


def lookup_priority(counts: DataFrame) -> DataFrame:
    """Count rows with ``rank``: most played first, then by id and name; returned in rank order."""
    ranked = row_numbers(counts, "rank", order=lookup_order())
    return ranked.select("track_id", "track_name", "play_count", "rank").orderBy("rank")


def pending_tracks(counts: DataFrame, landed_ids: DataFrame, restart: bool = False) -> DataFrame:
    """Count rows whose id has no landed document; with ``restart`` every row is pending.

    The landed-id set keeps growing, so the join strategy is left to adaptive
    execution, which broadcasts it only when its measured size is small.
    """
    if restart:
        return counts
    return counts.join(landed_ids.select("track_id"), "track_id", "left_anti")


def pending_ids(pending: DataFrame) -> DataFrame:
    """Distinct pending ids with their greatest play count."""
    return pending.groupBy("track_id").agg(F.max("play_count").alias("play_count"))


def enrich_tracks(pending: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Look each distinct pending id up in the catalog once: ``(found, missed)``.

    ``found`` has the flattened catalog row of each id the catalog knows;
    ``missed`` the ids it does not know, which stay pending.
    """
    ids = pending.select("track_id").distinct()
    tracks = flatten_tracks(catalog)
    found = tracks.join(ids, "track_id", "left_semi")
    missed = ids.join(catalog.select(F.col("id").alias("track_id")), "track_id", "left_anti")
    return found, missed


def lookup_plan(pending: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per distinct pending id: ``track_id, found, priority``.

    ``priority`` orders lookups by the id's greatest play count, then by id.
    """
    ids = pending_ids(pending)
    known = catalog.select(F.col("id").alias("track_id"), F.lit(True).alias("found"))
    with_found = (ids.join(known, "track_id", "left")
                     .withColumn("found", F.coalesce(F.col("found"), F.lit(False))))
    ranked = row_numbers(with_found, "priority",
                         order=[F.col("play_count").desc(), F.col("track_id").asc()])
    return ranked.select("track_id", "found", F.col("priority").cast("int"))
