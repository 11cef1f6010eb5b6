"""Reports over the timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions import utc_day


def daily_play_counts(timeline: DataFrame) -> DataFrame:
    """Per listener and UTC day: plays, skipped plays, distinct non-NULL track ids."""
    return (timeline.withColumn("day", utc_day("played_at"))
            .groupBy("listener_id", "day")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_if(F.col("skipped")).cast("long").alias("skipped_plays"),
                 F.count_distinct("track_id").alias("distinct_tracks")))


def timeline_with_tracks(timeline: DataFrame, tracks: DataFrame) -> DataFrame:
    """Each timeline row once, with details of its track from the dimension when known.

    The dimension is unique on non-NULL ids; a NULL id never matches.
    """
    details = tracks.where(F.col("track_id").isNotNull()).select(
        "track_id", "popularity", "duration_ms", "explicit", "album_release_date")
    return timeline.join(details, "track_id", "left").select(
        "listener_id", "played_at", "track_name", "artist_name", "album_name", "track_id",
        "skipped", "source", "popularity", "duration_ms", "explicit", "album_release_date")


#: A pause longer than this between two plays of a listener starts a new session.
SESSION_GAP_MINUTES = 30


def listening_sessions(timeline: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Listening sessions per listener: runs of plays with no pause over ``gap_minutes``.

    One row per session: ``listener_id, session`` (1 for the listener's first),
    ``started_at`` and ``ended_at`` (first and last play), ``plays`` and
    ``distinct_tracks`` (non-NULL ids).
    """
    in_order = Window.partitionBy("listener_id").orderBy("played_at")
    pause = F.unix_micros("played_at") - F.unix_micros(F.lag("played_at").over(in_order))
    starts = timeline.select("listener_id", "played_at", "track_id",
                             F.coalesce(pause > gap_minutes * 60 * 1_000_000, F.lit(True)).cast("long").alias("_start"))
    sessions = starts.withColumn("session", F.sum("_start").over(in_order))
    return sessions.groupBy("listener_id", "session").agg(
        F.min("played_at").alias("started_at"), F.max("played_at").alias("ended_at"),
        F.count(F.lit(1)).alias("plays"), F.count_distinct("track_id").alias("distinct_tracks"))


def yearly_artist_chart(plays: DataFrame) -> DataFrame:
    """Each listener's artists by plays in each UTC year, with their rank in the year before.

    Ties rank by name.  Names compare exactly; plays without an artist are left out.
    """
    counts = (plays.where(F.col("artist_name").isNotNull())
              .groupBy("listener_id", F.year(utc_day("played_at")).alias("year"), "artist_name")
              .agg(F.count(F.lit(1)).alias("plays")))
    chart = Window.partitionBy("listener_id", "year").orderBy(F.col("plays").desc(), "artist_name")
    years = Window.partitionBy("listener_id", "artist_name").orderBy("year")
    return counts.withColumn("rank", F.row_number().over(chart)).withColumn(
        "previous_rank", F.when(F.lag("year").over(years) == F.col("year") - 1, F.lag("rank").over(years)))
