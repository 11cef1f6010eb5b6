"""Approximate aggregates with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids that the summary of frequent tracks follows.
TRACKED_ITEMS = 10_000


def approx_distinct_tracks(timeline: DataFrame, rsd: float = 0.004) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL track ids per listener.

    ``rsd`` is a standard deviation; 0.004 keeps even rare errors inside 2%; for small counts the sketch
    switches to linear counting and is nearly exact.
    """
    return timeline.groupBy("listener_id").agg(
        F.approx_count_distinct("track_id", rsd).cast("long").alias("approx_tracks"))


def approx_top_tracks(timeline: DataFrame, share: float = 0.01, limit: int = 100) -> DataFrame:
    """Track ids holding more than ``share`` of the plays with a non-NULL id, names merged.

    One aggregate gives the play total and the most frequent ids.  Its summary
    of ``TRACKED_ITEMS`` ids keeps every estimate within about 0.03 % of the
    total, and never below the true count, so no id above the share is missed.
    """
    plays = timeline.where(F.col("track_id").isNotNull())
    top = plays.agg(F.count("*").alias("total"), F.expr(f"approx_top_k(track_id, {limit}, {TRACKED_ITEMS})").alias("top"))
    return (top.select("total", F.inline("top"))
            .where(F.col("count") > F.col("total") * share)
            .select(F.col("item").alias("track_id"), F.col("count").alias("est_plays"))
            .orderBy(F.col("est_plays").desc(), "track_id"))
