"""The merged play timeline: filter, tag, stack and deduplicate both play sources.

One row per (listener, instant).  A history row beats a recent one; within a
source the least row by track id, track name, artist, album and skipped flag,
each ascending with NULLs last, wins.  Instants compare exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.schemas import ALL_PLAYS, column_names

HISTORICAL, CURRENT = "historical", "current"
#: Source labels, the winning source first.
SOURCE_PRIORITY = (HISTORICAL, CURRENT)
TIMELINE_KEY = ("listener_id", "played_at")
TIEBREAK = ("track_id", "track_name", "artist_name", "album_name", "skipped")
TIMELINE_COLUMNS = column_names(ALL_PLAYS)


def require_artist(history: DataFrame) -> DataFrame:
    """History plays with an artist name; '' and blank names stay."""
    return history.where(F.col("artist_name").isNotNull())


def tag_source(plays: DataFrame, label: str) -> DataFrame:
    """Align plays to the timeline columns by name and add a constant ``source``.

    Inputs without ``skipped`` get NULL; extra columns are dropped.
    """
    cols = []
    for name, field in zip(TIMELINE_COLUMNS, ALL_PLAYS.fields):
        if name == "source":
            cols.append(F.lit(label).alias("source"))
        elif name in plays.columns:
            cols.append(F.col(name).cast(field.dataType).alias(name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(name))
    return plays.select(*cols)


def union_sources(history: DataFrame, recent: DataFrame) -> DataFrame:
    """Bag union of history plays (artist required) and recent plays, tagged by source."""
    return tag_source(require_artist(history), HISTORICAL).unionByName(tag_source(recent, CURRENT))


def priority_order(priority: Sequence[str] = SOURCE_PRIORITY) -> list[Column]:
    """Ordering that puts the winning row of a timeline key first."""
    rank = F.coalesce(F.array_position(F.array(*[F.lit(p) for p in priority]), F.col("source")),
                      F.lit(len(priority) + 1))
    return [rank.asc()] + [F.col(c).asc_nulls_last() for c in TIEBREAK]


def _key_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(*priority_order())


def dedupe_by_priority(stacked: DataFrame, keys: Sequence[str] = TIMELINE_KEY) -> DataFrame:
    """Keep the winning row per key.  Filtering on ``row_number() == 1`` lets Spark
    apply the limit per key before the shuffle as well as after it."""
    return (stacked.withColumn("_rn", F.row_number().over(_key_window(keys)))
                   .where(F.col("_rn") == 1).drop("_rn"))


def build_timeline(history: DataFrame, recent: DataFrame) -> DataFrame:
    """The deduplicated timeline, unordered (for further processing)."""
    return dedupe_by_priority(union_sources(history, recent)).select(*TIMELINE_COLUMNS)


def plays_without_doubles(timeline: DataFrame) -> DataFrame:
    """Timeline rows with each play once, for statistics.

    Exports give whole seconds and the feed gives fractions, so the timeline may
    hold one play twice.  Rows of one listener, UTC second, track name and artist
    name are one play; its history row stays, else its earliest one.
    """
    one_play = Window.partitionBy("listener_id", F.unix_seconds("played_at"), "track_name", "artist_name")
    return (timeline.withColumn("_rn", F.row_number().over(one_play.orderBy(priority_order()[0], "played_at")))
            .where(F.col("_rn") == 1).drop("_rn"))


def newest_first(plays: DataFrame) -> DataFrame:
    return plays.orderBy(F.col("played_at").desc())


def all_plays(history: DataFrame, recent: DataFrame) -> DataFrame:
    """The timeline ordered newest first."""
    return newest_first(build_timeline(history, recent))


def timeline_duplicates(history: DataFrame, recent: DataFrame) -> DataFrame:
    """Stacked rows the deduplication drops, each with the source of the kept row."""
    w = _key_window(TIMELINE_KEY)
    ranked = (union_sources(history, recent)
              .withColumn("_rn", F.row_number().over(w))
              .withColumn("winner_source", F.first("source").over(w)))
    return ranked.where(F.col("_rn") > 1).select(
        "listener_id", "played_at", "source", "track_id", "track_name", "winner_source")


def source_overlap_report(history: DataFrame, recent: DataFrame) -> DataFrame:
    """Per listener: distinct instants per source, instants in both, and timeline rows."""
    per_instant = (union_sources(history, recent)
                   .groupBy(*TIMELINE_KEY)
                   .agg(F.max((F.col("source") == HISTORICAL).cast("int")).alias("h"),
                        F.max((F.col("source") == CURRENT).cast("int")).alias("c")))
    return per_instant.groupBy("listener_id").agg(
        F.sum("h").cast("long").alias("historical_instants"),
        F.sum("c").cast("long").alias("current_instants"),
        F.sum(F.col("h") * F.col("c")).cast("long").alias("both_instants"),
        F.count(F.lit(1)).alias("timeline_rows"),
    )
