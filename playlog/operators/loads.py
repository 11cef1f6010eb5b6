"""Classification of raw objects into loaded rows and quarantined rejects.

Each ``classify_*`` function parses every object once and gives one row per
item (or one row per unreadable object) with a ``reason`` column: NULL for a
loaded row, else why it was rejected.  Loaded rows and rejects are two filters
of that one DataFrame, so together they always account for every item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions import json_text, parse_export_ts, parse_feed_ts
from playlog.operators.flatten import play_columns, track_columns
from playlog.operators.normalize import history_columns, history_reject_reason
from playlog.schemas import (
    ALL_TRACKS, EXPORT_RECORDS, HISTORICAL_PLAYS, PLAY_ITEM, RECENT_PLAYS, TRACKS, column_names,
)
from playlog.sources import parse_history_files, read_play_batches, read_track_docs

RECENT_COLUMNS = column_names(RECENT_PLAYS)
HISTORY_COLUMNS = column_names(HISTORICAL_PLAYS)
TRACK_COLUMNS = column_names(TRACKS)
ALL_TRACK_COLUMNS = column_names(ALL_TRACKS)


def _no_artist(track: Column) -> Column:
    return F.coalesce(F.size(track.getField("artists")), F.lit(-1)) <= 0


def play_item_reason(item: Column) -> Column:
    """Why a play item cannot be loaded: 'track', 'artists' or 'played_at'; NULL if it can."""
    track = item.getField("track")
    return (F.when(track.isNull(), F.lit("track"))
             .when(_no_artist(track), F.lit("artists"))
             .when(parse_feed_ts(item.getField("played_at")).isNull(), F.lit("played_at")))


def classify_recent_plays(objects: DataFrame) -> DataFrame:
    """Every item of every read play batch object, plus one row per unreadable object.

    Columns: ``object_key, pos, reason`` and the recent-plays columns.  An
    unreadable object gives ``pos`` NULL and reason 'object'.
    """
    batches = read_play_batches(objects)
    placeholder = F.array(F.lit(None).cast(PLAY_ITEM))
    exploded = batches.select(
        "object_key", "listener_id", "valid",
        F.posexplode(F.when(F.col("valid"), F.col("items")).otherwise(placeholder))
         .alias("pos", "item"))
    item = F.col("item")
    return exploded.select(
        "object_key",
        F.when(F.col("valid"), F.col("pos").cast("int")).alias("pos"),
        F.when(~F.col("valid"), F.lit("object")).otherwise(play_item_reason(item)).alias("reason"),
        F.col("listener_id").cast("long").alias("listener_id"),
        *play_columns(item.getField("played_at"), item.getField("track")),
    )


def load_recent_plays(objects: DataFrame) -> DataFrame:
    """Recent-plays rows from landed play batch objects, repeats kept."""
    return classify_recent_plays(objects).where(F.col("reason").isNull()).select(*RECENT_COLUMNS)


def reject_play_items(objects: DataFrame) -> DataFrame:
    """Quarantine of a play load: unreadable objects and rejected items, with the reason."""
    return (classify_recent_plays(objects).where(F.col("reason").isNotNull())
            .select("object_key", "pos", "reason"))


def classify_history(files: DataFrame) -> DataFrame:
    """Every record of every read export file, plus one row per unreadable file.

    Columns: ``file_name, pos, reason`` and the historical-plays columns; a
    record with an unusable ``ts`` keeps ``played_at`` NULL and gets
    'ts_missing' or 'ts_bad'; an unreadable file gets 'file'.
    """
    parsed = parse_history_files(files)
    placeholder = F.array(F.lit(None).cast(EXPORT_RECORDS.elementType))
    exploded = parsed.select(
        "file_name", "listener_id", "readable",
        F.posexplode(F.when(F.col("readable"), F.col("records")).otherwise(placeholder))
         .alias("pos", "record"))
    rec = F.col("record")
    return exploded.select(
        "file_name",
        F.when(F.col("readable"), F.col("pos").cast("int")).alias("pos"),
        F.when(~F.col("readable"), F.lit("file")).otherwise(history_reject_reason(rec)).alias("reason"),
        F.col("listener_id").cast("long").alias("listener_id"),
        *history_columns(rec),
    )


def normalize_history_files(files: DataFrame) -> DataFrame:
    """Records of readable export files on the history columns, unusable ``ts`` kept as NULL."""
    return (classify_history(files).where(F.col("reason").isNull() | F.col("reason").startswith("ts_"))
            .select("file_name", "pos", *HISTORY_COLUMNS))


def load_history(files: DataFrame) -> DataFrame:
    """Historical-plays rows from export files, records without a usable ``ts`` skipped."""
    return classify_history(files).where(F.col("reason").isNull()).select(*HISTORY_COLUMNS)


def reject_history_records(files: DataFrame) -> DataFrame:
    """Quarantine of a history load: unreadable files and skipped records, with the reason."""
    return (classify_history(files).where(F.col("reason").isNotNull())
            .select("file_name", "pos", "reason"))


def classify_track_docs(docs: DataFrame) -> DataFrame:
    """Every ``track_*`` object with its flattened document; ``reason`` NULL when usable."""
    read = read_track_docs(docs)
    return read.select("object_key", "reason", *track_columns(F.col("doc")))


def first_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """The first row per non-NULL ``key`` in ``order``; every NULL-key row is kept.

    NULL keys are each made their own window partition (by ``object_key``), so
    they neither collide nor pile up in one task.
    """
    part = [F.col(key), F.when(F.col(key).isNull(), F.col("object_key"))]
    w = Window.partitionBy(*part).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def with_load_time(df: DataFrame, at=None) -> DataFrame:
    """Stamp rows with ``last_updated``: ``at``, or the time of the query when ``at`` is None."""
    stamp = F.current_timestamp() if at is None else (at if isinstance(at, Column) else F.lit(at))
    return df.withColumn("last_updated", stamp.cast("timestamp"))


def track_rows(classified: DataFrame, at) -> DataFrame:
    """Usable ones of classified documents, first per id in object-name order, stamped ``last_updated = at``."""
    usable = classified.where(F.col("reason").isNull())
    first = first_per_key(usable, "track_id", [F.col("object_key").asc()])
    return with_load_time(first.select(*TRACK_COLUMNS), at)


def load_tracks(docs: DataFrame, at=None) -> DataFrame:
    """The track dimension from landed lookup documents; the first document per id wins.

    ``at`` is the load time written to ``last_updated``; pass a fixed value for
    reruns that must give identical rows.
    """
    return track_rows(classify_track_docs(docs), at)


def track_dimension_history(docs: DataFrame) -> DataFrame:
    """Every usable document of each track in fetch order, to follow its popularity.

    ``version`` counts the documents of one body id by fetch time, unknown times
    last.  Documents without an id belong to no common track, so each is version 1.
    """
    usable = read_track_docs(docs).where(F.col("reason").isNull()).select(
        "object_key", F.col("doc.id").alias("track_id"), "fetched_at", "doc.name", "doc.popularity")
    of_track = Window.partitionBy("track_id", F.when(F.col("track_id").isNull(), F.col("object_key")))
    version = F.row_number().over(of_track.orderBy(F.col("fetched_at").asc_nulls_last(), "object_key"))
    return usable.select("object_key", "track_id", version.alias("version"), "fetched_at", "name", "popularity")


def reject_track_docs(docs: DataFrame) -> DataFrame:
    """Quarantine of a track load: documents that cannot be flattened, with the reason."""
    return (read_track_docs(docs).where(F.col("reason").isNotNull())
            .select("object_key", "reason"))


def insert_new_tracks(existing: DataFrame, incoming_docs: DataFrame, at) -> DataFrame:
    """New dimension rows only: incoming ids that ``existing`` lacks, plus NULL-id documents.

    Existing rows are never updated.  The anti join reads only ``track_id``
    from ``existing``.  NULL ids never match, so those rows are always new.
    """
    incoming = load_tracks(incoming_docs, at)
    return incoming.join(existing.select("track_id"), "track_id", "left_anti").select(*ALL_TRACK_COLUMNS)


def load_report(objects: DataFrame, files: DataFrame) -> DataFrame:
    """Rows loaded and rejected per read object, for both play loads, without a shuffle.

    Counts come from array functions over each parsed body.
    """
    batches = read_play_batches(objects)
    bad_items = F.size(F.filter(F.col("items"), lambda i: play_item_reason(i).isNotNull()))
    batch_report = batches.select(
        F.lit("batch").alias("source"), F.col("object_key").alias("object_name"),
        F.col("valid").alias("readable"),
        F.when(F.col("valid"), F.col("n_items") - bad_items).otherwise(0).cast("long").alias("loaded"),
        F.when(F.col("valid"), bad_items).otherwise(0).cast("long").alias("rejected"))
    exports = parse_history_files(files)
    bad_records = F.size(F.filter(F.col("records"),
                                  lambda r: parse_export_ts(json_text(r.getItem("ts"))).isNull()))
    export_report = exports.select(
        F.lit("export").alias("source"), F.col("file_name").alias("object_name"),
        F.col("readable"),
        F.when(F.col("readable"), F.size("records") - bad_records).otherwise(0).cast("long")
         .alias("loaded"),
        F.when(F.col("readable"), bad_records).otherwise(0).cast("long").alias("rejected"))
    return batch_report.unionByName(export_report)
