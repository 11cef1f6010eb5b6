"""Load jobs: raw objects into the recent-plays, historical-plays and track tables.

Every job validates and classifies its input in one parse, stores the loaded
rows in full (clustered on their lookup column), and stores the rejects in a
quarantine table beside them, so a bad object never stops a load and never
disappears silently.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.operators import loads
from playlog.operators.flatten import flatten_plays, flatten_tracks
from playlog.operators.timeline import CURRENT, HISTORICAL
from playlog.plans.common import SNAPSHOT_TIME, raw_inputs, spill
from playlog.schemas import ALL_TRACKS, HISTORICAL_PLAYS, RECENT_PLAYS
from playlog.session import scratch_dir
from playlog.sinks import append_rows, replace_table, write_clustered
from playlog.sources import read_history_export, read_object_files, read_play_batches, read_track_docs


def load_recent_plays_job(objects: DataFrame, target: str, quarantine: str,
                          schema: T.StructType = RECENT_PLAYS) -> None:
    """Rebuild the recent-plays table from all landed batch objects, clustered by ``played_at``."""
    classified = spill(loads.classify_recent_plays(objects))
    try:
        rejects = classified.where(F.col("reason").isNotNull()).select("object_key", "pos", "reason")
        replace_table(rejects, quarantine, rejects.schema)
        write_clustered(classified.where(F.col("reason").isNull()), target, ["played_at"], schema)
    finally:
        classified.unpersist()


def load_history_job(files: DataFrame, target: str, quarantine: str,
                     schema: T.StructType = HISTORICAL_PLAYS) -> None:
    """Rebuild the historical-plays table from export files, clustered by ``played_at``."""
    classified = spill(loads.classify_history(files))
    try:
        rejects = classified.where(F.col("reason").isNotNull()).select("file_name", "pos", "reason")
        replace_table(rejects, quarantine, rejects.schema)
        write_clustered(classified.where(F.col("reason").isNull()), target, ["played_at"], schema)
    finally:
        classified.unpersist()


def load_from_folder(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load the batch files under ``plays/`` and the export files under ``history/`` of a folder or bucket.

    A file belongs to the listener of its ``l<listener_id>`` folder.  Both play
    tables (with the name of each row's file) and their quarantines are replaced
    under ``target``.  Returns one row per loaded play, with its source and file.
    """
    owner = F.regexp_extract("object_key", r"(?:^|/)l([0-9]+)/", 1).try_cast("bigint").alias("listener_id")
    batches = read_object_files(spark, folder, below="plays").select("*", owner)
    exports = read_object_files(spark, folder, below="history").select("*", owner).withColumnRenamed("object_key", "file_name")
    load_recent_plays_job(batches, f"{target}/recent_plays", f"{target}/rejected_plays",
                          T.StructType(RECENT_PLAYS.fields + [T.StructField("object_key", T.StringType())]))
    load_history_job(exports, f"{target}/historical_plays", f"{target}/rejected_history",
                     T.StructType(HISTORICAL_PLAYS.fields + [T.StructField("file_name", T.StringType())]))
    recent = spark.read.parquet(f"{target}/recent_plays").withColumnRenamed("object_key", "file_name")
    history = spark.read.parquet(f"{target}/historical_plays")
    columns = ["source", "file_name", *loads.HISTORY_COLUMNS]
    return (recent.withColumns({"source": F.lit(CURRENT), "skipped": F.lit(None).cast("boolean")}).select(columns)
            .unionByName(history.withColumn("source", F.lit(HISTORICAL)).select(columns)))


def load_tracks_job(docs: DataFrame, target: str, quarantine: str, at: datetime) -> None:
    """Rebuild the track dimension from landed documents, clustered by ``track_id``.

    Names come second in the order, so that the documents without an id, of which
    there may be many, spread over several tasks.
    """
    classified = spill(loads.classify_track_docs(docs))
    try:
        rejects = classified.where(F.col("reason").isNotNull()).select("object_key", "reason")
        replace_table(rejects, quarantine, rejects.schema)
        write_clustered(loads.track_rows(classified, at), target, ["track_id", "name"], ALL_TRACKS)
    finally:
        classified.unpersist()


def _stored(spark: SparkSession, job, *args, name: str) -> DataFrame:
    base = scratch_dir(spark, name)
    job(*args, f"{base}/table", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/table")


# Runners over a folder of raw tables ------------------------------------------

def run_load_recent_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored recent-plays table rebuilt from the landed play batches."""
    t = raw_inputs(spark, tables_dir)
    return _stored(spark, load_recent_plays_job, t["play_batches"], name="recent-plays")


def run_load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored historical-plays table rebuilt from the export files."""
    t = raw_inputs(spark, tables_dir)
    return _stored(spark, load_history_job, t["export_files"], name="historical-plays")


def run_load_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored track dimension rebuilt from the landed lookup documents."""
    t = raw_inputs(spark, tables_dir)
    base = scratch_dir(spark, "all-tracks")
    load_tracks_job(t["track_docs"], f"{base}/table", f"{base}/quarantine", SNAPSHOT_TIME)
    return spark.read.parquet(f"{base}/table")


def run_track_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.track_dimension_history(raw_inputs(spark, tables_dir)["track_docs"])


def run_reject_play_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.reject_play_items(raw_inputs(spark, tables_dir)["play_batches"])


def run_reject_history_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.reject_history_records(raw_inputs(spark, tables_dir)["export_files"])


def run_reject_track_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.reject_track_docs(raw_inputs(spark, tables_dir)["track_docs"])


def run_read_play_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_play_batches(raw_inputs(spark, tables_dir)["play_batches"]).select(
        "object_key", "listener_id", "valid", "n_items")


def run_read_history_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_history_export(raw_inputs(spark, tables_dir)["export_files"])


def run_read_track_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_track_docs(raw_inputs(spark, tables_dir)["track_docs"]).select(
        "object_key", "requested_id", "fetched_at", "valid", "body_id")


def run_flatten_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_plays(raw_inputs(spark, tables_dir)["feed_items"])


def run_flatten_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_tracks(raw_inputs(spark, tables_dir)["track_catalog"])


def run_normalize_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.normalize_history_files(raw_inputs(spark, tables_dir)["export_files"])


def run_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = raw_inputs(spark, tables_dir)
    return loads.load_report(t["play_batches"], t["export_files"])


#: Objects uploaded before this instant form the dimension that later ones extend.
TRACKS_SPLIT = datetime(2024, 8, 1)


def run_insert_new_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the dimension from earlier documents, then append only ids it lacks from later ones.

    Returns the stored dimension after the append.
    """
    t = raw_inputs(spark, tables_dir)
    docs = t["track_docs"]
    split = F.lit(TRACKS_SPLIT.isoformat()).cast("timestamp")
    base = scratch_dir(spark, "all-tracks")
    target = f"{base}/table"
    load_tracks_job(docs.where(F.col("last_modified") < split), target, f"{base}/quarantine",
                    SNAPSHOT_TIME)
    existing = spark.read.parquet(target)
    new_rows = loads.insert_new_tracks(existing, docs.where(F.col("last_modified") >= split),
                                       SNAPSHOT_TIME)
    append_rows(new_rows, target, ALL_TRACKS)
    return spark.read.parquet(target)
