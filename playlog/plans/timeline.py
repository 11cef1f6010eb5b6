"""The timeline job and the reports over it.

``store_timeline`` loads both play sources, merges them into the timeline,
stores it range-clustered by ``played_at`` and runs the not-null data test on
the stored rows.  The test reports; it never removes a row or stops the job.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions import utc_day
from playlog.operators import loads, reports, sketches, timeline, tracks
from playlog.operators.quality import check_not_null
from playlog.plans.common import SNAPSHOT_TIME, raw_inputs, spill
from playlog.schemas import ALL_PLAYS
from playlog.session import scratch_dir
from playlog.sinks import replace_table, write_clustered


def timeline_inputs(t: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(history rows, recent rows) as the two load jobs make them."""
    return loads.load_history(t["export_files"]), loads.load_recent_plays(t["play_batches"])


def store_timeline(history: DataFrame, recent: DataFrame, target: str, checks: str) -> DataFrame:
    """Store the timeline at ``target``, run its data test into ``checks``; return the test rows.

    The stored files are range-clustered by ``played_at``.  The range shuffle
    comes after the deduplication shuffle on purpose: range partitioning first
    samples its input, and sampling the shuffled timeline reuses that shuffle's
    output, whereas sampling the raw side would parse every JSON body twice.
    """
    write_clustered(timeline.build_timeline(history, recent), target, ["played_at"], ALL_PLAYS)
    stored = history.sparkSession.read.parquet(target)
    results = check_not_null(stored)
    replace_table(results, checks, results.schema)
    return history.sparkSession.read.parquet(checks)


def _timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.build_timeline(*timeline_inputs(raw_inputs(spark, tables_dir)))


def run_all_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored timeline, newest first, after its data test has run."""
    t = raw_inputs(spark, tables_dir)
    base = scratch_dir(spark, "all-plays")
    store_timeline(*timeline_inputs(t), f"{base}/table", f"{base}/checks")
    return timeline.newest_first(spark.read.parquet(f"{base}/table"))


def run_check_all_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = raw_inputs(spark, tables_dir)
    base = scratch_dir(spark, "all-plays")
    return store_timeline(*timeline_inputs(t), f"{base}/table", f"{base}/checks")


def run_write_clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The timeline stored range-clustered by ``played_at``, read back."""
    base = scratch_dir(spark, "all-plays-clustered")
    write_clustered(_timeline(spark, tables_dir), base, ["played_at"], ALL_PLAYS)
    return spark.read.parquet(base)


def run_require_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.require_artist(loads.load_history(raw_inputs(spark, tables_dir)["export_files"]))


def run_union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.union_sources(*timeline_inputs(raw_inputs(spark, tables_dir)))


def run_timeline_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.timeline_duplicates(*timeline_inputs(raw_inputs(spark, tables_dir)))


def run_source_overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.source_overlap_report(*timeline_inputs(raw_inputs(spark, tables_dir)))


def run_track_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.track_play_counts(_timeline(spark, tables_dir))


def run_listener_track_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.listener_track_play_counts(_timeline(spark, tables_dir))


def run_lookup_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracks.lookup_priority(tracks.track_play_counts(_timeline(spark, tables_dir)))


def run_daily_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_play_counts(_timeline(spark, tables_dir))


def run_listening_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.listening_sessions(_timeline(spark, tables_dir))


def run_plays_without_doubles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.plays_without_doubles(_timeline(spark, tables_dir))


def run_yearly_artist_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yearly_artist_chart(run_plays_without_doubles(spark, tables_dir))


def run_approx_top_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_top_tracks(_timeline(spark, tables_dir))


def run_approx_distinct_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_tracks(_timeline(spark, tables_dir))


def run_timeline_with_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timeline rows with track details from the dimension loaded at one fixed time."""
    t = raw_inputs(spark, tables_dir)
    dimension = loads.load_tracks(t["track_docs"], SNAPSHOT_TIME)
    return reports.timeline_with_tracks(timeline.build_timeline(*timeline_inputs(t)), dimension)


# Incremental upkeep -------------------------------------------------------------

#: Objects uploaded before this instant build the stored timeline; later ones merge in.
MERGE_SPLIT = datetime(2024, 7, 1)


#: Listener buckets per month in the stored timeline: a merge rewrites only the
#: (month, bucket) slices its new plays touch, not whole months of every listener.
#: Slices by day would be thousands of tiny files, which take longer to write than their rows.
LISTENER_BUCKETS = 16
SLICE = ["month", "bucket"]


def _sliced(df: DataFrame, buckets: int) -> DataFrame:
    return (df.withColumn("month", F.trunc(utc_day("played_at"), "month"))
              .withColumn("bucket", F.pmod(F.xxhash64("listener_id"), F.lit(buckets)).cast("int")))


def _rebalanced(df: DataFrame) -> DataFrame:
    """Group rows by slice for writing; adaptive execution splits a slice that is
    too large for one task (a very active listener) and merges small ones."""
    return df.hint("rebalance", *SLICE)


def store_sliced_timeline(history: DataFrame, recent: DataFrame, target: str,
                          buckets: int = LISTENER_BUCKETS) -> None:
    """Store the timeline partitioned by UTC month and listener bucket, the layout
    :func:`merge_new_plays` updates in place."""
    rows = _sliced(timeline.build_timeline(history, recent), buckets)
    _rebalanced(rows).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*SLICE).parquet(target)


def merge_new_plays(spark: SparkSession, target: str, history: DataFrame, recent: DataFrame,
                    staging: str, buckets: int = LISTENER_BUCKETS) -> None:
    """Upsert new plays into the sliced timeline at ``target`` by (listener, instant).

    Only the (month, listener bucket) slices the new rows touch are read, with
    partition pruning, and rewritten: their stored rows and the new rows are
    deduplicated together under the timeline rule, staged, and then swapped in
    with a dynamic partition overwrite, so untouched slices are never
    rewritten.  Merging the same rows again changes nothing.
    """
    incoming = _sliced(timeline.dedupe_by_priority(timeline.union_sources(history, recent)), buckets)
    # Kept for the job, so that raw objects behind the new rows are parsed once.
    incoming = spill(incoming.select(*timeline.TIMELINE_COLUMNS, *SLICE))
    try:
        touched = incoming.select(*SLICE).distinct()
        # The calendar bounds the number of months; named in a filter, they prune the stored partitions.
        months = [row[0] for row in touched.select(SLICE[0]).distinct().collect()]
        stored = spark.read.parquet(target).where(F.col(SLICE[0]).isin(months)).join(touched, SLICE, "left_semi")
        merged = timeline.dedupe_by_priority(stored.unionByName(incoming))
        merged.write.mode("overwrite").parquet(staging)
    finally:
        incoming.unpersist()
    (_rebalanced(spark.read.parquet(staging))
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy(*SLICE).parquet(target))


def run_merge_new_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timeline stored from objects before the split, then upserted with the later objects."""
    t = raw_inputs(spark, tables_dir)
    split = F.lit(MERGE_SPLIT.isoformat()).cast("timestamp")
    before, after = F.col("last_modified") < split, F.col("last_modified") >= split
    base = scratch_dir(spark, "merged-timeline")
    target = f"{base}/table"
    store_sliced_timeline(loads.load_history(t["export_files"].where(before)),
                                   loads.load_recent_plays(t["play_batches"].where(before)), target)
    merge_new_plays(spark, target, loads.load_history(t["export_files"].where(after)),
                    loads.load_recent_plays(t["play_batches"].where(after)), f"{base}/staging")
    return spark.read.parquet(target).select(*timeline.TIMELINE_COLUMNS)
