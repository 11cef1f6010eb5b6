"""Rebuilt and merged timelines hold exactly the rows of their inputs."""

from pyspark.sql import functions as F

from playlog.plans import timeline
from playlog.schemas import HISTORICAL_PLAYS, RECENT_PLAYS


def test_a_rebuild_with_fewer_days_leaves_only_those(spark, scratch):
    recent = spark.createDataFrame([], RECENT_PLAYS)
    rows = spark.range(2).select("id", F.timestamp_seconds(F.col("id") * 86400 + 1_700_000_000).alias("played_at"))
    columns = [F.lit(1).cast(f.dataType).alias(f.name) if f.name == "listener_id" else F.col("played_at") if f.name == "played_at"
               else F.lit("x").cast(f.dataType).alias(f.name) if f.dataType.typeName() == "string" else F.lit(None).cast(f.dataType).alias(f.name)
               for f in HISTORICAL_PLAYS.fields]
    history = rows.select(*columns)
    target = f"{scratch}/timeline"
    timeline.store_sliced_timeline(history, recent, target)
    assert spark.read.parquet(target).count() == 2
    timeline.store_sliced_timeline(history.where(F.col("played_at") < "2023-11-15 12:00:00"), recent, target)
    assert spark.read.parquet(target).count() == 1
    timeline.merge_new_plays(spark, target, history, recent, f"{scratch}/staging")
    assert spark.read.parquet(target).count() == 2


def test_days_of_a_month_share_files(spark, scratch):
    plays = spark.range(28).select(*[
        F.timestamp_seconds(F.col("id") * 86400 + 1_706_745_600).alias("played_at") if f.name == "played_at"  # from 2024-02-01
        else F.lit("1").cast(f.dataType).alias(f.name) for f in RECENT_PLAYS.fields])
    history = spark.createDataFrame([], HISTORICAL_PLAYS)
    target = f"{scratch}/timeline"
    timeline.store_sliced_timeline(history, plays.limit(14), target)
    timeline.merge_new_plays(spark, target, history, plays, f"{scratch}/staging")
    stored = spark.read.parquet(target)
    assert stored.count() == 28 and len(stored.inputFiles()) == 1
