import glob
import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import oracle
from playlog.operators import loads, timeline
from playlog.plans.common import raw_inputs
from playlog.schemas import ALL_PLAYS, RECENT_PLAYS, OBJECTS
from playlog.sinks import append_rows, land_objects, read_landed_objects, replace_table, write_clustered


@pytest.fixture(scope="module")
def recent(spark):
    return loads.load_recent_plays(raw_inputs(spark, oracle.tables_dir("sf0.001"))["play_batches"])


def test_clustered_files_are_sorted_with_disjoint_ranges(spark, recent, scratch):
    t = raw_inputs(spark, oracle.tables_dir("sf0.001"))
    plays = timeline.build_timeline(loads.load_history(t["export_files"]), recent)
    write_clustered(plays, scratch, ["played_at"], ALL_PLAYS, files=4)
    ranges = []
    for path in sorted(glob.glob(os.path.join(scratch, "*.parquet"))):
        values = pq.read_table(path, columns=["played_at"]).column(0).to_pylist()
        if values:
            assert values == sorted(values)
            ranges.append((values[0], values[-1]))
    ranges.sort()
    assert len(ranges) > 1
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert spark.read.parquet(scratch).count() == plays.count()


def test_replace_with_no_rows_keeps_typed_columns(spark, recent, scratch):
    replace_table(recent, scratch, RECENT_PLAYS)
    replace_table(recent.limit(0), scratch, RECENT_PLAYS)
    back = spark.read.parquet(scratch)
    assert back.count() == 0
    assert back.schema == RECENT_PLAYS


def test_replace_validates_before_writing(spark, recent, scratch):
    replace_table(recent, scratch, RECENT_PLAYS)
    with pytest.raises(ValueError):
        replace_table(recent.drop("album_id"), scratch, RECENT_PLAYS)
    assert spark.read.parquet(scratch).count() == recent.count()


def test_append_matches_columns_by_name(spark, recent, scratch):
    replace_table(recent, scratch, RECENT_PLAYS)
    shuffled = recent.select(*reversed(recent.columns)).withColumn("duration_ms", F.col("duration_ms").cast("string"))
    append_rows(shuffled, scratch, RECENT_PLAYS)
    back = spark.read.parquet(scratch)
    assert back.schema == RECENT_PLAYS
    assert sorted(back.collect()) == sorted(recent.unionByName(recent).collect())


def test_landing_replaces_only_same_named_objects(spark, scratch):
    def objs(rows):
        return spark.createDataFrame([(k, 1, datetime(2024, 1, 1), b) for k, b in rows], OBJECTS)

    land_objects(objs([("plays/l1/a.json", "A1"), ("plays/l1/b.json", "B1")]), scratch)
    land_objects(objs([("plays/l1/b.json", "B2"), ("plays/l1/c.json", "C1")]), scratch)
    got = {r.object_key: r.body for r in read_landed_objects(spark, scratch).collect()}
    assert got == {"plays/l1/a.json": "A1", "plays/l1/b.json": "B2", "plays/l1/c.json": "C1"}


def test_clustered_timeline_files_are_disjoint(spark, recent, scratch):
    t = raw_inputs(spark, oracle.tables_dir("odd"))
    plays = timeline.build_timeline(loads.load_history(t["export_files"]),
                                    loads.load_recent_plays(t["play_batches"]))
    # Small data would be coalesced into one file; keep the range partitions apart.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_clustered(plays, scratch, ["played_at"], ALL_PLAYS)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ranges = []
    for path in sorted(glob.glob(os.path.join(scratch, "*.parquet"))):
        values = pq.read_table(path, columns=["played_at"]).column(0).to_pylist()
        if values:
            assert values == sorted(values)
            ranges.append((values[0], values[-1]))
    ranges.sort()
    assert len(ranges) > 1 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_a_landing_that_is_replaced_whole_is_not_joined(spark, scratch):
    def land(**bodies):
        land_objects(spark.createDataFrame([(f"plays/l1/{k}.json", 1, None, body) for k, body in bodies.items()], OBJECTS), scratch)

    land(a="A1", b="B1")
    land(a="A2", b="B2")
    again = read_landed_objects(spark, scratch)
    assert "Join" not in again._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.body for r in again.collect()) == ["A2", "B2"]
    land(b="B3")
    assert sorted(r.body for r in read_landed_objects(spark, scratch).collect()) == ["A2", "B3"]
