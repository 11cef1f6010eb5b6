"""End-to-end job properties over the small tables: reruns, failures, idempotence, streams."""

import os
import pytest
from pyspark.sql import functions as F

import oracle
from playlog.operators import loads, timeline
from playlog.operators.flatten import flatten_plays
from playlog.plans import enrichment, refresh, sync
from playlog.plans import timeline as timeline_plan
from playlog.plans.common import SNAPSHOT_TIME, raw_inputs
from playlog.schemas import OBJECTS
from playlog.sinks import land_objects, read_landed_objects
from playlog.streaming.feed import stream_feed_to_batches
from playlog.streaming.ingest import ingest_plays_stream, read_ingested


@pytest.fixture(scope="module")
def tables(spark):
    return raw_inputs(spark, oracle.tables_dir("sf0.001"))


def rows(df):
    return sorted(df.collect())


def test_sync_then_rerun_lands_nothing(spark, tables, scratch):
    landing, state_dir = os.path.join(scratch, "landing"), os.path.join(scratch, "cursors")
    summary, state = sync.sync_recent_plays(tables["feed_items"], tables["sync_cursors"], landing,
                                            state_dir, SNAPSHOT_TIME)
    first = summary.collect()
    assert first and all(r.n_items > 0 for r in first)
    again, state2 = sync.sync_recent_plays(tables["feed_items"], state, landing, state_dir, SNAPSHOT_TIME)
    assert again.count() == 0
    assert rows(state.select("listener_id", "cursor_ms")) == rows(state2.select("listener_id", "cursor_ms"))
    landed = read_landed_objects(spark, landing)
    assert landed.count() == len(first)
    bodies = loads.load_recent_plays(landed)
    assert bodies.count() == sum(r.n_items for r in first)


def test_failed_landing_keeps_cursors_and_rerun_has_no_duplicates(spark, tables, scratch):
    landing, state_dir = os.path.join(scratch, "landing"), os.path.join(scratch, "cursors")

    def failing(objects, path):
        land_objects(objects.where(F.col("listener_id") % 2 == 0), path)
        raise RuntimeError("made-up landing failure for the test")

    with pytest.raises(RuntimeError):
        sync.sync_recent_plays(tables["feed_items"], tables["sync_cursors"], landing, state_dir,
                               SNAPSHOT_TIME, land=failing)
    assert not os.path.exists(state_dir)
    summary, _ = sync.sync_recent_plays(tables["feed_items"], tables["sync_cursors"], landing,
                                        state_dir, SNAPSHOT_TIME)
    landed = loads.load_recent_plays(read_landed_objects(spark, landing))
    assert landed.count() == sum(r.n_items for r in summary.collect())


def test_merge_is_idempotent_and_equals_a_rebuild(spark, tables, scratch):
    split = F.lit("2024-07-01 00:00:00").cast("timestamp")
    files, objects = tables["export_files"], tables["play_batches"]
    target = os.path.join(scratch, "timeline")
    timeline_plan.store_sliced_timeline(
        loads.load_history(files.where(F.col("last_modified") < split)),
        loads.load_recent_plays(objects.where(F.col("last_modified") < split)), target)
    late_h = loads.load_history(files.where(F.col("last_modified") >= split))
    late_r = loads.load_recent_plays(objects.where(F.col("last_modified") >= split))
    for i in range(2):
        timeline_plan.merge_new_plays(spark, target, late_h, late_r, os.path.join(scratch, f"staging{i}"))
        merged = spark.read.parquet(target).select(*timeline.TIMELINE_COLUMNS)
        full = timeline.build_timeline(loads.load_history(files), loads.load_recent_plays(objects))
        assert rows(merged) == rows(full)


def test_enrichment_rerun_and_restart(spark, tables, scratch):
    plays = timeline.build_timeline(loads.load_history(tables["export_files"]),
                                    loads.load_recent_plays(tables["play_batches"]))
    landing = os.path.join(scratch, "docs")
    plan = enrichment.run_enrichment(plays, tables["track_docs"], tables["track_catalog"], landing,
                                     SNAPSHOT_TIME).collect()
    missed = sorted(r.track_id for r in plan if not r.found)
    assert sorted(r.priority for r in plan) == list(range(1, len(plan) + 1))
    listing = enrichment.landed_listing(spark, tables["track_docs"], landing)
    rerun = enrichment.run_enrichment(plays, listing, tables["track_catalog"],
                                      os.path.join(scratch, "docs2"), SNAPSHOT_TIME).collect()
    assert sorted(r.track_id for r in rerun) == missed
    assert not any(r.found for r in rerun)
    restart = os.path.join(scratch, "docs3")
    plan = enrichment.run_enrichment(plays, None, tables["track_catalog"], restart, SNAPSHOT_TIME,
                                     restart=True).collect()
    landed = enrichment.read_landed_docs(spark, restart)
    assert sorted(r.requested_id for r in landed.collect()) == sorted(r.track_id for r in plan if r.found)


def test_requested_ids_with_underscores_survive(spark, tables, scratch):
    catalog = tables["track_catalog"].limit(3).withColumn("id", F.concat(F.col("id"), F.lit("_x")))
    ids = catalog.select(F.col("id").alias("track_id"))
    path = os.path.join(scratch, "docs")
    enrichment.write_track_docs(enrichment.catalog_documents(catalog, ids, SNAPSHOT_TIME), path)
    got = sorted(r.requested_id for r in enrichment.read_landed_docs(spark, path).collect())
    assert got == sorted(r.track_id for r in ids.collect())
    assert all(i.endswith("_x") for i in got)


def test_stream_ingest_handles_each_object_once(spark, tables, scratch):
    objects = tables["play_batches"].select(*[f.name for f in OBJECTS.fields])
    zone = os.path.join(scratch, "zone")
    paths = {k: os.path.join(scratch, k) for k in ("target", "quarantine", "checkpoint")}
    split = F.lit("2024-06-01 00:00:00").cast("timestamp")
    land_objects(objects.where(F.col("last_modified") < split), zone)
    ingest_plays_stream(spark, zone, paths["target"], paths["quarantine"], paths["checkpoint"], 5)
    first = read_ingested(spark, paths["target"]).count()
    ingest_plays_stream(spark, zone, paths["target"], paths["quarantine"], paths["checkpoint"], 5)
    assert read_ingested(spark, paths["target"]).count() == first
    land_objects(objects.where(F.col("last_modified") >= split), zone)
    ingest_plays_stream(spark, zone, paths["target"], paths["quarantine"], paths["checkpoint"], 5)
    assert rows(read_ingested(spark, paths["target"])) == rows(loads.load_recent_plays(objects))
    land_objects(objects, zone)  # the same objects under the same keys
    ingest_plays_stream(spark, zone, paths["target"], paths["quarantine"], paths["checkpoint"], 5)
    assert rows(read_ingested(spark, paths["target"])) == rows(loads.load_recent_plays(objects))
    rejected = spark.read.parquet(paths["quarantine"]).count()
    assert rejected == loads.reject_play_items(objects).count()


def test_feed_stream_lands_every_arrival_once(spark, tables, scratch):
    feed = tables["feed_items"]
    source, landing = os.path.join(scratch, "source"), os.path.join(scratch, "landing")
    split = F.lit("2024-07-01 00:00:00").cast("timestamp")
    arrivals = [feed.where(F.col("available_at") < split), feed.where(F.col("available_at") >= split)]
    for arrived in arrivals:
        arrived.write.mode("append").parquet(source)
        for _ in range(2):
            stream_feed_to_batches(spark, source, feed.schema, landing, os.path.join(scratch, "checkpoint"))
    once = loads.load_recent_plays(read_landed_objects(spark, landing)).count()
    assert once == flatten_plays(feed).where("played_at IS NOT NULL AND artist_name IS NOT NULL").count()
    stream_feed_to_batches(spark, source, feed.schema, landing, os.path.join(scratch, "new"))
    assert loads.load_recent_plays(read_landed_objects(spark, landing)).count() == 2 * once


def test_refresh_again_lands_nothing_and_gives_the_same_rows(spark, tables, scratch):
    first = refresh.refresh_all_tables(tables, tables["sync_cursors"], scratch, SNAPSHOT_TIME)
    before, missed = rows(first.plays), rows(first.missed)
    objects = read_landed_objects(spark, os.path.join(scratch, "play_batches")).count()
    docs = enrichment.read_landed_docs(spark, os.path.join(scratch, "track_docs")).count()
    assert objects > 0 and docs > 0
    again = refresh.refresh_all_tables(tables, first.cursors, scratch, SNAPSHOT_TIME)
    assert rows(again.plays) == before and rows(again.missed) == missed
    assert read_landed_objects(spark, os.path.join(scratch, "play_batches")).count() == objects
    assert enrichment.read_landed_docs(spark, os.path.join(scratch, "track_docs")).count() == docs


def test_catching_up_again_counts_only_its_own_runs(spark, tables, scratch):
    landing, state_dir = os.path.join(scratch, "landing"), os.path.join(scratch, "cursors")
    totals, state = sync.sync_until_caught_up(tables["feed_items"], tables["sync_cursors"], landing, state_dir, SNAPSHOT_TIME, 1 << 20)
    assert totals.count() > 0
    again, _ = sync.sync_until_caught_up(tables["feed_items"], state, landing, state_dir, SNAPSHOT_TIME, 1 << 20)
    assert again.isEmpty()
