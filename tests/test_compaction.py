"""Merging landed play batches: same rows, whole items, and safe to stop and repeat."""

import json
import os

import pytest
from pyspark.sql import functions as F

import oracle
import rawdata
from playlog.operators.loads import load_recent_plays, reject_play_items
from playlog.plans import compaction
from playlog.plans.common import raw_inputs
from playlog.schemas import OBJECTS
from playlog.sinks import land_objects, read_landed_objects
from playlog.streaming.ingest import ingest_plays_stream, read_ingested


def rows(df):
    return sorted(map(repr, df.collect()))


def play_rows(spark, zone):
    return rows(load_recent_plays(read_landed_objects(spark, zone)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_batches_load_the_same_rows_and_add_none_to_a_stream(spark, tmp_path, folder):
    objects = raw_inputs(spark, oracle.tables_dir(folder))["play_batches"].select(*[f.name for f in OBJECTS.fields]).dropDuplicates(["object_key"])
    zone, stream = str(tmp_path / "zone"), [str(tmp_path / p) for p in ("target", "rejected", "checkpoint")]
    land_objects(objects, zone)
    ingest_plays_stream(spark, zone, *stream)
    before, rejected = play_rows(spark, zone), reject_play_items(objects).where("reason <> 'object'").count()
    count = read_landed_objects(spark, zone).count()
    for merged_bytes in (20_000, 1 << 30):
        compaction.compact_play_batches(spark, zone, merged_bytes)
        present = read_landed_objects(spark, zone)
        assert present.count() < count
        assert play_rows(spark, zone) == before == rows(load_recent_plays(objects))
        assert reject_play_items(present).where("reason <> 'object'").count() == rejected
        count = present.count()
    ingest_plays_stream(spark, zone, *stream)
    assert rows(read_ingested(spark, stream[0])) == before


def test_items_keep_their_text_and_other_objects_stay(spark, tmp_path):
    # Made-up batches: number text and unknown fields, further top-level fields, and objects that no load reads.
    first, second = '{"played_at": "x", "score": 1.50, "track": null}', '{"a": "\\u00e9 ]}", "b": [1e3]}'
    bodies = {"plays/l1/a.json": f'{{"items": [{first}]}}', "plays/l1/b.json": f'{{ "items" : [ {second}, {first} ] }}\n',
              "plays/l1/c.json": '{"next": [1], "items": [{"c": true}], "n": [2]}', "plays/l1/d.json": '{"items": []}',
              "plays/l1/e.json": '{"items": [{"a"', "plays/l1/f.txt": f'{{"items": [{first}]}}', "plays/l2/a.json": f'{{"items":[{first}]}}'}
    zone = str(tmp_path)
    land_objects(rawdata.batch_objects(spark, [(k, int(k[7]), b) for k, b in bodies.items()]), zone)
    compaction.compact_play_batches(spark, zone)
    present = {r["object_key"]: r["body"] for r in read_landed_objects(spark, zone).collect()}
    kept = {"plays/l1/e.json", "plays/l1/f.txt", "plays/l2/a.json"}
    assert {k: present.pop(k) for k in kept} == {k: bodies[k] for k in kept}
    merged, = present.values()
    assert merged.count(first) == 2 and second in merged
    assert json.loads(merged)["items"] == [json.loads(first), json.loads(second), json.loads(first), {"c": True}]


def test_a_failed_merge_changes_nothing_and_landing_again_adds_nothing(spark, tmp_path, monkeypatch):
    zone = str(tmp_path)
    objects = rawdata.batch_objects(spark, [(f"plays/l1/{i}.json", 1, rawdata.envelope(rawdata.item(f"2024-05-0{i}T00:00:00.000Z"))) for i in range(1, 6)])
    land_objects(objects, zone)
    before = play_rows(spark, zone)
    whole = compaction.merge_batches

    def failing(objects, merged_bytes):  # fails in a task, with some merged objects written
        return whole(objects, merged_bytes).withColumn("body", F.when(F.rand() < 2, F.raise_error(F.lit("lost"))).otherwise(F.col("body")))

    monkeypatch.setattr(compaction, "merge_batches", failing)
    with pytest.raises(Exception, match="lost"):
        compaction.compact_play_batches(spark, zone)
    assert play_rows(spark, zone) == before and read_landed_objects(spark, zone).count() == 5
    monkeypatch.undo()
    compaction.compact_play_batches(spark, zone)
    land_objects(objects.limit(2), zone)  # as a sync does that is repeated
    assert play_rows(spark, zone) == before and read_landed_objects(spark, zone).count() == 1
    compaction.compact_play_batches(spark, zone)
    assert play_rows(spark, zone) == before


def test_many_objects_land_in_few_files(spark, tmp_path):
    objects = spark.range(20_000).select(F.concat(F.lit("plays/l1/"), F.col("id"), F.lit(".json")).alias("object_key"), F.lit(1).cast("long").alias("listener_id"),
                                         F.current_timestamp().alias("last_modified"), F.lit('{"items": []}').alias("body"))
    land_objects(objects, str(tmp_path))
    assert sum(name.endswith(".parquet") for _, _, names in os.walk(tmp_path) for name in names) <= 8
    land_objects(objects.where("object_key LIKE '%77.json'").withColumn("body", F.lit("new")), str(tmp_path))
    read = read_landed_objects(spark, str(tmp_path))
    assert read.count() == 20_000 and read.where("body = 'new'").count() == 200
