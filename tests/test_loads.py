import json
from datetime import datetime

from pyspark.sql import functions as F

from playlog.plans.loads import load_from_folder
from playlog.operators import loads
from playlog.sources import list_landed_ids, read_history_export, read_play_batches
from playlog.sources.tables import spread_objects
from rawdata import batch_objects, envelope, export_files, item, track_doc, track_docs


def test_play_load_rejects_and_keeps(spark):
    objs = batch_objects(spark, [
        ("plays/l1/plays_20240301_000000.json", 1, envelope(
            item("2024-03-01T10:00:00.250Z"),
            item("2024-03-01T09:00:00Z", tid=None, name="Local  ", artists=((None, None),)),
            item("2024-03-01T08:00:00Z", track=False),
            item("2024-03-01T07:00:00Z", artists=()),
            item("not a time"))),
        ("plays/l1/plays_20240302_000000.json", 1, '{"items": []}'),
        ("plays/l1/plays_20240303_000000.json", 1, '{"items": [{"played_at": "2024'),
        ("plays/l1/_plays_20240304_000000.json", 1, envelope(item("2024-03-04T10:00:00Z"))),
        ("plays/l1/notes.txt", 1, "sync ran"),
        ("plays/l1/plays_20240305_000000.JSON", 1, envelope(item("2024-03-05T10:00:00Z"))),
    ])
    rows = loads.load_recent_plays(objs).orderBy("played_at").collect()
    assert [r.played_at for r in rows] == [datetime(2024, 3, 1, 9), datetime(2024, 3, 1, 10, 0, 0, 250000),
                                            datetime(2024, 3, 4, 10)]
    first = rows[1]
    assert (first.artist_name, first.artist_id, first.album_id, first.duration_ms) == ("Lead", "a1", "b1", 180000)
    assert rows[0].track_id is None and rows[0].track_name == "Local  " and rows[0].artist_name is None
    rejects = sorted((r.object_key, r.pos, r.reason) for r in loads.reject_play_items(objs).collect())
    assert rejects == [("plays/l1/plays_20240301_000000.json", 2, "track"),
                       ("plays/l1/plays_20240301_000000.json", 3, "artists"),
                       ("plays/l1/plays_20240301_000000.json", 4, "played_at"),
                       ("plays/l1/plays_20240303_000000.json", None, "object")]
    read = {r.object_key: (r.valid, r.n_items) for r in read_play_batches(objs).collect()}
    assert read == {"plays/l1/plays_20240301_000000.json": (True, 5),
                    "plays/l1/plays_20240302_000000.json": (True, 0),
                    "plays/l1/plays_20240303_000000.json": (False, None),
                    "plays/l1/_plays_20240304_000000.json": (True, 1)}
    report = {r.object_name: (r.readable, r.loaded, r.rejected)
              for r in loads.load_report(objs, export_files(spark, [])).collect()}
    assert report["plays/l1/plays_20240301_000000.json"] == (True, 2, 3)
    assert report["plays/l1/plays_20240303_000000.json"] == (False, 0, 0)
    assert report["plays/l1/plays_20240302_000000.json"] == (True, 0, 0)


def test_history_dialects_and_rejects(spark):
    old = json.dumps([
        {"ts": "1709287200250", "artistName": "A", "trackName": "One", "albumName": "F",
         "trackId": "music:track:t1", "msPlayed": 10, "skipped": False},
        {"ts": 1709287300000, "artistName": "A", "trackName": None, "trackId": "t2"},
        {"ts": "junk", "artistName": "A"},
        {"artistName": "A"},
        {"ts": None, "artistName": "A"},
    ], indent=2)
    extended = json.dumps([
        {"ts": "2024-3-1T9:5:0Z", "master_metadata_track_name": "Two",
         "master_metadata_album_artist_name": "B", "master_metadata_album_album_name": "G",
         "track_uri": "music:track:t3", "skipped": None, "trackName": None},
        {"ts": "2024-03-01T10:00:00Z", "master_metadata_track_name": None,
         "master_metadata_album_artist_name": None, "master_metadata_album_album_name": None,
         "track_uri": None, "skipped": True},
        {"ts": "2024-03-01T11:00:00Z", "track_uri": "music:t9", "skipped": "true"},  # text, not a boolean
        {"ts": "2024-03-01T12:00:00.5Z", "track_uri": "music:local:Lead:First:One:10"},
    ])
    files = export_files(spark, [
        ("history/l1/StreamingHistory0.json", 1, old),
        ("history/l1/Audio_2024.json", 1, extended),
        ("history/l1/Userdata.json", 1, '{"username": "u"}'),
        ("history/l1/old/StreamingHistory0.json", 1, old),
        ("history/l1/broken.json", 1, '[{"ts": "2024'),
        ("history/l1/readme.txt", 1, "[]"),
    ])
    got = sorted(loads.load_history(files).collect(), key=lambda r: r.played_at)
    assert [(r.played_at, r.track_name, r.artist_name, r.album_name, r.track_id, r.skipped) for r in got] == [
        (datetime(2024, 3, 1, 9, 5), None, "B", "G", "t3", None),
        (datetime(2024, 3, 1, 10), None, None, None, None, True),
        (datetime(2024, 3, 1, 10, 0, 0, 250000), "One", "A", "F", "t1", False),
        (datetime(2024, 3, 1, 10, 1, 40), None, "A", "", "t2", None),
        (datetime(2024, 3, 1, 11), "", "", "", None, None),
    ]
    rejects = sorted((r.file_name, r.pos if r.pos is not None else -1, r.reason)
                     for r in loads.reject_history_records(files).collect())
    assert rejects == [("history/l1/Audio_2024.json", 3, "ts_bad"),
                       ("history/l1/StreamingHistory0.json", 2, "ts_bad"),
                       ("history/l1/StreamingHistory0.json", 3, "ts_missing"),
                       ("history/l1/StreamingHistory0.json", 4, "ts_missing"),
                       ("history/l1/Userdata.json", -1, "file"),
                       ("history/l1/broken.json", -1, "file")]
    records = read_history_export(files).where("pos = 1 AND file_name LIKE '%Streaming%'").first()
    assert records.record == {"ts": "1709287300000", "artistName": "A", "trackName": None, "trackId": "t2"}
    normalized = loads.normalize_history_files(files)
    assert normalized.count() == 9
    assert normalized.where(F.col("played_at").isNull()).count() == 4


def test_track_documents_first_wins(spark):
    docs = track_docs(spark, [
        ("track_t1_20240301_000000.json", track_doc("t1", popularity=50)),
        ("track_t1_20240201_000000.json", track_doc("t1", popularity=40)),
        ("track_t2_20240201_000000.json", track_doc(None, name="n1")),
        ("track_t3_20240201_000000.json", track_doc(None, name="n2", album=False)),
        ("track_t4_20240201_000000.json", track_doc("t4", artists=())),
        ("track_t5_20240201_000000.json", '{"id": "t5", "name"'),
        ("tmp_track_t6_20240201_000000.json", track_doc("t6")),
        ("README_track.json", "{}"),
        ("track_t_7_20240201_000000.json", track_doc("t7")),
    ])
    at = datetime(2025, 1, 1)
    rows = loads.load_tracks(docs, at).collect()
    by_name = sorted((r.track_id or "", r.name, r.popularity, r.album_name) for r in rows)
    assert by_name == [("", "n1", 40, "First"), ("", "n2", 40, None), ("t1", "One", 40, "First"),
                       ("t7", "One", 40, "First")]
    assert {r.last_updated for r in rows} == {at}
    rejects = sorted((r.object_key, r.reason) for r in loads.reject_track_docs(docs).collect())
    assert rejects == [("track_t4_20240201_000000.json", "artists"),
                       ("track_t5_20240201_000000.json", "document")]
    ids = sorted(r.track_id for r in list_landed_ids(docs).collect())
    assert ids == ["t", "t1", "t2", "t3", "t4", "t5"]


def test_insert_new_tracks_never_updates(spark):
    at = datetime(2025, 1, 1)
    existing = loads.load_tracks(track_docs(spark, [
        ("track_t1_20240201_000000.json", track_doc("t1", popularity=40))]), at)
    incoming = track_docs(spark, [
        ("track_t1_20240301_000000.json", track_doc("t1", popularity=50)),
        ("track_t2_20240301_000000.json", track_doc("t2")),
        ("track_x_20240301_000000.json", track_doc(None)),
        ("track_y_20240301_000000.json", track_doc(None)),
    ])
    new = loads.insert_new_tracks(existing, incoming, at).collect()
    assert sorted(r.track_id or "" for r in new) == ["", "", "t2"]
    again = loads.insert_new_tracks(existing.unionByName(
        loads.insert_new_tracks(existing, incoming, at).where("track_id IS NOT NULL")), incoming, at)
    assert sorted(r.track_id or "" for r in again.collect()) == ["", ""]


def test_object_files_round_trip(spark, tmp_path):
    root = tmp_path / "bucket"
    (root / "plays" / "l1").mkdir(parents=True)
    (root / "plays" / "l1" / "plays_20240301_000000.json").write_text(envelope(item("2024-03-01T10:00:00Z")))
    (root / "plays" / "l1" / "notes.txt").write_text("sync ran")
    from playlog.sources import read_object_files
    listing = read_object_files(spark, str(root)).withColumn("listener_id", F.lit(1).cast("long"))
    keys = sorted(r.object_key for r in listing.collect())
    assert keys == ["plays/l1/notes.txt", "plays/l1/plays_20240301_000000.json"]
    loaded = loads.load_recent_plays(listing).collect()
    assert [r.track_id for r in loaded] == ["t1"]
    only_json = read_object_files(spark, str(root), "*.json").count()
    assert only_json == 1


def test_load_from_folder_reads_every_name_as_written(spark, tmp_path):
    names = ["plays/l7/_plays_1.json", "plays/l7/plays 2%20.json", "plays/l8/\u97f3\u697d.json", "plays/l8/plays.JSON"]
    for n, name in enumerate(names):
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(envelope(item("2024-03-01T10:00:00Z", tid=f"t{n}")))
    (tmp_path / "in" / "history" / "l9").mkdir(parents=True)
    (tmp_path / "in" / "history" / "l9" / "export.json").write_text('\n[{"ts": "2024-03-01T10:00:00Z", "skipped": true}]')
    got = load_from_folder(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert sorted((r.source, r.file_name, r.listener_id, r.track_id or "", r.skipped) for r in got) == [
        ("current", names[0], 7, "t0", None), ("current", names[1], 7, "t1", None), ("current", names[2], 8, "t2", None),
        ("historical", "history/l9/export.json", 9, "", True)]


def test_export_values_keep_their_text(spark):
    # Made-up records: numbers as written, also where strings look like fields with numbers.
    body = '[{"a": 1.50, "b" : 1e3,\n"c":-0.0, "d": "x\\": 5, y", "e": true, "f": null, "g": "2.50", "h": [1.50], "i": 12345678901234567890}, {"ts": 1704103200000}]'
    got = read_history_export(export_files(spark, [("history/l1/x.json", 1, body), ("history/l1/bad.json", 1, '[{"a": 01}]')])).collect()
    assert [r["record"] for r in got if r["file_name"].endswith("x.json")] == [
        {"a": "1.50", "b": "1e3", "c": "-0.0", "d": 'x": 5, y', "e": "true", "f": None, "g": "2.50", "h": got[0]["record"]["h"], "i": "12345678901234567890"},
        {"ts": "1704103200000"}]
    assert len(got) == 2


def test_objects_of_one_row_group_spread_over_tasks(spark, tmp_path):
    objects = batch_objects(spark, [(f"plays/l1/{i}.json", 1, envelope(item("2024-03-01T10:00:00Z", tid=f"t{i}"))) for i in range(400)])
    objects.coalesce(1).write.parquet(str(tmp_path / "objects"))
    small = {"spark.sql.files.maxPartitionBytes": "512", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        stored = spark.read.parquet(str(tmp_path / "objects"))
        assert stored.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        assert stored.select(F.spark_partition_id()).distinct().count() == 1
        spread = spread_objects(stored, "object_key")
        assert spread.count() == 400
        assert spread.select(F.spark_partition_id()).distinct().count() >= min(4, spark.sparkContext.defaultParallelism)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
