import json
from collections import Counter
from datetime import datetime, timezone

from playlog.operators import cursor
from playlog.operators.loads import load_recent_plays
from playlog.plans import sync
from playlog.sinks import read_landed_objects

NOW = datetime(2025, 1, 17, 20, tzinfo=timezone.utc)
FEED = ("listener_id bigint, played_at string, available_at timestamp, "
        "track struct<id:string,name:string,duration_ms:int,artists:array<struct<id:string,name:string>>,"
        "album:struct<id:string,name:string>>")


def feed_rows(spark, rows):
    data = [(l, p, a, {"id": tid, "name": "n" + (tid or ""), "duration_ms": 1,
                       "artists": [{"id": "a", "name": "A"}], "album": {"id": "b", "name": "B"}})
            for l, p, a, tid in rows]
    return spark.createDataFrame(data, FEED)


def cursors(spark, rows):
    return spark.createDataFrame(rows, "listener_id bigint, start_ms bigint, cursor_ms bigint, updated_at timestamp")


def ms(s):
    return int(datetime.fromisoformat(s.replace("Z", "+00:00")).timestamp() * 1000)


def test_extract_and_advance(spark):
    early = datetime(2024, 1, 1)
    feed = feed_rows(spark, [
        (1, "2024-03-01T10:00:00.150Z", early, "t1"),
        (1, "2024-03-01T10:00:00.200Z", early, "t2"),
        (1, "2024-03-01T10:00:00.100Z", early, "t0"),
        (1, "2024-03-01T10:00:00.300Z", datetime(2025, 2, 1), "late"),
        (1, "junk", early, "bad"),
        (2, "2024-03-01T10:00:00.000Z", early, "t3"),
        (9, "2024-03-01T10:00:00.000Z", early, "nobody"),
    ])
    cur = cursors(spark, [(1, 0, ms("2024-03-01T10:00:00.100Z"), None), (2, ms("2024-03-01T10:00:00Z"), None, None),
                          (3, 0, 5, None)])
    got = cursor.extract_since(feed, cur, NOW)
    assert sorted(r.track_id for r in got.collect()) == ["t1", "t2"]
    adv = {r.listener_id: (r.n_items, r.oldest_ms, r.cursor_ms) for r in cursor.advance_cursor(cur, got).collect()}
    assert adv == {1: (2, ms("2024-03-01T10:00:00.150Z"), ms("2024-03-01T10:00:00.200Z")),
                   2: (0, None, None), 3: (0, None, 5)}


def test_latest_page_ties_and_limit(spark):
    early = datetime(2024, 1, 1)
    rows = [(1, f"2024-03-01T10:{i // 60:02d}:{i % 60:02d}Z", early, f"t{i:03d}") for i in range(70)]
    rows += [(1, "2024-03-01T10:01:09Z", early, None), (1, "2024-03-01T10:01:09Z", early, "a")]
    feed = feed_rows(spark, rows)
    cur = cursors(spark, [(1, 0, ms("2024-03-01T10:01:10Z"), None), (2, 0, None, None)])
    page = cursor.latest_page(feed, cur, NOW).orderBy("rank").collect()
    assert len(page) == 50
    assert [r.track_id for r in page[:3]] == ["a", "t069", None]
    assert page[-1].rank == 50


def test_take_within_budget_keeps_whole_pages(spark):
    early = datetime(2024, 1, 1)
    rows = [(1, f"2024-03-01T10:00:{i:02d}Z", early, f"t{i:02d}") for i in range(30)]
    items = cursor.feed_in_range(feed_rows(spark, rows), cursors(spark, [(1, 0, None, None)]), NOW)
    one_item = len(json.dumps({"track": {"id": "t00", "name": "nt00", "duration_ms": 1,
                                         "artists": [{"id": "a", "name": "A"}],
                                         "album": {"id": "b", "name": "B"}},
                               "played_at": "2024-03-01T10:00:00Z"}, separators=(",", ":")))
    page_bytes = 10 * one_item
    for cap, pages in [(1, 1), (page_bytes + 1, 2), (2 * page_bytes + 1, 3), (10 ** 9, 3)]:
        taken = cursor.take_within_budget(items, cap, page_size=10)
        got = sorted(r.track.id for r in taken.collect())
        newest = sorted(f"t{i:02d}" for i in range(29, 29 - 10 * pages, -1))
        assert got == newest, (cap, pages)


def test_capped_syncs_drain_tied_plays_page_by_page(spark, tmp_path):
    early = datetime(2024, 1, 1)
    rows = [(1, f"2024-03-01T10:00:{i:02d}Z", early, f"t{i}") for i in range(12)]
    rows += [(1, "2024-03-01T10:00:05Z", early, "tie")] * 35 + [(2, "2024-03-01T11:00:00Z", early, "x")] * 25
    feed, state = feed_rows(spark, rows), cursors(spark, [(1, 0, None, None), (2, 0, None, None)])
    landed = []
    while True:
        summary, state = sync.sync_recent_plays(feed, state, str(tmp_path / "landing"), str(tmp_path / "state"), NOW, max_bytes=1, page_size=10)
        sizes = [r.n_items for r in summary.collect()]
        if not sizes:
            break
        assert max(sizes) <= 10
        landed += sizes
    assert sum(landed) == len(rows)
    zone = load_recent_plays(read_landed_objects(spark, str(tmp_path / "landing")))
    assert Counter(r.track_id for r in zone.collect()) == Counter(r[3] for r in rows)
    assert {r.listener_id: r.cursor_ms for r in state.collect()} == {1: ms("2024-03-01T10:00:11Z"), 2: ms("2024-03-01T11:00:00Z")}


def test_restart_and_vanished_rows_end_a_drain(spark, tmp_path):
    early = datetime(2024, 1, 1)
    feed = feed_rows(spark, [(1, f"2024-03-01T10:00:{i:02d}Z", early, f"t{i}") for i in range(30)])
    start = cursors(spark, [(1, 0, None, None)])
    _, cut = sync.sync_recent_plays(feed, start, str(tmp_path / "a"), str(tmp_path / "s"), NOW, max_bytes=1, page_size=10)
    assert cut.first().pending_cursor_ms == ms("2024-03-01T10:00:29Z") and cut.first().cursor_ms is None
    newer = feed.unionByName(feed_rows(spark, [(1, "2024-03-02T10:00:00Z", early, "new")]))
    summary, again = sync.sync_recent_plays(newer, cut, str(tmp_path / "b"), str(tmp_path / "s"), NOW, restart=True)
    assert summary.first().n_items == 31
    assert (again.first().cursor_ms, again.first().drain_until_ms) == (ms("2024-03-02T10:00:00Z"), None)
    _, ended = sync.sync_recent_plays(feed.limit(0), cut, str(tmp_path / "c"), str(tmp_path / "s"), NOW)
    assert (ended.first().cursor_ms, ended.first().drain_until_ms) == (ms("2024-03-01T10:00:29Z"), None)


def test_catching_up_lands_the_batches_of_single_syncs_in_a_fixed_number_of_passes(spark, tmp_path, monkeypatch):
    early = datetime(2024, 1, 1)
    rows = [(1, f"2024-03-01T10:{i // 60:02d}:{i % 60:02d}Z", early, f"t{i}") for i in range(95)]
    rows += [(1, "2024-03-01T10:00:05Z", early, "tie")] * 35 + [(2, "2024-03-01T11:00:00Z", early, "x")] * 25
    feed, state = feed_rows(spark, rows), cursors(spark, [(1, 0, None, None), (2, 0, None, None)])
    single, together = str(tmp_path / "single"), str(tmp_path / "together")
    after = state
    while True:
        summary, after = sync.sync_recent_plays(feed, after, single, str(tmp_path / "a"), NOW, max_bytes=2500, page_size=10)
        if summary.isEmpty():
            break
    passes = []
    run = sync.sync_run
    monkeypatch.setattr(sync, "sync_run", lambda *args, **more: passes.append(1) or run(*args, **more))
    totals, caught_up = sync.sync_until_caught_up(feed, state, together, str(tmp_path / "b"), NOW, 2500, page_size=10)
    assert len(passes) == 2
    objects = [sorted(read_landed_objects(spark, zone).select("object_key", "body").collect()) for zone in (single, together)]
    assert len(objects[0]) > 5 and objects[0] == objects[1]
    assert sum(r.n_items for r in totals.collect()) == len(rows)
    assert sorted(after.drop("updated_at").collect()) == sorted(caught_up.drop("updated_at").collect())
