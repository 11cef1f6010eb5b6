"""Queries without reference SQL, checked against brute-force computations over the tables."""

import calendar
import json
from collections import Counter, defaultdict

import pytest

import oracle
from playlog.plans import feed, reference_sql as R, sync, timeline

SCALES = ["sf0.01", "odd"]


def exact_track_counts(folder):
    con = oracle.duck(folder)
    return dict(con.sql(f"WITH {R.TIMELINE_CTE} SELECT track_id, count(*) FROM timeline "
                        "WHERE track_id IS NOT NULL GROUP BY track_id").fetchall())


@pytest.mark.parametrize("scale", SCALES)
def test_approx_top_tracks_bounds(spark, scale):
    folder = oracle.tables_dir(scale)
    true = exact_track_counts(folder)
    n = sum(true.values())
    got = {r.track_id: r.est_plays for r in timeline.run_approx_top_tracks(spark, folder).collect()}
    assert len(got) <= 100
    assert {k for k, c in true.items() if c > n / 100} <= set(got)
    assert all(true[k] >= n / 1000 and abs(e - true[k]) <= n / 1000 for k, e in got.items())


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_tracks_within_two_percent(spark, scale):
    folder = oracle.tables_dir(scale)
    con = oracle.duck(folder)
    true = dict(con.sql(f"WITH {R.TIMELINE_CTE} SELECT listener_id, count(DISTINCT track_id) "
                        "FROM timeline GROUP BY listener_id").fetchall())
    got = {r.listener_id: r.approx_tracks for r in timeline.run_approx_distinct_tracks(spark, folder).collect()}
    assert set(got) == set(true)
    assert all(abs(got[k] - v) <= 0.02 * v for k, v in true.items())


def _item_json(track, played_at):
    def nested(value):
        if hasattr(value, "asDict"):
            return {k: nested(v) for k, v in value.asDict().items()}
        if isinstance(value, list):
            return [nested(v) for v in value]
        return value
    return json.dumps({"track": nested(track), "played_at": played_at}, ensure_ascii=False,
                      separators=(",", ":"))


def test_take_within_budget_matches_a_page_by_page_walk(spark):
    folder = oracle.tables_dir("sf0.01")
    from playlog.plans.common import SNAPSHOT_TIME, raw_inputs
    from playlog.operators import cursor
    t = raw_inputs(spark, folder)
    rows = cursor.feed_in_range(t["feed_items"], t["sync_cursors"], SNAPSHOT_TIME).collect()
    per_listener = defaultdict(list)
    for r in rows:
        per_listener[r.listener_id].append((r.played_ms, len(_item_json(r.track, r.played_at).encode()),
                                            r.track.id, r.played_at))
    expected = Counter()
    cap = sync.CATCH_UP_BYTES
    for listener, items in per_listener.items():
        items.sort(key=lambda x: (-x[0], x[2] is None, x[2]))
        pages = [items[i:i + 50] for i in range(0, len(items), 50)]
        before, kept = 0, []
        for page in pages:
            if before >= cap:
                break
            kept.extend(page)
            before += sum(i[1] for i in page)
        expected.update((listener, i[0], i[2]) for i in kept)
    got = Counter((r.listener_id, _utc_ms(r.played_at), r.track_id)
                  for r in feed.run_take_within_budget(spark, folder).collect())
    assert got == expected


def _utc_ms(ts):
    """Epoch milliseconds of a UTC wall-clock timestamp as collected from the session."""
    return calendar.timegm(ts.utctimetuple()) * 1000 + ts.microsecond // 1000


def test_catch_up_lands_what_one_uncapped_sync_lands(spark):
    folder = oracle.tables_dir("odd")
    caught = sync.run_sync_until_caught_up(spark, folder).collect()
    once = {r.listener_id: (r.n_items, r.cursor_ms) for r in sync.run_sync_recent_plays(spark, folder).collect()}
    assert {r.listener_id: (r.n_items, r.cursor_ms) for r in caught} == once
    assert all(r.runs > 1 for r in caught)
