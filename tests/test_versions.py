"""Tables that are refreshed together, and feed scans that skip old files."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from playlog.operators import cursor
from playlog.schemas import ALL_PLAYS, ALL_TRACKS, RECENT_PLAYS
from playlog.plans.refresh import refresh_tables
from playlog.sinks.versions import new_version, read_current_table
from rawdata import batch_objects, envelope, export_files, item, track_doc, track_docs

NOW = datetime(2024, 6, 1, tzinfo=timezone.utc)


def test_a_failed_refresh_leaves_all_earlier_tables(spark, scratch):
    def counts():
        return [read_current_table(spark, scratch, name, schema).count() for name, schema in (("recent_plays", RECENT_PLAYS), ("all_plays", ALL_PLAYS), ("all_tracks", ALL_TRACKS))]

    def plays(n):
        return batch_objects(spark, [("plays/l1/a.json", 1, envelope(*[item(f"2024-05-0{i + 1}T00:00:00.000Z") for i in range(n)]))])

    history, docs = export_files(spark, []), track_docs(spark, [("track_t1_20240501_000000.json", track_doc("t1"))])
    assert counts() == [0, 0, 0]
    refresh_tables(plays(2), history, docs, scratch, NOW)
    assert counts() == [2, 2, 1]
    opened = read_current_table(spark, scratch, "all_plays", ALL_PLAYS)
    with pytest.raises(Exception, match="lost"):
        refresh_tables(plays(5), history, docs.withColumn("body", F.when(F.rand() < 2, F.raise_error(F.lit("lost")))), scratch, NOW)
    assert counts() == [2, 2, 1]
    refresh_tables(plays(5), history, docs, scratch, NOW)
    assert counts() == [5, 5, 1] and opened.count() == 2


def test_a_version_counts_only_after_its_block(spark, scratch):
    rows = spark.createDataFrame([(1,)], "n int")
    with new_version(spark, scratch) as tables:
        rows.write.parquet(f"{tables}/t")
        assert read_current_table(spark, scratch, "t", rows.schema).isEmpty()
    assert read_current_table(spark, scratch, "t", rows.schema).count() == 1


def test_feed_scans_are_bounded_by_the_oldest_cursor(spark, scratch):
    # Made-up feed: one play a day of two listeners; the second has never been synced, a third has no plays.
    track = "named_struct('id', 't', 'name', 'n', 'duration_ms', 1, 'artists', array(named_struct('id', 'a', 'name', 'A')), 'album', named_struct('id', 'b', 'name', 'B')) AS track"
    days = spark.range(60).selectExpr("id % 2 + 1 AS listener_id", "date_format(timestamp'2024-03-01' + make_interval(0, 0, 0, int(id)), \"yyyy-MM-dd'T'HH:mm:ss.SSS'Z'\") AS played_at",
                                      "timestamp'2024-03-01' AS available_at", track)
    days.write.parquet(os.path.join(scratch, "feed"))
    feed = spark.read.parquet(os.path.join(scratch, "feed"))
    def ms(day):
        return int(datetime(2024, *day, tzinfo=timezone.utc).timestamp() * 1000)
    rows = [(1, ms((1, 1)), ms((4, 10))), (2, ms((4, 1)), None), (3, ms((1, 1)), ms((4, 20)))]
    cursors = spark.createDataFrame(rows, "listener_id long, start_ms long, cursor_ms long")
    for restart in (False, True):
        got = cursor.extract_since(feed, cursors, NOW, restart)
        since = {r[0]: r[1] if restart or r[2] is None else r[2] for r in rows}
        everything = [(r["listener_id"], int(datetime.fromisoformat(r["played_at"]).timestamp() * 1000)) for r in feed.collect()]
        assert got.count() == sum(at > since[who] for who, at in everything)
        plan = got._jdf.queryExecution().executedPlan().toString()
        pushed = plan[plan.index("PushedFilters"):]
        assert ("GreaterThanOrEqual(played_at,2024-04-10T00:00:00)" in pushed) != restart
        assert ("GreaterThanOrEqual(played_at,2024-01-01T00:00:00)" in pushed) == restart
    assert cursor.extract_since(feed, cursors.limit(0), NOW).isEmpty()
