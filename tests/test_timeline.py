from datetime import datetime

from playlog.operators import timeline
from playlog.operators.quality import check_not_null
from playlog.schemas import HISTORICAL_PLAYS, RECENT_PLAYS

T10 = datetime(2024, 3, 1, 10)


def hist(spark, rows):
    return spark.createDataFrame(rows, HISTORICAL_PLAYS)


def recent(spark, rows):
    return spark.createDataFrame(rows, RECENT_PLAYS)


def r(listener, at, tid="t1", name="One", artist="Lead"):
    return (listener, at, name, artist, "First", tid, "ar", "al", 1000)


def h(listener, at, tid="t1", name="One", artist="Lead", skipped=None):
    return (listener, at, name, artist, "First", tid, skipped)


def keyed(df):
    return sorted((x.listener_id, x.played_at, x.track_id, x.source, x.artist_name) for x in df.collect())


def test_history_wins_and_instants_compare_exactly(spark):
    out = timeline.all_plays(
        hist(spark, [h(1, T10, "th"), h(1, datetime(2024, 3, 1, 11), "t2"), h(1, datetime(2024, 3, 1, 11), "t1"),
                     h(1, datetime(2024, 3, 1, 12), artist=None), h(1, datetime(2024, 3, 1, 13), artist="")]),
        recent(spark, [r(1, T10, "tr"), r(1, datetime(2024, 3, 1, 10, 0, 0, 250000)),
                       r(1, datetime(2024, 3, 1, 12), "t12"), r(2, T10, artist=None)]))
    assert keyed(out) == [
        (1, T10, "th", "historical", "Lead"),
        (1, datetime(2024, 3, 1, 10, 0, 0, 250000), "t1", "current", "Lead"),
        (1, datetime(2024, 3, 1, 11), "t1", "historical", "Lead"),
        (1, datetime(2024, 3, 1, 12), "t12", "current", "Lead"),
        (1, datetime(2024, 3, 1, 13), "t1", "historical", ""),
        (2, T10, "t1", "current", None),
    ]
    times = [x.played_at for x in out.collect()]
    assert times == sorted(times, reverse=True)
    checks = {x.column_name: (x.failures, x.passed) for x in check_not_null(out).collect()}
    assert checks == {"played_at": (0, True), "track_name": (0, True), "artist_name": (1, False)}


def test_null_ids_sort_last_within_a_source(spark):
    out = timeline.build_timeline(
        hist(spark, [h(1, T10, None), h(1, T10, "t9"), h(1, T10, "t9", skipped=True),
                     h(1, T10, "t9", skipped=False)]),
        recent(spark, []))
    row = out.collect()[0]
    assert (row.track_id, row.skipped) == ("t9", False)


def test_duplicates_and_overlap_reports(spark):
    hh = hist(spark, [h(1, T10), h(1, T10), h(1, datetime(2024, 3, 2))])
    rr = recent(spark, [r(1, T10), r(1, datetime(2024, 3, 3))])
    dups = sorted((x.source, x.winner_source) for x in timeline.timeline_duplicates(hh, rr).collect())
    assert dups == [("current", "historical"), ("historical", "historical")]
    rep = timeline.source_overlap_report(hh, rr).collect()[0]
    assert (rep.historical_instants, rep.current_instants, rep.both_instants, rep.timeline_rows) == (2, 2, 1, 3)


def test_result_ignores_input_order_and_partitioning(spark):
    rows_h = [h(1, datetime(2024, 3, 1, i % 5), f"t{i % 3}", skipped=(i % 2 == 0)) for i in range(40)]
    rows_r = [r(1, datetime(2024, 3, 1, i % 7), f"t{i % 4}") for i in range(40)]
    a = timeline.build_timeline(hist(spark, rows_h), recent(spark, rows_r))
    b = timeline.build_timeline(hist(spark, list(reversed(rows_h))).repartition(7),
                                recent(spark, list(reversed(rows_r))).repartition(3))
    assert sorted(a.collect()) == sorted(b.collect())
