"""Lookups through a service: order, pace, landing on the way, and going on after a stop."""

import os
import time

import pytest
from pyspark.sql import functions as F

import rawdata
from playlog.plans import lookups
from playlog.plans.common import SNAPSHOT_TIME
from playlog.plans.enrichment import read_landed_docs


@pytest.fixture()
def plays(spark):
    """Made-up plays: track number n is played 20 - n times; one id has an underscore, one play has no id."""
    names = [(f"t_{n}" if n == 3 else f"t{n}", 20 - n) for n in range(12)] + [(None, 5)]
    return spark.createDataFrame([(i, "name") for i, times in names for _ in range(times)], "track_id string, track_name string")


def service(calls):
    """A made-up service that notes each call in a folder and knows no track with a 5 or 0 in its id."""
    os.makedirs(calls, exist_ok=True)

    def fetch(track_id):
        with open(f"{calls}/{time.time_ns()}-{track_id}", "x"):
            pass
        if "5" in track_id:
            raise RuntimeError("service error")
        return None if "0" in track_id else '{"id": "%s"}' % track_id
    return fetch


def called(calls):
    return [name.split("-")[1] for name in sorted(os.listdir(calls))]


def ids(df, column="requested_id"):
    return sorted(r[column] for r in df.collect())


def test_a_stopped_run_has_landed_the_most_played_and_the_next_does_the_rest(spark, plays, scratch):
    docs = rawdata.track_docs(spark, [("track_t1_20240501_000000.json", rawdata.track_doc("t1"))])
    landing, log, calls = (os.path.join(scratch, n) for n in ("docs", "log", "calls"))
    by_plays = ["t0", "t2", "t_3", "t4", "t5", "t6", "t7", "t8", "t9", "t10", "t11"]
    first = lookups.enrich_by_service(plays, docs, service(calls), landing, log, SNAPSHOT_TIME, pause=0, piece=2, at_most=6)
    assert called(calls) == by_plays[:6]
    assert ids(read_landed_docs(spark, landing)) == sorted(["t2", "t_3", "t4", "t6"])
    assert {r["track_id"]: (r["priority"], r["found"]) for r in first.collect()} == {
        i: (k + 1, i not in ("t0", "t5")) for k, i in enumerate(by_plays[:6])}
    second = lookups.enrich_by_service(plays, docs, service(calls + "2"), landing, log, SNAPSHOT_TIME, pause=0, piece=100)
    assert called(calls + "2") == ["t0", "t5", "t7", "t8", "t9", "t10", "t11"]
    assert ids(second.where(~F.col("found")), "track_id") == ["t0", "t10", "t5"]
    assert ids(read_landed_docs(spark, landing)) == sorted(set(by_plays) - {"t0", "t5", "t10"})


def test_documents_received_but_not_landed_are_not_looked_up_again(spark, plays, scratch, monkeypatch):
    landing, log, calls = (os.path.join(scratch, n) for n in ("docs", "log", "calls"))
    docs, land, landings = rawdata.track_docs(spark, []), lookups._land, []

    def failing(received, folder):  # the second landing fails
        landings.append(folder)
        if len(landings) == 2:
            raise OSError("no space")
        land(received, folder)

    monkeypatch.setattr(lookups, "_land", failing)
    with pytest.raises(OSError):
        lookups.enrich_by_service(plays, docs, service(calls), landing, log, SNAPSHOT_TIME, pause=0, piece=4)
    assert len(called(calls)) == 8 and ids(read_landed_docs(spark, landing)) == ["t1", "t2", "t_3"]
    monkeypatch.undo()
    lookups.enrich_by_service(plays, docs, service(calls + "2"), landing, log, SNAPSHOT_TIME, pause=0)
    assert called(calls + "2") == ["t0", "t5", "t8", "t9", "t10", "t11"]
    assert ids(read_landed_docs(spark, landing)) == sorted(["t1", "t2", "t_3", "t4", "t6", "t7", "t8", "t9", "t11"])


def test_callers_side_by_side_keep_one_pace(spark, scratch):
    queue = spark.createDataFrame([(f"t{'x' * n}", n) for n in range(1, 11)], "track_id string, priority int")
    calls = os.path.join(scratch, "calls")
    lookups.look_up_in_order(queue, service(calls), os.path.join(scratch, "docs"), os.path.join(scratch, "log"), SNAPSHOT_TIME, pause=0.2, calls_at_once=2)
    times = sorted(int(name.split("-")[0]) for name in os.listdir(calls))
    # Ten calls in two tasks: each task waits four times between its five, twice the pause each time.
    assert len(times) == 10 and times[-1] - times[0] >= 4 * 2 * 0.2 * 1e9


def test_an_empty_queue_calls_nothing(spark, scratch):
    queue = spark.createDataFrame([], "track_id string, priority int")
    assert lookups.look_up_in_order(queue, None, os.path.join(scratch, "docs"), os.path.join(scratch, "log"), SNAPSHOT_TIME).isEmpty()
