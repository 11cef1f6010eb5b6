"""Track lookups through a service that answers one id per call.

Pending ids wait in a queue, most played first.  A run works through it in pieces: calls
go out in queue order at one pace for the whole run, and the documents of a piece
land before the next piece starts.  Every answer is first written down in a call log.  So
a run that is stopped has landed the most played tracks, and the next one lands what the
log still holds, then looks up only what is missing.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions import track_doc_key
from playlog.operators import tracks
from playlog.operators.ranking import row_numbers
from playlog.plans.enrichment import LANDED_DOCS, landed_listing, write_track_docs
from playlog.sources import list_landed_ids, read_or_empty

#: Seconds to wait after each successful call.
PAUSE = 0.1
#: Ids looked up between two landings.
PIECE = 1000

_CALLS = "track_id string, priority int, body string, fetched_at timestamp"


def lookup_queue(pending: DataFrame) -> DataFrame:
    """Each distinct pending id once, with its ``priority``: most plays first, then by id."""
    order = [F.col("play_count").desc(), F.col("track_id").asc()]
    return row_numbers(tracks.pending_ids(pending), "priority", order=order).select("track_id", F.col("priority").cast("int"))


def _call_service(fetch: Callable[[str], str | None], calls_at_once: int, pause: float):
    """Calls for the ids of one task.  ``calls_at_once`` tasks that each wait so many pauses keep the pace of one."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bodies = []
            for track_id in batch["track_id"]:
                try:
                    body = fetch(track_id)
                except Exception:  # whatever a failed call raises, the id stays pending and the run goes on
                    body = None
                bodies.append(body)
                if body is not None and pause:
                    time.sleep(pause * calls_at_once)
            yield batch.assign(body=bodies)
    return run


def _land(calls: DataFrame, landing: str) -> None:
    found = calls.where(F.col("body").isNotNull())
    write_track_docs(found.select(track_doc_key(F.col("track_id"), F.col("fetched_at")).alias("object_key"), F.col("track_id").alias("requested_id"),
                                  "fetched_at", F.col("fetched_at").alias("last_modified"), "body"), landing)


def land_logged_calls(spark: SparkSession, landing: str, log: str) -> None:
    """Land documents that a stopped run had received but not landed."""
    calls = read_or_empty(spark, log, _CALLS, recursiveFileLookup=True).where("body IS NOT NULL")
    landed = read_or_empty(spark, landing, LANDED_DOCS).select(F.col("requested_id").alias("track_id"), "fetched_at")
    lost = calls.join(landed, ["track_id", "fetched_at"], "left_anti")
    if not lost.isEmpty():
        _land(lost, landing)


def look_up_in_order(queue: DataFrame, fetch: Callable[[str], str | None], landing: str, log: str, fetched_at: datetime,
                     pause: float = PAUSE, calls_at_once: int = 1, piece: int = PIECE, at_most: int | None = None) -> DataFrame:
    """Call ``fetch`` for the ids of ``queue`` in order of ``priority``; returns ``track_id, priority, found`` per call.

    ``queue`` is numbered without gaps, as by :func:`lookup_queue`.
    ``fetch(track_id)`` returns the document as JSON text.  None or any exception is a
    miss, which never stops the run.  Documents land in ``landing`` after every ``piece``
    ids, and answers go to the call log under ``log``.  The run stops after ``at_most``
    ids, for example to keep a daily quota.  A service that takes longer than
    ``pause`` seconds a call can have ``calls_at_once``: neighbours in the queue are then
    called side by side, and all together keep the pace that one caller would.
    """
    spark = queue.sparkSession
    run = f"{log}/run-{uuid.uuid4().hex}"
    # Sorted files, so that each piece reads only its own part of the queue.
    queue.repartitionByRange("priority").sortWithinPartitions("priority").write.parquet(f"{run}/queue")
    waiting = spark.read.parquet(f"{run}/queue")
    ends = waiting.agg(F.min("priority").alias("first"), F.max("priority").alias("last")).first()
    places = range(ends["first"], ends["last"] + 1)[:at_most] if ends["first"] is not None else range(0)
    for start in range(0, len(places), piece):
        now = places[start:start + piece]
        mine = waiting.where(F.col("priority").between(now[0], now[-1]))
        dealt = mine.repartitionById(calls_at_once, (F.col("priority") % calls_at_once).cast("int")).sortWithinPartitions("priority")
        answers = f"{run}/calls/from-{now[0]:010d}"
        (dealt.mapInPandas(_call_service(fetch, calls_at_once, pause), "track_id string, priority int, body string")
              .withColumn("fetched_at", F.lit(fetched_at).cast("timestamp")).write.parquet(answers))
        _land(spark.read.schema(_CALLS).parquet(answers), landing)
    calls = read_or_empty(spark, f"{run}/calls", _CALLS, recursiveFileLookup=True)
    return calls.select("track_id", "priority", F.col("body").isNotNull().alias("found"))


def enrich_by_service(timeline: DataFrame, docs: DataFrame, fetch: Callable[[str], str | None], landing: str, log: str,
                      fetched_at: datetime, **options) -> DataFrame:
    """Look played tracks up that have no landed document yet; see :func:`look_up_in_order` for ``options``.

    ``docs`` lists documents landed elsewhere; those in ``landing`` count too, by the id
    that was requested.  The result has one row per call; ids not found stay pending.
    """
    spark = timeline.sparkSession
    land_logged_calls(spark, landing, log)
    landed = list_landed_ids(landed_listing(spark, docs, landing))
    queue = lookup_queue(tracks.pending_tracks(tracks.track_play_counts(timeline), landed))
    return look_up_in_order(queue, fetch, landing, log, fetched_at, **options)
