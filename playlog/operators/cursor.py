"""Cursor-based extraction from the play feed.

The feed is a DataFrame of play items (``listener_id``, ISO ``played_at``
text, ``track`` struct, ``available_at``).  ``now`` bounds what the feed shows:
only rows with ``available_at <= now`` are visible.  Saved cursors are epoch
milliseconds per listener (``start_ms``, ``cursor_ms``).
"""

from __future__ import annotations

from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions import encode_json, parse_feed_ts, to_epoch_ms
from playlog.operators.flatten import flatten_plays

PAGE_SIZE = 50
#: Soft cap on one batch: 1 GiB of item JSON.
MAX_BATCH_BYTES = 2 ** 30


def epoch_ms(at: datetime) -> int:
    if at.tzinfo is None:
        at = at.replace(tzinfo=timezone.utc)
    return int(at.timestamp() * 1000)


def visible_feed(feed: DataFrame, now: datetime) -> DataFrame:
    """Feed rows visible at ``now``, with the parsed ``played_ts`` and its ``played_ms``."""
    played = parse_feed_ts(F.col("played_at"))
    return (feed.where(F.col("available_at") <= F.lit(now))
            .withColumn("played_ts", played)
            .withColumn("played_ms", to_epoch_ms(played)))


def sync_since(cursors: DataFrame, restart: bool = False) -> Column:
    """Lower bound of a sync: the saved cursor, or the fixed start if none or on restart."""
    if restart:
        return F.col("start_ms")
    return F.coalesce(F.col("cursor_ms"), F.col("start_ms"))


#: Listeners without a cursor that a feed scan names one by one.
NAMED_LISTENERS = 1000


def since_bound(cursors: DataFrame, restart: bool = False) -> Column:
    """A filter on feed rows that every play after its listener's cursor passes, for the scan to skip old files.

    Two small aggregates over the cursors give the oldest saved cursor and the listeners
    without one.  Those are named in the filter, so that they do not open the whole
    feed for everyone else; only when they are too many does the oldest start hold for all.
    ``played_at`` is ISO text, whose first 19 characters sort by time.
    """
    oldest = F.min(sync_since(cursors, restart))
    new = F.lit(True) if restart else F.col("cursor_ms").isNull()
    groups = {r["new"]: r["since"] for r in cursors.groupBy(new.alias("new")).agg(oldest.alias("since")).collect()}
    names = [r["listener_id"] for r in cursors.where(new).select("listener_id").distinct().limit(NAMED_LISTENERS + 1).collect()] if len(groups) > 1 else []

    def from_time(ms: int | None) -> Column:
        if ms is None:
            return F.lit(False)  # no cursor and no start: no play is after it
        return F.col("played_at") >= datetime.fromtimestamp(ms // 1000, timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")

    if not groups:
        return F.lit(False)
    if len(groups) > 1 and len(names) <= NAMED_LISTENERS:
        return from_time(groups[False]) | (F.col("listener_id").isin(names) & from_time(groups[True]))
    return from_time(min((ms for ms in groups.values() if ms is not None), default=None))


def feed_in_range(feed: DataFrame, cursors: DataFrame, now: datetime,
                  restart: bool = False) -> DataFrame:
    """Visible feed rows of listeners in ``cursors`` with ``since < played_ms < now``.

    Adds ``since_ms``.  Rows whose ``played_at`` does not parse are left out.
    The cursor table is joined by listener; adaptive execution broadcasts it
    when small and splits a listener that holds a large share of the feed.
    """
    now_ms = epoch_ms(now)
    state = cursors.select("listener_id", sync_since(cursors, restart).alias("since_ms"))
    return (visible_feed(feed.where(since_bound(cursors, restart)), now)
            .where(F.col("played_ms") < F.lit(now_ms))
            .join(state, "listener_id")
            .where(F.col("played_ms") > F.col("since_ms")))


def extract_since(feed: DataFrame, cursors: DataFrame, now: datetime,
                  restart: bool = False) -> DataFrame:
    """Each listener's feed plays between its saved cursor and ``now``, flattened."""
    return flatten_plays(feed_in_range(feed, cursors, now, restart))


def advance_cursor(cursors: DataFrame, batch: DataFrame) -> DataFrame:
    """Next cursor per listener from an extracted batch (``listener_id, played_at``).

    ``cursor_ms`` becomes the newest play of the batch; an empty batch leaves
    the saved cursor as it is.
    """
    stats = (batch.withColumn("ms", to_epoch_ms(F.col("played_at")))
             .groupBy("listener_id")
             .agg(F.count(F.lit(1)).alias("n_items"), F.min("ms").alias("oldest_ms"),
                  F.max("ms").alias("newest_ms")))
    return (cursors.select("listener_id", "cursor_ms").join(stats, "listener_id", "left")
            .select("listener_id",
                    F.coalesce(F.col("n_items"), F.lit(0)).cast("long").alias("n_items"),
                    "oldest_ms", "newest_ms",
                    F.coalesce(F.col("newest_ms"), F.col("cursor_ms")).alias("cursor_ms")))


def latest_page(feed: DataFrame, cursors: DataFrame, now: datetime,
                page_size: int = PAGE_SIZE) -> DataFrame:
    """The ``page_size`` newest visible plays before each listener's saved cursor.

    Ties on ``played_at`` order by track id (NULLs last), then track name.
    Filtering on ``row_number`` lets Spark keep only the top rows per listener
    in each task before the shuffle, so a very active listener costs no more
    than any other.
    """
    saved = cursors.where(F.col("cursor_ms").isNotNull()).select("listener_id", "cursor_ms")
    rows = (visible_feed(feed, now).join(saved, "listener_id")
            .where(F.col("played_ms") < F.col("cursor_ms")))
    w = Window.partitionBy("listener_id").orderBy(
        F.col("played_ts").desc(), F.col("track.id").asc_nulls_last(),
        F.col("track.name").asc_nulls_last())
    return (rows.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= page_size)
            .select("listener_id", F.col("rank").cast("int"), F.col("played_ts").alias("played_at"),
                    F.col("track.id").alias("track_id"), F.col("track.name").alias("track_name")))


def feed_item() -> Column:
    """A feed row as the item object of a play batch: its track and its ``played_at`` text."""
    return F.struct(F.col("track"), F.col("played_at"))


def newest_first() -> list[Column]:
    """Newest first, with enough tiebreaks that rows left equal are interchangeable."""
    return [F.col("played_ms").desc(), F.col("track.id").asc_nulls_last(),
            F.col("track.name").asc_nulls_last(), F.col("played_at").asc(),
            F.col("item_json").asc()]


def number_pages(items: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Each listener's items numbered newest first, in pages of ``page_size``.

    ``items`` may carry ``skip_rows``: how many of a listener's newest rows an
    earlier batch took already.  Adds ``item_json``, ``item_bytes`` and ``page``
    (1 for the newest), and for a later batch to go on from: ``position``,
    ``tie_position`` (place among the rows of the same instant) and ``is_last``
    (no older row in the range).
    """
    skip = F.coalesce(F.col("skip_rows"), F.lit(0)) if "skip_rows" in items.columns else F.lit(0)
    listener = Window.partitionBy("listener_id")
    order = listener.orderBy(*newest_first())
    return (items.withColumn("item_json", encode_json(feed_item()))
            .withColumn("item_bytes", F.octet_length("item_json").cast("long"))
            .withColumn("_row", F.row_number().over(order))
            .withColumn("is_last", F.lead(F.lit(1)).over(order).isNull())
            .withColumn("tie_position", F.col("_row") - F.rank().over(listener.orderBy(newest_first()[0])) + 1)
            .withColumn("position", F.col("_row") - skip)
            .where(F.col("position") > 0)
            .withColumn("page", F.floor((F.col("position") - 1) / page_size).cast("long") + 1).drop("_row"))


def take_within_budget(items: DataFrame, max_bytes: int = MAX_BATCH_BYTES,
                       page_size: int = PAGE_SIZE) -> DataFrame:
    """Whole pages of ``page_size`` items per listener, newest first, within a byte cap.

    A page is taken while the bytes of the pages before it are under
    ``max_bytes``, so the page that crosses the cap stays and the first page
    always does.  Adds ``bytes_before`` and the columns of :func:`number_pages`.
    All of them come from running windows over one sort, which spills to disk.
    """
    order = Window.partitionBy("listener_id").orderBy(*newest_first())
    before = F.coalesce(F.sum("item_bytes").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    page_start = F.when((F.col("position") - 1) % page_size == 0, F.col("_before"))
    return (number_pages(items, page_size)
            .withColumn("_before", before)
            .withColumn("bytes_before", F.last(page_start, ignorenulls=True).over(
                order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .where(F.col("bytes_before") < F.lit(max_bytes)).drop("_before"))


def split_by_budget(numbered: DataFrame, max_bytes: int) -> DataFrame:
    """All numbered items, dealt to the batches that repeated :func:`take_within_budget` would take.

    Adds ``batch`` (1 for the newest).  In later batches ``until_ms`` and
    ``skip_rows`` tell where the batch before stopped.  Only the pages' sizes
    are walked one after another, listener by listener.
    """
    def deal(pages: pd.DataFrame) -> pd.DataFrame:
        pages = pages.sort_values("page", ignore_index=True)
        batch, before, stop, dealt = 1, 0, (None, None), []
        for i, size in enumerate(pages["bytes"]):
            if before >= max_bytes:
                batch, before, stop = batch + 1, 0, (pages["oldest_ms"][i - 1], pages["tied"][i - 1])
            before += size
            dealt.append((batch, *stop))
        found = pd.DataFrame(dealt, columns=["batch", "from_ms", "from_skip"]).astype("Int64")
        return pd.concat([pages[["listener_id", "page"]], found], axis=1)

    pages = numbered.groupBy("listener_id", "page").agg(
        F.sum("item_bytes").alias("bytes"), F.min("played_ms").alias("oldest_ms"),
        F.max_by("tie_position", "position").cast("long").alias("tied"))
    dealt = pages.groupBy("listener_id").applyInPandas(
        deal, "listener_id bigint, page bigint, batch bigint, from_ms bigint, from_skip bigint")
    return (numbered.join(dealt, ["listener_id", "page"])
            .withColumn("until_ms", F.coalesce("from_ms", "until_ms"))
            .withColumn("skip_rows", F.coalesce("from_skip", "skip_rows")).drop("from_ms", "from_skip"))
