"""Merge many small landed play batches into few larger ones.

Every sync lands one object per listener, so a zone fills with small objects that each
full reload parses one by one.  Compaction joins the item lists of a listener's readable
objects as text, so each item keeps its whole JSON, with fields that no load uses.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.operators.loads import load_recent_plays
from playlog.plans.common import raw_inputs, spill
from playlog.schemas import OBJECTS, PLAY_BATCH
from playlog.session import scratch_dir
from playlog.sinks import land_objects, merge_landed_objects, read_landed_objects
from playlog.sinks.landing import HOLDS, KEY

#: Bytes of JSON after which a merged object is complete.
MERGED_BYTES = 64 << 20


def _item_list(body: Column) -> Column:
    """The text between the brackets of ``items``: as written when that is the only field, else as parsed."""
    only_items = F.to_json(F.json_object_keys(body)) == '["items"]'
    listed = F.when(only_items, F.regexp_extract(body, r'(?s)^\s*\{\s*"items"\s*:\s*\[(.*)\]\s*\}\s*$', 1))
    parsed = F.regexp_extract(F.from_json(body, "items string").getField("items"), r"(?s)^\[(.*)\]$", 1)
    return F.trim(F.coalesce(F.when(listed != "", listed), parsed))


def merge_batches(objects: DataFrame, merged_bytes: int = MERGED_BYTES) -> DataFrame:
    """``objects`` with the readable small ones of each listener merged, as one ``{"items": [...]}`` each.

    Takes and returns ``holds``, the keys that an object was merged from.  Unreadable
    objects, names that no load reads, objects of ``merged_bytes`` or more and a
    listener's only small object stay exactly as they are.
    """
    readable = F.col(KEY).endswith(".json") & F.from_json("body", PLAY_BATCH).getField("items").isNotNull()
    sized = spill(objects.select(KEY, "listener_id", "last_modified", F.octet_length("body").cast("bigint").alias("bytes"), readable.alias("readable")))
    oldest_first = Window.partitionBy("listener_id").orderBy("last_modified", KEY)
    # Only names and sizes are sorted here.  A new object begins once the earlier ones fill the last.
    small = sized.where(F.col("readable") & (F.col("bytes") < merged_bytes)).withColumn(
        "part", F.floor((F.sum("bytes").over(oldest_first) - F.col("bytes")) / merged_bytes))
    parts = small.withColumn("members", F.count("*").over(Window.partitionBy("listener_id", "part"))).where("members > 1").select(KEY, "part")
    marked = spill(objects.join(parts, KEY, "left"))
    chosen = marked.where("part IS NOT NULL").withColumn("text", _item_list(F.col("body")))
    entries = F.array_sort(F.collect_list(F.struct("last_modified", KEY, "text")))
    texts = F.transform(F.filter("entries", lambda e: e["text"] != ""), lambda e: e["text"])
    run = uuid.uuid4().hex[:12]
    merged = (chosen.groupBy("listener_id", "part")
              .agg(entries.alias("entries"), F.flatten(F.collect_list(F.coalesce(HOLDS, F.array()))).alias("before"), F.max("last_modified").alias("last_modified"))
              .select(F.format_string(f"plays/l%s/merged_{run}_%s.json", F.col("listener_id").cast("string"), F.col("part").cast("string")).alias(KEY),
                      "listener_id", "last_modified", F.concat(F.lit('{"items": ['), F.array_join(texts, ", "), F.lit("]}")).alias("body"),
                      F.concat("before", F.transform("entries", lambda e: e[KEY])).alias(HOLDS)))
    return marked.where("part IS NULL").select(*merged.columns).unionByName(merged)


def compact_play_batches(spark: SparkSession, landing: str, merged_bytes: int = MERGED_BYTES) -> None:
    """Merge the small play batches of the zone at ``landing``; loads give the same rows afterwards.

    The merged objects count only once all of them are complete, so a run that fails
    changes nothing and can be repeated.  Streams that follow the zone see no new object.
    """
    merge_landed_objects(spark, landing, lambda objects: merge_batches(objects, merged_bytes))


def run_compact_play_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recent plays of all landed batches, loaded after the batches were merged."""
    landing = scratch_dir(spark, "compacted")
    land_objects(raw_inputs(spark, tables_dir)["play_batches"].select(*[f.name for f in OBJECTS.fields]), landing)
    compact_play_batches(spark, landing)
    return load_recent_plays(read_landed_objects(spark, landing))
