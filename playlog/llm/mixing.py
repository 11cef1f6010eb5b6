"""Mix document sources to target word weights by pivotal rounding.

Every source gets a target number of words.  A document should then be taken
``target / source size`` times, a fraction that has to become a whole number of
copies.  Rounding is dependent: two documents swap fractional mass at random
until one of them is whole, so the copies of a source add up to its target
instead of scattering around it.  Partners have similar sizes, hence words add
up as well.  Groups of bounded size settle in parallel, and the one document
each group leaves open meets those of other groups in the next level of a
reduction tree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.llm.common import WORD, empty_if_null, read_table, stored, unused_name

#: Documents that one group of the reduction tree settles, on average at the leaves and at most above.
FAN_IN = 128

#: Weights of the sources in code point order, repeated for as many sources as there are.
WEIGHTS = (3, 1, 2)


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = 1.5, max_copies: float = 2.0) -> DataFrame:
    """Target words per source, from rows of (source, size).

    All targets add up to ``share`` of all words.  They follow ``weights``, but
    none passes ``max_copies`` times its source; what is cut off goes to the other
    sources by weight.  ``share`` may not pass ``max_copies``.  The window without
    a partition sees one row per source.
    """
    if not 0 <= share <= max_copies:
        raise ValueError("share must lie between 0 and max_copies")
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights) + 1)
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("place", F.row_number().over(by_name) - 1)
              .withColumn("weight", weight)
              .withColumn("cap", F.col("source_size") * max_copies)
              .withColumn("room", F.col("cap") / F.col("weight")))
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (totals.withColumn("level", level)
            .withColumn("fill", F.first(F.when(F.col("level") <= F.col("room") * (1 + 1e-12), F.col("level")), ignorenulls=True)
                        .over(by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .select("source", "source_size", F.least("cap", F.col("fill") * F.col("weight")).alias("target")))


def _settle(items: Column, seed: int) -> Column:
    """Pivotal rounding along ``items``: the settled documents, and the one still open."""
    settled_type = "array<struct<doc_id:bigint,size:bigint,repeats:bigint,copies:bigint>>"

    def step(state: Column, item: Column) -> Column:
        mine, other = state["open"], item
        total = mine["part"] + other["part"]
        draw = F.pmod(F.xxhash64(F.lit(seed), mine["doc_id"], other["doc_id"]), F.lit(1 << 52)) / float(1 << 52)
        low = total < 1.0
        # Below 1 in total one of the two drops to zero, else one rises to one.
        mine_settles = draw * F.when(low, total).otherwise(2.0 - total) < F.when(low, other["part"]).otherwise(1.0 - other["part"])
        done = F.when(mine_settles, mine).otherwise(other)
        rest = F.when(mine_settles, other).otherwise(mine)
        settled = F.struct(done["doc_id"].alias("doc_id"), done["size"].alias("size"), done["repeats"].alias("repeats"),
                           (done["whole"] + F.when(low, 0).otherwise(1)).cast("bigint").alias("copies"))
        left = F.struct(rest["size"].alias("size"), rest["doc_id"].alias("doc_id"), rest["repeats"].alias("repeats"), rest["whole"].alias("whole"),
                        F.when(low, total).otherwise(total - 1.0).alias("part"))
        return F.struct(left.alias("open"), F.concat(state["settled"], F.array(settled)).alias("settled"))

    start = F.struct(items[0].alias("open"), F.array().cast(settled_type).alias("settled"))
    return F.aggregate(F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0))), start, step)


def mixing_plan(docs: DataFrame, **options) -> DataFrame:
    """How often the mix takes each row of ``docs``: doc_id, source, size, source_size, target, copies.

    A null text has size 0 and never counts.  A null source is a source of its own.
    Rows that agree in doc_id, source and size share one decision, and each has its row
    here; a null doc_id is an id like any other.  An empty table gives an empty plan.
    The draws hash ids only, so reruns agree however the rows are partitioned.
    """
    each = F.explode(F.sequence(F.lit(1).cast("bigint"), "repeats"))
    return _decisions(docs, **options).withColumn("repeats", each).drop("repeats")


def _decisions(docs: DataFrame, weights=WEIGHTS, share: float = 1.5, max_copies: float = 2.0, seed: int = 7) -> DataFrame:
    """The plan with one row for all rows that share a decision, and their number, ``repeats``."""
    size = F.regexp_count(empty_if_null(F.col("text")), F.lit(WORD)).cast("bigint")
    sizes = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "source", size.alias("size")), "mix-sizes")
    targets = stored(source_targets(sizes, weights, share, max_copies), "mix-targets")
    units = sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("repeats")).alias("u").join(targets.alias("t"), F.col("u.source").eqNullSafe(F.col("t.source")))
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (units.select("u.doc_id", "u.source", "size", "repeats", wanted.alias("wanted"))
             .withColumn("whole", F.floor("wanted")).withColumn("part", F.col("wanted") - F.col("whole")))
    sure = (F.col("part") == 0) | (F.col("size") == 0)
    done = [units.filter(sure).select("source", "doc_id", "size", "repeats", F.col("whole").alias("copies"))]

    slots = max(1, -(-sizes.count() // FAN_IN))
    open_rows = units.filter(~sure).select(
        "source", F.floor(F.log2(F.col("size") * F.col("repeats")) * 4).alias("band"), F.pmod(F.xxhash64("doc_id"), F.lit(slots)).alias("slot"),
        F.struct("size", "doc_id", "repeats", "whole", "part").alias("item"))
    level = 0
    while True:
        groups = ["source"] if slots == 0 else ["source", "band", "slot"]
        grouped = (open_rows.groupBy(*groups).agg(F.sort_array(F.collect_list("item")).alias("items"))
                   .select(*groups, _settle(F.col("items"), seed + level).alias("state")))
        grouped = stored(grouped, f"mix-level-{level}")
        done.append(grouped.select("source", F.inline("state.settled")))
        if slots == 0:
            break
        slots = 0 if slots == 1 else -(-slots // FAN_IN)
        open_rows = grouped.select("source", "band", F.floor(F.col("slot") / FAN_IN).alias("slot"), F.col("state.open").alias("item"))
        level += 1

    last = F.col("state.open")
    draw = F.pmod(F.xxhash64(F.lit(seed), last["doc_id"]), F.lit(1 << 52)) / float(1 << 52)
    done.append(grouped.select("source", last["doc_id"].alias("doc_id"), last["size"].alias("size"), last["repeats"].alias("repeats"),
                               (last["whole"] + (draw < last["part"]).cast("int")).alias("copies")))
    copies = reduce(DataFrame.unionByName, done)
    return (copies.alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
            .select("doc_id", "c.source", "size", "source_size", "target", "repeats", F.col("copies").cast("bigint").alias("copies")))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as :func:`mixing_plan` takes it."""
    plan = _decisions(docs, **options).filter("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("copies").alias("_copies"))
    size = F.regexp_count(empty_if_null(docs["text"]), F.lit(WORD)).cast("bigint")
    same = (docs["doc_id"].eqNullSafe(plan["_id"]) & docs["source"].eqNullSafe(plan["_source"]) & (size == plan["_size"]))
    copy = unused_name("copy", docs)
    return docs.join(plan, same).select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1).cast("bigint"), plan["_copies"])).alias(copy)).drop(copy)


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mix takes from every document of the corpus."""
    plan = mixing_plan(read_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
