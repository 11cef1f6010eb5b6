"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.common import stored


def connect(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: rows of (id, component) from links (a, b).

    Each pass points every id at its smallest neighbour, shortens the pointers to
    their roots, and goes on with the links between different roots, of which there
    are at most half as many.  Ids without links do not appear.
    """
    links = stored(links.filter("a <> b").distinct(), "links")
    passes = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        roots = stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("least")).select(
            "id", F.least("id", "least").alias("root")), "roots")
        while True:
            up = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
            shorter = stored(roots.join(up, "root").select("id", F.col("next").alias("root"), (F.col("root") != F.col("next")).alias("moved")), "roots")
            if shorter.filter("moved").isEmpty():
                break
            roots = shorter.select("id", "root")
        passes.append(roots)
        links = stored(links.join(roots.select(F.col("id").alias("a"), F.col("root").alias("x")), "a")
                       .join(roots.select(F.col("id").alias("b"), F.col("root").alias("y")), "b")
                       .filter("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
    if not passes:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    labels = passes[0]
    for roots in passes[1:]:
        higher = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        labels = labels.join(higher, "root", "left").select("id", F.coalesce("next", "root").alias("root"))
    return labels.withColumnRenamed("root", "component")
