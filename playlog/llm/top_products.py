"""Exact top-k search by inner product over norm-bucketed vectors.

Vectors stand in order of falling length, over the whole table, and are cut into blocks and
these into buckets.  Once a query has k scores, a vector must beat the k-th: that asks for a
cosine which grows as vectors get shorter.  Buckets where it passes 1 are skipped by
length.  In others, a few leading coordinates bound the cosine and leave the
candidates whose products are then computed exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.llm.common import read_table, stored
from playlog.operators.ranking import row_numbers

#: Vectors and queries that one task multiplies at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 1024
#: Vectors in a bucket of one length.
BUCKET_VECTORS = 512
#: Share of the coordinates, those with the largest spread first, that bound a cosine.
LEADING = 0.5
#: Above this share of remaining candidates one product of whole matrices is cheaper.
DENSE = 0.05


def _matrix(vectors: pd.Series) -> np.ndarray:
    width = max(map(len, vectors))
    return np.stack([np.pad(np.asarray(v, dtype=np.float64), (0, width - len(v))) for v in vectors])


def _offer(best: np.ndarray, owners: np.ndarray, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
    """Merge new scores (row by row) into the best ones, ties to the smaller id."""
    k = best.shape[1]
    all_scores, all_ids = np.hstack([best[rows], scores]), np.hstack([owners[rows], ids])
    order = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
    best[rows], owners[rows] = np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_ids, order, 1)


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                 floors: np.ndarray) -> pd.DataFrame:
    """The k best vectors of a block for each query, itself excluded: query_id, vec_id, score.

    Scores below a query's floor, its k-th best so far, may be missing.
    """
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, vectors))
    lengths, query_lengths = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    lead = np.argsort(-vectors.var(axis=0))
    lead, tail = lead[:int(width * LEADING)], lead[int(width * LEADING):]
    query_tails, vector_tails = np.linalg.norm(queries[:, tail], axis=1), np.linalg.norm(vectors[:, tail], axis=1)
    none = np.iinfo(np.int64).max
    best, owners = np.full((len(queries), k), -np.inf), np.full((len(queries), k), none)
    for at in range(0, len(ids), BUCKET_VECTORS):
        part = slice(at, at + BUCKET_VECTORS)
        needed = np.maximum(best[:, -1], floors)
        rows = np.flatnonzero(query_lengths * lengths[at] * (1 + 1e-9) >= needed)
        if not len(rows):
            continue
        chosen = None
        if np.isfinite(needed[rows]).all():
            bound = queries[np.ix_(rows, lead)] @ vectors[part][:, lead].T + np.outer(query_tails[rows], vector_tails[part])
            chosen = bound * (1 + np.sign(bound) * 1e-9) + 1e-6 >= needed[rows, None]
            rows, chosen = rows[chosen.any(axis=1)], chosen[chosen.any(axis=1)]
            if not len(rows):
                continue
        if chosen is None or chosen.mean() > DENSE:
            scores = queries[rows] @ vectors[part].T
        else:
            scores = np.full(chosen.shape, -np.inf)
            q, v = np.nonzero(chosen)
            scores[q, v] = np.einsum("ij,ij->i", queries[rows[q]], vectors[part][v])
        found = np.broadcast_to(ids[part], scores.shape)
        scores = np.where(found == query_ids[rows, None], -np.inf, scores)
        _offer(best, owners, rows, scores, np.where(np.isinf(scores), none, found))
    q, rank = np.nonzero(np.isfinite(best) & (best >= floors[:, None]))
    return pd.DataFrame({"query_id": query_ids[q], "vec_id": owners[q, rank], "score": best[q, rank].astype(np.int64)})


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the k highest inner products of each query.

    Both inputs have ``vec_id`` and ``vector`` with whole numbers, whose products must
    stay below 2**53.  Ties go to the smaller id; a query never finds its own id.
    Shorter vectors count as padded with zeros.  Rows with a null id take no part, and
    repeated rows count once.  With fewer than k others a query gets them all.

    The longest block of vectors is searched first, then rounds of twice as many blocks
    each.  A query goes on only while its own length times that of the longest vector left
    can reach its k-th score, so where lengths vary most vectors meet few queries.
    """
    def clean(df: DataFrame) -> DataFrame:
        length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
        return (df.filter("vec_id IS NOT NULL AND vector IS NOT NULL")
                .select(F.col("vec_id").cast("bigint").alias("vec_id"), "vector").distinct().withColumn("length", length))

    def search(key, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return search_block(left["vec_id"].to_numpy(), _matrix(left["vector"]), right["vec_id"].to_numpy(), _matrix(right["vector"]), k,
                            left["needed"].to_numpy(dtype=np.float64, na_value=-np.inf))

    numbers = lambda low, high: F.sequence(F.lit(low).cast("bigint"), F.lit(high - 1).cast("bigint"))
    order = F.desc("length"), F.asc("vec_id")
    block = F.floor((F.col("place") - 1) / BLOCK_VECTORS).alias("block")
    vectors = stored(row_numbers(clean(vectors), "place", order).select(block, "vec_id", "vector", "length"), "vectors")
    queries = stored(clean(queries), "queries")
    best = queries.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    first, width, tiles = 0, 1, ("block", "group")
    while True:
        part = vectors.filter(F.col("block").between(first, first + width - 1))
        longest = part.agg(F.max("length")).first()[0]
        needed = best.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("needed"))
        waiting = queries.join(needed, "vec_id", "left").filter(
            F.col("needed").isNull() | (F.col("length") * F.lit(longest) * (1 + 1e-9) >= F.col("needed")))
        groups = -(-waiting.count() // BLOCK_QUERIES) if longest is not None else 0
        if not groups:
            return best
        left = waiting.select(F.explode(numbers(first, first + width)).alias("block"),
                              F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("group"), "vec_id", "vector", "needed")
        right = part.select("block", F.explode(numbers(0, groups)).alias("group"), "vec_id", "vector")
        found = (left.groupBy(*tiles).cogroup(right.groupBy(*tiles))
                 .applyInPandas(search, "query_id bigint, vec_id bigint, score bigint"))
        in_order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        best = stored(best.drop("rank").unionByName(found).withColumn("rank", F.row_number().over(in_order))
                      .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"), "best-products")
        first, width = first + width, 2 * width


def quantized(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Embeddings as whole numbers, floor(scale * x); vectors with a null or non-finite component are left out."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.filter(F.col("embedding").isNotNull() & finite).select("vec_id", whole.alias("vector"))


def run_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = quantized(read_table(spark, tables_dir, "embeddings"))
    return top_products(vectors, vectors.filter("vec_id % 20 = 0"))
