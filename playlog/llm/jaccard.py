"""Group documents whose sets of word shingles have a high Jaccard similarity.

The join is exact.  Equal sets collapse into one class first.  All possible shingles
are dealt into parts by their digest, and there are more parts than shingles in which
two similar sets can differ.  Such sets therefore agree in whole parts, and documents
only meet inside groups that share one.  A part holds several shingles, so unlike
documents hardly ever agree in one by chance, however large the corpus.  Parts of few or
common shingles are left out as far as similar sets still share another.

In each group all documents are compared with the most typical one, the pivot.  That
settles families of near copies, however large.  Where unlike documents remain side by side, a
small group lists its open pairs, and those that share enough of their first shingles
stay.  A signature tree joins a larger group: nodes hold the combined token bitmap and the size
range of what lies below them, and a traversal of node pairs skips those whose
greatest possible overlap is too small, or whose documents are linked already.  The
tree first runs over the first shingles alone, which are few, and whole sets are only fetched for
documents that it cannot tell apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.common import free_worker, read_table, stored
from playlog.llm.components import connect

#: Buckets in which tasks count shingles to find the common ones; they only decide the order.
COUNT_BUCKETS = 1 << 22
#: Greatest group whose documents are listed pair by pair, which takes less room than bringing their shingles together.
LISTED_DOCS = 40
#: Documents of a block when first shingles or whole sets are joined; larger groups are joined block by block.
KEY_BLOCK_DOCS, SET_BLOCK_DOCS = 500, 200
#: Bits in which ids are marked, with few ids on the same bit up to some ten millions of them.
#: A little less than 16 MB, since Spark doubles the memory of a broadcast table that is larger.
MARK_BITS = 3900 << 15
#: Least and most bits of a signature, documents in a leaf, and children of the nodes above.
SIGNATURE_BITS, LEAF_DOCS, FAN_OUT = (1 << 10, 1 << 14), 64, 8


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct digests of the shingles; a text of fewer words is one shingle, an empty one has none."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    size = min(words, len(parts))
    mixed = np.full(len(parts) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k:len(parts) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed)


def with_marks(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` with a column ``marked``: true where ``ids`` has the doc_id, and for a few others.

    A join with the ids themselves moves all rows once the ids are too many to broadcast.
    Marks keep their size however many ids there are, so the rows, and their texts, stay in place.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(MARK_BITS)) + 1
    spot = (F.bitmap_bucket_number(place).alias("mark_row"), F.bitmap_bit_position(place).alias("mark_bit"))
    marks = ids.select(*spot).repartition("mark_row").groupBy("mark_row").agg(F.bitmap_construct_agg("mark_bit").alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (F.floor(F.col("mark_bit") / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.select("*", *spot).join(F.broadcast(marks), "mark_row", "left")
            .select(*rows.columns, F.coalesce(F.getbit(byte, (F.col("mark_bit") % 8).cast("int")) == 1, F.lit(False)).alias("marked")))


def _marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Texts of all ``ids`` and of a few other documents, which a later join by doc_id leaves out."""
    return with_marks(docs.select("doc_id", "text"), ids).filter("marked")


def _summaries(docs: DataFrame, words: int) -> DataFrame:
    """Per document its set size and set digest; per task the buckets of shingles it found common."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_worker()
        counts = np.zeros(COUNT_BUCKETS, dtype=np.uint32)
        for batch in batches:
            sets = [shingles(t, words) for t in batch["text"]]
            for s in sets:
                counts[(s % np.uint64(COUNT_BUCKETS)).astype(np.int64)] += 1
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_shingles": [len(s) for s in sets],
                                "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], "bucket": None})
        mean = counts.mean()
        common = np.flatnonzero(counts > max(2.0, mean + 4 * mean ** 0.5 + 1))
        yield pd.DataFrame({"doc_id": None, "n_shingles": None, "digest": None, "bucket": common})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, n_shingles bigint, digest binary, bucket int")


def part_keys(found: np.ndarray, is_common: np.ndarray, percent: int) -> np.ndarray:
    """Digests of parts of a set; every other set that is similar to it has one of them among its own.

    ``is_common`` marks the shingles that many documents have.  Sets of up to 2, 4, 8, ...
    shingles have their own division into parts.  A set takes part in each division
    that a similar one of at least its size may belong to.
    """
    def differences(n: int, m: int) -> int:
        return (n + m) * (100 - percent) // (100 + percent)

    n, greatest, keys = len(found), 100 * len(found) // percent, []
    for level in range(max(n - 1, 0).bit_length(), max(greatest - 1, 0).bit_length() + 1):
        # Some parts more than needed, so that those of few shingles can be left out.
        parts = (differences(1 << level, 1 << level) + 1) * 5 // 4
        taken = differences(n, min(greatest, 1 << level)) + 1
        part = ((found >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
        digests = np.arange(parts, dtype=np.uint64) + np.uint64(level << 32)
        np.add.at(digests, part, found)
        # Any order will do that depends on the content of a part alone.
        order = np.lexsort((digests, -np.bincount(part, minlength=parts), -np.bincount(part[~is_common], minlength=parts)))
        keys.append(digests[order[:taken]])
    return np.concatenate(keys)


def _keys(docs: DataFrame, words: int, percent: int, common: Broadcast) -> DataFrame:
    """Per document its keys, of which a similar one shares at least one, its set size, and how many shingles are not common."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        is_common = np.unpackbits(common.value).astype(bool)
        for batch in batches:
            sizes, rare, keys = [], [], []
            for text in batch["text"]:
                s = shingles(text, words)
                late = is_common[(s % np.uint64(COUNT_BUCKETS)).astype(np.int64)]
                sizes.append(len(s))
                rare.append(len(s) - int(late.sum()))
                keys.append((part_keys(s, late, percent) if len(s) else s).view(np.int64))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": sizes, "rare": rare, "keys": keys})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, n bigint, rare bigint, keys array<bigint>")


def _beyond_first(n: int, percent: int) -> int:
    """How many shingles of a set of ``n`` are not among its first ones."""
    return (percent * n + 99) // 100 - (n > 0)


def _first_shingles(docs: DataFrame, words: int, percent: int, common: Broadcast) -> DataFrame:
    """Per document its set size and the first shingles in an order that puts common ones last; similar sets share one of these."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        is_common = np.unpackbits(common.value).astype(bool)
        for batch in batches:
            sizes, firsts = [], []
            for text in batch["text"]:
                s = shingles(text, words)
                late = is_common[(s % np.uint64(COUNT_BUCKETS)).astype(np.int64)]
                sizes.append(len(s))
                firsts.append(np.concatenate([s[~late], s[late]])[:len(s) - _beyond_first(len(s), percent)].view(np.int64))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": sizes, "firsts": firsts})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, n bigint, firsts array<bigint>")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": [shingles(t, words).view(np.int64) for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, shingles array<bigint>")


@dataclass
class _Node:
    """Documents ``docs`` of a group in order of size: combined token bitmap, range of set sizes, and greatest values below.

    ``hidden`` counts tokens behind a shared bit, ``beyond`` shingles left out, ``reach`` all that may be common.
    """

    docs: slice
    bits: np.ndarray
    least: int
    most: int
    hidden: int
    beyond: int
    reach: int
    children: list[_Node] = field(default_factory=list)


def _signatures(tokens: list[np.ndarray]) -> np.ndarray:
    """One row of bits per set, in words of 64."""
    least, most = SIGNATURE_BITS
    width = min(most, max(least, 2 << max(map(len, tokens)).bit_length()))
    rows = np.zeros((len(tokens), width // 64), dtype=np.uint64)
    for row, found in zip(rows, tokens):
        flags = np.zeros(width, dtype=bool)
        flags[found.view(np.uint64) % np.uint64(width)] = True
        row[:] = np.packbits(flags).view(np.uint64)
    return rows


def tree_links(tokens: list[np.ndarray], sizes: list[int], beyond: list[int], labels: list[int], percent: int) -> list[tuple[int, int]]:
    """Pairs of places in one group that connect all sets that may be similar, without pairs of one label.

    ``beyond`` counts the shingles of each set that ``tokens`` leave out and that may be common.
    Where all are 0, the pairs are similar for certain, and each joins two labels.  Else
    they lead from each document to every one it could be similar to, over others if need be.
    """
    order = np.argsort(sizes, kind="stable")
    tokens = [tokens[i] for i in order]
    size, rest, label = (np.asarray(x, dtype=np.int64)[order] for x in (sizes, beyond, labels))
    length = np.array([len(t) for t in tokens])
    bits = _signatures(tokens)
    hidden, reach = length - np.bitwise_count(bits).sum(axis=1, dtype=np.int64), length + rest
    certain = not rest.any()
    group = np.unique(label, return_inverse=True)[1] if certain else np.arange(len(order))

    def node(docs: slice, children: list[_Node]) -> _Node:
        below = np.stack([c.bits for c in children]) if children else bits[docs]
        return _Node(docs, np.bitwise_or.reduce(below), int(size[docs][0]), int(size[docs][-1]),
                     *(int(x[docs].max()) for x in (hidden, rest, reach)), children)

    nodes = [node(slice(at, min(at + LEAF_DOCS, len(order))), []) for at in range(0, len(order), LEAF_DOCS)]
    while len(nodes) > 1:
        nodes = [node(slice(below[0].docs.start, below[-1].docs.stop), below)
                 for below in (nodes[at:at + FAN_OUT] for at in range(0, len(nodes), FAN_OUT))]

    def settled(a: _Node, b: _Node) -> bool:
        return any((x[a.docs] == x[a.docs.start]).all() and (x[b.docs] == x[a.docs.start]).all() for x in (label, group))

    def join_leaves(a: _Node, b: _Node) -> None:
        left, right = (slice(None), None), (None, slice(None))
        pair = lambda x: (x[a.docs][left], x[b.docs][right])
        overlap = np.bitwise_count(np.bitwise_and(*pair(bits))).sum(axis=2, dtype=np.int64) + np.minimum(*pair(hidden)) + np.maximum(*pair(rest))
        may = np.minimum(overlap, np.minimum(*pair(reach))) * (100 + percent) >= percent * np.add(*pair(size))
        may &= np.not_equal(*pair(label))
        if a is b:
            may = np.triu(may, 1)
        for row in np.flatnonzero(may.any(axis=1)):
            i, others = a.docs.start + row, b.docs.start + np.flatnonzero(may[row])
            while len(others := others[group[others] != group[i]]):
                j, others = others[0], others[1:]
                if certain and len(np.intersect1d(tokens[i], tokens[j], assume_unique=True)) * (100 + percent) < percent * (size[i] + size[j]):
                    continue
                links.append((int(order[i]), int(order[j])))
                group[group == group[j]] = group[i]

    links: list[tuple[int, int]] = []
    open_pairs = [(nodes[0], nodes[0])]
    while open_pairs:
        a, b = open_pairs.pop()
        overlap = min(a.reach, b.reach, int(np.bitwise_count(a.bits & b.bits).sum()) + min(a.hidden, b.hidden) + max(a.beyond, b.beyond))
        if overlap * (100 + percent) < percent * (a.least + b.least) or 100 * a.most < percent * b.least or 100 * b.most < percent * a.least:
            continue
        if settled(a, b):
            continue
        if a is b and a.children:
            open_pairs += [(x, y) for k, x in enumerate(a.children) for y in a.children[k:]]
        elif a.children and (a.docs.stop - a.docs.start >= b.docs.stop - b.docs.start or not b.children):
            open_pairs += [(x, b) for x in a.children]
        elif b.children:
            open_pairs += [(a, y) for y in b.children]
        else:
            join_leaves(a, b)
    return links


def _may_be_similar(common: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` shingles can be similar when ``common`` of their first ones are the same."""
    beyond = F.floor((percent * F.greatest(n, m) + 99) / 100) - 1
    return F.least(common + beyond, n, m) * (100 + percent) >= percent * (n + m)


def _open_members(shared: DataFrame, links: DataFrame) -> DataFrame:
    """Members of groups of three or more with the smallest pivot they are linked to: key, members, doc_id, n, label.

    The pivot of a group has been compared with every member, so it stays out.
    """
    labels = links.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("label"))
    return stored(shared.filter("members > 2 AND doc_id <> pivot.doc_id").join(labels, "doc_id", "left")
                  .select("key", "members", "doc_id", "n", F.coalesce("label", "doc_id").alias("label")), "similar-members")


def _listed_pairs(others: DataFrame, percent: int) -> DataFrame:
    """Pairs of small groups that are not known to be joined: x and y, each with doc_id, label and n."""
    small = others.filter(F.col("members") <= LISTED_DOCS)
    x, y = (small.select("key", F.struct("doc_id", "label", "n").alias(side)) for side in "xy")
    return (x.join(y, "key").filter("x.doc_id > y.doc_id AND x.label <> y.label")
            .filter(100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")).select("x", "y").distinct())


def _open_cells(others: DataFrame, percent: int) -> DataFrame:
    """Cells of the larger groups that hold documents not known to be joined: cell, doc_id, label.

    Members only meet where their set sizes allow a link: in a size class or the one next to it.
    """
    others = others.filter(F.col("members") > LISTED_DOCS)
    # A little wider than the greatest ratio of linked sizes, so that rounding parts no pair.
    width = -math.log(percent / 100) * (1 + 1e-9) or 1.0
    size_class = F.floor(F.log("n") / width)
    members = (others.select("key", "doc_id", "label", F.explode(F.array(size_class, size_class + 1)).alias("size_class"))
               .select(F.xxhash64("key", "size_class").alias("key"), "doc_id", "label"))
    open_groups = members.groupBy("key").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("members"),
        F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("who")).filter("low < high")
    # Groups of the same documents need one join only.
    one_each = stored(open_groups.groupBy("members", "who").agg(F.min("key").alias("key")).select("key", "members"), "similar-groups")
    return _blocks(members.join(one_each, "key"), KEY_BLOCK_DOCS)


def _blocks(members: DataFrame, block_docs: int) -> DataFrame:
    """Cells of bounded size in which each two members of a group meet: cell, doc_id, label."""
    blocks = F.ceil(F.col("members") / block_docs)
    mine = F.pmod(F.xxhash64("doc_id"), blocks)
    cells = F.transform(F.sequence(F.lit(0).cast("bigint"), blocks - 1), lambda other: F.struct(F.least(mine, other), F.greatest(mine, other)))
    return members.select("doc_id", "label", F.explode(cells).alias("cell"), "key").select(F.xxhash64("key", "cell").alias("cell"), "doc_id", "label")


def _verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar."""
    sides = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    sets = stored(_sets(_marked(docs, sides), words), "similar-sets")
    both = F.size(F.array_intersect("left", "right"))
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b")
            .filter(100 * both >= percent * (F.size("left") + F.size("right") - both)).select("a", "b"))


def similar_links(docs: DataFrame, keys: DataFrame, words: int, percent: int, common: Broadcast) -> DataFrame:
    """Links (a, b) that connect all similar documents of ``keys``, not every similar pair."""
    # Both sides of the join read one shuffle: few keys repeat within a task, so counting them before it saves nothing.
    rows = keys.select(F.explode("keys").alias("key"), "doc_id", "n", "rare").repartition("key")
    # The fewer shingles a member has for itself, the more others it resembles.
    groups = rows.groupBy("key").agg(F.min(F.struct("rare", "doc_id", "n")).alias("pivot"), F.count("*").alias("members")).filter("members > 1")
    shared = stored(rows.join(groups, "key"), "similar-shared")
    pairs = stored(shared.filter("doc_id <> pivot.doc_id").filter(100 * F.least("n", "pivot.n") >= percent * F.greatest("n", "pivot.n"))
                   .select(F.col("doc_id").alias("a"), F.col("pivot.doc_id").alias("b")).distinct(), "similar-pairs")
    links = stored(_verified(pairs, docs, words, percent), "similar-links")

    def unclear(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, ids, labels, sizes, firsts in batch.itertuples(index=False):
                tokens, sizes = [np.sort(k.view(np.uint64)) for k in firsts], sizes.tolist()
                first = np.arange(len(ids))
                for i, j in tree_links(tokens, sizes, [_beyond_first(n, percent) for n in sizes], labels.tolist(), percent):
                    first[first == max(first[i], first[j])] = min(first[i], first[j])
                rest = np.bincount(first, minlength=len(ids))[first] > 1
                yield pd.DataFrame({"doc_id": ids[rest], "with": ids[first[rest]], "label": labels[rest]})

    def join_cell(cell: pd.DataFrame) -> pd.DataFrame:
        ids, sets = cell["doc_id"].tolist(), [s.view(np.uint64) for s in cell["shingles"]]
        found = tree_links(sets, [len(s) for s in sets], [0] * len(sets), cell["label"].tolist(), percent)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in found], columns=["a", "b"])

    others = _open_members(shared, links)
    cells = stored(_open_cells(others, percent), "similar-cells")
    listed = stored(_listed_pairs(others, percent), "similar-listed")
    open_docs = cells.select("doc_id").union(listed.select(F.explode(F.array("x.doc_id", "y.doc_id"))))
    firsts = stored(_first_shingles(_marked(docs, open_docs), words, percent, common), "similar-firsts")
    left, right = (firsts.select(F.col("doc_id").alias(i), F.col("firsts").alias(f"firsts_{i}")) for i in "ab")
    listed = (listed.join(left, F.col("x.doc_id") == F.col("a")).join(right, F.col("y.doc_id") == F.col("b"))
              .filter(_may_be_similar(F.size(F.array_intersect("firsts_a", "firsts_b")), F.col("x.n"), F.col("y.n"), percent))
              .select(F.explode(F.array("x", "y")).alias("side"), F.col("b").alias("with")).select("side.doc_id", "with", "side.label"))
    # One row per cell lets Python take many cells at a time.
    cells = cells.join(firsts, "doc_id").groupBy("cell").agg(*[F.collect_list(c).alias(c) for c in ("doc_id", "label", "n", "firsts")])
    left = stored(cells.mapInPandas(unclear, "doc_id bigint, with bigint, label bigint").unionByName(listed).distinct(), "similar-unclear")
    # Documents that may be similar come together once, whatever number of cells they met in.
    clusters = stored(connect(left.select(F.col("doc_id").alias("a"), F.col("with").alias("b"))), "similar-clusters")
    sizes = stored(clusters.groupBy("component").agg(F.count("*").alias("members")), "similar-cluster-sizes")
    members = (clusters.join(sizes, "component").join(left.select(F.col("doc_id").alias("id"), "label").distinct(), "id")
               .select(F.col("component").alias("key"), F.col("id").alias("doc_id"), "members", "label"))
    sets = _sets(_marked(docs, clusters.select(F.col("id").alias("doc_id"))), words)
    return links.unionByName(_blocks(members, SET_BLOCK_DOCS).join(sets, "doc_id").groupBy("cell").applyInPandas(join_cell, "a bigint, b bigint"))


def group_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles and component_id.

    Two documents are linked when the common part of their shingle sets is at least
    ``percent`` of the union.  The component is the smallest doc_id reachable by links.
    A text that is null or has no words is linked with nothing, and so is a row with a
    null doc_id, whose component is null.  Repeated rows give repeated results.
    """
    found = stored(_summaries(docs, words), "similar-summaries")
    buckets = found.filter("bucket IS NOT NULL").select("bucket").distinct().toPandas()["bucket"].to_numpy()
    common = np.zeros(COUNT_BUCKETS, dtype=bool)
    common[buckets.astype(np.int64)] = True
    summaries = found.filter("bucket IS NULL").select("doc_id", "n_shingles", "digest")
    classes = stored(summaries.filter("doc_id IS NOT NULL AND n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first")), "similar-classes")
    copies = stored(summaries.join(classes, "digest").groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("first")).alias("is_first"))
                    .filter("NOT is_first").select("doc_id"), "similar-copies")
    common = docs.sparkSession.sparkContext.broadcast(np.packbits(common))
    keys = with_marks(stored(_keys(docs.filter("doc_id IS NOT NULL"), words, percent, common), "similar-keys"), copies)
    # Only the keys of possible copies move.
    keys = keys.filter("NOT marked").unionByName(keys.filter("marked").join(copies, "doc_id", "left_anti")).drop("marked")
    labels = connect(similar_links(docs, keys, words, percent, common))
    classes = stored(classes.join(labels, F.col("first") == F.col("id"), "left").select(
        "digest", F.coalesce("component", "first").alias("component")), "similar-components")
    return (summaries.join(classes, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))))


def run_group_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies in the corpus: four-word shingles, 85 % of the union in common."""
    return group_similar(read_table(spark, tables_dir, "documents"), words=4, percent=85)
