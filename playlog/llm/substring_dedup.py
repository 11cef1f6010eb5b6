"""Find and remove passages that occur in more than one place of a corpus.

Texts are cut into chunks where a gear rolling hash of the last bytes hits a
pattern.  Cuts depend on the bytes around them alone, so a passage is cut the same
way wherever it stands and whatever was inserted before it.  Each pair of
neighbouring chunks is compared by digest; runs of repeated pairs make a passage.
A text that is never cut is compared as a whole, so that exact copies always meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.common import read_table, stored

#: Mean length of a chunk in bytes, a power of two.
CHUNK_BYTES = 32
#: Bytes that decide about a cut.
GEAR_WINDOW = 16
#: Shortest repeated passage that counts, in bytes.
MIN_PASSAGE = 80
#: Bytes hashed at a time, which bounds memory on very long texts.
PIECE = 1 << 20

#: One pseudo-random number per byte value.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([value])) for value in range(256)], dtype=np.uint32)


def cut_points(data: bytes) -> np.ndarray:
    """Where chunks end, the end of the data included."""
    cuts = []
    for start in range(0, len(data), PIECE):
        lead = min(start, GEAR_WINDOW - 1)
        rolled = GEAR[np.frombuffer(data, dtype=np.uint8, count=min(PIECE + lead, len(data) - start + lead), offset=start - lead)]
        width = 1
        while width < GEAR_WINDOW:  # a hash over twice the width joins two neighbouring ones
            wider = rolled.copy()
            wider[width:] += rolled[:-width] << np.uint32(width)
            rolled, width = wider, 2 * width
        # The highest bits depend on every byte of the window.
        pattern = rolled >> np.uint32(33 - CHUNK_BYTES.bit_length())
        cuts.append(np.flatnonzero(pattern[lead:] == 0) + start + 1)
    found = np.concatenate(cuts) if cuts else np.empty(0, dtype=np.int64)
    return found if len(found) and found[-1] == len(data) else np.append(found, len(data))


def _chunk_pairs(data: bytes, min_passage: int) -> tuple[list[int], list[int], np.ndarray]:
    """Starts, ends and digests of all pairs of neighbouring chunks; a single chunk counts as a pair if long enough."""
    cuts = [0, *cut_points(data).tolist()]
    starts, ends = cuts[:-2], cuts[2:]
    if not starts and len(data) >= max(min_passage, 1):
        starts, ends = [0], [len(data)]
    digests = np.fromiter((xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts, ends)), np.uint64, len(starts))
    return starts, ends, digests.view(np.int64)


def chunk_pairs(docs: DataFrame, min_passage: int = MIN_PASSAGE) -> DataFrame:
    """Rows of (digest, doc_id, start, end), in bytes of the UTF-8 text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_chunk_pairs((text or "").encode("utf-8", "surrogatepass"), min_passage) for text in batch["text"]]
            yield pd.DataFrame({
                "digest": np.concatenate([d for _, _, d in found]), "doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(s) for s, _, _ in found]),
                "start": [x for s, _, _ in found for x in s], "end": [x for _, e, _ in found for x in e]})

    return docs.filter("doc_id IS NOT NULL").select("doc_id", "text").mapInPandas(run, "digest bigint, doc_id bigint, start int, end int")


def _runs(spans: list[tuple[int, int]], min_passage: int) -> list[tuple[int, int]]:
    """Sorted spans merged where they touch, without those shorter than ``min_passage``."""
    merged: list[tuple[int, int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return [(a, b) for a, b in merged if b - a >= min_passage]


def _without(data: bytes, spans: list[tuple[int, int]]) -> str:
    """The text outside ``spans``, which shrink to whole characters."""
    kept, at = [], 0
    inside = lambda i: i < len(data) and data[i] & 0xC0 == 0x80
    for start, end in spans:
        while inside(start):
            start += 1
        while inside(end):
            end -= 1
        kept.append(data[at:start])
        at = max(start, end)
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")


def dedup_passages(docs: DataFrame, min_passage: int = MIN_PASSAGE) -> DataFrame:
    """Documents that hold a passage found elsewhere too, and their texts without the later copies.

    Gives doc_id, ``passages`` (start and end in bytes of the UTF-8 text), removed_bytes
    and ``text``.  The document with the smallest id keeps a passage, at its first place.
    Documents without repeated passages do not appear, nor do null or short texts and
    rows with a null doc_id.  Rows that repeat a doc_id count as one document read twice.
    """
    docs = docs.select("doc_id", "text")
    pairs = chunk_pairs(docs, min_passage)
    repeated = stored(pairs.groupBy("digest").agg(F.count("*").alias("n"), F.min("doc_id").alias("owner")).filter("n > 1").select("digest", "owner"), "repeated-chunks")
    spans = (pairs.join(repeated, "digest").groupBy("doc_id")
             .agg(F.collect_set(F.struct("start", "end", "digest", (F.col("doc_id") == F.col("owner")).alias("owned"))).alias("spans")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
                found = sorted((s["start"], s["end"], s["digest"], s["owned"]) for s in spans)
                passages = _runs([x[:2] for x in found], min_passage)
                if not passages:
                    continue
                seen: set[int] = set()
                later = []
                for start, end, digest, owned in found:
                    if not owned or digest in seen:
                        later.append((start, end))
                    seen.add(digest)
                data = (text or "").encode("utf-8", "surrogatepass")
                rest = _without(data, _runs(later, min_passage))
                rows.append((doc_id, [{"start": a, "end": b} for a, b in passages], len(data) - len(rest.encode("utf-8", "surrogatepass")), rest))
            yield pd.DataFrame(rows, columns=["doc_id", "passages", "removed_bytes", "text"])

    return docs.join(spans, "doc_id").mapInPandas(run, "doc_id bigint, passages array<struct<start:int,end:int>>, removed_bytes bigint, text string")


def run_dedup_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the corpus that share passages, and what is left of them."""
    return dedup_passages(read_table(spark, tables_dir, "documents"))
