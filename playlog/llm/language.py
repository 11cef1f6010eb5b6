"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.common import free_worker, read_table

#: Hash buckets of the n-grams, a power of two.
BUCKETS = 1 << 16
#: Lengths of the n-grams, in characters.
LENGTHS = (1, 2, 3)
#: Documents that the classifier learns from, at most and on average, per language.
TRAINING_DOCS = 5_000
#: Characters scored at a time, which bounds memory on very long texts.
PIECE = 1 << 18
#: Prediction for a text without letters.
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")


def _grams(text: str) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of ``text``, piece by piece; pieces overlap so that none is lost."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    for at in range(0, len(codes), PIECE):
        piece = codes[at:at + PIECE + max(LENGTHS) - 1]
        for n in LENGTHS:
            room = min(PIECE, len(piece) - n + 1)
            if room <= 0:
                continue
            mixed = np.full(room, n, dtype=np.uint32)
            for k in range(n):
                mixed = (mixed ^ piece[k:k + room]) * np.uint32(0x9E3779B1)
            yield (mixed >> np.uint32(16)) & np.uint32(BUCKETS - 1)


def learn_languages(labelled: DataFrame, per_language: int = TRAINING_DOCS) -> tuple[list[str], np.ndarray]:
    """Languages, and the log probability of each bucket (row) in each of them (column).

    Learns from rows of (doc_id, text, lang): all of a language with up to
    ``per_language`` documents, a fixed share of the others picked by a hash of the
    id.  Counts are summed per language and bucket on the executors, so the driver
    gets one bounded matrix.
    """
    labelled = labelled.filter("lang IS NOT NULL AND text IS NOT NULL")
    known = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(known)
    if not languages:
        return [], np.zeros((BUCKETS, 0), dtype=np.float32)
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / known[k]))]), F.col("lang"))
    chosen = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                total = totals.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                for grams in _grams(text):
                    total += np.bincount(grams, minlength=BUCKETS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})

    counts = (chosen.mapInPandas(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))).toPandas()
    matrix = np.ones((BUCKETS, len(languages)))
    matrix[counts["bucket"], counts["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy(dtype=int)] += counts["n"]
    return languages, np.log(matrix / matrix.sum(axis=0)).astype(np.float32)


def identify_language(docs: DataFrame, languages: list[str], log_probabilities: np.ndarray) -> DataFrame:
    """Add ``lang_pred`` and ``score``, read from ``text`` alone.

    ``score`` is the posterior of the chosen language per n-gram, so it tells a clear
    text from a mixed one whatever its length: the geometric mean of the odds, 0 to 1.
    A text that is null or has no letter, and any text when nothing was learned, gets
    ``und`` and 0.  Ties go to the first language by name.
    """
    model = docs.sparkSession.sparkContext.broadcast((languages, log_probabilities))
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = docs.select(*names).schema.add("lang_pred", "string").add("score", "double")

    def score(text: str | None) -> tuple[str, float]:
        known, matrix = model.value
        if text is None or not known or not _LETTER.search(text):
            return UNKNOWN, 0.0
        total, n = np.zeros(len(known)), 0
        for grams in _grams(text):
            total += matrix[grams].sum(axis=0, dtype=np.float64)
            n += len(grams)
        best = int(total.argmax())
        return known[best], float(1.0 / np.exp((total - total[best]) / n).sum()) if len(known) > 1 else 1.0

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        for batch in batches:
            found = [score(x.as_py()) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in names], pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                names=[*names, "lang_pred", "score"])

    return docs.select(*names).mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by checksum of the id, on which the classifier is tested and never fitted.  False without an id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) == 1, F.lit(False))


def run_identify_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document of the corpus."""
    docs = read_table(spark, tables_dir, "documents")
    languages, matrix = learn_languages(docs.filter(~held_out(F.col("doc_id"))))
    return identify_language(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), languages, matrix).drop("text")
