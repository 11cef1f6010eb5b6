"""Remove passages of whole lines that other documents, or the same one, already hold.

Lines are compared in overlapping windows of three: a line that is common by
itself stays, a repeated run of three or more lines goes.  The first occurrence
of a window, by document id and position, is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.common import bind, empty_if_null, read_table, stored

#: Lines in a window.
WINDOW_LINES = 3


def _word_lines(text: Column) -> Column:
    """Lines that hold a word, each with its place among all lines of the text."""
    lines = F.transform(F.split(empty_if_null(text), "\n", -1),
                        lambda line, i: F.struct(i.alias("at"), F.btrim(line, F.lit(" \t\n\x0b\f\r")).alias("line")))
    return F.filter(lines, lambda x: x["line"] != "")


def line_windows(docs: DataFrame) -> DataFrame:
    """One row per window: doc_id, version (hash of the text), start and the digest of its lines."""
    def digests(lines: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(lines) - WINDOW_LINES)
        window = lambda i: F.struct(i.alias("start"), F.xxhash64(*[lines[i + k]["line"] for k in range(WINDOW_LINES)]).alias("digest"))
        return F.when(F.size(lines) >= WINDOW_LINES, F.transform(starts, window))

    return docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("version"), F.inline(bind(_word_lines(F.col("text")), digests)))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Places of the lines to remove, one row per document that has any.

    ``covered`` numbers the lines that hold a word from 0; overlapping windows merge in it.
    Lines that also belong to the first occurrence of a repeated window are not among them.
    """
    windows = stored(line_windows(docs), "line-windows")
    place = F.struct("doc_id", "start", "version")
    repeated = stored(windows.groupBy("digest").agg(F.count("*").alias("n"), F.min(place).alias("first"))
                      .filter("n > 1").select("digest", "first"), "line-repeats")
    is_first = place == F.col("first")
    starts = windows.join(repeated, "digest").groupBy("doc_id", "version").agg(
        F.collect_set(F.when(~is_first, F.col("start"))).alias("later"), F.collect_set(F.when(is_first, F.col("start"))).alias("kept"))
    lines = lambda starts: F.flatten(F.transform(starts, lambda s: F.array(*[s + k for k in range(WINDOW_LINES)])))
    return starts.select("doc_id", "version", F.array_except(lines("later"), lines("kept")).alias("covered")).filter(F.size("covered") > 0)


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with later occurrences of repeated three-line windows cut from ``text``.

    Adds ``lines_removed``, in place of a column of that name.  Blank lines never count and stay.  Texts of fewer than
    three lines with a word, null texts and rows with a null doc_id are unchanged.
    Rows that repeat a doc_id and text are the same document and keep the same lines.
    """
    cuts = repeated_lines(docs).select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "covered")

    def rest(text: Column, covered: Column) -> Column:
        def cut(lines: Column) -> Column:
            held = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.btrim(lines[i], F.lit(" \t\n\x0b\f\r")) != "")
            gone = bind(held, lambda h: F.transform(covered, lambda c: h[c]))
            kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
            return F.array_join(F.transform(kept, lambda i: lines[i]), "\n")
        return bind(F.split(text, "\n", -1), cut)

    joined = docs.join(cuts, (docs["doc_id"] == cuts["_id"]) & (F.xxhash64(docs["text"]) == cuts["_version"]), "left")
    covered = cuts["covered"]
    text = F.when(covered.isNull(), docs["text"]).otherwise(rest(docs["text"], covered))
    return joined.select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns if c != "lines_removed"],
                         F.coalesce(F.size(covered), F.lit(0)).cast("bigint").alias("lines_removed"))


def run_dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus without repeated line passages, and how many lines each document lost."""
    return dedup_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "lines_removed", "text")
