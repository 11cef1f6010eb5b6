"""From raw documents to a tokenised training corpus, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  :func:`run` writes
what a stage returns as Parquet, and the next stage reads it.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.bpe import default_vocabulary, encode_documents
from playlog.llm.common import read_table, stored, unused_name
from playlog.llm.jaccard import group_similar
from playlog.llm.language import UNKNOWN, identify_language, learn_languages
from playlog.llm.line_dedup import dedup_lines
from playlog.llm.mixing import mix_sources


def _set_aside(docs: DataFrame, *added: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with other names for columns that an operator would replace, and its columns under their own names."""
    names = {c: unused_name(c, docs) if c.lower() in added else c for c in docs.columns}
    return docs.withColumnsRenamed(names), [F.col(f"`{name}`").alias(c) for c, name in names.items()]


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters, such as numbers or symbols alone; correct ``lang``.

    Without a single labelled document there is nothing to learn from, and ``lang`` stays as it is.
    """
    languages, log_probabilities = learn_languages(docs.select("doc_id", "text", "lang").filter(F.col("lang") != UNKNOWN))
    if not languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    docs, columns = _set_aside(docs, "lang_pred", "score")
    found = identify_language(docs, languages, log_probabilities)
    return found.filter(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.col("lang_pred")).select(*columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of lines that earlier documents hold, and drop what has no words left."""
    docs, columns = _set_aside(docs, "lines_removed")
    return (dedup_lines(docs).filter((F.col("lines_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
            .withColumn("n_chars", F.length("text").cast("bigint")).select(*columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies.

    Rows with a null doc_id belong to no group and stay.  Of rows that repeat both doc_id and text one stays.
    """
    firsts = stored(group_similar(docs).filter("doc_id = component_id").select("doc_id").distinct(), "firsts")
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    kept = docs.join(firsts, "doc_id", "left_semi").groupBy("doc_id", "text").agg(F.min(F.struct(*others)).alias("others"))
    return kept.select("doc_id", "text", "others.*").select(*docs.columns).unionByName(docs.filter("doc_id IS NULL"))


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mix_sources(docs)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs, default_vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near copies", keep_one_of_similar),
    ("source mix", mix_by_source),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus-" + name.replace(" ", "-"))
    return docs
