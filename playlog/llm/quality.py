"""Quality rules per document, and a verdict per host that documents inherit.

A single bad page says little about its host, and a host with few pages says
little about itself.  So rule failures are summed per host, and each host's
failure rate is shrunk towards the corpus by a beta prior fitted to all hosts.
Documents of hosts whose shrunk rate is too high are dropped with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.common import WORD, bind, empty_if_null, read_table, stored

#: A host is dropped when its shrunk failure rate is above this.
MAX_HOST_FAILURES = 0.6
#: Documents that the prior weighs as much as: at least, without hosts to compare, and at most.
PRIOR_WEIGHTS = 1.0, 20.0, 1000.0


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more, the first occurrence included."""
    def count(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                              lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("digest"), i.alias("at")))
        twice = bind(F.sort_array(windows), lambda s: F.filter(
            s, lambda x, k: (F.get(s, k - 1)["digest"] == x["digest"]) | F.coalesce(F.get(s, k + 1)["digest"] == x["digest"], F.lit(False))))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        step = lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"))
        return F.aggregate(F.sort_array(F.transform(twice, lambda x: x["at"])), start, step, lambda a: a["n"])
    return bind(words, lambda w: F.when(F.size(w) >= 4, count(w)).otherwise(0))


def measure(docs: DataFrame) -> DataFrame:
    """Counts per document that the rules read; a null text counts as empty."""
    text = empty_if_null(F.col("text"))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return docs.select(
        "doc_id", F.col("source").alias("host"),
        bind(words, lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"), repeated_words(w).cast("bigint").alias("n_repeat_words"))).alias("w"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
    ).select("doc_id", "host", "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words")


def base_failed() -> Column:
    """Too short, or more than half of the words repeat."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def prior(hosts: int, docs: int, failed: int, spread: float, squares: float) -> tuple[float, float]:
    """Mean and weight of the beta prior, from sums over hosts: documents, failures, failures²/documents, documents²."""
    least, default, most = PRIOR_WEIGHTS
    mean = failed / docs if docs else 0.0
    chance = (hosts - 1) / docs if docs else 0.0
    room = 1 - squares / docs ** 2 - chance if docs else 0.0
    if room <= 1e-9 or not 0 < mean < 1:
        return mean, default
    likeness = ((spread / docs - mean ** 2) / (mean * (1 - mean)) - chance) / room
    return mean, min(max(1 / likeness - 1, least), most) if likeness > 0 else most


def host_verdicts(measured: DataFrame, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """Shrunk failure rate and verdict per host.

    Rates of small hosts spread by chance alone.  The prior is as wide as the spread that
    goes beyond this: hosts that differ no more than chance would have them get almost
    the rate of the corpus.  One host, or documents that all pass or all fail, leave nothing to fit.
    """
    n, failed = F.col("n"), F.col("failed")
    rates = stored(measured.groupBy("host").agg(F.count("*").alias("n"), F.sum(base_failed().cast("int")).alias("failed")), "host-rates")
    sums = rates.agg(F.count("*").alias("hosts"), F.sum("n").alias("docs"), F.sum("failed").alias("failed"),
                     F.sum(failed * failed / n).alias("spread"), F.sum(n.cast("double") * n).alias("squares")).first()
    mean, weight = prior(sums["hosts"], sums["docs"] or 0, sums["failed"] or 0, sums["spread"] or 0.0, sums["squares"] or 0.0)
    rate = (F.col("failed") + F.lit(mean * weight)) / (F.col("n") + F.lit(weight))
    return rates.select("host", rate.alias("host_failure_rate"), (rate <= max_failures).alias("host_kept"))


def judge_documents(docs: DataFrame, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """Counts, rule result and verdict of every row of ``docs``.

    A document is kept if it passes the rules and its host is kept.  Documents with
    a null source share one host.  Repeated rows are judged one by one.
    """
    measured = stored(measure(docs), "quality-counts")
    verdicts = host_verdicts(measured, max_failures)
    return (measured.alias("m").join(verdicts.alias("v"), F.col("m.host").eqNullSafe(F.col("v.host")), "left")
            .select("m.*", base_failed().alias("base_failed"), "host_failure_rate", (~base_failed() & F.col("host_kept")).alias("kept")))


def run_judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document of the corpus."""
    return judge_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_failure_rate")
