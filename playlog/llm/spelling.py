"""Group spelling variants: words that differ by one character, led back to the usual form.

Every word is marked with a terminator and written in all its rotations.  Rotated so
that an edited character comes last, two words that differ there are equal but for
that last character, and a word without the character equals the common rest.  So
after a sort by the rest, all neighbours at one place stand side by side.  Each rest
has at most one word for each character of the alphabet, which bounds every group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.llm.common import stored

#: Words are runs of these letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Marks the end of a word in its rotations; no word holds white space.
TERMINATOR = "\n"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_words(docs: DataFrame) -> DataFrame:
    """One row (doc_id, word) per run of letters in ``text``, with A to Z in lower case; none for a null text."""
    text = F.translate("text", _UPPER, _UPPER.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def _rotations(words: DataFrame) -> DataFrame:
    """Per word each rotation without its last character (``edited``), and each whole rotation.

    ``rest`` is what neighbours have in common.  An insertion into a run of equal
    characters gives the same word at each place of the run; ``first`` marks one of them.
    """
    length = F.length("word")
    at = F.col("at")
    edited = at > length
    skipped = F.when(edited, at - length)  # place of the edited character, from 1
    before = F.when(edited, skipped - 1).otherwise(at)
    after = F.when(edited, skipped + 1).otherwise(at + 1)
    first = edited & ((skipped == 1) | (F.col("word").substr(skipped, F.lit(1)) != F.col("word").substr(skipped - 1, F.lit(1))))
    return (words.select("word", "n", F.explode(F.sequence(F.lit(0), 2 * length)).alias("at"))
            .select("word", "n", edited.alias("edited"), first.alias("first"),
                    F.concat(F.col("word").substr(after, length), F.lit(TERMINATOR), F.col("word").substr(F.lit(1), before)).alias("rest")))


def near_words(words: DataFrame) -> DataFrame:
    """Per word that has any near words: how many (``n_near``), and the most frequent one (``near.word``, ``near.n``)."""
    group = Window.partitionBy("rest")
    ranked = group.orderBy(F.col("n").desc(), "word")
    whole = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct((-F.col("n")).alias("less"), F.col("word"))
    grouped = _rotations(words).select(
        "word", "edited", "first", F.row_number().over(ranked).alias("place"),
        F.first(entry).over(whole).alias("top"), F.nth_value(entry, 2).over(whole).alias("second"),
        F.count("*").over(group).alias("members"), F.count_if("edited").over(group).alias("edits"),
        F.count_if("first").over(group).alias("firsts")).filter("members > 1")
    shorter = (F.col("members") > F.col("edits")) & F.col("first")
    met = F.when(F.col("edited"), F.col("edits") - 1 + shorter.cast("int")).otherwise(F.col("firsts"))
    other = F.when(F.col("place") == 1, F.col("second")).otherwise(F.col("top"))
    best = grouped.groupBy("word").agg(F.sum(met).alias("n_near"), F.min(other).alias("best"))
    return best.select("word", "n_near", F.struct(F.col("best.word"), (-F.col("best.less")).alias("n")).alias("near"))


def _follow(forms: DataFrame) -> DataFrame:
    """The last word (``root``) of each chain word -> form.

    Counts grow along a chain, so it ends.  Each pass doubles the steps that a pointer takes.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        roots = longer.select("word", "root")
        if longer.filter("moved").isEmpty():
            return roots


def group_spellings(occurrences: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Per distinct word: ``word, form, root, n, n_near, form_n``.

    ``occurrences`` has one row per occurrence, in the column ``word``; null words are
    left out, other columns do not matter.  Words of at least ``min_length`` characters
    with at least ``min_count`` occurrences (``n``) take part.  Two words are near if one
    inserted, deleted or replaced character turns one into the other.  ``form`` is the
    near word with the most occurrences, of several the first in code-point order, if it
    has at least ``ratio`` (over 1) times those of the word, else null.  ``root`` is where
    following the forms ends, the word itself if it has none.
    """
    tasks = int(occurrences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = occurrences.groupBy("word").agg(F.count("*").alias("n")).filter((F.length("word") >= min_length) & (F.col("n") >= min_count))
    words = stored(counted, "spelling-words")
    # A word gives some twenty rotations, so even a small table keeps all tasks busy.
    near = near_words(words.repartition(tasks, "word"))
    usual = F.col("near.n") >= ratio * F.col("n")
    forms = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, F.col("near.word")).alias("form"), F.when(usual, F.col("near.n")).alias("form_n")), "spelling-forms")
    roots = _follow(forms.filter("form IS NOT NULL"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
