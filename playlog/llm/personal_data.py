"""Find personal data in texts: mail and network addresses, card and phone numbers.

Strict patterns with checks find the plain forms.  Looser patterns then propose
further spans, many of them wrong or overlapping, and boosted trees judge those by
their format and the words before them.  A threshold per kind, set on examples that
the trees did not learn from, decides which proposals count.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.common import bind, empty_if_null, read_table, stored

KINDS = ["email", "ip", "card", "phone"]

#: Plain forms.  A start must open its run of characters, and repeats are possessive, which keeps
#: the search linear in the text; \G lets a start follow right behind the last match.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-](?:(?<![A-Za-z0-9._%+-]{2})|(?<=\G.))[A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Forms that may be personal data: spelled-out mail addresses, IPv6, dotted cards, national phone numbers.
PROPOSED = {
    "email": r"[A-Za-z0-9._%+-](?<![A-Za-z0-9._%+-]{2})[A-Za-z0-9._%+-]{0,63}+\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]++)++",
    "ip": (r"(?:[0-9A-Fa-f](?<![0-9A-Za-z:]{2})[0-9A-Fa-f]{0,3}+(?:(?::[0-9A-Fa-f]{1,4}){3,7}"
           # One :: stands for the groups left out, so at most seven others are written.
           r"|(?!(?:::?[0-9A-Fa-f]++){7})(?::[0-9A-Fa-f]{1,4}){0,6}::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)"
           r"|:(?<![0-9A-Za-z:]{2}):[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})(?![0-9A-Za-z:])"),
    "card": r"[0-9](?<![0-9./_][0-9])[0-9]{3}(?:[./_][0-9]{4,6}){2,3}(?![0-9./_])",
    "phone": r"(?:\([0-9]{2,4}\)|[0-9](?<![0-9+(][0-9])[0-9]{1,3})(?:[\x20./-][0-9]{2,5}){2,4}(?![0-9])",
}
#: A quick look that tells whether a kind can occur at all.
HINTS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+"}
PROPOSED_HINTS = {"email": r"[\[(]at[\])]", "ip": "[0-9A-Fa-f]:[0-9A-Fa-f]|::", "card": "[0-9]", "phone": "[0-9]"}

#: Matches that are placed in the text at a time.
BLOCK_MATCHES = 128

#: Examples the trees learn from and are calibrated on, half each.  # is a digit, ? a letter.
EXAMPLES = 3000
#: Formats of personal data, by kind.
TRUE_FORMATS = {
    "email": ["????? [at] ????? [dot] com", "???.????(at)?????.org", "?????[at]????.net"],
    "ip": ["20##:db8:#:#:#:#:#:#", "fe80:#:#:#:##:###:##:#", "20##:db8::#", "fe80::#ff:fe##:####:###a", "2a##:####:####:##b::###e", "::#", "20##:db8:#::"],
    "card": ["4###.####.####.####", "5###_####_####_####", "4###/####/####/####"],
    "phone": ["(###) ###-####", "### ### ####", "0## ### ## ##", "###-###-####", "00## ### #######"],
}
#: Formats of other things that the loose patterns match too.
FALSE_FORMATS = {
    "email": ["? (at) ?.?"],
    "ip": ["##:##:##:##", "1:2:3:4", "a::b", "##::##"],
    "card": ["20##.####.####", "####/####/####"],
    "phone": ["20##-##-##", "##.##.20##", "## ## ##", "### ### ### ###", "##/##/####", "1.#.##.#", "#### #### ####",
              "#### ### ###", "#### #### ###", "### ### ###", "#### ###", "##### ##### #####", "#.### #.### #.###", "### ## ###"],
}
#: Words before a span that speak for personal data, and words that speak against it.
FOR_CUES = ["call ", "tel: ", "phone ", "mobile ", "card ", "visa ", "contact ", "mail ", "host ", "address "]
AGAINST_CUES = ["order ", "isbn ", "version ", "date ", "total ", "invoice ", "page ", "table ", "serial ", "time ", "ratio ", "size ", "sum "]
#: Least share of right spans among the accepted ones, on the calibration half.
MIN_PRECISION = 0.95


def find_spans(text: Column, pattern: str) -> Column:
    """Leftmost matches without overlaps: start and end in characters, the value, and what stands before it."""
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), F.right(pair["gap"], F.lit(24)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def step_block(state: Column, block: Column) -> Column:
        spans = F.aggregate(block, F.struct(state["at"].alias("at"), none.alias("spans")), step)
        return bind(spans, lambda s: F.struct(s["at"].alias("at"), F.concat(state["blocks"], F.array(s["spans"])).alias("blocks")))

    span_type = "array<struct<start:int,end:int,value:string,before:string>>"
    none, no_blocks = F.array().cast(span_type), F.array().cast(f"array<{span_type}>")
    # Growing one array match by match would copy it each time, so long ones grow by blocks.
    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), values.alias("value")), lambda pair: pair["value"].isNotNull())
    blocks = bind(pairs, lambda pairs: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(pairs) / BLOCK_MATCHES).cast("int")), lambda b: F.slice(pairs, b * BLOCK_MATCHES + 1, BLOCK_MATCHES)))
    return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), no_blocks.alias("blocks")), step_block, lambda s: F.flatten(s["blocks"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """The checksum of card numbers: every second digit from the right counts double, less 9 if above 9."""
    def weigh(d: Column, i: Column) -> Column:
        twice = d.cast("int") * (1 + i % 2)
        return twice - F.when(twice > 9, 9).otherwise(0)
    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), weigh), F.lit(0), lambda a, x: a + x)
    return (F.length(digits) > 0) & (total % 10 == 0)


def _passes(kind: str, value: Column) -> Column:
    """The check a plain match must pass."""
    if kind == "ip":
        octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{octet}(?:\.{octet}){{3}}$")
    if kind == "card":
        return bind(_digits(value), lambda d: F.when(F.length(d).between(14, 19), _luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _features(kind: Column, value: Column, before: Column) -> dict[str, Column]:
    """Numbers that describe the format of a span and its context."""
    has = lambda text, words: text.rlike("(?i)(?:" + "|".join(w.strip(": ") for w in words) + r")\W*$").cast("double")
    return {
        "kind_no": F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("double"),
        "digits": F.length(_digits(value)).cast("double"), "length": F.length(value).cast("double"),
        "groups": F.regexp_count(value, F.lit("[0-9A-Za-z]+")).cast("double"),
        "first": F.length(F.regexp_extract(value, "[0-9A-Za-z]+", 0)).cast("double"),
        "last": F.length(F.regexp_extract(value, "[0-9A-Za-z]+$", 0)).cast("double"),
        "bracket": value.rlike(r"[(\[]").cast("double"), "dot": value.contains(".").cast("double"),
        "slash": value.contains("/").cast("double"), "dash": value.contains("-").cast("double"),
        "zero": value.startswith("0").cast("double"), "year": value.rlike(r"(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])").cast("double"),
        "for": has(before, FOR_CUES), "against": has(before, AGAINST_CUES),
    }


def _with_features(spans: DataFrame) -> DataFrame:
    features = _features(F.col("kind"), F.col("value"), F.col("before"))
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(spans.withColumns(features))


def examples(spark: SparkSession, n: int = EXAMPLES) -> DataFrame:
    """``n`` made-up spans with the text before them and a label, drawn by hashes and so always the same."""
    formats = [(kind, text, label) for label, table in ((1.0, TRUE_FORMATS), (0.0, FALSE_FORMATS)) for kind, texts in table.items() for text in texts]
    pick = lambda options, salt: F.element_at(options, (F.pmod(F.xxhash64("id", F.lit(salt)), F.size(options)) + 1).cast("int"))
    table = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(t).alias("format"), F.lit(y).alias("label")) for k, t, y in formats])
    cues = F.when(F.col("label") == 1, F.array(*map(F.lit, [*FOR_CUES, *["and "] * 10]))).otherwise(F.array(*map(F.lit, [*AGAINST_CUES, *["the "] * 10])))
    rows = spark.range(0, n, 1, 1).select("id", pick(table, 0).alias("f")).select("id", "f.*")

    def fill(c: Column, i: Column) -> Column:
        draw = F.xxhash64("id", i)
        letter = F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), F.pmod(draw, F.lit(26)).cast("int") + 1, F.lit(1))
        return F.when(c == "#", F.pmod(draw, F.lit(10)).cast("string")).when(c == "?", letter).otherwise(c)

    return rows.select("id", "kind", "label", F.array_join(F.transform(F.split("format", ""), fill), "").alias("value"), pick(cues, 1).alias("before"))


def learn_spans(spark: SparkSession) -> tuple[GBTClassificationModel, dict[str, float]]:
    """Boosted trees that judge proposed spans, and the least score that counts per kind."""
    rows = _with_features(examples(spark))
    model = GBTClassifier(maxIter=6, maxDepth=3, seed=1).fit(rows.filter("id % 2 = 0"))
    scored = model.transform(rows.filter("id % 2 = 1")).withColumn("score", F.floor(vector_to_array("probability")[1] * 50) / 50)
    steps = scored.groupBy("kind", "score").agg(F.sum("label").alias("right"), F.count("*").alias("n")).orderBy("kind", F.desc("score")).collect()
    thresholds: dict[str, float] = {}
    for kind in KINDS:
        right = n = 0
        for step in (s for s in steps if s["kind"] == kind):
            right, n = right + step["right"], n + step["n"]
            if right >= MIN_PRECISION * n:
                thresholds[kind] = max(step["score"], 0.5)
    return model, thresholds


def best_apart(spans: Column) -> Column:
    """Added spans that stay, from spans of (start, kind_no, end, score) sorted by start; plain ones have a score above 1.

    The best come first, ties by kind and start, and each stays unless it overlaps one that did.
    """
    span_type = "array<struct<start:int,kind_no:int,end:int,score:double>>"
    none, no_blocks = F.array().cast(span_type), F.array().cast(f"array<{span_type}>")

    def settle(group: Column) -> Column:
        ranked = F.array_sort(F.transform(group, lambda s: F.struct((-s["score"]).alias("rank"), s["kind_no"].alias("kind_no"), s["start"].alias("start"), s.alias("span"))))
        free = lambda kept, s: (s["score"] > 1) | ~F.exists(kept, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        kept = F.aggregate(F.transform(ranked, lambda r: r["span"]), none, lambda kept, s: F.when(free(kept, s), F.concat(kept, F.array(s))).otherwise(kept))
        return F.sort_array(F.filter(kept, lambda s: s["score"] <= 1))

    def step(state: Column, s: Column) -> Column:
        joins = s["start"] < state["end"]
        return F.struct(F.when(joins, F.greatest(state["end"], s["end"])).otherwise(s["end"]).alias("end"),
                        F.when(joins, F.concat(state["group"], F.array(s))).otherwise(F.array(s)).alias("group"),
                        F.when(joins, state["kept"]).otherwise(F.concat(state["kept"], settle(state["group"]))).alias("kept"))

    def step_block(state: Column, block: Column) -> Column:
        done = F.aggregate(block, F.struct(state["end"].alias("end"), state["group"].alias("group"), none.alias("kept")), step)
        return bind(done, lambda d: F.struct(d["end"].alias("end"), d["group"].alias("group"), F.concat(state["blocks"], F.array(d["kept"])).alias("blocks")))

    # Only spans of one group, a chain of overlaps, can drop each other.
    blocks = bind(spans, lambda spans: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(spans) / BLOCK_MATCHES).cast("int")), lambda b: F.slice(spans, b * BLOCK_MATCHES + 1, BLOCK_MATCHES)))
    return F.aggregate(blocks, F.struct(F.lit(0).alias("end"), none.alias("group"), no_blocks.alias("blocks")), step_block,
                       lambda s: F.concat(F.flatten(s["blocks"]), settle(s["group"])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each whole text: doc_id, ``plain`` and ``added``.

    Both are arrays of (start, kind_no, end), in characters with the end exclusive, sorted,
    and ``kind_no`` counts :data:`KINDS` from 0.  An added span that overlaps a plain one,
    or a better added one that stays, is dropped.  A null text has no spans.  Repeated rows are
    alike, and rows that share a doc_id, or have none, are told apart by their texts.
    """
    text = empty_if_null(F.col("text"))
    none = F.array().cast("array<struct<start:int,kind_no:int,end:int>>")

    def plain(kind: str) -> Column:
        spans = F.filter(F.when(text.rlike(HINTS[kind]), find_spans(text, PLAIN[kind])), lambda s: _passes(kind, s["value"]))
        return F.coalesce(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), s["end"].alias("end"))), none)

    def proposed(kind: str) -> Column:
        spans = F.when(text.rlike(PROPOSED_HINTS[kind]), find_spans(text, PROPOSED[kind]))
        return F.coalesce(F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s.alias("span"))),
                          F.array().cast("array<struct<kind:string,span:struct<start:int,end:int,value:string,before:string>>>"))

    found = stored(docs.select("doc_id", F.xxhash64("text").alias("version"), F.sort_array(F.concat(*map(plain, KINDS))).alias("plain"), F.concat(*map(proposed, KINDS)).alias("proposed")), "personal-spans")

    model, thresholds = learn_spans(docs.sparkSession)
    limit = F.element_at(F.create_map(*[F.lit(x) for k in KINDS for x in (k, thresholds.get(k, 2.0))]), F.col("kind"))
    scored = model.transform(_with_features(found.select("doc_id", "version", F.inline("proposed")).select("doc_id", "version", "kind", "span.*")))
    kind_no = (F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")) - 1).cast("int")
    accepted = (scored.withColumn("score", vector_to_array("probability")[1]).filter(F.col("score") >= limit).groupBy(F.col("doc_id").alias("id"), F.col("version").alias("of"))
                .agg(F.collect_set(F.struct("start", kind_no.alias("kind_no"), "end", "score")).alias("accepted")))

    sure = F.transform("plain", lambda s: F.struct(s["start"].alias("start"), s["kind_no"].alias("kind_no"), s["end"].alias("end"), F.lit(2.0).alias("score")))
    added = F.transform(best_apart(F.sort_array(F.concat(sure, "accepted"))), lambda s: F.struct(s["start"].alias("start"), s["kind_no"].alias("kind_no"), s["end"].alias("end")))
    return found.join(accepted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of")), "left").select("doc_id", "plain", F.coalesce(added, none).alias("added"))


def spell_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind_no"]], s["start"], s["end"])), ",")


def run_find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and places of personal data in every document of the corpus."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind_no"] == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(spell_spans(F.col("plain")), 256).alias("base_sha256"),
                        spell_spans(F.sort_array(F.concat("plain", "added"))).alias("spans"), F.size("added").cast("bigint").alias("n_added"))
