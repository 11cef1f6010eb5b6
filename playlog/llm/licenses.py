"""Find license statements in texts.

MinHash bands over short overlapping windows of words retrieve license templates; a
match then needs nearly all word shingles of the template close to the window, and
all of them if the template names a version, which may differ in its last word alone.  Every
band is one minimum, so a window of eight words that holds a five-word statement
(half of its shingles) finds it with a probability of 1 - 0.5**8, above 99.6 %, and
longer statements fill windows of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.common import bind, empty_if_null, read_table

#: Usual statements by which a text names its license, with the license's SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC0-1.0", "released under CC0 1.0 Universal"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0"),
    ("MIT", "Distributed under the MIT License"),
    ("MIT", "under the terms of the MIT License"),
    ("MIT", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    ("Apache-2.0", "under the terms of the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-1.1", "subject to the Mozilla Public License Version 1.1"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC0-1.0", "CC0 1.0 Universal (CC0 1.0) Public Domain Dedication"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("BSD-2-Clause", "licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "licensed under the BSD 3-Clause License"),
    ("ISC", "licensed under the ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("EPL-1.0", "Eclipse Public License 1.0"),
    ("EPL-1.0", "Eclipse Public License v1.0"),
    ("EPL-1.0", "Eclipse Public License, Version 1.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License v2.0"),
    ("EPL-2.0", "Eclipse Public License, Version 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Unlicense", "released under the Unlicense"),
    ("Zlib", "licensed under the zlib License"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("BSL-1.0", "Boost Software License 1.0"),
]

#: Licenses whose text holds that of another one, which then doesn't count.
CONTAINS = {"BSD-3-Clause": "BSD-2-Clause"}

#: GNU licenses: identifier, name, version and the date in the title of the license text.
GNU_LICENSES = [
    ("GPL-1.0", "GNU General Public License", "1", "February 1989"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
]
#: Their usual notices, and the title that opens the license text.
GNU_NOTICES = [
    "{name} as published by the Free Software Foundation, either version {version}",
    "{name} as published by the Free Software Foundation, version {version}",
    "{name} version {version} as published by the Free Software Foundation",
    "under the terms of the {name}, version {version}",
    "under the terms of version {version} of the {name}",
    "licensed under the {name}, version {version}",
    "licensed under the {name} v{version}",
    "{name} Version {version}, {date}",
]
TEMPLATES += [(license, notice.format(name=name, version=version, date=date)) for license, name, version, date in GNU_LICENSES for notice in GNU_NOTICES]

#: Creative Commons licenses, with the spellings of their names over the versions.
CC_NAMES = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-NC": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-Share Alike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs", "Attribution-NonCommercial-No Derivative Works"],
}
CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]
TEMPLATES += [(f"CC-{code}-{version}", text) for code, names in CC_NAMES.items() for version in CC_VERSIONS
              for text in [f"Licensed under CC {code} {version}", *(f"Creative Commons {name} {version}" for name in names),
                           *(f"Creative Commons {name} License {version}" for name in names)]]
TEMPLATES = list(dict.fromkeys(TEMPLATES))
#: Words in a shingle, shingles in a window, and shingles from one window to the next.
SHINGLE_WORDS, WINDOW, STEP = 3, 6, 4
#: Seeds of the bands: hashing the shingle digests with each gives them an order of its own.
BANDS = range(8)
#: Share of a template's shingles that a match must hold; one that names a version must match whole.
MIN_CONTAINMENT = 0.9


def _shingles(text: Column) -> Column:
    """Digests of all word shingles, words being runs of letters and digits in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    last = SHINGLE_WORDS - 1
    return bind(words, lambda w: F.when(F.size(w) > last, F.transform(
        F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS), lambda i: F.xxhash64(*[w[i + k] for k in range(SHINGLE_WORDS)]))))


def _minima(window: Column) -> Column:
    """The least digest of a window in the order of each band."""
    def least(seed: int) -> Column:
        return F.array_min(F.transform(window, lambda x: F.xxhash64(x, F.lit(seed))))
    return F.array(*map(least, BANDS))


def template_table(spark: SparkSession, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """One row per template: license, its shingles, and the band minima of all its windows."""
    rows = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in templates])
    windows = lambda s: F.transform(F.sequence(F.lit(1), F.greatest(F.size(s) - WINDOW + 1, F.lit(1))), lambda i: _minima(F.slice(s, i, WINDOW)))
    return (spark.range(1).select(F.inline(rows)).select("license", "text", _shingles(F.col("text")).alias("template"))
            .select("license", "text", "template", F.array_distinct(F.flatten(bind(F.col("template"), windows))).alias("minima")))


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Licenses named in each text: doc_id, license, ``word`` (about where, from 0) and containment.

    A document has one row per license, for the best match, the earliest if several are
    as good.  A license that another found one contains (:data:`CONTAINS`) has none.  Texts without a license statement, null and very short ones have no row.
    Templates need three words.  Rows that repeat a doc_id count as one document.
    """
    table = template_table(docs.sparkSession, templates)
    known = table.select("license", "minima", F.size("template").alias("n")).collect()
    wanted = sorted({m for row in known for m in row["minima"]})
    reach = max(row["n"] for row in known)

    def hits(s: Column) -> Column:
        starts = F.transform(F.sequence(F.lit(0), F.floor((F.size(s) - 1) / STEP).cast("int")), lambda k: k * STEP)
        windows = F.transform(starts, lambda at: F.struct(at.alias("word"), _minima(F.slice(s, at + 1, WINDOW)).alias("minima")))
        near = lambda w: F.struct(w["word"].alias("word"), w["minima"].alias("minima"), F.slice(
            s, F.greatest(w["word"] - reach, F.lit(0)) + 1, 2 * reach + WINDOW).alias("near"))
        return F.transform(F.filter(windows, lambda w: F.exists(w["minima"], lambda m: m.isin(wanted))), near)

    found = docs.select("doc_id", F.inline(bind(_shingles(empty_if_null(F.col("text"))), hits)))
    found = found.select("doc_id", "word", "near", "minima", F.explode(F.array_distinct("minima")).alias("minimum"))
    by_minimum = table.select("license", "text", "template", F.col("minima").alias("all_minima"), F.explode("minima").alias("minimum"))
    # The templates are a short constant list, so sending them to every task is safe. Of the minima that a
    # window shares with a template, the first makes the pair.
    pairs = (found.join(F.broadcast(by_minimum), "minimum")
             .filter(F.array_intersect("minima", "all_minima")[0] == F.col("minimum")))
    least = F.when(F.col("text").rlike("[0-9]"), 1.0).otherwise(MIN_CONTAINMENT)
    share = F.size(F.array_intersect("near", "template")) / F.size(F.array_distinct("template"))
    best = (pairs.select("doc_id", "license", "word", share.alias("containment"), least.alias("least")).filter("containment >= least")
            .groupBy("doc_id", "license").agg(F.max(F.struct("containment", (-F.col("word")).alias("before"))).alias("best"))
            .select("doc_id", F.struct("license", (-F.col("best.before")).alias("word"), "best.containment").alias("match")))
    contained = F.create_map(*[F.lit(x) for pair in CONTAINS.items() for x in pair])
    hidden = lambda matches, m: F.exists(matches, lambda other: F.coalesce(F.element_at(contained, other["license"]) == m["license"], F.lit(False)))
    return (best.groupBy("doc_id").agg(F.collect_list("match").alias("matches"))
            .select("doc_id", F.inline(F.filter("matches", lambda m: ~hidden(F.col("matches"), m)))))


def run_scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License statements in the documents of the corpus."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
