"""Find license notices in texts, with DataFrame functions only.

Every five-word shingle of a text is looked up among the shingles of the templates,
so no place that shares one with a template is missed.  Only there is the text around
compared: the share of the template's shingles in it must reach ``CONTAINMENT``.

Templates are few and given by the caller, so their shingles travel inside the query.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE, CONTAINMENT = 5, 0.8

#: Names of licenses as notices write them, by identifier; ``_notices`` puts "under the" before them.
_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0", "Creative Commons CC0 1.0"],
}
_VERSIONS = {
    "Apache": (["Apache License", "Apache Software License", "Apache"], ["1.0", "1.1", "2.0"]),
    "MPL": (["Mozilla Public License", "MPL"], ["1.0", "1.1", "2.0"]),
    "EPL": (["Eclipse Public License", "EPL"], ["1.0", "2.0"]),
    "GPL": (["GNU General Public License", "GNU GPL", "GPL"], ["1.0", "2.0", "3.0"]),
    "LGPL": (["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"], ["2.0", "2.1", "3.0"]),
    "AGPL": (["GNU Affero General Public License", "GNU AGPL", "AGPL"], ["1.0", "3.0"]),
}
_COMMONS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"],
    "BY-NC": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs", "Attribution-Noncommercial-No Derivative Works"],
}
#: Sentences of the license texts and their usual headers.
_SENTENCES = {
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "BSD-2-Clause": ["with the distribution. THIS SOFTWARE IS PROVIDED"],
    "BSD-3-Clause": ["may be used to endorse or promote products derived from this software without specific prior written permission"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}


def _notices() -> dict[str, list[str]]:
    found = {license: list(texts) for license, texts in _SENTENCES.items()}
    names = {license: list(texts) for license, texts in _NAMES.items()}
    for family, (titles, versions) in _VERSIONS.items():
        for version in versions:
            short = [version, version.removesuffix(".0")] if version.endswith(".0") else [version]
            names[f"{family}-{version}"] = [f"{t} {sign}{v}" for t in titles for v in short for sign in ("", "v", "v. ", "version ")]
            if family.endswith("GPL"):
                header = "{} as published by the Free Software Foundation, either version {} of the License"
                found[f"{family}-{version}"] = [header.format(t, short[-1]) for t in titles if t.endswith("License")]
    for code, titles in _COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            names[f"CC-{code}-{version}"] = [f"CC {code} {version}", *[f"Creative Commons {t} {version}" for t in titles]]
    verbs = ("", "licensed ", "released ", "distributed ", "available ", "published ")
    for license, texts in names.items():
        for text in texts:
            for lead in ("under", "under the", "under a", "terms of the"):
                notices = [f"{verb}{lead} {text}" for verb in verbs]
                long = [x for x in notices if len(re.findall(r"\w+", x)) >= SHINGLE]
                # A verb is needed only where the name alone is too short to be looked up.
                found.setdefault(license, []).extend(long[:1] if notices[0] in long else long)
    return found


def _words(text: Column) -> Column:
    text = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    return F.split(F.regexp_replace(text, r"^[^\p{L}\p{N}]+", ""), r"[^\p{L}\p{N}]+")


def _shingle(words: Column, start: Column) -> Column:
    """Hash of the shingle at ``start`` (from 0), null past the end or over an empty word."""
    five = [F.get(words, start + k) for k in range(SHINGLE)]
    return F.when(F.coalesce(five[-1], F.lit("")) != "", F.xxhash64(*five))


def _shingles(words: Column) -> Column:
    places = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE, F.lit(0)))
    return F.array_compact(F.transform(places, lambda start: _shingle(words, start)))


#: Notices that authors put into their texts, by license identifier.
NOTICES = _notices()


def scan_licenses(
    docs: DataFrame,
    notices: dict[str, list[str]] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    containment: float = CONTAINMENT,
) -> DataFrame:
    """``doc_id, license, containment, first_word`` for every notice found in a document.

    ``first_word`` is about where the notice starts, in words from 0.  Null and empty
    texts hold no notice; rows that share an id count as one document.  Notices need
    five words or more.  Where several templates match at one place, the one contained
    best counts, and the longest of those.
    """
    spark, notices = docs.sparkSession, notices or NOTICES
    rows = [(license, text) for license, texts in notices.items() for text in texts]
    templates = spark.createDataFrame(rows, "license string, text string")
    templates = templates.select("license", F.array_distinct(_shingles(_words(F.col("text")))).alias("_own"))
    lookup = templates.where(F.size("_own") > 0).select("license", "_own", F.explode("_own").alias("_shingle"))
    lookup = lookup.groupBy("_shingle").agg(F.collect_list(F.struct("license", "_own")).alias("_held"))
    wanted = [row[0] for row in lookup.select("_shingle").collect()]
    longest = max(len(text.split()) * 2 for _, text in rows)

    words = docs.select(F.col(id_col).alias("doc_id"), _words(F.col(text_col)).alias("_words"))

    def at_place(start: Column) -> Column:
        return _shingle(F.col("_words"), start)

    def surroundings(at: Column) -> Column:
        first = F.greatest(at - longest, F.lit(0))
        near = F.transform(F.sequence(first, at + longest), at_place)
        return F.struct(at_place(at).alias("_shingle"), first.alias("_first"), near.alias("_near"))

    places = F.sequence(F.lit(0), F.greatest(F.size("_words") - SHINGLE, F.lit(0)))
    met = F.filter(places, lambda at: at_place(at).isin(wanted))
    near = words.select("doc_id", F.inline(F.transform(met, surroundings)))

    def score(template: Column) -> Column:
        share = F.size(F.array_intersect(template["_own"], F.col("_near"))) / F.size(template["_own"])
        size = F.size(template["_own"]).alias("_size")
        return F.struct(share.alias("containment"), size, *[template[x].alias(x) for x in ("license", "_own")])

    best = F.array_max(F.transform("_held", score))
    start = F.array_position(F.transform("_near", lambda x: F.array_contains("_own", x)), F.lit(True)) - 1
    found = near.join(F.broadcast(lookup), "_shingle").select("doc_id", "_first", "_near", F.inline(F.array(best)))
    return (
        found.where(F.col("containment") >= containment)
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"), F.min(F.col("_first") + start).alias("first_word"))
    )
