"""Find licence notices in documents by comparing word pairs with templates.

Notices stand on lines of their own, in the middle of longer ones, or wrap over several.
So passages are compared wherever the words of a text, line breaks ignored, hold pairs of
neighbouring words from a template close together.  The Dice coefficient of the
passage's and the template's pairs can only reach the threshold if enough pairs are
shared within a certain length; this is checked first.

Notices of related licences differ in a word or two, which hardly lower the coefficient.
These telling words, and all version numbers, must agree exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Usual notices of common licences, by SPDX identifier; a family's name where no version is given.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL", "This work is licensed under the GNU General Public License."),
    ("LGPL", "This work is licensed under the GNU Lesser General Public License."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL", "This work is licensed under the GNU Affero General Public License."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


#: Templates with at least this Dice coefficient are told apart by the words that only one has.
RELATED = 0.5


class Template(NamedTuple):
    """A notice: its words, and those that a passage must have and must not have."""

    license: str
    words: list[str]
    needed: list[str]
    barred: list[str]

    @property
    def pairs(self) -> list[str]:
        return list(dict.fromkeys(f"{a} {b}" for a, b in zip(self.words[:-1], self.words[1:], strict=True)))


def words(text: Column | str) -> Column:
    """The words of a text in order, lower-cased, without punctuation."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def dice(a: Sequence[str], b: Sequence[str]) -> float:
    return 2 * len({*a} & {*b}) / max(1, len({*a}) + len({*b}))


def templates_of(notices: Sequence[tuple[str, list[str]]]) -> list[Template]:
    """Templates from licences and the words of their notices; those of a single word are left out."""
    found = [Template(name, found, [], []) for name, found in notices if len(found) > 1]
    told = []
    for own in found:
        related = [other for other in found if other.license != own.license and dice(own.pairs, other.pairs) >= RELATED]
        others = {word for other in related for word in other.words}
        common = {word for word in own.words if all(word in other.words for other in related)}
        needed = {word for word in own.words if word not in common or word.isdigit()}
        told.append(own._replace(needed=sorted(needed), barred=sorted(others - {*own.words})))
    return told


def _passages(number: int, template: Template, threshold: float) -> Column:
    """Passages (``at`` to ``end``, places of pairs) that may match a template, from its pairs among all ``hits``."""
    pairs = template.pairs
    # A passage has at least as many distinct pairs as it shares, and at most so many others.
    least = math.ceil(threshold * len(pairs) / (2 - threshold) - 1e-9)
    longest = math.floor((len(template.words) - 1) * (2 - threshold) / threshold + 1e-9)

    def from_each(own: Column) -> Column:
        # The best passages begin and end with shared pairs: other words around only lower the
        # coefficient.  Of those that begin here, the best is taken, and the longest, which has
        # the most telling words.
        def ends(first: Column, i: Column) -> Column:
            later = F.filter(F.slice(own, i + least, longest), lambda at: at < first + longest)
            rated = F.transform(later, lambda at, more: F.struct((2 * (more + least) / (at - first + 1 + len(pairs))).alias("dice"), at.alias("end")))
            close = F.filter(rated, lambda r: r["dice"] >= threshold)
            return F.array(F.array_max(close)["end"], F.array_max(F.transform(close, lambda r: r["end"])))

        return F.flatten(
            F.transform(own, lambda first, i: F.transform(ends(first, i), lambda end: F.struct(F.lit(number).alias("template"), first.alias("at"), end.alias("end"))))
        )

    own = F.transform(F.filter("hits", lambda h: h["pair"].isin(pairs)), lambda h: h["at"])
    return F.filter(F.flatten(F.transform(F.array(own), from_each)), lambda c: c["end"].isNotNull())


def _matches(passages: DataFrame, templates: Sequence[Template], threshold: float) -> DataFrame:
    """Those ``passages`` (with their words ``inside`` and two more) that match their template."""
    rows = [(i, t.license, t.pairs, t.needed, t.barred) for i, t in enumerate(templates)]
    schema = "template int, license string, pairs array<string>, needed array<string>, barred array<string>"
    known = F.broadcast(passages.sparkSession.createDataFrame(rows, schema))
    length = F.col("end") - F.col("at") + 1
    found = F.array_distinct(F.zip_with(F.slice("inside", 1, length), F.slice("inside", 2, length), lambda a, b: F.concat(a, F.lit(" "), b)))
    rated = passages.join(known, "template").withColumn("found", found).withColumn("common", F.size(F.array_intersect("found", "pairs")))
    rated = rated.withColumn("dice", 2 * F.col("common") / (F.size("found") + F.size("pairs"))).filter(F.col("dice") >= threshold)
    # Telling words also count right after the passage, where versions stand.
    return rated.filter((F.size(F.array_except("needed", "inside")) == 0) & ~F.arrays_overlap("inside", "barred"))


def find_notices(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, threshold: float = 0.8) -> DataFrame:
    """Licences named in documents (``doc_id``, ``text``).

    Returns ``doc_id``, ``license``, ``dice`` (of the best match) and ``matches`` (number of
    passages, of which no two overlap) for each licence found in a document.  NULL,
    empty and one-word texts match nothing; rows that repeat an id count as one
    document.  Other columns are ignored.
    """
    spark = docs.sparkSession
    named = spark.createDataFrame(list(notices), "license string, notice string").select("license", words("notice").alias("words")).collect()
    templates = templates_of([(r.license, r.words) for r in named])
    known = sorted({pair for template in templates for pair in template.pairs})
    firsts, seconds = (sorted({pair.split(" ")[side] for pair in known}) for side in (0, 1))
    texts = docs.select("doc_id", words("text").alias("words"))

    def hit(word: Column, i: Column) -> Column:
        following = F.get("words", i + 1)
        return F.when(word.isin(firsts) & following.isin(seconds), F.struct(i.alias("at"), F.concat(word, F.lit(" "), following).alias("pair")))

    hits = F.filter(F.transform("words", hit), lambda h: h.isNotNull() & h["pair"].isin(known))
    texts = texts.withColumn("hits", hits)
    found = F.concat(*(_passages(i, template, threshold) for i, template in enumerate(templates)))
    cut = F.transform(found, lambda c: F.struct(c["template"], c["at"], c["end"], F.slice("words", c["at"] + 1, c["end"] - c["at"] + 4).alias("inside")))
    # The outer form keeps Spark from computing the passages twice to leave out empty ones.
    passages = texts.select("doc_id", F.explode_outer(cut).alias("passage")).filter("passage is not null").select("doc_id", "passage.*")
    # The best matches stay; those that overlap a better one go.
    best = F.sort_array(F.collect_set(F.struct("dice", "common", "license", "at", "end")), asc=False)
    matched = _matches(passages, templates, threshold).groupBy("doc_id").agg(best.alias("found"))
    kind = matched.schema["found"].dataType
    apart = F.aggregate(
        "found",
        F.array().cast(kind),
        lambda kept, m: F.when(F.exists(kept, lambda k: (k["at"] <= m["end"]) & (m["at"] <= k["end"])), kept).otherwise(F.concat(kept, F.array(m))),
    )
    rows = matched.select("doc_id", F.explode(apart).alias("match"))
    return rows.groupBy("doc_id", "match.license").agg(F.max("match.dice").alias("dice"), F.count("*").alias("matches"))
