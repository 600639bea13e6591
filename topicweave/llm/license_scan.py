"""Find licence texts and notices by their likeness to templates.

Texts and templates are normalised to lower-case words. Their likeness is the
Dice coefficient over sets of word pairs: twice the shared pairs, divided by
both sizes added. Since at most all pairs of the smaller set are shared, sizes
that are too far apart rule a template out before any pair is compared.

A likeness also means that only so many pairs of a template are missing. So one of
any larger choice of them has to be there. A text without such a pair of any
template is done after one search for them. In others, each place of such a pair
also says where the template would begin, and the words from there on are
compared too. This finds notices that share their line with other words, and
texts that are broken into paragraphs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common licence notices and licence texts up to their disclaimers, by SPDX identifier.
TEMPLATES = [
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


# Licences whose notices are alike but for their name: a match has to have this pair of words.
NAMED_BY = {"AGPL-3.0": "gnu affero", "GPL-3.0": "gnu general", "LGPL-3.0": "gnu lesser"}


def _normal(text: Column) -> Column:
    """Lower-cased words joined by one space; line breaks stay."""
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "))


def _words(text: Column) -> Column:
    return F.filter(F.split(text, " "), lambda w: w != "")


def _pairs(words: Column) -> Column:
    """The pairs of neighbouring words, in order."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words), F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))


def _template_pairs(text: str) -> list[str]:
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def telling_pairs(pairs: list[str], ratio: float) -> list[str]:
    """So many of a template's distinct pairs that a text with a share of ``ratio`` has one of them; long ones are rare elsewhere."""
    distinct = sorted(set(pairs), key=lambda p: (-len(p), p))
    return distinct[: len(distinct) - math.ceil(len(distinct) * ratio - 1e-9) + 1]


def licences(docs: DataFrame, likeness: float = 0.8, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """The licences that each document states.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Compared
    are each line, each paragraph, the whole text, and for each template the
    stretches of as many words in which one of its pairs stands at its place.
    Returns one row per input row: ``doc_id`` and ``licences``, an array of
    (``licence``, ``likeness``) with the best likeness of each licence found,
    sorted by name. The terms of BSD-3-Clause include those of BSD-2-Clause, so
    their text states both.

    A null or empty text states none. Rows and ids may repeat or be null, and an
    empty table gives an empty result. A template needs two words at least.
    """
    known = [(name, pairs) for name, text in templates if (pairs := _template_pairs(text))]
    # 2 * min(a, b) / (a + b) >= likeness bounds the size of a by that of b.
    ratio = likeness / (2 - likeness)
    least, most = min(len(set(p)) for _, p in known) * ratio, max(len(set(p)) for _, p in known) / ratio
    fields = [(F.lit(n), F.array(*[F.lit(x) for x in sorted(set(p))]), F.lit(NAMED_BY.get(n, "")), F.lit(len(p))) for n, p in known]
    options = F.array(*[F.struct(n.alias("licence"), p.alias("pairs"), by.alias("named_by"), size.alias("size")) for n, p, by, size in fields])
    # Where each telling pair stands in which template.
    places: dict[str, list[tuple[int, int]]] = {}
    for number, (_, pairs) in enumerate(known):
        for pair in telling_pairs(pairs, ratio):
            places.setdefault(pair, []).extend((number, at) for at, p in enumerate(pairs) if p == pair)
    telling = F.array(*[F.lit(p) for p in places])
    begins = F.array(*[F.array(*[F.struct(F.lit(t).alias("template"), F.lit(at).alias("at")) for t, at in found]) for found in places.values()])

    docs = docs.select("doc_id", F.coalesce(_normal(F.col("text")), F.lit("")).alias("normal"))
    # Other texts can't be alike to any template.
    told = F.concat(F.lit(" "), F.col("normal"), F.lit(" ")).rlike(_any_of(places))
    docs = docs.select("doc_id", F.when(told, F.col("normal")).otherwise("").alias("normal"))
    normal = F.col("normal")
    parts = F.concat(F.split(normal, "\n"), F.transform(F.split(normal, r"\n\s*\n"), lambda p: F.translate(p, "\n", " ")), F.array(F.translate(normal, "\n", " ")))
    # Repeated pairs count once, so a part may have more words than pairs but never fewer.
    enough = F.filter(F.array_distinct(parts), lambda p: F.length(p) - F.length(F.replace(p, F.lit(" "), F.lit(""))) >= int(least))

    def compared(pairs: Column, templates: Column) -> Column:
        sized = F.filter(templates, lambda t: F.size(pairs).between(F.size(t["pairs"]) * ratio, F.size(t["pairs"]) / ratio) & ((t["named_by"] == "") | F.array_contains(pairs, t["named_by"])))
        dice = F.transform(sized, lambda t: F.struct(t["licence"].alias("licence"), (2 * F.size(F.array_intersect(t["pairs"], pairs)) / (F.size(t["pairs"]) + F.size(pairs))).alias("likeness")))
        return F.filter(dice, lambda d: d["likeness"] >= likeness)

    pairs = F.filter(F.transform(enough, lambda p: F.array_distinct(_pairs(_words(p)))), lambda p: F.size(p).between(least, most))
    docs = docs.select("doc_id", pairs.alias("parts"), _pairs(_words(F.translate(normal, "\n", " "))).alias("pairs"))
    told = F.filter(F.transform("pairs", lambda p, i: F.struct(F.array_position(telling, p).cast("int").alias("pair"), i.alias("at"))), lambda x: x["pair"] > 0)
    starts = F.flatten(F.transform(told, lambda x: F.transform(F.get(begins, x["pair"] - 1), lambda b: F.struct(b["template"].alias("template"), F.greatest(x["at"] - b["at"], F.lit(0)).alias("start")))))
    docs = docs.select("doc_id", "parts", "pairs", F.array_distinct(starts).alias("starts"))

    def stretch(s: Column) -> Column:
        template = F.get(options, s["template"])
        return compared(F.array_distinct(F.slice("pairs", s["start"] + 1, template["size"])), F.array(template))

    found = docs.select("doc_id", F.flatten(F.concat(F.transform("parts", lambda p: compared(p, options)), F.transform("starts", stretch))).alias("found"))
    best = F.transform(
        F.array_sort(F.array_distinct(F.transform("found", lambda d: d["licence"]))),
        lambda n: F.struct(n.alias("licence"), F.array_max(F.transform(F.filter("found", lambda d: d["licence"] == n), lambda d: d["likeness"])).alias("likeness")),
    )
    return found.select("doc_id", best.alias("licences"))


def _any_of(pairs: Iterable[str]) -> str:
    """A pattern for any of these pairs between spaces or line breaks; those with the same first word share its search."""
    seconds: dict[str, list[str]] = {}
    for first, second in (p.split(" ") for p in pairs):
        seconds.setdefault(first, []).append(second)
    return r"[ \n](?:" + "|".join(rf"{first}[ \n]+(?:{'|'.join(s)})" for first, s in seconds.items()) + r")[ \n]"
