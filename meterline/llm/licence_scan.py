"""Finds licence notices in texts by comparing them with templates.

Each paragraph and each line of a text is normalised to lower-case words. Wherever enough
word bigrams of a template lie close together, the stretch that the template would cover
is compared with it. A share of common bigrams (Dice coefficient) that reaches the
threshold is a match. So notices are also found between other words.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIMILARITY = 0.8
# Licence notices: SPDX identifier and wording.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.0", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)


def words_of(text: Column) -> Column:
    """Lower-case words of a text: runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def bigrams_of(words: Column) -> Column:
    """The neighbouring word pairs, in order and with repeats."""
    firsts = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    pair = lambda first, second: F.concat_ws(" ", first, second)
    return F.zip_with(firsts, F.slice(words, 2, F.size(firsts)), pair)


def template_table(docs: DataFrame, templates: tuple[tuple[str, str], ...]) -> list[tuple[str, list[str]]]:
    """Licence and bigrams of each template, normalised just as texts are."""
    given = docs.sparkSession.createDataFrame(list(templates), "licence string, wording string")
    return [tuple(row) for row in given.select("licence", bigrams_of(words_of(F.col("wording")))).collect()]


def telling_words(bigrams: list[str], factor: float) -> set[str]:
    """Long words of a template of which every match has at least one.

    A match shares at least factor of the template's bigrams. So once the chosen words
    touch more bigrams than may be missing, no match can do without all of them.
    """
    missing = len(bigrams) - math.ceil(factor * len(bigrams))
    chosen: set[str] = set()
    for word in sorted({w for b in bigrams for w in b.split(" ")}, key=lambda w: (-len(w), w)):
        chosen.add(word)
        if sum(not chosen.isdisjoint(b.split(" ")) for b in bigrams) > missing:
            break
    return chosen


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often use names it."""
    return F.transform(F.array(value), use)[0]


def matches_of(bigrams: Column, hits: Column, template: Column, similarity: float) -> Column:
    """Stretches of a part that match a template: similarity, length, licence, first and last bigram.

    hits are the places of bigrams that any template has. A match holds at least `least`
    bigrams of its template within `reach`. Its first one tells where the template would
    begin, and its last one where it would end; words may be added or missing between.
    """
    least, reach, length = template["least"], template["reach"], F.size(template["bigrams"])

    def stretches(own: Column) -> Column:
        def ends(first: Column, k: Column) -> Column:
            start = F.greatest(first["at"] - first["place"], F.lit(0))
            lasts = F.filter(F.slice(own, k + least, reach), lambda last: last["at"] < first["at"] + reach)
            end = lambda last: F.least(last["at"] + length - 1 - last["place"], F.size(bigrams) - 1)
            # One number for both ends, as numbers are quickly made distinct.
            code = lambda last: F.shiftleft(start.cast("long"), 32) + end(last)
            return F.when(F.get(own, k + least - 1)["at"] < first["at"] + reach, F.transform(lasts, code))

        return F.array_distinct(F.flatten(F.filter(F.transform(own, ends), F.isnotnull)))

    def compared(code: Column) -> Column:
        start, end = F.shiftright(code, 32).cast("int"), code.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")

        def rated(window: Column) -> Column:
            both = F.size(F.array_intersect(window, template["bigrams"]))
            return 2.0 * both / (F.size(F.array_distinct(window)) + template["distinct"])

        return F.struct(
            bound(F.slice(bigrams, start + 1, end - start + 1), rated).alias("similarity"),
            (end - start).alias("length"),
            template["licence"].alias("licence"),
            start.alias("start"),
            end.alias("end"),
        )

    placed = F.transform(
        hits,
        lambda h: F.struct(h["at"].alias("at"), (F.array_position(template["bigrams"], h["bigram"]) - 1).cast("int").alias("place")),
    )
    found = bound(F.filter(placed, lambda h: h["place"] >= 0), stretches)
    return F.filter(F.transform(found, compared), lambda m: m["similarity"] >= similarity)


def best_apart(matches: Column) -> Column:
    """The most similar matches, of which no two overlap; of equals, the longer one."""

    def add(taken: Column, m: Column) -> Column:
        overlaps = F.exists(taken, lambda t: (t["start"] <= m["end"]) & (m["start"] <= t["end"]))
        return F.when(overlaps, taken).otherwise(F.concat(taken, F.array(m)))

    return F.aggregate(F.sort_array(matches, asc=False), F.slice(matches, 1, 0), add)


def find_licences(
    docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, similarity: float = SIMILARITY
) -> DataFrame:
    """Adds `licences` to the rows of docs: similarity and licence of each distinct match.

    Of the templates that match overlapping words, the most similar one counts.
    A null text, or one without a notice, has none. All other columns stay.
    """
    table = template_table(docs, templates)
    # Dice >= s needs at least a share of s / (2 - s) of either side's bigrams in common.
    factor = similarity / (2 - similarity)
    stated = json.dumps([
        {
            "licence": name,
            "bigrams": bigrams,
            "distinct": len(set(bigrams)),
            "least": math.ceil(factor * len(set(bigrams))),
            "reach": math.ceil(len(bigrams) / factor),
        }
        for name, bigrams in table
    ])
    known = F.from_json(F.lit(stated), "array<struct<licence:string,bigrams:array<string>,distinct:int,least:int,reach:int>>")
    every = sorted({bigram for _, bigrams in table for bigram in bigrams})

    def matching(bigrams: Column) -> Column:
        places = F.transform(bigrams, lambda b, i: F.when(b.isin(every), F.struct(i.alias("at"), b.alias("bigram"))))
        search = lambda hits: F.flatten(F.transform(known, lambda t: matches_of(bigrams, hits, t, similarity)))
        return bound(bound(F.filter(places, F.isnotnull), search), best_apart)

    # A paragraph ends at an empty line. Single lines are searched too, as their ends bound a notice.
    text = F.coalesce("text", F.lit(""))
    parts = F.array_distinct(F.concat(F.split(text, r"\n"), F.split(text, r"\n[\x20\t]*\n\s*")))
    telling = F.lit(sorted(set().union(*(telling_words(sorted(set(bigrams)), factor) for _, bigrams in table))))
    worded = F.filter(F.transform(parts, words_of), lambda words: F.arrays_overlap(words, telling))
    # Every step has an array of its own, so that no lambda computes an outer one again.
    matched = F.flatten(F.transform(F.transform(worded, bigrams_of), matching))
    named = F.transform(matched, lambda m: F.struct(m["similarity"].alias("similarity"), m["licence"].alias("licence")))
    return docs.withColumn("licences", F.array_sort(F.array_distinct(named)))


def licence_report(docs: DataFrame) -> DataFrame:
    """Per row of docs: its number of licences, their identifiers, and the best similarity."""
    found = find_licences(docs.select("doc_id", "text"))
    names = F.array_sort(F.array_distinct(F.transform("licences", lambda m: m["licence"])))
    return found.select(
        "doc_id",
        F.size(names).cast("long").alias("n_licences"),
        F.array_join(names, ",").alias("licences"),
        F.coalesce(F.array_max("licences")["similarity"], F.lit(0.0)).alias("similarity"),
    )
