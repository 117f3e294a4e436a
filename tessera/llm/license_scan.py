"""License texts and notices in documents, by patience alignment with templates.

A text is aligned with a template wherever it holds enough of the template's words, in any order and with any words
between them. Words unique to both sides are anchors, their longest increasing subsequence is kept, and the gaps
between anchors are aligned in the same way, with fewer words and so with new unique ones. Coverage is the share of the
template's words that are matched.

Covered by their full texts or terms: 0BSD, AGPL-3.0, Apache-2.0, Artistic-1.0, BSD-2-Clause, BSD-3-Clause, BSL-1.0, CC0-1.0,
GFDL-1.2 and 1.3, GPL-1.0, 2.0 and 3.0, ISC, LGPL-2.0, 2.1 and 3.0, MIT, MPL-1.1 and 2.0, Unlicense, Zlib. Covered by their
usual notices: AGPL, Apache, CC0, GPL, LGPL, MIT, MPL-2.0, EPL-2.0, and Creative Commons BY, BY-SA, BY-NC, BY-ND, BY-NC-SA
and BY-NC-ND in versions 3.0 and 4.0. Other licenses are not found.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.arrow_text import split_words, text_slices
from tessera.sources.tables import read_table

#: License names with texts that people usually quote in part.
QUOTED = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer.""",
}

#: Licenses of the GNU project: name, kind, version.
GNU = [("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.0", "Library ", "2"), ("LGPL-2.1", "Lesser ", "2.1"),
       ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")]

CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def notices() -> dict[str, str]:
    """Sentences that name a license. Words in brackets tell it from others, so a text must have them side by side."""
    found = {
        "MIT notice": "Released under the [MIT] License.",
        "Apache-2.0 notice": "Licensed under the [Apache] License, Version [2].0.",
        "MPL-2.0 notice": "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2].0.",
        "EPL-2.0 notice": "This program and the accompanying materials are made available under the terms of the "
                          "[Eclipse Public License] [2].0.",
        "CC0-1.0 notice": "Released under [CC0] 1.0.",
    }
    for name, kind, version in GNU:
        title = f"[GNU {kind}General Public License]"
        program = f"This program is free software: you can redistribute it and/or modify it under the terms of the {title}"
        found[f"{name} notice"] = f"This work is licensed under the {title}, [version {version}]."
        found[f"{name} header"] = (f"{program} as published by the Free Software Foundation, either [version {version}] of the "
                                   "License, or (at your option) any later version.")
        found[f"{name}-only header"] = f"{program}, [version {version}], as published by the Free Software Foundation."
    for kind, title in CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            found[f"CC-{kind}-{version} notice"] = f"Licensed under [CC {kind} {version}]."
            found[f"CC-{kind}-{version} full notice"] = f"Licensed under a [Creative Commons {title} {version}] International License."
    return found


def full_texts() -> dict[str, str]:
    """The license texts that come with this package."""
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("tessera.llm").joinpath("licenses").iterdir()}


TEMPLATES = QUOTED | notices() | full_texts()

#: Where a license is found, at least one word in so many is a template's, for sentences and long texts alike.
#: This also bounds what is aligned at once, so the time grows in proportion to a text's length.
DENSITY = 20


@dataclass(frozen=True)
class Template:
    """A template's words as codes, and the runs of them that a text must have side by side."""

    words: list[int]
    telling: list[list[int]]


def plain_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-case runs of letters and digits, and each text's bounds among them."""
    lowered = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    return split_words(pc.replace_substring_regex(lowered, r"[^\pL\pN]+", " "))


def longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """A longest run of pairs, given by rising first values, in which the second values rise too."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for i, (_, value) in enumerate(pairs):
        pile = bisect_left(tops, value)
        before.append(ends[pile - 1] if pile else -1)
        tops[pile:pile + 1], ends[pile:pile + 1] = [value], [i]
    found, i = [], ends[-1] if ends else -1
    while i >= 0:
        found.append(pairs[i])
        i = before[i]
    return found[::-1]


def align(template: list[int], text: list[int]) -> list[tuple[int, int]]:
    """Matched (template, text) positions, rising in both."""
    found, open_ = [], [(0, len(template), 0, len(text))]
    while open_:
        a, b, c, d = open_.pop()
        while a < b and c < d and template[a] == text[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and template[b - 1] == text[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        counts, others = Counter(template[a:b]), Counter(text[c:d])
        places = {w: i for i, w in enumerate(text[c:d], c) if others[w] == 1}
        anchors = longest_increasing([(i, places[w]) for i, w in enumerate(template[a:b], a) if counts[w] == 1 and w in places])
        found += anchors
        ends = [(a - 1, c - 1), *anchors, (b, d)]
        open_ += [(i + 1, j, k + 1, m) for (i, k), (j, m) in zip(ends, ends[1:], strict=False) if anchors and j > i + 1 and m > k + 1]
    return sorted(found)


def held_words(codes: np.ndarray, owner: np.ndarray, n: int, templates: list[Template], size: int) -> np.ndarray:
    """(templates x texts): how many of a template's words a text holds, in any order, repeated ones as often as both have them."""
    keys, times = np.unique(owner * size + codes, return_counts=True)
    text, code = np.divmod(keys, size)
    return np.array([np.bincount(text, np.minimum(times, np.bincount(t.words, minlength=size)[code]), n) for t in templates])


def extended(template: list[int], codes: list[int], first: int, last: int, free: int) -> list[tuple[int, int]]:
    """The template's alignment with codes[first:last + 1], and of its ends with the words next to that."""
    core = [(i, j + first) for i, j in align(template, codes[first:last + 1])]
    if not core:
        return core
    (a, c), (b, d) = core[0], core[-1]
    room = lambda n: n + max(2, len(template) // 4) if n else 0
    before = codes[max(free, c - room(a)):c][::-1]
    head = [(a - 1 - i, c - 1 - j) for i, j in align(template[:a][::-1], before)][::-1]
    tail = [(b + 1 + i, d + 1 + j) for i, j in align(template[b + 1:], codes[d + 1:d + 1 + room(len(template) - b - 1)])]
    return head + core + tail


def side_by_side(run: list[int], positions: np.ndarray, codes: np.ndarray) -> bool:
    """Whether the words of the run follow each other directly somewhere in the text."""
    starts = np.flatnonzero(codes[:len(codes) - len(run) + 1] == run[0])
    return any(codes[s:s + len(run)].tolist() == run and positions[s + len(run) - 1] - positions[s] == len(run) - 1 for s in starts)


def find_license(template: Template, positions: np.ndarray, codes: np.ndarray, needed: int) -> list[tuple[int, int, int]]:
    """(matched words, first word, last word) of every place where at least ``needed`` words are matched.

    Each shortest stretch that holds so many of the template's words, in any order, is aligned, unless other words make up
    too much of it (``DENSITY``).
    """
    telling = lambda a, b: all(side_by_side(run, positions[a:b], codes[a:b]) for run in template.telling)
    if not telling(0, len(codes)):
        return []
    wanted, size = Counter(template.words), len(template.words)
    inside = np.flatnonzero(np.isin(codes, template.words))
    words, places, at, listed = codes[inside].tolist(), positions[inside].tolist(), inside.tolist(), codes.tolist()
    widest = DENSITY * size
    found, have = [], Counter()
    left = right = held = free = 0
    while right < len(words):
        have[words[right]] += 1
        held += have[words[right]] <= wanted[words[right]]
        drop = 0
        if held >= needed:
            while have[words[left]] > wanted[words[left]]:
                have[words[left]] -= 1
                left += 1
            matched = extended(template.words, listed, at[left], at[right], free) if places[right] - places[left] < widest else []
            if len(matched) >= needed and telling(matched[0][1], matched[-1][1] + 1):
                found.append((len(matched), int(positions[matched[0][1]]), int(positions[matched[-1][1]])))
                free = matched[-1][1] + 1
                left = right = int(np.searchsorted(inside, free))
                have, held = Counter(), 0
                continue
            # A stretch that holds a license has this many more words of it, so it doesn't start before these.
            drop = max(1 + size // 32, needed - len(matched)) if matched else 1 + size // 32
        for word in words[left:min(left + drop, right)]:
            have[word] -= 1
            held -= have[word] < wanted[word]
            left += 1
        right += 1
    return found


def find_licenses(positions: np.ndarray, codes: np.ndarray, templates: dict[str, Template], least: float) -> list[tuple]:
    """(license, coverage, first word, last word) of every occurrence, given where template words stand in a text."""
    found = [((n, n / len(t.words), first - last), first, last, name) for name, t in templates.items()
             for n, first, last in find_license(t, positions, codes, least_words(t, least))]
    # Templates share words, so one place may match several.
    return [(name, rank[1], first, last) for rank, first, last, name in found if not any(
        g[1] <= last and first <= g[2] and g[0] > rank for g in found)]


def least_words(template: Template, least: float) -> int:
    return max(1, int(np.ceil(least * len(template.words) - 1e-9)))


def coded_template(text: str, vocabulary: pa.Array) -> Template:
    """The template as codes; its bracketed parts are telling."""
    words, bounds = plain_words(pa.array([text, *re.findall(r"\[(.*?)\]", text)], pa.string()))
    codes = pc.index_in(words, vocabulary).to_pylist()
    whole, *telling = [codes[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return Template(whole, [t for t in telling if t])


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, least: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, license, coverage, first_word, last_word): one row per license found in a text.

    Words are lower-case runs of letters and digits, numbered from 0. Words that a template has in square brackets must
    stand side by side in the text, and one word in 20 of a place is the template's. Where templates overlap, the one with more matched words, then the one with the higher
    coverage, then the one with fewer words between is reported. Null and empty texts have no license; repeated rows are reported each.
    """
    named = templates or TEMPLATES
    vocabulary = plain_words(pa.array(list(named.values()), pa.string()))[0].unique()
    coded = {n: t for n, text in named.items() if (t := coded_template(text, vocabulary)).words}
    needed = np.array([[least_words(t, least)] for t in coded.values()])
    known_words = vocabulary.to_pylist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(known_words, pa.large_string())
        for part in text_slices(batches):
            words, bounds = plain_words(part["text"])
            codes = pc.fill_null(pc.index_in(words, known), -1).to_numpy(zero_copy_only=False)
            places = np.flatnonzero(codes >= 0)
            edges = np.searchsorted(places, bounds)
            owner = np.repeat(np.arange(part.num_rows), np.diff(edges))
            held = held_words(codes[places], owner, part.num_rows, list(coded.values()), len(known_words))
            likely = held >= needed
            found = []
            for i in np.flatnonzero(likely.any(axis=0)):
                inside = places[edges[i]:edges[i + 1]]
                some = {name: t for (name, t), here in zip(coded.items(), likely[:, i], strict=True) if here}
                found += [(i, *license_) for license_ in find_licenses(inside - bounds[i], codes[inside], some, least)]
            rows, *columns = zip(*found, strict=True) if found else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [part[0].take(pa.array(rows, pa.int64())),
                 *[pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.int64(), pa.int64()), strict=True)]],
                names=[id_col, "license", "coverage", "first_word", "last_word"])

    rows = docs.select(docs[id_col], docs[text_col].alias("text"))
    schema = rows.select(id_col).schema.add("license", "string").add("coverage", "double")
    return rows.mapInArrow(run, schema.add("first_word", "long").add("last_word", "long"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named or quoted in all documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
