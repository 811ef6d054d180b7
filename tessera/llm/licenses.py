"""Licence notices inside documents, by likeness to templates.

Texts are normalised (lower case, words of letters and digits), so a notice is found wherever it begins and however
its lines are wrapped.  Windows of words are compared with each template by the Dice coefficient of their sets of
word pairs: twice the pairs they share over the pairs they have.  A window that begins or ends with a pair foreign to
the template only gets more alike without it, and one next to a pair of the template with it.  So only windows from
the beginning of one run of the template's pairs to the end of another are compared, of sizes that can reach the limit.

Long licences are compared whole, in parts.  Parts that follow each other in a text are one notice, so a copy is found
by whatever it holds of the licence, with or without its opening.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_DICE = 0.75

_GPL = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public "
        "License as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.")
_GPL_REST = (" This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
             "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public License for more details. "
             "You should have received a copy of the GNU {0}General Public License along with this program. If not, see "
             "<https://www.gnu.org/licenses/>.")
_APACHE = "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."

#: Usual wordings of notices, by licence, with the words that must not be missing.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "apache 2"),
    ("Apache-2.0", _APACHE, "apache 2"),
    ("Apache-2.0", _APACHE + " You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
     "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
     "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
     "permissions and limitations under the License.", "apache 2"),
    ("MIT", "Released under the MIT License.", "mit"),
    ("MIT", "This project is licensed under the terms of the MIT license.", "mit"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction.", "permission granted"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2.", "gnu 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3.", "gnu 3"),
    *[(name, _GPL.format(kind, version) + rest.format(kind), f"gnu {kind.lower()}{version}")
      for name, kind, version in (("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2 1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"))
      for rest in ("", _GPL_REST)],
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.", "mozilla"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.", "redistribution"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0.", "cc by 4"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0.", "cc sa 4"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0.", "cc nc 4"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "creative 4"),
    ("all-rights-reserved", "All rights reserved.", "reserved"),
]

#: Longer templates are compared in equal parts of at most so many words.
PART_WORDS = 250

#: Pairs are looked up in tables of so many 64-bit numbers before they are compared: those of one part, and the rare ones of all.
PART_TABLE, RARE_TABLE = 1 << 6, 1 << 13

#: Words that must not be missing from the full texts, which stand in ``license_texts``.
FULL_TEXTS = {"Apache-2.0": "apache definitions", "BSD-2-Clause": "redistribution disclaimer", "BSD-3-Clause": "redistribution endorse",
              "CC0-1.0": "cc0", "GPL-2.0": "gnu preamble", "GPL-3.0": "gnu preamble", "LGPL-2.1": "lesser preamble", "LGPL-3.0": "lesser supplemented",
              "MIT": "permission noninfringement", "MPL-2.0": "mozilla definitions"}


def full_texts() -> list[tuple[str, str, str]]:
    folder = Path(__file__).with_name("license_texts")
    return [(name, (folder / f"{name}.txt").read_text(encoding="utf-8"), needed) for name, needed in FULL_TEXTS.items()]


def _with(value: F.Column, use: Callable[[F.Column], F.Column]) -> F.Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _words(text: F.Column) -> F.Column:
    return F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), lambda w: w != "")


def _pairs(words: F.Column) -> F.Column:
    """The pairs of neighbouring words, as hashes; a single word has none."""
    return F.when(F.size(words) > 1, F.zip_with(F.slice(words, F.lit(1), F.size(words) - 1), F.slice(words, F.lit(2), F.size(words) - 1),
                                                lambda a, b: F.xxhash64(a, b))).otherwise(F.array().cast("array<long>"))


def _table(pairs: Iterable[int], size: int) -> list[int]:
    """Bits at the places of ``pairs``, in ``size`` (a power of two) signed 64-bit numbers."""
    bits = [0] * size
    for pair in pairs:
        bits[pair % size] |= 1 << pair // size % 64
    return [b - (1 << 64) if b >> 63 else b for b in bits]


def _in_table(pair: F.Column, table: F.Column, size: int) -> F.Column:
    """False for most pairs that the table was made without, true for all others."""
    place = F.shiftright(pair, size.bit_length() - 1).bitwiseAND(63).cast("int")
    return F.getbit(F.get(table, pair.bitwiseAND(size - 1).cast("int")), place) == 1


def _alike(words: F.Column, pairs: F.Column, template: F.Column, min_dice: float) -> F.Column:
    """The windows of ``pairs`` that are like a template, with ``first`` and ``last`` pair."""
    known = template["pairs"]

    def listed(at):
        return F.coalesce(_with(F.get(pairs, at), lambda p: _in_table(p, template["table"], PART_TABLE) & F.array_contains(known, p)), F.lit(False))

    def edges(places, step):
        return F.filter(places, lambda x: ~listed(x["at"] + step))

    # The window of a part needs no run at its edge that it also has inside.
    def pairs_of(run):
        return F.slice(pairs, run["first"]["at"] + 1, run["last"]["at"] - run["first"]["at"] + 1)

    def repeated(run):
        """Where all pairs of a run have come again."""
        places = _with(F.slice(pairs, run["last"]["at"] + 2, template["most"]), lambda rest: F.transform(
            pairs_of(run), lambda p: F.coalesce(F.nullif(F.array_position(rest, p), F.lit(0)).cast("int"), F.size(pairs))))
        return F.when(template["part"].isNull(), F.size(pairs)).otherwise(run["last"]["at"] + F.array_max(places))

    def adds(first, run):
        """Whether a run has pairs that don't stand before it in the window."""
        before = F.slice(pairs, first["first"]["at"] + 1, run["first"]["at"] - first["first"]["at"])
        return template["part"].isNull() | (F.size(F.array_except(pairs_of(run), before)) > 0)

    def windows(places, runs):
        def dense(r):
            enough = F.get(places, r["first"]["nth"] + F.ceil(template["least"]).cast("int") - 1)
            return enough["at"] - r["first"]["at"] < template["most"]

        def ends(r, k, again):
            # Runs are two pairs apart at least.
            return F.transform(
                F.filter(F.slice(runs, k + 1, template["most"]), lambda s: (s["last"]["at"] - r["first"]["at"] < template["most"])
                         & (s["last"]["nth"] - r["first"]["nth"] + 1 >= template["least"]) & (s["last"]["at"] < again) & adds(r, s)),
                lambda s: F.struct(r["first"]["at"].alias("first"), s["last"]["at"].alias("last")))

        return F.flatten(F.transform(runs, lambda r, k: F.when(dense(r), _with(repeated(r), lambda again: ends(r, k, again))).otherwise(
            F.array().cast("array<struct<first:int,last:int>>"))))

    def score(window):
        size = window["last"] - window["first"] + 1
        has = F.size(F.array_except(template["needed"], F.slice(words, window["first"] + 1, size + 1))) == 0
        return _with(F.slice(pairs, window["first"] + 1, size), lambda part: _with(
            F.struct(F.size(F.array_intersect(part, known)).alias("shared"), (F.size(F.array_distinct(part)) + F.size(known)).alias("all")),
            lambda n: F.when(has & (2.0 * n["shared"] / n["all"] >= min_dice), F.struct(
                (min_dice * n["all"] - 2.0 * n["shared"]).alias("rank"), (-2.0 * n["shared"] / n["all"]).alias("unlike"),
                template["license"].alias("license"), window["first"].alias("first"), window["last"].alias("last"),
                n["shared"].alias("shared"), n["all"].alias("all"), template["text"].alias("text"), template["part"].alias("part")))))

    places = F.transform(F.filter(F.sequence(F.lit(0), F.size(pairs) - 1), listed),
                         lambda i, k: F.struct(i.alias("at"), k.alias("nth")))
    found = _with(places, lambda p: _with(
        F.zip_with(edges(p, -1), edges(p, 1), lambda a, b: F.struct(a.alias("first"), b.alias("last"))), lambda runs: windows(p, runs)))
    return F.filter(F.transform(found, score), lambda x: x.isNotNull())


_FOUND = "array<struct<rank:double,unlike:double,license:string,first:int,last:int,shared:int,all:int,text:int,part:int>>"


def _apart(found: F.Column) -> F.Column:
    """The best of the windows that overlap."""
    return F.aggregate(F.array_sort(found), F.array().cast(_FOUND), lambda kept, x: F.when(
        F.exists(kept, lambda k: (k["first"] <= x["last"] + 1) & (x["first"] <= k["last"] + 1)), kept).otherwise(F.concat(kept, F.array(x))))


def _joined(found: F.Column) -> F.Column:
    """Windows like parts of one template, with those that follow each other in its order joined."""
    def add(copies, x):
        def join(last):
            shared, both = last["shared"] + x["shared"], last["all"] + x["all"]
            whole = F.struct((last["rank"] + x["rank"]).alias("rank"), (-2.0 * shared / both).alias("unlike"), x["license"].alias("license"),
                             last["first"].alias("first"), x["last"].alias("last"), shared.alias("shared"), both.alias("all"),
                             x["text"].alias("text"), x["part"].alias("part"))
            steps = x["part"] - last["part"]
            return F.when((steps > 0) & (x["first"] - last["last"] <= steps * PART_WORDS), F.concat(
                F.slice(copies, F.lit(1), F.size(copies) - 1), F.array(whole))).otherwise(F.concat(copies, F.array(x)))

        return F.when(F.size(copies) == 0, F.array(x)).otherwise(_with(F.get(copies, F.size(copies) - 1), join))

    in_order = F.array_sort(_apart(found), lambda a, b: a["first"] - b["first"])
    return F.aggregate(in_order, F.array().cast(_FOUND), add)


def _parts(templates: list[tuple[str, ...]], rows: list, min_dice: float) -> list[dict]:
    """The parts of each template, with the pairs of long words, which are rare elsewhere, first."""
    # A notice of n pairs can share n of them with a template of m, so 2 * min(n, m) / (n + m) must do.
    ratio, parts = (2 - min_dice) / min_dice, []
    for text, (template, row) in enumerate(zip(templates, rows)):
        count = -(-len(row.words) // PART_WORDS)
        cuts = [len(row.words) * k // count for k in range(count + 1)] if count else []
        for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
            sizes = {row.pairs[i]: len(row.words[i]) + len(row.words[i + 1]) for i in range(a, b - 1)}
            if sizes:
                least = math.ceil(len(sizes) / ratio)
                parts.append({
                    "license": template[0], "text": text, "part": part if count > 1 else None, "table": _table(sizes, PART_TABLE),
                    "pairs": sorted(sizes, key=lambda p: (-sizes[p], p)), "least": len(sizes) / ratio, "most": int((b - a - 1) * ratio),
                    "needed": [w for w in (template[2].split(" ") if len(template) > 2 else []) if count == 1 or w in row.words[a:b]],
                    # At least ``least`` pairs are shared, so of all but ``least // 2`` the others are.
                    "rare": len(sizes) - least // 2, "some": least - least // 2})
    return parts


def scan_licenses(docs: DataFrame, templates: list[tuple[str, ...]] | None = None, min_dice: float = MIN_DICE) -> DataFrame:
    """Find the licence notices in every ``text`` of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``templates`` are names of licences with a wording and, if given, words that a notice must hold; by default
    ``NOTICES`` and the full texts.  Of a wording over 250 words, the notice may be any part or several; each part must
    hold those of the words that stand in it.  Returns one row per input row: ``doc_id`` and ``notices``, an array in order
    of place with ``line`` (where the notice begins, counted from 0), ``license`` and ``dice`` of the most similar
    template, over the parts found.  Of notices that overlap, the one that shares most pairs beyond the limit counts.
    Texts without a notice, null and empty ones have an empty array.
    """
    templates = [*NOTICES, *full_texts()] if templates is None else templates
    rows = docs.sparkSession.createDataFrame([(i, t[1]) for i, t in enumerate(templates)], "i int, text string")
    rows = rows.select("i", _words(F.col("text")).alias("words")).select("i", "words", _pairs(F.col("words")).alias("pairs"))
    parts = _parts(templates, rows.orderBy("i").collect(), min_dice)

    # One string until the query is folded; thousands of numbers would take long to plan.
    known = F.from_json(F.lit(json.dumps(parts)), "array<struct<license:string,text:int,part:int,table:array<long>,pairs:array<long>,"
                        "least:double,most:int,needed:array<string>,rare:int,some:int>>")
    rare = F.from_json(F.lit(json.dumps(_table({p for t in parts for p in t["pairs"][:t["rare"]]}, RARE_TABLE))), "array<long>")

    def possible(pairs):
        telling = F.array_distinct(F.filter(pairs, lambda p: _in_table(p, rare, RARE_TABLE)))
        return _with(telling, lambda seen: F.filter(known, lambda t: (F.size(seen) >= t["some"]) & F.forall(
            t["needed"], lambda w: F.contains(F.col("lowered"), w)) & (
            F.size(F.array_intersect(F.slice(t["pairs"], F.lit(1), t["rare"]), seen)) >= t["some"])))

    def best(found):
        texts = F.array_distinct(F.transform(F.filter(found, lambda x: x["part"].isNotNull()), lambda x: x["text"]))
        return _apart(F.concat(F.filter(found, lambda x: x["part"].isNull()), F.flatten(F.transform(
            texts, lambda text: _joined(F.filter(found, lambda x: x["part"].isNotNull() & (x["text"] == text)))))))

    none = F.array().cast("array<struct<line:int,license:string,dice:double>>")

    def notices(lines):
        starts = F.flatten(F.transform(lines, lambda line, i: F.array_repeat(i, F.size(line))))

        def places(found):
            in_order = F.array_sort(F.transform(found, lambda x: F.struct(
                x["first"].alias("first"), x["license"].alias("license"), (-x["unlike"]).alias("dice"))))
            return F.when(F.size(found) > 0, _with(starts, lambda line: F.transform(in_order, lambda x: F.struct(
                F.get(line, x["first"]).alias("line"), x["license"].alias("license"), x["dice"].alias("dice"))))).otherwise(none)

        return _with(F.flatten(lines), lambda words: _with(_pairs(words), lambda pairs: _with(possible(pairs), lambda some: F.when(
            F.size(some) > 0, _with(F.flatten(F.transform(some, lambda t: _alike(words, pairs, t, min_dice))), lambda found: _with(
                best(found), places))).otherwise(none))))

    texts = docs.select("doc_id", F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("lowered"))
    return texts.select("doc_id", _with(F.transform(F.split("lowered", "\n"), _words), notices).alias("notices"))
