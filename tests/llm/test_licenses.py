"""Licence rules: statements get their most exact label, phrases are always found, and odd input is defined."""

from __future__ import annotations

import random
import re

from authorlens.llm.license_rules import PHRASES
from authorlens.llm.licenses import Find, find_licenses, read_rules, surest

# Statements as they stand in source files and pages, with the labels that they should get besides those of phrases.
STATEMENTS = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": {"gpl-2.0-or-later"},
    "This work is licensed under the GNU General Public License, version 3.": {"gpl-3.0"},
    "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License, "
    "or (at your option) any later version.": {"lgpl-3.0-or-later"},
    "Licensed under CC BY-NC 4.0.": {"cc-by-nc-4.0"},
    "Released under the MIT License.": set(),
    "Licensed under the Apache License, Version 2.0.": {"apache-2.0"},
    "see http://creativecommons.org/licenses/by-sa/3.0/": {"cc-by-sa-3.0"},
    "3-clause BSD license": {"bsd-3-clause"},
    "Copyright 2020. All rights reserved.": {"proprietary"},
    "The committee permits a licence fee for smiths.": set(),
}


def test_statements_get_their_most_exact_label(spark):
    docs = spark.createDataFrame([(s,) for s in STATEMENTS], "text string").withColumnRenamed("text", "doc_id").selectExpr("doc_id", "doc_id as text")
    for row in find_licenses(docs).collect():
        assert {f.label for f in row.found if not f.phrase} == STATEMENTS[row.doc_id], row


def test_every_rule_is_gated_by_a_keyword_that_it_needs():
    for rule in read_rules():
        assert re.search(rf"(^|[ |:(?]){re.escape(rule.keyword)}", rule.pattern.replace("\\ ", " ")), rule


def test_finds_within_surer_ones_are_dropped():
    rng = random.Random(4)
    for _ in range(300):
        finds = list({(b := rng.randrange(20), b + rng.randrange(1, 8), rng.randrange(3)): 0 for _ in range(rng.randrange(9))})
        finds = [Find(*f, str(f), 1.0, f[2] == 2) for f in finds]
        covers = lambda g, f: g.begin <= f.begin and f.end <= g.end and (g.section, g.begin - g.end) < (f.section, f.begin - f.end)
        want = []
        for f in sorted(finds, key=lambda f: (f.section, f.begin - f.end)):
            if f.phrase or not any(covers(g, f) for g in want):
                want.append(f)
        assert surest(finds) == sorted(want)


def test_phrases_and_odd_input(spark):
    rng = random.Random(3)
    parts = ["GNU", "general", "Public", "LICENSE", "apache", "cc", "by", "mit", "é", "x7"]
    texts = [None, "", "--", "CC-BY cc by", "mit license " * 20_000] + ["".join(rng.choice(parts) + rng.choice((" ", "-", "\n", ", ")) for _ in range(60)) for _ in range(80)] * 2
    docs = spark.createDataFrame([(None if i == 3 else i // 2, t, 1.5) for i, t in enumerate(texts)], "doc_id int, text string, found double")

    def expected(i: int, text: str | None):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words)) if words[at:at + phrase.count(" ") + 1] == phrase.split()]
        return str(None if i == 3 else i // 2), len(words), sorted(places)

    got = sorted((str(r.doc_id), r.n_words, sorted((f.start, f.label) for f in r.found if f.phrase)) for r in find_licenses(docs.repartition(3)).collect())
    assert got == sorted(expected(i, t) for i, t in enumerate(texts))
    assert find_licenses(docs.limit(0)).count() == 0
