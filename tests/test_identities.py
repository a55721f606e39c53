"""Names one edit apart are one person exactly where comparing all pairs says so."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

from authorlens.functions.text import normal_form_py
from authorlens.operators.identities import author_identities, with_near_ones
from authorlens.sources.tables import COMMITS_SCHEMA


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    off = [i for i in range(len(a)) if a[i] != b[i]]
    return len(off) == 1 or (len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]])


def expected(rows) -> set:
    forms, repos, counts = defaultdict(set), defaultdict(set), Counter()
    for _, author, repo, *_ in rows:
        form = normal_form_py(author)
        if form:
            forms[form].add(author)
            counts[form] += 1
            repos[form] |= {repo} - {None}
    group = {f: f for f in forms}
    for a, b in combinations(sorted(forms), 2):
        if min(len(a), len(b)) >= 8 and one_edit(a, b) and re.findall(r"\d", a) == re.findall(r"\d", b) and repos[a] & repos[b]:
            low, high = sorted((group[a], group[b]))
            group = {f: low if g == high else g for f, g in group.items()}
    out = set()
    for low in set(group.values()):
        own = [f for f in group if group[f] == low]
        first = min(own, key=lambda f: (-counts[f], f))
        out |= {(s, f, first, sum(len(forms[x]) for x in own)) for f in own for s in forms[f]}
    return out


def test_people_equal_those_of_all_pairs(spark):
    """Names and typing errors are made up for the test."""
    draw = random.Random(5)
    names = ["Mira Solvane", "ann lee", "Tóbiás Ørn 42", "abababab", "aaaaaaaa", "珂翊霁 a9h 珂翊霁", "release 2024 bot", "x" * 350]
    rows = [(1, None, "r0"), (1, "", "r0"), (1, "  ", "r1"), (None, "Mira Solvane", None)]
    for name in names:
        for _ in range(40):
            typed = list(name)
            for _ in range(draw.choice([0, 1, 1, 2])):
                at = draw.randrange(len(typed) - 1)
                how = draw.randrange(4)
                if how == 0:
                    del typed[at]
                elif how == 1:
                    typed.insert(at, draw.choice("ab é7"))
                elif how == 2:
                    typed[at] = draw.choice("ab é7")
                else:
                    typed[at:at + 2] = typed[at + 1], typed[at]
            rows.append((1, draw.choice([str.upper, str.lower, str])("".join(typed)), draw.choice(["r0", "r1", "r2", "r3", None])))
    rows = [(*r, None, None) for r in rows]
    want = expected(rows)
    assert len({w[2] for w in want}) < len({w[1] for w in want})
    got = author_identities(spark.createDataFrame(rows, COMMITS_SCHEMA)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert author_identities(spark.createDataFrame([], COMMITS_SCHEMA)).count() == 0


def test_names_far_from_all_others_are_left_out_early(spark):
    """Names are made up for the test."""
    names = ["mira solvane", "mira solvine", "mira sovlane", "ira solvane", "tarn okelu", "tarn okelu 12", "tarn okelu 1", "borin astel"]
    near = with_near_ones(spark.createDataFrame([(n,) for n in names], "normal_form string"))
    assert {r[0] for r in near.collect()} == set(names[:4])
