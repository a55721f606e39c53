"""Breaks of activity: the cuts are those of the cheapest way to cut a series, found by trying all."""

from __future__ import annotations

import datetime as dt
import math
import random
import time
from itertools import combinations

import numpy as np
import pandas as pd

from authorlens.operators.activity_breaks import _finder, repo_activity_breaks
from authorlens.sources.tables import COMMITS_SCHEMA, read_commits


def by_trying(series: list[int], least: int = 6) -> list[int]:
    n = len(series)
    v = sum((a - b) ** 2 for a, b in zip(series, series[1:])) / 2 / max(1, n - 1)
    best = None
    for k in range(n // least):
        for cuts in combinations(range(least, n - least + 1), k):
            edges = [0, *cuts, n]
            parts = [series[a:b] for a, b in zip(edges, edges[1:])]
            if min(map(len, parts)) >= least:
                cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + 3 * v * math.log(n) * k
                if best is None or cost < best[0] - 1e-9:
                    best = cost, cuts
    return list(best[1]) if best else []


def test_cuts_are_the_cheapest(spark):
    rng = random.Random(7)
    month = lambda m: dt.datetime(2020 + m // 12, m % 12 + 1, 1)
    series = {"steady": [3] * 26, "planted": [2] * 13 + [9] * 13, "short": [1] * 5 + [9] * 6}
    series |= {f"r{i}": [max(1, rng.choice((2, 2, 7)) * (1 + (m > rng.randrange(30))) + rng.randrange(3)) for m in range(rng.randrange(11, 27))] for i in range(40)}
    rows = [(1, f"a{a}", repo, month(26 - len(own) + m), month(0)) for repo, own in series.items() for m, n in enumerate(own) for a in range(n)]
    rows += rows[:50] + [(0, "idle", "steady", month(3), month(0)), (None, "x", "steady", month(4), month(0)), (1, None, "steady", month(5), month(0))]
    got: dict = {}
    for r in repo_activity_breaks(spark.createDataFrame(rows, COMMITS_SCHEMA)).collect():
        got.setdefault(r.repo, []).append((r.month, r.authors_before, r.authors_after))
    for repo, own in series.items():
        edges = [0, *by_trying(own), len(own)]
        means = [sum(own[a:b]) / (b - a) for a, b in zip(edges, edges[1:])]
        want = [(month(26 - len(own) + at), *pair) for at, pair in zip(edges[1:-1], zip(means, means[1:]))]
        assert [(m, round(a, 9), round(b, 9)) for m, a, b in sorted(got.get(repo, []))] == [(m, round(a, 9), round(b, 9)) for m, a, b in want], repo
    assert "steady" not in got and "short" not in got and [m for m, _, _ in got["planted"]] == [month(13)]


def test_whole_table(spark, small_dir):
    assert repo_activity_breaks(read_commits(spark, small_dir).limit(0)).count() == 0
    rows = repo_activity_breaks(read_commits(spark, small_dir)).collect()
    assert rows and len({(r.repo, r.month) for r in rows}) == len(rows)


def test_many_long_series_take_little_time():
    """20,000 series of 107 months: about 7 s if rows go together, 40 s one by one."""
    active = [np.arange(k % 90, 107) for k in range(20_000)]
    rows = pd.DataFrame({"repo": [f"r{k}" for k in range(len(active))], "months": active, "latest": 106,
                         "authors": [np.where(m < 100 - k % 8, 2, 9) + m % 2 for k, m in enumerate(active)]})
    begun = time.process_time()
    found = pd.concat(_finder(6, 3.0)(iter([rows])))
    assert time.process_time() - begun < 20
    assert {(r.repo, r.nr) for r in found.itertuples()} >= {(f"r{k}", 100 - k % 8) for k in range(50)}
