"""Segments of repositories obey the laws of k-means; sets of tools equal those counted one by one."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np

from authorlens.operators.repositories import repository_features, segment_repositories, tool_stacks
from authorlens.sources.tables import read_commits, read_languages
from table_checks import assert_matches_sql

COUNTS_SQL = """
SELECT repo, count(DISTINCT Author) AS authors, CAST(coalesce(sum(Commit), 0) AS BIGINT) AS commits
FROM repo_commits WHERE repo IN (SELECT repo_name FROM repo_languages WHERE Language IS NOT NULL) GROUP BY repo
"""


def test_each_repository_is_nearest_to_the_mean_of_its_own(spark, sf_dir):
    commits, languages = read_commits(spark, sf_dir), read_languages(spark, sf_dir)
    features = repository_features(commits, languages)
    assert_matches_sql(features.select("repo", "authors", "commits"), sf_dir, COUNTS_SQL)
    got = segment_repositories(commits, languages)
    rows = got.select("repo", "cluster").join(features, "repo").toPandas()
    assert len(rows) == features.count() and set(rows.cluster) == {1, 2, 3, 4}
    shares = rows[[c for c in rows if c.startswith("share_")]].to_numpy()
    assert np.all(np.isclose(shares.sum(axis=1), 1) | (shares.sum(axis=1) == 0))
    sizes = rows[["log_authors", "log_commits", "languages"]].to_numpy(float)
    points = np.hstack([(sizes - sizes.mean(axis=0)) / sizes.std(axis=0), shares])
    centres = np.stack([points[rows.cluster == c].mean(axis=0) for c in (1, 2, 3, 4)])
    far = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert np.all(far[np.arange(len(rows)), rows.cluster - 1] <= far.min(axis=1) + 1e-6)
    means = rows.groupby("cluster").commits.mean()
    assert means.is_monotonic_decreasing


def test_tool_sets_equal_those_counted_one_by_one(spark, small_dir):
    languages = read_languages(spark, small_dir)
    tools: dict[str, set] = {}
    for repo, name, _ in languages.collect():
        if repo is not None and name and name.strip():
            tools.setdefault(repo, set()).add(name.strip().lower())
    found = Counter(s for own in tools.values() for n in range(1, 5) for s in combinations(sorted(own), n))
    share = lambda s: found[s] / len(tools)
    want = {s for s, n in found.items() if len(s) > 1 and n >= 0.05 * len(tools)}
    got = {tuple(r.tools): r for r in tool_stacks(languages, 0.05).collect()}
    assert {s for s in got if len(s) < 5} == want and want
    for s in want:
        assert got[s].repos == found[s] and math.isclose(got[s].share, share(s)) and math.isclose(got[s].lift, share(s) / math.prod(share((t,)) for t in s))
    assert tool_stacks(languages.limit(0)).count() == 0
