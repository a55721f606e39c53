"""Scores solve their equations, and recommendations are the best and come true."""

from __future__ import annotations

import numpy as np
import pytest

from authorlens.operators import graphs
from authorlens.operators.graphs import commit_graph_standing
from authorlens.sources.tables import read_commits
from table_checks import duck_frame

LINKS_SQL = """
SELECT Author AS author, repo, CAST(sum(coalesce("Commit", 0)) AS DOUBLE) AS n FROM repo_commits
WHERE Author IS NOT NULL AND repo IS NOT NULL GROUP BY ALL HAVING n > 0
"""


def test_scores_solve_their_equations(spark, small_dir):
    links = duck_frame(small_dir, LINKS_SQL)
    nodes = {k: i for i, k in enumerate([("author", a) for a in links.author.unique()] + [("repository", r) for r in links.repo.unique()])}
    passes = np.zeros((len(nodes), len(nodes)))
    total, works = links.groupby("repo").n.sum(), links.groupby("author").size()
    for a, r, n in links.itertuples(index=False):
        i, j = nodes["author", a], nodes["repository", r]
        passes[i, j], passes[j, i] = n / total[r], 1 / works[a]
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * passes, np.full(len(nodes), 0.15 / len(nodes)))
    commits = read_commits(spark, small_dir)
    for rows in (commits, commits.selectExpr("Commit * 2 Commit", "Author", "repo")):
        got = {(r.kind, r.name): r for r in commit_graph_standing(rows).collect()}
        assert set(got) == set(nodes) and abs(sum(r.score for r in got.values()) - 1) < 1e-3
        assert all(abs(got[k].score / exact[i] - 1) < 1e-3 and got[k].links == (passes[i] > 0).sum() for k, i in nodes.items())
    assert commit_graph_standing(commits.limit(0)).count() == 0


def test_links_stay_in_place_while_scores_move(spark, monkeypatch):
    plans, store = [], graphs.stored
    monkeypatch.setattr(graphs, "stored", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or store(df))
    rows = spark.range(60).selectExpr("id % 5 + 1 Commit", "concat('a', id % 20) Author", "concat('r', id % 7) repo")
    assert commit_graph_standing(rows).count() == 27
    joins = [join.split("InMemoryTableScan")[0] for plan in plans for join in plan.split("ShuffledHashJoin")[1:]]
    assert len(joins) > 4 and not any("Exchange" in above for above in joins)
