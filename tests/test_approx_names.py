"""Approximate reports within their error bounds; name normalization by brute force."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd

from authorlens.defaults import CATEGORY_COLUMNS
from authorlens.functions.text import normal_form_py
from authorlens.operators.features import AUTHOR_FEATURES_SQL
from authorlens.plans import features as jobs
from table_checks import duck_frame


def test_authors_per_repo_within_bounds(spark, sf_dir):
    got = {r["repo"]: r for r in jobs.run_approx_authors_per_repo(spark, sf_dir).collect()}
    exact = duck_frame(sf_dir, "SELECT repo, count(DISTINCT Author) AS a, count(*) AS n FROM repo_commits "
                               "WHERE repo IS NOT NULL GROUP BY repo")
    assert len(got) == len(exact)
    for repo, a, n in exact.itertuples(index=False):
        assert abs(got[repo]["authors_estimate"] - a) <= 0.05 * a + 2
        assert got[repo]["row_count"] == n


def test_authors_per_month_within_bounds(spark, sf_dir):
    got = {pd.Timestamp(r["month"]): r for r in jobs.run_approx_distinct_authors_per_month(spark, sf_dir).collect()}
    exact = duck_frame(sf_dir, "SELECT committed_month AS m, count(DISTINCT Author) AS a, "
                               "coalesce(sum(\"Commit\"), 0) AS c FROM repo_commits "
                               "WHERE committed_month IS NOT NULL GROUP BY 1")
    assert len(got) == len(exact)
    for m, a, c in exact.itertuples(index=False):
        row = got[pd.Timestamp(m).tz_convert("UTC").tz_localize(None)]
        assert abs(row["authors_estimate"] - a) <= 0.05 * a + 2
        assert row["commits"] == c


def test_commit_quantiles_within_rank_bounds(spark, sf_dir):
    got = {r["category"]: r for r in jobs.run_approx_commit_quantiles(spark, sf_dir).collect()}
    features = duck_frame(sf_dir, AUTHOR_FEATURES_SQL)
    for c in CATEGORY_COLUMNS:
        values = sorted(v for v in features[c] if v > 0)
        if not values:
            assert c not in got
            continue
        row, n = got[c], len(values)
        assert row["authors"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, key in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(values) if v == row[key]]
            assert ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_top_authors_within_bounds(spark, sf_dir):
    got = {r["author"]: r["commits_estimate"] for r in jobs.run_approx_top_authors(spark, sf_dir).collect()}
    exact = duck_frame(sf_dir, "SELECT Author, coalesce(sum(\"Commit\"), 0) AS c FROM repo_commits "
                               "WHERE Author IS NOT NULL GROUP BY Author")
    totals = dict(exact.itertuples(index=False))
    ranked = sorted(totals.values(), reverse=True)
    t = ranked[min(99, len(ranked) - 1)]
    assert len(got) == min(100, len(totals))
    for author, c in totals.items():
        if c >= 1.01 * t:
            assert author in got
    for author, est in got.items():
        assert totals[author] >= 0.99 * t
        assert abs(est - totals[author]) <= 0.01 * totals[author]


def test_normal_form_rules():
    # Made-up spellings of one name.
    assert normal_form_py("  Ana  María ") == normal_form_py("ANA MARÍA") == "ana maría"
    assert normal_form_py("   ") == ""


def test_name_variants_brute_force(spark, data_root):
    odd = f"{data_root}/odd"
    got = {r["normal_form"]: r for r in jobs.run_author_name_variants(spark, odd).collect()}
    rows = duck_frame(odd, "SELECT Author, count(*) AS n FROM repo_commits WHERE Author IS NOT NULL GROUP BY Author")
    spellings, counts = defaultdict(set), defaultdict(int)
    for author, n in rows.itertuples(index=False):
        nf = normal_form_py(author)
        if nf:
            spellings[nf].add(author)
            counts[nf] += n
    expected = {nf: s for nf, s in spellings.items() if len(s) >= 2}
    assert set(got) == set(expected)
    for nf, s in expected.items():
        assert got[nf]["spellings"] == sorted(s)
        assert got[nf]["variants"] == len(s)
        assert got[nf]["row_count"] == counts[nf]


def test_normalized_features_sum_raw_features(spark, data_root):
    odd = f"{data_root}/odd"
    got = {r["author"]: r for r in jobs.run_author_features_normalized(spark, odd).collect()}
    raw = duck_frame(odd, AUTHOR_FEATURES_SQL)
    sums = defaultdict(lambda: defaultdict(int))
    for rec in raw.to_dict("records"):
        nf = normal_form_py(rec["author"])
        if nf:
            for c in CATEGORY_COLUMNS:
                sums[nf][c] += int(rec[c])
    assert set(got) == set(sums)
    for nf, cols in sums.items():
        for c in CATEGORY_COLUMNS:
            assert got[nf][c] == cols[c]
