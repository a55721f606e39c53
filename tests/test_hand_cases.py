"""Small hand-worked cases for the edge rules, on rows the tests build."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from authorlens.defaults import CATEGORY_COLUMNS
from authorlens.functions.categories import category_column, language_category
from authorlens.operators import features as feat
from authorlens.operators import segments as sg
from authorlens.operators.feature_table import dropped_outliers
from authorlens.operators.language_reports import language_footprint
from authorlens.sources.tables import COMMITS_SCHEMA, LANGUAGES_SCHEMA
from authorlens.streaming.commits import monthly_from_partials, monthly_partials

# Made-up repositories, languages and authors.
LANGUAGES = [
    ("r1", "Python", 100), ("r1", "Shell", 10), ("r2", "JavaScript", 200), ("r2", "HTML", 50),
    ("r2", "Makefile", 5), ("r3", "Go", 70), ("r3", None, 1), ("r4", None, 1), ("r5", "Ruby", 30),
    (None, "C", 9),
]
COMMITS = [
    (3, "ann", "r1"), (2, "ann", "r2"), (5, "bob", "r3"), (7, "cy", "r4"), (4, "dee", "r9"),
    (6, None, "r1"), (1, "eve", None), (None, "fay", "r1"),
]


def _frames(spark):
    commits = spark.createDataFrame([(c, a, r, None, None) for c, a, r in COMMITS], COMMITS_SCHEMA)
    languages = spark.createDataFrame(LANGUAGES, LANGUAGES_SCHEMA)
    return commits, languages


def _by_author(df):
    return {r["author"]: r.asDict() for r in df.collect()}


def test_features_follow_the_pair_rules(spark):
    commits, languages = _frames(spark)
    got = _by_author(feat.author_features(commits, languages))
    assert set(got) == {"ann", "bob", "fay"}
    ann = got["ann"]
    assert (ann["repo_count"], ann["commits"], ann["languages"]) == (2, 12, 4)
    assert (ann["javascript"], ann["other"], ann["python"], ann["shell"]) == (2, 4, 3, 3)
    assert (got["bob"]["repo_count"], got["bob"]["commits"], got["bob"]["go"]) == (1, 10, 5)
    assert (got["fay"]["commits"], got["fay"]["languages"]) == (0, 2)
    for row in got.values():
        assert set(row) == {"author", "repo_count", "commits", "languages", *CATEGORY_COLUMNS}


def test_null_safe_pairs_null_repositories(spark):
    commits, languages = _frames(spark)
    got = _by_author(feat.author_features(commits, languages, null_safe=True))
    assert (got["eve"]["repo_count"], got["eve"]["commits"], got["eve"]["languages"], got["eve"]["c"]) == (0, 1, 1, 1)
    assert got["ann"]["commits"] == 12


def test_dropped_authors_reasons(spark):
    commits, languages = _frames(spark)
    got = _by_author(feat.dropped_authors_report(commits, languages))
    assert got["cy"]["reason"] == "no_language_category"
    assert got["dee"]["reason"] == "no_matching_repository"
    assert got["eve"]["reason"] == "no_matching_repository"
    assert "ann" not in got and None not in got


def test_language_category_keeps_spelling_and_maps_columns(spark):
    df = spark.createDataFrame([("Python",), ("PYTHON",), ("Rust",), ("",), (" Go",), ("C++",), (None,)], "l string")
    rows = df.select(language_category("l").alias("cat"), category_column("l").alias("col")).collect()
    assert [r["cat"] for r in rows] == ["Python", "PYTHON", "Other", "Other", "Other", "C++", None]
    assert [r["col"] for r in rows] == ["python", "python", "other", "other", "other", "cplusplus", None]


# Made-up labelled rows: ties, a beginner best row, a NULL cluster.
LABELLED = [
    ("a", 5, 900, 3, 1, 100000), ("a", 5, 900, 3, 3, 80000), ("b", 4, 800, 2, 1, 95000),
    ("c", 4, 800, 2, 1, 91000), ("d", 3, 800, 2, 1, 119500), ("e", 9, 700, 2, 2, 84500),
    ("e", 9, 700, 2, 4, 70000), ("f", 2, 50, 1, 4, 99500), ("g", 1, 999, 1, None, 1),
    ("h", 1, 10, 1, 3, 75000),
]


def segment_name_value(cid):
    from authorlens.defaults import SEGMENT_NAMES
    return SEGMENT_NAMES[cid]


def test_outlier_bound_is_exclusive(spark):
    from authorlens.sources.tables import FEATURE_ROWS_SCHEMA

    def row(commits):
        return ("z", 1, commits, 1, *([0] * 16), None)

    df = spark.createDataFrame([row(99999), row(100000), row(None)], FEATURE_ROWS_SCHEMA)
    reasons = sorted((r["commits"] or -1, r["reason"]) for r in dropped_outliers(df).collect())
    assert reasons == [(-1, "missing_feature"), (100000, "outlier")]


def test_cluster_means_round_half_even(spark):
    df = spark.createDataFrame([("a", 1, 0), ("b", 1, 0), ("c", 1, 0), ("d", 1, 1)], "author string, cluster int, v long")
    out = sg.cluster_feature_profiles(df, features=["v"]).collect()
    assert out[0]["v"] == 0.2 and out[0]["authors"] == 4


def test_footprint_counts_authors_once_for_all_their_categories(spark):
    commits, languages = _frames(spark)
    footprint = language_footprint(commits, languages)
    got = {r["category"]: (r["commits"], r["authors"]) for r in footprint.collect()}
    assert got["python"] == (9, 2)  # ann, fay without a number, and 6 commits of nobody
    assert got["other"] == (4, 1) and got["ruby"] == (0, 0)
    keys = re.findall(r"Aggregate \[(.*?)\], \[", footprint._jdf.queryExecution().optimizedPlan().toString())
    assert any("Author" in k for k in keys)
    assert not any("Author" in k and "category" in k for k in keys)


def test_monthly_partials_hold_an_author_once_a_month(spark):
    month = dt.datetime(2024, 5, 1)
    commits = spark.createDataFrame([(c, a, r, month, None) for c, a, r in COMMITS], COMMITS_SCHEMA)
    sums, authors = monthly_partials(commits, spark.createDataFrame(LANGUAGES, LANGUAGES_SCHEMA))
    assert sorted(r["Author"] for r in authors.collect()) == ["ann", "bob", "fay"]
    twice = monthly_from_partials(sums.union(sums), authors.union(authors))
    assert {r["category"]: (r["commits"], r["authors"]) for r in twice.collect()} == {
        "python": (6, 2), "shell": (6, 2), "javascript": (4, 1), "other": (8, 1), "go": (10, 1)}
