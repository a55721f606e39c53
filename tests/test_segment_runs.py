"""Hand-worked cases of the reports over clustering runs."""

from __future__ import annotations

from datetime import datetime

from authorlens.operators.segment_runs import (
    SEGMENT_TRAINING_ROWS_SQL,
    candidate_profiles,
    leaderboard_changes,
    segment_history,
    segment_training_rows,
)
from authorlens.sources.tables import FEATURE_ROWS_SCHEMA, LABELLED_RUNS_SCHEMA, read_feature_rows, read_labelled_runs
from table_checks import assert_matches_sql

ONE, TWO, THREE = (datetime(2026, m, 1) for m in (1, 2, 3))


def runs(spark, rows):
    """Rows of (author, commits, segment, salary, run)."""
    return spark.createDataFrame([(a, 1, c, 1, 1, name, pay, at) for a, c, name, pay, at in rows], LABELLED_RUNS_SCHEMA)


def test_series_hold_over_runs_without_the_author(spark):
    table = runs(spark, [
        ("ana", 5, "A", 10, ONE), ("ana", 5, "B", 9, ONE), ("ana", 5, "A", 10, THREE),
        ("bo", 5, "A", 1, ONE), ("bo", 5, "B", 1, TWO), ("bo", 5, "A", 1, THREE)])
    got = {(r.author, r.labelled_at): (r.Cluster_Name, r.previous_Cluster_Name, r.segment_since) for r in segment_history(table).collect()}
    assert got == {
        ("ana", ONE): ("A", None, ONE), ("ana", THREE): ("A", "A", ONE),
        ("bo", ONE): ("A", None, ONE), ("bo", TWO): ("B", "A", TWO), ("bo", THREE): ("A", "B", THREE)}


def test_boards_are_compared_even_if_one_is_empty(spark):
    table = runs(spark, [
        ("ana", 5, "A", 1, ONE), ("bo", 9, "A", 1, ONE),
        ("ana", 5, "MISSED SOMETHING", 1, TWO),
        ("ana", 7, "A", 1, THREE)])
    got = {(r.labelled_at, r.author): (r.Rank, r.previous_Rank) for r in leaderboard_changes(table).collect()}
    assert got == {(ONE, "ana"): (2, None), (ONE, "bo"): (1, None), (TWO, "ana"): (None, 2), (TWO, "bo"): (None, 1), (THREE, "ana"): (1, None)}


def test_training_rows_match_sql(spark, sf_dir):
    got = segment_training_rows(read_labelled_runs(spark, sf_dir), read_feature_rows(spark, sf_dir))
    assert_matches_sql(got, sf_dir, SEGMENT_TRAINING_ROWS_SQL)


def test_training_rows_see_nothing_later(spark):
    table = runs(spark, [("ana", 5, "A", 1, TWO), ("ana", 5, "A", 1, THREE), ("bo", 5, "A", 1, TWO)])
    columns = FEATURE_ROWS_SCHEMA.fieldNames()
    row = lambda author, commits, at: tuple({"author": author, "commits": commits, "loaded_at": at}.get(c, 1) for c in columns)
    known = spark.createDataFrame([row("ana", 1, ONE), row("ana", None, ONE), row("ana", 2, TWO), row("ana", 3, THREE), row("bo", 1, TWO)], FEATURE_ROWS_SCHEMA)
    got = {(r.author, r.labelled_at): (r.commits, r.loaded_at) for r in segment_training_rows(table, known).collect()}
    assert got == {("ana", TWO): (1, ONE), ("ana", THREE): (2, TWO)}


def test_main_organisation(spark):
    labelled = runs(spark, [(a, 1, "A", 1, ONE) for a in ("ana", "bo", "cy")])
    commits = spark.createDataFrame(
        [("ana", "y/1", 3, ONE), ("ana", "x/1", 1, ONE), ("ana", "x/2", 2, ONE), ("ana", "plain", 90, TWO), ("bo", "z/1", None, ONE)],
        "Author string, repo string, Commit long, committed_month timestamp")
    got = {r.author: r[3:] for r in candidate_profiles(labelled, commits).collect()}
    assert got == {"ana": ("x", 0.5, 2, TWO), "bo": ("z", None, 1, ONE), "cy": (None, None, 0, None)}
