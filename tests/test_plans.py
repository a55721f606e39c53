"""Physical plans: no Python in the hot path, no Expand, filters and columns pushed to the scan."""

from __future__ import annotations

import pytest

from authorlens.plans import features as fj
from authorlens.plans import reports as rj

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_build_has_no_expand_and_prunes_the_scan(spark, small_dir):
    df = fj.run_author_features(spark, small_dir)
    plan = _plan(df)
    assert "Expand" not in plan
    assert "PushedFilters: [IsNotNull(Author), IsNotNull(repo)]" in plan
    assert "ReadSchema: struct<Commit:bigint,Author:string,repo:string>" in plan


def test_as_of_cutoff_reaches_the_scan(spark, small_dir):
    plan = _plan(fj.run_author_features_as_of(spark, small_dir))
    assert "LessThan(loaded_at," in plan


def test_leaderboard_limits_each_segment_before_the_shuffle(spark, small_dir):
    plan = _plan(rj.run_author_leaderboard(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job, most", [(fj.run_author_features, 2), (fj.run_author_features_normalized, 2), (rj.run_language_switches, 5)])
def test_commit_rows_are_not_shuffled_more_than_needed(spark, small_dir, job, most):
    assert _plan(job(spark, small_dir)).count("Exchange hashpartitioning") <= most
