"""Report jobs against DuckDB statements of the same rules, at sf0.01."""

from __future__ import annotations

import pytest

from authorlens.operators import commit_reports as cr
from authorlens.operators import feature_table as ft
from authorlens.operators import language_reports as lr
from authorlens.operators import segment_runs as sr
from authorlens.operators import segments as sg
from authorlens.plans import reports as jobs
from table_checks import assert_matches_sql

CASES = [
    (jobs.run_repo_activity, cr.REPO_ACTIVITY_SQL),
    (jobs.run_top_repos_by_authors, cr.TOP_REPOS_BY_AUTHORS_SQL),
    (jobs.run_hot_key_report, cr.HOT_KEY_REPORT_SQL),
    (jobs.run_author_activity_span, cr.AUTHOR_ACTIVITY_SPAN_SQL),
    (jobs.run_new_authors_per_month, cr.NEW_AUTHORS_PER_MONTH_SQL),
    (jobs.run_author_monthly_commits, cr.AUTHOR_MONTHLY_COMMITS_SQL),
    (jobs.run_late_row_report, cr.LATE_ROW_REPORT_SQL),
    (jobs.run_unmatched_commit_repos, cr.UNMATCHED_COMMIT_REPOS_SQL),
    (jobs.run_dedupe_commit_rows, cr.DEDUPE_COMMIT_ROWS_SQL),
    (jobs.run_commit_quality_report, cr.COMMIT_QUALITY_REPORT_SQL),
    (jobs.run_quarantine_commit_rows, cr.CLASSIFY_COMMIT_ROWS_SQL),
    (jobs.run_language_categories, lr.LANGUAGE_CATEGORIES_SQL),
    (jobs.run_language_footprint, lr.LANGUAGE_FOOTPRINT_SQL),
    (jobs.run_repo_primary_language, lr.REPO_PRIMARY_LANGUAGE_SQL),
    (jobs.run_author_primary_language, lr.AUTHOR_PRIMARY_LANGUAGE_SQL),
    (jobs.run_author_language_share, lr.AUTHOR_LANGUAGE_SHARE_SQL),
    (jobs.run_language_cooccurrence, lr.LANGUAGE_COOCCURRENCE_SQL),
    (jobs.run_latest_features_per_author, ft.LATEST_FEATURES_PER_AUTHOR_SQL),
    (jobs.run_dropped_outliers, ft.DROPPED_OUTLIERS_SQL),
    (jobs.run_duplicate_feature_authors, ft.DUPLICATE_FEATURE_AUTHORS_SQL),
    (jobs.run_author_feature_growth, ft.AUTHOR_FEATURE_GROWTH_SQL),
    (jobs.run_feature_run_summary, ft.FEATURE_RUN_SUMMARY_SQL),
    (jobs.run_quarantine_feature_rows, ft.CLASSIFY_FEATURE_ROWS_SQL),
    (jobs.run_best_row_per_author, sg.BEST_ROW_PER_AUTHOR_SQL),
    (jobs.run_rank_in_segment, sg.RANK_IN_SEGMENT_SQL),
    (jobs.run_author_leaderboard, sg.AUTHOR_LEADERBOARD_SQL),
    (jobs.run_leaderboard_report, sg.LEADERBOARD_REPORT_SQL),
    (jobs.run_cluster_profiles, sg.CLUSTER_PROFILES_SQL),
    (jobs.run_segment_salary_summary, sg.SEGMENT_SALARY_SUMMARY_SQL),
    (jobs.run_segment_feature_profiles, sg.SEGMENT_FEATURE_PROFILES_SQL),
    (jobs.run_check_labelled_rows, sg.CHECK_LABELLED_ROWS_SQL),
    (jobs.run_segment_language_mix, sg.SEGMENT_LANGUAGE_MIX_SQL),
    (jobs.run_repo_segment_mix, sg.REPO_SEGMENT_MIX_SQL),
    (jobs.run_segment_history, sr.SEGMENT_HISTORY_SQL),
    (jobs.run_leaderboard_changes, sr.LEADERBOARD_CHANGES_SQL),
    (jobs.run_candidate_profiles, sr.CANDIDATE_PROFILES_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[j.__name__[4:] for j, _ in CASES])
def test_report_matches_sql(spark, sf_dir, job, sql):
    assert_matches_sql(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("job, sql", CASES, ids=[j.__name__[4:] for j, _ in CASES])
def test_report_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_matches_sql(job(spark, odd), odd, sql)
