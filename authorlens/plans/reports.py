"""Report and check jobs over a folder of Parquet tables.

Each ``run_*`` function takes a session and the folder holding
``repo_commits``, ``repo_languages``, ``feature_rows``, ``labelled_authors``
and ``labelled_runs`` and returns the report as a DataFrame. Jobs that route
rows to tables write them under a fresh run folder of the output root (see
``authorlens.sources.sinks.output_root``) and return what they wrote, read
back from those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authorlens.operators import commit_reports as cr
from authorlens.operators import feature_table as ft
from authorlens.operators import language_reports as lr
from authorlens.operators import segment_runs as sr
from authorlens.operators import segments as sg
from authorlens.operators.activity_breaks import repo_activity_breaks
from authorlens.operators.features import author_features
from authorlens.operators.graphs import commit_graph_standing
from authorlens.operators.identities import author_identities
from authorlens.operators.recommend import recommendation_hits, recommended_repositories
from authorlens.operators.repositories import segment_repositories, tool_stacks
from authorlens.operators.similar import similar_authors
from authorlens.session import configure
from authorlens.sources import sinks
from authorlens.sources.tables import (
    read_commits,
    read_feature_rows,
    read_labelled,
    read_labelled_runs,
    read_languages,
)


def _tables(spark: SparkSession, data_dir: str):
    configure(spark)
    return read_commits(spark, data_dir), read_languages(spark, data_dir)


# --- commit rows -----------------------------------------------------------

def run_repo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, commits, authors and active period per repository."""
    commits, _ = _tables(spark, data_dir)
    return cr.repo_activity(commits)


def run_top_repos_by_authors(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` repositories with the most distinct authors, ties included."""
    commits, _ = _tables(spark, data_dir)
    return cr.top_repos_by_authors(commits, n)


def run_hot_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author and repository values holding at least 1% of commit rows."""
    commits, _ = _tables(spark, data_dir)
    return cr.hot_key_report(commits)


def run_author_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last month, active months, repositories and commits per author."""
    commits, _ = _tables(spark, data_dir)
    return cr.author_activity_span(commits)


def run_new_authors_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors making their first commit each month, with a running total."""
    commits, _ = _tables(spark, data_dir)
    return cr.new_authors_per_month(commits)


def run_author_monthly_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits and repositories per author and committed month."""
    commits, _ = _tables(spark, data_dir)
    return cr.author_monthly_commits(commits)


def run_late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rows and how late, per monthly load."""
    commits, _ = _tables(spark, data_dir)
    return cr.late_row_report(commits)


def run_unmatched_commit_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit repositories without language rows, and the commits they lose."""
    commits, languages = _tables(spark, data_dir)
    return cr.unmatched_commit_repos(commits, languages)


def run_commit_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank, padded and repeated values in both raw tables."""
    commits, languages = _tables(spark, data_dir)
    return cr.commit_quality_report(commits, languages)


def run_dedupe_commit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct commit rows with their number of copies."""
    commits, _ = _tables(spark, data_dir)
    return cr.dedupe_commit_rows(commits)


def run_quarantine_commit_rows(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Route commit rows to a clean and a quarantine table; return both, with reasons."""
    commits, _ = _tables(spark, data_dir)
    out = out_dir or sinks.new_run_dir(spark, "quarantine_commit_rows")
    classified = cr.classify_commit_rows(commits)
    clean_path, bad_path = f"{out}/repo_commits_clean", f"{out}/repo_commits_quarantine"
    sinks.replace_tables(spark, {
        clean_path: classified.filter(F.col("reason").isNull()).drop("reason"),
        bad_path: classified.filter(F.col("reason").isNotNull()),
    })
    clean = sinks.read_current(spark, clean_path).withColumn("reason", F.lit(None).cast("string"))
    bad = sinks.read_current(spark, bad_path)
    return clean.unionByName(bad)


# --- languages ---------------------------------------------------------------

def run_language_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw language spelling with its category and feature column."""
    _, languages = _tables(spark, data_dir)
    return lr.language_categories(languages)


def run_language_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories, bytes, commits and authors per language category."""
    commits, languages = _tables(spark, data_dir)
    return lr.language_footprint(commits, languages)


def run_repo_primary_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominant language category of each repository by bytes."""
    _, languages = _tables(spark, data_dir)
    return lr.repo_primary_language(languages)


def run_author_primary_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's main category by commits and its share."""
    commits, languages = _tables(spark, data_dir)
    return lr.author_primary_language(author_features(commits, languages))


def run_author_language_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits per author and category with shares, long form."""
    commits, languages = _tables(spark, data_dir)
    return lr.author_language_share(author_features(commits, languages))


def run_language_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories per pair of categories they share."""
    _, languages = _tables(spark, data_dir)
    return lr.language_cooccurrence(languages)


# --- feature table -----------------------------------------------------------

def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_feature_rows(spark, data_dir)


def run_latest_features_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's row from the latest ingest run."""
    return ft.latest_features_per_author(_features(spark, data_dir))


def run_dropped_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows the clustering step leaves out, with the reason."""
    return ft.dropped_outliers(_features(spark, data_dir))


def run_duplicate_feature_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors appended more than once to the feature table."""
    return ft.duplicate_feature_authors(_features(spark, data_dir))


def run_author_feature_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How commits and repositories changed between an author's first and last run."""
    return ft.author_feature_growth(_features(spark, data_dir))


def run_feature_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, authors and commit totals per monthly ingest run."""
    return ft.feature_run_summary(_features(spark, data_dir))


def run_quarantine_feature_rows(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Route feature rows to a clean table and a quarantine table; return both, with reasons."""
    rows = _features(spark, data_dir)
    out = out_dir or sinks.new_run_dir(spark, "quarantine_feature_rows")
    classified = ft.classify_feature_rows(rows)
    clean_path, bad_path = f"{out}/feature_rows", f"{out}/feature_rows_quarantine"
    sinks.replace_tables(spark, {
        clean_path: classified.filter(F.col("reason").isNull()).drop("reason"),
        bad_path: classified.filter(F.col("reason").isNotNull()),
    })
    clean = sinks.read_current(spark, clean_path).withColumn("reason", F.lit(None).cast("string"))
    return clean.unionByName(sinks.read_current(spark, bad_path))


def run_validate_feature_rows(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Load feature rows under the required schema, or fail and write nothing."""
    checked = ft.enforce_feature_schema(_features(spark, data_dir))
    target = f"{out_dir or sinks.new_run_dir(spark, 'validate_feature_rows')}/feature_table"
    sinks.replace_table(checked, target)
    return sinks.read_current(spark, target)


# --- labelled table ----------------------------------------------------------

def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_labelled(spark, data_dir)


def run_best_row_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's highest-salary labelled row."""
    return sg.best_row_per_author(_labelled(spark, data_dir))


def run_rank_in_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every author's rank within its segment."""
    return sg.rank_in_segment(_labelled(spark, data_dir))


def run_author_leaderboard(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` authors per visible segment."""
    return sg.author_leaderboard(_labelled(spark, data_dir), n)


def run_leaderboard_report(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The leaderboard under its display headings."""
    return sg.leaderboard_report(sg.author_leaderboard(_labelled(spark, data_dir), n))


def run_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean repositories, commits and languages, authors and rows per cluster id."""
    return sg.cluster_profiles(_labelled(spark, data_dir))


def run_segment_salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors, rows and salary range and mean per segment name."""
    return sg.segment_salary_summary(_labelled(spark, data_dir))


def run_segment_feature_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the 19 features per labelled segment over latest feature rows."""
    return sg.segment_feature_profiles(_labelled(spark, data_dir), read_feature_rows(spark, data_dir))


def run_check_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows whose name or salary breaks the segment rules."""
    return sg.check_labelled_rows(_labelled(spark, data_dir))


def run_relabel_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and repeatable placeholder salaries re-derived from cluster ids."""
    return sg.relabel_segments(_labelled(spark, data_dir))


def run_segment_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors, commits and commit share per segment and language category."""
    return sg.segment_language_mix(_labelled(spark, data_dir), read_feature_rows(spark, data_dir))


def run_repo_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled authors and their commits per repository and segment."""
    commits, _ = _tables(spark, data_dir)
    return sg.repo_segment_mix(commits, read_labelled(spark, data_dir))


def run_language_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors moving from one main language category to another, year by year."""
    commits, languages = _tables(spark, data_dir)
    return lr.language_switches(commits, languages)


def run_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's segment per clustering run, and since when it has held."""
    configure(spark)
    return sr.segment_history(read_labelled_runs(spark, data_dir))


def run_leaderboard_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed on the leaderboard with each clustering run."""
    configure(spark)
    return sr.leaderboard_changes(read_labelled_runs(spark, data_dir))


def run_segment_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label of every clustering run, with the author's features known at that time."""
    configure(spark)
    return sr.segment_training_rows(read_labelled_runs(spark, data_dir), read_feature_rows(spark, data_dir))


def run_segment_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four segments of repositories by size, activity and language mix."""
    return segment_repositories(*_tables(spark, data_dir))


def run_tool_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of languages and tools that repositories often use together."""
    return tool_stacks(_tables(spark, data_dir)[1])


def run_repo_activity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a repository's number of active authors changed for good."""
    return repo_activity_breaks(_tables(spark, data_dir)[0])


def run_similar_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten authors most alike to each author."""
    configure(spark)
    return similar_authors(read_feature_rows(spark, data_dir))


def run_candidate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each labelled author mostly commits, and how recently."""
    commits, _ = _tables(spark, data_dir)
    return sr.candidate_profiles(read_labelled(spark, data_dir), commits)


def run_author_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind every spelling of an author's name, typing errors included."""
    return author_identities(_tables(spark, data_dir)[0])


def run_commit_graph_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standing of authors and repositories in the graph of who commits where."""
    return commit_graph_standing(_tables(spark, data_dir)[0])


def run_recommended_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten new repositories for every author.

    Also writes the table ``recommendation_hits``: how many recommendations made
    from earlier rows came true in the last six months, beside those of the most
    popular repositories.
    """
    commits, _ = _tables(spark, data_dir)
    sinks.replace_table(recommendation_hits(commits), f"{sinks.new_run_dir(spark, 'recommended_repositories')}/recommendation_hits")
    return recommended_repositories(commits)
