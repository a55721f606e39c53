"""Author features against DuckDB statements of the same rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from authorlens.operators import features as feat
from authorlens.plans import features as jobs
from authorlens.session import INITIAL_PARTITIONS, configure
from table_checks import assert_matches_sql


@pytest.mark.parametrize("job, sql", [
    (jobs.run_author_features, feat.AUTHOR_FEATURES_SQL),
    (jobs.run_author_features_null_safe, feat.AUTHOR_FEATURES_NULL_SAFE_SQL),
    (jobs.run_author_features_as_of, feat.AUTHOR_FEATURES_AS_OF_SQL),
])
def test_feature_builds_match_sql(spark, sf_dir, job, sql):
    assert_matches_sql(job(spark, sf_dir), sf_dir, sql)


def test_dropped_authors_match_sql(spark, sf_dir):
    assert_matches_sql(jobs.run_dropped_authors_report(spark, sf_dir), sf_dir, feat.DROPPED_AUTHORS_REPORT_SQL)


@pytest.mark.parametrize("n", [1, 777, 20_000, 10_000_000])
def test_capped_features_match_sql(spark, sf_dir, n):
    assert_matches_sql(jobs.run_author_features_capped(spark, sf_dir, n), sf_dir, feat.capped_features_sql(n))


def test_capped_features_on_odd_rows(spark, data_root):
    odd = f"{data_root}/odd"
    assert_matches_sql(jobs.run_author_features_capped(spark, odd, 5000), odd, feat.capped_features_sql(5000))


def test_null_safe_features_on_odd_rows(spark, data_root):
    odd = f"{data_root}/odd"
    assert_matches_sql(jobs.run_author_features_null_safe(spark, odd), odd, feat.AUTHOR_FEATURES_NULL_SAFE_SQL)
    assert_matches_sql(jobs.run_author_features(spark, odd), odd, feat.AUTHOR_FEATURES_SQL)


def test_hot_repository_is_split_in_the_feature_join(spark):
    """With broadcasts off and low thresholds, the final plan splits the join's largest partition."""
    commits = spark.range(60000).selectExpr(
        "1L AS Commit", "concat('author', id) AS Author", "if(id % 3 < 2, 'o/hot', concat('o/r', id % 500)) AS repo")
    languages = spark.range(501).selectExpr("if(id = 500, 'o/hot', concat('o/r', id)) AS repo_name", "'Go' AS Language")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        features = feat.author_features(commits, languages)
        assert len(features.collect()) == 60000
        assert "skew=true" in features._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_ensure_table_creates_once(spark, scratch_dir):
    from authorlens.sources import sinks
    from authorlens.sources.tables import FEATURES_SCHEMA

    path = f"{scratch_dir}/features"
    assert sinks.ensure_table(spark, path, FEATURES_SCHEMA) is True
    assert sinks.ensure_table(spark, path, FEATURES_SCHEMA) is False
    assert spark.read.parquet(path).count() == 0


@pytest.mark.parametrize("summed", [False, True])
def test_repositories_with_very_many_language_rows(spark, summed):
    """Numbers above 255 don't fit in the byte that a commit row carries."""
    languages = spark.range(1300).selectExpr("if(id < 1000, 'o/big', 'o/next') repo_name", "if(id % 4 = 0, null, if(id % 4 = 1, 'Go', 'Rust')) Language")
    parts = spark.createDataFrame([("a", "o/big", 3), ("a", "o/next", 1), ("b", "o/big", 2)], "author string, repo string, s bigint")
    got = {r.author: r for r in feat.features_from_parts(parts, feat.language_rows_per_repo(languages), summed=summed).collect()}
    assert [(r.repo_count, r.commits, r.languages, r.go, r.other) for r in (got["a"], got["b"])] == [(2, 3300, 2, 825, 1650), (1, 2000, 2, 500, 1000)]


def test_commit_rows_carry_little_to_their_authors(spark):
    """The sort by author and repository holds the names and a few numbers, not a list with one for each category."""
    commits = spark.createDataFrame([(1, "a", "o/r")], "Commit bigint, Author string, repo string")
    languages = spark.createDataFrame([("o/r", "Go")], "repo_name string, Language string")
    plan = feat.author_features(commits, languages)._jdf.queryExecution().optimizedPlan().toString()
    assert all(name in plan for name in feat.PACKED) and "array(cast(n_" not in plan


def test_features_of_several_cutoffs_from_one_build(spark):
    """Each cutoff gets the features of a build of its own; a repository with rows in several periods counts once."""
    commits = spark.sql("""
        SELECT id % 5 AS Commit, if(id % 11 = 0, NULL, concat('a', id % 13)) AS Author, if(id % 17 = 0, NULL, concat('o/r', id % 7)) AS repo,
               timestamp_seconds(1577836800 + 86400 * (id % 13) * 30 + 86400 * (id % 40)) AS loaded_at FROM range(900)""")
    languages = spark.createDataFrame([("o/r0", "Go"), ("o/r0", "Go"), ("o/r1", "C"), ("o/r2", None), ("o/r3", "Rust"), (None, "Go")],
                                      "repo_name string, Language string")
    cutoffs = ["2019-01-01", "2020-02-05", "2020-08-01", "2022-01-01"]
    sizes = []
    for cutoff, features in zip(cutoffs, feat.author_features_at(commits, languages, cutoffs)):
        rows = sorted(map(tuple, features.collect()))
        assert rows == sorted(map(tuple, feat.author_features_as_of(commits, languages, cutoff).collect()))
        sizes.append(len(rows))
    assert sizes[0] == 0 < sizes[1] < sizes[2] < sizes[3]


def test_tasks_of_a_large_shuffle_stay_small(spark):
    """A session with few partitions still splits much data into many tasks."""
    before = spark.conf.get(INITIAL_PARTITIONS, None)
    try:
        spark.conf.unset(INITIAL_PARTITIONS)
        configure(spark)
        # min partition 1 MB: 40 MB of random numbers make more than the eight tasks of the session
        rows = spark.range(5_000_000).select(F.xxhash64("id").alias("h")).repartition("h")
        assert rows.select(F.spark_partition_id()).distinct().count() > 8
        spark.conf.unset(INITIAL_PARTITIONS)
        spark.conf.set("spark.sql.shuffle.partitions", "600")
        configure(spark)
        assert spark.conf.get(INITIAL_PARTITIONS, None) is None
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset(INITIAL_PARTITIONS) if before is None else spark.conf.set(INITIAL_PARTITIONS, before)
