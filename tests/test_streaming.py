"""Streaming and incremental feature builds equal the batch build, exactly once."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from authorlens.operators.features import AUTHOR_FEATURES_SQL
from authorlens.plans import streams as jobs
from authorlens.sources.tables import read_commits, read_languages
from authorlens.streaming import commits as st
from table_checks import assert_matches_sql


def _split_by_load_month(spark, data_dir, folder):
    """Commit rows written as one file per load month, oldest first (test input)."""
    commits = read_commits(spark, data_dir).withColumn("lm", F.date_format("loaded_at", "yyyy-MM"))
    months = sorted(r["lm"] for r in commits.select("lm").distinct().collect())
    for i, m in enumerate(months):
        commits.filter(F.col("lm") == m).drop("lm").coalesce(1).write.parquet(f"{folder}/load={i:04d}")
    return months


def _files_in_order(folder):
    out = []
    for sub in sorted(os.listdir(folder)):
        out += [os.path.join(folder, sub, f) for f in sorted(os.listdir(os.path.join(folder, sub)))
                if f.endswith(".parquet")]
    return out


def test_stream_features_match_batch(spark, sf_dir, scratch_dir):
    assert_matches_sql(jobs.run_stream_author_features(spark, sf_dir, scratch_dir), sf_dir, AUTHOR_FEATURES_SQL)


def test_stream_features_over_many_batches_with_restart(spark, small_dir, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    _split_by_load_month(spark, small_dir, src)
    flat = os.path.join(scratch_dir, "flat")
    os.makedirs(flat)
    files = _files_in_order(src)
    half = len(files) // 2
    for i, f in enumerate(files[:half]):
        os.link(f, os.path.join(flat, f"part-{i:05d}.parquet"))
    out = os.path.join(scratch_dir, "out")
    languages = read_languages(spark, small_dir)
    job = st.AuthorFeatureStream(spark, languages, out, buckets=8)
    job.run(st.commit_stream(spark, flat, files_per_batch=3))
    for i, f in enumerate(files[half:], start=half):
        os.link(f, os.path.join(flat, f"part-{i:05d}.parquet"))
    again = st.AuthorFeatureStream(spark, languages, out, buckets=8)
    again.run(st.commit_stream(spark, flat, files_per_batch=3))
    assert again.database.newest().number > 2
    assert_matches_sql(again.result(), small_dir, AUTHOR_FEATURES_SQL)


def test_replayed_batch_is_not_counted_twice(spark, small_dir, scratch_dir):
    job = st.AuthorFeatureStream(spark, read_languages(spark, small_dir), scratch_dir)
    batch = read_commits(spark, small_dir)
    job.process_batch(batch, 0)
    job.process_batch(batch, 0)
    assert_matches_sql(job.result(), small_dir, AUTHOR_FEATURES_SQL)


def test_a_batch_writes_only_the_buckets_of_its_authors(spark, small_dir, scratch_dir):
    job = st.AuthorFeatureStream(spark, read_languages(spark, small_dir), scratch_dir)
    commits = read_commits(spark, small_dir)
    author = commits.filter("Author is not null and repo is not null").first().Author
    few = commits.filter(F.col("Author") == author)
    job.process_batch(commits.join(few.select("Author").distinct(), "Author", "left_anti").select(*commits.columns), 0)
    before = job.database.newest().tables
    job.process_batch(few, 1)
    after = job.database.newest().tables
    for table in ("sums", "author_features"):
        assert sum(before[table]["parts"].get(b) != folder for b, folder in after[table]["parts"].items()) <= 1
    assert_matches_sql(job.result(), small_dir, AUTHOR_FEATURES_SQL)


def test_stream_monthly_language_commits(spark, sf_dir, scratch_dir):
    got = jobs.run_stream_monthly_language_commits(spark, sf_dir, scratch_dir)
    assert_matches_sql(got, sf_dir, st.STREAM_MONTHLY_LANGUAGE_COMMITS_SQL)


def test_watermark_drops_rows_later_than_the_limit(spark, small_dir, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    _split_by_load_month(spark, small_dir, src)
    flat = os.path.join(scratch_dir, "flat")
    os.makedirs(flat)
    for i, f in enumerate(_files_in_order(src)):
        os.link(f, os.path.join(flat, f"part-{i:05d}.parquet"))
    job = st.WatermarkedMonthlyStream(spark, os.path.join(scratch_dir, "out"), "31 days")
    job.run(st.commit_stream(spark, flat, files_per_batch=1))
    got = {r["month"]: r["commits"] for r in job.result().collect()}
    exact = {r["committed_month"]: r["c"] for r in read_commits(spark, small_dir)
             .filter(F.col("committed_month").isNotNull()).groupBy("committed_month")
             .agg(F.sum(F.coalesce(F.col("Commit"), F.lit(0))).alias("c")).collect()}
    assert got and set(got) <= set(exact)
    assert all(got[m] <= exact[m] for m in got)
    assert any(got[m] < exact[m] for m in got)


def test_incremental_job_writes_table(spark, small_dir, scratch_dir):
    assert_matches_sql(jobs.run_incremental_author_features(spark, small_dir, scratch_dir), small_dir,
                       AUTHOR_FEATURES_SQL)


def test_monthly_stream_restart_does_not_double_count(spark, small_dir, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    _split_by_load_month(spark, small_dir, src)
    flat = os.path.join(scratch_dir, "flat")
    os.makedirs(flat)
    files = _files_in_order(src)
    half = len(files) // 2
    for i, f in enumerate(files[:half]):
        os.link(f, os.path.join(flat, f"part-{i:05d}.parquet"))
    languages = read_languages(spark, small_dir)
    out = os.path.join(scratch_dir, "out")
    st.MonthlyLanguageStream(spark, languages, out).run(st.commit_stream(spark, flat, files_per_batch=4))
    for i, f in enumerate(files[half:], start=half):
        os.link(f, os.path.join(flat, f"part-{i:05d}.parquet"))
    job = st.MonthlyLanguageStream(spark, languages, out)
    job.run(st.commit_stream(spark, flat, files_per_batch=4))
    assert_matches_sql(job.result(), small_dir, st.STREAM_MONTHLY_LANGUAGE_COMMITS_SQL)
