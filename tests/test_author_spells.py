"""Spells of activity: the stream's result is that of the whole table, and silences and returns are reported."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from authorlens.plans.streams import run_stream_author_spells
from authorlens.sources.tables import COMMITS_SCHEMA, read_commits
from authorlens.streaming.commits import commit_stream
from authorlens.streaming.spells import AUTHOR_SPELLS_SQL, AuthorSpells
from table_checks import assert_matches_sql


def test_one_pass_matches_sql(spark, sf_dir, scratch_dir):
    assert_matches_sql(run_stream_author_spells(spark, sf_dir, scratch_dir), sf_dir, AUTHOR_SPELLS_SQL)


def test_several_batches_with_a_restart_match_sql(spark, small_dir, scratch_dir):
    commits = read_commits(spark, small_dir)
    for cut, rows in enumerate(("loaded_at < '2020-06-01'", "loaded_at >= '2020-06-01' and loaded_at < '2024-01-01'", "loaded_at >= '2024-01-01'")):
        commits.filter(rows).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        job = AuthorSpells(spark, f"{scratch_dir}/out", buckets=4)  # a new start from the checkpoint
        job.run(commit_stream(spark, f"{scratch_dir}/in", 1))
        assert job.database.newest().number > cut
    assert_matches_sql(job.result(), small_dir, AUTHOR_SPELLS_SQL)


def test_silence_and_return_are_reported(spark, scratch_dir):
    def load(year: int, month: int, *authors: str):
        day = dt.datetime(year, month, 1)
        rows = [(1, a, "o/r", day, day + dt.timedelta(days=40)) for a in authors]
        spark.createDataFrame(rows, COMMITS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        job.run(commit_stream(spark, f"{scratch_dir}/in"))

    job = AuthorSpells(spark, f"{scratch_dir}/out", buckets=2)
    load(2020, 1, "ana", "bo")
    load(2020, 5, "bo")
    load(2020, 10, "bo")
    load(2021, 1, "ana", "bo")
    events = {(r.author, r.event) for r in job.database.read("alerts").collect()}
    assert events == {("ana", "fell silent"), ("ana", "returned")}
    spells = {(r.author, r.first_month.month, r.silent_months) for r in job.result().withColumn("first_month", F.col("first_month")).collect()}
    assert spells == {("ana", 1, None), ("ana", 1, 11), ("bo", 1, None)}


def test_authors_are_not_handled_one_by_one(spark, scratch_dir):
    month = dt.datetime(2024, 5, 1)
    rows = spark.range(200_000).select(F.lit(1).cast("long").alias("Commit"), F.concat(F.lit("a"), "id").alias("Author"), F.lit("o/r").alias("repo"),
                                       F.lit(month).alias("committed_month"), F.lit(month).alias("loaded_at"))
    rows.write.parquet(f"{scratch_dir}/in")
    job = AuthorSpells(spark, f"{scratch_dir}/out", buckets=4)
    start = time.monotonic()
    job.run(commit_stream(spark, f"{scratch_dir}/in"))
    assert time.monotonic() - start < 30
    assert job.result().count() == 200_000
