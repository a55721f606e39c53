"""Streaming and incremental jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authorlens.session import configure
from authorlens.sources import sinks
from authorlens.sources.tables import read_commits, read_languages, table_path
from authorlens.streaming import commits as st
from authorlens.streaming.spells import AuthorSpells


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.commit_stream(spark, st.single_file_glob(table_path(data_dir, "repo_commits")))


def run_stream_author_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the commit table through the author-feature build; return the upserted table."""
    configure(spark)
    out = out_dir or sinks.new_run_dir(spark, "stream_author_features")
    job = st.AuthorFeatureStream(spark, read_languages(spark, data_dir), out)
    job.run(_source(spark, data_dir))
    return job.result()


def run_stream_monthly_language_commits(spark: SparkSession, data_dir: str,
                                        out_dir: str | None = None) -> DataFrame:
    """Stream commits and active authors per month and category, late rows counted."""
    configure(spark)
    out = out_dir or sinks.new_run_dir(spark, "stream_monthly_language_commits")
    job = st.MonthlyLanguageStream(spark, read_languages(spark, data_dir), out)
    job.run(_source(spark, data_dir))
    return job.result()


def run_stream_monthly_commits_watermarked(spark: SparkSession, data_dir: str,
                                           out_dir: str | None = None, lateness: str = "62 days") -> DataFrame:
    """Monthly commit totals closed after a lateness limit; later rows are dropped."""
    configure(spark)
    out = out_dir or sinks.new_run_dir(spark, "stream_monthly_commits_watermarked")
    job = st.WatermarkedMonthlyStream(spark, out, lateness)
    job.run(_source(spark, data_dir))
    return job.result()


def run_incremental_author_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One incremental run over the commit table, then the updated feature table."""
    configure(spark)
    out = out_dir or sinks.new_run_dir(spark, "incremental_author_features")
    job = st.IncrementalAuthorFeatures(spark, f"{out}/state")
    job.run(read_commits(spark, data_dir))
    table = f"{out}/author_features"
    sinks.replace_table(job.features(read_languages(spark, data_dir)), table)
    return sinks.read_current(spark, table)


def run_stream_author_spells(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the commit table through the watch for silent and returning authors; return all spells."""
    configure(spark)
    job = AuthorSpells(spark, out_dir or sinks.new_run_dir(spark, "stream_author_spells"))
    job.run(_source(spark, data_dir))
    return job.result()
