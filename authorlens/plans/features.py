"""Feature builds over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authorlens.operators import approx, names
from authorlens.operators import features as feat
from authorlens.session import configure
from authorlens.sources.tables import read_commits, read_languages


def run_author_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per author from ``repo_commits`` and ``repo_languages``."""
    configure(spark)
    return feat.author_features(read_commits(spark, data_dir), read_languages(spark, data_dir))


def run_author_features_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author features where NULL repositories pair with NULL repository names."""
    configure(spark)
    return feat.author_features(read_commits(spark, data_dir), read_languages(spark, data_dir),
                                null_safe=True)


def run_author_features_as_of(spark: SparkSession, data_dir: str,
                              cutoff: str = "2026-01-01 00:00:00") -> DataFrame:
    """Author features from the commit rows loaded before ``cutoff`` (UTC)."""
    configure(spark)
    return feat.author_features_as_of(read_commits(spark, data_dir),
                                      read_languages(spark, data_dir), cutoff)


def run_author_features_capped(spark: SparkSession, data_dir: str, n: int = 10_000_000) -> DataFrame:
    """Author features from the first ``n`` commit rows in repository order."""
    configure(spark)
    return feat.author_features_capped(read_commits(spark, data_dir), read_languages(spark, data_dir), n)


def run_dropped_authors_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit authors who get no feature row, and why."""
    configure(spark)
    return feat.dropped_authors_report(read_commits(spark, data_dir), read_languages(spark, data_dir))


def run_author_features_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author features with name variants merged under one normal form."""
    configure(spark)
    return names.author_features_normalized(read_commits(spark, data_dir), read_languages(spark, data_dir))


def run_author_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author spellings that differ only in case, white space or Unicode form."""
    configure(spark)
    return names.author_name_variants(read_commits(spark, data_dir))


def run_approx_authors_per_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per repository."""
    configure(spark)
    return approx.approx_authors_per_repo(read_commits(spark, data_dir))


def run_approx_distinct_authors_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated active authors per committed month."""
    configure(spark)
    return approx.approx_distinct_authors_per_month(read_commits(spark, data_dir))


def run_approx_commit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of per-author commits per language category."""
    configure(spark)
    features = feat.author_features(read_commits(spark, data_dir), read_languages(spark, data_dir))
    return approx.approx_commit_quantiles(features)


def run_approx_top_authors(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` authors with the most raw commits."""
    configure(spark)
    return approx.top_authors_by_commits(read_commits(spark, data_dir), n)
