"""Jobs that write tables: append, replace, paired replace, refresh, export, upsert."""

from __future__ import annotations

import os

import pytest

from authorlens.defaults import FEATURE_TABLE_COLUMNS
from authorlens.operators.feature_table import SchemaViolation
from authorlens.operators.features import author_features
from authorlens.plans.reports import run_validate_feature_rows
from authorlens.sources import sinks
from authorlens.sources.tables import (
    read_commits,
    read_feature_rows,
    read_labelled,
    read_languages,
)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_validate_fails_on_nulls_and_writes_nothing(spark, sf_dir, scratch_dir):
    with pytest.raises(SchemaViolation) as err:
        run_validate_feature_rows(spark, sf_dir, scratch_dir)
    assert "NULL" in str(err.value)
    assert not os.path.exists(os.path.join(scratch_dir, "feature_table"))


def test_validate_passes_complete_rows(spark, sf_dir, scratch_dir, tmp_path):
    complete = read_feature_rows(spark, sf_dir).dropna(subset=list(FEATURE_TABLE_COLUMNS))
    src = str(tmp_path / "src")
    complete.write.parquet(os.path.join(src, "feature_rows.parquet"))
    out = run_validate_feature_rows(spark, src, scratch_dir)
    assert out.columns == list(FEATURE_TABLE_COLUMNS)
    assert out.count() == complete.count()


def test_cli_refresh_writes_all_tables(spark, small_dir, scratch_dir):
    from authorlens.plans.cli import main

    assert main(["refresh", "--data-dir", small_dir, "--database-dir", scratch_dir]) == 0
    for table in ("feature_rows", "holdout", "labelled_authors", "leaderboard"):
        assert sinks.table_exists(spark, os.path.join(scratch_dir, table))


def test_replaced_tables_change_together(spark, scratch_dir):
    path, other = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "u")
    spark.range(3).write.parquet(path)  # a plain folder can be read, added to and replaced
    assert sinks.read_current(spark, path).count() == 3
    sinks.append_table(spark.range(2), path)
    assert sinks.read_current(spark, path).count() == 5
    sinks.replace_tables(spark, {path: spark.range(7), other: sinks.read_current(spark, path)})
    assert (sinks.read_current(spark, path).count(), sinks.read_current(spark, other).count()) == (7, 5)


def test_ensure_database_is_idempotent(spark):
    sinks.ensure_database(spark, "authorlens_check_db")
    sinks.ensure_database(spark, "authorlens_check_db")
    assert "authorlens_check_db" in [d.name for d in spark.catalog.listDatabases()]
