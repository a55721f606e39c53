"""Named tables, segments of held-out authors and language switches."""

from __future__ import annotations

import numpy as np
from table_checks import assert_matches_sql
from authorlens.operators.language_reports import LANGUAGE_SWITCHES_SQL
from authorlens.plans import named_tables, reports


def test_language_switches_match_sql(spark, sf_dir, data_root):
    for folder in (sf_dir, f"{data_root}/odd"):
        assert_matches_sql(reports.run_language_switches(spark, folder), folder, LANGUAGE_SWITCHES_SQL)


def test_named_tables_hold_the_same_rows_after_two_runs(spark, small_dir):
    for _ in range(2):
        told = named_tables.run_publish_named_tables(spark, small_dir, "people", {"feature_rows": "features"}).collect()
    source = spark.read.parquet(f"{small_dir}/feature_rows.parquet")
    named = spark.table("people.features")
    assert named.columns == source.columns and named.exceptAll(source).count() == source.exceptAll(named).count() == 0
    assert {(r.table_name, r.position): r.column_name for r in told}["repo_commits", 2] == "Author"
    assert {r.type for r in told} == {"string", "bigint", "int", "timestamp"}
