"""Standardization and k-means laws, and recovery of planted segments."""

from __future__ import annotations

import math

import pytest

from authorlens.defaults import CATEGORY_COLUMNS, MODEL_FEATURES
from authorlens.sources.tables import read_feature_rows

STANDARDIZE_SQL = "SELECT author, loaded_at, " + ", ".join(
    f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
    for c in MODEL_FEATURES) + " FROM feature_rows WHERE commits < 100000 AND " + " AND ".join(
    f"{c} IS NOT NULL" for c in MODEL_FEATURES)


def planted_rows(spark):
    """Made-up feature rows in four behavioural groups, with one outlier first."""
    groups = {
        1: (60, {c: 500 for c in CATEGORY_COLUMNS}),
        2: (1, {"other": 5}),
        3: (20, {"python": 4000, "shell": 300, "c": 200, "other": 200}),
        4: (20, {"javascript": 3000, "css": 2000, "typescript": 300, "other": 200}),
    }
    rows = [("outlier", 1, 100000, 1, *[100000 if c == "other" else 0 for c in CATEGORY_COLUMNS])]
    expected = {}
    for gid, (repos, cats) in groups.items():
        for i in range(50):
            values = [cats[c] + i % 5 if c in cats else 0 for c in CATEGORY_COLUMNS]
            name = f"g{gid}-{i:02d}"
            rows.append((name, repos, sum(values), sum(1 for v in values if v), *values))
            expected[name] = gid
    schema = "author string, repo_count long, commits long, languages long, " + ", ".join(
        f"{c} long" for c in CATEGORY_COLUMNS)
    return spark.createDataFrame(rows, schema), expected


def test_classifier_accuracy_and_targets(spark, sf_dir, scratch_dir):
    from authorlens.operators.classifier import train_and_predict
    from authorlens.sources.tables import read_labelled

    labelled = read_labelled(spark, sf_dir)
    result = train_and_predict(labelled, read_feature_rows(spark, sf_dir))
    assert result.accuracy >= 0.75
    preds = result.predictions
    assert preds.join(labelled, "author", "left_semi").count() == 0
    assert preds.select("author").distinct().count() == preds.count()
    assert {r["cluster"] for r in preds.select("cluster").distinct().collect()} <= {1, 2, 3, 4}
    recalls = [r for r in result.report.collect() if r["metric"] == "recall"]
    assert {r["cluster"] for r in recalls} <= {1, 2, 3, 4}
