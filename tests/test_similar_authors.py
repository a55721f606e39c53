"""Nearest authors: distances are exact, and nearly all neighbours are true ones."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from authorlens.defaults import MODEL_FEATURES
from authorlens.operators.feature_table import kept_for_clustering, latest_features_per_author
from authorlens.operators.similar import similar_authors
from authorlens.sources.tables import read_feature_rows


def share_of_true_neighbours(rows, found) -> float:
    """Check the laws of ``found`` and compare it with the distances between all authors."""
    points = kept_for_clustering(latest_features_per_author(rows)).select("author", *MODEL_FEATURES).toPandas()
    z = points[list(MODEL_FEATURES)].to_numpy(float)
    spread = z.std(axis=0)
    z = (z - z.mean(axis=0)) / np.where(spread > 0, spread, np.inf)
    place = {a: i for i, a in enumerate(points["author"])}
    listed = defaultdict(list)
    for r in found:
        listed[r.author].append((r.rank, r.similar_author, r.distance))
    assert set(listed) == (set(place) if len(place) > 1 else set())
    right = 0
    for author, near in listed.items():
        near.sort()
        far = np.sqrt(((z - z[place[author]]) ** 2).sum(axis=1))
        k = min(10, len(place) - 1)
        assert [n[0] for n in near] == list(range(1, k + 1)) and len({n[1] for n in near} - {author}) == k
        assert [n[2] for n in near] == sorted(n[2] for n in near)
        assert all(abs(far[place[other]] - d) < 1e-6 for _, other, d in near)
        limit = np.partition(np.delete(far, place[author]), k - 1)[k - 1] + 1e-6
        right += sum(d <= limit for _, _, d in near)
    return right / max(1, len(found))


@pytest.mark.parametrize("cell_points", [1000, 60])
def test_most_neighbours_are_true_ones(spark, data_root, cell_points):
    rows = read_feature_rows(spark, os.path.join(data_root, "sf0.1"))
    assert share_of_true_neighbours(rows, similar_authors(rows, cell_points=cell_points).collect()) >= 0.95


def test_many_equal_authors_and_few_authors(spark, small_dir):
    rows = read_feature_rows(spark, small_dir)
    first = rows.filter("commits < 1000").limit(1)
    copies = first.crossJoin(spark.range(300).withColumnRenamed("id", "i")).selectExpr("concat('copy ', i) author", *[c for c in rows.columns if c != "author"])
    more = rows.unionByName(copies)
    assert share_of_true_neighbours(more, similar_authors(more).collect()) == 1
    for few in (copies.limit(0), copies.limit(1), copies.filter("author < 'copy 12'")):
        assert share_of_true_neighbours(few, similar_authors(few).collect()) in (0, 1)
