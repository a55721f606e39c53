"""Find, for every author, the authors most alike in activity and languages.

Authors with equal features share one point. Some points, drawn evenly from
all, are the centres of cells: each point belongs to the cell of its nearest
centre and also looks for neighbours in the next nearest cells. Cells hold
about as many points wherever they lie, since dense regions draw more centres.
No author is compared with all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authorlens.defaults import MODEL_FEATURES
from authorlens.operators.clustering import fit_scaling
from authorlens.operators.feature_table import kept_for_clustering, latest_features_per_author
from authorlens.operators.joins import split_skew
from authorlens.sources.sinks import reliable_checkpoint

NEIGHBOURS = 10
CELL_POINTS = 1000      # points of a cell, on average
MOST_CELLS = 1 << 16    # centres are sent to all tasks: 10 MB at most; cells grow beyond
CELLS_SEARCHED = 8
FOUND = "array<struct<distance: double, author: string>>"


def _nearest_cells(centres: np.ndarray, searched: int):
    """Rows of each point for the cells it looks in; only the first holds it, with its authors."""
    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        norms = (centres ** 2).sum(axis=1)
        for rows in batches:
            for at in range(0, len(rows), 512):
                part = rows.iloc[at:at + 512]
                z = np.stack(part["z"].to_numpy())
                far = norms - 2 * (z @ centres.T)
                cells = np.argpartition(far, searched - 1, axis=1)[:, :searched]
                cells = np.take_along_axis(cells, np.take_along_axis(far, cells, axis=1).argsort(axis=1), axis=1)
                out = part.loc[part.index.repeat(searched)].reset_index(drop=True)
                out["cell"] = cells.ravel().astype(np.int32)
                out["authors"] = out["authors"].where(np.arange(len(out)) % searched == 0, None)
                yield out
    return work


def _nearest_points(wanted: int):
    """Within a cell: the nearest ``wanted`` authors of every point that looks there."""
    def work(rows: pd.DataFrame) -> pd.DataFrame:
        z = np.stack(rows["z"].to_numpy())
        held = np.flatnonzero(rows["authors"].notna().to_numpy())
        names = [sorted(a) for a in rows["authors"].to_numpy()[held]]
        found: list = []
        if len(held):
            z = z - z[held].mean(axis=0)  # small numbers, so that products lose little
            members = z[held]
            norms = (members ** 2).sum(axis=1)
            several = min(len(held), wanted + 6)
            for at in range(0, len(rows), 512):
                part = z[at:at + 512]
                near = np.argpartition(norms - 2 * (part @ members.T), several - 1, axis=1)[:, :several]
                exact = np.sqrt(((part[:, None, :] - members[near]) ** 2).sum(axis=2))
                order = exact.argsort(axis=1, kind="stable")
                for distances, places in zip(np.take_along_axis(exact, order, axis=1).tolist(), np.take_along_axis(near, order, axis=1).tolist()):
                    found.append([{"distance": d, "author": a} for d, p in zip(distances, places) for a in names[p]][:wanted])
        return pd.DataFrame({"point": rows["point"], "found": found or [[] for _ in range(len(rows))]})
    return work


def similar_authors(feature_rows: DataFrame, neighbours: int = NEIGHBOURS, cell_points: int = CELL_POINTS,
                    searched: int = CELLS_SEARCHED) -> DataFrame:
    """The ``neighbours`` nearest authors of every author, by z-scored features.

    Each author counts with their latest feature row, if it is complete and
    under the outlier bound. Returns ``author``, ``rank`` (from 1),
    ``similar_author`` and the Euclidean ``distance``, which is exact; in
    crowded regions a near author may be missed for one slightly further off.
    Authors with equal features are at distance 0, and any of them may stand
    for the others.
    """
    latest = kept_for_clustering(latest_features_per_author(feature_rows))
    authors = reliable_checkpoint(latest.select("author", *MODEL_FEATURES)).withColumn("point", F.concat_ws(",", *MODEL_FEATURES))
    scaling = fit_scaling(authors)
    # a point needs only as many of its authors as a neighbour, or one of them, can list
    few = F.row_number().over(Window.partitionBy("point").orderBy("author"))
    z = F.array(*(scaling.z(c) for c in MODEL_FEATURES))
    points = reliable_checkpoint(authors.withColumn("n", few).filter(F.col("n") <= neighbours + 1)
                                 .groupBy("point", z.alias("z")).agg(F.collect_list("author").alias("authors")))
    total = points.count()
    cells = min(MOST_CELLS, max(1, round(total / cell_points)))
    draw = F.shiftrightunsigned(F.xxhash64("point"), 11) / F.lit(2.0**53)
    centres = np.array([r.z for r in points.filter(draw <= cells / max(total, 1)).select("z").collect()] or [[0.0] * len(MODEL_FEATURES)])
    placed = points.mapInPandas(_nearest_cells(centres, min(searched, len(centres))), "point string, z array<double>, authors array<string>, cell int")
    found = placed.groupBy("cell").applyInPandas(_nearest_points(neighbours + 1), f"point string, found {FOUND}")
    nearest = found.groupBy("point").agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, neighbours + 1).alias("found"))
    listed = split_skew(authors.select("author", "point"), nearest, "point")
    others = F.slice(F.filter("found", lambda f: f["author"] != F.col("author")), 1, neighbours)
    return (listed.select("author", F.posexplode(others).alias("place", "other"))
            .select("author", (F.col("place") + 1).alias("rank"), F.col("other.author").alias("similar_author"), F.col("other.distance").alias("distance")))
