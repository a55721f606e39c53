"""Find the months in which a repository's number of active authors changed for good.

A repository's monthly series is cut into stretches so that the squared
distances from each stretch's mean, plus a charge for every cut, are smallest.
The charge follows from how much successive months differ, so that lively
repositories need a larger change.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_MONTHS = 6
CHARGE = 3.0


def _finder(least: int, charge: float, together: int = 500):
    """Defined here so that it is shipped with the job and workers need no copy of this package."""
    def cuts(series: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Where the best stretches of each row's first ``n`` months begin, as true values; the fewest cuts, then the earliest, if several are best.

        All rows take each step together.
        """
        rows, longest = series.shape
        within = np.arange(1, longest) < n[:, None]
        each = charge * (np.diff(series) ** 2).sum(axis=1, where=within) / np.maximum(n - 1, 1) / 2 * np.log(n)
        sums, squares = (np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0))) for x in (series, series ** 2))
        total, number = np.full((rows, longest + 1), np.inf), np.zeros((rows, longest + 1), "int64")
        total[:, 0], number[:, 0] = -each, -1  # the first stretch needs no cut
        # cuts as bits, earlier months in higher places: of equally many cuts, the earliest are the largest number
        chosen = np.zeros((longest // 64 + 1, rows, longest + 1), "uint64")
        bits = np.zeros((len(chosen), longest + 1), "uint64")
        at = np.arange(1, longest + 1)
        bits[at // 64, at] = np.uint64(1) << (63 - at % 64).astype("uint64")
        for end in range(least, longest + 1):
            to = end - least + 1
            spread = squares[:, end, None] - squares[:, :to] - (sums[:, end, None] - sums[:, :to]) ** 2 / (end - np.arange(to))
            cost = total[:, :to] + np.maximum(spread, 0) + each[:, None]
            total[:, end] = cost.min(axis=1)
            near = cost <= (total[:, end] + 1e-9 * (1 + squares[:, end]))[:, None]
            fewest = np.where(near, number[:, :to], longest)
            number[:, end] = fewest.min(axis=1) + 1
            near &= fewest < number[:, end, None]
            for word, bit in zip(chosen, bits):
                value = np.where(near, word[:, :to] | bit[:to], 0)
                word[:, end] = value.max(axis=1)
                near &= value == word[:, end, None]
        return (chosen[:, np.arange(rows), n][:, :, None] & bits[:, None, :] > 0).any(axis=0)

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for rows in (batch[i:i + together] for i in range(0, len(batch), together)):
                first = np.array([min(months) for months in rows["months"]])
                n = rows["latest"].to_numpy() - first + 1
                series = np.zeros((len(rows), n.max()))
                row = np.repeat(np.arange(len(rows)), rows["months"].map(len))
                series[row, np.concatenate(rows["months"].tolist()) - first[row]] = np.concatenate(rows["authors"].tolist())
                found = cuts(series, n)
                for i in np.flatnonzero(found.any(axis=1)):
                    edges = [0, *np.flatnonzero(found[i]).tolist(), n[i]]
                    means = [series[i, a:b].mean() for a, b in zip(edges, edges[1:])]
                    out += [(rows["repo"].iloc[i], first[i] + at, *pair) for at, pair in zip(edges[1:-1], zip(means, means[1:]))]
            yield pd.DataFrame(out, columns=["repo", "nr", "authors_before", "authors_after"])
    return work


def repo_activity_breaks(commits: DataFrame, least_months: int = LEAST_MONTHS, charge: float = CHARGE) -> DataFrame:
    """Per repository and lasting change: its first month, and the mean active authors a month before and after.

    An author is active in a month with a positive number of commits. A series
    runs from the repository's first active month to the latest of any
    repository, with at least ``least_months`` in each stretch.
    """
    month = (F.year("committed_month") * 12 + F.month("committed_month") - 1).cast("int")
    active = (commits.filter("repo is not null and Author is not null and committed_month is not null and Commit > 0")
              .select("repo", month.alias("nr"), "Author").distinct().groupBy("repo", "nr").agg(F.count("*").alias("n")))
    series = active.groupBy("repo").agg(F.collect_list(F.struct("nr", "n")).alias("active"))
    latest = series.agg(F.max(F.array_max("active.nr")).alias("latest"))
    rows = series.join(F.broadcast(latest)).select("repo", F.col("active.nr").alias("months"), F.col("active.n").alias("authors"), "latest")
    found = rows.mapInPandas(_finder(least_months, charge), "repo string, nr int, authors_before double, authors_after double")
    first = F.make_timestamp(F.floor(F.col("nr") / 12).cast("int"), F.col("nr") % 12 + 1, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return found.select("repo", first.alias("month"), "authors_before", "authors_after")
