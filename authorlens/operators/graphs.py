"""Connected groups of a graph, and the standing of authors and repositories in the commit graph."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import count, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authorlens.operators.joins import split_skew
from authorlens.sources.sinks import reliable_checkpoint, stored

FOLLOWED = 0.85     # share of a score that is passed on along links
CLOSE_ENOUGH = 2e-4  # largest relative change of a score in the last round; scores were then within 5e-4 of the exact ones
MOST_ROUNDS = 200
CELL_ROWS = 8_000_000
LEAST_BLOCKS = 4


def _least(pairs: DataFrame) -> DataFrame:
    """Per ``a`` the least node of its neighbourhood, itself included."""
    return pairs.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))


def connected(edges: DataFrame, store: Callable[[DataFrame], DataFrame] = reliable_checkpoint) -> DataFrame:
    """``a`` and ``low``, the least node that ``a`` can reach, for each node of ``edges`` (a, b) but the least ones.

    Alternately hangs a node's larger and its smaller neighbours on the least
    of them until nothing moves, which takes about the logarithm of the
    longest path in rounds. ``store`` keeps the result of each round.
    """
    edges = store(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    mark = None
    while True:
        both = edges.union(edges.select("b", "a"))
        larger = split_skew(both.filter("b > a"), _least(both), "a", "inner").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = _least(larger)
        smaller = split_skew(larger, least, "a", "inner").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = store(smaller.union(least).filter("a > b").distinct())
        last, mark = mark, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if mark == last:
            return edges.withColumnRenamed("b", "low")


def _in_tasks(blocks: int):
    """The steps that tasks do with numpy. Defined here so that they are shipped with the job and workers need no copy of this package."""
    def packed(rows: pd.DataFrame, names: pd.DataFrame) -> pd.DataFrame:
        """One cell's links with positive commits; authors and repositories are places in their blocks."""
        if rows.empty:
            return pd.DataFrame()
        ids = dict(zip(names["kind"], names["ids"]))
        width = len(ids["repository"])
        link = np.searchsorted(ids["author"], rows["author"]) * width + np.searchsorted(ids["repository"], rows["repository"])
        order = np.argsort(link)
        link = link[order]
        first = np.flatnonzero(np.diff(link, prepend=-1))
        n = np.add.reduceat(rows["n"].to_numpy()[order], first)
        author, repository = np.divmod(link[first][n > 0], width)
        return pd.DataFrame({"cell": rows["cell"][:1], "author": [author.astype("int32")], "repository": [repository.astype("int32")], "n": [n[n > 0].astype("float32")]})

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links and commits in a cell of each of its authors and repositories."""
        for cells in batches:
            for c in cells.itertuples():
                yield pd.DataFrame({"kind": ["author", "repository"], "block": divmod(c.cell, blocks),
                                    "links": [np.bincount(x) for x in (c.author, c.repository)], "n": [np.bincount(x, c.n) for x in (c.author, c.repository)]})

    def passed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """What a cell's authors pass on to its repositories, or these to the authors."""
        for cells in batches:
            for c in cells.itertuples():
                sums = np.bincount(c.repository, c.given[c.author]) if c.giver == "author" else np.bincount(c.author, c.n * c.given[c.repository])
                yield pd.DataFrame({"block": [divmod(c.cell, blocks)[c.giver == "author"]], "sums": [sums.astype("float32")]})

    def added(parts: pd.Series, length: int) -> np.ndarray:
        total = np.zeros(length)
        for part in parts:
            total[:len(part)] += part
        return total

    def weighed(names: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        """Links of each node of a block, and the weight of its score in what it passes on for a link or a commit."""
        kind, length = names["kind"][0], len(names["ids"][0])
        links, n = added(parts["links"], length), added(parts["n"], length)
        weight = np.where(links > 0, 1 / np.maximum(links if kind == "author" else n, 1), 0).astype("float32")
        return names[["kind", "block"]].assign(links=[links.astype("int64")], linked=np.count_nonzero(links), weight=[weight], score=[0 * weight], step=[0 * weight])

    def scored(least: float, share: float, keep: float, go: float):
        """New scores of a block. The step from the old ones is ``keep`` of the last step and ``go`` times the way to what the equations give."""
        def work(nodes: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
            old = nodes["score"][0]
            new = least + share * added(parts["sums"], len(old))
            step = keep * nodes["step"][0] + go * (new - old)
            change = np.abs(new / np.where(old == 0, np.inf, old) - 1).max(where=nodes["weight"][0] > 0, initial=0)
            return nodes[["block", "weight"]].assign(score=[(old + step).astype("float32")], step=[step.astype("float32")], change=change)
        return work
    return packed, counted, passed, weighed, scored


def _steps(followed: float) -> Iterator[tuple[float, float]]:
    """Weights of the last step and of the new change, round by round: two plain ones, then Chebyshev's for scores passed on twice."""
    yield from [(0.0, 1.0)] * 2
    half = followed ** 2 / 2
    middle = (1 - half) / half
    last = 1 / middle
    yield 0.0, 1 / (1 - half)
    while True:
        new = 1 / (2 * middle - last)
        yield new * last, 2 * new / half
        last = new


def commit_graph_standing(commits: DataFrame, followed: float = FOLLOWED, close: float = CLOSE_ENOUGH, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Standing of every author and repository that commits link: ``kind``, ``name``, ``links`` and ``score``.

    A repository passes ``followed`` of its score on to its authors by their
    share of its commits, an author to their repositories in equal parts; all
    get the same share of the rest. Scores add up to 1.

    Authors and repositories are dealt to blocks. The links between two blocks
    are a cell, of about ``cell_rows`` commit rows, and stay where they are: a
    round sends the scores of each block to its cells and the sums back, as
    arrays, which is much less than a row for each link.

    The first scores hold the right sum for every unconnected part of the graph,
    so that only differences within a part are left to even out. Rounds end when
    no score is further than ``close`` of itself from what the equations give.
    """
    rows = commits.filter("Author is not null and repo is not null")
    blocks = max(LEAST_BLOCKS, math.ceil(math.sqrt(rows.count() / cell_rows)))
    packed, counted, passed, weighed, scored = _in_tasks(blocks)
    block = lambda node: F.pmod(node, F.lit(blocks)).cast("int")

    def to_cells(table: DataFrame, kind: Column) -> DataFrame:
        """Every row of a block once for each of the block's cells."""
        other = table.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        return other.withColumn("cell", F.when(kind == "author", F.col("block") * blocks + F.col("other")).otherwise(F.col("other") * blocks + F.col("block")))

    names = stored(rows.select(F.lit("author").alias("kind"), F.col("Author").alias("name")).distinct()
                   .union(rows.select(F.lit("repository"), "repo").distinct()))
    for seed in count():  # until no two names have one number
        number = lambda name: F.xxhash64(F.lit(seed), name)
        ids = stored(names.select("kind", number("name").alias("id")).groupBy("kind", block(F.col("id")).alias("block")).agg(F.sort_array(F.collect_list("id")).alias("ids")))
        if ids.filter(F.size("ids") > F.size(F.array_distinct("ids"))).isEmpty():
            break
    numbered = rows.select(number("Author").alias("author"), number("repo").alias("repository"), F.coalesce("Commit", F.lit(0)).alias("n"))
    dealt = numbered.withColumn("cell", block(F.col("author")) * blocks + block(F.col("repository"))).groupBy("cell")
    cells = (dealt.cogroup(to_cells(ids, F.col("kind")).groupBy("cell")).applyInPandas(packed, "cell int, author array<int>, repository array<int>, n array<float>")
             .repartition(blocks ** 2, "cell").persist())
    counts = cells.mapInPandas(counted, "kind string, block int, links array<bigint>, n array<double>")
    nodes = stored(ids.groupBy("kind", "block").cogroup(counts.groupBy("kind", "block")).applyInPandas(
        weighed, "kind string, block int, links array<bigint>, linked bigint, weight array<float>, score array<float>, step array<float>"))
    base = (1 - followed) / max(nodes.agg(F.sum("linked")).first()[0] or 0, 1)
    authors, repos = (nodes.filter(F.col("kind") == kind).select("block", "weight", "score", "step") for kind in ("author", "repository"))

    def give(giver: str, given: DataFrame, takers: DataFrame, *weights: float) -> DataFrame:
        copies = to_cells(given, F.lit(giver)).select("cell", "given", F.lit(giver).alias("giver"))
        sums = cells.join(copies.hint("shuffle_hash"), "cell").mapInPandas(passed, "block int, sums array<float>")
        return takers.groupBy("block").cogroup(sums.groupBy("block")).applyInPandas(
            scored(*weights), "block int, weight array<float>, score array<float>, step array<float>, change double")

    due = lambda table: table.select("block", F.zip_with("score", "weight", lambda s, w: s * w).alias("given"))
    of_repos = lambda: give("author", due(authors), repos, base, followed, 0.0, 1.0)
    rest = base / (1 - followed ** 2)
    authors = stored(give("repository", repos.select("block", F.col("weight").alias("given")), authors, rest, rest * followed, 0.0, 1.0))
    steps, last = _steps(followed), math.inf
    for _ in range(MOST_ROUNDS):
        authors = stored(give("repository", due(of_repos()), authors, base, followed, *next(steps)))
        change = authors.agg(F.max("change")).first()[0] or 0
        if change <= close:
            break
        if change > last:  # plain rounds always come closer
            steps = repeat((0.0, 1.0))
        last = change
    else:
        raise RuntimeError(f"scores still change by {change:.2g} of themselves after {MOST_ROUNDS} rounds")
    scores = stored(authors.select(F.lit("author").alias("kind"), "block", "score").union(of_repos().select(F.lit("repository"), "block", "score")))
    cells.unpersist()
    found = (ids.join(nodes.select("kind", "block", "links"), ["kind", "block"]).join(scores, ["kind", "block"])
             .select("kind", F.inline(F.arrays_zip(F.col("ids").alias("id"), "links", "score"))).filter("links > 0"))
    return names.withColumn("id", number("name")).join(found, ["kind", "id"]).select("kind", "name", "links", F.col("score").cast("double").alias("score"))
