"""The FM-index pass against counting every window in a dictionary."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from authorlens.llm import passages
from authorlens.llm.fm_index import FMIndex, remove_repeated_passages

SCHEMA = "doc_id long, text string, kept string, run int"


def brute(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


def corpus() -> list[str | None]:
    rng = random.Random(3)
    word = lambda: rng.choice("ab é mot the of x y longerword".split(" ")) + str(rng.randrange(40))
    passage = [word() for _ in range(90)]
    texts = [None, "", " \n ", "one", "a " * 400, "b c d e f " * 30, " ".join(passage), " ".join(passage)]
    for i in range(60):
        own = [word() for _ in range(rng.randrange(0, 150))]
        cut = rng.randrange(0, 50)
        texts.append("\t".join(own[:20]) + "\n" + " ".join(passage[cut:cut + rng.randrange(20, 60)] + own[20:]))
    return texts


@pytest.mark.parametrize("hot", [4096, 3])
def test_removed_words_match_counting_all_windows(spark, monkeypatch, hot):
    monkeypatch.setattr(passages, "HOT_RUNS", hot)
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(docs).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts, 35)


def test_empty_table_and_repeated_rows(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
    text = " ".join(map(str, range(40)))
    rows = remove_repeated_passages(spark.createDataFrame([(1, text, "", 0)] * 2 + [(None, None, "", 0)], SCHEMA)).collect()
    assert sorted(r.n_removed for r in rows) == [0, 40, 40]


def test_null_ids_keep_their_own_texts(spark):
    passage = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(None, f"own {passage}"), (None, "short"), (1, passage)], "doc_id long, text string")
    got = [(r.doc_id, r.n_removed, r.kept) for r in remove_repeated_passages(docs).collect()]
    assert sorted(got, key=str) == [(1, 40, ""), (None, 0, "short"), (None, 40, "own")]


def test_index_counts_substrings():
    rng = np.random.default_rng(1)
    text = rng.integers(1, 4, 300)
    text[::37] = 0
    index = FMIndex(text, 8)
    for _ in range(100):
        pattern = rng.integers(1, 4, rng.integers(1, 8))
        low, high = np.array([0]), np.array([len(text)])
        for symbol in pattern[::-1]:
            low, high = index.extend(np.array([symbol]), low, high)
        ring = np.concatenate([text, text])
        assert high[0] - low[0] == sum((text[i:i + len(pattern)] == pattern).all() for i in range(len(text) - len(pattern) + 1)), (pattern, ring[:5])
