"""Runs of a period: every text agrees with a search that tries all periods."""

from __future__ import annotations

import random

import numpy as np

from authorlens.llm.periodic_runs import collapse_runs, runs_of


def by_trying(words: list, least: int = 6, periods: int = 4) -> list[tuple[int, int, int]]:
    """Stretches of each period in turn; one that a smaller period explains is left out."""
    n, found = len(words), []
    for q in range(1, n // periods + 1):
        i = 0
        while i + q < n:
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end - i + q
            inner = words[i:end + q]
            if end > i and length >= max(least, periods * q) and not any(inner[p:] == inner[:-p] for p in range(1, q)):
                found.append((i, length, q))
            i = max(end, i) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_agrees_with_trying_all_periods():
    rng = random.Random(5)
    for least, periods in ((6, 4), (3, 3), (2, 2)):
        texts = [[rng.randrange(rng.choice((1, 2, 3, 9))) for _ in range(rng.randrange(60))] for _ in range(300)]
        texts += [(rng.choices(range(3), k=rng.randrange(1, 8)) * 12)[:rng.randrange(90)] + [7] for _ in range(200)]
        cuts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        runs = runs_of(np.array(sum(texts, []), np.int64), cuts, least, periods)
        for i, text in enumerate(texts):
            assert [tuple(r[1:]) for r in runs[runs[:, 0] == i].tolist()] == by_trying(text, least, periods), text


def test_rows_and_odd_input(spark):
    rng = random.Random(6)
    long = "la " * 100_000 + "end"
    texts = [None, "", " \t\n", "a b " * 6 + "c", "one two three", "é " * 7, "x y " * 8, long]
    texts += [" ".join(rng.choices("abc", k=rng.randrange(80))) for _ in range(60)] * 2
    docs = spark.createDataFrame([(None if i == 3 else i // 2, t, "id", 1) for i, t in enumerate(texts)], "doc_id int, text string, id string, runs int")
    got = collapse_runs(docs.repartition(3)).collect()
    assert len(got) == len(texts) and [r.collapsed for r in got if r.doc_id is None] == ["a b c"]

    def expected(i: int, text: str | None):
        words = text.encode().split() if text else []
        runs = [(0, 100_000, 1)] if text == long else by_trying(words)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        return str(None if i == 3 else i // 2), len(words), [tuple(r) for r in runs], b" ".join(w for k, w in enumerate(words) if k not in gone).decode()

    assert sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got) == sorted(expected(i, t) for i, t in enumerate(texts))
    assert collapse_runs(docs.limit(0)).count() == 0
