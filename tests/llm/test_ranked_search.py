"""Ranked search: ranks, ties and scores equal those of scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from authorlens.llm import ranked_search
from authorlens.llm.ranked_search import rank_documents


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_scoring_all(docs: list, items: list, top: int) -> list[tuple]:
    bags = [(doc, Counter(terms(text))) for doc, text in docs]
    n_docs, n_terms = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    rows = []
    for item, text in set(items):
        scores = []
        for doc, bag in bags:
            if bag:
                m = 100 - 25 + 25 * bag.total() * n_docs // n_terms
                score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in terms(text))
                scores += [(-score, doc is None, doc or 0)] * (score > 0)
        rows += [(item, i + 1, None if missing else doc, -less) for i, (less, missing, doc) in enumerate(sorted(scores)[:top])]
    return sorted(rows, key=str)


def test_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcé", k=rng.randrange(1, 5))) for _ in range(300)]
    words = [w for i, w in enumerate(words) for _ in range(1 + 300 // (i + 1))]
    text = lambda n: "".join(rng.choice(words) + rng.choice((" ", ", ", "\n", "-")) for _ in range(n))
    docs = [(i, text(rng.randrange(120))) for i in range(900)]
    docs += [(None, "abc ab"), (901, None), (902, ""), (903, text(50_000))] + [(i, "Ab aB ab c") for i in range(910, 950)] + docs[:30]
    items = [(i, text(rng.randrange(1, 40))) for i in range(30)] + [(30, None), (31, "..."), (32, "ab"), (33, "unheard")]
    items += items[:3]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id int, text string, item_id string, query int").repartition(5)
    asked = spark.createDataFrame(items, "item_id int, text string")
    want = by_scoring_all(docs, [i for i in items if i[1] is not None], 20)
    assert sorted(map(tuple, rank_documents(table, asked).collect()), key=str) == want
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 12)
    monkeypatch.setattr(ranked_search, "TEXT_BYTES", 5000)
    assert sorted(map(tuple, rank_documents(table, asked).collect()), key=str) == want
    assert rank_documents(table.limit(0), asked).count() == 0 == rank_documents(table, asked.limit(0)).count()
