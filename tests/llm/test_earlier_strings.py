"""The column-wise construction against plain sorting, and removal against a dictionary of all strings."""

from __future__ import annotations

import random

import numpy as np
import pytest

from authorlens.llm import passages
from authorlens.llm.collection_bwt import remove_earlier_strings, sort_collection


def brute(texts: list[str | None], window: int) -> list[tuple[int, int, int, bytes]]:
    raws = [(t or "").encode() for t in texts]
    first: dict[bytes, int] = {}
    out = []
    for doc, raw in enumerate(raws):
        gone = bytearray(len(raw))
        for i in range(len(raw) - window + 1):
            if first.setdefault(raw[i:i + window], doc) < doc:
                gone[i:i + window] = b"\1" * window
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        out.append((len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g)))
    return out


def test_collection_is_sorted_with_shared_prefixes():
    rng = random.Random(5)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(0, 12))) for _ in range(60)]
    offsets = np.cumsum([0, *map(len, texts)])
    text, length, shared = sort_collection(np.frombuffer(b"".join(texts), np.uint8), offsets)
    got = [texts[t][len(texts[t]) - n:] for t, n in zip(text, length)]
    assert got == sorted(t[i:] for t in texts for i in range(len(t) + 1))
    prefix = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    assert shared.tolist() == [0, *map(prefix, got, got[1:])]


@pytest.mark.parametrize("hot", [4096, 3])
def test_removed_bytes_match_a_dictionary_of_strings(spark, monkeypatch, hot):
    monkeypatch.setattr(passages, "HOT_RUNS", hot)
    rng = random.Random(9)
    some = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passage = some(160)
    texts = [None, "", "x" * 500, "x" * 70, passage, passage] + [
        some(rng.randrange(0, 90)) + passage[(a := rng.randrange(0, 90)):a + rng.randrange(30, 90)] + some(40) for _ in range(60)]
    schema = "doc_id long, text string, ranges int, doc string"
    docs = spark.createDataFrame([(i, t, 0, "clash") for i, t in enumerate(texts)], schema).repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_earlier_strings(docs).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts, 50)
    assert remove_earlier_strings(docs.limit(0)).count() == 0


def test_null_and_repeated_ids_keep_their_own_texts(spark):
    first, second = ("".join(random.Random(i).choices("abcdefgh", k=80)) for i in (1, 2))
    rows = [(1, first), (None, "own" + first), (None, "short"), (2, second), (2, second), (None, second)]
    got = [(r.doc_id, bytes(r.kept).decode()) for r in remove_earlier_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(got, key=str) == sorted([(1, first), (None, "own"), (None, "short"), (2, second), (2, second), (None, "")], key=str)
