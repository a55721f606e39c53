"""Packing: token ids as the tokenizer gives them, gapless sequences, and few of them."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from authorlens.llm.packing import best_fit, pack_documents, plan_sequences, reduce_by_dominance
from authorlens.llm.vocabulary import tokenizer_file


def fewest(items: tuple[int, ...], capacity: int) -> int:
    """Fewest sequences by trying every partition."""
    best = [len(items)]

    def put(i: int, rooms: list[int]) -> None:
        if len(rooms) >= best[0]:
            return
        if i == len(items):
            best[0] = len(rooms)
            return
        for k in {r: k for k, r in enumerate(rooms) if r >= items[i]}.values():
            put(i + 1, [*rooms[:k], rooms[k] - items[i], *rooms[k + 1:]])
        put(i + 1, [*rooms, capacity - items[i]])

    put(0, [])
    return best[0]


def test_reduction_keeps_a_best_solution():
    rng = random.Random(1)
    for _ in range(300):
        items = tuple(sorted((rng.randrange(1, 13) for _ in range(rng.randrange(1, 9))), reverse=True))
        fixed, rest = reduce_by_dominance(Counter(items), 12)
        assert all(sum(s) <= 12 for s in fixed)
        assert fixed.total() + fewest(tuple(Counter(rest).elements()), 12) == fewest(items, 12), items
        packed = best_fit(rest, 12)
        assert Counter(n for s, c in (fixed + packed).items() for n in s * c) == Counter(items)
        assert all(0 < sum(s) <= 12 for s in packed)


def test_plan_covers_millions_of_pieces_at_once():
    places = plan_sequences({n: 10**9 + n for n in range(1, 1025)}, 1024)
    assert len(places) < 10000


def test_pieces_and_sequences(spark):
    rng = random.Random(2)
    texts = [None, "", "é <|endoftext|> don't", "word " * 5000, "word " * 1023, " " * 2_000_000 + "end"] + [
        " ".join(str(rng.randrange(999)) for _ in range(rng.randrange(1, 700))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(7)
    path = tokenizer_file("byte_bpe_50k.json")
    rows = pack_documents(docs, path).collect()
    tokenizer = Tokenizer.from_file(path)
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in texts]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, own in enumerate(ids):
        own_pieces = sorted(pieces[i])
        assert [p for p, _, _ in own_pieces] == list(range(-(-len(own) // 1024)))
        assert [s for _, s, _ in own_pieces] == [sum(n for _, _, n in own_pieces[:k]) for k in range(len(own_pieces))]
        assert sum(n for _, _, n in own_pieces) == len(own) and all(n == 1024 for _, _, n in own_pieces[1:])
    for spots in sequences.values():
        at = 0
        for offset, length in sorted(spots):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= sum(map(len, ids)) / 1024 * 1.02 + 1
    assert pack_documents(docs.limit(0), path).count() == 0
