"""Fingerprints and groups against a direct reading of their definition."""

from __future__ import annotations

import random
import re

import xxhash

from authorlens.llm.simhash import BKTree, link_near_copies
from authorlens.operators.graphs import connected


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values: list[int], radius: int) -> list[int]:
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_match_comparing_all_pairs(spark):
    rng = random.Random(2)
    base = [f"W{rng.randrange(300)}é" for _ in range(500)]
    texts = [None, "", " \t", "One", "one", "A b", "a\nb"]
    for i in range(80):
        words = base[:] if i % 2 else [str(rng.random()) for _ in range(20)]
        words[rng.randrange(20)] = "changed" + str(i % 7)
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, print int").repartition(6)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in link_near_copies(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i] for i in range(len(texts))] == [(f"{p:016x}", g) for p, g in zip(prints, plain_groups(prints, 2))]
    assert len({g for _, g in got.values()}) < len(texts) - 20
    assert link_near_copies(docs.limit(0)).count() == 0


def test_null_ids_join_no_groups(spark):
    rng = random.Random(5)
    one, two = (" ".join(str(rng.random()) for _ in range(50)) for _ in range(2))
    docs = spark.createDataFrame([(1, one), (None, one), (2, two), (None, two)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in link_near_copies(docs).collect()) == [(0, 1), (0, 2), (1, 1), (2, 2)]


def test_tree_finds_all_within_radius():
    rng = random.Random(4)
    values = [rng.getrandbits(12) for _ in range(300)]
    tree = BKTree()
    for i, v in enumerate(values):
        tree.add(v, i)
    for radius in range(5):
        assert sorted(tree.within(77, radius)) == [i for i, v in enumerate(values) if (v ^ 77).bit_count() <= radius]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 7), (200, 200)]
    random.Random(1).shuffle(edges)
    got = {r.a: r.low for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(101, 161)}, **{i: 3 for i in range(7, 60)}}
