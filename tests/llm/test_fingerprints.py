"""Order MinHash: equal texts agree, likeness follows edits, and neighbours are found across tasks."""

from __future__ import annotations

import hashlib
import random

from authorlens.llm.order_minhash import fingerprint_texts, likeness, slots


def test_likeness_follows_edits_and_order():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(600)]
    text = " ".join(words)
    near = [likeness(slots(text), slots(text[:len(text) - cut] + "z1" * (cut // 2))) for cut in (0, 100, 1000, 2500)]
    assert near[0] == 1 and near == sorted(near, reverse=True) and near[1] > 0.8 and near[3] < 0.4
    swapped = " ".join(words[300:] + words[:300])
    assert likeness(slots(text), slots(swapped)) < 0.8
    assert likeness(slots("ha" * 500), slots("ha" * 1500)) < 0.9
    assert likeness(slots(""), slots("")) == 1 and likeness(slots(""), slots("a")) == 0 == likeness(slots("b"), slots("a"))


def test_near_copies_of_any_length_are_alike():
    rng = random.Random(3)
    text = "".join(rng.choices("abcdefgh ", k=4200))
    for length in (1030, 2054, 4102):
        assert likeness(slots(text[:length - 8]), slots(text[:length + 8])) > 0.8


def test_rows_match_their_definition(spark):
    rng = random.Random(2)
    texts = [None, "", "é", "same text here", "same text here", "🙂" * 9] + ["".join(rng.choices("ab é\n", k=rng.randrange(400))) for _ in range(90)]
    docs = spark.createDataFrame([(i * 3, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, first int").repartition(5)
    got = {r.doc_id // 3: r for r in fingerprint_texts(docs).collect()}
    assert len(got) == len(texts)
    texts = [t or "" for t in texts]
    for i, text in enumerate(texts):
        following = texts[(i + 1) % len(texts)]
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert got[i].near_edited == likeness(slots(text), slots(edited)) and got[i].near_next == likeness(slots(text), slots(following))
        assert got[i].fingerprint == slots(text).astype(">u2").tobytes().hex()
    assert fingerprint_texts(docs.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, "last"), (1, "first"), (1, "first")], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.n_chars) for r in fingerprint_texts(odd).collect()) == [("1", 5), ("1", 5), ("None", 4)]
    assert len(fingerprint_texts(docs.limit(1)).collect()) == 1
