"""Encoding and decoding against the tokenizers library itself."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from authorlens.llm.bpe import WordVocabulary, encode_texts
from authorlens.llm.vocabulary import tokenizer_file


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_file("word_bpe_49k.json")


def test_words_match_the_library(path):
    own, library = WordVocabulary(path), Tokenizer.from_file(path)
    rng = random.Random(3)
    tokens = [t.removesuffix("</w>") for t in own.usable if t.removesuffix("</w>").isalpha() and t.isascii()]
    words = ["".join(rng.choices(tokens, k=rng.randrange(1, 4))) for _ in range(20000)] + ["a" * n for n in range(1, 60)] + ["ha" * n + "h" for n in range(30)]
    words = [w.lower() for w in words]
    got = own.encode_words(words)
    wrong = [w for w, ids in zip(words, got) if ids != library.encode(w, add_special_tokens=False).ids]
    assert not wrong, wrong[:5]
    failed = sum(own.proposed(w) != ids for w, ids in zip(words, got))
    assert 0 < failed < len(words)


def test_splitting_is_no_slower_than_the_library(path):
    text = "die größe der straße, 東京 и так далее " * 5000
    library, own = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str, WordVocabulary(path).splitter()
    own(text[:100])
    start = time.process_time()
    expected = [text[a:b] for _, (a, b) in library(text)]
    middle = time.process_time()
    assert own(text) == expected
    assert time.process_time() - middle < middle - start


def test_every_character_is_split_as_the_library_does(spark, path):
    library = Tokenizer.from_file(path)
    every = [chr(c) for c in range(1, 0x32000) if not 0xD800 <= c < 0xE000]
    texts = [" ".join(f"a{c}{c}" for c in every[at:at + 500]) for at in range(0, len(every), 500)]
    rows = encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(texts[r.doc_id], add_special_tokens=False).ids, hex(ord(every[500 * r.doc_id]))


def test_texts_match_the_library(spark, small_dir, path):
    library = Tokenizer.from_file(path)
    odd = [None, "", " ", "İSTANBUL ǅ é ΑΣ don't WE'LL x'S", "a<|endoftext|>b<|startoftext|><|x|>", "\x1c\x85​　 12３ 東京 🙂🙂 \x00",
           "<|", "y" * 5000, "ab" * 50_000 + "q", "...!!??" * 50, *(f"Ab{chr(c)}cd {chr(c)}{chr(c)}9" for c in range(1, 128))]
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text", "lang")
    docs = docs.union(spark.createDataFrame([(10**6 + i, t, "") for i, t in enumerate(odd)], docs.schema))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = encode_texts(docs, path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids, texts[r.doc_id][:80]
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(docs.limit(0), path).count() == 0
