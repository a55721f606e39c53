"""Encode and decode with a word-level BPE vocabulary by guessing and checking.

Greedy longest matches propose the tokens of each distinct word. A proposal is
the exact encoding if no merge would ever cross a border between two of its
tokens, which is tested for all adjacent pairs at once. Only words that fail
are merged step by step.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from authorlens.llm.vocabulary import byte_alphabet, tokenizer_file
from authorlens.sources.tables import table_path

CACHED_WORDS = 300_000
NEVER = np.iinfo(np.int64).max
NO_MERGE = (NEVER, -1)
SHORT = 40  # symbols of a word up to which looking through all pairs beats a heap


class WordVocabulary:
    """Tokens and merges of a vocabulary whose words end in a suffix."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.text = file.read()
        spec = json.loads(self.text)
        self.ids = spec["model"]["vocab"]
        self.suffix = spec["model"]["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.names = {i: token for token, i in (self.ids | self.special).items()}
        self.bytes = {byte: char for char, byte in byte_alphabet().items()}
        self.merges = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(spec["model"]["merges"])}
        size = max(self.names) + 1
        self.left, self.right, self.made = np.full(size, -1), np.full(size, -1), np.full(size, NEVER)
        self.usable = {}
        for token, i in self.ids.items():
            ids, last = self.merged(token.removesuffix(self.suffix) if token != self.suffix else token, token.endswith(self.suffix) and token != self.suffix)
            if ids == [i]:
                self.usable[token] = i
                if last:
                    self.left[i], self.right[i], self.made[i] = last
        self.longest = max(map(len, self.usable))
        self.reach: dict[str, int] = {}     # length of the longest token inside words, by its first three characters
        for token in self.usable:
            if not (self.suffix and token.endswith(self.suffix)):
                self.reach[token[:3]] = max(self.reach.get(token[:3], 1), len(token))
        self.odd = self._odd_letters()
        self.size = size
        keys = np.array([a * size + b for a, b in self.merges])
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], np.array([rank for rank, _ in self.merges.values()])[order]

    def _odd_letters(self) -> str:
        """Characters that the library splits otherwise than ``regex``, whose tables are of another Unicode version."""
        chars = regex.findall(r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(0x80, 0x110000))))
        probe = "".join(f"a{c}{c} " for c in chars)
        edges = np.zeros((2, len(probe) + 1), bool)
        edges[0][[at for _, span in Tokenizer.from_str(self.text).pre_tokenizer.pre_tokenize_str(probe) for at in span]] = True
        edges[1][[at for m in regex.finditer(self.split, probe) for at in m.span()]] = True
        odd = (edges[0] != edges[1])[:-1].reshape(-1, 4).any(axis=1)
        return "".join(chars[i] for i in np.flatnonzero(odd))

    def splitter(self) -> Callable[[str], list[str]]:
        """A function that normalizes a text and splits it into words as the library does.

        Blanks only separate words, so an ASCII text needs no more than lower case.
        """
        split, odd = regex.compile(self.split).findall, frozenset(self.odd)
        plain = re.compile(self.split.replace(r"\p{L}", "a-zA-Z").replace(r"\p{N}", "0-9"), re.ASCII).findall
        library = Tokenizer.from_str(self.text)
        normalize, pieces = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str

        def words(text: str) -> list[str]:
            if text.isascii():
                return plain(text.lower())
            text = normalize(text)
            return split(text) if odd.isdisjoint(text) else [text[a:b] for _, (a, b) in pieces(text)]

        return words

    def merged(self, word: str, ends: bool = True) -> tuple[list[int], tuple[int, int, int] | None]:
        """Exact encoding of a word by merging the first-ranked pair again and again, and the last merge."""
        symbols = [*word[:-1], word[-1] + self.suffix * ends]
        if any(s not in self.ids for s in symbols):
            return [], None
        ids, last = [self.ids[s] for s in symbols], None
        if len(ids) <= SHORT:
            found = [self.merges.get(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
            while found and (best := min(found)) is not NO_MERGE:
                at = found.index(best)
                last = (ids[at], ids[at + 1], best[0])
                ids[at:at + 2] = [best[1]]
                del found[at]
                if at:
                    found[at - 1] = self.merges.get((ids[at - 1], ids[at]), NO_MERGE)
                if at < len(found):
                    found[at] = self.merges.get((ids[at], ids[at + 1]), NO_MERGE)
            return ids, last
        before, after = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
        queue = [(*self.merges[pair], at, *pair) for at, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        heapify(queue)
        while queue:
            rank, new, at, a, b = heappop(queue)
            next_to = after[at]
            if ids[at] != a or next_to == len(ids) or ids[next_to] != b:
                continue  # one of the two has been merged since
            last = (a, b, rank)
            ids[at], ids[next_to], after[at] = new, -1, after[next_to]
            if after[at] < len(ids):
                before[after[at]] = at
            for i, j in ((before[at], at), (at, after[at])):
                if i >= 0 and j < len(ids) and (pair := (ids[i], ids[j])) in self.merges:
                    heappush(queue, (*self.merges[pair], i, *pair))
        return [i for i in ids if i >= 0], last

    def proposed(self, word: str) -> list[int]:
        """Longest usable tokens from left to right."""
        out, at, end = [], 0, len(word)
        while at < end:
            token = self.usable.get(word[at:] + self.suffix) if end - at <= self.longest else None
            stop = end
            if token is None:
                stop = min(end - 1, at + self.reach.get(word[at:at + 3], 2))
                while (token := self.usable.get(word[at:stop])) is None:
                    stop -= 1
            out.append(token)
            at = stop
        return out

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether tokens a, b may stand side by side: no merge joins a part that ends a with one that begins b.

        Such a merge happens if it ranks before those that built the two parts
        into their tokens; on a tie the left one of two equal pairs goes first.
        """
        good = np.ones(len(a), bool)
        x, x_used = a, np.full(len(a), NEVER)
        while (x >= 0).any():
            y, y_used = b, np.full(len(a), NEVER)
            while (y >= 0).any():
                key = x * self.size + y
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                rank = np.where((self.keys[at] == key) & (x >= 0) & (y >= 0), self.ranks[at], NEVER)
                good &= ~((rank < x_used) & (rank <= y_used) & (rank < NEVER))
                y, y_used = np.where(y >= 0, self.left[y], -1), np.where(y >= 0, self.made[y], NEVER)
            x, x_used = np.where(x >= 0, self.right[x], -1), np.where(x >= 0, self.made[x], NEVER)
        return good

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Exact token ids of words written in the byte alphabet."""
        guesses = [self.proposed(word) for word in words]
        sizes = np.array([len(g) for g in guesses], np.int64)
        flat = np.array([i for g in guesses for i in g], np.int64)
        first = np.ones(len(flat) + 1, bool)
        first[1:] = False
        first[np.cumsum(sizes)] = True
        inner = np.flatnonzero(~first[1:-1]) if len(flat) > 1 else np.zeros(0, np.int64)
        pairs, which = np.unique(flat[inner] * self.size + flat[inner + 1], return_inverse=True)
        good = self.compatible(pairs // self.size, pairs % self.size)
        failed = np.unique(np.repeat(np.arange(len(words)), sizes)[inner[~good[which]]])
        for i in failed.tolist():
            guesses[i] = self.merged(words[i])[0]
        return guesses


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each text, and the text that they decode to.

    Returns one row per row of ``docs``: the id, ``ids`` (little-endian
    unsigned 32-bit integers end to end) and ``decoded``. A null text counts
    as empty and gives no ids; an empty table gives an empty result. Other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(WordVocabulary(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        find = own.splitter()
        special = regex.compile("(" + "|".join(map(regex.escape, own.special)) + ")")
        marks = {mark: np.array([i], "<u4").tobytes() for mark, i in own.special.items()}
        ids: dict[str, bytes] = {}
        names: dict[str, str] = {}
        for batch in batches:
            for at in range(0, len(batch), 500):
                texts = [(t or "") for t in batch.column("text").slice(at, 500).to_pylist()]
                parts = [special.split(t) if "<|" in t else [t] for t in texts]
                words = [[w for p in part for w in ([p] if p in marks else find(p))] for part in parts]
                if len(ids) > CACHED_WORDS:
                    ids, names = {}, {}
                ids.update(marks)
                names.update({m: m for m in marks})
                new = list(set().union(*words).difference(ids))
                for word, tokens in zip(new, own.encode_words(["".join(map(own.bytes.__getitem__, w.encode())) for w in new])):
                    ids[word] = np.array(tokens, "<u4").tobytes()
                    names[word] = " ".join(map(own.names.__getitem__, tokens))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc").slice(at, 500), pa.array([b"".join(map(ids.__getitem__, ws)) for ws in words], pa.binary()),
                    pa.array([" ".join(map(names.__getitem__, ws)) for ws in words], pa.string())], ["doc", "ids", "decoded"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(encode, "doc long, ids binary, decoded string").withColumnRenamed("doc", id_col)


def run_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document's token ids and of what they decode to."""
    coded = encode_texts(spark.read.parquet(table_path(data_dir, "documents")), tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
