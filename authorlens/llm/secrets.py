"""Find secrets in texts: known formats, and credential values that are hard to guess.

A value that stands where a credential is expected gets a guess cost: the
least number of bits over all ways to cut it into common words, dates,
repeats, keyboard walks and spans to be tried by brute force. A value that
costs ``GUESS_BITS`` or more is taken for a real secret, not for prose. Words
are ranked by how many texts of the corpus hold them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authorlens.sources.tables import table_path

GUESS_BITS = 32.0
KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# "pass" also ends ordinary words (compass, bypass), which name no credential; "dbpass" does.
# A wider credential context than ASSIGN: more names, any visible characters in the value, and blanks if it is quoted.
# Quotes may be escaped, as in JSON within a string; a quote that isn't closed on its line counts as none.
CONTEXT = re.compile(r"""(?:pass(?:word|wd|phrase|code)|(?<!com)(?<!by)(?<!tres)(?<!sur)(?<!over)(?<!under)pass|pwd|secret|token|api[_-]?key|credentials?|private[_-]?key)\\?["']?\s*+(?:[:=]{1,2}|=>)\s*+(?:\\?"([^"\r\n]{6,}?)\\?"|\\?'([^'\r\n]{6,}?)\\?'|\\?["']?([^\s"',;<>]{6,}))""", re.ASCII | re.IGNORECASE)
CONTEXT_HINTS = ("pass", "pwd", "secret", "token", "key", "credential")

# Words common in passwords, most frequent first.
WORDS = """password love admin welcome monkey dragon master hello login secret princess
football baseball sunshine shadow michael superman batman freedom whatever trustno star
computer internet test guest user root pass token key change default example sample
summer winter spring autumn monday friday january april august october december
the and you that with for not are this have from one all home work life time money
power happy lucky angel flower orange purple silver golden black white green blue red
cat dog tiger eagle lion horse fish bird house garden river ocean mountain city world
king queen prince knight soccer hockey tennis guitar music rock metal coffee cookie
chocolate cheese pepper ginger apple banana cherry peanut butter sugar honey baby girl
boy man woman mother father sister brother friend family heart forever never please""".split()
RANK = {word: rank for rank, word in enumerate(WORDS, 1)}
LONGEST_WORD = 40
LEAST_TEXTS = 5         # texts that hold a common word
LEAST_SHARE = 1 / 50_000  # and their share of all texts, so that common words stay about as many in any corpus
WORD = re.compile(r"[^\W\d_]{3,}")
KEYBOARD = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
PLACE = {key: (row, column) for row, keys in enumerate(KEYBOARD) for column, key in enumerate(keys)}
LOOKALIKE = str.maketrans("013457@$!", "oieastasi")
DATE = re.compile(r"(?:(?:19|20)\d\d[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:19|20)\d\d|(?:19|20)\d\d)", re.ASCII)


def _brute_bits(char: str) -> float:
    return log2(10 if char.isdigit() else 26 if char.isascii() and char.isalpha() else 33 if char.isascii() else 128)


def _near(a: str, b: str) -> bool:
    (row, column), (other, place) = PLACE.get(a, (-9, 0)), PLACE.get(b, (9, 0))
    return abs(row - other) <= 1 and abs(column - place) <= 1 and a != b


def guess_bits(value: str, ranks: dict[str, int] = RANK) -> float:
    """Least bits to guess ``value`` over all its segmentations; every further segment costs one more bit."""
    low = value.lower() if len(value.lower()) == len(value) else value
    plain, n = low.translate(LOOKALIKE), len(value)
    best = [0.0] + [float("inf")] * n
    same = walk = 0  # starts of the repeat and the walk that reach the present character
    for end in range(1, n + 1):
        at = end - 1
        if at and low[at] != low[at - 1]:
            same = at
        if at and not _near(low[at - 1], low[at]):
            walk = at
        best[end] = min(best[end], best[at] + _brute_bits(value[at]))
        # a word may take the first letters of a repeat or a walk; beyond its length a later start can't be cheaper
        for begin in range(same, min(end - 3, same + LONGEST_WORD) + 1):
            best[end] = min(best[end], best[begin] + 1 + _brute_bits(value[at]) + log2(end - begin))
        for begin in range(walk, min(end - 4, walk + LONGEST_WORD) + 1):
            best[end] = min(best[end], best[begin] + 1 + log2(len(PLACE)) + 1.5 * (end - begin))
        for begin in range(max(0, end - LONGEST_WORD), end - 2):
            rank = ranks.get(low[begin:end]) or ranks.get(plain[begin:end])
            if rank:
                changed = (value[begin:end] != low[begin:end]) + (low[begin:end] not in ranks)
                best[end] = min(best[end], best[begin] + 1 + log2(rank) + 2 * changed)
        if value[at].isdigit():
            for size in (4, 8, 10):
                if size <= end and DATE.fullmatch(value, end - size, end):
                    best[end] = min(best[end], best[end - size] + 1 + log2(120 if size == 4 else 365 * 120))
    return best[n]


def common_words(texts: DataFrame) -> dict[str, int]:
    """Ranks of the words that at least ``LEAST_SHARE`` of ``texts`` (text) hold, and of those common in passwords.

    Words in credentials don't count, so that no secret makes itself guessable.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        batch_of = lambda: pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column("text").to_pylist():
                low = (text or "").lower()
                if any(hint in low for hint in CONTEXT_HINTS):
                    low = CONTEXT.sub(" ", low)
                held.update(set(WORD.findall(low)))
            if len(held) > 1 << 18:
                yield batch_of()
                held.clear()
        yield batch_of()

    words = texts.select("text").mapInArrow(count, "word string, n long").filter(F.length("word") <= LONGEST_WORD)
    least = max(LEAST_TEXTS, LEAST_SHARE * texts.count())
    common = words.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).collect()
    ranks = {row.word: rank for rank, row in enumerate(sorted(common, key=lambda row: (-row.n, row.word)), 1)}
    return ranks | {word: min(rank, ranks.get(word, rank)) for word, rank in RANK.items()}


def find_secrets(text: str | None, least_bits: float = GUESS_BITS, ranks: dict[str, int] = RANK) -> list[tuple[int, int, int]]:
    """Spans (start, kind number, end) of all secrets in code points, in order; a null text has none."""
    text = text or ""
    low = text.lower()
    spans = []
    if any(hint in low for hint in CONTEXT_HINTS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        for m in CONTEXT.finditer(text):
            if guess_bits(m[m.lastindex], ranks) >= least_bits:
                spans.append((m.start(m.lastindex), 3, m.end(m.lastindex)))
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def redacted(text: str, spans: list[tuple[int, int, int]], mark: str = "[secret]") -> str:
    """``text`` with each stretch that spans cover replaced by ``mark``."""
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_bits: float = GUESS_BITS) -> DataFrame:
    """Secrets of each text.

    Returns one row per row of ``docs``: the id, ``found`` (start, kind, end;
    code points, end exclusive) and ``redacted``, the text with its secrets
    blanked out. A null text has no secrets and stays null. An empty table
    gives an empty result. Other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = [find_secrets(t, least_bits, ranks) for t in texts]
            clean = [redacted(t, s) if s else t for t, s in zip(texts, found)]
            spans = [[{"start": a, "kind": KINDS[k], "end": b} for a, k, b in s] for s in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))), pa.array(clean, pa.string())],
                ["doc", "found", "redacted"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    ranks = common_words(texts)
    return texts.mapInArrow(scan, "doc long, found array<struct<start: long, kind: string, end: long>>, redacted string").withColumnRenamed("doc", id_col)


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, counted by kind, with their places."""
    found = scan_secrets(spark.read.parquet(table_path(data_dir, "documents")))
    kind = lambda *names: F.filter("found", lambda s: s["kind"].isin(*names))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *(F.size(kind(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]),
                        F.sha2(joined(kind(*KINDS[:3])), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
