"""Pack tokenized documents into as few training sequences as possible.

Only lengths matter for packing, and there are no more of them than a
sequence has tokens. So the instance is a count per length, however many
documents there are. Martello and Toth's dominance reduction fixes the sets
that some best solution must contain: a piece with one that fills its sequence
exactly, or with the largest that fits where no two do. Best-fit, longest
first, packs the rest. Spark then looks up each piece's place by its rank
among those of its length.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from tokenizers import Tokenizer

from authorlens.llm.storage import stored
from authorlens.llm.vocabulary import byte_alphabet, tokenizer_file
from authorlens.sources.tables import table_path

CAPACITY = 1024
END_ID = 2
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def encoding(vocabulary: str) -> tiktoken.Encoding:
    """A fast encoder for the content of a byte-level vocabulary file; special tokens in a text count as such."""
    alphabet = byte_alphabet()
    spec = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> tuple[Counter, dict[int, int]]:
    """Sets of lengths fixed for good, with how often each, and the counts that are left."""
    left, fixed = Counter({n: c for n, c in counts.items() if c}), Counter()
    changed = True
    while changed:
        changed = False
        for length in sorted(left, reverse=True):
            if not left[length]:
                continue
            left[length] -= 1
            others = sorted(n for n, c in left.items() if c)
            left[length] += 1
            fitting = [n for n in others if n + length <= capacity]
            if not fitting:
                chosen = (length,)
            else:
                spare = left[others[0]] - (others[0] == length)
                least_two = others[:1] * min(spare, 2) + others[1:2]
                two_fit = len(least_two) > 1 and length + sum(least_two[:2]) <= capacity
                if fitting[-1] + length != capacity and two_fit:
                    continue
                chosen = (length, fitting[-1])
            times = min(left[n] // k for n, k in Counter(chosen).items())
            fixed[chosen] += times
            for n in chosen:
                left[n] -= times
            changed = True
    return fixed, {n: c for n, c in left.items() if c}


def best_fit(counts: dict[int, int], capacity: int) -> Counter:
    """Best-fit of all pieces, longest first: sets of lengths and how often each is packed."""
    open_sets: dict[int, Counter] = defaultdict(Counter)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for room in [*sorted(r for r in open_sets if length <= r), capacity]:
            each = room // length
            groups = open_sets.pop(room, Counter()) if room < capacity else Counter({(): -(-left // each)})
            for chosen, times in groups.items():
                whole = min(times, left // each)
                part = left - whole * each if whole < times else 0
                left -= whole * each + part
                for held, n in ((each, whole), (part, 1 if part else 0), (0, times - whole - (part > 0))):
                    if n:
                        open_sets[room - held * length][chosen + (length,) * held] += n
            if not left:
                break
    out = Counter()
    for groups in open_sets.values():
        out.update(groups)
    return out


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places by length: rows (length, first rank, first sequence, pieces a sequence, offset), sorted."""
    fixed, rest = reduce_by_dominance(counts, capacity)
    ranks, rows, sequence = Counter(), [], 0
    for chosen, times in [*sorted(fixed.items()), *sorted(best_fit(rest, capacity).items())]:
        offset = 0
        for length, each in sorted(Counter(chosen).items()):
            rows.append((length, ranks[length], sequence, each, offset))
            ranks[length] += times * each
            offset += each * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenize each text, end it with ``end_id`` and give it a place in a sequence of ``capacity`` tokens.

    Texts longer than a sequence are cut into full pieces behind a first one
    that holds the rest. Returns one row per piece: the id, ``piece``,
    ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. A
    null or empty text is its end token alone; repeated rows are packed each;
    null ids stay null; an empty table gives an empty result. Other columns
    are ignored.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, part = encoding(shared.value), Counter(), TaskContext.get().partitionId()

        def tokens(text: str) -> list[int]:
            try:
                return encoder.encode(text, allowed_special="all")
            except ValueError:  # its splitter gives up on about a million blanks in a row
                return Tokenizer.from_str(shared.value).encode(text, add_special_tokens=False).ids

        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
                ids = np.array([*tokens(text.as_py() or ""), end_id], "<u4")
                at, end = 0, (len(ids) - 1) % capacity + 1
                for piece in range(-(-len(ids) // capacity)):
                    rows.append((doc, piece, at, end - at, zlib.crc32(ids[at:end].tobytes()), part, seen[end - at]))
                    seen[end - at] += 1
                    at, end = end, end + capacity
            columns = zip(*rows) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["doc", "piece", "start", "length", "ids_crc32", "part", "nth"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    pieces = stored(texts.mapInArrow(cut, "doc long, piece int, start long, length long, ids_crc32 long, part int, nth long"))
    held = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    places = plan_sequences({r["length"]: r["n"] for r in held.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (places[:, 0] << 48) + places[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            _, first, sequence, each, offset = places[np.searchsorted(keys, (length << 48) + rank, side="right") - 1].T
            nth = rank - first
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names[:5]), pa.array(sequence + nth // each), pa.array(offset + nth % each * length)],
                [*names[:5], "sequence_id", "offset"])

    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    ranked = pieces.join(held.select("length", "part", before.alias("before")), ["length", "part"])
    return ranked.select(*names[:5], (F.col("before") + F.col("nth")).alias("rank")).mapInArrow(
        place, "doc long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long").withColumnRenamed("doc", id_col)


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of 1024."""
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")), tokenizer_file("byte_bpe_50k.json"))
