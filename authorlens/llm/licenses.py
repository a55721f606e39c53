"""Find licence statements in texts by ordered signature rules.

A rule's pattern runs only where its keyword occurs. Of overlapping finds, one
that lies within the span of a surer one is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authorlens.llm.arrow_text import joined, slices, term_bounds
from authorlens.llm.license_rules import PHRASE_CERTAINTY, PHRASES, RULES
from authorlens.sources.tables import table_path

FOUND = "array<struct<label: string, start: long, length: long, certainty: double, phrase: boolean>>"


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    section: int
    certainty: float
    phrase: bool = False


class Find(NamedTuple):
    begin: int
    end: int
    section: int
    label: str
    certainty: float
    phrase: bool


def read_rules(table: str = RULES, phrases: dict[str, str] = PHRASES) -> list[Rule]:
    """Rules of a table in the form of ``license_rules``, and one for each phrase."""
    rules, section, certainty = [], 0, 0.0
    for line in filter(None, map(str.strip, table.splitlines())):
        if line.startswith("# "):
            section, certainty = section + 1, float(line.split()[-1])
        else:
            rules.append(Rule(*line.split(" | "), section, certainty))
    return rules + [Rule(label, phrase, re.escape(phrase), section + 1, PHRASE_CERTAINTY, True) for phrase, label in phrases.items()]


def surest(finds: list[Find]) -> list[Find]:
    """Drop finds within the span of one from an earlier section, or of a longer one of their own; phrases stay."""
    kept: list[Find] = []
    begins, reach = np.zeros(0, np.int64), np.zeros(0, np.int64)  # spans kept so far, and how far those up to each go
    for _, section in groupby(sorted(finds, key=lambda f: (f.section, f.begin, -f.end)), key=lambda f: f.section):
        section = list(section)
        until = -1
        for find, before in zip(section, np.searchsorted(begins, [f.begin for f in section], side="right").tolist()):
            within = find.end <= until or before > 0 and find.end <= reach[before - 1]
            if find.phrase or not within:
                kept.append(find)
            until = max(until, find.end)
        spans = np.array(sorted((f.begin, f.end) for f in kept), np.int64)
        begins, reach = spans[:, 0], np.maximum.accumulate(spans[:, 1])
    return sorted(kept)


def named(label: str, match: re.Match) -> str:
    r"""The label with what the pattern's groups hold; a version that is left out is 0."""
    return re.sub(r"\\(\d)", lambda group: match[int(group[1])] or "0", label)


def _scan(rules: list[Rule]):
    """Rules are compiled in the task, once for all of its texts."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [(r, f" {r.keyword}", re.compile(f"(?<= )(?:{r.pattern})(?= )")) for r in rules]
        gate = f"(^| )({'|'.join(sorted({re.escape(r.keyword) for r in rules}))})"
        for batch in slices(batches, "text"):
            data, starts, ends, cuts = term_bounds(batch.column("text"))
            texts = joined(data, starts, ends, np.diff(cuts))
            found: list[list[tuple]] = [[] for _ in range(len(batch))]
            for i in np.flatnonzero(pc.match_substring_regex(texts, gate).to_numpy(zero_copy_only=False)).tolist():
                text = f" {texts[i]} "
                finds = [Find(m.start(), m.end(), r.section, named(r.label, m), r.certainty, r.phrase)
                         for r, keyword, pattern in compiled if keyword in text for m in pattern.finditer(text)]
                word = seen = 0
                for find in surest(finds):
                    word += text.count(" ", seen, find.begin - 1)
                    seen = find.begin - 1
                    found[i].append((find.label, word, text.count(" ", find.begin, find.end) + 1, find.certainty, find.phrase))
            kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("certainty", pa.float64()), ("phrase", pa.bool_())]))
            rows = pa.array([[dict(zip(("label", "start", "length", "certainty", "phrase"), f)) for f in finds] for finds in found], kind)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(cuts)), rows], ["id", "n_words", "found"])
    return work


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """Licence statements of each text.

    Words are runs of digits, the letters a to z in either case, and characters
    beyond ASCII. Returns one row per row of ``docs``: the id, ``n_words`` and
    ``found``, in text order: the ``label`` of each statement, its first word
    (from 0) and number of words, its certainty and whether it is one of the
    phrases that are always reported. A null text has no words, an id may be
    null or repeat, an empty table gives an empty result. Other columns are
    ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = rows.mapInArrow(_scan(rules or read_rules()), f"id {rows.schema['id'].dataType.simpleString()}, n_words long, found {FOUND}")
    return found.withColumnRenamed("id", id_col)


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names: where the known phrases stand, all labels, and the certainty of the surest."""
    found = find_licenses(spark.read.parquet(table_path(data_dir, "documents")))
    phrases = F.filter("found", lambda f: f["phrase"])
    labels = lambda finds: F.array_join(F.array_sort(F.array_distinct(F.transform(finds, lambda f: f["label"]))), ",")
    return found.withColumn("phrases", phrases).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        labels("phrases").alias("base_labels"), labels("found").alias("labels"), F.coalesce(F.array_max("found.certainty"), F.lit(0.0)).alias("score"))
