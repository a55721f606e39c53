"""Judge texts by rules whose thresholds follow from the corpus.

Each language and source keeps a mergeable quantile sketch of every measure.
A text is dropped if a measure lies far outside the middle half of its own
group; small groups use the sketches of all sources of the language, merged.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authorlens.llm.storage import stored
from authorlens.operators.joins import split_skew
from authorlens.sources.tables import table_path

LEAST_WORDS = 10
MOST_REPEATED = 20      # percent of words in repeated windows
WINDOW = 5
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
FENCE = 6.0             # widths of the middle half that a text may lie beyond it
GROUP_TEXTS = 200       # texts that a group needs for thresholds of its own
# Distance that is always allowed, for a long text and times 1 / sqrt(words) for a short one.
MEASURES = {"word_length": (1.0, 10.0), "symbol_share": (0.05, 0.5), "line_share": (0.05, 0.5)}


def measured(docs: DataFrame, id_col: str, text_col: str, groups: list[str]) -> DataFrame:
    """Counts of each text; see ``judge_texts``."""
    length = F.length("text")
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, BLANKS, "")) > 0)
    rows = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                       *(F.coalesce(F.col(g).cast("string"), F.lit("")).alias(f"group{i}") for i, g in enumerate(groups)))
    rows = rows.select("doc", F.struct("group0", "group1").alias("place"), words.alias("words"), lines.alias("lines"),
                       F.length(F.translate("text", BLANKS, "")).cast("long").alias("word_chars"),
                       (length - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"))
    last = F.size("words") - WINDOW
    windows = F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.struct(
        F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW))).alias("hash"), i.alias("at"))))
    rows = rows.select("doc", "place", "word_chars", "n_symbols", F.size("words").cast("long").alias("n_words"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), windows.alias("windows"))
    repeats = F.size(F.array_distinct("windows.hash")) < F.size("windows")
    rows = rows.withColumn("windows", F.when(repeats, F.array_sort("windows")))
    hashes = F.col("windows.hash")
    beside = F.zip_with("windows", F.zip_with(F.concat(F.array(F.lit(None).cast("long")), hashes), F.concat(F.slice(hashes, 2, F.greatest(F.size(hashes), F.lit(1))), F.array(F.lit(None).cast("long"))),
                                              lambda before, after: F.struct(before.alias("before"), after.alias("after"))),
                        lambda own, near: F.when((own["hash"] == near["before"]) | (own["hash"] == near["after"]), own["at"]))
    covered = F.flatten(F.transform(F.filter(beside, lambda at: at.isNotNull()), lambda at: F.sequence(at, at + WINDOW - 1)))
    return rows.select("doc", "place", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       F.when(F.col("windows").isNull(), 0).otherwise(F.size(F.array_distinct(covered))).cast("long").alias("n_repeat_words"))


def judge_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """Measure every text and decide whether to keep it.

    Returns one row per row of ``docs``: the id, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under
    ``LEAST_WORDS`` words or over ``MOST_REPEATED`` percent of them repeated)
    and ``kept``. A null text has no words and fails; a null language or
    source is a group of its own; an empty table gives an empty result. Other
    columns are ignored.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    values = {"word_length": F.col("word_chars") / F.col("n_words"), "symbol_share": F.col("n_symbols") / F.col("word_chars"),
              "line_share": F.col("n_dup_lines") / F.col("n_words")}
    rows = stored(measured(docs, id_col, text_col, [language, source]).withColumn("base_failed", failed))
    passed = rows.filter(~F.col("base_failed")).select("place", *(v.alias(k) for k, v in values.items()))
    groups = passed.groupBy("place").agg(F.count("*").alias("texts"), *(F.kll_sketch_agg_double(k).alias(k) for k in MEASURES))
    parents = groups.groupBy(F.col("place.group0").alias("group0")).agg(*(F.kll_merge_agg_double(k).alias(f"{k}_all") for k in MEASURES))
    own = F.col("texts") >= GROUP_TEXTS

    def fence(name: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(F.when(own, F.col(name)).otherwise(F.col(f"{name}_all")), F.lit(q)) for q in (0.25, 0.75))
        return F.struct((low - FENCE * (high - low)).alias("low"), (high + FENCE * (high - low)).alias("high")).alias(f"{name}_fence")

    fences = groups.withColumn("group0", F.col("place.group0")).join(parents, "group0").select("place", *map(fence, MEASURES))
    inside = F.lit(True)
    for name, (always, short) in MEASURES.items():
        slack = always + short / F.sqrt("n_words")
        inside &= values[name].between(F.col(f"{name}_fence.low") - slack, F.col(f"{name}_fence.high") + slack)
    judged = split_skew(rows, fences, "place", "left")
    return judged.select(F.col("doc").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         F.when(F.col("base_failed"), False).otherwise(F.coalesce(inside, F.lit(True))).alias("kept"))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_texts(spark.read.parquet(table_path(data_dir, "documents")))
