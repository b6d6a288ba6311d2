"""Quality rules: structural measures and a language likelihood ratio.

Words and word pairs are hashed into a fixed number of buckets. Two
multinomials are counted over them: one from documents of clean structure, the
trusted target, and one from the whole corpus. A document's score is the mean
log ratio of the two over its words and pairs. Everything is a column expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.frames import written
from reelscope.llm.words import has_word, words_of
from reelscope.sources.tables import read_table

BUCKETS = 10_000
LEAST_WORDS = 50
#: Documents whose mean log ratio per n-gram is below this are dropped.
LEAST_SCORE = -0.05


def _shifted(array: str, by: int) -> Column:
    return F.slice(array, by + 1, F.greatest(F.size(array) - by, F.lit(0)))


def _windows(hashes: str) -> Column:
    """A hash of every three words in a row."""
    pairs = F.zip_with(_shifted(hashes, 0), _shifted(hashes, 1), lambda a, b: F.xxhash64(a, b))
    triples = F.zip_with(pairs, _shifted(hashes, 2), lambda a, b: F.xxhash64(a, b))
    return F.slice(triples, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))


def _covered(windows: str) -> Column:
    """Words inside windows that occur more than once, given the window hashes in text order.

    Sorted by hash, equal windows are neighbours. Sorted by place again, each
    of them covers three words, or fewer if the next one starts earlier.
    """
    placed = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
    after = F.concat(F.slice(placed, 2, F.size(windows)), F.array(F.lit(None).cast("struct<x:bigint,i:int>")))
    pairs = F.array_compact(F.zip_with(placed, after, lambda a, b: F.when(a["x"] == b["x"], F.array(a["i"], b["i"]))))
    places = F.array_distinct(F.flatten(pairs))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        F.sort_array(places),
        start,
        lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(i - s["last"], F.lit(3))).alias("n")),
        lambda s: s["n"],
    )


def with_structure(docs: DataFrame) -> DataFrame:
    """Add the structural measures of each text, ``base_failed`` and its words' ``buckets``.

    A NULL text has no words. Measures: ``n_words``; ``word_chars``, code
    points in words; ``n_symbols``, of ``# * $ % & | < >``; ``n_dup_lines``,
    lines with a word that repeat an earlier line; ``n_repeat_words``, words in
    three-word windows that occur twice or more.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = docs.withColumn("words", words_of(F.col("text"))).withColumn("lines", F.filter(F.split(text, "\n"), has_word))
    hashed = lines.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    windows = hashed.withColumn("windows", _windows("hashes"))
    repeats = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _covered("windows")).otherwise(F.lit(0))
    measured = windows.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "n_repeat_words": repeats.cast("long"),
        }
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    buckets = F.transform("hashes", lambda h: F.pmod(h, F.lit(BUCKETS)).cast("short"))
    return measured.withColumns({"base_failed": failed, "buckets": buckets}).drop("words", "lines", "hashes", "windows")


def _grams(buckets: str) -> Column:
    """The buckets of a text's words, then those of its word pairs."""
    pairs = F.zip_with(_shifted(buckets, 0), _shifted(buckets, 1), lambda a, b: F.pmod(F.hash(a, b), F.lit(BUCKETS)).cast("short"))
    return F.concat(F.col(buckets), F.slice(pairs, 1, F.greatest(F.size(buckets) - 1, F.lit(0))))


def bucket_log_ratios(measured: DataFrame) -> list[float]:
    """Log ratio of each bucket's share in trusted documents to its share in all.

    Trusted documents pass the base rules and have no symbols and no repeated
    lines. Both shares are smoothed by one. The list has ``BUCKETS`` entries
    whatever the size of the corpus.
    """
    trusted = ~F.col("base_failed") & (F.col("n_symbols") == 0) & (F.col("n_dup_lines") == 0)
    grams = measured.select(trusted.alias("trusted"), F.explode(_grams("buckets")).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("n"), F.count_if("trusted").alias("target")).collect()
    raw, target = [1] * BUCKETS, [1] * BUCKETS
    for row in counts:
        raw[row["bucket"]] += row["n"]
        target[row["bucket"]] += row["target"]
    shift = math.log(sum(raw) / sum(target))
    return [math.log(t / r) + shift for t, r in zip(target, raw)]


def rate_quality(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Measure and rate every row of ``docs`` (``doc_id``, ``text``).

    ``kept`` is false for documents that fail the base rules and for those
    whose ``score``, the mean log ratio over words and word pairs, is below
    ``least_score``. Documents without words score 0.
    """
    measured = written(with_structure(docs.select("doc_id", "text")).drop("text"), "quality")
    ratios = bucket_log_ratios(measured)
    table = F.split(F.lit(",".join(f"{x:.6g}" for x in ratios)), ",").cast("array<double>")
    total = F.aggregate(_grams("buckets"), F.lit(0.0), lambda s, b: s + F.get(table, b))
    scored = measured.withColumn("score", F.when(F.col("n_words") > 0, total / (2 * F.col("n_words") - 1)).otherwise(0.0))
    kept = ~F.col("base_failed") & (F.col("score") >= least_score)
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every document by structure and by likeness to the clean part of the corpus."""
    return rate_quality(read_table(spark, data_dir, "documents"))
