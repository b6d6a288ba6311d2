"""Group the spelling variants of a corpus: words one edit apart, led by the common one.

A word's letters form a multiset, and one edit changes that multiset in at most
two places. With the alphabet cut into three parts, two such words therefore
agree on the letters of one part. One edit also leaves two of the word's three
thirds as they were. A signature joins one part's letters with two thirds of the
word; words that share a signature are compared exactly.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.frames import text_slices, written

#: Words: runs of Latin letters, with A to Z lower-cased.
LETTERS = "a-zA-ZÀ-ÿ"
#: Words with fewer letters have too many unrelated neighbours.
LEAST_LETTERS = 7
#: Rarer words are not compared.
LEAST_COUNT = 2
#: How many times as frequent as its variant a form must be.
FORM_RATIO = 10

ALPHABET = "".join(chr(c) for c in (*range(0x61, 0x7B), *range(0xC0, 0x100)))
#: A multiset that differs in two places is equal in one of this many parts.
PARTS = 3


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """How often (``n``) each ``word`` of at least ``least_letters`` letters occurs in column ``text``.

    A NULL text has no words. Occurrences are summed per batch of texts before
    they are shuffled.
    """
    find = re.compile(f"[{LETTERS}]{{{least_letters},}}").findall

    def count(batches):
        for whole in batches:
            for batch in text_slices(whole, "text"):
                found = Counter()
                for text in batch.column("text").to_pylist():
                    # Lower-casing bytes changes A to Z only.
                    found.update(find((text or "").encode().lower().decode()))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letters_of(part: int) -> Column:
    """The word's letters of one part of the alphabet, sorted."""
    others = "".join(c for i, c in enumerate(ALPHABET) if i % PARTS != part)
    return F.array_join(F.array_sort(F.split(F.translate("word", others, ""), "")), "")


def _signatures(length: Column) -> list[Column]:
    """One signature per part of the alphabet and third of the word that an edit may touch.

    ``length`` is that of the shorter word of a pair: thirds before the edit are
    counted from the start of the word, those behind it from its end.
    """
    found = []
    for third in range(3):
        before = F.floor(length * third / 3).cast("int")
        behind = length - F.floor(length * (third + 1) / 3).cast("int")
        rest = F.concat(F.substring("word", F.lit(1), before), F.lit(" "), F.substring("word", F.length("word") - behind + 1, behind))
        found += [F.xxhash64(length, F.lit(third), F.lit(part), f"letters{part}", rest) for part in range(PARTS)]
    return found


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words that differ by one inserted, deleted or replaced letter, in both orders.

    ``words`` has one row per ``word`` with its count ``n``. Returns ``word``,
    ``n``, ``near`` and ``near_n``.
    """
    split = words.select("word", "n", *[_letters_of(k).alias(f"letters{k}") for k in range(PARTS)])
    # As the shorter or equal word of a pair, and as the longer one.
    both = F.array(
        F.struct(F.lit(False).alias("longer"), F.array(*_signatures(F.length("word"))).alias("signatures")),
        F.struct(F.lit(True).alias("longer"), F.array(*_signatures(F.length("word") - 1)).alias("signatures")),
    )
    entries = split.select("word", "n", F.inline(both)).select("word", "n", "longer", F.explode("signatures").alias("signature"))
    a, b = entries.alias("a"), entries.alias("b")
    meet = (F.col("a.signature") == F.col("b.signature")) & (F.col("a.word") < F.col("b.word")) & ~(F.col("a.longer") & F.col("b.longer"))
    pairs = a.join(b, meet & (F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1))
    pairs = pairs.select(F.struct("a.word", "a.n").alias("x"), F.struct("b.word", "b.n").alias("y")).distinct()
    ordered = pairs.select(F.inline(F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y")))))
    return ordered.select("x.word", "x.n", F.col("y.word").alias("near"), F.col("y.n").alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the last one, its ``root``.

    Every round doubles the steps taken. A form is always more frequent than
    its variant, so there are no circles and a few rounds do.
    """
    links = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "forms")
    while not links.where("moved").isEmpty():
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = links.join(onward, "root", "left")
        links = written(stepped.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "forms")
    return links.select("word", "root")


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """One row per frequent enough word of ``docs`` (``text``) with the form it is a variant of.

    ``form`` is the most frequent word one edit away (of equals the first in
    code-point order), if it is ``ratio`` times as frequent; ``root`` follows
    forms to the last one. ``n_near`` counts the words one edit away. Words
    without a form have NULL ``form`` and ``form_n`` and are their own root.
    Other columns are ignored; NULL texts and an empty table give no words.
    """
    words = written(word_counts(docs, least_letters).where(F.col("n") >= least_count), "words")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near"))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    leads = F.col("best.near_n") >= ratio * F.col("n")
    near = written(near.select("word", "n_near", F.when(leads, F.col("best.near")).alias("form"), F.when(leads, F.col("best.near_n")).alias("form_n")), "near-words")
    roots = last_forms(near.where("form is not null"))
    found = words.join(near, "word", "left").join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
