"""Language identification by known words, with character n-grams for unseen ones."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.frames import append_columns, in_fold, most_frequent, text_function, text_slices, written
from reelscope.llm.hashing import HashIndex, SpanHasher, runs, utf8
from reelscope.sources.tables import read_table

#: Texts without a letter have no language.
UNDETERMINED = "und"
MAX_GRAM = 5
#: Bounds of the model: documents learned from, per language, and entries kept (most frequent first).
TRAINING_DOCS = 8_000
MODEL_ENTRIES = 400_000


@lru_cache(1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point, whether it is a letter, and its lower case if that is one character."""
    points = range(0x110000)
    letter = np.fromiter((chr(i).isalpha() for i in points), bool, len(points))
    lower = np.arange(len(points), dtype=np.uint32)
    for i in np.flatnonzero(letter):
        small = chr(i).lower()
        if len(small) == 1:
            lower[i] = ord(small)
    return letter, lower


def _letter_runs(texts: pa.Array):
    """Lower-cased characters with a blank on both sides of every word, and the words' places by text."""
    data, ends = utf8(texts)
    letter, lower = _characters()
    chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    bounds = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[ends]
    starts, stops, rows = runs(letter[chars], bounds)
    lengths = stops - starts + 2
    out_stops = np.cumsum(lengths)
    out_starts = out_stops - lengths
    source = np.arange(int(lengths.sum())) + np.repeat(starts - 1 - out_starts, lengths)
    padded = lower[chars[np.clip(source, 0, max(len(chars) - 1, 0))]] if len(chars) else np.zeros(0, np.uint32)
    padded[out_starts] = padded[out_stops - 1] = 32
    return padded, out_starts, out_stops, rows


def _grams(starts: np.ndarray, stops: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every n-gram inside the words, and the number of n-grams of each word."""
    counts = np.maximum(stops - starts - n + 1, 0)
    first = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - first, counts), counts


@dataclass
class LanguageModel:
    """Log frequencies per language of words and of n-grams, both found by hash."""

    languages: list[str]
    index: HashIndex
    log_frequency: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The most likely language of each text and its probability.

        A known word adds its log frequency in each language. An unseen word
        adds the mean over its known n-grams of the greatest length at which
        it has any. Ties go to the language that sorts first.
        """
        chars, starts, stops, rows = _letter_runs(texts)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        hasher = SpanHasher(chars)
        found = self.index.find(hasher(starts, stops))
        score = np.where((found >= 0)[:, None], self.log_frequency[found], np.float32(0)) if len(found) else np.zeros((0, len(self.languages)), np.float32)
        left = np.flatnonzero(found < 0)
        for n in range(MAX_GRAM, 0, -1):
            at, counts = _grams(starts[left], stops[left], n)
            known = self.index.find(hasher(at, at + n) ^ np.uint64(n))
            word = np.repeat(np.arange(len(left)), counts)[known >= 0]
            known = known[known >= 0]
            hits = np.bincount(word, minlength=len(left))
            for k in range(len(self.languages)):
                total = np.bincount(word, self.log_frequency[known, k], len(left))
                score[left, k] = total / np.maximum(hits, 1)
            left = left[hits == 0]
        sums = np.zeros((len(score) + 1, len(self.languages)))
        np.cumsum(score, axis=0, out=sums[1:])
        total = sums[rows[1:]] - sums[rows[:-1]]
        best = total.argmax(axis=1)
        share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        empty = rows[1:] == rows[:-1]
        names = [UNDETERMINED if e else self.languages[b] for e, b in zip(empty, best)]
        return names, np.where(empty, 0.0, share)


def _counted(batches):
    """Count words and n-grams of labelled texts by hash."""
    for whole in batches:
        for batch in text_slices(whole, "text"):
            langs = batch.column("lang").to_pylist()
            for lang in sorted(set(langs)):
                chosen = batch.column("text").filter(pa.array([x == lang for x in langs])).fill_null("")
                chars, starts, stops, _ = _letter_runs(chosen)
                hasher = SpanHasher(chars)
                hashes = [hasher(starts, stops)]
                for n in range(1, MAX_GRAM + 1):
                    at, _ = _grams(starts, stops, n)
                    hashes.append(hasher(at, at + n) ^ np.uint64(n))
                for kind, values in enumerate(hashes):
                    keys, counts = np.unique(values, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array([lang] * len(keys), pa.string()), pa.array(counts.astype(np.int64))],
                        names=["kind", "hash", "lang", "n"],
                    )


def train_language_model(
    labelled: DataFrame, training_docs: int = TRAINING_DOCS, entries: int = MODEL_ENTRIES
) -> LanguageModel:
    """Learn from columns ``doc_id``, ``text`` and ``lang``; rows without ``lang`` are left out.

    At most about ``training_docs`` documents of each language are read,
    chosen by a hash of their ids, and the ``entries`` most frequent words
    and n-grams are kept. Without labelled rows the model knows no language.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and doc_id is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], HashIndex(np.zeros(0, np.uint64)), np.zeros((0, 0), np.float32))
    shares = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, training_docs / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(draw < shares[F.col("lang")]).select("lang", "text")
    counts = sample.mapInArrow(_counted, "kind int, hash long, lang string, n long")
    counts = counts.groupBy("kind", "hash", "lang").agg(F.sum("n").alias("n"))
    by_hash = counts.groupBy("kind", "hash").agg(F.collect_list(F.struct("lang", "n")).alias("by_lang"), F.sum("n").alias("total"))
    top = most_frequent(written(by_hash.where("total > 1"), "grams"), "total", entries)
    table = top.select("kind", "hash", F.explode("by_lang").alias("x")).select("kind", "hash", "x.lang", "x.n").toArrow().to_pandas()
    languages = sorted(sizes)
    hashes, place = np.unique(table["hash"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    n = np.zeros((len(hashes), len(languages)))
    n[place, table["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy(np.int64)] = table["n"]
    kind = np.zeros(len(hashes), np.int64)
    kind[place] = table["kind"]
    totals = np.zeros((MAX_GRAM + 1, len(languages)))
    np.add.at(totals, kind, n)
    frequency = (n + 0.5) / (totals[kind] + 0.5 * np.bincount(kind, minlength=MAX_GRAM + 1)[kind][:, None] + 1)
    return LanguageModel(languages, HashIndex(hashes), np.log(frequency).astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), read from the whole text alone.

    A text that is NULL or has no letter gets ``und`` and 0. Columns of these
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return append_columns(docs, "lang_pred string, score double", lambda texts: shared.value.classify(texts), text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language after learning from two folds of three.

    ``held_out`` marks the documents of the third fold, which test the model.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_fold("doc_id", 3, 1)
    model = train_language_model(docs.where(~held_out))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def with_known_language(docs: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """Keep documents whose language the model recognises, with their columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def known(texts: pa.Array) -> pa.Array:
        languages, scores = shared.value.classify(texts)
        return pa.array((np.array(languages, object) != UNDETERMINED) & (scores >= least_score), pa.bool_())

    return docs.where(text_function("boolean", known)("text"))
