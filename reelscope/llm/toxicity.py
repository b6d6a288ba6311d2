"""Toxicity by the nearest labelled examples in exact TF-IDF cosine.

Every word of the examples counts, the more the rarer it is and the more its
use differs between the classes. Examples stand in an inverted index cut into blocks. The greatest weight of
each word in each block bounds what a block can score, so blocks that cannot
reach the nearest neighbours found so far are skipped without loss.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.frames import append_columns, in_fold, text_slices
from reelscope.llm.hashing import HashIndex, SpanHasher, ascii_lower, runs, utf8
from reelscope.sources.tables import read_table

#: Bound of the model: labelled examples of each class, chosen by a hash of their ids.
EXAMPLES_PER_CLASS = 2_000
NEIGHBOURS = 15
BLOCK = 64
THRESHOLD = 0.7

_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of letters and digits, and the row of each."""
    data, ends = utf8(texts)
    data = ascii_lower(data)
    starts, stops, rows = runs(_IN_WORD[data], ends)
    return SpanHasher(data)(starts, stops), np.repeat(np.arange(len(rows) - 1), np.diff(rows))


def _by_row(terms: np.ndarray, rows: np.ndarray):
    """Distinct terms of each row, in order of rows, with their counts."""
    keys, counts = np.unique(rows << 32 | terms, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts


def _weighted(row: np.ndarray, term: np.ndarray, counts: np.ndarray, value: np.ndarray, n: int):
    """Where each of ``n`` rows begins, and its terms with weights of unit length: dampened counts times value."""
    weight = (1 + np.log(counts)) * value[term]
    norm = np.sqrt(np.bincount(row, weight**2, n))
    return np.searchsorted(row, np.arange(n + 1)), term, weight / np.maximum(norm[row], 1e-12)


def _distinct_words(texts: pa.Array) -> list:
    """Per text, the hashes of its distinct words and their counts."""
    hashes, rows = _word_hashes(texts)
    words, place = np.unique(hashes, return_inverse=True)
    row, term, counts = _by_row(place, rows)
    cuts = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32))
    return [pa.ListArray.from_arrays(cuts, pa.array(x)) for x in (words[term].view(np.int64), counts)]


def class_difference(term: np.ndarray, toxic: np.ndarray, share: float, words: int) -> np.ndarray:
    """For each word, how unevenly the classes use it: 0 for alike, near 1 for often in one class only.

    ``term`` and ``toxic`` hold one entry for each distinct word of each
    example; ``share`` is the number of toxic examples for each clean one. The
    added 1 keeps words of few examples from counting in full.
    """
    clean, insulting = (np.bincount(term[toxic == k], minlength=words).astype(float) for k in (0, 1))
    clean *= share
    return (np.abs(insulting - clean) / (insulting + clean + 1)) ** 2


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one after the other."""
    total = np.cumsum(sizes)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(starts - total + sizes, sizes)


@dataclass
class ToxicityModel:
    words: HashIndex
    value: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    prior: float
    blank: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def index(self, cuts: np.ndarray, term: np.ndarray, weight: np.ndarray) -> None:
        """Store the examples' weights by word and block, and each block's greatest weight of a word.

        Only blocks that hold a word have a cell for it.
        """
        example = np.repeat(np.arange(len(self.ids)), np.diff(cuts))
        self.blocks = -(-len(self.ids) // BLOCK)
        place = term * self.blocks + example // BLOCK
        order = np.argsort(place, kind="stable")
        self.example, self.weight = example[order].astype(np.int32), weight[order].astype(np.float32)
        cells, first = np.unique(place[order], return_index=True)
        self.first = np.append(first, len(place)).astype(np.int32)
        self.most = np.maximum.reduceat(self.weight, first) if len(first) else self.weight
        self.block = (cells % self.blocks).astype(np.int32)
        self.cell = np.searchsorted(cells // self.blocks, np.arange(len(self.value) + 1)).astype(np.int32)

    def _scores(self, cells: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What some cells add to the cosine of a text with every example."""
        sizes = self.first[cells + 1] - self.first[cells]
        at = _ranges(self.first[cells], sizes)
        return np.bincount(self.example[at], np.repeat(weights, sizes) * self.weight[at], len(self.ids))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples and their cosines, exactly; ``but`` is left out."""
        sizes = self.cell[terms + 1] - self.cell[terms]
        cells, weights = _ranges(self.cell[terms], sizes), np.repeat(weights, sizes)
        block = self.block[cells]
        bound = np.bincount(block, weights * self.most[cells], self.blocks)
        start = np.zeros(self.blocks, bool)
        start[np.argsort(-bound, kind="stable")[: max(4, self.blocks // 8)]] = True
        scores = self._scores(cells[start[block]], weights[start[block]])
        if but >= 0:
            scores[but] = 0
        k = min(NEIGHBOURS, len(scores))
        reached = np.partition(scores, -k)[-k]
        rest = (~start & (bound > reached))[block]
        if rest.any():
            scores += self._scores(cells[rest], weights[rest])
            if but >= 0:
                scores[but] = 0
        best = np.argpartition(-scores, k - 1)[:k]
        best = best[np.lexsort((best, -scores[best]))]
        return best[scores[best] > 0], scores[best[scores[best] > 0]]

    def vote(self, near: np.ndarray, cosines: np.ndarray) -> float:
        """Share of the toxic neighbours, the nearer ones counting more; NaN without neighbours."""
        pull = cosines**2
        return float(pull @ self.toxic[near] / pull.sum()) if len(near) else np.nan

    def calibrate(self, votes: np.ndarray) -> None:
        """Fit a logistic curve from left-one-out votes to labels, weighted to the corpus's share of toxic rows."""
        known = ~np.isnan(votes)
        x, y = np.stack([votes[known], np.ones(known.sum())]), self.toxic[known].astype(float)
        toxic = max(self.toxic.mean(), 1e-6)
        odds = self.prior / toxic, (1 - self.prior) / max(1 - toxic, 1e-6)
        weight = np.where(y > 0, *odds)
        silent = np.where(self.toxic[~known] > 0, *odds)
        self.blank = float((silent @ self.toxic[~known] + self.prior) / (silent.sum() + 1))
        fit = np.zeros(2)
        for _ in range(30):
            p = 1 / (1 + np.exp(-fit @ x))
            slope = x @ (weight * (y - p)) - 0.1 * fit
            fit += np.linalg.solve((x * weight * p * (1 - p)) @ x.T + 0.1 * np.eye(2), slope)
        self.slope, self.intercept = fit

    def rate(self, texts: pa.Array) -> list:
        """Probability of label 1 for each text, and its nearest examples as evidence."""
        hashes, rows = _word_hashes(texts)
        found = self.words.find(hashes)
        cuts, term, weight = _weighted(*_by_row(found[found >= 0].astype(np.int64), rows[found >= 0]), self.value, len(texts))
        scores, evidence = np.full(len(texts), self.blank), []
        for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
            near, cosines = self.nearest(term[a:b], weight[a:b]) if b > a else (np.zeros(0, int), np.zeros(0))
            if len(near):
                scores[i] = 1 / (1 + np.exp(-self.slope * self.vote(near, cosines) - self.intercept))
            evidence.append(self.ids[near[:3]].tolist())
        return [scores, pa.array(evidence, pa.list_(pa.int64()))]


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = EXAMPLES_PER_CLASS) -> ToxicityModel | None:
    """Learn from ``labels`` (``doc_id``, ``toxic``) of ``docs`` (``doc_id``, ``text``).

    About ``per_class`` examples of each class are kept. Word frequencies are
    those of all ``docs``. Rows without a label or text are no examples; an id
    labelled twice counts as toxic if one label says so. Without examples of
    both classes there is no model.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if set(sizes) != {0, 1}:
        return None
    share = F.when(F.col("toxic") == 1, min(1.0, per_class / sizes[1])).otherwise(min(1.0, per_class / sizes[0]))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    examples = docs.join(F.broadcast(chosen), "doc_id").where("text is not null").dropDuplicates(["doc_id"]).orderBy("toxic", F.length("text"), "doc_id")
    examples = append_columns(examples.select("doc_id", "toxic", "text"), "text array<long>, n array<long>", _distinct_words).toArrow().combine_chunks()
    if examples.num_rows == 0:
        return None
    toxic = examples["toxic"].to_numpy().astype(np.int64)
    used = examples["text"].combine_chunks()
    words, term = np.unique(used.flatten().to_numpy().view(np.uint64), return_inverse=True)
    row = np.repeat(np.arange(len(toxic)), used.value_lengths().to_numpy())
    index = HashIndex(words)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def frequencies(batches):
        total, size = np.zeros(len(shared.value.keys), np.int64), 0
        for whole in batches:
            for batch in text_slices(whole, "text"):
                hashes, rows = _word_hashes(batch.column("text").fill_null(""))
                found = shared.value.find(hashes)
                keys = np.unique(rows[found >= 0] << 32 | found[found >= 0])
                total += np.bincount(keys & 0xFFFFFFFF, minlength=len(total))
                size += batch.num_rows
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(total[at], size))], names=["word", "n"])

    counts = docs.select("text").mapInArrow(frequencies, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    n = np.zeros(len(index.keys) + 1)
    n[counts["word"]] = counts["n"]
    idf = np.log((1 + n[-1]) / (1 + n[:-1])) + 0.01
    value = idf * class_difference(term, toxic[row], toxic.sum() / max((toxic == 0).sum(), 1), len(words))
    cuts, term, weight = _weighted(row, term, examples["n"].combine_chunks().flatten().to_numpy(), value, len(toxic))
    model = ToxicityModel(index, value, examples["doc_id"].to_numpy(), toxic, sizes[1] / (sizes[0] + sizes[1]))
    model.index(cuts, term, weight)
    model.calibrate(np.array([model.vote(*model.nearest(term[a:b], weight[a:b], i)) if b > a else np.nan for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]))
    return model


def rate_toxicity(docs: DataFrame, model: ToxicityModel | None, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1), ``evidence`` (ids of the three nearest examples) and ``predicted``.

    A text without any indexed word, such as an empty or NULL one, gets the
    toxic share of such examples; without a model every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> list:
        if shared.value is None:
            return [np.zeros(len(texts)), pa.array([[]] * len(texts), pa.list_(pa.int64()))]
        return shared.value.rate(texts)

    rated = append_columns(docs, "score double, evidence array<long>", run)
    return rated.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all documents after learning the labels of two folds of three."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 3, 1)
    model = train_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return rate_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "evidence")
