"""Score texts by prediction by partial matching over bytes, beside a word baseline.

The model is a trie of byte contexts up to five bytes long. A byte is predicted
in the longest known context; if it is new there, the model pays for an escape
(as likely as the context has had different bytes) and tries a context one byte
shorter, leaving out all bytes that the longer one already ruled out.

All counts of the training text take part, as a partitioned table. Tasks hold
the costs of the most frequent windows; those of all others are joined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.frames import append_columns, in_fold, most_frequent, text_slices, written
from reelscope.llm.hashing import HashIndex, SpanHasher, ascii_lower, mix, utf8, words
from reelscope.sources.tables import read_table

#: Longest context in bytes.
ORDER = 5
#: Byte that no UTF-8 text holds; stands before and after every text.
EDGE = 255
#: Bounds of what every task that scores texts holds, most frequent first. All others are joined.
FREQUENT_WINDOWS = 1_000_000
FREQUENT_WORDS = 300_000
#: The model is dealt out by so many bytes before the predicted one. Shorter contexts go to every
#: task: their number is bounded by the byte values, not by the corpus.
DEALT_BY = 3
GRAM, WORD, END = 0, 1, 2


def _windows(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every byte and the end of every text, it and the ``ORDER`` bytes before it as one number."""
    rows = len(ends) - 1
    size = len(data) + rows * (ORDER + 1)
    padded = np.full(size, EDGE, np.uint64)
    lengths = np.diff(ends)
    starts = ends[:-1] + np.arange(rows) * (ORDER + 1) + ORDER
    padded[np.arange(len(data)) + np.repeat(starts - ends[:-1], lengths)] = data
    value = np.zeros(size, np.uint64)
    for back in range(ORDER + 1):
        value[back:] |= padded[: size - back] << np.uint64(8 * back)
    predicted = np.ones(size, bool)
    predicted[(starts[:, None] - np.arange(1, ORDER + 1)).ravel()] = False
    return value[predicted], ends + np.arange(rows + 1)


def _counted(batches):
    """Count windows, words and texts of each slice."""
    for whole in batches:
        for batch in text_slices(whole, "text"):
            data, ends = utf8(batch.column("text").fill_null(""))
            data = ascii_lower(data)
            starts, stops, _ = words(data, ends)
            for kind, values in ((GRAM, _windows(data, ends)[0]), (WORD, SpanHasher(data)(starts, stops)), (END, np.zeros(len(ends) - 1, np.uint64))):
                keys, n = np.unique(values, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(n)], names=["kind", "key", "n"])


def _key(length: int, value: np.ndarray) -> np.ndarray:
    return mix(value & np.uint64((1 << 8 * length) - 1) | np.uint64(length + 1 << 48))


@dataclass
class ContextTrie:
    """Costs of bytes and escapes in every context, found by hash."""

    grams: HashIndex
    log_count: np.ndarray
    contexts: HashIndex
    #: Per context: log of total and escape when it is tried first, and of its
    #: next shorter context's total and escape once this one's bytes are left out.
    total: np.ndarray
    escape: np.ndarray
    next_total: np.ndarray
    next_escape: np.ndarray
    unseen: float

    @classmethod
    def build(cls, length: np.ndarray, value: np.ndarray, count: np.ndarray) -> ContextTrie:
        """From the counts of byte strings of one to ``ORDER + 1`` bytes, each with all its suffixes."""
        grams = HashIndex(_key_each(length, value))
        above, place = np.unique(_key_each(length - 1, value >> np.uint64(8)), return_inverse=True)
        contexts, size = HashIndex(above), len(above)
        n, kinds = np.bincount(place, count, size), np.bincount(place, minlength=size).astype(float)
        longer = np.flatnonzero(length > 1)
        suffix = grams.find(_key_each(length[longer] - 1, value[longer]))
        ruled_out = np.bincount(place[longer], count[suffix], size)
        shorter = np.full(size, -1)
        shorter[place[longer]] = place[suffix]
        left_n, left_kinds = n[shorter] - ruled_out, kinds[shorter] - kinds
        with np.errstate(divide="ignore", invalid="ignore"):
            next_escape = np.where(left_kinds > 0, np.log10(left_kinds / (left_n + left_kinds)), 0.0)
            next_total = np.log10(np.maximum(left_n + left_kinds, 1))
        root = int((length == 1).sum())
        return cls(grams, np.log10(count), contexts, np.log10(n + kinds), np.log10(kinds / (n + kinds)), next_total, next_escape, -np.log10(max(256 - root, 1)))

    def log10_probability(self, windows: np.ndarray) -> np.ndarray:
        """Of the last byte of each window, given the bytes before it."""
        out = np.zeros(len(windows))
        if not len(self.log_count):
            return out + self.unseen
        at, before = np.arange(len(windows)), np.full(len(windows), -1)
        for order in range(ORDER, -1, -1):
            here = windows[at]
            gram = self.grams.find(_key(order + 1, here))
            hit, tried = gram >= 0, before >= 0
            context = np.full(len(at), -1)
            need = ~hit | ~tried
            context[need] = self.contexts.find(_key(order, here[need] >> np.uint64(8)))
            total = np.where(tried, self.next_total[before], self.total[context])
            out[at[hit]] += self.log_count[gram[hit]] - total[hit]
            missed = ~hit & (context >= 0)
            out[at[missed]] += np.where(tried, self.next_escape[before], self.escape[context])[missed]
            at, before = at[~hit], np.where(context >= 0, context, before)[~hit]
            if not len(at):
                break
        out[at] += self.unseen
        return out


def _key_each(length: np.ndarray, value: np.ndarray) -> np.ndarray:
    mask = (np.uint64(1) << (np.uint64(8) * length.astype(np.uint64))) - np.uint64(1)
    return mix(value & mask | (length + 1).astype(np.uint64) << np.uint64(48))


def _short_strings(windows: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Length, value and count of all byte strings of up to ``DEALT_BY`` bytes in the windows."""
    ends = windows.groupBy(F.col("key").bitwiseAND((1 << 8 * DEALT_BY) - 1).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    return _suffixes(ends["key"].to_numpy().view(np.uint64), ends["n"].to_numpy(), range(1, DEALT_BY + 1))


def _suffixes(values: np.ndarray, count: np.ndarray, lengths: range) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = []
    for length in lengths:
        ends, place = np.unique(values & np.uint64((1 << 8 * length) - 1), return_inverse=True)
        found.append((np.full(len(ends), length), ends, np.bincount(place, count, len(ends))))
    return tuple(np.concatenate(x) for x in zip(*found))


def window_costs(counts: DataFrame, asked: DataFrame) -> DataFrame:
    """Log10 probability ``cost`` of the last byte of each window ``key`` of ``asked``.

    ``counts`` has every window of the training text (``key``, ``n``). Windows
    that share the last ``DEALT_BY`` bytes of context meet in one task, which so
    has all that follows their longer contexts.
    """
    short = counts.sparkSession.sparkContext.broadcast(_short_strings(counts))

    def costs(batches):
        rows = pa.Table.from_batches(batches, pa.schema([("key", pa.int64()), ("n", pa.int64())]))
        keys, n = rows["key"].to_numpy().view(np.uint64), rows["n"].to_numpy()
        wanted = keys[n == 0]
        if len(wanted):
            long = _suffixes(keys[n > 0], n[n > 0], range(DEALT_BY + 1, ORDER + 2))
            trie = ContextTrie.build(*(np.concatenate(x) for x in zip(short.value, long)))
            yield pa.RecordBatch.from_arrays([pa.array(wanted.view(np.int64)), pa.array(trie.log10_probability(wanted))], names=["key", "cost"])

    both = counts.select("key", "n").unionByName(asked.select("key", F.lit(0).cast("long").alias("n")))
    context = F.shiftright("key", 8).bitwiseAND((1 << 8 * DEALT_BY) - 1)
    return both.repartition(context).mapInArrow(costs, "key long, cost double")


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) with models of ``training`` (``text``).

    A to Z are lower-cased; NULL counts as empty. ``score`` is the log10
    probability of the text's bytes and its end. ``base_score`` is that of its
    words and one end token by add-one smoothed counts, ``n_known`` the tokens
    seen in training, ``train_tokens`` their total. Both models cover all
    training texts: frequent windows and words are looked up in the task, the
    others joined.
    """
    spark = docs.sparkSession
    counts = training.select("text").mapInArrow(_counted, "kind int, key long, n long")
    counts = written(counts.groupBy("kind", "key").agg(F.sum("n").alias("n")), "counts")
    grams = counts.where(F.col("kind") == GRAM).select("key", "n")
    usual = window_costs(grams, most_frequent(grams, "n", FREQUENT_WINDOWS)).toArrow()
    vocabulary = counts.where(F.col("kind") == WORD).select("key", "n")
    size = counts.where(F.col("kind") != GRAM).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("types")).first()
    texts = counts.where(F.col("kind") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = most_frequent(vocabulary, "n", FREQUENT_WORDS).toArrow().to_pandas()
    usual = HashIndex(mix(usual["key"].to_numpy().view(np.uint64))), usual["cost"].to_numpy()
    shared = spark.sparkContext.broadcast((*usual, HashIndex(frequent["key"].to_numpy(np.int64).view(np.uint64)), np.log10(frequent["n"].to_numpy(np.float64) + 1)))

    def score(column: pa.Array) -> list:
        usual, cost, known, log_count = shared.value
        data, ends = utf8(column)
        data = ascii_lower(data)
        windows, bounds = _windows(data, ends)
        found = usual.find(mix(windows))
        missed = found < 0
        sums, misses = np.zeros(len(found) + 1), np.concatenate([[0], np.cumsum(missed)])
        if len(cost):
            np.cumsum(np.where(missed, 0.0, cost[found]), out=sums[1:])
        unusual = pa.ListArray.from_arrays(pa.array(misses[bounds], pa.int32()), pa.array(windows[missed].view(np.int64)))
        starts, stops, rows = words(data, ends)
        hashes = SpanHasher(data)(starts, stops)
        found = known.find(hashes)
        hit = found >= 0
        logs, hits = np.zeros(len(found) + 1), np.concatenate([[0], np.cumsum(hit)])
        if len(log_count):
            np.cumsum(np.where(hit, log_count[found], 0.0), out=logs[1:])
        rare = pa.ListArray.from_arrays(pa.array(rows - hits[rows], pa.int32()), pa.array(hashes[~hit].view(np.int64)))
        return [sums[bounds[1:]] - sums[bounds[:-1]], np.diff(rows).astype(np.int64) + 1, np.diff(hits[rows]), np.diff(logs[rows]), rare, unusual]

    scored = append_columns(docs.select("doc_id", "text"), "usual_score double, n_tokens long, hits long, logs double, rare array<long>, unusual array<long>", score)
    scored = written(scored.drop("text").withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("rare").alias("key")).join(vocabulary, "key")
    unusual = scored.select("row", F.explode("unusual").alias("key"))
    unusual = unusual.join(window_costs(grams, unusual.select("key").distinct()), "key")
    joined = rare.select("row", F.lit(1).alias("hit"), F.log10(F.col("n") + 1).alias("log"), F.lit(0.0).alias("cost"))
    joined = joined.unionByName(unusual.select("row", F.lit(0).alias("hit"), F.lit(0.0).alias("log"), "cost"))
    joined = joined.groupBy("row").agg(F.sum("hit").alias("rare_hits"), F.sum("log").alias("rare_logs"), F.sum("cost").alias("unusual_score"))
    base = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + F.log10(F.lit(texts + 1.0)) - F.col("n_tokens") * F.log10(F.lit(float(size["tokens"] + size["types"] + 1)))
    return scored.join(joined, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("hits") + F.coalesce("rare_hits", F.lit(0)) + (1 if texts else 0)).alias("n_known"),
        F.lit(size["tokens"]).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("usual_score") + F.coalesce("unusual_score", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents after learning from six folds of seven."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = score_texts(docs, docs.where(~in_fold("doc_id", 7, 2)))
    return found.withColumn("held_out", in_fold("doc_id", 7, 2))
