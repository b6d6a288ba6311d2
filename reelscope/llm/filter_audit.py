"""How quality filters overlap: what each removes in every order of application.

A document is removed by the first filter of an order that it fails. Documents
are first counted by the set of filters they fail. The removal step of each set
in each order is then a product of two small matrices, in which sums are replaced
by minima: failed filters against the positions that the order gives them.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.llm.frames import append_columns
from reelscope.llm.hashing import SpanHasher, utf8, words
from reelscope.sources.tables import read_table

#: What makes a document fail each filter.
FILTERS = {
    "A": "fewer than 50 words",
    "B": "less than 65 percent of its words are distinct",
    "C": "more than 5 percent of its characters are capitals A to Z",
    "D": "one of the characters #$%&*|",
    "E": "the same text as a document with a smaller id",
}
NAMES = "".join(FILTERS)
COPY = 1 << NAMES.index("E")
WEIGHTS = ["n", "good", "toxic"]
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#$%&*|")] = True


def _per_text(marked: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])[ends])


def text_failures(texts: pa.Array) -> list:
    """The filters that each text fails by itself, as bits in the order of their names, and its SHA-256."""
    data, ends = utf8(texts)
    starts, stops, rows = words(data, ends)
    hashes = SpanHasher(data)(starts, stops)
    n = np.diff(rows)
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(rows[:-1].tolist(), rows[1:].tolist())], np.int64)
    characters = _per_text((data & 0xC0) != 0x80, ends)
    fails = [n < 50, 100 * distinct < 65 * n, 100 * _per_text(_CAPITAL[data], ends) > 5 * characters, _per_text(_SYMBOL[data], ends) > 0]
    view = memoryview(data)
    digests = [hashlib.sha256(view[a:b]).digest() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
    return [pa.array(sum(f.astype(np.int32) << i for i, f in enumerate(fails)), pa.int32()), pa.array(digests, pa.binary())]


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Documents of ``docs`` (``doc_id``, ``text``, ``part``) per part and set of filters they fail.

    ``failed`` holds one bit per filter. ``n`` counts documents, ``good`` those
    that ``labels`` (``doc_id``, ``quality``, ``toxic``) mark with quality 1,
    ``toxic`` those marked toxic; repeated rows count each time. A NULL text
    counts as empty, a NULL part as the empty string. A document without an id
    is nobody's copy.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.col(part), F.lit("")).alias("part"))
    rows = append_columns(rows, "failed int, digest binary", text_failures).groupBy("doc_id", "part", "failed", "digest").agg(F.count("*").alias("n"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = rows.join(marks, "doc_id", "left").withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})

    # Equal texts are merged before anything looks at a whole group of copies.
    kinds = marked.groupBy("digest", "part", "failed", "good", "toxic").agg(
        F.sum("n").alias("n"),
        F.min("doc_id").alias("first"),
        F.min_by("n", "doc_id").alias("n_first"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("n_unknown"),
    )
    earliest = F.col("first") == F.min("first").over(Window.partitionBy("digest"))
    original = F.col("n_unknown") + F.when(earliest, F.col("n_first")).otherwise(F.lit(0))
    split = F.array(
        F.struct("failed", original.alias("n")),
        F.struct(F.col("failed").bitwiseOR(F.lit(COPY)).alias("failed"), (F.col("n") - original).alias("n")),
    )
    counts = kinds.select("part", "good", "toxic", split.alias("split")).select("part", "good", "toxic", F.inline("split")).where("n > 0")
    return counts.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), *[F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")]
    )


def removal_steps(failed: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The step (from 0) at which each order removes each set of failed filters.

    ``failed`` has a row of booleans per set, ``positions`` a row per order with
    the position of each filter. Sets without failures get the number of filters.
    """
    filters = positions.shape[1]
    cost = np.where(failed, 0, filters)
    return np.minimum((cost[:, None, :] + positions[None, :, :]).min(axis=2), filters)


def audit_counts(failed: np.ndarray, weights: np.ndarray, orders: np.ndarray) -> dict[str, np.ndarray]:
    """Per order and step: what the filter of that step removes, leaves, and finds removed already.

    ``weights`` has a row per set of ``failed`` with the columns of ``WEIGHTS``.
    """
    n_orders, filters = orders.shape
    steps = removal_steps(failed, np.argsort(orders, axis=1))
    lost = np.zeros((n_orders, filters + 1, len(WEIGHTS)), np.int64)
    np.add.at(lost, (np.arange(n_orders)[None, :], steps), np.broadcast_to(weights[:, None, :], (*steps.shape, len(WEIGHTS))))
    lost = lost[:, :filters]
    removed, n = lost[:, :, 0], weights[:, 0]
    fails = (failed * n[:, None]).sum(axis=0)
    alone = (failed * n[:, None])[failed.sum(axis=1) == 1].sum(axis=0)
    overall = np.zeros(filters, np.int64)
    np.add.at(overall, orders, removed)
    return {
        "kept": n.sum() - np.cumsum(removed, axis=1),
        "removed": removed,
        "redundant": fails[orders] - removed,
        "unique_fails": alone[orders],
        "good_lost": lost[:, :, 1],
        "toxic_lost": lost[:, :, 2],
        "shapley": overall[orders],
    }


def audit_filters(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from ``failure_counts``.

    ``removed`` counts the documents that the step's filter removes and
    ``kept`` those left after it; ``redundant`` those that fail it but were
    removed earlier; ``unique_fails`` those that fail no other filter;
    ``good_lost`` and ``toxic_lost`` the labelled ones removed here;
    ``shapley`` what the filter removes in all orders together.
    """
    orders = np.array(list(permutations(range(len(NAMES)))))
    names = pa.array(np.repeat(["".join(NAMES[i] for i in order) for order in orders.tolist()], len(NAMES)))
    steps = pa.array(np.tile(np.arange(1, len(NAMES) + 1, dtype=np.int32), len(orders)))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                sets = np.array([s["failed"] for s in row["sets"]])
                failed = (sets[:, None] >> np.arange(len(NAMES)) & 1).astype(bool)
                found = audit_counts(failed, np.array([[s[w] for w in WEIGHTS] for s in row["sets"]], np.int64), orders)
                columns = [pa.array([row["part"]] * len(names), pa.string()), names, steps, *[pa.array(v.ravel()) for v in found.values()]]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "filter_order", "step", *found])

    # A part has at most one row for each of the 32 sets of filters.
    sets = counts.groupBy("part").agg(F.collect_list(F.struct("failed", *WEIGHTS)).alias("sets"))
    figures = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return sets.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in figures))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show for every source which documents the filters remove, in all orders of application."""
    return audit_filters(failure_counts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))
