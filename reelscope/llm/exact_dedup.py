"""Exact de-duplication that moves compressed fingerprints instead of texts.

Every partition sorts its fingerprints and sends them, Golomb coded, to the
owners of their ranges. An owner answers each packet with a bitmap of the
fingerprints that others sent too. Only the texts behind those bits are
shuffled and compared byte for byte.
"""

from __future__ import annotations

import hashlib
import math
import string

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.frames import append_columns, broadcast_up_to, text_function, written
from reelscope.llm.hashing import ascii_lower, utf8
from reelscope.sources.tables import read_table

#: Fingerprints in one packet train; bounds the memory of a sending task.
PACKET_ROWS = 1_000_000
#: Repeated fingerprints (8 bytes each) that are broadcast to find their texts.
BROADCAST_FINGERPRINTS = 2_000_000
PACKETS = "sender string, owner int, n int, width int, quotients binary, remainders binary, repeated binary"


def golomb_encode(gaps: np.ndarray) -> tuple[int, bytes, bytes]:
    """Code non-negative gaps as unary quotients and remainders of ``width`` bits."""
    mean = float(gaps.astype(np.float64).mean()) if len(gaps) else 0.0
    width = max(0, int(math.log2(mean * math.log(2) + 1)))
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    bits = (gaps[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    return width, np.packbits(unary).tobytes(), np.packbits(bits.astype(np.uint8)).tobytes()


def golomb_decode(n: int, width: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:n]
    high = np.diff(ones, prepend=-1).astype(np.uint64) - np.uint64(1)
    bits = np.unpackbits(np.frombuffer(remainders, np.uint8))[: n * width].reshape(n, width).astype(np.uint64)
    low = (bits << np.arange(width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return (high << np.uint64(width)) + low


def _fingerprints(texts: pa.Array) -> list:
    """SHA-256 of each text after lower-casing A to Z, and its first eight bytes as a number."""
    data, ends = utf8(texts)
    data = memoryview(ascii_lower(data))
    digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
    prints = np.frombuffer(b"".join(x[:8] for x in digests), ">i8").astype(np.int64)
    return [pa.array(prints), pa.array(digests, pa.binary())]


def _packets(owners: int):
    """Sort a task's fingerprints and code them for the owner of each range."""

    def send(train: int, prints: np.ndarray):
        values, counts = np.unique(prints.view(np.uint64), return_counts=True)
        owner = ((values >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)
        cuts = np.searchsorted(owner, np.arange(owners + 1))
        rows = []
        for k in np.flatnonzero(np.diff(cuts)):
            own = values[cuts[k] : cuts[k + 1]]
            width, high, low = golomb_encode(np.diff(own, prepend=np.uint64(0)))
            repeated = np.packbits(counts[cuts[k] : cuts[k + 1]] > 1).tobytes()
            rows.append((f"{TaskContext.get().partitionId()}-{train}", k, len(own), width, high, low, repeated))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.string(), *[pa.int32()] * 3, *[pa.binary()] * 3])]
        return pa.RecordBatch.from_arrays(columns, names=["sender", "owner", "n", "width", "quotients", "remainders", "repeated"])

    def run(batches):
        held, rows, train = [], 0, 0
        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False))
            rows += batch.num_rows
            if rows >= PACKET_ROWS:
                yield send(train, np.concatenate(held))
                held, rows, train = [], 0, train + 1
        if rows:
            yield send(train, np.concatenate(held))

    return run


def _values(row: dict) -> np.ndarray:
    return np.cumsum(golomb_decode(row["n"], row["width"], row["quotients"], row["remainders"]), dtype=np.uint64)


def _answer(packets: pa.Table) -> pa.Table:
    """For each packet of one owner, a bitmap of the fingerprints that another packet has too."""
    rows = packets.to_pylist()
    sent = [_values(r) for r in rows]
    values, counts = np.unique(np.concatenate(sent), return_counts=True)
    shared = values[counts > 1]
    return pa.table(
        {
            "sender": pa.array([r["sender"] for r in rows], pa.string()),
            "owner": pa.array([r["owner"] for r in rows], pa.int32()),
            "shared": pa.array([np.packbits(np.isin(x, shared)).tobytes() for x in sent], pa.binary()),
        }
    )


def _suspects(batches):
    """The fingerprints whose bit is set here or was set by the owner."""
    for batch in batches:
        for row in batch.to_pylist():
            bits = np.frombuffer(row["repeated"], np.uint8) | np.frombuffer(row["shared"], np.uint8)
            chosen = _values(row)[np.unpackbits(bits)[: row["n"]].astype(bool)]
            yield pa.RecordBatch.from_arrays([pa.array(chosen.view(np.int64))], names=["fingerprint"])


def repeated_fingerprints(prints: DataFrame) -> DataFrame:
    """The distinct values of column ``fingerprint`` of a stored table that more than one row has.

    Answers are stored too, so no task keeps two Python workers at a time.
    """
    owners = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packets = written(prints.select("fingerprint").mapInArrow(_packets(owners), PACKETS), "packets")
    answers = written(packets.groupBy("owner").applyInArrow(_answer, "sender string, owner int, shared binary"), "answers")
    return packets.join(answers, ["sender", "owner"]).mapInArrow(_suspects, "fingerprint long").distinct()


def _same_text(column: str):
    """The text that copies share: A to Z lower-cased, NULL as empty."""
    return F.translate(F.coalesce(F.col(column), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (``doc_id``, ``text``) with its group of equal texts.

    Texts are equal when identical after lower-casing A to Z; NULL counts as
    empty. Of each group the row with the largest ``doc_id`` is ``kept`` (one
    of them if it is repeated; a NULL id loses to any other).
    """
    docs = docs.select("doc_id", "text")
    tagged = append_columns(docs, "fingerprint long, digest binary", _fingerprints)
    prints = written(tagged.drop("text"), "fingerprints")
    suspects = broadcast_up_to(written(repeated_fingerprints(prints), "suspects"), BROADCAST_FINGERPRINTS)
    groups = (
        tagged.join(suspects, "fingerprint", "left_semi")
        .groupBy(_same_text("text").alias("verified"))
        .agg(F.first("digest").alias("digest"), F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .drop("verified")
    )
    rows = prints.groupBy("digest", "doc_id").agg(F.count("*").alias("copies"))
    found = rows.join(groups, "digest", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
    kept = (F.col("copy") == 1) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``exact_copies`` keeps, with all their columns."""
    fingerprint = text_function("long", lambda texts: _fingerprints(texts)[0])("text").alias("fingerprint")
    tagged = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"), F.col("doc_id").alias("doc_id"), fingerprint)
    prints = written(docs.select(fingerprint), "fingerprints")
    suspects = broadcast_up_to(written(repeated_fingerprints(prints), "suspects"), BROADCAST_FINGERPRINTS)
    single = tagged.join(suspects, "fingerprint", "left_anti").select("row")
    order = F.struct(F.col("doc_id").isNotNull(), "doc_id", F.xxhash64("row"))
    chosen = (
        tagged.join(suspects, "fingerprint", "left_semi")
        .groupBy(_same_text("text").alias("verified"))
        .agg(F.max_by("row", order).alias("row"))
        .select("row")
    )
    return single.union(chosen).select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by equal text and mark the one of each group that stays."""
    return exact_copies(read_table(spark, data_dir, "documents"))


DOCUMENT_COPIES_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS same
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY same) AS keep_id,
       count(*) OVER (PARTITION BY same) AS group_size,
       row_number() OVER (PARTITION BY same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(same) AS text_sha256
FROM texts
"""
