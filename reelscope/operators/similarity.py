"""Audience overlap between items as a blocked sparse matrix product.

Counting viewers shared by every pair of shows is the product of the
show-by-viewer incidence matrix with its transpose. A self-join on viewer
would emit every pair of shows a viewer watched inside one task, which a
very active viewer turns into a hot spot. Here the matrix is cut into
blocks: shows into ``item_blocks`` by hash and viewers into ``user_blocks``
by hash. The task for (show block a, show block b, viewer block u) builds
two small 0/1 matrices and multiplies them with numpy; partial counts are
then summed over viewer blocks. A busy viewer contributes one row per show
block pair and is spread over all of them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Target block sizes: a task multiplies at most ITEMS x USERS by USERS x ITEMS.
ITEMS_PER_BLOCK = 1024
USERS_PER_BLOCK = 8192


def _block_product(pdf: pd.DataFrame) -> pd.DataFrame:
    left = pdf[pdf["_side"] == 0]
    right = pdf[pdf["_side"] == 1]
    if left.empty or right.empty:
        return pd.DataFrame({"item_a": [], "item_b": [], "shared": []})
    users = pd.Index(pd.unique(pdf["user"]))
    la = pd.Index(pd.unique(left["item"]))
    rb = pd.Index(pd.unique(right["item"]))
    ml = np.zeros((len(la), len(users)), dtype=np.float32)
    mr = np.zeros((len(rb), len(users)), dtype=np.float32)
    ml[la.get_indexer(left["item"]), users.get_indexer(left["user"])] = 1.0
    mr[rb.get_indexer(right["item"]), users.get_indexer(right["user"])] = 1.0
    counts = ml @ mr.T
    i, j = np.nonzero(counts)
    out = pd.DataFrame({"item_a": la[i].astype(str), "item_b": rb[j].astype(str), "shared": counts[i, j].astype("int64")})
    return out[out["item_a"] != out["item_b"]]


def shared_audience(pairs: DataFrame, user: str, item: str) -> DataFrame:
    """(item_a, item_b, shared) for every ordered pair of distinct items with shared > 0."""
    distinct = pairs.select(F.col(user).alias("user"), F.col(item).alias("item")).where(
        F.col("user").isNotNull() & F.col("item").isNotNull()
    ).distinct()
    sizes = distinct.agg(F.count_distinct("item").alias("i"), F.count_distinct("user").alias("u")).first()
    nb = max(1, math.ceil((sizes["i"] or 0) / ITEMS_PER_BLOCK))
    nu = max(1, math.ceil((sizes["u"] or 0) / USERS_PER_BLOCK))
    blocked = distinct.withColumns(
        {"_ib": F.pmod(F.xxhash64("item"), F.lit(nb)), "_ub": F.pmod(F.xxhash64("user"), F.lit(nu))}
    )
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(nb - 1).cast("long")))
    as_left = blocked.select("user", "item", F.col("_ib").alias("_a"), others.alias("_b"), "_ub", F.lit(0).alias("_side"))
    as_right = blocked.select("user", "item", others.alias("_a"), F.col("_ib").alias("_b"), "_ub", F.lit(1).alias("_side"))
    schema = T.StructType(
        [T.StructField("item_a", T.StringType()), T.StructField("item_b", T.StringType()), T.StructField("shared", T.LongType())]
    )
    partial = as_left.unionByName(as_right).groupBy("_a", "_b", "_ub").applyInPandas(_block_product, schema)
    return partial.groupBy("item_a", "item_b").agg(F.sum("shared").alias("shared"))


def top_jaccard(pairs: DataFrame, user: str, item: str, k: int = 5) -> DataFrame:
    """For every item, the ``k`` items with the highest Jaccard similarity of audiences."""
    shared = shared_audience(pairs, user, item)
    sizes = (
        pairs.where(F.col(user).isNotNull() & F.col(item).isNotNull())
        .groupBy(F.col(item).alias("_item"))
        .agg(F.count_distinct(user).alias("_n"))
    )
    with_sizes = shared.join(sizes.withColumnsRenamed({"_item": "item_a", "_n": "_na"}), "item_a").join(
        sizes.withColumnsRenamed({"_item": "item_b", "_n": "_nb"}), "item_b"
    )
    scored = with_sizes.withColumn(
        "jaccard", F.col("shared").cast("double") / (F.col("_na") + F.col("_nb") - F.col("shared")).cast("double")
    )
    w = Window.partitionBy("item_a").orderBy(F.desc("jaccard"), F.asc("item_b"))
    return (
        scored.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("item_a", "rank", "item_b", "jaccard", "shared")
    )
