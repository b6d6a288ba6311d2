"""Iterative graph jobs on DataFrames: PageRank and label propagation.

Each iteration is a join of the current values with the edge list and an
aggregation by target node, so work per iteration is spread by node. Lineage
is cut with ``checkpoint()`` every few iterations (in the folder named by
``spark.checkpoint.dir``), which keeps plans short and lets a lost executor
recompute from the last checkpoint rather than from the first iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.config import ensure_checkpoint_dir
from reelscope.operators.joins import BROADCAST_ROW_LIMIT

CHECKPOINT_EVERY = 10



def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 300,
) -> DataFrame:
    """PageRank of a weighted directed graph given as (src, dst, weight).

    Nodes are those on any edge. A node without out-edges spreads its rank
    evenly over all nodes. Iterates until the L1 change is below ``tol``
    (the remaining error is then below about 6 x ``tol``); returns
    (node, pagerank) with ranks summing to 1.

    Every node also links to itself with weight 0, so one join of the
    ranks with the links and one aggregation by target give each node both
    its incoming rank and its previous rank. An iteration is then a single
    job, whose result is persisted and summarised into two numbers for the
    driver: the change from the previous ranks and the rank mass on dangling
    nodes, which the next iteration spreads. Lineage is cut with
    ``checkpoint()`` every few iterations.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    # The edge list is usually the end of a long job; it is computed once.
    edges = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")).checkpoint()
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    nodes = (
        edges.select(F.col("src").alias("node"))
        .union(edges.select(F.col("dst").alias("node")))
        .distinct()
        .join(out_weight.select(F.col("src").alias("node"), F.lit(False).alias("dangling")), "node", "left")
        .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling"))
        .checkpoint()
    )
    links = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"), F.lit(False).alias("self"))
        .unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"), F.lit(True).alias("self")))
        .checkpoint()
    )
    stats = nodes.agg(F.count(F.lit(1)).alias("n"), F.count_if("dangling").alias("d")).first()
    n = stats["n"]
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("pagerank"))
    ranks = nodes.withColumn("pagerank", F.lit(1.0 / n)).checkpoint()
    dangling_mass = stats["d"] / n
    base = (1.0 - damping) / n
    # The node count is known; below the broadcast limit the rank vector is
    # sent to every task, leaving one shuffle (the sum by target) per iteration.
    small = n <= BROADCAST_ROW_LIMIT
    previous = None
    for i in range(1, max_iter + 1):
        side = ranks.select(F.col("node").alias("src"), "pagerank", "dangling")
        gathered = (
            links.join(F.broadcast(side) if small else side, "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(
                F.sum(F.col("p") * F.col("pagerank")).alias("_in"),
                F.max(F.when(F.col("self"), F.col("pagerank"))).alias("_old"),
                F.max(F.when(F.col("self"), F.col("dangling"))).alias("dangling"),
            )
        )
        new = gathered.select(
            "node",
            "dangling",
            (F.lit(base) + F.lit(damping) * F.col("_in") + F.lit(damping * dangling_mass / n)).alias("pagerank"),
            "_old",
        )
        new = new.checkpoint() if i % CHECKPOINT_EVERY == 0 else new.persist()
        summary = new.agg(
            F.sum(F.abs(F.col("pagerank") - F.col("_old"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("pagerank")).otherwise(F.lit(0.0))).alias("dangling"),
        ).first()
        if previous is not None:
            previous.unpersist()
        previous = new
        ranks = new.drop("_old")
        dangling_mass = summary["dangling"] or 0.0
        if summary["delta"] is not None and summary["delta"] < tol:
            break
    return ranks.select("node", "pagerank")


def label_propagation(
    edges: DataFrame,
    left: str,
    right: str,
    weight: str,
    iterations: int = 8,
) -> DataFrame:
    """Communities on a weighted bipartite graph by label propagation.

    Every left node starts with its own id as label. Each round, right
    nodes take the label carrying the most weight among their neighbours,
    then left nodes do the same from the right nodes (ties go to the
    smallest label). Labels only move along edges, and every step is a join
    and an aggregation by node; no pairs of left nodes are ever formed.
    Returns (node, label) for left nodes.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.select(F.col(left).alias("l"), F.col(right).alias("r"), F.col(weight).alias("w")).checkpoint()
    labels = e.select(F.col("l").alias("node")).distinct().withColumn("label", F.col("node"))

    def best(votes: DataFrame, node: str) -> DataFrame:
        scored = votes.groupBy(node, "label").agg(F.sum("w").alias("_s"))
        return scored.groupBy(node).agg(
            F.min_by("label", F.struct(-F.col("_s"), F.col("label"))).alias("label")
        )

    for i in range(iterations):
        right_labels = best(e.join(labels.withColumnRenamed("node", "l"), "l"), "r")
        left_labels = best(e.join(right_labels, "r"), "l").withColumnRenamed("l", "node")
        labels = left_labels.checkpoint() if (i + 1) % 2 == 0 else left_labels
    return labels
