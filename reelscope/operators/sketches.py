"""Approximate summaries computed in one pass with bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _misra_gries(col: str, k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for pdf in batches:
            counts = pdf[col].dropna().value_counts()
            counters = counters.add(counts, fill_value=0)
            if len(counters) > k:
                top = counters.nlargest(k + 1)
                counters = top.iloc[:k] - top.iloc[k]
        yield pd.DataFrame({col: counters.index.astype(str), "estimate": counters.values.astype("int64")})

    return summarize


def heavy_hitters(df: DataFrame, col: str, k: int = 199) -> DataFrame:
    """Frequent values of ``col`` with under-estimated counts (Misra-Gries).

    Each task keeps at most ``k`` counters while it streams its Arrow
    batches; the per-task summaries (at most ``k`` rows each) are then
    summed by value. Every estimate is below the true count by at most
    N / (k + 1), where N is the number of non-NULL values, and any value
    occurring more than N / (k + 1) times is present. Counters that fall to
    zero stay while there is room, so at least ``k`` values (or all, if there
    are fewer) are returned even when every value is equally rare.
    """
    schema = T.StructType([T.StructField(col, T.StringType()), T.StructField("estimate", T.LongType())])
    partial = df.select(col).mapInPandas(_misra_gries(col, k), schema)
    return partial.groupBy(col).agg(F.sum("estimate").alias("estimate"))


#: A sketch of 2^12 registers (at most 2.5 KB) misses the distinct count by about 1.6 percent.
SKETCH_BITS = 12


def daily_viewer_sketches(sessions: DataFrame) -> DataFrame:
    """A mergeable sketch of the distinct ``user_id`` values per ``channel_id`` and ``day``.

    One more row per day, with a NULL channel, covers all channels together.
    Rows with a NULL in any of the three columns are left out.
    """
    known = sessions.select("channel_id", "day", "user_id").dropna()
    channels = known.groupBy("channel_id", "day").agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("viewers"))
    network = channels.groupBy("day").agg(F.hll_union_agg("viewers").alias("viewers"))
    return channels.unionByName(network.select(F.lit(None).cast("string").alias("channel_id"), "day", "viewers"))


def store_days(sketches: DataFrame, path: str) -> None:
    """Store sketches by day; days already stored are replaced if they occur in ``sketches``, else left alone."""
    rebalanced = sketches.hint("rebalance", F.col("day"))
    rebalanced.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def rolling_viewers(sketches: DataFrame, periods: list[int]) -> DataFrame:
    """Estimated distinct viewers of the ``periods`` days that end with each stored day, from the sketches alone.

    Returns one row per stored (``channel_id``, ``day``) with a column
    ``viewers_<n>d`` for every period of n days.
    """
    # Each sketch counts for its own day and the following ones, where the channel has a row.
    reach = F.sequence("day", F.date_add("day", max(periods) - 1))
    spread = sketches.select("channel_id", F.explode(reach).alias("at"), F.datediff("at", "day").alias("age"), "viewers")
    stored = sketches.select(F.col("channel_id").alias("_channel"), F.col("day").alias("_day"))
    counted = spread.join(stored, F.col("channel_id").eqNullSafe(F.col("_channel")) & (F.col("at") == F.col("_day")))
    unions = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("viewers")))).alias(f"viewers_{n}d") for n in periods
    ]
    return counted.groupBy("channel_id", F.col("at").alias("day")).agg(*unions)
