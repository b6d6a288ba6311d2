"""Per-key ordered logic (consecutive pairs, visits, concurrency) without hot keys.

A window partitioned only by viewer would put all sessions of a very busy
viewer into one task. These operators partition by (key, time bucket)
instead, so a task holds at most one bucket of one key, and stitch buckets
together through per-bucket summaries: one row per (key, bucket), whose
count is bounded by the time span of the data, not by its volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def time_bucket(ts: str | Column, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(col) / F.lit(seconds)).cast("long")


def consecutive_pairs(
    df: DataFrame,
    key: str,
    order: list[str],
    carry: list[str],
    time_col: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Every pair of consecutive rows per ``key`` in ``order``.

    Returns ``key`` plus ``prev_<c>`` and ``next_<c>`` for each carried
    column. Pairs inside a bucket come from a lag over (key, bucket); the
    pair that crosses into a bucket joins the first row of the bucket to the
    last row of the key's previous non-empty bucket.
    """
    cols = list(dict.fromkeys(order + carry))
    rows = df.select(key, *cols).withColumn("_b", time_bucket(time_col, bucket_seconds))
    w = Window.partitionBy(key, "_b").orderBy(*order)
    inner = rows.select(
        key,
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols],
        *[F.col(c).alias(f"next_{c}") for c in cols],
        F.row_number().over(w).alias("_rn"),
    ).where(F.col("_rn") > 1).drop("_rn")

    row_struct = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_c_{c}") for c in cols])
    ends = rows.groupBy(key, "_b").agg(F.min(row_struct).alias("_first"), F.max(row_struct).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_b")
    across = ends.select(key, F.lag("_last").over(wb).alias("_prev"), F.col("_first").alias("_next")).where(
        F.col("_prev").isNotNull()
    )
    across = across.select(
        key,
        *[F.col(f"_prev._c_{c}").alias(f"prev_{c}") for c in cols],
        *[F.col(f"_next._c_{c}").alias(f"next_{c}") for c in cols],
    )
    return inner.unionByName(across)


def sessionize(
    df: DataFrame,
    key: str,
    start: str,
    end: str,
    gap_seconds: int,
    order: list[str] | None = None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``visit_start``: rows of a key grouped into visits by inactivity.

    A row starts a new visit when its start is more than ``gap_seconds``
    after the latest end among all earlier rows of the key (which equals the
    latest end of the current visit). The latest earlier end and the latest
    visit start are carried across buckets by prefix maxima over the
    per-bucket summaries.
    """
    order = order or [start]
    rows = df.withColumn("_b", time_bucket(start, bucket_seconds))
    wb = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)

    ends = rows.groupBy(key, "_b").agg(F.max(end).alias("_bmax"))
    carried_end = ends.select(key, "_b", F.max("_bmax").over(wb).alias("_carry_end"))
    w = Window.partitionBy(key, "_b").orderBy(*order)
    flagged = (
        rows.join(carried_end, [key, "_b"])
        .withColumn(
            "_prev_end",
            F.greatest(F.col("_carry_end"), F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))),
        )
        .withColumn(
            "_new",
            F.col("_prev_end").isNull()
            | (F.unix_micros(start) > F.unix_micros("_prev_end") + F.lit(gap_seconds * 1_000_000)),
        )
        .withColumn(
            "_local_start",
            F.max(F.when(F.col("_new"), F.col(start))).over(w.rowsBetween(Window.unboundedPreceding, 0)),
        )
    )
    starts = flagged.groupBy(key, "_b").agg(F.max(F.when(F.col("_new"), F.col(start))).alias("_bstart"))
    carried_start = starts.select(key, "_b", F.max("_bstart").over(wb).alias("_carry_start"))
    return (
        flagged.join(carried_start, [key, "_b"])
        .withColumn("visit_start", F.coalesce("_local_start", "_carry_start"))
        .drop("_b", "_carry_end", "_prev_end", "_new", "_local_start", "_carry_start")
    )


def add_minutes(ts: str | Column, minutes: str | Column) -> Column:
    """``ts`` plus a whole number of minutes (NULL minutes count as 0)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    m = F.col(minutes) if isinstance(minutes, str) else minutes
    return F.timestamp_micros(F.unix_micros(t) + F.coalesce(m, F.lit(0)).cast("long") * 60_000_000)


def peak_concurrency(df: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Largest number of overlapping [start, end) intervals per key group, and when.

    Starts add 1 and ends subtract 1; deltas are netted per instant before
    the running sum, so an interval ending at t is not counted with one
    starting at t, and each group's window holds one row per distinct
    instant (bounded by the clock's resolution, not by the data volume).
    """
    deltas = df.select(*keys, F.col(start).alias("_t"), F.lit(1).alias("_d")).unionByName(
        df.select(*keys, F.col(end).alias("_t"), F.lit(-1).alias("_d"))
    )
    net = deltas.groupBy(*keys, "_t").agg(F.sum("_d").alias("_d"))
    w = Window.partitionBy(*keys).orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
    running = net.withColumn("_n", F.sum("_d").over(w))
    best = running.groupBy(*keys).agg(
        F.max(F.struct(F.col("_n"), (-F.unix_micros("_t")).alias("_neg"))).alias("_best")
    )
    return best.select(
        *keys,
        F.col("_best._n").cast("bigint").alias("peak_concurrent"),
        F.timestamp_micros(-F.col("_best._neg")).alias("peak_time"),
    )
