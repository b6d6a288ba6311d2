"""Daily ad revenue: reading raw rows, choosing corrections, merging.

The daily table is keyed by (channel_id, date). Corrections arrive in files;
for each key the row of the latest file wins (latest ``file_time``, then the
greatest ``file_name``). Grouping is always by the key, whose groups are a
handful of rows, so none of these steps can be skewed by a busy channel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.measures import cents
from reelscope.functions.times import parse_date
from reelscope.operators.joins import broadcast_if_small

KEY = ["channel_id", "date"]
REVENUE_COLUMNS = ["channel_id", "date", "channel_name", "ad_revenue"]


def _fail_if(condition: Column, message: str) -> Column:
    """A filter condition that raises ``message`` on any row where ``condition`` holds."""
    return F.when(condition, F.raise_error(F.lit(message)).cast("boolean")).otherwise(F.lit(True))


def readable_revenue_rows(raw: DataFrame, date_col: str = "date") -> DataFrame:
    """Raw daily rows with a readable date, exact repeats once, date as DATE.

    Exact repeats are judged on the raw row, before the date is parsed.
    """
    distinct = raw.select("channel_id", "channel_name", F.col(date_col).alias("_text"), "ad_revenue").distinct()
    return distinct.withColumn("date", parse_date("_text")).where(F.col("date").isNotNull()).drop("_text")


def daily_revenue(raw: DataFrame, keep_null: bool = False) -> DataFrame:
    """One revenue per (channel_id, date): the largest value of its rows.

    With ``keep_null`` a key whose rows all lack revenue is kept with NULL;
    otherwise rows without revenue are dropped first.
    """
    rows = readable_revenue_rows(raw)
    if not keep_null:
        rows = rows.where(F.col("ad_revenue").isNotNull())
    return rows.groupBy(*KEY).agg(F.max("ad_revenue").alias("revenue"))


def conformed_target(raw: DataFrame) -> DataFrame:
    """Raw daily rows as target rows; a key with two different rows fails."""
    rows = readable_revenue_rows(raw)
    w = Window.partitionBy(*KEY)
    checked = rows.withColumn("_n", F.count(F.lit(1)).over(w)).where(
        _fail_if(F.col("_n") > 1, "daily revenue target has conflicting rows for one channel and date")
    )
    return checked.select(*REVENUE_COLUMNS)


def accepted_corrections(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split correction rows into (accepted, rejected with a reason).

    Rows with a NULL channel_id or an unreadable date are rejected. Accepted
    rows keep their file columns and have ``date`` as DATE, exact repeats once.
    """
    parsed = updates.withColumn("_date", parse_date("date"))
    reason = F.when(F.col("channel_id").isNull(), F.lit("null_channel_id")).when(
        F.col("_date").isNull(), F.lit("unreadable_date")
    )
    tagged = parsed.withColumn("reject_reason", reason)
    rejected = tagged.where(F.col("reject_reason").isNotNull()).drop("_date")
    accepted = (
        tagged.where(F.col("reject_reason").isNull())
        .drop("reject_reason", "date")
        .withColumnRenamed("_date", "date")
        .distinct()
    )
    return accepted, rejected


def winning_corrections(accepted: DataFrame, keep_version: bool = False) -> DataFrame:
    """Per key, the accepted row of the latest file; two different winners fail.

    Also returns ``versions``, the number of distinct accepted rows per key,
    and with ``keep_version`` the winner's ``file_time`` and ``file_name``.
    """
    w = Window.partitionBy(*KEY)
    order = Window.partitionBy(*KEY).orderBy(F.desc("file_time"), F.desc("file_name"))
    ranked = accepted.withColumn("_r", F.rank().over(order)).withColumn(
        "versions", F.count(F.lit(1)).over(w)
    )
    winners = ranked.where(F.col("_r") == 1)
    checked = winners.withColumn("_n", F.count(F.lit(1)).over(w)).where(
        _fail_if(F.col("_n") > 1, "conflicting corrections for one channel and date in the same file")
    )
    extra = ["file_time", "file_name"] if keep_version else []
    return checked.select(*REVENUE_COLUMNS, *extra, "versions")


def merge_rows(target: DataFrame, winners: DataFrame) -> DataFrame:
    """Upsert: matched keys take the winner's whole row (NULLs included).

    A full outer join on the key with a marker on the update side; a
    per-column ``coalesce`` would be wrong because an update's NULL must win.
    """
    t = target.select(*REVENUE_COLUMNS)
    u = winners.select(*KEY, F.col("channel_name").alias("_u_name"), F.col("ad_revenue").alias("_u_rev"), F.lit(True).alias("_hit"))
    joined = t.join(u, KEY, "full_outer")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        "channel_id",
        "date",
        F.when(hit, F.col("_u_name")).otherwise(F.col("channel_name")).alias("channel_name"),
        F.when(hit, F.col("_u_rev")).otherwise(F.col("ad_revenue")).alias("ad_revenue"),
    )


VERSIONED_COLUMNS = REVENUE_COLUMNS + ["file_time", "file_name"]


def merge_versioned(target: DataFrame, winners: DataFrame) -> DataFrame:
    """Upsert that keeps, per key, the row of the latest file seen so far.

    Target rows carry the version (file_time, file_name) of the correction
    that wrote them, NULL for rows never corrected. An update replaces a row
    only if its version is newer, so merging files in any batching or order,
    or replaying a batch, gives the same table as merging all files at once.
    """
    t = target.select(*VERSIONED_COLUMNS)
    u = winners.select(
        *KEY,
        *[F.col(c).alias(f"_u_{c}") for c in ["channel_name", "ad_revenue", "file_time", "file_name"]],
        F.lit(True).alias("_hit"),
    )
    joined = t.join(u, KEY, "full_outer")
    newer = F.col("_hit").isNotNull() & (
        F.col("file_time").isNull()
        | (F.col("_u_file_time") > F.col("file_time"))
        | ((F.col("_u_file_time") == F.col("file_time")) & (F.col("_u_file_name") > F.col("file_name")))
    )
    return joined.select(
        "channel_id",
        "date",
        *[F.when(newer, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) for c in ["channel_name", "ad_revenue", "file_time", "file_name"]],
    )


def reload_rows(target: DataFrame, reload: DataFrame) -> DataFrame:
    """Dates present in ``reload`` hold exactly its rows; other dates keep the target's."""
    # The reloaded dates are calendar days: a set bounded by the span of the data.
    dates = reload.select("date").distinct()
    kept = target.select(*REVENUE_COLUMNS).join(F.broadcast(dates), "date", "left_anti")
    return kept.select(*REVENUE_COLUMNS).unionByName(reload.select(*REVENUE_COLUMNS))


def correction_audit(target: DataFrame, winners: DataFrame) -> DataFrame:
    """What a merge would change per winning correction: insert, update or unchanged."""
    old = target.groupBy(*KEY).agg(F.max("ad_revenue").alias("old_revenue"), F.lit(True).alias("_t"))
    joined = winners.join(old, KEY, "left")
    exists = F.col("_t").isNotNull()
    action = (
        F.when(~exists, F.lit("insert"))
        .when(F.col("old_revenue").eqNullSafe(F.col("ad_revenue")), F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    return joined.select(
        "channel_id",
        "date",
        action.alias("action"),
        F.when(exists, F.col("old_revenue")).alias("old_revenue"),
        F.col("ad_revenue").alias("new_revenue"),
        "versions",
    )


def revenue_quality(raw: DataFrame, channel_metadata: DataFrame) -> DataFrame:
    """Each raw row with the first failing reason, or NULL when it can be loaded."""
    known = channel_metadata.select("channel_id").distinct().withColumn("_known", F.lit(True))
    joined = raw.join(broadcast_if_small(known), "channel_id", "left")
    reason = (
        F.when(parse_date("date").isNull(), F.lit("bad_date"))
        .when(F.col("ad_revenue").isNull(), F.lit("missing_revenue"))
        .when(F.col("ad_revenue") < 0, F.lit("negative_revenue"))
        .when(F.col("_known").isNull(), F.lit("unknown_channel"))
    )
    return joined.withColumn("reason", reason).drop("_known")


def sum_money(c: str) -> Column:
    return F.sum(cents(c)).cast("double")
