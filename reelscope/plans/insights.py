"""Further audience insights: ad load against drop-off, feed lateness, churn risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.functions import measures as M
from reelscope.functions.records import VALID, decode_records
from reelscope.functions.times import event_time
from reelscope.plans.common import SESSION_TIME_SQL, with_session_time
from reelscope.sources.tables import MediaTables, spread


def ad_load_vs_completion_of(logs: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Per number of ads watched: sessions, mean completion and engagement, completed share.

    Shows how completion falls as the ad load of a session grows, to price
    ad load against drop-off. A NULL ad count is its own row.
    """
    completion = F.col("completion_percentage")
    return logs.groupBy("ads_watched").agg(
        F.count(F.lit(1)).alias("sessions"),
        M.mean_of_cents("completion_percentage", "avg_completion"),
        M.mean_of_cents("engagement_score", "avg_engagement"),
        M.share(F.count_if(M.cents(completion) >= threshold), F.count(completion)).alias("completed_share"),
    )


def ad_load_vs_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_load_vs_completion_of(MediaTables(spark, data_dir).viewership_logs)


AD_LOAD_VS_COMPLETION_SQL = """
SELECT ads_watched, count(*) AS sessions,
  sum(cast(cast(completion_percentage AS double) AS decimal(18,2)))::double / nullif(count(completion_percentage), 0) AS avg_completion,
  sum(cast(cast(engagement_score AS double) AS decimal(18,2)))::double / nullif(count(engagement_score), 0) AS avg_engagement,
  count(*) FILTER (WHERE cast(cast(completion_percentage AS double) AS decimal(18,2)) >= 90)::double
    / nullif(count(completion_percentage), 0) AS completed_share
FROM viewership_logs GROUP BY ads_watched
"""


def late_record_share_of(records: DataFrame, threshold_seconds: int = 600) -> DataFrame:
    """Per channel and event day: valid records, late records and their share.

    A record is late when it arrives more than ``threshold_seconds`` after
    the viewing time it carries; the share guides the stream's watermark.
    """
    valid = decode_records(records).where(F.col("outcome") == VALID)
    timed = valid.withColumn("_t", event_time("timestamp")).where(F.col("_t").isNotNull())
    late = (F.unix_micros("arrival_time") - F.unix_micros("_t")) > F.lit(threshold_seconds * 1_000_000)
    return (
        timed.groupBy("channel_id", F.to_date("_t").alias("day"))
        .agg(F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late_records"))
        .withColumn("late_share", F.col("late_records") / F.col("records"))
    )


def late_record_share_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_record_share_of(spread(MediaTables(spark, data_dir).viewing_records))


def _late_share_sql() -> str:
    from reelscope.plans.quality import RECORDS_SQL

    return RECORDS_SQL + """
, t AS (SELECT *, try_strptime(fl[7], '%Y-%m-%d %H:%M:%S') AS et FROM decoded WHERE outcome = 'valid')
SELECT fl[3] AS channel_id, et::date AS day, count(*) AS records,
       count(*) FILTER (WHERE epoch_us(arrival_time) - epoch_us(et) > 600000000) AS late_records,
       count(*) FILTER (WHERE epoch_us(arrival_time) - epoch_us(et) > 600000000)::double / count(*) AS late_share
FROM t WHERE et IS NOT NULL GROUP BY 1, 2
"""


LATE_RECORD_SHARE_BY_CHANNEL_SQL = _late_share_sql()


def viewer_churn_risk_of(logs: DataFrame, weeks: int = 3) -> DataFrame:
    """Viewers whose weekly watch minutes fell in each of the last ``weeks`` weeks they watched.

    Weekly minutes are aggregated per (viewer, Monday-based week); the window
    over a viewer's weeks holds one row per active week, a number bounded by
    the time span, so busy viewers do not concentrate work. Returns each
    viewer at risk with the week the fall ended and the minutes before and
    after.
    """
    weekly = (
        with_session_time(logs)
        .where(F.col("session_time").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id", F.date_trunc("week", "session_time").cast("date").alias("week"))
        .agg(F.coalesce(F.sum(F.col("duration_minutes").cast("bigint")), F.lit(0).cast("bigint")).alias("minutes"))
    )
    w = Window.partitionBy("user_id").orderBy("week")
    falls = weekly.withColumn("_prev", F.lag("minutes").over(w)).withColumn(
        "_fell", (F.col("_prev").isNotNull() & (F.col("minutes") < F.col("_prev"))).cast("int")
    )
    run = falls.withColumn("_run", F.sum("_fell").over(w.rowsBetween(-(weeks - 1), 0))).withColumn(
        "_n", F.count(F.lit(1)).over(w.rowsBetween(-(weeks - 1), 0))
    ).withColumn("_start", F.first("_prev").over(w.rowsBetween(-(weeks - 1), 0)))
    last = run.withColumn("_last", F.max("week").over(Window.partitionBy("user_id")))
    return last.where((F.col("week") == F.col("_last")) & (F.col("_run") == weeks) & (F.col("_n") == weeks)).select(
        "user_id", F.col("week").alias("last_week"), F.col("_start").alias("minutes_before"), F.col("minutes").alias("minutes_last_week")
    )


def viewer_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return viewer_churn_risk_of(MediaTables(spark, data_dir).viewership_logs)


VIEWER_CHURN_RISK_SQL = f"""
WITH w AS (SELECT user_id, date_trunc('week', ({SESSION_TIME_SQL}))::date AS week,
                  coalesce(sum(duration_minutes), 0)::bigint AS minutes
           FROM viewership_logs WHERE user_id IS NOT NULL AND ({SESSION_TIME_SQL}) IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY week DESC) AS back FROM w),
p AS (SELECT user_id, max(week) FILTER (WHERE back = 1) AS last_week,
             max(minutes) FILTER (WHERE back = 1) AS m1, max(minutes) FILTER (WHERE back = 2) AS m2,
             max(minutes) FILTER (WHERE back = 3) AS m3, max(minutes) FILTER (WHERE back = 4) AS m4
      FROM r GROUP BY 1)
SELECT user_id, last_week, m4 AS minutes_before, m1 AS minutes_last_week FROM p
WHERE m4 IS NOT NULL AND m1 < m2 AND m2 < m3 AND m3 < m4
"""


def channel_lineup_overlap_of(logs: DataFrame, k: int = 5) -> DataFrame:
    """For every channel, the ``k`` channels whose audiences overlap it most (Jaccard).

    Uses the same blocked matrix product as show similarity, for bundle
    pricing: channels that share viewers are candidates for a package.
    """
    from reelscope.operators.similarity import top_jaccard

    top = top_jaccard(logs, "user_id", "channel_id", k)
    return top.select(
        F.col("item_a").alias("channel_id"), "rank", F.col("item_b").alias("similar_channel"), "jaccard", "shared"
    )


def channel_lineup_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_lineup_overlap_of(MediaTables(spark, data_dir).viewership_logs)


CHANNEL_LINEUP_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT channel_id, user_id FROM viewership_logs WHERE channel_id IS NOT NULL AND user_id IS NOT NULL),
n AS (SELECT channel_id, count(*) AS n FROM a GROUP BY 1),
s AS (SELECT x.channel_id AS ca, y.channel_id AS cb, count(*) AS shared FROM a x JOIN a y
      ON x.user_id = y.user_id AND x.channel_id <> y.channel_id GROUP BY 1, 2),
j AS (SELECT ca, cb, shared, shared::double / (na.n + nb.n - shared) AS jaccard FROM s
      JOIN n na ON na.channel_id = ca JOIN n nb ON nb.channel_id = cb),
r AS (SELECT *, row_number() OVER (PARTITION BY ca ORDER BY jaccard DESC, cb) AS rank FROM j)
SELECT ca AS channel_id, rank::int AS rank, cb AS similar_channel, jaccard, shared FROM r WHERE rank <= 5
"""


FUNNEL_STEPS = (25, 50, 75, 90)


def show_completion_funnel_of(logs: DataFrame, steps: tuple[int, ...] = FUNNEL_STEPS) -> DataFrame:
    """Per show, the share of sessions reaching each completion step, to see where audiences leave.

    Completion is taken at its 2-decimal value; sessions without a
    completion value are left out of the shares' denominators.
    """
    completion = M.cents("completion_percentage")
    counted = F.count("completion_percentage")
    return logs.where(F.col("show_name").isNotNull()).groupBy("show_name").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[M.share(F.count_if(completion >= step), counted).alias(f"reached_{step}") for step in steps],
    )


def show_completion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return show_completion_funnel_of(MediaTables(spark, data_dir).viewership_logs)


SHOW_COMPLETION_FUNNEL_SQL = "SELECT show_name, count(*) AS sessions, " + ", ".join(
    f"count(*) FILTER (WHERE cast(cast(completion_percentage AS double) AS decimal(18,2)) >= {s})::double"
    f" / nullif(count(completion_percentage), 0) AS reached_{s}"
    for s in FUNNEL_STEPS
) + " FROM viewership_logs WHERE show_name IS NOT NULL GROUP BY show_name"
