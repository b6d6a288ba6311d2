"""Daily ad revenue reports and the revenue table jobs.

The daily revenue table and the session revenue of the viewing log are two
different measures; no report adds them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.config import ensure_checkpoint_dir, new_work_dir, unique_name
from reelscope.functions import measures as M
from reelscope.operators import revenue as R
from reelscope.operators import tables as TB
from reelscope.operators.conform import distinct_channels
from reelscope.operators.joins import channel_day_spine
from reelscope.plans.common import MONEY_SUM_SQL, REVENUE_DATE_SQL, SESSION_TIME_SQL, with_session_time
from reelscope.schemas import AD_REVENUE_SCHEMA
from reelscope.sources.tables import MediaTables

# DuckDB forms of the daily revenue rules.
READABLE_ROWS_SQL = f"""
WITH d AS (SELECT DISTINCT channel_id, channel_name, "date", ad_revenue FROM ad_revenue_raw),
readable AS (SELECT channel_id, channel_name, {REVENUE_DATE_SQL} AS day, ad_revenue FROM d
             WHERE {REVENUE_DATE_SQL} IS NOT NULL),
daily AS (SELECT channel_id, day, max(ad_revenue) AS revenue FROM readable
          WHERE ad_revenue IS NOT NULL GROUP BY 1, 2)
"""

UPDATES_SQL = f"""
, ud AS (SELECT DISTINCT file_name, timezone('UTC', file_time) AS file_time, channel_id, channel_name,
                {REVENUE_DATE_SQL} AS day, ad_revenue
         FROM ad_revenue_updates WHERE channel_id IS NOT NULL AND {REVENUE_DATE_SQL} IS NOT NULL),
ranked AS (SELECT *, rank() OVER (PARTITION BY channel_id, day ORDER BY file_time DESC, file_name DESC) AS r,
                  count(*) OVER (PARTITION BY channel_id, day) AS versions FROM ud),
winners AS (SELECT channel_id, day, channel_name, ad_revenue, versions FROM ranked WHERE r = 1)
"""


def channel_revenue_summary_of(raw: DataFrame) -> DataFrame:
    """Days, total, mean and best daily revenue per channel, with the best date."""
    rows = R.readable_revenue_rows(raw).where(F.col("ad_revenue").isNotNull())
    agg = rows.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("days"),
        R.sum_money("ad_revenue").alias("total_revenue"),
        F.max("ad_revenue").alias("best_daily"),
        F.min_by("date", F.struct(-F.col("ad_revenue"), F.col("date"))).alias("best_date"),
    )
    return agg.select(
        "channel_id",
        "days",
        "total_revenue",
        (F.col("total_revenue") / F.col("days")).alias("mean_daily"),
        "best_daily",
        "best_date",
    )


def channel_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_revenue_summary_of(MediaTables(spark, data_dir).ad_revenue_raw)


CHANNEL_REVENUE_SUMMARY_SQL = READABLE_ROWS_SQL + """
SELECT channel_id, count(*) AS days,
       sum(cast(ad_revenue AS decimal(18,2)))::double AS total_revenue,
       sum(cast(ad_revenue AS decimal(18,2)))::double / count(*) AS mean_daily,
       max(ad_revenue) AS best_daily, arg_min(day, (-ad_revenue, day)) AS best_date
FROM readable WHERE ad_revenue IS NOT NULL GROUP BY channel_id
"""


def channel_revenue_share_daily_of(raw: DataFrame) -> DataFrame:
    """Each channel's share of the day's daily revenue and its rank that day."""
    daily = R.daily_revenue(raw)
    by_day = Window.partitionBy("date")
    ranked = daily.withColumn("_total", F.sum(M.cents("revenue")).over(by_day).cast("double")).withColumn(
        "rank", F.rank().over(by_day.orderBy(F.desc("revenue"))).cast("int")
    )
    return ranked.select(
        "date", "channel_id", "revenue", M.share(F.col("revenue"), F.col("_total")).alias("share"), "rank"
    )


def channel_revenue_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_revenue_share_daily_of(MediaTables(spark, data_dir).ad_revenue_raw)


CHANNEL_REVENUE_SHARE_DAILY_SQL = READABLE_ROWS_SQL + """
SELECT day AS "date", channel_id, revenue,
       revenue / nullif(sum(cast(revenue AS decimal(18,2))) OVER (PARTITION BY day)::double, 0) AS share,
       (rank() OVER (PARTITION BY day ORDER BY revenue DESC))::int AS rank
FROM daily
"""


def revenue_day_over_day_change_of(raw: DataFrame) -> DataFrame:
    """Daily revenue next to the same channel's previous calendar day."""
    daily = R.daily_revenue(raw)
    prev = daily.select(
        "channel_id", F.date_add("date", 1).alias("date"), F.col("revenue").alias("prev_revenue")
    )
    joined = daily.join(prev, ["channel_id", "date"], "left")
    usable = F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0)
    change = (M.cents("revenue") - M.cents("prev_revenue")).cast("double")
    return joined.select(
        "channel_id",
        "date",
        "revenue",
        "prev_revenue",
        F.when(usable, change).alias("change"),
        F.when(usable, change / F.col("prev_revenue")).alias("change_pct"),
    )


def revenue_day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_day_over_day_change_of(MediaTables(spark, data_dir).ad_revenue_raw)


REVENUE_DAY_OVER_DAY_CHANGE_SQL = READABLE_ROWS_SQL + """
SELECT a.channel_id, a.day AS "date", a.revenue, b.revenue AS prev_revenue,
  CASE WHEN b.revenue <> 0 THEN (cast(a.revenue AS decimal(18,2)) - cast(b.revenue AS decimal(18,2)))::double END AS change,
  CASE WHEN b.revenue <> 0 THEN (cast(a.revenue AS decimal(18,2)) - cast(b.revenue AS decimal(18,2)))::double / b.revenue END AS change_pct
FROM daily a LEFT JOIN daily b ON a.channel_id = b.channel_id AND b.day = a.day - INTERVAL 1 DAY
"""


def channel_day_revenue_spine_of(
    channel_metadata: DataFrame, raw: DataFrame, end_date: str = "2026-03-29", days: int = 28
) -> DataFrame:
    """One row per channel and day of the window, with revenue and a missing flag."""
    spine = channel_day_spine(distinct_channels(channel_metadata.select("channel_id")), end_date, days)
    daily = R.daily_revenue(raw, keep_null=True)
    joined = spine.join(daily, ["channel_id", "date"], "left")
    return joined.select(
        "channel_id", "date", F.col("revenue").alias("ad_revenue"), F.col("revenue").isNull().alias("missing")
    )


def channel_day_revenue_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MediaTables(spark, data_dir)
    return channel_day_revenue_spine_of(t.channel_metadata, t.ad_revenue_raw)


CHANNEL_DAY_REVENUE_SPINE_SQL = f"""
WITH d AS (SELECT DISTINCT channel_id, channel_name, "date", ad_revenue FROM ad_revenue_raw),
r AS (SELECT channel_id, {REVENUE_DATE_SQL} AS day, max(ad_revenue) AS revenue FROM d
      WHERE {REVENUE_DATE_SQL} IS NOT NULL GROUP BY 1, 2),
s AS (SELECT c.channel_id, g.day::date AS day FROM (SELECT DISTINCT channel_id FROM channel_metadata) c,
      generate_series(DATE '2026-03-02', DATE '2026-03-29', INTERVAL 1 DAY) AS g(day))
SELECT s.channel_id, s.day AS "date", r.revenue AS ad_revenue, r.revenue IS NULL AS missing
FROM s LEFT JOIN r ON s.channel_id = r.channel_id AND s.day = r.day
"""


def revenue_correction_audit_of(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Per winning correction: insert, update or unchanged, with old and new values."""
    accepted, _ = R.accepted_corrections(updates)
    return R.correction_audit(R.readable_revenue_rows(raw), R.winning_corrections(accepted))


def revenue_correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MediaTables(spark, data_dir)
    return revenue_correction_audit_of(t.ad_revenue_raw, t.ad_revenue_updates)


REVENUE_CORRECTION_AUDIT_SQL = READABLE_ROWS_SQL + UPDATES_SQL + """
, old AS (SELECT channel_id, day, max(ad_revenue) AS old_revenue FROM readable GROUP BY 1, 2)
SELECT w.channel_id, w.day AS "date",
  CASE WHEN o.day IS NULL THEN 'insert'
       WHEN o.old_revenue IS NOT DISTINCT FROM w.ad_revenue THEN 'unchanged' ELSE 'update' END AS action,
  o.old_revenue, w.ad_revenue AS new_revenue, w.versions
FROM winners w LEFT JOIN old o ON w.channel_id = o.channel_id AND w.day = o.day
"""


def channel_daily_scorecard_of(logs: DataFrame, raw: DataFrame) -> DataFrame:
    """Per channel and day: viewing volume and session revenue beside daily revenue."""
    sessions = (
        with_session_time(logs)
        .where(F.col("session_time").isNotNull() & F.col("channel_id").isNotNull())
        .groupBy("channel_id", F.to_date("session_time").alias("day"))
        .agg(M.views(), M.watch_minutes(), M.viewers(), M.money_sum("ad_revenue", "session_revenue"))
    )
    daily = R.daily_revenue(raw, keep_null=True).select(
        "channel_id", F.col("date").alias("day"), F.col("revenue").alias("daily_ad_revenue")
    )
    joined = sessions.join(daily, ["channel_id", "day"], "full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "channel_id",
        "day",
        F.coalesce("views", zero).alias("views"),
        F.coalesce("watch_minutes", zero).alias("watch_minutes"),
        F.coalesce("viewers", zero).alias("viewers"),
        F.coalesce("session_revenue", F.lit(0.0)).alias("session_revenue"),
        "daily_ad_revenue",
    )


def channel_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MediaTables(spark, data_dir)
    return channel_daily_scorecard_of(t.viewership_logs, t.ad_revenue_raw)


CHANNEL_DAILY_SCORECARD_SQL = f"""
WITH t AS (SELECT *, ({SESSION_TIME_SQL})::date AS day FROM viewership_logs),
s AS (SELECT channel_id, day, count(*) AS views, coalesce(sum(duration_minutes), 0)::bigint AS watch_minutes,
             count(DISTINCT user_id) AS viewers, {MONEY_SUM_SQL} AS session_revenue
      FROM t WHERE day IS NOT NULL AND channel_id IS NOT NULL GROUP BY 1, 2),
d AS (SELECT DISTINCT channel_id, channel_name, "date", ad_revenue FROM ad_revenue_raw),
r AS (SELECT channel_id, {REVENUE_DATE_SQL} AS day, max(ad_revenue) AS daily_ad_revenue FROM d
      WHERE {REVENUE_DATE_SQL} IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(s.channel_id, r.channel_id) AS channel_id, coalesce(s.day, r.day) AS day,
       coalesce(s.views, 0) AS views, coalesce(s.watch_minutes, 0) AS watch_minutes,
       coalesce(s.viewers, 0) AS viewers, coalesce(s.session_revenue, 0)::double AS session_revenue,
       r.daily_ad_revenue
FROM s FULL OUTER JOIN r ON s.channel_id = r.channel_id AND s.day = r.day
"""


# --- quarantine, upsert and reload jobs -------------------------------------


def split_revenue_rows(raw: DataFrame, channel_metadata: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows unchanged, failing rows with the first reason)."""
    checked = R.revenue_quality(raw, channel_metadata)
    good = checked.where(F.col("reason").isNull()).select(*raw.columns)
    bad = checked.where(F.col("reason").isNotNull()).select("channel_id", "date", "ad_revenue", "reason")
    return good, bad


def quarantine_bad_revenue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw daily revenue; write failing rows to a quarantine table.

    The loadable rows are written beside it; the quarantine is returned.
    """
    t = MediaTables(spark, data_dir)
    work = new_work_dir(spark, "revenue-quarantine")
    # One pass writes both outputs; the status partition separates them.
    checked = R.revenue_quality(t.ad_revenue_raw, t.channel_metadata)
    status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantine"))
    checked.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(f"{work}/checked")
    rows = spark.read.parquet(f"{work}/checked")
    return rows.where(F.col("status") == "quarantine").select("channel_id", "date", "ad_revenue", "reason")


QUARANTINE_BAD_REVENUE_ROWS_SQL = f"""
WITH k AS (SELECT DISTINCT channel_id FROM channel_metadata)
SELECT r.channel_id, r."date", r.ad_revenue,
  CASE WHEN {REVENUE_DATE_SQL.replace('"date"', 'r."date"')} IS NULL THEN 'bad_date'
       WHEN r.ad_revenue IS NULL THEN 'missing_revenue'
       WHEN r.ad_revenue < 0 THEN 'negative_revenue'
       WHEN k.channel_id IS NULL THEN 'unknown_channel' END AS reason
FROM ad_revenue_raw r LEFT JOIN k ON r.channel_id = k.channel_id
WHERE {REVENUE_DATE_SQL.replace('"date"', 'r."date"')} IS NULL OR r.ad_revenue IS NULL
   OR r.ad_revenue < 0 OR k.channel_id IS NULL
"""


def create_revenue_table(spark: SparkSession, database: str, location: str) -> str:
    """The curated daily revenue table, partitioned by date."""
    TB.create_database(spark, database, f"{location}/{database}.db")
    name = f"{database}.ad_revenue_daily"
    TB.create_partitioned_table(spark, name, AD_REVENUE_SCHEMA, ["date"], f"{location}/ad_revenue_daily")
    return name


def upsert_corrections(
    spark: SparkSession, table: str, updates: DataFrame, work_dir: str
) -> DataFrame:
    """Merge correction rows into the revenue table; returns the rejected rows.

    Rejected rows (NULL channel_id, unreadable date) are written to
    ``<work_dir>/rejected``. Only dates with accepted updates are rewritten.
    Conflicting winners for one key fail the job before anything is written.
    """
    ensure_checkpoint_dir(spark)
    accepted, rejected = R.accepted_corrections(updates)
    winners = R.winning_corrections(accepted).drop("versions").checkpoint()
    rejected.write.mode("append").parquet(f"{work_dir}/rejected")
    TB.merge_into_partitioned(spark, table, winners, f"{work_dir}/staging-{unique_name('m')}")
    return spark.read.parquet(f"{work_dir}/rejected")


def upsert_daily_ad_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily revenue table, merge all corrections, return the table."""
    ensure_checkpoint_dir(spark)
    t = MediaTables(spark, data_dir)
    work = new_work_dir(spark, "revenue-upsert")
    table = create_revenue_table(spark, unique_name("curated"), work)
    TB.table_append(R.conformed_target(t.ad_revenue_raw), table)
    upsert_corrections(spark, table, t.ad_revenue_updates, work)
    return spark.table(table).select(*R.REVENUE_COLUMNS)


UPSERT_DAILY_AD_REVENUE_SQL = READABLE_ROWS_SQL + UPDATES_SQL + """
SELECT coalesce(w.channel_id, t.channel_id) AS channel_id, coalesce(w.day, t.day) AS "date",
       CASE WHEN w.day IS NOT NULL THEN w.channel_name ELSE t.channel_name END AS channel_name,
       CASE WHEN w.day IS NOT NULL THEN w.ad_revenue ELSE t.ad_revenue END AS ad_revenue
FROM readable t FULL OUTER JOIN winners w ON t.channel_id = w.channel_id AND t.day = w.day
"""


def reload_ad_revenue_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace whole date partitions with the reload set (the winning corrections)."""
    ensure_checkpoint_dir(spark)
    t = MediaTables(spark, data_dir)
    work = new_work_dir(spark, "revenue-reload")
    table = create_revenue_table(spark, unique_name("curated"), work)
    TB.table_append(R.readable_revenue_rows(t.ad_revenue_raw), table)
    accepted, _ = R.accepted_corrections(t.ad_revenue_updates)
    reload = R.winning_corrections(accepted).drop("versions")
    TB.overwrite_partitions(reload, table)
    return spark.table(table).select(*R.REVENUE_COLUMNS)


RELOAD_AD_REVENUE_PARTITIONS_SQL = READABLE_ROWS_SQL + UPDATES_SQL + """
SELECT channel_id, day AS "date", channel_name, ad_revenue FROM readable
WHERE day NOT IN (SELECT day FROM winners)
UNION ALL
SELECT channel_id, day, channel_name, ad_revenue FROM winners
"""
