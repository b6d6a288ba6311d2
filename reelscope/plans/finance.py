"""Daily revenue for finance: its history, dated exports, and which shows and rates it comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.config import new_work_dir
from reelscope.functions.measures import MONEY, cents
from reelscope.functions.records import session_revenue
from reelscope.functions.times import EVENT_TIME_FORMAT, format_datetimes
from reelscope.operators import revenue as R
from reelscope.operators.history import versions
from reelscope.plans.common import REVENUE_DATE_SQL, SESSION_TIME_SQL, with_session_time
from reelscope.plans.stream_jobs import EXPORT_CSV_OPTIONS
from reelscope.sources.tables import MediaTables

# Per channel and day, the first loaded value (no file_time) and one value for each time of corrections.
_VALUES_SQL = f"""
WITH raw AS (SELECT channel_id, {REVENUE_DATE_SQL} AS day, max(ad_revenue) AS revenue FROM ad_revenue_raw
             WHERE channel_id IS NOT NULL AND {REVENUE_DATE_SQL} IS NOT NULL GROUP BY 1, 2),
files AS (SELECT channel_id, {REVENUE_DATE_SQL} AS day, timezone('UTC', file_time) AS since, file_name, max(ad_revenue) AS revenue
          FROM ad_revenue_updates WHERE channel_id IS NOT NULL AND {REVENUE_DATE_SQL} IS NOT NULL GROUP BY ALL),
vals AS (SELECT channel_id, day, NULL::timestamp AS since, revenue FROM raw
         UNION ALL
         SELECT channel_id, day, since, revenue FROM files
         QUALIFY row_number() OVER (PARTITION BY channel_id, day, since ORDER BY file_name DESC) = 1)
"""


def revenue_values(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Every value of a channel's daily revenue with the time (``since``) of the corrections that brought it.

    The first value, from the daily table, has no time. Of several files at one
    time the last by name counts; of several rows the largest known revenue.
    Rows without a channel or a readable date are left out.
    """
    accepted, _ = R.accepted_corrections(updates)
    first = R.daily_revenue(raw, keep_null=True).where(F.col("channel_id").isNotNull())
    # In a struct NULL sorts before any value, so a known revenue wins.
    latest = F.max(F.struct("file_name", "ad_revenue"))["ad_revenue"]
    later = accepted.groupBy(*R.KEY, F.col("file_time").alias("since")).agg(latest.alias("revenue"))
    return first.select(*R.KEY, F.lit(None).cast("timestamp").alias("since"), "revenue").unionByName(later)


def revenue_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value a channel's daily ad revenue has had, with its period of validity."""
    t = MediaTables(spark, data_dir)
    found = versions(revenue_values(t.ad_revenue_raw, t.ad_revenue_updates), R.KEY, "revenue", "since")
    return found.select(*R.KEY, "version", F.col("revenue").alias("ad_revenue"), "valid_from", "valid_to")


REVENUE_VERSION_HISTORY_SQL = _VALUES_SQL + """
, changed AS (SELECT * FROM vals WINDOW w AS (PARTITION BY channel_id, day ORDER BY since NULLS FIRST)
              QUALIFY row_number() OVER w = 1 OR revenue IS DISTINCT FROM lag(revenue) OVER w)
SELECT channel_id, day AS "date", (row_number() OVER w)::int AS version, revenue AS ad_revenue,
       since AS valid_from, lead(since) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY channel_id, day ORDER BY since NULLS FIRST)
"""


def export_by_date(rows: DataFrame, path: str, date_col: str = "date") -> None:
    """Write CSV with a header into one folder per date, replacing the whole earlier export."""
    rebalanced = rows.hint("rebalance", F.col(date_col))
    rebalanced.write.mode("overwrite").options(**EXPORT_CSV_OPTIONS).partitionBy(date_col).csv(path)


def dated_revenue_text(values: DataFrame) -> DataFrame:
    """The latest of ``revenue_values`` as text: ISO date, two decimals without exponent, and when it was corrected.

    Halves are rounded away from zero; fractions of a second are dropped.
    """
    latest = F.max_by(F.struct("since", "revenue"), F.struct(F.col("since").isNotNull(), "since"))
    rows = values.groupBy(*R.KEY).agg(latest.alias("of")).select(*R.KEY, cents("of.revenue").cast("string").alias("ad_revenue"), F.col("of.since").alias("corrected_at"))
    return format_datetimes(rows, {"date": "yyyy-MM-dd", "corrected_at": EVENT_TIME_FORMAT})


def export_dated_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corrected daily revenue as CSV, a folder per date, and read it back as text."""
    t = MediaTables(spark, data_dir)
    path = f"{new_work_dir(spark, 'revenue-export')}/daily_revenue"
    export_by_date(dated_revenue_text(revenue_values(t.ad_revenue_raw, t.ad_revenue_updates)), path)
    columns = ["channel_id", "date", "ad_revenue", "corrected_at"]
    return spark.read.options(**EXPORT_CSV_OPTIONS).schema(", ".join(f"{c} string" for c in ("channel_id", "ad_revenue", "corrected_at", "date"))).csv(path).select(columns)


EXPORT_DATED_REVENUE_SQL = _VALUES_SQL + """
SELECT channel_id, strftime(day, '%Y-%m-%d') AS "date", revenue::decimal(18,2)::varchar AS ad_revenue,
       strftime(since, '%Y-%m-%d %H:%M:%S') AS corrected_at
FROM vals QUALIFY row_number() OVER (PARTITION BY channel_id, day ORDER BY since DESC NULLS LAST) = 1
"""


def apportion(totals: DataFrame, parts: DataFrame, keys: list[str], total: str, weight: str) -> DataFrame:
    """Divide each key's ``total`` among its ``parts`` in proportion to their positive ``weight``.

    Adds ``share`` to the parts. A total without parts stays whole in a row
    whose other columns are NULL, so nothing is lost; parts without a total
    get 0.
    """
    weighed = parts.where(F.col(weight) > 0).withColumn("_all", F.sum(weight).over(Window.partitionBy(*keys)))
    joined = weighed.join(totals.select(*keys, F.col(total).alias("_total")), keys, "full_outer")
    share = F.coalesce(F.col("_total"), F.lit(0.0)) * F.coalesce(F.col(weight) / F.col("_all"), F.lit(1.0))
    return joined.withColumn("share", share).drop("_all", "_total")


def allocate_ad_revenue_to_shows_of(raw: DataFrame, logs: DataFrame) -> DataFrame:
    """Watch minutes and allocated daily ad revenue per show; revenue nobody watched for goes to NULL."""
    minutes = F.greatest(F.coalesce("duration_minutes", F.lit(0)), F.lit(0)).cast("bigint")
    watched = (
        with_session_time(logs)
        .where(F.col("session_time").isNotNull() & F.col("channel_id").isNotNull())
        .groupBy("channel_id", F.to_date("session_time").alias("date"), "show_name")
        .agg(F.sum(minutes).alias("minutes"))
    )
    parts = apportion(R.daily_revenue(raw), watched, R.KEY, "revenue", "minutes")
    return parts.groupBy("show_name").agg(
        F.coalesce(F.sum("minutes"), F.lit(0)).alias("watch_minutes"), F.sum("share").alias("allocated_revenue")
    )


def allocate_ad_revenue_to_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MediaTables(spark, data_dir)
    return allocate_ad_revenue_to_shows_of(t.ad_revenue_raw, t.viewership_logs)


ALLOCATE_AD_REVENUE_TO_SHOWS_SQL = f"""
WITH daily AS (SELECT channel_id, {REVENUE_DATE_SQL} AS day, max(ad_revenue) AS revenue FROM ad_revenue_raw
               WHERE ad_revenue IS NOT NULL AND {REVENUE_DATE_SQL} IS NOT NULL GROUP BY 1, 2),
m AS (SELECT channel_id, ({SESSION_TIME_SQL})::date AS day, show_name, sum(greatest(coalesce(duration_minutes, 0), 0)) AS minutes
      FROM viewership_logs WHERE channel_id IS NOT NULL AND {SESSION_TIME_SQL} IS NOT NULL GROUP BY ALL HAVING minutes > 0),
t AS (SELECT channel_id, day, sum(minutes) AS total FROM m GROUP BY ALL),
parts AS (SELECT show_name, minutes, coalesce(revenue, 0) * minutes / total AS part
          FROM m JOIN t USING (channel_id, day) LEFT JOIN daily USING (channel_id, day)
          UNION ALL
          SELECT NULL, 0, revenue FROM daily ANTI JOIN t USING (channel_id, day))
SELECT show_name, sum(minutes)::bigint AS watch_minutes, sum(part) AS allocated_revenue FROM parts GROUP BY 1
"""


def channel_revenue_at_proposed_rate_of(logs: DataFrame) -> DataFrame:
    """Session revenue per channel, and what the same ads would earn at the network's mean rate.

    The network's rate comes from the per-channel sums inside the same plan.
    """
    rows = logs.select("channel_id", "ads_watched", cents("ad_revenue").alias("revenue")).where("ads_watched >= 0 AND revenue >= 0")
    channels = rows.groupBy("channel_id").agg(F.sum("ads_watched").alias("ads"), F.sum("revenue").alias("revenue"))
    rate = channels.agg(F.round(F.try_divide(F.sum("revenue"), F.sum("ads").cast("decimal(18,0)")), 2).alias("rate")).scalar()
    rated = channels.withColumn("rate", rate).withColumn("proposed_revenue", session_revenue("ads", "rate"))
    return rated.select(
        "channel_id",
        "ads",
        F.col("revenue").cast("double").alias("revenue"),
        F.col("rate").cast("double").alias("proposed_rate"),
        "proposed_revenue",
        (F.col("proposed_revenue").cast(MONEY) - F.col("revenue")).cast("double").alias("change"),
    )


def channel_revenue_at_proposed_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_revenue_at_proposed_rate_of(MediaTables(spark, data_dir).viewership_logs)


CHANNEL_REVENUE_AT_PROPOSED_RATE_SQL = """
WITH c AS (SELECT channel_id, sum(ads_watched)::bigint AS ads, sum(ad_revenue::double::decimal(18,2)) AS revenue
           FROM viewership_logs WHERE ads_watched >= 0 AND ad_revenue >= 0 GROUP BY 1),
r AS (SELECT round(sum(revenue)::double / nullif(sum(ads), 0), 2)::decimal(18,2) AS rate FROM c)
SELECT channel_id, ads, revenue::double AS revenue, rate::double AS proposed_rate, (ads * rate)::double AS proposed_revenue,
       (ads * rate - revenue)::double AS change
FROM c, r
"""
