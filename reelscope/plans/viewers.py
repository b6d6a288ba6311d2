"""Viewer reports: profiles, segments, activity over time.

Sessions are joined to viewer profiles only after they are aggregated per
viewer (or per viewer and day), so the join sees at most one row per viewer
and key; a viewer with a very large share of sessions cannot skew it. NULL
user ids are kept apart and labelled ``Unknown`` without entering the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions import measures as M
from reelscope.functions.profiles import UNKNOWN
from reelscope.operators.conform import dedupe_profiles, distinct_channels, distinct_users as users_of, profile_conflicts
from reelscope.operators.joins import broadcast_if_small
from reelscope.plans.common import MONEY_SUM_SQL, SESSION_TIME_SQL, with_session_time
from reelscope.schemas import VIEWERSHIP_COLUMNS
from reelscope.sources.tables import MediaTables

# DuckDB form of the profile cleaning and deduplication rule.
PROFILES_SQL = """
WITH raw AS (
  SELECT col0 AS user_id, col1 AS gender, col2 AS age_group, col3 AS region, col4 AS subscription_type
  FROM demographics_raw
  WHERE NOT (col0 IS NOT DISTINCT FROM 'user_id' AND col1 IS NOT DISTINCT FROM 'gender'
             AND col2 IS NOT DISTINCT FROM 'age_group' AND col3 IS NOT DISTINCT FROM 'region'
             AND col4 IS NOT DISTINCT FROM 'subscription_type')),
clean AS (
  SELECT user_id,
    CASE lower(trim(gender)) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' WHEN 'other' THEN 'Other' ELSE 'Unknown' END AS gender,
    CASE lower(trim(age_group)) WHEN '<18' THEN '<18' WHEN '18-25' THEN '18-25' WHEN '26-35' THEN '26-35'
      WHEN '36-45' THEN '36-45' WHEN '46-60' THEN '46-60' WHEN '60+' THEN '60+' ELSE 'Unknown' END AS age_group,
    CASE lower(trim(region)) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South' WHEN 'east' THEN 'East'
      WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central' WHEN 'northeast' THEN 'Northeast'
      WHEN 'pan-india' THEN 'Pan-India' ELSE 'Unknown' END AS region,
    CASE lower(trim(subscription_type)) WHEN 'free' THEN 'Free' WHEN 'basic' THEN 'Basic'
      WHEN 'premium' THEN 'Premium' ELSE 'Unknown' END AS subscription_type
  FROM raw),
best AS (
  SELECT user_id, min((gender, age_group, region, subscription_type)) AS p, count(*) AS raw_rows
  FROM clean GROUP BY user_id),
profiles AS (
  SELECT user_id, p[1] AS gender, p[2] AS age_group, p[3] AS region, p[4] AS subscription_type, raw_rows
  FROM best)
"""


def _viewer_profiles(demographics_raw: DataFrame, columns: list[str]) -> DataFrame:
    return dedupe_profiles(demographics_raw).select("user_id", *columns)


def _attach_profile(per_user: DataFrame, demographics_raw: DataFrame, columns: list[str]) -> DataFrame:
    """Join one-row-per-(user, ...) aggregates to profile columns; misses are Unknown."""
    profiles = _viewer_profiles(demographics_raw, columns)
    joined = per_user.join(profiles, "user_id", "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in columns})


# --- segments ---------------------------------------------------------------


def revenue_by_demographic_of(
    logs: DataFrame, demographics_raw: DataFrame, dims: list[str] | None = None
) -> DataFrame:
    """Session revenue, ads and distinct viewers per profile segment."""
    dims = dims or ["gender", "age_group"]
    per_user = logs.groupBy("user_id").agg(
        F.sum(M.cents("ad_revenue")).alias("_rev"),
        F.sum(F.col("ads_watched").cast("bigint")).alias("_ads"),
    )
    segmented = _attach_profile(per_user, demographics_raw, dims)
    return segmented.groupBy(*dims).agg(
        F.coalesce(F.sum("_rev").cast("double"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("_ads"), F.lit(0).cast("bigint")).alias("ads"),
        F.count("user_id").alias("viewers"),
    )


def revenue_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MediaTables(spark, data_dir)
    return revenue_by_demographic_of(t.viewership_logs, t.demographics_raw)


REVENUE_BY_DEMOGRAPHIC_SQL = PROFILES_SQL + f"""
SELECT coalesce(p.gender, 'Unknown') AS gender, coalesce(p.age_group, 'Unknown') AS age_group,
       {MONEY_SUM_SQL} AS revenue, coalesce(sum(v.ads_watched), 0)::bigint AS ads,
       count(DISTINCT v.user_id) AS viewers
FROM viewership_logs v LEFT JOIN profiles p ON v.user_id = p.user_id GROUP BY 1, 2
"""


def demographic_trends_of(logs: DataFrame, demographics_raw: DataFrame, dim: str = "age_group") -> DataFrame:
    """Distinct viewers and watch minutes per day and profile segment."""
    per_user_day = (
        with_session_time(logs)
        .where(F.col("session_time").isNotNull())
        .groupBy("user_id", F.to_date("session_time").alias("day"))
        .agg(F.sum(F.col("duration_minutes").cast("bigint")).alias("_m"))
    )
    segmented = _attach_profile(per_user_day, demographics_raw, [dim])
    return segmented.groupBy("day", dim).agg(
        F.count("user_id").alias("viewers"),
        F.coalesce(F.sum("_m"), F.lit(0).cast("bigint")).alias("watch_minutes"),
    )


def demographic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MediaTables(spark, data_dir)
    return demographic_trends_of(t.viewership_logs, t.demographics_raw)


DEMOGRAPHIC_TRENDS_SQL = PROFILES_SQL + f"""
, t AS (SELECT *, ({SESSION_TIME_SQL})::date AS day FROM viewership_logs)
SELECT t.day, coalesce(p.age_group, 'Unknown') AS age_group, count(DISTINCT t.user_id) AS viewers,
       coalesce(sum(t.duration_minutes), 0)::bigint AS watch_minutes
FROM t LEFT JOIN profiles p ON t.user_id = p.user_id WHERE t.day IS NOT NULL GROUP BY 1, 2
"""


def tier_mismatch_sessions_of(logs: DataFrame, demographics_raw: DataFrame) -> DataFrame:
    """Sessions cross-tabulated by the log's tier and the profile's tier."""
    per_user = logs.groupBy("user_id", F.col("subscription_type").alias("log_tier")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    segmented = _attach_profile(per_user, demographics_raw, ["subscription_type"])
    return segmented.groupBy("log_tier", F.col("subscription_type").alias("profile_tier")).agg(
        F.sum("_n").alias("sessions")
    )


def tier_mismatch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MediaTables(spark, data_dir)
    return tier_mismatch_sessions_of(t.viewership_logs, t.demographics_raw)


TIER_MISMATCH_SESSIONS_SQL = PROFILES_SQL + """
SELECT v.subscription_type AS log_tier, coalesce(p.subscription_type, 'Unknown') AS profile_tier,
       count(*) AS sessions
FROM viewership_logs v LEFT JOIN profiles p ON v.user_id = p.user_id GROUP BY 1, 2
"""


# --- per-viewer activity ----------------------------------------------------


def user_viewing_summary_of(logs: DataFrame) -> DataFrame:
    """One row per viewer: sessions, minutes, channel variety, favourite genre, span."""
    timed = with_session_time(logs).where(F.col("user_id").isNotNull())
    totals = timed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        M.watch_minutes(),
        F.count_distinct("channel_id").alias("channels"),
        F.min("session_time").alias("first_seen"),
        F.max("session_time").alias("last_seen"),
    )
    genre_counts = (
        timed.where(F.col("genre").isNotNull())
        .groupBy("user_id", "genre")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    favourite = genre_counts.groupBy("user_id").agg(
        F.min_by("genre", F.struct(-F.col("_n"), F.col("genre"))).alias("favourite_genre")
    )
    return totals.join(favourite, "user_id", "left").select(
        "user_id", "sessions", "watch_minutes", "channels", "favourite_genre", "first_seen", "last_seen"
    )


def user_viewing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_viewing_summary_of(MediaTables(spark, data_dir).viewership_logs)


USER_VIEWING_SUMMARY_SQL = f"""
WITH t AS (SELECT *, {SESSION_TIME_SQL} AS ts FROM viewership_logs WHERE user_id IS NOT NULL),
g AS (SELECT user_id, genre, count(*) AS n FROM t WHERE genre IS NOT NULL GROUP BY 1, 2),
fav AS (SELECT user_id, arg_min(genre, (-n, genre)) AS favourite_genre FROM g GROUP BY 1)
SELECT t.user_id, count(*) AS sessions, coalesce(sum(duration_minutes), 0)::bigint AS watch_minutes,
       count(DISTINCT channel_id) AS channels, any_value(fav.favourite_genre) AS favourite_genre,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM t LEFT JOIN fav USING (user_id) GROUP BY t.user_id
"""


def _user_days(logs: DataFrame) -> DataFrame:
    return (
        with_session_time(logs)
        .where(F.col("session_time").isNotNull() & F.col("user_id").isNotNull())
        .select("user_id", F.to_date("session_time").alias("day"))
        .distinct()
    )


def new_vs_returning_viewers_daily_of(logs: DataFrame) -> DataFrame:
    """Distinct viewers per day, split into first-time and returning viewers."""
    days = _user_days(logs)
    first = days.groupBy("user_id").agg(F.min("day").alias("_first"))
    return (
        days.join(first, "user_id")
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("viewers"),
            F.count_if(F.col("day") == F.col("_first")).alias("new_viewers"),
        )
        .withColumn("returning_viewers", F.col("viewers") - F.col("new_viewers"))
    )


def new_vs_returning_viewers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_vs_returning_viewers_daily_of(MediaTables(spark, data_dir).viewership_logs)


NEW_VS_RETURNING_VIEWERS_DAILY_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, ({SESSION_TIME_SQL})::date AS day FROM viewership_logs
           WHERE user_id IS NOT NULL AND ({SESSION_TIME_SQL}) IS NOT NULL),
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY 1)
SELECT day, count(*) AS viewers, count(*) FILTER (WHERE day = first_day) AS new_viewers,
       count(*) - count(*) FILTER (WHERE day = first_day) AS returning_viewers
FROM d JOIN f USING (user_id) GROUP BY day
"""


def weekly_cohort_retention_of(logs: DataFrame) -> DataFrame:
    """Cohorts by the Monday of each viewer's first week, active users per later week."""
    weeks = (
        _user_days(logs)
        .select("user_id", F.date_trunc("week", F.col("day")).cast("date").alias("week"))
        .distinct()
    )
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        weeks.join(cohorts, "user_id")
        .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(sizes, "cohort_week").select(
        "cohort_week",
        "week_offset",
        "cohort_size",
        "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_cohort_retention_of(MediaTables(spark, data_dir).viewership_logs)


WEEKLY_COHORT_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT user_id, date_trunc('week', ({SESSION_TIME_SQL})::date)::date AS week
           FROM viewership_logs WHERE user_id IS NOT NULL AND ({SESSION_TIME_SQL}) IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, ((w.week - c.cohort_week) // 7)::int AS week_offset, any_value(s.cohort_size) AS cohort_size,
       count(*) AS active_users, count(*)::double / any_value(s.cohort_size) AS retention
FROM w JOIN c USING (user_id) JOIN s USING (cohort_week) GROUP BY 1, 2
"""


# --- profile tables and reference checks ------------------------------------


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set of user ids that have a profile."""
    return users_of(MediaTables(spark, data_dir).demographics_raw)


DISTINCT_USERS_SQL = PROFILES_SQL + "SELECT DISTINCT user_id FROM raw"


def dedupe_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned profile per user, the smallest when profiles conflict."""
    return dedupe_profiles(MediaTables(spark, data_dir).demographics_raw)


DEDUPE_DEMOGRAPHICS_SQL = PROFILES_SQL + """
SELECT user_id, gender, age_group, region, subscription_type, raw_rows FROM profiles
"""


def demographic_profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose cleaned profile rows disagree."""
    return profile_conflicts(MediaTables(spark, data_dir).demographics_raw)


DEMOGRAPHIC_PROFILE_CONFLICTS_SQL = PROFILES_SQL + """
SELECT user_id, count(DISTINCT (gender, age_group, region, subscription_type)) AS profiles,
       count(*) AS raw_rows
FROM clean GROUP BY user_id HAVING count(DISTINCT (gender, age_group, region, subscription_type)) > 1
"""


def orphan_session_references_of(
    logs: DataFrame, channel_metadata: DataFrame, demographics_raw: DataFrame
) -> DataFrame:
    """Sessions pointing at channels or users missing from their dimensions."""

    def orphans(key: str, known: DataFrame, kind: str) -> DataFrame:
        per_id = logs.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        missing = per_id.join(broadcast_if_small(known), key, "left_anti")
        return missing.agg(
            F.lit(kind).alias("kind"),
            F.coalesce(F.sum("_n"), F.lit(0).cast("bigint")).alias("sessions"),
            F.count(F.lit(1)).alias("distinct_ids"),
        )

    channels = distinct_channels(channel_metadata.select("channel_id"))
    users = users_of(demographics_raw)
    return orphans("channel_id", channels, "unknown_channel").unionByName(
        orphans("user_id", users, "unknown_user")
    )


def orphan_session_references(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MediaTables(spark, data_dir)
    return orphan_session_references_of(t.viewership_logs, t.channel_metadata, t.demographics_raw)


ORPHAN_SESSION_REFERENCES_SQL = PROFILES_SQL + """
SELECT 'unknown_channel' AS kind, count(*) AS sessions, count(DISTINCT channel_id) AS distinct_ids
FROM viewership_logs WHERE channel_id IS NOT NULL
  AND channel_id NOT IN (SELECT channel_id FROM channel_metadata WHERE channel_id IS NOT NULL)
UNION ALL
SELECT 'unknown_user', count(*), count(DISTINCT user_id)
FROM viewership_logs WHERE user_id IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM raw WHERE user_id IS NOT NULL)
"""


def duplicate_session_ids_of(logs: DataFrame) -> DataFrame:
    """Session ids on several rows: all rows and distinct rows (NULLs equal)."""
    per_row = logs.groupBy(*VIEWERSHIP_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("session_id")
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
    )


def duplicate_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_session_ids_of(MediaTables(spark, data_dir).viewership_logs)


DUPLICATE_SESSION_IDS_SQL = f"""
WITH r AS (SELECT session_id, count(*) AS n FROM viewership_logs GROUP BY {", ".join(VIEWERSHIP_COLUMNS)})
SELECT session_id, sum(n)::bigint AS rows, count(*) AS distinct_rows FROM r GROUP BY 1 HAVING sum(n) > 1
"""
