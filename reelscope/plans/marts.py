"""Stored summaries of the viewing log that dashboards read instead of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.config import new_work_dir
from reelscope.functions.measures import cents
from reelscope.functions.profiles import AGE_GROUPS, GENDERS, UNKNOWN, canonical_value
from reelscope.operators.joins import lookup_with_default, with_channel_attributes
from reelscope.operators.sketches import daily_viewer_sketches, rolling_viewers, store_days
from reelscope.plans.common import SESSION_TIME_SQL, with_session_time
from reelscope.sources.tables import MediaTables

MART_KEYS = ["day", "genre", "language", "gender", "age_group", "device"]
MEASURES = ["views", "watch_minutes", "ads", "revenue", "completed"]


def viewer_groups(profiles: DataFrame) -> DataFrame:
    """One (gender, age_group) per raw profile's ``user_id``: of several the first in code-point order."""
    cleaned = F.struct(canonical_value("col1", GENDERS).alias("gender"), canonical_value("col2", AGE_GROUPS).alias("age_group"))
    return profiles.where("col0 IS NOT NULL").groupBy(F.col("col0").alias("user_id")).agg(F.min(cleaned).alias("of")).select("user_id", "of.*")


def audience_mart(logs: DataFrame, channels: DataFrame, profiles: DataFrame) -> DataFrame:
    """The log's measures per day, catalogued content, viewer group and device.

    Sessions are summed per viewer, channel, device and day before either
    dimension is joined. Whatever is absent or unknown counts as ``Unknown``,
    so every measure adds up to its total over the log.
    """
    none = F.lit(0)
    sessions = (
        with_session_time(logs)
        .groupBy(F.to_date("session_time").alias("day"), "channel_id", "user_id", F.coalesce("device", F.lit(UNKNOWN)).alias("device"))
        .agg(
            F.count("*").alias("views"),
            F.coalesce(F.sum("duration_minutes"), none).alias("watch_minutes"),
            F.coalesce(F.sum("ads_watched"), none).alias("ads"),
            F.coalesce(F.sum(cents("ad_revenue")), none).alias("revenue"),
            F.count_if(F.col("completion_percentage") >= 90).alias("completed"),
        )
    )
    content = with_channel_attributes(sessions, channels, {"genre": "genre", "language": "language"})
    # Content is summed per viewer before the larger join, by viewer.
    per_viewer = content.groupBy("day", "genre", "language", "user_id", "device").agg(*[F.sum(m).alias(m) for m in MEASURES])
    grouped = lookup_with_default(per_viewer, viewer_groups(profiles), "user_id", {"gender": "gender", "age_group": "age_group"})
    return grouped.groupBy(*MART_KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES]).withColumn("revenue", F.col("revenue").cast("double"))


def build_audience_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboards' audience table, stored by day."""
    t = MediaTables(spark, data_dir)
    path = f"{new_work_dir(spark, 'audience-mart')}/mart"
    mart = audience_mart(t.viewership_logs, t.channel_metadata, t.demographics_raw)
    mart.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(path)
    return spark.read.schema(mart.schema).parquet(path).select(*MART_KEYS, *MEASURES)


def _canonical_sql(column: str, values: tuple[str, ...]) -> str:
    cases = " ".join(f"WHEN '{v.lower()}' THEN '{v}'" for v in values)
    return f"CASE lower(trim({column})) {cases} ELSE '{UNKNOWN}' END"


BUILD_AUDIENCE_MART_SQL = f"""
WITH c AS (SELECT channel_id, any_value(genre) AS genre, any_value(language) AS language FROM channel_metadata GROUP BY 1),
p AS (SELECT col0, min(({_canonical_sql('col1', GENDERS)}, {_canonical_sql('col2', AGE_GROUPS)})) AS g FROM demographics_raw GROUP BY 1)
SELECT ({SESSION_TIME_SQL})::date AS day, coalesce(c.genre, 'Unknown') AS genre, coalesce(c.language, 'Unknown') AS language,
       coalesce(g[1], 'Unknown') AS gender, coalesce(g[2], 'Unknown') AS age_group, coalesce(device, 'Unknown') AS device,
       count(*) AS views, coalesce(sum(duration_minutes), 0)::bigint AS watch_minutes, coalesce(sum(ads_watched), 0)::bigint AS ads,
       coalesce(sum(ad_revenue::double::decimal(18,2)), 0)::double AS revenue, count(*) FILTER (completion_percentage >= 90) AS completed
FROM viewership_logs v LEFT JOIN c ON v.channel_id = c.channel_id LEFT JOIN p ON v.user_id = p.col0
GROUP BY ALL
"""


def rolling_channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers of 7 and 28 days per channel and overall, estimated from stored daily summaries."""
    logs = with_session_time(MediaTables(spark, data_dir).viewership_logs)
    path = f"{new_work_dir(spark, 'viewer-sketches')}/sketches"
    store_days(daily_viewer_sketches(logs.withColumn("day", F.to_date("session_time"))), path)
    return rolling_viewers(spark.read.parquet(path), [7, 28])


# Exact figures; the estimates lie within 10 percent of them.
EXACT_CHANNEL_REACH_SQL = f"""
WITH s AS (SELECT DISTINCT channel_id, user_id, ({SESSION_TIME_SQL})::date AS day FROM viewership_logs
           WHERE channel_id IS NOT NULL AND user_id IS NOT NULL AND {SESSION_TIME_SQL} IS NOT NULL),
a AS (SELECT * FROM s UNION ALL SELECT DISTINCT NULL, user_id, day FROM s),
k AS (SELECT DISTINCT channel_id, day FROM a)
SELECT k.channel_id, k.day, count(DISTINCT CASE WHEN a.day > k.day - 7 THEN user_id END) AS viewers_7d,
       count(DISTINCT user_id) AS viewers_28d
FROM k JOIN a ON a.channel_id IS NOT DISTINCT FROM k.channel_id AND a.day BETWEEN k.day - 27 AND k.day
GROUP BY 1, 2
"""
