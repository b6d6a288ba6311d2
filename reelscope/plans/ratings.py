"""Quarter-hour ratings: how many people watch each channel, and its share of all viewing.

Schedulers place programmes by these figures, and ad breaks are sold on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.plans.common import SESSION_TIME_SQL, with_session_time
from reelscope.sources.tables import MediaTables

QUARTER_SECONDS = 15 * 60
LONGEST_SESSION_MINUTES = 180


def watched_seconds(sessions: DataFrame, slot_seconds: int = QUARTER_SECONDS) -> DataFrame:
    """Seconds that each viewer watches each channel in each slot, shared time counted once.

    ``sessions`` has ``channel_id``, ``user_id`` and the Unix seconds ``start``
    and ``end`` (exclusive). Of sessions that start in the same second only the
    longest matters, so a viewer's slot never holds more rows than seconds,
    however often rows repeat.
    """
    slots = F.sequence(F.floor(F.col("start") / slot_seconds), F.floor((F.col("end") - 1) / slot_seconds))
    pieces = sessions.withColumn("slot", F.explode(slots)).select(
        "channel_id",
        "user_id",
        "slot",
        F.greatest("start", F.col("slot") * slot_seconds).alias("start"),
        F.least("end", (F.col("slot") + 1) * slot_seconds).alias("end"),
    )
    keys = ["channel_id", "user_id", "slot"]
    longest = pieces.groupBy(*keys, "start").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy(*keys).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.max("end").over(earlier))
    return longest.withColumn("fresh", F.greatest(fresh, F.lit(0))).groupBy(*keys).agg(F.sum("fresh").alias("seconds"))


def quarter_hour_ratings_of(logs: DataFrame) -> DataFrame:
    """Per channel and quarter hour: distinct viewers, average audience and share of all audiences.

    Sessions without a viewer, channel, readable time or a plausible duration
    do not count. A quarter hour that nobody watches has no row.
    """
    start = F.unix_seconds("session_time")
    plausible = F.col("duration_minutes").between(1, LONGEST_SESSION_MINUTES)
    sessions = (
        with_session_time(logs)
        .where(F.col("user_id").isNotNull() & F.col("channel_id").isNotNull() & F.col("session_time").isNotNull() & plausible)
        .select("channel_id", "user_id", start.alias("start"), (start + F.col("duration_minutes") * 60).alias("end"))
    )
    rated = watched_seconds(sessions).groupBy("channel_id", "slot").agg(F.count("*").alias("viewers"), F.sum("seconds").alias("seconds"))
    everyone = F.sum("seconds").over(Window.partitionBy("slot"))
    return rated.select(
        "channel_id",
        F.timestamp_seconds(F.col("slot") * QUARTER_SECONDS).alias("quarter_start"),
        "viewers",
        (F.col("seconds") / QUARTER_SECONDS).alias("average_audience"),
        (F.col("seconds") / everyone).alias("share"),
    )


def quarter_hour_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarter_hour_ratings_of(MediaTables(spark, data_dir).viewership_logs)


# Joins overlapping sessions into spells first and cuts those into quarter hours.
QUARTER_HOUR_RATINGS_SQL = f"""
WITH t AS (SELECT user_id, channel_id, duration_minutes, epoch({SESSION_TIME_SQL})::bigint AS a FROM viewership_logs),
s AS (SELECT *, a + duration_minutes * 60 AS b FROM t
      WHERE user_id IS NOT NULL AND channel_id IS NOT NULL AND a IS NOT NULL AND duration_minutes BETWEEN 1 AND 180),
f AS (SELECT *, coalesce(a > max(b) OVER (PARTITION BY user_id, channel_id ORDER BY a, b
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS fresh FROM s),
g AS (SELECT *, sum(fresh::int) OVER (PARTITION BY user_id, channel_id ORDER BY a, b, fresh DESC ROWS UNBOUNDED PRECEDING) AS spell FROM f),
i AS (SELECT user_id, channel_id, min(a) AS a, max(b) AS b FROM g GROUP BY user_id, channel_id, spell),
c AS (SELECT *, unnest(range(a // 900, (b - 1) // 900 + 1)) AS q FROM i),
w AS (SELECT channel_id, q, count(DISTINCT user_id) AS viewers,
             sum(least(b, (q + 1) * 900) - greatest(a, q * 900))::double AS seconds FROM c GROUP BY channel_id, q)
SELECT channel_id, make_timestamp(q * 900000000) AS quarter_start, viewers, seconds / 900 AS average_audience,
       seconds / sum(seconds) OVER (PARTITION BY q) AS share
FROM w
"""
