"""Audience reports over the batch viewing log.

Every report is an aggregation that Spark runs in two phases: each task
combines its rows per group before the shuffle, so a channel carrying a large
share of all sessions costs one partial row per task, not one task holding
its sessions. Dimension lookups join a size-checked broadcast of the channel
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.config import ensure_checkpoint_dir
from reelscope.functions import measures as M
from reelscope.functions.times import parse_live_flag
from reelscope.operators.joins import broadcast_if_small, channel_attributes, with_channel_attributes
from reelscope.plans.common import MONEY_SUM_SQL, SESSION_TIME_SQL, ranked_top, with_session_time
from reelscope.sources.tables import MediaTables


# --- top channels and shows -------------------------------------------------


def top_channels_of(logs: DataFrame, channel_metadata: DataFrame, k: int = 10) -> DataFrame:
    """The k channels with the most watch minutes, with views and viewers."""
    per_channel = (
        logs.where(F.col("channel_id").isNotNull())
        .groupBy("channel_id")
        .agg(M.views(), M.watch_minutes(), M.viewers())
    )
    top = ranked_top(per_channel, k, [F.desc("watch_minutes"), F.asc("channel_id")])
    names = channel_attributes(channel_metadata, ["channel_name"]).select(
        "channel_id", F.trim("channel_name").alias("channel_name")
    )
    return top.join(broadcast_if_small(names), "channel_id", "left").select(
        "rank", "channel_id", "channel_name", "views", "watch_minutes", "viewers"
    )


def top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MediaTables(spark, data_dir)
    return top_channels_of(t.viewership_logs, t.channel_metadata)


TOP_CHANNELS_SQL = """
WITH agg AS (
  SELECT channel_id, count(*) AS views,
         coalesce(sum(duration_minutes), 0)::bigint AS watch_minutes,
         count(DISTINCT user_id) AS viewers
  FROM viewership_logs WHERE channel_id IS NOT NULL GROUP BY channel_id),
names AS (SELECT channel_id, trim(any_value(channel_name)) AS channel_name
          FROM channel_metadata GROUP BY channel_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY watch_minutes DESC, channel_id) AS rank FROM agg)
SELECT rank::int AS rank, r.channel_id, n.channel_name, views, watch_minutes, viewers
FROM ranked r LEFT JOIN names n USING (channel_id) WHERE rank <= 10
"""


def top_shows_of(logs: DataFrame, k: int = 10) -> DataFrame:
    """The k shows with the most watch minutes, with views and viewers."""
    per_show = (
        logs.where(F.col("show_name").isNotNull())
        .groupBy("show_name")
        .agg(M.views(), M.watch_minutes(), M.viewers())
    )
    top = ranked_top(per_show, k, [F.desc("watch_minutes"), F.asc("show_name")])
    return top.select("rank", "show_name", "views", "watch_minutes", "viewers")


def top_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_shows_of(MediaTables(spark, data_dir).viewership_logs)


TOP_SHOWS_SQL = """
WITH agg AS (
  SELECT show_name, count(*) AS views,
         coalesce(sum(duration_minutes), 0)::bigint AS watch_minutes,
         count(DISTINCT user_id) AS viewers
  FROM viewership_logs WHERE show_name IS NOT NULL GROUP BY show_name),
ranked AS (SELECT *, row_number() OVER (ORDER BY watch_minutes DESC, show_name) AS rank FROM agg)
SELECT rank::int AS rank, show_name, views, watch_minutes, viewers FROM ranked WHERE rank <= 10
"""


# --- time of day, devices, engagement --------------------------------------


def peak_viewing_hours_of(logs: DataFrame) -> DataFrame:
    """Views and watch minutes per hour of day, ranked by views (ties share)."""
    timed = with_session_time(logs).where(F.col("session_time").isNotNull())
    per_hour = timed.groupBy(F.hour("session_time").alias("hour")).agg(M.views(), M.watch_minutes())
    # At most 24 rows reach this window.
    return per_hour.withColumn(
        "rank", F.rank().over(Window.orderBy(F.desc("views"))).cast("int")
    ).select("hour", "views", "watch_minutes", "rank")


def peak_viewing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_viewing_hours_of(MediaTables(spark, data_dir).viewership_logs)


PEAK_VIEWING_HOURS_SQL = f"""
WITH t AS (SELECT *, {SESSION_TIME_SQL} AS ts FROM viewership_logs),
agg AS (SELECT hour(ts)::int AS hour, count(*) AS views,
               coalesce(sum(duration_minutes), 0)::bigint AS watch_minutes
        FROM t WHERE ts IS NOT NULL GROUP BY 1)
SELECT hour, views, watch_minutes, (rank() OVER (ORDER BY views DESC))::int AS rank FROM agg
"""


def device_preferences_of(logs: DataFrame) -> DataFrame:
    """Views per (device, platform) and each platform's share of its device."""
    pairs = logs.groupBy("device", "platform").agg(M.views())
    # The per-device total is a second small aggregation joined back, rather
    # than a window, so no device's pairs need to meet in one task.
    totals = pairs.groupBy("device").agg(F.sum("views").alias("_device_views"))
    joined = pairs.join(totals, pairs["device"].eqNullSafe(totals["device"])).drop(totals["device"])
    return joined.select(
        "device", "platform", "views", (F.col("views") / F.col("_device_views")).alias("share")
    )


def device_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_preferences_of(MediaTables(spark, data_dir).viewership_logs)


DEVICE_PREFERENCES_SQL = """
WITH p AS (SELECT device, platform, count(*) AS views FROM viewership_logs GROUP BY ALL)
SELECT device, platform, views,
       views::double / sum(views) OVER (PARTITION BY device) AS share
FROM p
"""


def engagement_completion_of(logs: DataFrame, dims: list[str] | None = None, threshold: float = 90.0) -> DataFrame:
    """Mean engagement, mean completion and share completed per group."""
    dims = dims or ["channel_id"]
    completion = F.col("completion_percentage")
    return logs.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("sessions"),
        M.mean_of_cents("engagement_score", "avg_engagement"),
        M.mean_of_cents("completion_percentage", "avg_completion"),
        M.share(F.count_if(M.cents(completion) >= threshold), F.count(completion)).alias("completed_share"),
    )


def engagement_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement_completion_of(MediaTables(spark, data_dir).viewership_logs)


ENGAGEMENT_COMPLETION_SQL = """
SELECT channel_id, count(*) AS sessions,
  sum(cast(cast(engagement_score AS double) AS decimal(18,2)))::double / nullif(count(engagement_score), 0) AS avg_engagement,
  sum(cast(cast(completion_percentage AS double) AS decimal(18,2)))::double / nullif(count(completion_percentage), 0) AS avg_completion,
  count(*) FILTER (WHERE cast(cast(completion_percentage AS double) AS decimal(18,2)) >= 90)::double
    / nullif(count(completion_percentage), 0) AS completed_share
FROM viewership_logs GROUP BY channel_id
"""


def content_monetization_of(logs: DataFrame, channel_metadata: DataFrame) -> DataFrame:
    """Revenue, revenue per ad and per watched hour by channel genre and language."""
    enriched = with_channel_attributes(
        logs, channel_metadata, {"genre": "channel_genre", "language": "channel_language"}
    )
    agg = enriched.groupBy(
        F.col("channel_genre").alias("genre"), F.col("channel_language").alias("language")
    ).agg(
        M.revenue(),
        F.coalesce(F.sum(F.col("ads_watched").cast("bigint")), F.lit(0).cast("bigint")).alias("ads"),
        M.watch_minutes(),
    )
    return agg.select(
        "genre",
        "language",
        "revenue",
        "ads",
        "watch_minutes",
        M.share(F.col("revenue"), F.col("ads")).alias("revenue_per_ad"),
        M.share(F.col("revenue"), F.col("watch_minutes") / 60.0).alias("revenue_per_watch_hour"),
    )


def content_monetization(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MediaTables(spark, data_dir)
    return content_monetization_of(t.viewership_logs, t.channel_metadata)


CONTENT_MONETIZATION_SQL = f"""
WITH ch AS (SELECT channel_id, any_value(genre) AS genre, any_value(language) AS language
            FROM channel_metadata GROUP BY channel_id),
j AS (SELECT v.*, coalesce(ch.genre, 'Unknown') AS cg, coalesce(ch.language, 'Unknown') AS cl
      FROM viewership_logs v LEFT JOIN ch ON v.channel_id = ch.channel_id),
agg AS (SELECT cg AS genre, cl AS language, {MONEY_SUM_SQL} AS revenue,
               coalesce(sum(ads_watched), 0)::bigint AS ads,
               coalesce(sum(duration_minutes), 0)::bigint AS watch_minutes
        FROM j GROUP BY 1, 2)
SELECT genre, language, revenue, ads, watch_minutes,
       revenue / nullif(ads, 0)::double AS revenue_per_ad,
       revenue / nullif(watch_minutes / 60.0, 0)::double AS revenue_per_watch_hour
FROM agg
"""


def viewing_behavior_of(logs: DataFrame, dims: list | None = None) -> DataFrame:
    """Views, mean duration and mean buffering per live flag and log tier."""
    keyed = logs.withColumn("is_live", parse_live_flag("is_live"))
    dims = dims or ["is_live", "subscription_type"]
    return keyed.groupBy(*dims).agg(
        M.views(), M.mean("duration_minutes", "avg_duration"), M.mean("buffer_count", "avg_buffer")
    )


def viewing_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return viewing_behavior_of(MediaTables(spark, data_dir).viewership_logs)


VIEWING_BEHAVIOR_SQL = """
SELECT CASE lower(trim(is_live)) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_live,
       subscription_type, count(*) AS views,
       avg(duration_minutes)::double AS avg_duration, avg(buffer_count)::double AS avg_buffer
FROM viewership_logs GROUP BY 1, 2
"""


def buffering_quality_by_device_of(logs: DataFrame, heavy: int = 2) -> DataFrame:
    """Buffering per device and platform; completion of heavy vs light buffering."""
    buf = F.col("buffer_count")
    done = F.col("completion_percentage").cast("double")
    is_heavy = buf >= heavy
    return logs.groupBy("device", "platform").agg(
        F.count(F.lit(1)).alias("sessions"),
        M.mean("buffer_count", "avg_buffer"),
        M.share(F.count_if(is_heavy), F.count(buf)).alias("heavy_share"),
        F.avg(F.when(is_heavy, done)).alias("completion_heavy"),
        F.avg(F.when(buf < heavy, done)).alias("completion_light"),
    )


def buffering_quality_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return buffering_quality_by_device_of(MediaTables(spark, data_dir).viewership_logs)


BUFFERING_QUALITY_BY_DEVICE_SQL = """
SELECT device, platform, count(*) AS sessions, avg(buffer_count)::double AS avg_buffer,
  count(*) FILTER (WHERE buffer_count >= 2)::double / nullif(count(buffer_count), 0) AS heavy_share,
  avg(completion_percentage::double) FILTER (WHERE buffer_count >= 2) AS completion_heavy,
  avg(completion_percentage::double) FILTER (WHERE buffer_count < 2) AS completion_light
FROM viewership_logs GROUP BY 1, 2
"""


def language_reach_by_region_of(logs: DataFrame, channel_metadata: DataFrame) -> DataFrame:
    """Distinct viewers and watch minutes by channel language and session region."""
    enriched = with_channel_attributes(logs, channel_metadata, {"language": "language"})
    return enriched.groupBy("language", "region").agg(M.viewers(), M.watch_minutes())


def language_reach_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MediaTables(spark, data_dir)
    return language_reach_by_region_of(t.viewership_logs, t.channel_metadata)


LANGUAGE_REACH_BY_REGION_SQL = """
WITH ch AS (SELECT channel_id, any_value(language) AS language FROM channel_metadata GROUP BY channel_id)
SELECT coalesce(ch.language, 'Unknown') AS language, v.region,
       count(DISTINCT v.user_id) AS viewers, coalesce(sum(v.duration_minutes), 0)::bigint AS watch_minutes
FROM viewership_logs v LEFT JOIN ch ON v.channel_id = ch.channel_id GROUP BY 1, 2
"""


def show_reach_by_channel_of(logs: DataFrame) -> DataFrame:
    """Views, watch minutes and viewers of every show on every channel carrying it."""
    return (
        logs.where(F.col("channel_id").isNotNull() & F.col("show_name").isNotNull())
        .groupBy("channel_id", "show_name")
        .agg(M.views(), M.watch_minutes(), M.viewers())
    )


def show_reach_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return show_reach_by_channel_of(MediaTables(spark, data_dir).viewership_logs)


SHOW_REACH_BY_CHANNEL_SQL = """
SELECT channel_id, show_name, count(*) AS views,
       coalesce(sum(duration_minutes), 0)::bigint AS watch_minutes, count(DISTINCT user_id) AS viewers
FROM viewership_logs WHERE channel_id IS NOT NULL AND show_name IS NOT NULL GROUP BY 1, 2
"""


def revenue_cube_of(logs: DataFrame) -> DataFrame:
    """Views and revenue for every subset of (genre, device, region).

    ``cube`` expands each row into the eight groupings before the partial
    aggregation, so subtotals cost one shuffle, not eight.
    """
    cubed = logs.cube("genre", "device", "region").agg(
        M.views(), M.revenue(), F.grouping_id("genre", "device", "region").alias("_gid")
    )
    return cubed.select("genre", "device", "region", F.col("_gid").cast("int").alias("level"), "views", "revenue")


def revenue_cube_genre_device_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_cube_of(MediaTables(spark, data_dir).viewership_logs)


REVENUE_CUBE_GENRE_DEVICE_REGION_SQL = f"""
SELECT genre, device, region, grouping(genre, device, region)::int AS level,
       count(*) AS views, {MONEY_SUM_SQL} AS revenue
FROM viewership_logs GROUP BY CUBE (genre, device, region)
"""


# --- daily series -----------------------------------------------------------


def rolling_7day_channel_minutes_of(logs: DataFrame, days: int = 7) -> DataFrame:
    """Watch minutes per channel and day, and over the trailing ``days`` days.

    The trailing sum is computed without a per-channel window: each daily
    total is copied to the ``days`` days it contributes to (a narrow
    explode) and summed by (channel, day), then kept only on days that have
    sessions. A channel with a large share of sessions still produces one row
    per day, so no task holds a whole channel.
    """
    daily = (
        with_session_time(logs)
        .where(F.col("session_time").isNotNull() & F.col("channel_id").isNotNull())
        .groupBy("channel_id", F.to_date("session_time").alias("day"))
        .agg(F.coalesce(F.sum(F.col("duration_minutes").cast("bigint")), F.lit(0).cast("bigint")).alias("day_minutes"))
    )
    spread = daily.select(
        "channel_id",
        F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))).alias("day"),
        F.col("day_minutes").alias("_m"),
    )
    rolling = spread.groupBy("channel_id", "day").agg(F.sum("_m").alias("rolling_7d_minutes"))
    return daily.join(rolling, ["channel_id", "day"]).select(
        "channel_id", "day", "day_minutes", "rolling_7d_minutes"
    )


def rolling_7day_channel_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_7day_channel_minutes_of(MediaTables(spark, data_dir).viewership_logs)


ROLLING_7DAY_CHANNEL_MINUTES_SQL = f"""
WITH t AS (SELECT channel_id, ({SESSION_TIME_SQL})::date AS day, duration_minutes FROM viewership_logs),
d AS (SELECT channel_id, day, coalesce(sum(duration_minutes), 0)::bigint AS day_minutes
      FROM t WHERE day IS NOT NULL AND channel_id IS NOT NULL GROUP BY 1, 2)
SELECT a.channel_id, a.day, a.day_minutes, sum(b.day_minutes)::bigint AS rolling_7d_minutes
FROM d a JOIN d b ON a.channel_id = b.channel_id AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY 1, 2, 3
"""


def show_rank_within_genre_daily_of(logs: DataFrame, k: int = 3) -> DataFrame:
    """For each day and logged genre, the k most viewed shows.

    Views are aggregated per (day, genre, show) first; the ranking window
    then sees one row per show, never the sessions themselves.
    """
    per_show = (
        with_session_time(logs)
        .where(F.col("session_time").isNotNull() & F.col("genre").isNotNull() & F.col("show_name").isNotNull())
        .groupBy(F.to_date("session_time").alias("day"), "genre", "show_name")
        .agg(M.views())
    )
    w = Window.partitionBy("day", "genre").orderBy(F.desc("views"), F.asc("show_name"))
    return (
        per_show.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("day", "genre", "rank", "show_name", "views")
    )


def show_rank_within_genre_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return show_rank_within_genre_daily_of(MediaTables(spark, data_dir).viewership_logs)


SHOW_RANK_WITHIN_GENRE_DAILY_SQL = f"""
WITH t AS (SELECT ({SESSION_TIME_SQL})::date AS day, genre, show_name FROM viewership_logs),
a AS (SELECT day, genre, show_name, count(*) AS views FROM t
      WHERE day IS NOT NULL AND genre IS NOT NULL AND show_name IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY day, genre ORDER BY views DESC, show_name) AS rank FROM a)
SELECT day, genre, rank::int AS rank, show_name, views FROM r WHERE rank <= 3
"""


# --- enrichment and dimension checks ---------------------------------------


def enrich_sessions_with_channel_of(logs: DataFrame, channel_metadata: DataFrame) -> DataFrame:
    """Every session with its channel's genre and language (``Unknown`` if none)."""
    enriched = with_channel_attributes(
        logs.select("session_id", "channel_id"),
        channel_metadata,
        {"genre": "channel_genre", "language": "channel_language"},
    )
    return enriched.select("session_id", "channel_id", "channel_genre", "channel_language")


def enrich_sessions_with_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MediaTables(spark, data_dir)
    return enrich_sessions_with_channel_of(t.viewership_logs, t.channel_metadata)


ENRICH_SESSIONS_WITH_CHANNEL_SQL = """
WITH ch AS (SELECT channel_id, any_value(genre) AS genre, any_value(language) AS language
            FROM channel_metadata GROUP BY channel_id)
SELECT v.session_id, v.channel_id, coalesce(ch.genre, 'Unknown') AS channel_genre,
       coalesce(ch.language, 'Unknown') AS channel_language
FROM viewership_logs v LEFT JOIN ch ON v.channel_id = ch.channel_id
"""


def genre_mismatch_sessions_of(logs: DataFrame, channel_metadata: DataFrame) -> DataFrame:
    """Per channel, sessions whose logged genre differs from the catalogued one."""
    genres = channel_attributes(channel_metadata, ["genre"]).where(F.col("genre").isNotNull())
    side = broadcast_if_small(genres.select("channel_id", F.col("genre").alias("_cat")))
    joined = logs.select("channel_id", "genre").join(side, "channel_id")
    differs = F.coalesce(F.lower(F.trim("genre")) != F.lower(F.trim("_cat")), F.lit(True))
    agg = joined.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(differs).alias("mismatched")
    )
    return agg.withColumn("share", F.col("mismatched") / F.col("sessions"))


def genre_mismatch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MediaTables(spark, data_dir)
    return genre_mismatch_sessions_of(t.viewership_logs, t.channel_metadata)


GENRE_MISMATCH_SESSIONS_SQL = """
WITH ch AS (SELECT channel_id, any_value(genre) AS cat FROM channel_metadata
            WHERE genre IS NOT NULL GROUP BY channel_id)
SELECT v.channel_id, count(*) AS sessions,
       count(*) FILTER (WHERE coalesce(lower(trim(v.genre)) <> lower(trim(ch.cat)), true)) AS mismatched,
       count(*) FILTER (WHERE coalesce(lower(trim(v.genre)) <> lower(trim(ch.cat)), true))::double / count(*) AS share
FROM viewership_logs v JOIN ch ON v.channel_id = ch.channel_id GROUP BY 1
"""


def build_show_dimension_of(logs: DataFrame, prefix: str = "SH", width: int = 5) -> DataFrame:
    """Sequential padded ids for every distinct show title, with session counts.

    Titles are numbered in code-point order without a single-task window:
    the distinct titles are range-partitioned by ``orderBy``, each partition
    is numbered locally, and a prefix sum of partition sizes (one row per
    partition) gives every partition its offset.
    """
    shows = logs.where(F.col("show_name").isNotNull()).groupBy("show_name").agg(
        F.count(F.lit(1)).alias("sessions")
    )
    numbered = assign_sequential_ids(shows, "show_name", "n")
    fmt = f"{prefix}%0{width}d"
    return numbered.select(F.format_string(fmt, F.col("n")).alias("show_id"), "show_name", "sessions")


def assign_sequential_ids(df: DataFrame, order_col: str, id_col: str) -> DataFrame:
    """Number rows 1..n by ``order_col`` across partitions, without a global window."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(order_col).withColumn("_part", F.spark_partition_id())
    # Written once to the checkpoint folder, so the sizes and the local
    # numbers below come from the same range partitioning.
    local = ordered.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(order_col))
    ).checkpoint()
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition reaches this window.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset")
    )


def build_show_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_show_dimension_of(MediaTables(spark, data_dir).viewership_logs)


BUILD_SHOW_DIMENSION_SQL = """
WITH s AS (SELECT show_name, count(*) AS sessions FROM viewership_logs WHERE show_name IS NOT NULL GROUP BY 1)
SELECT printf('SH%05d', row_number() OVER (ORDER BY show_name)) AS show_id, show_name, sessions FROM s
"""
