"""Viewing activity in order: visits, channel switches, PageRank, concurrency.

All of these depend on the order of a viewer's sessions. They are built on
the bucketed operators of ``reelscope.operators.ordered`` so that a viewer
or channel with a very large share of sessions is split across tasks by
time bucket instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators.graph import pagerank
from reelscope.operators.ordered import add_minutes, consecutive_pairs, peak_concurrency, sessionize
from reelscope.plans.common import SESSION_TIME_SQL, with_session_time
from reelscope.sources.tables import MediaTables

VISIT_GAP_SECONDS = 30 * 60


def _timed_sessions(logs: DataFrame) -> DataFrame:
    timed = with_session_time(logs).where(F.col("session_time").isNotNull() & F.col("user_id").isNotNull())
    return timed.withColumn("session_end", add_minutes("session_time", "duration_minutes"))


def user_activity_sessions_of(logs: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits per viewer: sessions separated by more than ``gap_seconds`` of inactivity."""
    timed = _timed_sessions(logs).select("user_id", "session_time", "session_end", "duration_minutes")
    visits = sessionize(timed, "user_id", "session_time", "session_end", gap_seconds)
    return visits.groupBy("user_id", "visit_start").agg(
        F.max("session_end").alias("visit_end"),
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum(F.col("duration_minutes").cast("bigint")), F.lit(0).cast("bigint")).alias("watch_minutes"),
    ).select("user_id", "visit_start", "visit_end", "sessions", "watch_minutes")


def user_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_activity_sessions_of(MediaTables(spark, data_dir).viewership_logs)


USER_ACTIVITY_SESSIONS_SQL = f"""
WITH t AS (SELECT user_id, {SESSION_TIME_SQL} AS ts, duration_minutes FROM viewership_logs),
s AS (SELECT user_id, ts, ts + to_minutes(coalesce(duration_minutes, 0)) AS te, duration_minutes FROM t
      WHERE ts IS NOT NULL AND user_id IS NOT NULL),
p AS (SELECT *, max(te) OVER (PARTITION BY user_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe
      FROM s),
f AS (SELECT *, CASE WHEN pe IS NULL OR ts > pe + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS nv FROM p),
g AS (SELECT *, sum(nv) OVER (PARTITION BY user_id ORDER BY ts, nv DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vid FROM f)
SELECT user_id, min(ts) AS visit_start, max(te) AS visit_end, count(*) AS sessions,
       coalesce(sum(duration_minutes), 0)::bigint AS watch_minutes
FROM g GROUP BY user_id, vid
"""


def channel_switches(logs: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS, over_unknown: bool = True) -> DataFrame:
    """Consecutive session pairs of a viewer that change channel within the gap.

    Sessions without a channel are passed over; with ``over_unknown`` false
    they stand between their neighbours, which then are no pair.
    """
    timed = _timed_sessions(logs)
    if over_unknown:
        timed = timed.where(F.col("channel_id").isNotNull())
    pairs = consecutive_pairs(
        timed,
        key="user_id",
        order=["session_time", "session_id", "channel_id"],
        carry=["session_end"],
        time_col="session_time",
    )
    within = F.unix_micros("next_session_time") <= F.unix_micros("prev_session_end") + F.lit(gap_seconds * 1_000_000)
    return pairs.where((F.col("prev_channel_id") != F.col("next_channel_id")) & within).select(
        "user_id", F.col("prev_channel_id").alias("from_channel"), F.col("next_channel_id").alias("to_channel")
    )


def channel_switch_transitions_of(logs: DataFrame, over_unknown: bool = True) -> DataFrame:
    """How often viewers move from one channel to another within a visit."""
    return channel_switches(logs, over_unknown=over_unknown).groupBy("from_channel", "to_channel").agg(
        F.count(F.lit(1)).alias("transitions")
    )


def channel_switch_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_switch_transitions_of(MediaTables(spark, data_dir).viewership_logs)


CHANNEL_SWITCH_TRANSITIONS_SQL = f"""
WITH t AS (SELECT user_id, session_id, channel_id, {SESSION_TIME_SQL} AS ts, duration_minutes FROM viewership_logs),
s AS (SELECT *, ts + to_minutes(coalesce(duration_minutes, 0)) AS te FROM t
      WHERE ts IS NOT NULL AND user_id IS NOT NULL AND channel_id IS NOT NULL),
p AS (SELECT channel_id AS b, ts AS bt,
             lag(channel_id) OVER w AS a, lag(te) OVER w AS ae
      FROM s WINDOW w AS (PARTITION BY user_id ORDER BY ts, session_id NULLS FIRST, channel_id))
SELECT a AS from_channel, b AS to_channel, count(*) AS transitions FROM p
WHERE a IS NOT NULL AND a <> b AND bt <= ae + INTERVAL 30 MINUTE GROUP BY 1, 2
"""


def device_switching_viewers_of(logs: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Viewers who change device within a visit, per pair of devices, with the visits in which they do.

    Shows where people would want to continue watching on another screen.
    Sessions without a device lengthen a visit but are no switch; repeated rows
    count once.
    """
    minutes = F.greatest("duration_minutes", F.lit(0))
    timed = _timed_sessions(logs.withColumn("duration_minutes", minutes))
    timed = timed.select("user_id", "session_time", "session_id", "device", "session_end").distinct()
    order = ["session_time", "session_id", "device"]
    visits = sessionize(timed, "user_id", "session_time", "session_end", gap_seconds, order=order)
    pairs = consecutive_pairs(visits.where("device is not null"), "user_id", order, ["visit_start"], "session_time")
    switches = pairs.where("prev_device <> next_device and prev_visit_start = next_visit_start")
    devices = ["user_id", F.col("prev_device").alias("from_device"), F.col("next_device").alias("to_device")]
    per_visit = switches.groupBy(*devices, "next_visit_start").agg(F.count("*").alias("n"))
    return per_visit.groupBy("user_id", "from_device", "to_device").agg(F.sum("n").alias("switches"), F.count("*").alias("visits"))


def device_switching_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_switching_viewers_of(MediaTables(spark, data_dir).viewership_logs)


DEVICE_SWITCHING_VIEWERS_SQL = f"""
WITH t AS (SELECT DISTINCT user_id, session_id, device, {SESSION_TIME_SQL} AS ts, duration_minutes FROM viewership_logs),
s AS (SELECT *, ts + to_minutes(greatest(coalesce(duration_minutes, 0), 0)) AS te FROM t WHERE ts IS NOT NULL AND user_id IS NOT NULL),
p AS (SELECT *, max(te) OVER (PARTITION BY user_id ORDER BY ts, session_id, device, te ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM s),
v AS (SELECT *, sum(CASE WHEN pe IS NULL OR ts > pe + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY ts, session_id, device, te ROWS UNBOUNDED PRECEDING) AS visit FROM p),
d AS (SELECT *, lag(device) OVER (PARTITION BY user_id, visit ORDER BY ts, session_id, device) AS before FROM v WHERE device IS NOT NULL)
SELECT user_id, before AS from_device, device AS to_device, count(*) AS switches, count(DISTINCT visit) AS visits
FROM d WHERE before <> device GROUP BY ALL
"""


def channel_switch_pagerank_of(logs: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of channels over the weighted graph of channel switches."""
    edges = channel_switch_transitions_of(logs, over_unknown=False).select(
        F.col("from_channel").alias("src"), F.col("to_channel").alias("dst"), F.col("transitions").alias("weight")
    )
    ranks = pagerank(edges, damping=damping)
    return ranks.select(F.col("node").alias("channel_id"), "pagerank")


def channel_switch_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_switch_pagerank_of(MediaTables(spark, data_dir).viewership_logs)


def peak_concurrent_viewers_of(logs: DataFrame) -> DataFrame:
    """Per channel and day, the most sessions playing at once and when first reached."""
    timed = (
        with_session_time(logs)
        .where(F.col("session_time").isNotNull() & F.col("channel_id").isNotNull() & (F.col("duration_minutes") >= 1))
        .select(
            "channel_id",
            F.to_date("session_time").alias("day"),
            F.col("session_time").alias("_s"),
            add_minutes("session_time", "duration_minutes").alias("_e"),
        )
    )
    return peak_concurrency(timed, ["channel_id", "day"], "_s", "_e")


def peak_concurrent_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_concurrent_viewers_of(MediaTables(spark, data_dir).viewership_logs)


PEAK_CONCURRENT_VIEWERS_SQL = f"""
WITH t AS (SELECT channel_id, {SESSION_TIME_SQL} AS ts, duration_minutes FROM viewership_logs),
s AS (SELECT channel_id, ts::date AS day, ts, ts + to_minutes(duration_minutes) AS te FROM t
      WHERE ts IS NOT NULL AND channel_id IS NOT NULL AND duration_minutes >= 1),
d AS (SELECT channel_id, day, ts AS t, 1 AS d FROM s UNION ALL SELECT channel_id, day, te, -1 FROM s),
n AS (SELECT channel_id, day, t, sum(d) AS d FROM d GROUP BY 1, 2, 3),
r AS (SELECT *, sum(d) OVER (PARTITION BY channel_id, day ORDER BY t ROWS UNBOUNDED PRECEDING) AS c FROM n)
SELECT channel_id, day, max(c)::bigint AS peak_concurrent, arg_min(t, (-c, t)) AS peak_time FROM r GROUP BY 1, 2
"""
