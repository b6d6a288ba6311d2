"""Approximate and sampled views of the viewing log, and show similarity.

Sketch-based aggregates (HyperLogLog++ for distinct viewers, a quantile
summary for percentiles, Misra-Gries for frequent shows) are combined per
task before the shuffle and keep a fixed amount of state per group,
however many sessions a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators.similarity import top_jaccard
from reelscope.operators.sketches import heavy_hitters
from reelscope.plans.common import ranked_top, with_session_time
from reelscope.sources.tables import MediaTables

# Relative standard error of the distinct-viewer estimate: 2%, so the 15% bound
# every estimate must meet is more than seven standard errors away.
VIEWER_RSD = 0.02
# Rank accuracy of the percentile summary (1 / accuracy of the rows).
PERCENTILE_ACCURACY = 10_000
# Counters per task for the frequent-shows sketch: error below N / 200.
TOP_SHOW_COUNTERS = 199


def approx_daily_viewers_of(logs: DataFrame, rsd: float = VIEWER_RSD) -> DataFrame:
    """Estimated distinct viewers per channel and day (HyperLogLog++)."""
    timed = with_session_time(logs).where(
        F.col("session_time").isNotNull() & F.col("channel_id").isNotNull() & F.col("user_id").isNotNull()
    )
    return timed.groupBy("channel_id", F.to_date("session_time").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("viewers_estimate")
    )


def approx_daily_viewers_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_viewers_of(MediaTables(spark, data_dir).viewership_logs)


def approx_duration_percentiles_of(logs: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of duration per logged genre."""
    rows = logs.where(F.col("genre").isNotNull() & F.col("duration_minutes").isNotNull())
    q = F.percentile_approx("duration_minutes", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("genre").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
    return agg.select(
        "genre",
        "sessions",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_duration_percentiles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_duration_percentiles_of(MediaTables(spark, data_dir).viewership_logs)


def approx_top_shows_of(logs: DataFrame, k: int = 20, counters: int = TOP_SHOW_COUNTERS) -> DataFrame:
    """The ``k`` most viewed shows from a frequent-items sketch."""
    sketch = heavy_hitters(logs.where(F.col("show_name").isNotNull()), "show_name", counters)
    top = ranked_top(sketch.withColumnRenamed("estimate", "views_estimate"), k, [F.desc("views_estimate"), F.asc("show_name")])
    return top.select("show_name", "views_estimate")


def approx_top_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_shows_of(MediaTables(spark, data_dir).viewership_logs)


# Sampling fractions: the dominant channel is thinned harder.
DOMINANT_CHANNEL = "CH000001"
DOMINANT_FRACTION = 0.002
DEFAULT_FRACTION = 0.01


def stratified_sample_of(
    logs: DataFrame,
    fractions: dict[str, float] | None = None,
    default_fraction: float = DEFAULT_FRACTION,
    seed: int = 7,
) -> DataFrame:
    """Keep each session independently with its channel's probability.

    The random number of a row is a seeded hash of its values and, for equal
    rows, of its number among them. The same seed thus gives the same sample
    however the rows are stored or partitioned.
    """
    fractions = fractions if fractions is not None else {DOMINANT_CHANNEL: DOMINANT_FRACTION}
    p = F.lit(default_fraction)
    for channel, f in fractions.items():
        p = F.when(F.col("channel_id") == channel, F.lit(f)).otherwise(p)
    columns = ["session_id", "user_id", "channel_id", "show_name", "timestamp", "duration_minutes"]
    rows = logs.groupBy(*columns).agg(F.count("*").alias("copies"))
    numbered = rows.select(*columns, F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    uniform = F.pmod(F.xxhash64(F.lit(seed), *columns, "copy"), F.lit(1 << 52)) / float(1 << 52)
    return numbered.where(uniform < p).select(*columns)


def stratified_session_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_sample_of(MediaTables(spark, data_dir).viewership_logs)


def show_co_viewing_similarity_of(logs: DataFrame, k: int = 5) -> DataFrame:
    """For every show, the ``k`` shows with the most similar audiences (Jaccard)."""
    top = top_jaccard(logs, "user_id", "show_name", k)
    return top.select(
        F.col("item_a").alias("show_name"), "rank", F.col("item_b").alias("similar_show"), "jaccard", "shared"
    )


def show_co_viewing_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return show_co_viewing_similarity_of(MediaTables(spark, data_dir).viewership_logs)


SHOW_CO_VIEWING_SIMILARITY_SQL = """
WITH a AS (SELECT DISTINCT show_name, user_id FROM viewership_logs WHERE show_name IS NOT NULL AND user_id IS NOT NULL),
n AS (SELECT show_name, count(*) AS n FROM a GROUP BY 1),
s AS (SELECT x.show_name AS sa, y.show_name AS sb, count(*) AS shared FROM a x JOIN a y
      ON x.user_id = y.user_id AND x.show_name <> y.show_name GROUP BY 1, 2),
j AS (SELECT sa, sb, shared, shared::double / (na.n + nb.n - shared) AS jaccard FROM s
      JOIN n na ON na.show_name = sa JOIN n nb ON nb.show_name = sb),
r AS (SELECT *, row_number() OVER (PARTITION BY sa ORDER BY jaccard DESC, sb) AS rank FROM j)
SELECT sa AS show_name, rank::int AS rank, sb AS similar_show, jaccard, shared FROM r WHERE rank <= 5
"""
