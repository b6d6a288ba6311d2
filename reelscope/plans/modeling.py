"""Audience models: segments, communities, recommendations, completion, forecasts.

All models train with Spark MLlib or plain DataFrame aggregates, so
training data is never collected to one machine: features are built with
aggregations, and MLlib's estimators run their iterations as distributed
jobs.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.config import ensure_checkpoint_dir
from reelscope.functions.times import parse_live_flag
from reelscope.operators import revenue as R
from reelscope.operators.graph import label_propagation
from reelscope.plans.audience import assign_sequential_ids
from reelscope.plans.common import with_session_time
from reelscope.sources.tables import MediaTables

log = logging.getLogger(__name__)

DEVICES = ("Mobile", "Tablet", "Smart TV", "Laptop")


# --- viewer segments --------------------------------------------------------


def viewer_features(logs: DataFrame) -> DataFrame:
    """Per viewer: watch time, device mix, live share and mean engagement."""
    live = parse_live_flag("is_live")
    aggs = [
        F.count(F.lit(1)).alias("sessions"),
        F.log1p(F.coalesce(F.sum("duration_minutes"), F.lit(0))).alias("log_watch_minutes"),
        F.coalesce(F.avg(live.cast("double")), F.lit(0.0)).alias("live_share"),
        F.coalesce(F.avg("engagement_score"), F.lit(0.0)).alias("mean_engagement"),
    ]
    aggs += [
        F.avg((F.col("device") == d).cast("double")).alias(f"share_{d.lower().replace(' ', '_')}") for d in DEVICES
    ]
    aggs.append(F.avg((~F.col("device").isin(*DEVICES)).cast("double")).alias("share_other_device"))
    return logs.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(*aggs).na.fill(0.0)


def viewer_segments_of(logs: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """K-means segments of viewers on standardised behaviour features."""
    feats = viewer_features(logs)
    cols = [c for c in feats.columns if c not in ("user_id", "sessions")]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(feats)
    return model.transform(feats).select("user_id", F.col("segment").cast("int"), "sessions", *cols)


def viewer_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    return viewer_segments_of(MediaTables(spark, data_dir).viewership_logs)


# --- co-viewing communities -------------------------------------------------


def co_viewing_communities_of(logs: DataFrame, iterations: int = 8) -> DataFrame:
    """Viewer communities by label propagation over the viewer-show graph.

    Edge weights are watch minutes; a viewer takes the community that its
    shows' audiences weigh most. Returns each viewer's community (the id of
    a member viewer) and the community size.
    """
    edges = (
        logs.where(F.col("user_id").isNotNull() & F.col("show_name").isNotNull())
        .groupBy("user_id", "show_name")
        .agg(F.coalesce(F.sum("duration_minutes"), F.lit(0)).cast("double").alias("minutes"))
        .withColumn("minutes", F.col("minutes") + F.lit(1.0))
    )
    labels = label_propagation(edges, "user_id", "show_name", "minutes", iterations)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("user_id"), F.col("label").alias("community"), "community_size"
    )


def viewer_co_viewing_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return co_viewing_communities_of(MediaTables(spark, data_dir).viewership_logs)


# --- recommendations --------------------------------------------------------


def show_recommendations_of(logs: DataFrame, k: int = 10, rank: int = 16, seed: int = 3) -> DataFrame:
    """Ten unseen shows per viewer from implicit-feedback ALS on watch minutes.

    ALS scores (viewer, show) pairs in blocks and keeps a bounded top list
    per viewer. A viewer who has seen ``s`` shows needs ``k + s``
    candidates for ``k`` unseen ones to remain, so viewers are grouped by
    the next power of two of ``k + s`` and each group is asked for that many:
    every viewer gets at most twice what it needs, and one heavy viewer does
    not enlarge everybody's list.
    """
    ensure_checkpoint_dir(logs.sparkSession)
    minutes = (
        logs.where(F.col("user_id").isNotNull() & F.col("show_name").isNotNull())
        .groupBy("user_id", "show_name")
        .agg(F.coalesce(F.sum("duration_minutes"), F.lit(0)).cast("float").alias("minutes"))
    )
    # Dense integer ids, numbered without collecting the id lists.
    users = assign_sequential_ids(minutes.select("user_id").distinct(), "user_id", "_u")
    shows = assign_sequential_ids(minutes.select("show_name").distinct(), "show_name", "_s")
    rated = (
        minutes.join(users, "user_id")
        .join(shows, "show_name")
        .select(F.col("_u").cast("int").alias("_u"), F.col("_s").cast("int").alias("_s"), F.log1p("minutes").alias("_r"))
        .checkpoint()
    )
    als = ALS(
        userCol="_u", itemCol="_s", ratingCol="_r", implicitPrefs=True, rank=rank, maxIter=10, regParam=0.05,
        alpha=10.0, seed=seed, coldStartStrategy="drop", checkpointInterval=5,
    )
    model = als.fit(rated)
    need = rated.groupBy("_u").agg((F.count(F.lit(1)) + F.lit(k)).alias("_need"))
    tiered = need.withColumn("_tier", F.pow(F.lit(2), F.ceil(F.log2("_need"))).cast("int")).persist()
    tiers = [r[0] for r in tiered.select("_tier").distinct().collect()]  # a few powers of two
    candidates = None
    for size in sorted(tiers):
        users_in_tier = tiered.where(F.col("_tier") == size).select("_u")
        recs = model.recommendForUserSubset(users_in_tier, size).select(
            "_u", F.explode("recommendations").alias("_rec")
        )
        candidates = recs if candidates is None else candidates.unionByName(recs)
    candidates = candidates.select("_u", F.col("_rec._s").alias("_s"), F.col("_rec.rating").alias("score"))
    unseen = candidates.join(rated.select("_u", "_s"), ["_u", "_s"], "left_anti")
    w = Window.partitionBy("_u").orderBy(F.desc("score"), F.asc("_s"))
    top = unseen.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    named = top.join(users.withColumn("_u", F.col("_u").cast("int")), "_u").join(
        shows.withColumn("_s", F.col("_s").cast("int")), "_s"
    )
    return named.select("user_id", "rank", "show_name", F.col("score").cast("double").alias("score"))


def show_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return show_recommendations_of(MediaTables(spark, data_dir).viewership_logs)


# --- completion classifier --------------------------------------------------

# Hour of day and buffering level enter as categories (completion is not
# linear in either); duration and ads watched as numbers.
CATEGORICAL = ["device", "platform", "is_live", "subscription_type", "hour_of_day", "buffering"]
NUMERIC = ["duration_minutes", "ads_watched"]


def completion_features(logs: DataFrame) -> DataFrame:
    rows = with_session_time(logs).where(F.col("completion_percentage").isNotNull())
    return rows.select(
        "session_id",
        (F.col("completion_percentage") >= 90).alias("label"),
        *[F.col(c) for c in ("device", "platform", "subscription_type")],
        F.lower(F.trim("is_live")).alias("is_live"),
        F.hour("session_time").cast("string").alias("hour_of_day"),
        F.col("buffer_count").cast("string").alias("buffering"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in NUMERIC],
        F.col("session_id").rlike("[01]$").alias("_test"),
    )


def completion_pipeline() -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"_{c}_i" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"_{c}_i" for c in CATEGORICAL], outputCols=[f"_{c}_v" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=[f"_{c}_v" for c in CATEGORICAL] + NUMERIC, outputCol="_x")
    model = LogisticRegression(featuresCol="_x", labelCol="_y", maxIter=100, regParam=0.001)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def completion_classifier_of(logs: DataFrame) -> tuple[DataFrame, float]:
    """Train on sessions whose id does not end in 0 or 1; score those that do.

    Returns (session_id, label, probability) for the test sessions and the
    test area under the ROC curve.
    """
    ensure_checkpoint_dir(logs.sparkSession)
    feats = completion_features(logs).withColumn("_y", F.col("label").cast("double")).checkpoint()
    train = feats.where(~F.col("_test"))
    test = feats.where(F.col("_test"))
    model = completion_pipeline().fit(train)
    scored = model.transform(test).withColumn("probability", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="_y", metricName="areaUnderROC").evaluate(scored)
    log.info("completion classifier test AUC %.4f", auc)
    return scored.select("session_id", "label", "probability"), auc


def completion_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions, _ = completion_classifier_of(MediaTables(spark, data_dir).viewership_logs)
    return predictions


# --- revenue forecast -------------------------------------------------------


def corrected_daily_revenue(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """The daily revenue table after all corrections, as a DataFrame."""
    accepted, _ = R.accepted_corrections(updates)
    merged = R.merge_rows(R.readable_revenue_rows(raw), R.winning_corrections(accepted))
    return merged.where(F.col("ad_revenue").isNotNull()).groupBy("channel_id", "date").agg(
        F.max("ad_revenue").alias("revenue")
    )


def daily_revenue_forecast_of(
    raw: DataFrame, updates: DataFrame, horizon: int = 7, shrink: float = 4.0, trend_weight: float = 0.0
) -> DataFrame:
    """Per channel, its daily level plus a shrunk day-of-week effect, ``horizon`` days ahead.

    The level is the channel's mean corrected daily revenue; each weekday's
    mean deviation from it is shrunk towards 0 by n / (n + ``shrink``) for
    n observed days, since a few weeks of data give noisy weekday means. A
    linear trend (``regr_slope``) can be blended in with ``trend_weight``.
    Everything is a grouped aggregation; ``lower``/``upper`` are +-1.96
    residual standard deviations.
    """
    daily = corrected_daily_revenue(raw, updates)
    origin = F.to_date(F.lit("1970-01-01"))
    x = F.datediff("date", origin).cast("double")
    fit = daily.groupBy("channel_id").agg(
        F.avg("revenue").alias("_mean"),
        F.coalesce(F.regr_slope("revenue", x), F.lit(0.0)).alias("_b"),
        F.avg(x).alias("_xbar"),
    )
    dev = daily.join(fit, "channel_id").withColumn("_dev", F.col("revenue") - F.col("_mean"))
    weekly = dev.groupBy("channel_id", F.dayofweek("date").alias("_dow")).agg(
        (F.sum("_dev") / (F.count(F.lit(1)) + F.lit(shrink))).alias("_season")
    )
    spread = dev.groupBy("channel_id").agg(F.coalesce(F.stddev_samp("_dev"), F.lit(0.0)).alias("_sd"))
    last_day = daily.agg(F.max("date")).first()[0]
    days = [F.date_add(F.lit(last_day), i) for i in range(1, horizon + 1)]
    future = fit.select("channel_id", "_mean", "_b", "_xbar", F.explode(F.array(*days)).alias("date"))
    fx = F.datediff("date", origin).cast("double")
    joined = (
        future.join(weekly, (future["channel_id"] == weekly["channel_id"]) & (F.dayofweek(future["date"]) == weekly["_dow"]), "left")
        .drop(weekly["channel_id"])
        .join(spread, "channel_id", "left")
    )
    level = F.col("_mean") + F.lit(trend_weight) * F.col("_b") * (fx - F.col("_xbar"))
    pred = joined.withColumn("_f", F.greatest(level + F.coalesce(F.col("_season"), F.lit(0.0)), F.lit(0.0)))
    return pred.select(
        "channel_id",
        "date",
        F.round("_f", 2).alias("forecast_revenue"),
        F.round(F.greatest(F.col("_f") - 1.96 * F.col("_sd"), F.lit(0.0)), 2).alias("lower"),
        F.round(F.col("_f") + 1.96 * F.col("_sd"), 2).alias("upper"),
    )


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MediaTables(spark, data_dir)
    return daily_revenue_forecast_of(t.ad_revenue_raw, t.ad_revenue_updates)
