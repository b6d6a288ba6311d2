"""Approximate queries meet their stated error bounds; the sample is reproducible."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from reelscope.plans import approx
from reelscope.plans.common import with_session_time
from tests.conftest import data_dir

FOLDER = data_dir("sf0.01")


def _logs(spark):
    return spark.read.parquet(f"{FOLDER}/viewership_logs.parquet")


def test_daily_viewer_estimates_within_bound(spark):
    got = approx.approx_daily_viewers_per_channel(spark, FOLDER)
    exact = (
        with_session_time(_logs(spark))
        .where(F.col("session_time").isNotNull() & F.col("channel_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("channel_id", F.to_date("session_time").alias("day"))
        .agg(F.count_distinct("user_id").alias("exact"))
    )
    joined = exact.join(got, ["channel_id", "day"], "full_outer")
    assert joined.where(F.col("exact").isNull() | F.col("viewers_estimate").isNull()).count() == 0
    too_far = F.abs(F.col("viewers_estimate") - F.col("exact")) > F.greatest(F.lit(2.0), 0.15 * F.col("exact"))
    assert joined.where(too_far).count() == 0


def test_percentiles_within_rank_bound(spark):
    rows = approx.approx_duration_percentiles_by_genre(spark, FOLDER).collect()
    logs = _logs(spark).where(F.col("genre").isNotNull() & F.col("duration_minutes").isNotNull())
    for r in rows:
        values = sorted(x[0] for x in logs.where(F.col("genre") == r.genre).select("duration_minutes").collect())
        n = len(values)
        assert r.sessions == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - math.ceil(q * n)) for p in positions) <= 0.01 * n + 1


def test_top_shows_within_bounds(spark):
    got = {r.show_name: r.views_estimate for r in approx.approx_top_shows(spark, FOLDER).collect()}
    exact = {r.show_name: r.n for r in _logs(spark).where(F.col("show_name").isNotNull()).groupBy("show_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    v20 = sorted(exact.values(), reverse=True)[19]
    assert len(got) == 20
    assert all(abs(got[s] - exact[s]) <= 0.01 * total for s in got)
    assert all(s in got for s, v in exact.items() if v > v20 + 0.01 * total)
    assert not any(exact[s] < v20 - 0.01 * total for s in got)


def test_sample_is_reproducible_and_within_bound(spark):
    a = approx.stratified_session_sample(spark, FOLDER)
    b = approx.stratified_session_sample(spark, FOLDER)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    logs = _logs(spark)
    for channel, n in logs.groupBy("channel_id").count().collect():
        f = 0.002 if channel == "CH000001" else 0.01
        kept = a.where(F.col("channel_id").eqNullSafe(F.lit(channel))).count()
        assert abs(kept - n * f) <= 3 * math.sqrt(n * f * (1 - f)) + 1


def test_top_shows_are_found_among_many_equal_ones(spark):
    logs = spark.range(15_000).select(F.concat(F.lit("show "), F.col("id") % 5_000).alias("show_name"))
    got = approx.approx_top_shows_of(logs).collect()
    assert len(got) == 20 and all(abs(r.views_estimate - 3) <= 150 for r in got)


def test_sample_does_not_depend_on_the_file_layout(spark):
    logs = _logs(spark)
    a, b = (approx.stratified_sample_of(x) for x in (logs, logs.repartition(7, "show_name")))
    assert a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
