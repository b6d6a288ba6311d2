"""Graph, sketch, similarity and model jobs checked against brute force or held-out data."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from reelscope.operators.graph import label_propagation, pagerank
from reelscope.operators.similarity import top_jaccard
from reelscope.operators.sketches import heavy_hitters
from reelscope.plans.modeling import completion_classifier_of, show_recommendations_of, viewer_features
from tests.conftest import data_dir


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2), ("b", "c", 1), ("c", "a", 1), ("a", "c", 1), ("c", "d", 3), ("e", "a", 1)]  # d has no out-edge
    got = {r.node: r.pagerank for r in pagerank(spark.createDataFrame(edges, "src string, dst string, weight long")).collect()}
    nodes = sorted(got)
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for s, d, x in edges:
        w[idx[s], idx[d]] += x
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    x = np.full(len(nodes), 1 / len(nodes))
    for _ in range(500):
        x = 0.15 / len(nodes) + 0.85 * (x @ p + x[out == 0].sum() / len(nodes))
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[n] - x[idx[n]]) for n in nodes) < 1e-8


def test_jaccard_top_k_matches_brute_force_with_a_hot_viewer(spark):
    rnd = random.Random(4)
    shows = [f"S{i:02d}" for i in range(25)]
    pairs = [(f"U{u}", rnd.choice(shows)) for u in range(60) for _ in range(3)]
    pairs += [("HOT", s) for s in shows]  # one viewer watches everything
    pairs += [(None, "S00"), ("U1", None)]
    got = {(r.item_a, r.rank): (r.item_b, round(r.jaccard, 9), r.shared)
           for r in top_jaccard(spark.createDataFrame(pairs, "user string, show string"), "user", "show").collect()}
    aud = {}
    for u, s in pairs:
        if u is not None and s is not None:
            aud.setdefault(s, set()).add(u)
    expected = {}
    for a in aud:
        scored = [(-(len(aud[a] & aud[b]) / len(aud[a] | aud[b])), b) for b in aud if b != a and aud[a] & aud[b]]
        for rank, (neg, b) in enumerate(sorted(scored)[:5], start=1):
            expected[(a, rank)] = (b, round(-neg, 9), len(aud[a] & aud[b]))
    assert got == expected


def test_heavy_hitters_error_bound(spark):
    values = ["hot"] * 3000 + [f"v{i % 400}" for i in range(6000)] + [f"rare{i}" for i in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "x string").repartition(4)
    k = 49
    got = {r.x: r.estimate for r in heavy_hitters(df, "x", k).collect()}
    n = len(values)
    exact = {}
    for v in values:
        exact[v] = exact.get(v, 0) + 1
    for v, c in exact.items():
        assert c - n / (k + 1) <= got.get(v, 0) <= c
    assert "hot" in got


def test_label_propagation_separates_disconnected_groups(spark):
    edges = [(f"A{i}", f"X{j}", 1.0) for i, j in itertools.product(range(4), range(3))]
    edges += [(f"B{i}", f"Y{j}", 1.0) for i, j in itertools.product(range(4), range(3))]
    labels = {r.node: r.label for r in label_propagation(spark.createDataFrame(edges, "u string, s string, w double"), "u", "s", "w").collect()}
    assert len({labels[f"A{i}"] for i in range(4)}) == 1
    assert len({labels[f"B{i}"] for i in range(4)}) == 1
    assert labels["A0"] != labels["B0"]


def test_completion_classifier_beats_the_required_auc(spark):
    logs = spark.read.parquet(f"{data_dir('sf0.01')}/viewership_logs.parquet")
    predictions, auc = completion_classifier_of(logs)
    assert auc >= 0.70
    assert predictions.where(~F.col("session_id").rlike("[01]$")).count() == 0
    assert predictions.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_recommendations_are_unseen_and_ten_per_viewer(spark):
    logs = spark.read.parquet(f"{data_dir('sf0.01')}/viewership_logs.parquet")
    recs = show_recommendations_of(logs)
    seen = logs.select("user_id", "show_name").distinct()
    assert recs.join(seen, ["user_id", "show_name"]).count() == 0
    per_user = {r.user_id: r.n for r in recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(per_user.values()) == {10}


def test_forecast_holds_up_on_held_out_days(spark):
    from reelscope.operators import revenue as R
    from reelscope.plans.modeling import daily_revenue_forecast_of

    raw = spark.read.parquet(f"{data_dir('sf0.01')}/ad_revenue_raw.parquet")
    rows = R.readable_revenue_rows(raw)
    cut = "2026-03-22"
    train = rows.where(F.col("date") <= cut).select(
        "channel_id", "channel_name", F.date_format("date", "yyyy-MM-dd").alias("date"), "ad_revenue"
    )
    no_updates = spark.createDataFrame([], "file_name string, file_time timestamp, channel_id string, channel_name string, date string, ad_revenue double")
    forecast = daily_revenue_forecast_of(train, no_updates)
    truth = R.daily_revenue(raw).where(F.col("date") > cut)
    level = R.daily_revenue(train).groupBy("channel_id").agg(F.avg("revenue").alias("naive"))
    scored = forecast.join(truth, ["channel_id", "date"]).join(level, "channel_id")
    err = scored.agg(
        F.avg(F.abs(F.col("forecast_revenue") - F.col("revenue"))).alias("model"),
        F.avg(F.abs(F.col("naive") - F.col("revenue"))).alias("naive"),
    ).first()
    assert err.model <= 1.05 * err.naive
    assert forecast.select("date").distinct().count() == 7


def test_device_shares_cover_every_device(spark):
    rows = [("U1", d, 10, "True", 0.5) for d in ("Mobile", "Console", "Projector", "Tablet")]
    logs = spark.createDataFrame(rows, "user_id string, device string, duration_minutes int, is_live string, engagement_score double")
    shares = {k: v for k, v in viewer_features(logs).first().asDict().items() if k.startswith("share_")}
    assert sum(shares.values()) == 1 and shares["share_other_device"] == 0.5
