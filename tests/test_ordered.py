"""Bucketed per-key operators agree with a brute-force reading of their rules."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from reelscope.operators.ordered import add_minutes, consecutive_pairs, peak_concurrency, sessionize
from reelscope.plans.activity import channel_switches

BASE = dt.datetime(2026, 3, 2, 0, 0, 0)


def _sessions(seed=1, users=4, n=120):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        u = f"U{rnd.randrange(users)}"
        start = BASE + dt.timedelta(minutes=rnd.choice([rnd.randrange(0, 3000), 100, 100]))  # repeated times
        dur = rnd.choice([0, 1, 5, 30, 45, 200, 1500, None])  # long and missing durations
        rows.append((u, f"S{i:04d}", f"C{rnd.randrange(3)}", start, dur))
    return rows


def _df(spark, rows):
    df = spark.createDataFrame(rows, "user_id string, session_id string, channel_id string, t timestamp, d int")
    return df.withColumn("e", add_minutes("t", "d"))


def _end(r):
    return r[3] + dt.timedelta(minutes=r[4] or 0)


def test_sessionize_matches_brute_force(spark):
    rows = _sessions()
    got = (
        sessionize(_df(spark, rows), "user_id", "t", "e", 30 * 60, bucket_seconds=600)
        .groupBy("user_id", "visit_start").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    expected = {}
    for u in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == u), key=lambda r: r[3])
        latest, start = None, None
        for r in mine:
            if latest is None or r[3] > latest + dt.timedelta(minutes=30):
                start = r[3]
            expected[(u, start)] = expected.get((u, start), 0) + 1
            latest = _end(r) if latest is None else max(latest, _end(r))
    assert {(r.user_id, r.visit_start): r.n for r in got} == expected


def test_consecutive_pairs_match_brute_force(spark):
    rows = _sessions(seed=2)
    pairs = consecutive_pairs(_df(spark, rows), "user_id", ["t", "session_id", "channel_id"], ["e"], "t", bucket_seconds=300)
    got = sorted((r.user_id, r.prev_session_id, r.next_session_id) for r in pairs.collect())
    expected = []
    for u in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == u), key=lambda r: (r[3], r[1], r[2]))
        expected += [(u, a[1], b[1]) for a, b in zip(mine, mine[1:])]
    assert got == sorted(expected)


def test_peak_concurrency_matches_brute_force(spark):
    rows = [r for r in _sessions(seed=3, users=2) if r[4]]
    df = _df(spark, rows).withColumnRenamed("user_id", "k")
    got = {r.k: (r.peak_concurrent, r.peak_time) for r in peak_concurrency(df, ["k"], "t", "e").collect()}
    for k in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == k]
        instants = sorted({r[3] for r in mine} | {_end(r) for r in mine})
        best = max(instants, key=lambda x: (sum(1 for r in mine if r[3] <= x < _end(r)), -x.timestamp()))
        count = sum(1 for r in mine if r[3] <= best < _end(r))
        assert got[k] == (count, best)


def test_sequential_ids_are_dense_and_ordered_across_partitions(spark):
    from reelscope.plans.audience import assign_sequential_ids

    # Made-up titles with mixed case, accents and spaces, in random order.
    rnd = random.Random(9)
    names = list({"".join(rnd.choice("abcXYZ é") for _ in range(rnd.randint(1, 8))) for _ in range(3000)})
    df = spark.createDataFrame([(n,) for n in names], "show string").repartition(7)
    got = sorted((r.n, r.show) for r in assign_sequential_ids(df, "show", "n").collect())
    expected = sorted(names, key=lambda s: s.encode("utf-8"))
    assert [n for n, _ in got] == list(range(1, len(names) + 1))
    assert [s for _, s in got] == expected


def test_a_session_without_a_channel_separates_its_neighbours(spark):
    rows = [("U", str(i), channel, f"2026-03-02 10:0{i}:00", 1) for i, channel in enumerate(["A", None, "B", "C"])]
    logs = spark.createDataFrame(rows, "user_id string, session_id string, channel_id string, timestamp string, duration_minutes int")
    found = {over: {(r.from_channel, r.to_channel) for r in channel_switches(logs, over_unknown=over).collect()} for over in (True, False)}
    assert found == {True: {("A", "B"), ("B", "C")}, False: {("B", "C")}}
