"""Revenue tables: merge laws, conflicts, partition reload and schema evolution."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelscope.config import new_work_dir, unique_name
from reelscope.operators import revenue as R
from reelscope.operators import tables as TB
from reelscope.plans.revenue import create_revenue_table, upsert_corrections
from reelscope.schemas import CORRECTION_SCHEMA
from reelscope.streaming.corrections import (
    create_versioned_table,
    load_target,
    merge_batch,
    revenue_table,
)

D = dt.date(2026, 3, 2)
T0 = dt.datetime(2026, 3, 5, 9, 0, 0)


def _target(spark):
    rows = [("CH1", "One", "2026-03-02", 100.0), ("CH2", "Two", "2026-03-02", 200.0), ("CH1", "One", "03-03-2026", 110.0),
            ("CH1", "One", "2026-03-04", 120.0), ("CH1", "One", "2026-03-04", 120.0)]
    return spark.createDataFrame(rows, "channel_id string, channel_name string, date string, ad_revenue double")


def _updates(spark):
    rows = [
        ("f1.csv", T0, "CH1", "One", "2026-03-02", 101.0),
        ("f2.csv", T0 + dt.timedelta(hours=1), "CH1", "One", "02-03-2026", None),  # a later NULL wins
        ("f1.csv", T0, "CH3", "Three", "2026-03-03", 300.0),  # insert
        ("f1.csv", T0, None, "None", "2026-03-03", 1.0),  # rejected
        ("f1.csv", T0, "CH2", "Two", "2026-02-30", 1.0),  # rejected
        ("f1.csv", T0, "CH2", "Two", "2026-03-02", 200.0),
        ("f1.csv", T0, "CH2", "Two", "2026-03-02", 200.0),  # exact repeat
    ]
    return spark.createDataFrame(rows, CORRECTION_SCHEMA)


EXPECTED = {
    ("CH1", D): None,
    ("CH2", D): 200.0,
    ("CH1", D + dt.timedelta(days=1)): 110.0,
    ("CH1", D + dt.timedelta(days=2)): 120.0,
    ("CH3", D + dt.timedelta(days=1)): 300.0,
}


def _as_map(df):
    return {(r.channel_id, r.date): r.ad_revenue for r in df.collect()}


def test_merge_rows_follow_the_upsert_rules(spark):
    accepted, rejected = R.accepted_corrections(_updates(spark))
    merged = R.merge_rows(R.conformed_target(_target(spark)), R.winning_corrections(accepted))
    assert _as_map(merged) == EXPECTED
    assert rejected.count() == 2


def test_upsert_table_twice_changes_nothing(spark):
    work = new_work_dir(spark, "t-upsert")
    table = create_revenue_table(spark, unique_name("t"), work)
    TB.table_append(R.conformed_target(_target(spark)), table)
    upsert_corrections(spark, table, _updates(spark), work)
    first = _as_map(spark.table(table))
    upsert_corrections(spark, table, _updates(spark), work)
    assert first == EXPECTED and _as_map(spark.table(table)) == EXPECTED


def test_conflicting_winners_fail(spark):
    bad = spark.createDataFrame(
        [("f.csv", T0, "CH1", "One", "2026-03-02", 1.0), ("f.csv", T0, "CH1", "One", "2026-03-02", 2.0)], CORRECTION_SCHEMA
    )
    accepted, _ = R.accepted_corrections(bad)
    with pytest.raises(Exception, match="conflicting"):
        R.winning_corrections(accepted).collect()


def test_reload_replaces_whole_dates_and_is_idempotent(spark):
    work = new_work_dir(spark, "t-reload")
    table = create_revenue_table(spark, unique_name("t"), work)
    TB.table_append(R.readable_revenue_rows(_target(spark)), table)
    reload = spark.createDataFrame([("CH9", D, "Nine", 9.0)], "channel_id string, date date, channel_name string, ad_revenue double")
    TB.overwrite_partitions(reload, table)
    TB.overwrite_partitions(reload, table)
    got = _as_map(spark.table(table))
    assert got == {("CH9", D): 9.0, ("CH1", D + dt.timedelta(days=1)): 110.0, ("CH1", D + dt.timedelta(days=2)): 120.0}


def test_append_with_new_columns_reads_old_rows_as_null(spark):
    work = new_work_dir(spark, "t-evolve")
    db = unique_name("t")
    TB.create_database(spark, db, f"{work}/{db}.db")
    from pyspark.sql import types as T

    TB.create_table(spark, f"{db}.v", T.StructType([T.StructField("a", T.StringType())]), f"{work}/v")
    TB.table_append(spark.createDataFrame([("x",)], "a string"), f"{db}.v")
    TB.append_with_new_columns(spark.createDataFrame([("y", 1.5)], "a string, b float"), f"{db}.v")
    assert sorted((r.a, r.b) for r in spark.table(f"{db}.v").collect()) == [("x", None), ("y", 1.5)]


def test_strict_channel_resolution_fails_on_unknown_names(spark):
    from reelscope.operators.joins import resolve_channel_ids

    logs = spark.createDataFrame([(" One ",), ("Nobody",)], "channel_name string")
    channels = spark.createDataFrame([("CH1", "One")], "channel_id string, channel_name string")
    report = {r.channel_name: (r.channel_id, r.status) for r in resolve_channel_ids(logs, channels).collect()}
    assert report == {"One": ("CH1", "resolved"), "Nobody": (None, "unknown")}
    with pytest.raises(Exception, match="does not resolve"):
        resolve_channel_ids(logs, channels, strict=True).collect()


def test_registered_raw_tables_keep_rows_and_infer_types(spark):
    from reelscope.plans.loading import register_raw_tables
    from tests.conftest import data_dir

    folder = data_dir("sf0.01")
    described = register_raw_tables(spark, folder).collect()
    rows = {r.table_name: r.rows for r in described}
    for name in ("channel_metadata", "demographics_raw", "ad_revenue_raw"):
        assert rows[name] == spark.read.parquet(f"{folder}/{name}.parquet").count()
    types = {(r.table_name, r.column_name): r.data_type for r in described}
    assert types[("channel_metadata", "launch_year")] == "int"
    assert types[("ad_revenue_raw", "ad_revenue")] == "double"


def test_upsert_rewrites_only_dates_with_updates(spark):
    import glob
    import os

    work = new_work_dir(spark, "t-untouched")
    table = create_revenue_table(spark, unique_name("t"), work)
    TB.table_append(R.conformed_target(_target(spark)), table)
    untouched = sorted(glob.glob(f"{work}/ad_revenue_daily/date=2026-03-04/*.parquet"))
    stamps = [os.path.getmtime(f) for f in untouched]
    only_march_2 = _updates(spark).where(F.col("date").isin("2026-03-02", "02-03-2026"))
    upsert_corrections(spark, table, only_march_2, work)
    assert untouched and sorted(glob.glob(f"{work}/ad_revenue_daily/date=2026-03-04/*.parquet")) == untouched
    assert [os.path.getmtime(f) for f in untouched] == stamps
    assert _as_map(spark.table(table))[("CH1", D)] is None


def test_a_merge_stopped_during_the_replacement_is_finished_on_replay(spark, monkeypatch):
    work = new_work_dir(spark, "t-stopped")
    db = unique_name("t")
    TB.create_database(spark, db, f"{work}/{db}.db")
    table = f"{db}.rev"
    create_versioned_table(spark, table, f"{work}/rev")
    load_target(_target(spark), table)
    replace = TB.overwrite_partitions

    def stopped(rows, name):
        replace(rows.limit(1), name)
        raise RuntimeError("made-up stop")

    with monkeypatch.context() as patched:
        patched.setattr(TB, "overwrite_partitions", stopped)
        with pytest.raises(RuntimeError, match="made-up stop"):
            merge_batch(spark, table, _updates(spark), 0, work)
    merge_batch(spark, table, _updates(spark), 0, work)
    assert _as_map(revenue_table(spark, table)) == EXPECTED
