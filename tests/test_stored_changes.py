"""Changes to stored tables: deletions, replacements that stop half-way, histories and daily summaries."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from reelscope.config import new_work_dir, unique_name
from reelscope.operators import sketches
from reelscope.operators import tables as TB
from reelscope.operators.history import versions
from reelscope.plans import finance, marts, sessions
from reelscope.schemas import VIEWERSHIP_COLUMNS
from reelscope.sources.tables import MediaTables
from tests.conftest import data_dir, duck_for


@pytest.fixture
def stored(spark):
    """A table of two columns in four partitions, with its folder."""
    work, database = new_work_dir(spark, "stored"), unique_name("stored")
    TB.create_database(spark, database, f"{work}/{database}.db")
    rows = spark.createDataFrame([(f"u{i % 8}", i, i % 4) for i in range(40)] + [(None, 99, 0)], "user string, n int, part int")
    TB.create_partitioned_table(spark, f"{database}.t", rows.schema, ["part"], f"{work}/t")
    TB.overwrite_partitions(rows, f"{database}.t")
    return f"{database}.t", work


def _files(folder: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(folder.removeprefix("file:")) for f in names if f.endswith(".parquet")}


def test_deletion_rewrites_only_affected_partitions(spark, stored):
    table, work = stored
    before = _files(f"{work}/t")
    # u1 and u5 are all of partition 1; u2 is half of partition 2.
    gone = spark.createDataFrame([("u1",), ("u5",), ("u2",), ("u2",), ("stranger",)], "user string")
    assert TB.delete_rows(spark, table, gone, f"{work}/staging") == 15
    assert {r["user"] for r in spark.table(table).collect()} == {None, "u0", "u3", "u4", "u6", "u7"}
    assert spark.table(table).count() == 26
    kept = _files(f"{work}/t")
    assert all(f in kept for f in before if "part=0" in f or "part=3" in f)
    assert not any(f in kept for f in before if "part=1" in f or "part=2" in f)
    assert TB.delete_rows(spark, table, gone, f"{work}/staging") == 0 and _files(f"{work}/t") == kept


def test_replacement_finishes_after_a_stop(spark, stored, monkeypatch):
    table, work = stored
    real = TB.overwrite_partitions

    def stop_half_way(df, name):
        real(df.where("part = 2"), name)
        raise RuntimeError("stopped")

    gone = spark.createDataFrame([("u3",), ("u2",)], "user string")
    monkeypatch.setattr(TB, "overwrite_partitions", stop_half_way)
    with pytest.raises(RuntimeError, match="stopped"):
        TB.delete_rows(spark, table, gone, f"{work}/staging")
    monkeypatch.setattr(TB, "overwrite_partitions", real)
    TB.delete_rows(spark, table, gone, f"{work}/staging")
    assert sorted(r["n"] for r in spark.table(table).collect()) == [i for i in range(40) if i % 8 not in (2, 3)] + [99]


def test_a_stop_while_marking_leaves_the_table_usable(spark, stored):
    table, work = stored
    os.makedirs(f"{work}/staging/complete".removeprefix("file:"))
    assert not TB.finish_replacement(spark, table, f"{work}/staging")
    TB.replace_partitions(spark, table, spark.table(table).where("part = 1 AND n > 20"), f"{work}/staging")
    assert spark.table(table).where("part = 1").count() == 5 and spark.table(table).count() == 36


def test_versions_skip_equal_values_and_adjoin(spark):
    day = [datetime.datetime(2026, 3, d) for d in range(1, 8)]
    rows = [("a", None, 1.0), ("a", day[0], 1.0), ("a", day[1], None), ("a", day[2], None), ("a", day[3], 1.0), ("b", day[1], None)]
    values = spark.createDataFrame(rows, "k string, since timestamp, v double")
    found = sorted(tuple(r) for r in versions(values, ["k"], "v", "since").collect())
    assert found == [("a", 1, 1.0, None, day[1]), ("a", 2, None, day[1], day[3]), ("a", 3, 1.0, day[3], None), ("b", 1, None, day[1], None)]


def test_repeated_corrections_change_no_version(spark):
    t = MediaTables(spark, data_dir("odd"))
    raw, updates = t.ad_revenue_raw, t.ad_revenue_updates
    once = versions(finance.revenue_values(raw, updates), ["channel_id", "date"], "revenue", "since")
    twice = versions(finance.revenue_values(raw.union(raw), updates.union(updates)), ["channel_id", "date"], "revenue", "since")
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    assert once.where("valid_to IS NULL").count() == once.select("channel_id", "date").distinct().count()


def test_apportioned_parts_add_up(spark):
    totals = spark.createDataFrame([(1, 10.0), (2, 7.0), (3, 5.0)], "k int, total double")
    parts = spark.createDataFrame([(1, "a", 1), (1, "b", 3), (2, "c", 0), (4, "d", 9)], "k int, name string, w int")
    found = {(r["k"], r["name"]): r["share"] for r in finance.apportion(totals, parts, ["k"], "total", "w").collect()}
    assert found == {(1, "a"): 2.5, (1, "b"): 7.5, (2, None): 7.0, (3, None): 5.0, (4, "d"): 0.0}


def test_export_replaces_the_earlier_one(spark):
    path = f"{new_work_dir(spark, 'export')}/out"
    rows = spark.createDataFrame([("a", 1, "2026-03-01"), (None, 2, "2026-03-02")], "c string, n int, date string")
    for part in (rows, rows, rows.where("date = '2026-03-02'")):
        finance.export_by_date(part, path)
        assert spark.read.option("header", "true").csv(path).count() == part.count()


def test_loading_sessions_again_changes_nothing(spark):
    work, database = new_work_dir(spark, "history"), unique_name("history")
    TB.create_database(spark, database, f"{work}/{database}.db")
    table = f"{database}.h"
    TB.create_partitioned_table(spark, table, sessions.HISTORY_SCHEMA, ["day"], f"{work}/h")
    logs = MediaTables(spark, data_dir("odd")).viewership_logs.where("timestamp < '2026-03-04' OR timestamp IS NULL")
    log, stream = (sessions.typed_sessions(rows, s) for rows, s in ((logs, "log"), (logs.where("device = 'Mobile'"), "stream")))
    for load in (log, stream, log, stream):
        sessions.add_sessions(spark, table, load, f"{work}/load")
    distinct = log.drop("source").distinct()
    assert spark.table(table).count() == distinct.count()
    counts = {r["source"]: r["count"] for r in spark.table(table).groupBy("source").count().collect()}
    mobile = distinct.where("device = 'Mobile'").count()
    assert counts == {"both": mobile, "log": distinct.count() - mobile}


def test_mart_measures_add_up_to_the_log(spark):
    t = MediaTables(spark, data_dir("odd"))
    mart = marts.audience_mart(t.viewership_logs, t.channel_metadata, t.demographics_raw)
    got = mart.agg(F.sum("views"), F.sum("watch_minutes"), F.sum("ads")).first()
    assert tuple(got) == tuple(t.viewership_logs.agg(F.count("*"), F.sum("duration_minutes"), F.sum("ads_watched")).first())


def test_rolling_reach_is_close_to_the_exact_count(spark):
    folder = data_dir("sf0.01")
    got = {(r[0], r[1]): r[2:] for r in marts.rolling_channel_reach(spark, folder).collect()}
    exact = {(r[0], r[1]): r[2:] for r in duck_for(folder).execute(marts.EXACT_CHANNEL_REACH_SQL).fetchall()}
    assert got.keys() == exact.keys()
    assert all(abs(a - b) <= max(2, 0.1 * b) for key in got for a, b in zip(got[key], exact[key]))


def test_a_new_day_leaves_stored_sketches_alone(spark):
    rows = spark.createDataFrame([("c", datetime.date(2026, 3, d), f"u{d}") for d in (1, 2, 3)], "channel_id string, day date, user_id string")
    path = f"{new_work_dir(spark, 'sketches')}/s"
    sketches.store_days(sketches.daily_viewer_sketches(rows.where("day < '2026-03-03'")), path)
    before = _files(path)
    sketches.store_days(sketches.daily_viewer_sketches(rows.where("day = '2026-03-03'")), path)
    assert before < _files(path)
    found = sketches.rolling_viewers(spark.read.parquet(path), [2]).where("channel_id = 'c'").orderBy("day").collect()
    assert [r["viewers_2d"] for r in found] == [1, 2, 2]


def test_history_columns_follow_the_log():
    assert sessions.HISTORY_SCHEMA.names == [*VIEWERSHIP_COLUMNS, "source", "day"]
