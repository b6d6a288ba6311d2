"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

from reelscope.plans import audience
from tests.conftest import data_dir

FOLDER = data_dir("sf0.01")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_reports_read_only_the_columns_they_use(spark, capsys):
    plan = _plan(audience.top_channels(spark, FOLDER), capsys)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    logs_schema = [s for s in schemas if "duration_minutes" in s]
    assert logs_schema and all(set(re.findall(r"(\w+):", s)) == {"user_id", "channel_id", "duration_minutes"} for s in logs_schema)
    assert "TakeOrderedAndProject" in plan


def test_channel_lookup_is_a_broadcast_join(spark, capsys):
    plan = _plan(audience.content_monetization(spark, FOLDER), capsys)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
