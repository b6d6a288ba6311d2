"""Helpers the report modules share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.times import session_time

# DuckDB form of the session time rule, shared by the reference SQL.
SESSION_TIME_SQL = (
    "coalesce(try_strptime(\"timestamp\", '%Y-%m-%d %H:%M:%S'), "
    "try_strptime(\"timestamp\", '%Y-%m-%dT%H:%M:%S'))"
)
# DuckDB form of the revenue date rule.
REVENUE_DATE_SQL = (
    "coalesce(try_strptime(\"date\", '%Y-%m-%d'), try_strptime(\"date\", '%d-%m-%Y'))::date"
)
# DuckDB form of the 2-decimal money sum.
MONEY_SUM_SQL = "coalesce(sum(cast(cast(ad_revenue as double) as decimal(18,2))), 0)::double"


def with_session_time(logs: DataFrame, name: str = "session_time") -> DataFrame:
    """Add the parsed session start (NULL when the text has no time)."""
    return logs.withColumn(name, session_time("timestamp"))


def ranked_top(df: DataFrame, k: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by a total order, numbered from 1.

    ``orderBy`` next to ``limit`` plans as a top-k (each task keeps k rows),
    so no full sort happens; the numbering then runs over k rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
