"""Readers for CSV folders, catalog tables, SQL views and relational lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.plans.loading import csv_scan, register_raw_table, table_scan


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Expose ``df`` to SQL as ``name`` and run ``sql`` against it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def jdbc_lookup_scan(
    spark: SparkSession, url: str, table: str, columns: list[str], options: dict[str, str] | None = None
) -> DataFrame:
    """Chosen columns of a relational lookup table, read once over JDBC.

    The column list is pushed into the query sent to the database; the
    result joins the stream as a static side instead of one query per
    message. Connection settings (user, password, driver) come from the
    caller's ``options``.
    """
    reader = spark.read.format("jdbc").option("url", url).option("query", f"SELECT {', '.join(columns)} FROM {table}")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


__all__ = ["csv_scan", "jdbc_lookup_scan", "register_raw_table", "sql_over_view", "table_scan"]
