"""Erasing viewers from stored tables, as privacy requests demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.config import ensure_checkpoint_dir, new_work_dir, unique_name
from reelscope.operators import tables as TB
from reelscope.schemas import RAW_PROFILE_COLUMNS, VIEWERSHIP_COLUMNS
from reelscope.sources.tables import MediaTables

#: Stored viewer tables are cut into this many groups, so that erasing a few viewers rewrites few files.
VIEWER_GROUPS = 64
UNDERAGE = "<18"


def store_by_viewer(rows: DataFrame, table: str, viewer: str, location: str, groups: int = VIEWER_GROUPS) -> None:
    """Store rows as a table partitioned by group of viewers; rows without a viewer form a group."""
    spark = rows.sparkSession
    grouped = rows.withColumn("viewer_group", F.coalesce(F.pmod(F.xxhash64(viewer), F.lit(groups)), F.lit(-1)).cast("int"))
    TB.create_partitioned_table(spark, table, grouped.schema, ["viewer_group"], location)
    TB.overwrite_partitions(grouped, table)


def underage_viewers(profiles: DataFrame) -> DataFrame:
    """The ids (``user_id``) with any raw profile row of the youngest age group, even if others disagree."""
    young = profiles.where((F.trim("col2") == UNDERAGE) & F.col("col0").isNotNull())
    return young.select(F.col("col0").alias("user_id")).distinct()


def erase_viewers(spark: SparkSession, viewers: DataFrame, tables: dict[str, str], work: str) -> DataFrame:
    """Delete all rows of ``viewers`` (``user_id``) from stored tables, given as table name -> viewer column.

    Returns ``table_name`` and ``erased``, the rows that this run erased from it.
    A table that the viewers are read from comes last: a job that stopped and
    is repeated with the same ``work`` folder then still finds them all.
    """
    ensure_checkpoint_dir(spark)
    viewers = viewers.checkpoint()
    erased = [
        (name, TB.delete_rows(spark, name, viewers.withColumnRenamed("user_id", column), f"{work}/{name}"))
        for name, column in tables.items()
    ]
    return spark.createDataFrame(erased, "table_name string, erased long")


def erase_underage_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase viewers under 18 from the stored viewing log and profiles; returns the log as it then is."""
    source = MediaTables(spark, data_dir)
    work, database = new_work_dir(spark, "erase"), unique_name("stored")
    TB.create_database(spark, database, f"{work}/{database}.db")
    log, profiles = f"{database}.viewership_logs", f"{database}.demographics_raw"
    store_by_viewer(source.viewership_logs.select(*VIEWERSHIP_COLUMNS), log, "user_id", f"{work}/log")
    store_by_viewer(source.demographics_raw.select(*RAW_PROFILE_COLUMNS), profiles, "col0", f"{work}/profiles")
    report = erase_viewers(spark, underage_viewers(spark.table(profiles)), {log: "user_id", profiles: "col0"}, f"{work}/erasure")
    report.write.parquet(f"{work}/report")
    return spark.table(log).select(*VIEWERSHIP_COLUMNS)


ERASE_UNDERAGE_VIEWERS_SQL = """
SELECT session_id, user_id, channel_id, channel_name, show_name, genre, "timestamp", duration_minutes, region,
       subscription_type, device, platform, is_live, ads_watched, ad_revenue, engagement_score, buffer_count, completion_percentage
FROM viewership_logs
WHERE user_id IS NULL OR user_id NOT IN (SELECT col0 FROM demographics_raw WHERE trim(col2) = '<18' AND col0 IS NOT NULL)
"""
