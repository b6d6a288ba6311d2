"""One session history from the batch viewing log and the viewing stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.config import new_work_dir, unique_name
from reelscope.functions import times
from reelscope.functions.records import VALID, decode_records
from reelscope.operators import tables as TB
from reelscope.plans.common import SESSION_TIME_SQL
from reelscope.plans.stream_jobs import INGEST_VIEWING_STREAM_SQL
from reelscope.schemas import LANDED_ANALYSIS_SCHEMA, VIEWERSHIP_COLUMNS, VIEWERSHIP_FIELDS
from reelscope.sources.tables import MediaTables, spread

HISTORY_SCHEMA = T.StructType([*LANDED_ANALYSIS_SCHEMA.fields, T.StructField("source", T.StringType()), T.StructField("day", T.DateType())])


def typed_sessions(rows: DataFrame, source: str) -> DataFrame:
    """The 18 session fields with real times and live flags, empty text as NULL, and where they come from."""
    texts = {n: F.nullif(F.col(n), F.lit("")) for n, t in VIEWERSHIP_FIELDS if isinstance(t, T.StringType)}
    texts |= {"timestamp": times.session_time("timestamp"), "is_live": times.parse_live_flag("is_live", trim=False)}
    return rows.select(*VIEWERSHIP_COLUMNS).withColumns(texts).withColumn("source", F.lit(source))


def united(sessions: DataFrame) -> DataFrame:
    """Rows equal in all 18 fields as one session; its ``source`` is ``log``, ``stream`` or ``both``.

    NULLs are equal to each other. Copies are merged in each task before they
    are shuffled.
    """
    source = F.when(F.min("source") == F.max("source"), F.min("source")).otherwise(F.lit("both"))
    return sessions.groupBy(*VIEWERSHIP_COLUMNS).agg(source.alias("source")).withColumn("day", F.to_date("timestamp"))


def add_sessions(spark: SparkSession, table: str, sessions: DataFrame, staging: str) -> None:
    """Unite new sessions with a stored history, rewriting only the days they fall on.

    Loading the same sessions again changes nothing. A load that stopped is
    repeated with the same ``staging`` folder. ``sessions`` is read twice.
    """
    TB.finish_replacement(spark, table, staging)
    days = [tuple(r) for r in sessions.select(F.to_date("timestamp")).distinct().collect()]
    if days:
        stored = spark.table(table).where(TB.in_partitions(days, ["day"])).drop("day")
        TB.replace_partitions(spark, table, united(stored.unionByName(sessions)), staging)


def unify_viewing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unite the viewing log and the valid stream records into a history table, one row per session.

    Invalid records are kept beside it with the reason.
    """
    t = MediaTables(spark, data_dir)
    work, database = new_work_dir(spark, "viewing-history"), unique_name("history")
    decoded = decode_records(spread(t.viewing_records))
    status = F.when(F.col("outcome") == VALID, F.lit("accepted")).otherwise(F.lit("quarantine"))
    # One pass decodes the records and writes both outputs.
    decoded.drop("line").withColumn("status", status).write.partitionBy("status").parquet(f"{work}/records")
    accepted = spark.read.parquet(f"{work}/records").where("status = 'accepted'")

    TB.create_database(spark, database, f"{work}/{database}.db")
    table = f"{database}.viewing_history"
    TB.create_partitioned_table(spark, table, HISTORY_SCHEMA, ["day"], f"{work}/history")
    sessions = typed_sessions(t.viewership_logs, "log").unionByName(typed_sessions(accepted, "stream"))
    add_sessions(spark, table, sessions, f"{work}/load")
    return spark.table(table).select(*VIEWERSHIP_COLUMNS, "source")


_TYPED_SQL = ", ".join(
    f"{SESSION_TIME_SQL} AS \"timestamp\"" if n == "timestamp"
    else "CASE lower(is_live) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_live" if n == "is_live"
    else f'nullif("{n}", \'\') AS "{n}"' if isinstance(t, T.StringType)
    else f'"{n}"'
    for n, t in VIEWERSHIP_FIELDS
)
_ALL_SQL = ", ".join(f'"{n}"' for n in VIEWERSHIP_COLUMNS)

UNIFY_VIEWING_HISTORY_SQL = f"""
WITH streamed AS ({INGEST_VIEWING_STREAM_SQL}),
sessions AS (SELECT {_TYPED_SQL}, 'log' AS source FROM viewership_logs
             UNION ALL
             SELECT {_TYPED_SQL}, 'stream' AS source FROM streamed)
SELECT {_ALL_SQL}, CASE WHEN min(source) = max(source) THEN min(source) ELSE 'both' END AS source
FROM sessions GROUP BY {_ALL_SQL}
"""
