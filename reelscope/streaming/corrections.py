"""Merging revenue correction files into the daily table as they arrive.

The correction folder is read as a file stream; the checkpoint records which
files were processed, so each file is merged once across restarts. Every
micro-batch rejects rows without a channel id or a readable date (written to
a side output), picks the winning row per (channel_id, date) and upserts it
into the date-partitioned table, rewriting only the dates it touches. The
table keeps the version of the correction behind each row, so the result
does not depend on how files are grouped into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelscope.config import ensure_checkpoint_dir
from reelscope.operators import revenue as R
from reelscope.operators import tables as TB
from reelscope.schemas import CORRECTION_SCHEMA
from reelscope.streaming.common import DEFAULT_TRIGGER, batch_folder, overwrite_batch, start_foreach_batch

# Columns of one correction CSV file (with a header line).
CORRECTION_FILE_SCHEMA = T.StructType(
    [
        T.StructField("channel_id", T.StringType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("ad_revenue", T.DoubleType()),
    ]
)

# The revenue table with the version of the correction behind each row.
VERSIONED_REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("channel_id", T.StringType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("ad_revenue", T.DoubleType()),
        T.StructField("file_time", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)


# Timestamps written into correction files keep microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def correction_file_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None, version_from: str = "metadata"
) -> DataFrame:
    """Correction CSV files as a stream of (file_name, file_time, row) records.

    With ``version_from="metadata"`` each row is tagged with its file's path
    and modification time. With ``"columns"`` the files carry ``file_name``
    and ``file_time`` as their first two columns (files exported from a
    correction log).
    """
    schema = CORRECTION_SCHEMA if version_from == "columns" else CORRECTION_FILE_SCHEMA
    reader = (
        spark.readStream.schema(schema)
        .option("header", "true")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("multiLine", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.csv(landing)
    if version_from == "columns":
        return rows
    return rows.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        "channel_id",
        "channel_name",
        "date",
        "ad_revenue",
    )


def create_versioned_table(spark: SparkSession, name: str, location: str) -> None:
    TB.create_partitioned_table(spark, name, VERSIONED_REVENUE_SCHEMA, ["date"], location)


def load_target(raw: DataFrame, table: str) -> int:
    """Load conformed daily rows (no correction version yet) into the table."""
    rows = R.conformed_target(raw).withColumn("file_time", F.lit(None).cast("timestamp")).withColumn(
        "file_name", F.lit(None).cast("string")
    )
    return TB.table_append(rows, table)


def merge_batch(spark: SparkSession, table: str, batch: DataFrame, batch_id: int, work_dir: str) -> None:
    """Merge one batch of correction rows into the versioned table.

    The merged dates are staged under the batch id and marked complete before
    they replace those of the table. A batch replayed after a stop during the
    replacement puts the staged dates in place again, without reading the table.
    """
    staging = batch_folder(f"{work_dir}/staging", batch_id)
    if TB.finish_replacement(spark, table, staging):
        return
    accepted, rejected = R.accepted_corrections(batch)
    overwrite_batch(rejected, f"{work_dir}/rejected", batch_id)
    winners = R.winning_corrections(accepted, keep_version=True).drop("versions").checkpoint()
    dates = [tuple(r) for r in winners.select("date").distinct().collect()]
    if dates:
        target = spark.table(table).where(TB.in_partitions(dates, ["date"]))
        TB.replace_partitions(spark, table, R.merge_versioned(target, winners), staging)


def merge_corrections_on_arrival(
    corrections: DataFrame, table: str, work_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the merge stream over a correction stream (see ``correction_file_stream``)."""
    spark = corrections.sparkSession
    ensure_checkpoint_dir(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, table, batch, batch_id, work_dir)

    return start_foreach_batch(corrections, handle, checkpoint, trigger or DEFAULT_TRIGGER)


def revenue_table(spark: SparkSession, table: str) -> DataFrame:
    """The merged daily table without version columns."""
    return spark.table(table).select(*R.REVENUE_COLUMNS)
