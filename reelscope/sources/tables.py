"""Reading the media tables from a data folder.

Each table is stored as ``<data_dir>/<name>.parquet`` (one file or a folder of
part files). Reads keep Parquet's column pruning and filter pushdown: callers
select columns and filter before any wide operation, and Catalyst pushes both
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.config import use_utc

MEDIA_TABLES = (
    "channel_metadata",
    "demographics_raw",
    "ad_revenue_raw",
    "ad_revenue_updates",
    "viewership_logs",
    "viewing_records",
    "inventory_messages",
    "store_manager",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A media table as a batch DataFrame; zone-less times read as UTC."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def table_stream_path(data_dir: str, name: str) -> str:
    """A path a file stream source accepts for the table's files, on any storage.

    A stream source refuses a single file but takes a pattern, and a pattern
    also finds a folder. So the last letter becomes one.
    """
    path = table_path(data_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


class MediaTables:
    """Lazy access to every media table of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        use_utc(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name in MEDIA_TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


def spread(df: DataFrame) -> DataFrame:
    """Spread a frame over all cores when it arrives in fewer partitions.

    A small input stored as one row group is read by one task; CPU-heavy
    per-row work (such as record decoding) then runs on one core. Large
    inputs already have at least as many partitions as cores and are
    returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
