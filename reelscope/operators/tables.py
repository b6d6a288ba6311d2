"""Catalog tables on plain Parquet: create, append, overwrite partitions, merge.

These operations use only the built-in catalog and Parquet, so they run on
any Spark deployment. Partition overwrites write by path with dynamic
partition overwrite (only the partitions present in the data are replaced),
then make new partitions visible with ``recoverPartitions``. A table format
with atomic commits (a V2 catalog) can run the same steps as ``MERGE INTO``
and ``overwritePartitions``; plain Parquet assumes a single writer.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.operators.joins import broadcast_if_small
from reelscope.operators.revenue import merge_rows


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a namespace if it does not exist."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str | None = None,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> None:
    """Create a typed table if it does not exist, optionally partitioned."""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl_columns(schema)}) USING {fmt}{parts}{where}")


def create_partitioned_table(
    spark: SparkSession, name: str, schema: T.StructType, partition_by: list[str], location: str | None = None
) -> None:
    create_table(spark, name, schema, location, partition_by)


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


# Providers of the built-in file tables; tables of any other provider (a table
# format with its own catalog) take the native append, overwrite and merge.
FILE_PROVIDERS = {"parquet", "orc", "csv", "json", "text", "avro", "hive"}


def table_provider(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Provider").collect()
    return rows[0]["data_type"].lower() if rows else "hive"


def is_file_table(spark: SparkSession, name: str) -> bool:
    return table_provider(spark, name) in FILE_PROVIDERS


def table_partition_columns(spark: SparkSession, name: str) -> list[str]:
    cols = spark.catalog.listColumns(name)
    return [c.name for c in cols if c.isPartition]


def table_append(df: DataFrame, name: str) -> int:
    """Append by column name, casting to the table's types; returns rows appended.

    The count is the table's row count after the append minus the count
    before it; counting a Parquet table reads only file footers, so the
    input is not scanned a second time (one writer is assumed).
    """
    spark = df.sparkSession
    target = spark.table(name)
    before = target.count()
    conformed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields])
    if not is_file_table(spark, name):
        conformed.writeTo(name).append()
    else:
        parts = table_partition_columns(spark, name)
        writer = conformed.write.mode("append")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.saveAsTable(name)
    spark.catalog.refreshTable(name)
    return spark.table(name).count() - before


def overwrite_partitions(df: DataFrame, name: str) -> None:
    """Replace only the table partitions present in ``df``; others stay.

    Writes by the table's path with dynamic partition overwrite, then
    registers new partitions with the catalog.
    """
    spark = df.sparkSession
    parts = table_partition_columns(spark, name)
    target = spark.table(name)
    ordered = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields])
    if not is_file_table(spark, name):
        ordered.writeTo(name).overwritePartitions()
        return
    # Rebalancing gives a large partition several tasks and files, and small ones a file each.
    (
        ordered.hint("rebalance", *[F.col(p) for p in parts])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(table_location(spark, name))
    )
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def evolve_schema(spark: SparkSession, name: str, new_columns: T.StructType) -> None:
    """Add columns the table lacks; existing rows read them as NULL."""
    have = set(spark.table(name).columns)
    missing = [f for f in new_columns.fields if f.name not in have]
    if missing:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_ddl_columns(T.StructType(missing))})")
        spark.catalog.refreshTable(name)


def in_partitions(values: list[tuple], columns: list[str]) -> Column:
    """Whether a row lies in one of the partitions; a plain filter, so the others are not read."""
    if len(columns) == 1:
        known = [v for (v,) in values if v is not None]
        chosen = F.col(columns[0]).isin(known)
        return chosen | F.col(columns[0]).isNull() if len(known) < len(values) else chosen
    chosen = F.lit(False)
    for row in values:
        same = F.lit(True)
        for column, value in zip(columns, row):
            same &= F.col(column).eqNullSafe(F.lit(value))
        chosen |= same
    return chosen


def _mark(spark: SparkSession, staging: str, complete: bool) -> None:
    spark.range(int(complete)).write.mode("overwrite").parquet(f"{staging}/complete")


def _is_marked(spark: SparkSession, staging: str) -> bool:
    """Whether staged rows wait to be put in place; a stop while the mark is written leaves none or an empty folder."""
    try:
        return not spark.read.schema("id long").parquet(f"{staging}/complete").isEmpty()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def finish_replacement(spark: SparkSession, name: str, staging: str) -> bool:
    """Put staged rows in place if a ``replace_partitions`` stopped before it was done with that; else False."""
    if not _is_marked(spark, staging):
        return False
    # The staged rows do not depend on the table, so a second stop does no harm.
    overwrite_partitions(spark.read.schema(spark.table(name).schema).parquet(f"{staging}/rows"), name)
    _mark(spark, staging, complete=False)
    return True


def replace_partitions(spark: SparkSession, name: str, rows: DataFrame, staging: str) -> None:
    """Replace the partitions of a table that ``rows``, which may be read from it, contains.

    The rows are stored in the folder ``staging`` and marked complete before
    the table is touched. If the job stops after that, ``finish_replacement``
    with the same folder completes it; before that, the table is unchanged.
    """
    _mark(spark, staging, complete=False)
    rows.write.mode("overwrite").partitionBy(*table_partition_columns(spark, name)).parquet(f"{staging}/rows")
    _mark(spark, staging, complete=True)
    finish_replacement(spark, name, staging)


def delete_rows(spark: SparkSession, name: str, keys: DataFrame, staging: str) -> int:
    """Delete the rows of a partitioned table whose key is in ``keys``; returns how many.

    ``keys`` has one column, named like the key in the table, without NULLs.
    Only partitions that hold such rows are read again and rewritten; a
    partition that loses all its rows stays as an empty file. A job that
    stopped is repeated with the same ``staging`` folder.
    """
    finish_replacement(spark, name, staging)
    (key,) = keys.columns
    parts = table_partition_columns(spark, name)
    keys = broadcast_if_small(keys.distinct())
    table = spark.table(name)
    # One row per affected partition, not per deleted row.
    hits = table.select(key, *parts).join(keys, key, "left_semi").groupBy(*parts).agg(F.count("*").alias("rows")).collect()
    if not hits:
        return 0
    affected = table.where(in_partitions([tuple(h[p] for p in parts) for h in hits], parts))
    kept = affected.join(keys, key, "left_anti").select(*table.columns)
    replace_partitions(spark, name, kept, staging)
    left = {tuple(r) for r in spark.table(name).join(keys, key, "left_semi").select(*parts).distinct().collect()}
    for values in left:
        _empty_partition(spark, name, dict(zip(parts, values)))
    return sum(h["rows"] for h in hits)


def _empty_partition(spark: SparkSession, name: str, values: dict) -> None:
    """Leave a partition without rows; overwriting by partition skips those that no new row belongs to."""
    held = spark.table(name).where(in_partitions([tuple(values.values())], list(values)))
    folder = held.select(F.regexp_replace("_metadata.file_path", "/[^/]*$", "")).first()[0]
    spark.createDataFrame([], held.drop(*values).schema).write.mode("overwrite").parquet(folder)
    spark.catalog.refreshTable(name)


def merge_into_partitioned(
    spark: SparkSession, name: str, winners: DataFrame, staging_path: str, partition_col: str = "date"
) -> None:
    """Upsert winning rows into a table partitioned by a key column.

    Only partitions that receive updates are read and rewritten: their list
    (a few dates) is collected and used as a partition filter. A merge that
    stopped while partitions were replaced is repeated with the same
    ``staging_path``, which first completes the replacement.
    """
    if not is_file_table(spark, name):
        merge_into_native(spark, name, winners, ["channel_id", partition_col])
        return
    finish_replacement(spark, name, staging_path)
    dates = [tuple(r) for r in winners.select(partition_col).distinct().collect()]
    if dates:
        target = spark.table(name).where(in_partitions(dates, [partition_col]))
        replace_partitions(spark, name, merge_rows(target, winners), staging_path)


def merge_into_native(spark: SparkSession, name: str, updates: DataFrame, keys: list[str]) -> None:
    """``MERGE INTO`` for table formats that support it: matched keys take the
    update's whole row, new keys are inserted, nothing is deleted."""
    view = f"_updates_{abs(hash(name)) % 10**8}"
    updates.createOrReplaceTempView(view)
    on = " AND ".join(f"t.`{k}` = s.`{k}`" for k in keys)
    spark.sql(f"MERGE INTO {name} t USING {view} s ON {on} WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *")


def append_with_new_columns(df: DataFrame, name: str) -> int:
    """Append ``df`` by column name after adding the columns the table lacks.

    Rows already in the table read the added columns as NULL.
    """
    evolve_schema(df.sparkSession, name, df.schema)
    return table_append(df, name)
