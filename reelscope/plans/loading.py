"""Loading raw files into typed curated tables.

The bulk load conforms the three batch tables (channels, profiles, daily
revenue) and appends them to typed tables in a curated namespace, one table
after another, stopping at the first failure. Raw CSV folders can be
registered in the catalog with inferred types, as a crawler would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.config import new_work_dir, unique_name
from reelscope.functions.times import cast_date
from reelscope.operators import tables as TB
from reelscope.operators.conform import raw_profiles
from reelscope.plans.stream_jobs import csv_export
from reelscope.schemas import AD_REVENUE_SCHEMA, CHANNEL_SCHEMA, DEMOGRAPHICS_SCHEMA
from reelscope.sources.tables import MediaTables

CURATED_TABLES = (
    ("channel_metadata", CHANNEL_SCHEMA),
    ("demographics", DEMOGRAPHICS_SCHEMA),
    ("ad_revenue", AD_REVENUE_SCHEMA),
)


def conform_ad_revenue(raw: DataFrame) -> DataFrame:
    """Daily revenue typed for loading: ISO dates to DATE (else NULL), revenue DOUBLE."""
    return raw.select(
        "channel_id", "channel_name", cast_date("date").alias("date"), F.col("ad_revenue").cast("double")
    )


def bulk_load(spark: SparkSession, tables: MediaTables, database: str, location: str) -> DataFrame:
    """Create the curated namespace and tables if absent and append the raw rows.

    Returns (table_name, rows_loaded). Tables are loaded in order; an error
    stops the load, leaving earlier tables loaded.
    """
    TB.create_database(spark, database, f"{location}/{database}.db")
    for name, schema in CURATED_TABLES:
        TB.create_table(spark, f"{database}.{name}", schema, f"{location}/{name}")
    conformed = {
        "channel_metadata": tables.channel_metadata,
        "demographics": raw_profiles(tables.demographics_raw),
        "ad_revenue": conform_ad_revenue(tables.ad_revenue_raw),
    }
    loaded = []
    for name, _ in CURATED_TABLES:
        loaded.append((name, TB.table_append(conformed[name], f"{database}.{name}")))
    return spark.createDataFrame(loaded, "table_name string, rows_loaded bigint")


def bulk_load_media_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the three batch tables into a fresh curated namespace."""
    work = new_work_dir(spark, "bulk-load")
    return bulk_load(spark, MediaTables(spark, data_dir), unique_name("curated"), work)


BULK_LOAD_MEDIA_TABLES_SQL = """
SELECT 'channel_metadata' AS table_name, count(*) AS rows_loaded FROM channel_metadata
UNION ALL
SELECT 'demographics', count(*) FROM demographics_raw
WHERE NOT (col0 IS NOT DISTINCT FROM 'user_id' AND col1 IS NOT DISTINCT FROM 'gender'
           AND col2 IS NOT DISTINCT FROM 'age_group' AND col3 IS NOT DISTINCT FROM 'region'
           AND col4 IS NOT DISTINCT FROM 'subscription_type')
UNION ALL
SELECT 'ad_revenue', count(*) FROM ad_revenue_raw
"""


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV with a header; infer types only when no schema is given."""
    reader = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def register_raw_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Infer a CSV folder's schema and register it in the catalog under ``name``."""
    schema = csv_scan(spark, path).schema
    spark.catalog.createTable(
        name, path=path, source="csv", schema=schema, header="true", multiLine="true", escape='"'
    )
    return spark.table(name)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by name; parts with special characters may be back-quoted."""
    return spark.table(name)


def register_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw batch tables as CSV folders and register them by name.

    Returns the catalog's view of each registered table: its columns with
    the inferred types and the number of rows readable by name.
    """
    t = MediaTables(spark, data_dir)
    work = new_work_dir(spark, "raw-catalog")
    database = unique_name("raw")
    TB.create_database(spark, database, f"{work}/{database}.db")
    described = []
    for name in ("channel_metadata", "demographics_raw", "ad_revenue_raw"):
        path = f"{work}/{name}"
        csv_export(getattr(t, name), path)
        registered = register_raw_table(spark, f"{database}.{name}", path)
        rows = registered.count()
        described += [(name, i, f.name, f.dataType.simpleString(), rows) for i, f in enumerate(registered.schema.fields)]
    return spark.createDataFrame(
        described, "table_name string, position int, column_name string, data_type string, rows bigint"
    )


def preview_of(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order (ascending, NULLs first), numbered."""
    order = [F.asc_nulls_first(c) for c in (order_by or df.columns)]
    top = df.orderBy(*order).limit(n)
    # At most n rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)


def preview_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five channel rows in a fixed order, as a check after loading."""
    return preview_of(MediaTables(spark, data_dir).channel_metadata)


PREVIEW_CURATED_TABLE_SQL = """
SELECT (row_number() OVER (ORDER BY channel_id NULLS FIRST, channel_name NULLS FIRST, genre NULLS FIRST,
        language NULLS FIRST, launch_year NULLS FIRST))::int AS rank, *
FROM channel_metadata
ORDER BY channel_id NULLS FIRST, channel_name NULLS FIRST, genre NULLS FIRST, language NULLS FIRST,
         launch_year NULLS FIRST
LIMIT 5
"""
