"""Read a folder of raw CSV files whose columns and types have changed over time as one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": ""}
#: Types from the narrowest to the one that holds everything.
TYPES = ["int", "bigint", "double", "string"]
#: A number with more digits may not come back from a DOUBLE as it was, so it stays text.
MOST_DIGITS = 15
# A leading zero is part of a code, not of a number.
_INTEGER = r"\A-?(?:0|[1-9][0-9]*)\z"
_DECIMAL = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def _narrowest_type(value: Column) -> Column:
    """The position in ``TYPES`` of the narrowest type that holds a text; NULL for NULL."""
    digits = F.length(F.regexp_replace(value, r"[eE].*|[^0-9]", ""))
    return (
        F.when(value.isNull(), F.lit(None))
        .when((digits > MOST_DIGITS) | ~value.rlike(_DECIMAL), F.lit(3))
        .when(~value.rlike(_INTEGER), F.lit(2))
        .when(value.try_cast("int").isNull(), F.lit(1))
        .otherwise(F.lit(0))
    )


def files_by_header(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The header lines found in a folder, each with the files that start with it."""
    lines = spark.read.text(folder).where("_metadata.file_block_start = 0").withColumn("at", F.monotonically_increasing_id())
    first = lines.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.min_by("value", "at").alias("header"))
    # One row per file: no more than any reader of the folder lists.
    found = {}
    for row in first.orderBy("file").collect():
        found.setdefault(row["header"], []).append(row["file"])
    return found


def file_types(rows: DataFrame) -> DataFrame:
    """Each ``file`` of text rows with the narrowest type of each of its columns; NULL where it has no values."""
    names = [c for c in rows.columns if c != "file"]
    kinds = rows.groupBy("file").agg(*[F.max(_narrowest_type(F.col(f"`{c}`"))).alias(c) for c in names])
    types = F.array(*[F.lit(t) for t in TYPES])
    return kinds.select("file", *[F.get(types, F.col(f"`{c}`")).alias(c) for c in names])


def crawl_csv(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Learn columns and types from the CSV files of a folder and register them as the view ``name``.

    Files are matched by column name. A column gets the narrowest of INT,
    BIGINT, DOUBLE and STRING that holds its values in all files, so no
    fraction or leading zero is lost; it is NULL where a file lacks it. Empty
    text is NULL. The order of the files does not matter.
    """
    groups = [
        spark.read.options(**CSV_OPTIONS).csv(files).withColumn("file", F.col("_metadata.file_path"))
        for _, files in sorted(files_by_header(spark, folder).items())
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), groups)
    names = [c for c in rows.columns if c != "file"]
    kinds = [F.max(F.array_position(F.array(*[F.lit(t) for t in TYPES]), F.col(f"`{c}`"))).alias(c) for c in names]
    widest = file_types(rows).agg(*kinds).first()
    table = rows.select(*[F.col(f"`{c}`").cast(TYPES[widest[c] - 1] if widest[c] else "string").alias(c) for c in names])
    table.createOrReplaceTempView(name)
    return table
