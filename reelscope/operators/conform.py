"""Conforming raw tables: renaming, header removal, profile cleaning, dedupe."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.profiles import ATTRIBUTE_VALUES, canonical_value
from reelscope.schemas import PROFILE_COLUMNS, RAW_PROFILE_COLUMNS

PROFILE_ATTRIBUTES = PROFILE_COLUMNS[1:]


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by a mapping; names absent from the frame are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def header_row(df: DataFrame, names: list[str] | None = None) -> Column:
    """True where every value equals its column name (a header read as data)."""
    cols = names or df.columns
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(c)) for c in cols])


def drop_header_rows(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Remove rows that repeat the header line."""
    return df.where(~header_row(df, names))


def raw_profiles(demographics_raw: DataFrame) -> DataFrame:
    """The crawled profile file with real column names and no header rows."""
    renamed = rename_columns(demographics_raw, dict(zip(RAW_PROFILE_COLUMNS, PROFILE_COLUMNS)))
    return drop_header_rows(renamed.select(*PROFILE_COLUMNS))


def clean_profiles(demographics_raw: DataFrame) -> DataFrame:
    """Raw profile rows with every attribute in its canonical spelling."""
    profiles = raw_profiles(demographics_raw)
    return profiles.select(
        "user_id",
        *[canonical_value(a, ATTRIBUTE_VALUES[a]).alias(a) for a in PROFILE_ATTRIBUTES],
    )


def dedupe_profiles(demographics_raw: DataFrame) -> DataFrame:
    """One cleaned profile per user: the smallest by code points, with raw_rows.

    ``min`` over a struct is an ordinary aggregate, so Spark combines it on
    the map side before the shuffle by ``user_id``; a user with very many rows
    costs one partial row per task.
    """
    cleaned = clean_profiles(demographics_raw)
    best = F.min(F.struct(*PROFILE_ATTRIBUTES)).alias("_p")
    return (
        cleaned.groupBy("user_id")
        .agg(best, F.count(F.lit(1)).alias("raw_rows"))
        .select("user_id", *[F.col(f"_p.{a}").alias(a) for a in PROFILE_ATTRIBUTES], "raw_rows")
    )


def profile_conflicts(demographics_raw: DataFrame) -> DataFrame:
    """Users whose cleaned profiles disagree, with the number of distinct profiles."""
    cleaned = clean_profiles(demographics_raw)
    per_profile = cleaned.groupBy("user_id", *PROFILE_ATTRIBUTES).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_profile.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("profiles"), F.sum("n").alias("raw_rows"))
        .where(F.col("profiles") > 1)
    )


def distinct_users(demographics_raw: DataFrame) -> DataFrame:
    """The set of user ids that have a profile (header rows excluded)."""
    return raw_profiles(demographics_raw).select("user_id").distinct()


def distinct_channels(channel_metadata: DataFrame) -> DataFrame:
    """One row per channel_id; repeated dimension rows are copies."""
    return channel_metadata.dropDuplicates(["channel_id"])
