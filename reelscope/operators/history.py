"""Values with periods of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def versions(values: DataFrame, keys: list[str], value: str, since: str) -> DataFrame:
    """Turn each key's values over time into versions with adjoining periods.

    ``values`` has at most one row per key and time ``since``; a NULL time
    comes first. A value equal to the one before it (NULLs are equal) starts
    no new version. Adds ``version`` (from 1), ``valid_from`` and ``valid_to``,
    which is NULL for the one that is still valid. A key's whole history is
    sorted in one task; it has as many rows as the key had changes.
    """
    order = Window.partitionBy(*keys).orderBy(F.asc_nulls_first(since))
    before = values.withColumn("_before", F.lag(F.struct(value)).over(order))
    changed = before.where(F.col("_before").isNull() | ~F.col(value).eqNullSafe(F.col(f"_before.{value}")))
    return changed.select(
        *keys,
        F.row_number().over(order).alias("version"),
        value,
        F.col(since).alias("valid_from"),
        F.lead(since).over(order).alias("valid_to"),
    )
