"""Joins against dimension tables, broadcasting only sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.operators.conform import distinct_channels
from reelscope.functions.profiles import UNKNOWN

# Largest dimension, in rows, that is broadcast to every task (at about 100
# bytes a row, some 25 MB per executor). Above it the
# join is a shuffle join, which adaptive execution may still turn into a
# broadcast once it has measured the side, and which splits skewed keys.
BROADCAST_ROW_LIMIT = 250_000


def broadcast_if_small(dim: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``dim`` for broadcast only if it has at most ``row_limit`` rows.

    The row count is one cheap job over a dimension table (Parquet answers it
    from footers). Beyond the limit the side is returned unmarked.
    """
    n = dim.count()
    return F.broadcast(dim) if n <= row_limit else dim


def channel_attributes(channel_metadata: DataFrame, columns: list[str]) -> DataFrame:
    """One row per channel_id with the requested attribute columns."""
    return distinct_channels(channel_metadata.select("channel_id", *columns))


def lookup_with_default(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    attrs: dict[str, str],
    default: str = UNKNOWN,
) -> DataFrame:
    """Left-join ``dim`` on ``key`` and add ``attrs`` (dim column -> new name).

    A missing key, a NULL key or a NULL attribute gives ``default``. ``dim``
    must be unique on ``key``.
    """
    side = broadcast_if_small(dim.select(F.col(key).alias("_k"), *[F.col(a).alias(f"_d_{a}") for a in attrs]))
    joined = facts.join(side, facts[key] == side["_k"], "left")
    return joined.withColumns(
        {new: F.coalesce(F.col(f"_d_{a}"), F.lit(default)) for a, new in attrs.items()}
    ).drop("_k", *[f"_d_{a}" for a in attrs])


def with_channel_attributes(
    logs: DataFrame, channel_metadata: DataFrame, attrs: dict[str, str], default: str = UNKNOWN
) -> DataFrame:
    """Attach channel attributes to sessions by exact channel_id."""
    dim = channel_attributes(channel_metadata, list(attrs))
    return lookup_with_default(logs, dim, "channel_id", attrs, default)


def lookup_join(messages: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Attach at most one lookup row per message; messages without a match drop."""
    return messages.join(broadcast_if_small(lookup), key, "inner")


def unmatched(messages: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Messages whose key has no lookup row."""
    return messages.join(broadcast_if_small(lookup.select(key)), key, "left_anti")


def channel_day_spine(channels: DataFrame, end_date: str, days: int) -> DataFrame:
    """One row per channel for each of the ``days`` days ending at ``end_date``.

    The day list is generated by ``sequence`` and exploded per channel, a
    narrow operation: no join or shuffle is needed.
    """
    end = F.to_date(F.lit(end_date))
    span = F.sequence(F.date_sub(end, days - 1), end)
    return channels.select("channel_id", F.explode(span).alias("date"))


def resolve_channel_ids(logs: DataFrame, channel_metadata: DataFrame, strict: bool = False) -> DataFrame:
    """Map trimmed channel names of the log to channel ids, flagging misses.

    status is ``resolved`` with the id when exactly one channel has the name,
    ``unknown`` when none and ``ambiguous`` when several. With ``strict`` a
    name that does not resolve fails the job instead of being reported.
    """
    names = (
        logs.where(F.col("channel_name").isNotNull())
        .groupBy(F.trim("channel_name").alias("channel_name"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    candidates = (
        channel_metadata.select(F.trim("channel_name").alias("channel_name"), "channel_id")
        .where(F.col("channel_name").isNotNull())
        .groupBy("channel_name")
        .agg(F.count_distinct("channel_id").alias("candidates"), F.min("channel_id").alias("_id"))
    )
    joined = names.join(candidates, "channel_name", "left")
    n = F.coalesce(F.col("candidates"), F.lit(0).cast("bigint"))
    if strict:
        joined = joined.where(
            F.when(n != 1, F.raise_error(F.concat(F.lit("channel name does not resolve: "), F.col("channel_name"))).cast("boolean"))
            .otherwise(F.lit(True))
        )
    return joined.select(
        "channel_name",
        F.when(n == 1, F.col("_id")).alias("channel_id"),
        F.when(n == 1, "resolved").when(n == 0, "unknown").otherwise("ambiguous").alias("status"),
        n.alias("candidates"),
        "sessions",
    )
