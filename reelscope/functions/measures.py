"""The audience measures every report shares.

* ``views``          rows (sessions), repeats included
* ``watch_minutes``  sum of ``duration_minutes``, NULLs ignored, 0 if none
* ``viewers``        distinct non-NULL ``user_id``
* ``revenue``        sum of session ``ad_revenue`` at its 2-decimal value

Money is summed as DECIMAL(18,2) and only then turned into DOUBLE, so totals
do not depend on the order in which partial sums meet.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def cents(c: str | Column) -> Column:
    """A FLOAT or DOUBLE amount at its 2-decimal value, as DECIMAL(18,2)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("double").cast(MONEY)


def views() -> Column:
    return F.count(F.lit(1)).alias("views")


def watch_minutes(c: str = "duration_minutes") -> Column:
    return F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0).cast("bigint")).alias("watch_minutes")


def viewers(c: str = "user_id") -> Column:
    return F.count_distinct(F.col(c)).alias("viewers")


def money_sum(c: str | Column, alias: str = "revenue") -> Column:
    """Exact sum of 2-decimal amounts as DOUBLE, 0 when there are none."""
    total = F.sum(cents(c)).cast("double")
    return F.coalesce(total, F.lit(0.0)).alias(alias)


def revenue(c: str = "ad_revenue") -> Column:
    return money_sum(c, "revenue")


def mean_of_cents(c: str | Column, alias: str) -> Column:
    """Mean of 2-decimal values: exact sum as DOUBLE over the count; NULL if none."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(cents(col)).cast("double"), F.count(col).cast("double")).alias(alias)


def mean(c: str | Column, alias: str) -> Column:
    """Mean of non-NULL integer values as DOUBLE; NULL if none."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(col.cast("bigint")).cast("double"), F.count(col).cast("double")).alias(alias)


def share(numerator: Column, denominator: Column) -> Column:
    """A ratio as DOUBLE, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator.cast("double"), F.lit(0.0)))
