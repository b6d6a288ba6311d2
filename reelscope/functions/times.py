"""Reading the text times and dates the raw files carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Session times are written with a space or a 'T' between date and time, no zone.
SESSION_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss")
# The stream's event time uses the space form only.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Daily revenue dates arrive as ISO dates or day-first dates.
REVENUE_DATE_FORMATS = ("yyyy-MM-dd", "dd-MM-yyyy")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: str | Column, formats: tuple[str, ...] = SESSION_TIME_FORMATS) -> Column:
    """The first format that reads the text as a timestamp, else NULL."""
    col = _col(c)
    return F.coalesce(*[F.try_to_timestamp(col, F.lit(fmt)) for fmt in formats])


def session_time(c: str | Column = "timestamp") -> Column:
    """A session's start time; text in neither session format has no time."""
    return parse_time(c, SESSION_TIME_FORMATS)


def event_time(c: str | Column = "timestamp") -> Column:
    """The stream's event time, read in the space-separated form only."""
    return parse_time(c, (EVENT_TIME_FORMAT,))


def parse_date(c: str | Column, formats: tuple[str, ...] = REVENUE_DATE_FORMATS) -> Column:
    """The first pattern that reads the text as a real calendar date, else NULL."""
    col = _col(c)
    return F.coalesce(*[F.try_to_date(col, fmt) for fmt in formats])


def cast_date(c: str | Column) -> Column:
    """ISO ``yyyy-MM-dd`` text to DATE; any other text gives NULL."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def format_datetimes(df: DataFrame, formats: dict[str, str]) -> DataFrame:
    """Render date or timestamp columns as text, e.g. for a CSV export."""
    return df.withColumns({name: F.date_format(name, fmt) for name, fmt in formats.items()})


def parse_live_flag(c: str | Column = "is_live", trim: bool = True) -> Column:
    """``true``/``false`` in any case (after trimming, unless ``trim`` is off) as BOOLEAN; else NULL."""
    text = F.lower(F.trim(_col(c)) if trim else _col(c))
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
