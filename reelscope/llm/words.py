"""Column expressions over the words of a text; a word is a run without ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]"
_SPACE_CHARACTERS = " \t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    """The words of a text in order; none for NULL and blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACE_CHARACTERS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE + "+"))


def has_word(text: Column) -> Column:
    return text.rlike(r"[^\x20\x09-\x0D]")
