"""Decoding and encoding viewing records as one CSV line each.

A record's payload is the UTF-8 text of one CSV line holding the 18 session
fields: fields with a comma, a double quote or a line break are enclosed in
double quotes with inner quotes doubled, other fields are bare, and an empty
field is NULL. Decoding is done with built-in string expressions (a regular
expression checks the line shape, another extracts the fields), so it runs
inside the JVM on every executor and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.schemas import VIEWERSHIP_COLUMNS, VIEWERSHIP_FIELDS, VIEWERSHIP_SCHEMA

# One CSV field: a quoted field (inner quotes doubled) or a bare field with no
# comma, quote or line break. Possessive quantifiers keep matching linear.
_FIELD = r'(?:"(?:[^"]|"")*+"|[^,"\r\n]*+)'
FIELD_COUNT = len(VIEWERSHIP_FIELDS)
LINE_PATTERN = r"\A" + _FIELD + "(?:," + _FIELD + "){" + str(FIELD_COUNT - 1) + r"}\z"
_FIELD_EXTRACT = r',("(?:[^"]|"")*+"|[^,"\r\n]*+)'
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"

INTEGER_FIELDS = [n for n, t in VIEWERSHIP_FIELDS if isinstance(t, T.IntegerType)]
DECIMAL_FIELDS = [n for n, t in VIEWERSHIP_FIELDS if isinstance(t, T.FloatType)]

# Decode outcomes, in the order they are tested.
NOT_UTF8 = "not_utf8"
HEADER = "header"
WRONG_FIELD_COUNT = "wrong_field_count"
BAD_NUMBER = "bad_number"
VALID = "valid"


def _unquote(x: Column) -> Column:
    inner = F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
    text = F.when(x.startswith('"'), inner).otherwise(x)
    return F.nullif(text, F.lit(""))


def split_csv_line(text: Column) -> Column:
    """Array of the unquoted fields of a CSV line whose shape is valid.

    A comma is put in front of the line so that every field is matched as
    ``,field`` and no match is empty.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD_EXTRACT), 1)
    return F.transform(raw, _unquote)


def _line_fields(text: Column) -> Column:
    """The fields of a valid CSV line. Without a quote in it, they stand between its commas."""
    return F.when(text.contains('"'), split_csv_line(text)).otherwise(F.split(text, F.lit(","), -1))


def _line_pattern(field_patterns: list[str]) -> str:
    return r"\A" + ",".join(field_patterns) + r"\z"


def _number_field(pattern: str) -> str:
    body = pattern.removeprefix(r"\A").removesuffix(r"\z")
    # A number may be bare or quoted; an empty field is NULL.
    return f'(?:{body}|"{body}"|)'


# The whole line with the numeric fields constrained: a line matching this
# pattern is an 18-field line whose numbers are all well formed.
NUMBERS_LINE_PATTERN = _line_pattern(
    [
        _number_field(INTEGER_PATTERN)
        if name in INTEGER_FIELDS
        else _number_field(DECIMAL_PATTERN)
        if name in DECIMAL_FIELDS
        else _FIELD
        for name, _ in VIEWERSHIP_FIELDS
    ]
)
# A header line: every field is its column name, bare or quoted.
HEADER_LINE_PATTERN = _line_pattern([f'(?:{n}|"{n}")' for n in VIEWERSHIP_COLUMNS])


def record_outcome(line: Column) -> Column:
    """The decode outcome of a payload, from whole-line tests only.

    The tests read the line directly rather than the extracted fields, so
    when Catalyst pushes a filter on the outcome below the projection that
    extracts fields, the filter stays a few regular-expression matches. A
    valid line is recognised by one match of the numbers-constrained line
    pattern (a header never matches it: its numeric fields hold names); the
    other tests only run to name what is wrong with an invalid line.
    """
    return (
        F.when(~F.is_valid_utf8(line), F.lit(NOT_UTF8))
        .when(line.rlike(NUMBERS_LINE_PATTERN), F.lit(VALID))
        .when(~line.rlike(LINE_PATTERN), F.lit(WRONG_FIELD_COUNT))
        .when(line.rlike(HEADER_LINE_PATTERN), F.lit(HEADER))
        .otherwise(F.lit(BAD_NUMBER))
    )


def decode_records(df: DataFrame, data_col: str = "data") -> DataFrame:
    """Add the decode outcome and the 18 typed fields to a record DataFrame.

    Columns added: ``line`` (the payload as text), ``outcome`` (``valid``,
    ``not_utf8``, ``header``, ``wrong_field_count`` or ``bad_number``), and one
    column per session field, typed INT, FLOAT or STRING and NULL unless the
    record is valid. ``timestamp`` and ``is_live`` stay text. The fields are
    extracted once per row, in one projection above any filter.
    """
    with_outcome = df.withColumn("line", F.col(data_col).cast("string")).withColumn(
        "outcome", record_outcome(F.col("line"))
    )
    with_fields = with_outcome.withColumn(
        "_fields", F.when(F.col("outcome") == VALID, _line_fields(F.col("line")))
    )
    typed = {}
    for i, (name, dtype) in enumerate(VIEWERSHIP_FIELDS):
        value = F.get(F.col("_fields"), i)
        typed[name] = F.nullif(value, F.lit("")) if isinstance(dtype, T.StringType) else value.try_cast(dtype)
    return with_fields.withColumns(typed).drop("_fields")


def valid_sessions(df: DataFrame, data_col: str = "data") -> DataFrame:
    """Only the valid records, with the 18 typed fields."""
    return decode_records(df, data_col).where(F.col("outcome") == VALID)


def plain_decimal_text(c: Column) -> Column:
    """A FLOAT or DOUBLE as its shortest digits in plain (non-exponent) notation.

    Spark writes the shortest digits that read back as the same value, but
    switches to exponent form (``1.0E-5``) outside [1e-3, 1e7). The digits
    of that form are shifted by the exponent as text, so no digit is lost
    (``1.4E-45`` becomes ``0.0000...14``).
    """
    text = c.cast("string")
    pattern = r"^(-?)([0-9])\.([0-9]*?)0*E(-?[0-9]+)$"
    sign = F.regexp_extract(text, pattern, 1)
    lead = F.regexp_extract(text, pattern, 2)
    frac = F.regexp_extract(text, pattern, 3)
    exp = F.regexp_extract(text, pattern, 4).try_cast("int")
    digits = F.concat(lead, frac)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    whole = F.concat(digits, F.repeat(F.lit("0"), F.greatest(exp - F.length(frac), F.lit(0))))
    big_int = F.substring(whole, F.lit(1), exp + 1)
    big_frac = F.substring(whole, exp + 2, F.lit(1000))
    big = F.concat(sign, big_int, F.lit("."), F.when(big_frac == "", F.lit("0")).otherwise(big_frac))
    plain = F.when(exp < 0, small).otherwise(big)
    return F.when(text.contains("E"), plain).otherwise(text)


def _csv_field(c: Column, dtype: T.DataType | None = None) -> Column:
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        text = plain_decimal_text(c)
    else:
        text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text), F.lit(""))


def csv_line(columns: list[str], schema: T.StructType | None = None) -> Column:
    """One CSV line of the columns, quoting only where needed; NULL is empty.

    Integers render as plain digits and, given the ``schema``, FLOAT values
    as the shortest plain decimal text that reads back as the same FLOAT
    (the session schema is assumed when none is given).
    """
    types = {f.name: f.dataType for f in (schema or VIEWERSHIP_SCHEMA).fields}
    return F.concat_ws(",", *[_csv_field(F.col(c), types.get(c)) for c in columns])


def encode_csv_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each row as the UTF-8 bytes of one CSV line, in column ``data``."""
    cols = columns or VIEWERSHIP_COLUMNS
    return df.select(csv_line(cols, df.schema).cast("binary").alias("data"))


def partition_key(c: str | Column = "session_id") -> Column:
    """The stream partition key: the session id, or ``default`` when empty."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.nullif(col, F.lit("")), F.lit("default"))


def decode_payload(df: DataFrame, col: str = "data", out: str = "line") -> DataFrame:
    """The payload bytes as UTF-8 text."""
    return df.withColumn(out, F.col(col).cast("string"))


def split_fields(df: DataFrame, col: str = "line", sep: str = ",", out: str = "fields") -> DataFrame:
    """Split on every separator, keeping empty fields and ignoring quotes.

    This is the simple mode for payloads known to hold no quoted separator;
    ``decode_records`` handles quoting.
    """
    return df.withColumn(out, F.split(F.col(col), sep, -1))


def project_fields(df: DataFrame, array_col: str, schema: T.StructType) -> DataFrame:
    """Array positions 0..n-1 as named columns; a missing position is NULL."""
    return df.select(*[F.get(F.col(array_col), i).alias(f.name) for i, f in enumerate(schema.fields)])


def cast_numeric(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to INT, FLOAT or DOUBLE; text that is not a number is NULL."""
    return df.withColumns({name: F.col(name).try_cast(t) for name, t in types.items()})


def session_revenue(ads: str | Column, rate: str | Column) -> Column:
    """Ads watched times a per-ad rate, rounded to 2 decimals, as DOUBLE."""
    a = F.col(ads) if isinstance(ads, str) else ads
    r = F.col(rate) if isinstance(rate, str) else rate
    return F.round(a.cast("decimal(18,0)") * r.cast("decimal(18,6)"), 2).cast("double")
