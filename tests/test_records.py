"""Decoding stream records: outcomes, quoting, NULLs, and the CSV round trip."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelscope.functions.records import csv_line, decode_records, split_fields, project_fields
from reelscope.schemas import RECORD_SCHEMA, VIEWERSHIP_COLUMNS, VIEWERSHIP_SCHEMA

# Made-up session lines for the test; field 5 carries a quoted comma and quotes.
GOOD = 'SID1,U1,CH000001,Aurora,"Show, ""Live""",News,2026-03-02 10:00:00,44,West,Free,Mobile,iOS,True,1,57.83,0.55,0,61.41'
HEADER = ",".join(VIEWERSHIP_COLUMNS)
QUOTED_HEADER = ",".join(f'"{c}"' for c in VIEWERSHIP_COLUMNS)
SHORT = ",".join(["a"] * 17)
LONG = ",".join(["a"] * 19)
BAD_INT = GOOD.replace(",44,", ",x,")
FRACTION_INT = GOOD.replace(",44,", ",12.5,")
NAN_DECIMAL = GOOD.replace(",57.83,", ",NaN,")
EMPTY_DURATION = GOOD.replace(",44,", ",,")
EMPTY_SESSION = "," + GOOD.split(",", 1)[1]
QUOTED_NUMBER = GOOD.replace(",44,", ',"44",')


def _records(spark, payloads):
    t = dt.datetime(2026, 3, 2, 10, 0, 0)
    rows = [(f"s{i}", "k", t, p if isinstance(p, bytes) else p.encode()) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_outcomes(spark):
    payloads = [GOOD, HEADER, QUOTED_HEADER, SHORT, LONG, BAD_INT, FRACTION_INT, NAN_DECIMAL, b"\xff\xfebad",
                EMPTY_DURATION, EMPTY_SESSION, QUOTED_NUMBER]
    out = {r.sequence_number: r.outcome for r in decode_records(_records(spark, payloads)).collect()}
    assert [out[f"s{i}"] for i in range(len(payloads))] == [
        "valid", "header", "header", "wrong_field_count", "wrong_field_count", "bad_number", "bad_number",
        "bad_number", "not_utf8", "valid", "valid", "valid",
    ]


def test_fields_are_unquoted_typed_and_empty_is_null(spark):
    rows = decode_records(_records(spark, [GOOD, EMPTY_DURATION, EMPTY_SESSION])).orderBy("sequence_number").collect()
    assert rows[0].show_name == 'Show, "Live"'
    assert rows[0].duration_minutes == 44 and abs(rows[0].ad_revenue - 57.83) < 1e-4
    assert rows[1].duration_minutes is None
    assert rows[2].session_id is None


def test_invalid_records_have_null_fields(spark):
    row = decode_records(_records(spark, [BAD_INT])).first()
    assert row.outcome == "bad_number" and row.session_id is None and row.duration_minutes is None


def test_split_mode_keeps_empty_fields(spark):
    df = spark.createDataFrame([("a,,b",)], "line string")
    out = project_fields(split_fields(df), "fields", VIEWERSHIP_SCHEMA).first()
    assert (out.session_id, out.user_id, out.channel_id, out.channel_name) == ("a", "", "b", None)


text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), min_size=1, max_size=12))
number = st.one_of(st.none(), st.integers(min_value=-1000, max_value=1000))
decimal = st.one_of(st.none(), st.floats(min_value=-1e4, max_value=1e4, allow_nan=False, width=32))
row = st.tuples(*[number if t.simpleString() == "int" else decimal if t.simpleString() == "float" else text
                  for t in (f.dataType for f in VIEWERSHIP_SCHEMA.fields)])


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck), phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(row, min_size=1, max_size=15))
@example([tuple([None] * 14 + [1e-5, 1.5e7, None, -0.0])])
def test_csv_round_trip(spark, rows):
    # Empty strings become NULL by design, so the generator avoids them.
    df = spark.createDataFrame(rows, VIEWERSHIP_SCHEMA)
    encoded = df.select(F.lit("s").alias("sequence_number"), F.lit("k").alias("partition_key"),
                        F.current_timestamp().alias("arrival_time"), csv_line(VIEWERSHIP_COLUMNS, df.schema).cast("binary").alias("data"))
    decoded = decode_records(encoded)
    header_like = [r for r in rows if list(r) == VIEWERSHIP_COLUMNS]
    assert decoded.where("outcome <> 'valid'").count() == len(header_like)
    assert decoded.select(*VIEWERSHIP_COLUMNS).exceptAll(df).count() == 0
    assert df.exceptAll(decoded.select(*VIEWERSHIP_COLUMNS)).count() == 0
