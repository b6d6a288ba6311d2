"""Declared schemas of every entity, so no job has to infer types."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 fields of a viewing session, in the order the record stream and the
# batch log carry them.
VIEWERSHIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("session_id", T.StringType()),
    ("user_id", T.StringType()),
    ("channel_id", T.StringType()),
    ("channel_name", T.StringType()),
    ("show_name", T.StringType()),
    ("genre", T.StringType()),
    ("timestamp", T.StringType()),
    ("duration_minutes", T.IntegerType()),
    ("region", T.StringType()),
    ("subscription_type", T.StringType()),
    ("device", T.StringType()),
    ("platform", T.StringType()),
    ("is_live", T.StringType()),
    ("ads_watched", T.IntegerType()),
    ("ad_revenue", T.FloatType()),
    ("engagement_score", T.FloatType()),
    ("buffer_count", T.IntegerType()),
    ("completion_percentage", T.FloatType()),
]
VIEWERSHIP_COLUMNS = [name for name, _ in VIEWERSHIP_FIELDS]
VIEWERSHIP_SCHEMA = T.StructType([T.StructField(n, t) for n, t in VIEWERSHIP_FIELDS])

# The typed form used for analysis of the landed stream: the time and the
# live flag become real types.
LANDED_ANALYSIS_SCHEMA = T.StructType(
    [
        T.StructField(
            n,
            T.TimestampType() if n == "timestamp" else T.BooleanType() if n == "is_live" else t,
        )
        for n, t in VIEWERSHIP_FIELDS
    ]
)

CHANNEL_SCHEMA = T.StructType(
    [
        T.StructField("channel_id", T.StringType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("launch_year", T.IntegerType()),
    ]
)

PROFILE_COLUMNS = ["user_id", "gender", "age_group", "region", "subscription_type"]
RAW_PROFILE_COLUMNS = ["col0", "col1", "col2", "col3", "col4"]
DEMOGRAPHICS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PROFILE_COLUMNS])

AD_REVENUE_RAW_SCHEMA = T.StructType(
    [
        T.StructField("channel_id", T.StringType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("ad_revenue", T.DoubleType()),
    ]
)

AD_REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("channel_id", T.StringType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("ad_revenue", T.DoubleType()),
    ]
)

CORRECTION_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("file_time", T.TimestampType()),
        T.StructField("channel_id", T.StringType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("ad_revenue", T.DoubleType()),
    ]
)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("sequence_number", T.StringType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("data", T.BinaryType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("sent_time", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

STOCK_BODY_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("sku_name", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

STORE_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("store_email", T.StringType()),
    ]
)
