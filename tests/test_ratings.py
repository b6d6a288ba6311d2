"""Quarter-hour ratings and device switches on small rows built here."""

from __future__ import annotations

from reelscope.plans.activity import device_switching_viewers_of
from reelscope.plans.ratings import quarter_hour_ratings_of

SCHEMA = "session_id string, user_id string, channel_id string, timestamp string, duration_minutes int, device string"


def test_shared_time_counts_once_and_crosses_midnight(spark):
    rows = [
        ("1", "u", "a", "2026-03-02 23:50:00", 20, None),
        ("1", "u", "a", "2026-03-02 23:50:00", 20, None),
        ("2", "u", "a", "2026-03-02T23:55:00", 5, None),
        ("3", "v", "b", "2026-03-02 23:45:00", 15, None),
        ("4", "v", "b", "not a time", 15, None),
        ("5", None, "b", "2026-03-02 23:45:00", 15, None),
        ("6", "w", "b", "2026-03-02 23:45:00", 181, None),
    ]
    found = quarter_hour_ratings_of(spark.createDataFrame(rows, SCHEMA)).selectExpr(
        "channel_id", "date_format(quarter_start, 'HH:mm')", "viewers", "average_audience", "share"
    )
    assert sorted(map(tuple, found.collect())) == [
        ("a", "00:00", 1, 10 / 15, 1.0),
        ("a", "23:45", 1, 10 / 15, 0.4),
        ("b", "23:45", 1, 1.0, 0.6),
    ]


def test_device_switches_stay_within_a_visit(spark):
    rows = [
        ("1", "u", "a", "2026-03-02 10:00:00", 60, "TV"),
        ("2", "u", "a", "2026-03-02 11:20:00", -5, None),
        ("3", "u", "a", "2026-03-02 11:45:00", 10, "Phone"),
        ("3", "u", "a", "2026-03-02 11:45:00", 10, "Phone"),
        ("4", "u", "a", "2026-03-02 12:00:00", None, "TV"),
        ("5", "u", "a", "2026-03-02 12:31:00", 10, "Phone"),
    ]
    found = device_switching_viewers_of(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [("u", "Phone", "TV", 1, 1), ("u", "TV", "Phone", 1, 1)]
