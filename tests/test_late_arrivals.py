"""Events that arrive late or again, lines with stray control characters, and sessions outside UTC."""

from __future__ import annotations

from datetime import UTC, datetime

from ratecraft.operators.feed import late_event_report
from ratecraft.operators.lines import parse_catalogue_lines, parse_rating_lines
from ratecraft.session import new_path
from ratecraft.streaming import feed


def event(event_id: int, day: int, ts: int = 1231200000):
    return (event_id, event_id, 7, 4.0, ts, datetime(2009, 1, day, 2, tzinfo=UTC), "upsert")


def test_late_files_count_once_and_replays_never(spark):
    root = new_path(spark, "late-files")
    for events in ([event(1, 5)], [event(2, 20), event(1, 5)], [event(3, 10), event(2, 20)]):
        spark.createDataFrame(events, feed.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        feed.start_item_counts(spark, f"{root}/landing", f"{root}/checkpoint", f"{root}/out").awaitTermination()
    assert [tuple(r) for r in feed.item_counts(spark, f"{root}/out").collect()] == [(7, 3, 0, 4.0)]


def test_line_breaks_inside_a_field_are_invalid(spark):
    lines = ["1::2::3::978300760", "12\r::3::4::978300760", "12::3\n::4::978300760", "12::3::4\r::978300760"]
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file string, line_no long, line string")
    assert [r.valid for r in parse_rating_lines(df).orderBy("line_no").collect()] == [True, False, False, False]
    items = spark.createDataFrame([("f", 0, "5\r::A (1999)::Drama")], "file string, line_no long, line string")
    assert not parse_catalogue_lines(items).first().valid


def test_arrival_days_are_utc_in_any_session(spark):
    rows = spark.createDataFrame([event(1, 5), event(2, 6)], feed.FEED_SCHEMA)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        days = sorted(str(r.day) for r in late_event_report(rows).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert days == ["2009-01-05", "2009-01-06"]
