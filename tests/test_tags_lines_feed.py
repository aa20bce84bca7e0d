"""Tags, raw-line parsing, the change feed and the quarantine on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from ratecraft.operators.cleaning import catalogue_flags, latest_ratings, quarantine, valid_ratings
from ratecraft.operators.feed import late_event_report, merge_feed, rejected_events
from ratecraft.operators.lines import new_catalogue_rows, new_rating_rows, parse_catalogue_lines, parse_rating_lines
from ratecraft.operators.profile import means_with_min_count

DEV_SCHEMA = "user_id bigint, item_id bigint, ts bigint, rating double, genres string"


def test_min_count_scopes(spark):
    df = spark.createDataFrame([(i, i, 0, 3.0, "X") for i in range(100)], DEV_SCHEMA)
    assert means_with_min_count(df, "item_id", 100, "table").count() == 100
    assert means_with_min_count(df, "item_id", 100, "group").count() == 0


def test_rating_lines(spark):
    # Made-up raw lines covering the malformed shapes of arriving files.
    lines = [
        "1::10::4.5::1199577600", " 2::20::3::1199577600\r", "user::item::rating::ts", "3\t30\t4\t1199577600",
        "4::40::3,5::1199577600", "5::50::NaN::1199577600", "6::60::4::1199577600000", "", "#7::70::4::1199577600",
        "8::80::4::1199577600::", "9::90:: 4::1199577600", "10::100::5.5::1199577600", "11::110::0.5::1261000000",
    ]
    df = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], "file string, line_no bigint, line string")
    got = {r["line_no"]: r for r in parse_rating_lines(df).collect()}
    assert [n for n, r in sorted(got.items()) if r["valid"]] == [1, 2, 13]
    assert (got[2]["user_id"], got[2]["rating"], got[2]["ts"]) == (2, 3.0, 1199577600)
    assert got[3]["user_id"] is None
    parsed = parse_rating_lines(df)
    stored = spark.createDataFrame([], "user_id bigint, item_id bigint, rating double, ts bigint")
    first = new_rating_rows(parsed, stored)
    assert first.count() == 3
    assert new_rating_rows(parsed, first).count() == 0


def test_catalogue_lines(spark):
    # Made-up catalogue update lines.
    lines = ["\ufeff1::A::B (2000)::X", "7::T", "x9::Bad (1999)::Drama", '  8::"Quoted (2001)"::drama  ', "9::::Drama", "1::Later (2005)::Y"]
    df = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], "file string, line_no bigint, line string")
    got = {r["line_no"]: r for r in parse_catalogue_lines(df).collect()}
    assert (got[1]["item_id"], got[1]["title"], got[1]["genres"]) == (1, "A", "B (2000)::X")
    assert (got[2]["title"], got[2]["genres"], got[2]["valid"]) == ("T", "", True)
    assert got[3]["item_id"] is None and not got[3]["valid"]
    assert got[4]["title"] == '"Quoted (2001)"' and got[4]["genres"] == "drama"
    assert not got[5]["valid"]
    existing = spark.createDataFrame([(7, "Old", "X")], "item_id bigint, title string, genres string")
    new = {r["item_id"]: r["title"] for r in new_catalogue_rows(parse_catalogue_lines(df), existing).collect()}
    assert new == {1: "A", 8: '"Quoted (2001)"'}


def _ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def test_feed_merge(spark):
    current = spark.createDataFrame([(1, 1, 3.0, 100), (1, 2, 4.0, 100), (2, 1, 2.0, 500)], "user_id bigint, item_id bigint, rating double, ts bigint")
    # Made-up feed events: an upsert, a late upsert older than the stored row, a delete, a replay, bad events.
    feed = spark.createDataFrame(
        [
            (1, 1, 1, 5.0, 200, _ts("2009-01-05 00:00:00"), "upsert"),
            (2, 2, 1, 1.0, 400, _ts("2009-01-05 00:00:01"), " UPSERT"),
            (3, 1, 2, None, 150, _ts("2009-01-05 00:00:02"), "DELETE"),
            (3, 1, 2, None, 150, _ts("2009-01-05 00:00:02"), "DELETE"),
            (4, 3, 3, 5.5, 150, _ts("2009-01-06 00:00:00"), "upsert"),
            (5, 3, 3, 4.0, None, _ts("2009-01-06 00:00:00"), "upsert"),
            (6, 3, 4, 4.0, 150, _ts("2009-01-06 00:00:00"), "merge"),
            (7, 4, 4, 3.5, 10, _ts("2009-01-06 00:00:00"), "upsert"),
        ],
        "event_id bigint, user_id bigint, item_id bigint, rating double, ts bigint, received_at timestamp, op string",
    )
    once = merge_feed(current, feed)
    got = {(r["user_id"], r["item_id"]): (r["rating"], r["ts"]) for r in once.collect()}
    assert got == {(1, 1): (5.0, 200), (2, 1): (2.0, 500), (4, 4): (3.5, 10)}
    twice = {(r["user_id"], r["item_id"]): (r["rating"], r["ts"]) for r in merge_feed(once, feed).collect()}
    assert twice == got
    assert rejected_events(feed).count() == 3
    report = {r["day"]: r for r in late_event_report(feed).collect()}
    assert report[dt.date(2009, 1, 5)]["replays"] == 1
    assert report[dt.date(2009, 1, 6)]["rejected"] == 3


def test_quarantine_and_latest(spark):
    rows = [
        (1, 10, 4.0, 900000000), (1, 10, 4.0, 900000000), (1, 10, 5.0, 900000500), (1, None, 4.0, 900000000),
        (2, 10, None, 900000000), (2, 10, float("nan"), 900000000), (2, 10, 4.0, 0), (2, 99, 4.0, 900000000),
        (3, 10, 4.25, 900000000), (3, 10, 3.0, None),
    ]
    ratings = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, ts bigint")
    catalogue = spark.createDataFrame([(10, "T (1999)", "X")], "item_id bigint, title string, genres string")
    reasons = sorted(r["reason"] for r in quarantine(ratings, catalogue).collect())
    assert reasons == sorted(["repeat", "null_item", "null_rating", "bad_rating", "bad_ts", "unknown_item", "bad_rating", "null_ts"])
    latest = {(r["user_id"], r["item_id"]): (r["rating"], r["n"]) for r in latest_ratings(valid_ratings(ratings)).collect()}
    assert latest[(1, 10)] == (5.0, 2)


def test_catalogue_flags(spark):
    cat = spark.createDataFrame(
        [(1, "A (1999)", "X"), (2, "B", "X"), (3, "C (2009)", "X"), (4, "A (1999)", ""), (5, "D (1990) ", "(no genres listed)")],
        "item_id bigint, title string, genres string",
    )
    got = {r["item_id"]: (r["no_year"], r["future_year"], r["no_tags"], r["shared_title"]) for r in catalogue_flags(cat).collect()}
    assert got == {
        1: (False, False, False, True),
        2: (True, False, False, False),
        3: (False, True, False, False),
        4: (False, False, True, True),
        5: (True, False, True, False),
    }
