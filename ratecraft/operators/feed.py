"""The rating change feed: upserts and deletes that arrive after the dump.

``merge_feed`` applies accepted events to the current rating per (user, item).
Per pair the last of the stored row and the pair's events wins, ordered by
(ts, then received_at, then event id), the stored row first on equal ts.
It is a grouped ``max`` over a struct, so it runs with partial aggregation
and no pair is collected whole.  Applying the same feed twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.columns import is_star_rating, normalized_op

PAIR = ["user_id", "item_id"]


def distinct_events(feed: DataFrame) -> DataFrame:
    """One row per event id (replays are exact copies)."""
    return feed.dropDuplicates(["event_id"])


def event_status(events: DataFrame) -> DataFrame:
    """Add ``op_norm`` and ``accepted``: a known op, a time, and for upserts a star rating."""
    op = normalized_op("op")
    ok = F.col("ts").isNotNull() & (
        (op == "delete") | ((op == "upsert") & is_star_rating("rating"))
    )
    return events.withColumn("op_norm", op).withColumn("accepted", F.coalesce(ok, F.lit(False)))


def rejected_events(feed: DataFrame) -> DataFrame:
    """The quarantine of the feed: distinct events that are not accepted."""
    return event_status(distinct_events(feed)).filter(~F.col("accepted")).drop("op_norm", "accepted")


def rating_states(ratings: DataFrame) -> DataFrame:
    """Each rating as a possible state ``v`` of its (user, item), before any event of the same time."""
    return ratings.select(
        *PAIR,
        F.struct(
            F.col("ts"),
            F.lit(0).alias("src"),
            F.lit(None).cast("timestamp").alias("received_at"),
            F.lit(None).cast("bigint").alias("event_id"),
            F.lit(False).alias("deleted"),
            F.col("rating"),
        ).alias("v"),
    )


def event_states(feed: DataFrame) -> DataFrame:
    """Each accepted event as a possible state ``v`` of its (user, item); a delete leaves one too."""
    return event_status(distinct_events(feed)).filter("accepted").select(
        *PAIR,
        F.struct(
            F.col("ts"),
            F.lit(1).alias("src"),
            F.col("received_at"),
            F.col("event_id"),
            (F.col("op_norm") == "delete").alias("deleted"),
            F.when(F.col("op_norm") == "upsert", F.col("rating")).alias("rating"),
        ).alias("v"),
    )


def latest_states(states: DataFrame) -> DataFrame:
    """The last state of every (user, item), in whatever order the states arrived."""
    return states.groupBy(*PAIR).agg(F.max("v").alias("v"))


def rated(latest: DataFrame) -> DataFrame:
    """``(user_id, item_id, rating, ts)`` of the pairs whose last state is not a delete."""
    return latest.filter(~F.col("v.deleted")).select(*PAIR, F.col("v.rating").alias("rating"), F.col("v.ts").alias("ts"))


def merge_feed(current: DataFrame, feed: DataFrame) -> DataFrame:
    """The current ratings after the feed: ``(user_id, item_id, rating, ts)`` per surviving pair."""
    return rated(latest_states(rating_states(current).unionByName(event_states(feed))))


def late_event_report(feed: DataFrame, late_after: int = 86400) -> DataFrame:
    """Per arrival day (UTC): events, replays, late, rejected and the greatest lag in seconds."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    rows = feed.withColumn("day", day).groupBy("day").agg(F.count(F.lit(1)).alias("events"))
    distinct = event_status(distinct_events(feed)).withColumn("day", day)
    lag = F.floor(F.unix_micros(F.col("received_at")) / F.lit(1_000_000)) - F.col("ts")
    per_day = distinct.groupBy("day").agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(F.col("ts").isNotNull() & (F.unix_micros("received_at") > (F.col("ts") + late_after) * 1_000_000)).alias(
            "late"
        ),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.max(lag).cast("long").alias("max_lag"),
    )
    return rows.join(per_day, "day", "left").select(
        "day",
        "events",
        (F.col("events") - F.col("_distinct")).alias("replays"),
        "late",
        "rejected",
        "max_lag",
    )
