"""The stored ratings and catalogue, and the regular update that keeps them current.

A store is a folder.  ``states`` holds what is known of every (user, item): the
last rating or the delete that ended it.  An update appends only states that
are later than the stored ones, and readers take the latest of each pair, so
files and events may arrive in any order and any number of times.  If a run
dies halfway, running it again completes it.  ``catalogue`` holds the items;
``rejected_lines``, ``rejected_items`` and ``rejected_events`` hold what was
refused.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import feed as feed_ops
from ratecraft.operators.cleaning import valid_ratings
from ratecraft.operators.joins import lookup
from ratecraft.operators.lines import new_catalogue_rows, parse_catalogue_lines, parse_rating_lines
from ratecraft.session import new_path, stash
from ratecraft.sources import text


def stored_or_empty(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table at ``path``, or an empty one with the columns of ``like`` if there is none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], like.schema)


def append_new(spark: SparkSession, path: str, rows: DataFrame, keys: list[str]) -> None:
    """Append to the table at ``path`` the rows whose ``keys`` it lacks, one row for each."""
    fresh = rows.dropDuplicates(keys).join(stored_or_empty(spark, path, rows).select(*keys), keys, "left_anti")
    fresh.select(*rows.columns).write.mode("append").parquet(path)


def append_states(spark: SparkSession, store: str, arrived: DataFrame) -> None:
    """Append the last arrived state of each (user, item) where it is later than the stored one."""
    path = f"{store}/states"
    latest = stash(feed_ops.latest_states(arrived), "arrived-states")
    stored = stored_or_empty(spark, path, latest).join(latest.select(*feed_ops.PAIR), feed_ops.PAIR, "left_semi")
    held = feed_ops.latest_states(stored).withColumnRenamed("v", "held")
    later = latest.join(held, feed_ops.PAIR, "left").where(F.col("held").isNull() | (F.col("v") > F.col("held")))
    later.select(*latest.columns).write.mode("append").parquet(path)


def update_ratings(
    spark: SparkSession,
    store: str,
    ratings: DataFrame | None = None,
    rating_files: str | None = None,
    feed: DataFrame | None = None,
) -> None:
    """Load valid ratings, a folder of ``::`` rating files and change events into the store."""
    arrived = []
    if ratings is not None:
        arrived.append(feed_ops.rating_states(ratings))
    if rating_files is not None:
        parsed = stash(parse_rating_lines(text.read_lines(spark, rating_files), carried=("file", "line")), "rating-lines")
        append_new(spark, f"{store}/rejected_lines", parsed.where("not valid").select("file", "line"), ["file", "line"])
        arrived.append(feed_ops.rating_states(parsed.where("valid")))
    if feed is not None:
        append_new(spark, f"{store}/rejected_events", feed_ops.rejected_events(feed), ["event_id"])
        arrived.append(feed_ops.event_states(feed))
    for states in arrived[1:]:
        arrived[0] = arrived[0].unionByName(states)
    if arrived:
        append_states(spark, store, arrived[0])


def update_catalogue(
    spark: SparkSession, store: str, catalogue: DataFrame | None = None, catalogue_files: str | None = None
) -> None:
    """Add items that the stored catalogue lacks, from a table and then from a folder of ``::`` files."""
    path = f"{store}/catalogue"
    if catalogue is not None:
        append_new(spark, path, catalogue.select("item_id", "title", "genres"), ["item_id"])
    if catalogue_files is not None:
        parsed = stash(parse_catalogue_lines(text.read_numbered_lines(spark, catalogue_files)), "catalogue-lines")
        append_new(spark, f"{store}/rejected_items", parsed.where("not valid"), ["file", "line_no"])
        items = parsed.select("item_id", "title", "genres")
        new_catalogue_rows(parsed, stored_or_empty(spark, path, items)).write.mode("append").parquet(path)


def current_ratings(spark: SparkSession, store: str) -> DataFrame:
    """``(user_id, item_id, rating, ts)`` of every pair that has a rating now."""
    return feed_ops.rated(feed_ops.latest_states(spark.read.parquet(f"{store}/states")))


def titled_ratings(spark: SparkSession, store: str) -> DataFrame:
    """The current ratings with ``title`` and ``genres``, null for items that the catalogue lacks."""
    return lookup(current_ratings(spark, store), spark.read.parquet(f"{store}/catalogue"), ["item_id"])


def update_rating_store(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    rating_files: str | None = None,
    catalogue_files: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """The regular update: load what has arrived and return the current ratings with their titles.

    ``tables`` may hold ``ratings`` (a dump, which is cleaned here), ``catalogue``
    and ``rating_feed``.  ``store`` names the store to update; without it a new
    one is begun under the shared folder.
    """
    store = store or new_path(spark, "rating-store")
    dump = valid_ratings(tables["ratings"]) if "ratings" in tables else None
    update_ratings(spark, store, dump, rating_files, tables.get("rating_feed"))
    update_catalogue(spark, store, tables.get("catalogue"), catalogue_files)
    return titled_ratings(spark, store)
