"""Cleaning of the rating dump and the catalogue.

* ``valid_ratings``     - rows that pass the rating rules, exact repeats once.
* ``quarantine``        - every failing row with the first rule it breaks.
* ``latest_ratings``    - one current rating per user and item.
* ``catalogue_flags``   - catalogue rows whose title or tags break the rules
  that the rating features rely on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.columns import TS_DUMP_END, TS_MIN, REF_YEAR, RATING_VALUES, is_valid_rating_row, release_year

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]

# The quarantine reasons, in the order the rules are checked.
REASONS = ["null_item", "null_ts", "null_rating", "bad_rating", "bad_ts", "unknown_item", "repeat"]


def valid_ratings(ratings: DataFrame, ts_end: int = TS_DUMP_END) -> DataFrame:
    """Rows with item and time present, a star rating and a time in range.

    Exact repeated rows count once (re-ratings with another time stay).  The
    de-duplication hashes whole rows, so a hot item or user does not
    concentrate in one task.
    """
    return ratings.select(*RATING_COLUMNS).filter(is_valid_rating_row(ts_end=ts_end)).dropDuplicates(RATING_COLUMNS)


def quarantine(ratings: DataFrame, catalogue: DataFrame, ts_end: int = TS_DUMP_END) -> DataFrame:
    """Every ratings row that fails validation, with the first failed rule.

    Rows are first collapsed to distinct rows with their multiplicity, so the
    catalogue lookup and the rules run once per distinct row; the output then
    repeats each failing row as often as it occurs.  Second and later copies
    of a valid row are reported as ``repeat``.
    """
    distinct = ratings.select(*RATING_COLUMNS).groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    known = catalogue.select("item_id").distinct().withColumn("known", F.lit(True))
    rows = distinct.join(known, "item_id", "left")
    r, t = F.col("rating"), F.col("ts")
    reason = (
        F.when(F.col("item_id").isNull(), "null_item")
        .when(t.isNull(), "null_ts")
        .when(r.isNull(), "null_rating")
        .when(F.isnan(r) | ~r.isin(RATING_VALUES), "bad_rating")
        .when((t < TS_MIN) | (t >= ts_end), "bad_ts")
        .when(F.col("known").isNull(), "unknown_item")
    )
    rows = rows.withColumn("reason", reason)
    copies = F.when(F.col("reason").isNull(), F.col("copies") - 1).otherwise(F.col("copies"))
    rows = rows.withColumn("out_copies", copies).filter(F.col("out_copies") > 0)
    rows = rows.withColumn("reason", F.coalesce(F.col("reason"), F.lit("repeat")))
    return rows.select(
        *RATING_COLUMNS, "reason", F.explode(F.sequence(F.lit(1), F.col("out_copies").cast("int"))).alias("_copy")
    ).drop("_copy")


def reason_counts(quarantined: DataFrame) -> DataFrame:
    """Rows per quarantine reason."""
    return quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def latest_ratings(valid: DataFrame) -> DataFrame:
    """One row per (user, item): the valid rating with the greatest time, then rating.

    ``n`` is the pair's number of valid ratings.  A plain grouped aggregate:
    partial aggregation runs before the shuffle, so repeated pairs cost little.
    """
    latest = F.max(F.struct(F.col("ts"), F.col("rating"))).alias("last")
    return (
        valid.groupBy("user_id", "item_id")
        .agg(latest, F.count(F.lit(1)).alias("n"))
        .select("user_id", "item_id", F.col("last.rating").alias("rating"), F.col("last.ts").alias("ts"), "n")
    )


def catalogue_flags(catalogue: DataFrame, ref_year: int = REF_YEAR) -> DataFrame:
    """Catalogue rows with at least one broken rule.

    ``no_year``: no four-digit year before the closing parenthesis;
    ``future_year``: a readable year at or after the age year (age 0 or below);
    ``no_tags``: empty genres or the no-genres placeholder;
    ``shared_title``: another item has exactly the same title.
    """
    title_counts = catalogue.groupBy("title").agg(F.count(F.lit(1)).alias("_title_n"))
    year = release_year("title")
    flagged = (
        catalogue.join(title_counts, "title", "left")
        .select(
            "item_id",
            "title",
            (year.isNull() | ~F.col("title").endswith(")")).alias("no_year"),
            F.coalesce(year >= ref_year, F.lit(False)).alias("future_year"),
            F.coalesce(F.col("genres").isin("", "(no genres listed)"), F.lit(False)).alias("no_tags"),
            (F.col("_title_n") > 1).alias("shared_title"),
        )
    )
    return flagged.filter(F.col("no_year") | F.col("future_year") | F.col("no_tags") | F.col("shared_title"))
