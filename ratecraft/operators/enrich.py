"""Enrichment of valid ratings with catalogue attributes and item features.

Per item the job needs its rating count over *all* valid ratings (before any
split) to derive the yearly rating rate.  The count is computed once as a
grouped aggregate and joined back; a window ``count() over (partition by
item)`` would send every row of a blockbuster item to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.columns import REF_YEAR, item_age, nearest_sunday, release_year, yearly_rate
from ratecraft.operators.joins import sized_broadcast
from ratecraft.session import stash

ENRICHED_COLUMNS = ["user_id", "item_id", "rating", "ts", "title", "genres", "year", "age", "week", "rate"]
# Estimated bytes of an item's features, most of them in its title and tags.
ITEM_BYTES = 160


def catalogue_features(catalogue: DataFrame, ref_year: int = REF_YEAR) -> DataFrame:
    """Catalogue with release year and age at the fixed age year (2009 by default)."""
    year = release_year("title")
    return catalogue.select("item_id", "title", "genres", year.alias("year"), item_age(year, ref_year).alias("age"))


def item_stats(valid: DataFrame, catalogue: DataFrame, ref_year: int = REF_YEAR) -> DataFrame:
    """One row per rated item: n, mean rating, catalogue attributes and rate = n / age.

    Items missing from the catalogue keep NULL attributes and a NULL rate.
    """
    counts = valid.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"))
    stats = counts.join(catalogue_features(catalogue, ref_year), "item_id", "left")
    return stats.withColumn("rate", yearly_rate("n", "age"))


def enrich(valid: DataFrame, catalogue: DataFrame, ref_year: int = REF_YEAR, counted: DataFrame | None = None) -> DataFrame:
    """The ten-column enriched ratings table, one row per valid rating; other columns of ``valid`` follow.

    ``counted`` has the same ratings where they are cheaper to count.

    Pass written ratings: the per-item aggregate and the join both read them.
    The per-item side is written too, so that its size is known: a small one is
    broadcast and no rating is shuffled, a large one is left to a skew-aware
    sort-merge join.
    """
    stats = item_stats(valid if counted is None else counted, catalogue, ref_year).select("item_id", "title", "genres", "year", "age", "rate")
    stats = stash(stats, "item-features")
    rows = valid.join(sized_broadcast(stats, stats.count(), ITEM_BYTES), "item_id", "left").withColumn("week", nearest_sunday("ts"))
    return rows.select(*ENRICHED_COLUMNS, *[c for c in valid.columns if c not in ENRICHED_COLUMNS])


def item_rate_table(valid: DataFrame, catalogue: DataFrame, ref_year: int = REF_YEAR) -> DataFrame:
    """Per item over all valid ratings: n, age, title, mean rating and rate."""
    return item_stats(valid, catalogue, ref_year).select("item_id", "n", "age", "title", "mean", "rate")
