"""How many users, items and tag strings are active, from stored weekly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecraft.operators.weekly_sketches import span_counts, store_summaries, summarise_weeks
from ratecraft.plans.common import enriched
from ratecraft.session import new_path

# A week, and about a month, a quarter and a year.
SPANS = [1, 4, 13, 52]


def weekly_sketches(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Ratings, mean and distinct users, items and tag strings for every week and span of weeks up to it.

    The summaries of all weeks are written to ``path`` (by default a new table
    in the shared folder), and the answers come from there alone.
    """
    path = path or new_path(spark, "weekly-summaries")
    store_summaries(summarise_weeks(enriched(spark, folder)), path)
    return span_counts(spark.read.parquet(path), SPANS)
