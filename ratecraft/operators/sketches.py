"""Approximate aggregates for very large rating tables.

* distinct counts: HyperLogLog++ with a 0.5% relative standard deviation;
* quantiles: Greenwald-Khanna style ``percentile_approx`` with a rank error
  of at most 1 / accuracy of the row count;
* heavy hitters: the per-item count is a grouped aggregate with map-side
  combining, so each task ships one partial count per item and the share
  filter keeps only items above the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_POINTS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_distinct(rows: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct users, items and tag combinations (NULL genres one value)."""
    combos = F.approx_count_distinct(F.coalesce(F.col("genres"), F.lit("\u0000null")), rsd)
    return rows.agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users"),
        F.approx_count_distinct("item_id", rsd).cast("double").alias("items"),
        combos.cast("double").alias("combinations"),
    )


def approx_quantiles(rows: DataFrame, column: str = "rating", points: list[float] = QUANTILE_POINTS, accuracy: int = 10000) -> DataFrame:
    """One row per probability with an approximate quantile whose rank error is below 1/accuracy."""
    q = rows.agg(F.percentile_approx(column, points, accuracy).alias("q"))
    return q.select(F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in points]).alias("p"), F.col("q").alias("value"))).alias("z")).select(
        F.col("z.p").alias("p"), F.col("z.value").alias("value")
    )


def heavy_items(rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Items holding at least ``share`` of all rows, with their counts and shares."""
    total = rows.count()
    counts = rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_est"))
    return counts.filter(F.col("n_est") >= F.lit(share * total)).select(
        "item_id", "n_est", (F.col("n_est") / F.lit(float(total))).alias("share")
    )
