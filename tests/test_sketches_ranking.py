"""Approximate aggregates within their stated bounds, and global row positions."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratecraft.operators import sketches
from ratecraft.plans import common


def test_approx_distinct_within_two_percent(spark, small):
    rows = common.enriched(spark, small)
    est = sketches.approx_distinct(rows).first()
    exact = rows.agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("items"),
        (F.count_distinct("genres") + F.max(F.col("genres").isNull().cast("int"))).alias("combinations"),
    ).first()
    for k in ["users", "items", "combinations"]:
        assert abs(est[k] - exact[k]) <= 0.02 * exact[k]


def test_approx_quantiles_rank_error(spark, small):
    valid = common.valid(spark, small)
    values = sorted(r[0] for r in valid.select("rating").collect())
    n = len(values)
    for r in sketches.approx_quantiles(valid).collect():
        p, v = r["p"], r["value"]
        assert v in values
        assert sum(x <= v for x in values) >= (p - 0.005) * n
        assert sum(x >= v for x in values) >= (1 - p - 0.005) * n


def test_heavy_items_bounds(spark, odd):
    valid = common.valid(spark, odd)
    n = valid.count()
    counts = {r["item_id"]: r["c"] for r in valid.groupBy("item_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["item_id"]: r["n_est"] for r in sketches.heavy_items(valid).collect()}
    assert {i for i, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[i] >= 0.005 * n and abs(e - counts[i]) <= 0.001 * n for i, e in got.items())


def test_exact_quantiles_interpolate(spark):
    from ratecraft.operators.profile import exact_quantiles

    df = spark.createDataFrame([(1.0, 5), (2.0, 5), (3.0, None), (4.0, 5)], "a double, b int")
    q = exact_quantiles(df, ["a", "b"], [0.25, 0.5, 0.75])
    assert q["a"] == [1.75, 2.5, 3.25]
    assert q["b"] == [5.0, 5.0, 5.0]
    big = spark.range(200001).select((F.col("id") * 7 % 200001).cast("double").alias("x"))
    assert exact_quantiles(big, ["x"], [0.1, 0.5])["x"] == [20000.0, 100000.0]


def test_exact_quantiles_over_many_ranges(spark):
    import numpy as np

    from ratecraft.operators import profile

    rnd = np.random.default_rng(4)
    # skewed values with a heavy repeated value and nulls
    vals = np.concatenate([rnd.exponential(1000.0, 30000).round(1), np.full(8000, 77.0)])
    rows = [(float(v),) for v in vals] + [(None,)] * 50
    df = spark.createDataFrame(rows, "x double").repartition(5)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = profile.exact_quantiles(df, ["x"], probs)["x"]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert profile.exact_quantiles(df.limit(0), ["x"], probs)["x"] == [None] * len(probs)
    want = np.quantile(vals, probs)
    assert np.allclose(got, want, rtol=0, atol=1e-9)
