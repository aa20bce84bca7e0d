"""Column functions: week rounding, release year, t quantiles and histogram bins."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from ratecraft.functions.columns import nearest_sunday, release_year, shortest_decimal, yearly_rate


def test_nearest_sunday(spark):
    cases = {
        1199577600: dt.date(2008, 1, 6),
        1199879999: dt.date(2008, 1, 6),
        1199880000: dt.date(2008, 1, 13),
        1200182399: dt.date(2008, 1, 13),
        0: dt.date(1970, 1, 4),
        -43201: dt.date(1969, 12, 28),
    }
    df = spark.createDataFrame([(k,) for k in cases], "ts bigint")
    got = {r["ts"]: r["week"] for r in df.select("ts", nearest_sunday("ts").alias("week")).collect()}
    assert got == cases


def test_release_year_and_rate(spark):
    titles = [("Alpha (1999)", 1999), ("No Year", None), ("Pad (1999) ", None), ("New (2009)", 2009), ("(12a4)", None), ("1999)", 1999)]
    df = spark.createDataFrame([(t,) for t, _ in titles], "title string")
    got = {r["title"]: r["y"] for r in df.select("title", release_year("title").alias("y")).collect()}
    assert got == dict(titles)
    rates = spark.createDataFrame([(10, 0), (10, None), (10, 5), (9, -3)], "n bigint, age int").select(
        yearly_rate("n", "age").alias("r")
    )
    assert [r["r"] for r in rates.collect()] == [None, None, 2.0, -3.0]


def test_shortest_decimal(spark):
    df = spark.createDataFrame([(4.0,), (4.5,), (0.5,)], "r double")
    assert [r[0] for r in df.select(shortest_decimal("r")).collect()] == ["4", "4.5", "0.5"]


def _t_cdf(t: float, v: int) -> float:
    """CDF of Student's t by Simpson integration of the density."""
    from math import gamma, pi, sqrt

    c = gamma((v + 1) / 2) / (sqrt(v * pi) * gamma(v / 2))
    xs = np.linspace(0, t, 200001)
    ys = c * (1 + xs**2 / v) ** (-(v + 1) / 2)
    h = xs[1] - xs[0]
    return 0.5 + h / 3 * (ys[0] + ys[-1] + 4 * ys[1:-1:2].sum() + 2 * ys[2:-1:2].sum())
