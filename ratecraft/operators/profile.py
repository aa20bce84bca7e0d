"""Exploratory profile of a ratings table: counts, means, summaries, rankings.

Every statistic is a grouped aggregate with partial aggregation before the
shuffle, so hot items and users cost one partial row per task.  Scalars such
as the global mean are computed once and attached as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.operators.ranking import first_rows, top_k_with_ties
from ratecraft.session import stash

ROW_KEY = ["user_id", "item_id", "ts", "rating"]
NUMERIC_COLUMNS = ["user_id", "item_id", "rating", "ts", "year", "age", "rate"]


def counts(rows: DataFrame, key: str) -> DataFrame:
    """Rows per value of ``key``."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def means(rows: DataFrame, key: str) -> DataFrame:
    """Row count and mean rating per value of ``key``."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"))


def means_with_min_count(rows: DataFrame, key: str, k: int = 100, scope: str = "table") -> DataFrame:
    """Per-key means filtered by a minimum count.

    ``scope='table'`` keeps every key when there are at least ``k`` distinct
    keys and none otherwise (the count is taken over the summarised table);
    ``scope='group'`` keeps keys with at least ``k`` rows.
    """
    per_key = means(rows, key)
    if scope == "group":
        kept = per_key.filter(F.col("n") >= k)
    elif scope == "table":
        kept = per_key if per_key.count() >= k else per_key.limit(0)
    else:
        raise ValueError(f"scope must be 'table' or 'group', not {scope!r}")
    return kept.select(F.lit(scope).alias("scope"), key, "n", "mean")


def overview(rows: DataFrame) -> DataFrame:
    """One row: rows, mean rating, distinct users, items and tag combinations (NULL is one)."""
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("mean"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("items"),
        (F.count_distinct("genres") + F.max(F.col("genres").isNull().cast("int"))).cast("long").alias("combinations"),
    )


def exact_quantiles(rows: DataFrame, columns: list[str], probs: list[float]) -> dict[str, list[float | None]]:
    """Linearly interpolated quantiles (position 1 + p (n - 1)) of several columns, exactly.

    The distinct values are counted and sorted into ranges.  Adding up the
    ranges tells which of them hold the wanted ranks, and only these are
    added up value by value.  The driver gets two values for each quantile.
    """
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns]))
    tally = rows.select(each.alias("x")).select("x.*").where("value is not null")
    tally = tally.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")).repartitionByRange("column", "value")
    ordered = stash(tally.withColumn("part", F.spark_partition_id()), "value-counts")

    by_column = Window.partitionBy("column")
    ranges = ordered.groupBy("column", "part").agg(F.sum("n").alias("inside"))
    position = 1 + F.col("p") * (F.col("total") - 1)
    wanted = (
        ranges.withColumn("total", F.sum("inside").over(by_column))
        .withColumn("below", F.sum("inside").over(by_column.orderBy("part")) - F.col("inside"))
        .withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
        .withColumn("share", position - F.floor(position))
        .withColumn("rank", F.explode(F.array(F.floor(position), F.least(F.floor(position) + 1, F.col("total")))))
        .where("below < rank and rank <= below + inside")
        .select("column", "part", "below", "p", "share", "rank")
        .distinct()
    )
    parts = wanted.select("column", "part", "below").distinct()
    reached = F.col("below") + F.sum("n").over(Window.partitionBy("column", "part").orderBy("value"))
    near = ordered.join(parts, ["column", "part"]).withColumn("reached", reached).drop("below")
    found = (
        near.join(wanted, ["column", "part"])
        .where("reached >= rank and reached - n < rank")
        .groupBy("column", "p")
        .agg(F.min("value").alias("lower"), F.max("value").alias("upper"), F.first("share").alias("share"))
    )
    values = {(r.column, r.p): r.lower + r.share * (r.upper - r.lower) for r in found.collect()}
    return {c: [values.get((c, float(p))) for p in probs] for c in columns}


def column_summary(rows: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Per numeric column: min, quartiles (linear interpolation), mean, max, NULL count.

    One aggregate computes the moments of all columns; the quartiles come
    from ``exact_quantiles``.  The result is transposed on the driver (a
    fixed number of values) into one row per column.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.min(x).alias(f"{c}__min"),
            F.avg(x).alias(f"{c}__mean"),
            F.max(x).alias(f"{c}__max"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
        ]
    row = rows.agg(*aggs).first()
    quartiles = exact_quantiles(rows, columns, [0.25, 0.5, 0.75])
    out = []
    for c in columns:
        q = quartiles[c]
        out.append((c, row[f"{c}__min"], q[0], q[1], row[f"{c}__mean"], q[2], row[f"{c}__max"], row[f"{c}__nulls"]))
    schema = "column string, min double, q1 double, median double, mean double, q3 double, max double, nulls bigint"
    return rows.sparkSession.createDataFrame(out, schema)


def global_mean(rows: DataFrame) -> float:
    return rows.agg(F.avg("rating")).first()[0]


def mean_by(rows: DataFrame, key: str) -> DataFrame:
    """Per value of ``key`` (NULL one group): n, mean rating and the overall mean."""
    mu = global_mean(rows)
    return means(rows, key).withColumn("global_mean", F.lit(mu).cast("double"))


def title_stats(rows: DataFrame) -> DataFrame:
    """Per exact title: mean rate (non-NULL rates), mean rating and rows; shared titles merge."""
    return rows.groupBy("title").agg(
        F.avg("rate").alias("mean_rate"), F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n")
    )


def most_rated(rows: DataFrame, k: int = 25) -> DataFrame:
    """Titles with the highest mean rate, top k keeping ties."""
    return top_k_with_ties(title_stats(rows), "mean_rate", k, descending=True)


def least_rated(rows: DataFrame, k: int = 25) -> DataFrame:
    """Titles with the lowest mean rate, bottom k keeping ties."""
    return top_k_with_ties(title_stats(rows), "mean_rate", k, descending=False)


def top_vs_bottom(rows: DataFrame, k: int = 25) -> DataFrame:
    """One row: unweighted mean of title mean ratings in the top and bottom lists, and their sizes."""
    stats = title_stats(rows)
    top = top_k_with_ties(stats, "mean_rate", k, descending=True).agg(
        F.avg("mean_rating").alias("top_mean"), F.count(F.lit(1)).alias("top_n")
    )
    bottom = top_k_with_ties(stats, "mean_rate", k, descending=False).agg(
        F.avg("mean_rating").alias("bottom_mean"), F.count(F.lit(1)).alias("bottom_n")
    )
    t, b = top.first(), bottom.first()
    return rows.sparkSession.createDataFrame(
        [(t["top_mean"], b["bottom_mean"], t["top_n"], b["bottom_n"])],
        "top_mean double, bottom_mean double, top_n bigint, bottom_n bigint",
    )


def rate_vs_rating(rows: DataFrame) -> DataFrame:
    """Per item: rows, its rate (constant per item) and mean rating."""
    return rows.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.any_value("rate").alias("rate"), F.avg("rating").alias("mean")
    )


def tag_combination_stats(rows: DataFrame) -> DataFrame:
    """Per exact tag string (NULL one group): rows, distinct items and mean rating."""
    return rows.groupBy("genres").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("item_id").alias("items"), F.avg("rating").alias("mean")
    )


def preview(rows: DataFrame, k: int = 6) -> DataFrame:
    """The first k rows in row-key order with their position."""
    cols = ["user_id", "item_id", "rating", "ts", "title", "genres", "year", "age", "week", "rate"]
    return first_rows(rows.select(*cols), ROW_KEY, k)
