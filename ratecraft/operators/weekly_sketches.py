"""Weekly summaries of ratings that answer any span of weeks without reading ratings again.

A summary holds a week's row count, its sum of ratings and one sketch each of
its users, items and tag strings.  Sketches of several weeks merge into one
that counts whoever occurs in more than one of them once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.session import write_table

# 2^17 registers: a standard error of about 0.3%.  A full sketch takes 64 KB.
SKETCH_BITS = 17
SKETCHED = {"users": "user_id", "items": "item_id", "combinations": "genres"}


def _present(name: str) -> Column:
    """The value as text that is never null, so that null counts as a value of its own."""
    value = F.col(name).cast("string")
    return F.when(value.isNull(), "null").otherwise(F.concat(F.lit("="), value))


def summarise_weeks(rows: DataFrame) -> DataFrame:
    """One summary per ``week`` of the enriched ratings ``rows``."""
    sketches = [F.hll_sketch_agg(_present(c), SKETCH_BITS).alias(name) for name, c in SKETCHED.items()]
    return rows.groupBy("week").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), *sketches)


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Write the summaries into the table at ``path``, replacing those of the same weeks only."""
    writer = summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("week").parquet(path)


def add_ratings(spark: SparkSession, new: DataFrame, path: str, staging: str) -> None:
    """Merge new enriched ratings into the summaries stored at ``path``; other weeks' files stay as they are.

    The new summaries are written to ``staging`` first, as a week's stored
    summary is read for them.  Ratings that are stored already count again in
    ``n`` and ``total``.
    """
    fresh = write_table(summarise_weeks(new), f"{staging}/fresh")
    stored = spark.read.parquet(path).join(fresh.select("week"), "week", "left_semi")
    merged = [F.hll_union_agg(name).alias(name) for name in SKETCHED]
    both = stored.unionByName(fresh).groupBy("week").agg(F.sum("n").alias("n"), F.sum("total").alias("total"), *merged)
    store_summaries(write_table(both, f"{staging}/merged"), path)


def span_counts(summaries: DataFrame, spans: list[int]) -> DataFrame:
    """For every week and span: rows, mean rating and distinct users, items and tag strings of the weeks up to it.

    A span of ``s`` covers the week itself and the ``s - 1`` calendar weeks
    before it.  Weeks are dealt into blocks as long as the longest span, and
    every summary also goes to the next block, so each block answers for its
    own weeks alone.
    """
    longest = max(spans)
    number = F.floor(F.datediff("week", F.lit("1970-01-01").cast("date")) / 7)
    home = F.floor(number / longest)
    placed = summaries.select("*", number.alias("number"), home.alias("home"), F.explode(F.array(home, home + 1)).alias("block"))
    answers = []
    for span in spans:
        over = Window.partitionBy("block").orderBy("number").rangeBetween(1 - span, 0)
        counts = [F.hll_sketch_estimate(F.hll_union_agg(name).over(over)).cast("double").alias(name) for name in SKETCHED]
        n = F.sum("n").over(over)
        mean = (F.sum("total").over(over) / n).alias("mean")
        answers.append(F.struct(F.lit(span).alias("span"), n.alias("n"), mean, *counts))
    answered = placed.select("week", "home", "block", F.array(*answers).alias("answers")).where("home = block")
    return answered.select("week", F.inline("answers"))
