"""Mixing sources to target weights by random keys and distributed prefix sums.

Every document gets a random key from the hash of its id.  In key order, each
source is read until its word budget is met, in as many full epochs as fit plus
a part of one.  Key ranges are summed first and their sums added up along each
source; only the range that holds the cut is sorted row by row.  What is left
is one cut per source, which any later scan can apply without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.llm import rows
from ratecraft.session import stash

# Documents per key range: bounds the sort around a cut.
RANGE_ROWS = 100_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Word budgets of the sources from ``sizes`` (``source``, ``source_size``).

    The sources, by code point with null last, get the ``weights`` in turn and
    split ``share`` of all words by them.  No target exceeds ``most`` times its
    source's size: with sources ordered by size per weight, those that reach
    this cap come first, and the rest share what the capped ones leave.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    out = sizes.withColumn("weight", F.element_at(table, (turn % len(weights) + 1).cast("int")))
    out = out.withColumn("cap", most * F.col("source_size"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    out = out.withColumn(
        "level",
        (share * F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / F.sum("weight").over(after),
    )
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))
    level = F.min(fits).over(whole).getField("level")
    return out.select(
        "source", "source_size", F.coalesce(F.least("cap", level * F.col("weight")), "cap").alias("target")
    )


def word_count(text: Column) -> Column:
    """Words of the text, parted by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(rows.WORDS)), F.lit(0)).cast("long")


def mix_key(id_column: Column, seed: int) -> Column:
    """A random key of 63 bits that depends on the id and the seed only."""
    return F.shiftrightunsigned(F.xxhash64(id_column, F.lit(seed)), 1)


def mixing_cuts(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``, ``epochs`` and ``cut_key``.

    A document is read ``epochs`` times, and once more if its key is at most
    ``cut_key`` (null: none is).  The document at the cut is taken if that
    brings the source nearer to its target.  Null texts have no words, a null
    source is a source of its own, repeated ids share one key, and an empty
    table has no cuts.
    """
    keyed = stash(
        docs.select(
            F.col(source_col).alias("source"),
            mix_key(F.col(id_col), seed).alias("mix_key"),
            word_count(F.col(text_col)).alias("size"),
        ),
        "mix",
    )
    ranges = max(1, -(-keyed.count() // RANGE_ROWS))
    keyed = keyed.withColumn("part", F.floor(F.col("mix_key") / 2.0**63 * ranges))
    sums = stash(
        keyed.groupBy("source", "part").agg(F.sum("size").alias("words"), F.max("mix_key").alias("last_key")), "mix-ranges"
    )
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs)
    targets = targets.withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))

    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        sums.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .withColumn("earlier_key", F.max("last_key").over(earlier))
        .join(targets.select(F.col("source").alias("s"), "budget"), F.col("source").eqNullSafe(F.col("s")))
        .where("before < budget and before + words >= budget")
        .select("s", F.col("part").alias("cut_part"), "before", "earlier_key", "budget")
    )
    near = keyed.join(cut, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("cut_part")))
    reached = F.sum("size").over(Window.partitionBy("s").orderBy("mix_key", "size").rowsBetween(Window.unboundedPreceding, 0))
    found = (
        near.withColumn("taken", F.col("before") + reached - F.col("size") / 2 <= F.col("budget"))
        .groupBy("s")
        .agg(F.coalesce(F.max(F.when(F.col("taken"), F.col("mix_key"))), F.max("earlier_key")).alias("cut_key"))
    )
    return targets.join(found, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "source_size", "target", "epochs", "cut_key"
    )


def with_copies(
    docs: DataFrame, cuts: DataFrame, seed: int = 42, id_col: str = "doc_id", source_col: str = "source"
) -> DataFrame:
    """``docs`` with the size and target of their source and how often the mix reads each document.

    The new columns are ``mix_source_size``, ``mix_target`` and ``mix_copies``.
    """
    cuts = cuts.select([F.col(c).alias(f"mix_{c}") for c in cuts.columns])
    extra = F.coalesce(mix_key(F.col(id_col), seed) <= F.col("mix_cut_key"), F.lit(False))
    return (
        docs.join(cuts, F.col(source_col).eqNullSafe(F.col("mix_source")), "left")
        .withColumn("mix_copies", F.col("mix_epochs") + extra.cast("long"))
        .drop("mix_source", "mix_epochs", "mix_cut_key")
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all ``documents``: per document its words and how many of them the mix takes."""
    docs = rows.read(spark, folder, "documents")
    cuts = stash(mixing_cuts(docs), "cuts")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return with_copies(sized, cuts).select(
        "doc_id",
        "size",
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("size") * F.col("mix_copies")).alias("taken"),
    )
