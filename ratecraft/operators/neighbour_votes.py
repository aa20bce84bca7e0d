"""Predicting a rating from the user's own ratings of similar items.

What an additive model leaves over of a user's ratings is averaged over the items
most similar to the one in question, weighted by their similarity, and added to
the model's prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.operators.effects import EffectModel
from ratecraft.operators.neighbours import one_rating_per_pair, reduced_pair_sums
from ratecraft.session import stash


def item_similarities(resid: DataFrame, min_common: int) -> DataFrame:
    """``item_a < item_b`` and their cosine ``sim`` over users who rated both, where it is above 0.

    ``resid`` has ``user_id``, ``item_id`` and ``e``, one row per user and item.
    """
    sizes = resid.agg(F.approx_count_distinct("item_id").alias("items"), F.approx_count_distinct("user_id").alias("users")).first()
    sim = F.col("see") / F.sqrt(F.col("saa") * F.col("sbb"))

    def similar(sums: DataFrame) -> DataFrame:
        return sums.where((F.col("common") >= min_common) & (F.col("see") > 0)).select("item_a", "item_b", sim.alias("sim"))

    return reduced_pair_sums(resid, max(1, sizes.items), max(1, sizes.users), similar)


def neighbour_votes(
    train: DataFrame, wanted: DataFrame, model: EffectModel, k: int = 10, min_common: int = 5
) -> DataFrame:
    """``wanted`` with ``neighbours`` (how many items voted) and ``prediction``.

    Each row's voters are the ``k`` items most similar to its item among those
    that its user rated in ``train``; ties go to the smaller id.  Without any,
    the prediction is that of ``model``.  Only items of the same user are ever
    brought together with a wanted row, never all pairs of a user's items.
    """
    base = lambda rows: model.predictions(rows).withColumn("_base", F.col("pred")[0]).drop("pred")
    resid = base(one_rating_per_pair(train)).select("user_id", "item_id", (F.col(model.rating) - F.col("_base")).alias("e"))
    resid = stash(resid, "residuals")
    sims = stash(item_similarities(resid, min_common), "similarities")

    rows = stash(base(wanted).withColumn("_row", F.monotonically_increasing_id()), "wanted")
    rated = resid.select(F.col("user_id").alias("_u"), F.col("item_id").alias("_j"), "e")
    asked = rows.select("_row", "user_id", "item_id").join(rated, F.col("user_id") == F.col("_u")).where("item_id != _j")
    asked = asked.select("_row", "_j", "e", F.least("item_id", "_j").alias("_a"), F.greatest("item_id", "_j").alias("_b"))
    voters = asked.join(sims, (F.col("_a") == F.col("item_a")) & (F.col("_b") == F.col("item_b")))
    place = F.row_number().over(Window.partitionBy("_row").orderBy(F.round("sim", 12).desc(), "_j"))
    votes = voters.withColumn("_place", place).where(F.col("_place") <= k).groupBy(F.col("_row").alias("_voted")).agg(
        F.count(F.lit(1)).cast("int").alias("neighbours"), (F.sum(F.col("sim") * F.col("e")) / F.sum("sim")).alias("_vote")
    )
    voted = rows.join(votes, F.col("_row") == F.col("_voted"), "left")
    return voted.select(
        *wanted.columns,
        F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
        (F.col("_base") + F.coalesce("_vote", F.lit(0.0))).alias("prediction"),
    )
