"""Top-N suggestions: per user, the best-scored catalogue items not yet rated.

Under an additive-effects model the score of item i for user u is
``(mu + b_user[u]) + s_i`` where ``s_i`` sums the item's own effects, so every
user ranks items in the same global order of ``s_i``.  A user's top k
unrated items therefore lie among the first ``k + m_u`` items of that order,
``m_u`` being how many candidates the user has rated.

The job numbers items once in global order, expands each user's first
``k + m_u`` positions in fixed-size blocks (so a very active user is spread
over many tasks), removes the positions the user has rated with an anti-join
on (user, position), and keeps the k smallest positions per user.  The rank
filter plans a partial per-partition limit before its shuffle, so no task
holds more than k rows per user and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.operators.joins import lookup
from ratecraft.operators.ranking import global_positions
from ratecraft.session import materialize

BLOCK = 1024


def top_unrated(
    rated: DataFrame, item_scores: DataFrame, user_offsets: DataFrame, k: int = 10
) -> DataFrame:
    """``user_id, rank, item_id, score`` for every user of ``user_offsets``.

    ``rated``: distinct (user_id, item_id) pairs; ``item_scores``: candidate
    items with their user-independent score ``s``; ``user_offsets``: one row
    per user with its constant score part ``base``.
    """
    items = global_positions(item_scores.select("item_id", "s"), [F.col("s").desc(), F.col("item_id").asc()])
    n_items = items.count()
    items = materialize(items)
    seen = lookup(rated, items.select("item_id", "position"), ["item_id"], how="inner", table_rows=n_items)
    seen = seen.select("user_id", "position")
    m = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("m"))
    users = user_offsets.join(m, "user_id", "left").withColumn(
        "_upto", F.least(F.lit(n_items), F.lit(k) + F.coalesce(F.col("m"), F.lit(0)))
    )
    blocks = users.select(
        "user_id", "_upto", F.explode(F.sequence(F.lit(0), F.floor((F.col("_upto") - 1) / BLOCK))).alias("_b")
    ).filter(F.col("_upto") > 0)
    blocks = blocks.repartition("user_id", "_b")
    first = F.col("_b") * BLOCK + 1
    last = F.least(F.col("_upto"), (F.col("_b") + 1) * BLOCK)
    slots = blocks.select("user_id", F.explode(F.sequence(first, last)).alias("position"))
    free = slots.join(seen, ["user_id", "position"], "left_anti")
    w = Window.partitionBy("user_id").orderBy("position")
    top = free.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    top = lookup(top, items, ["position"], table_rows=n_items)
    top = top.join(user_offsets, "user_id")
    return top.select("user_id", "rank", "item_id", (F.col("base") + F.col("s")).alias("score"))
