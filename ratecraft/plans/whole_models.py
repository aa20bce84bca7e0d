"""Models that need all ratings at once: joint effects and nearest neighbours.

Both grow beyond one machine's memory, the first by its matrix of rows and
effects, the second by its pairs of items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators.effects import fit_effects
from ratecraft.operators.joint_effects import JOINT_KEYS, fit_joint_effects
from ratecraft.operators.neighbour_votes import neighbour_votes
from ratecraft.operators.saved_model import load_model, save_model
from ratecraft.plans.common import SPLIT_CTE, part, split
from ratecraft.plans.modelling import DEFAULT_LAM, KEY_COLUMNS
from ratecraft.session import new_path


def joint_effects_model(spark: SparkSession, folder: str, lam: float = DEFAULT_LAM) -> DataFrame:
    """Every test rating scored by item, user, tags, age and week effects that were fitted together on train.

    The fitted effects are saved as a model, and the scores come from the saved one.
    """
    table = split(spark, folder).table
    path = new_path(spark, "joint-effects-model")
    save_model(spark, fit_joint_effects(part(table, "train"), JOINT_KEYS, lam), path)
    scored = load_model(spark, path).predictions(part(table, "test"))
    return scored.select(*KEY_COLUMNS, F.col("pred")[0].alias("prediction"))


def neighbour_model(
    spark: SparkSession, folder: str, k: int = 10, min_common: int = 5, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Every test rating of the panel, predicted from its user's ratings of the ``k`` most similar items."""
    table = split(spark, folder, "panel_ratings").table
    train, test = part(table, "train"), part(table, "test").select(*KEY_COLUMNS)
    return neighbour_votes(train, test, fit_effects(train, ["item_id", "user_id"], [lam]), k, min_common)


# --- The neighbour model stated as SQL (DuckDB): plain self-joins on user ---
NEIGHBOUR_MODEL_SQL = (
    SPLIT_CTE.replace("FROM ratings", "FROM panel_ratings")
    + """,
mean AS (SELECT avg(rating) AS mu FROM train),
item AS (SELECT item_id, sum(rating - mu) / (count(*) + 5.5) AS bi FROM train, mean GROUP BY item_id),
member AS (
  SELECT user_id, sum(rating - mu - bi) / (count(*) + 5.5) AS bu FROM train JOIN item USING (item_id), mean GROUP BY user_id
),
one AS (
  SELECT user_id, item_id, rating FROM train
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) = 1
),
res AS (
  SELECT user_id, item_id, rating - mu - bi - bu AS e FROM one JOIN item USING (item_id) JOIN member USING (user_id), mean
),
sims AS (
  SELECT a.item_id AS i, b.item_id AS j, sum(a.e * b.e) / sqrt(sum(a.e * a.e) * sum(b.e * b.e)) AS sim
  FROM res a JOIN res b ON a.user_id = b.user_id AND a.item_id <> b.item_id
  GROUP BY 1, 2 HAVING count(*) >= 5 AND sum(a.e * b.e) > 0
),
voters AS (
  SELECT t.user_id, t.item_id, t.ts, t.rating, sim, e,
         row_number() OVER (PARTITION BY t.user_id, t.item_id, t.ts, t.rating ORDER BY round(sim, 12) DESC, j) AS place
  FROM test t JOIN res r ON r.user_id = t.user_id JOIN sims s ON s.i = t.item_id AND s.j = r.item_id
),
votes AS (
  SELECT user_id, item_id, ts, rating, count(*) AS n, sum(sim * e) / sum(sim) AS vote FROM voters WHERE place <= 10 GROUP BY ALL
)
SELECT t.user_id, t.item_id, t.ts, t.rating, CAST(coalesce(n, 0) AS INTEGER) AS neighbours,
       mu + coalesce(bi, 0) + coalesce(bu, 0) + coalesce(vote, 0) AS prediction
FROM test t LEFT JOIN item USING (item_id) LEFT JOIN member USING (user_id)
LEFT JOIN votes v ON v.user_id = t.user_id AND v.item_id = t.item_id AND v.ts = t.ts AND v.rating = t.rating, mean"""
)
