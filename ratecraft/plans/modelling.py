"""Modelling jobs: fit, tune and score the additive-effects models.

All five test-set models are prefixes of one fit: the six-effect model
(item, user, genres, age, item again, week) fitted for the whole lambda grid
on train.  Its first step at lambda 0 is the item model, its first two steps
are the item + user model, and the mean model is the empty prefix.  One
scoring pass over test gives every curve; the final model is refitted on dev
at the tuned lambda and scores validation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.columns import LAMBDA_GRID
from ratecraft.operators.effects import SIX_KEYS, EffectModel, best_lambda, fit_effects
from ratecraft.operators.joins import lookup
from ratecraft.operators.metrics import calibration, pearson
from ratecraft.operators.ranking import first_rows
from ratecraft.operators.saved_model import save_model
from ratecraft.plans.common import SPLIT_CTE, dev, part, split
from ratecraft.session import new_path, write_table

KEY_COLUMNS = ["user_id", "item_id", "ts", "rating"]
DEFAULT_LAM = 5.5


@dataclass
class Tuning:
    """The split, the grid fit on train and its test RMSE curves."""

    table: DataFrame
    model: EffectModel
    n_test: int
    curves: dict[int, list[float]]

    @property
    def item_user_lam(self) -> tuple[float, float]:
        return best_lambda(self.model.lams, self.curves[2])

    @property
    def six_lam(self) -> tuple[float, float]:
        return best_lambda(self.model.lams, self.curves[6])


def tune(spark: SparkSession, folder: str) -> Tuning:
    s = split(spark, folder)
    train, test = part(s.table, "train"), part(s.table, "test")
    model = fit_effects(train, SIX_KEYS, LAMBDA_GRID)
    n, curves = model.rmse(test, [0, 1, 2, 6])
    return Tuning(s.table, model, n, curves)


@dataclass
class FinalFit:
    tuning: Tuning
    lam: float
    model: EffectModel
    scored: DataFrame


def final_fit(spark: SparkSession, folder: str) -> FinalFit:
    """Refit the six-effect model on dev at the tuned lambda and score validation."""
    t = tune(spark, folder)
    lam, _ = t.six_lam
    model = fit_effects(dev(t.table), SIX_KEYS, [lam])
    validation = part(t.table, "validation")
    scored = model.predictions(validation).select(
        *KEY_COLUMNS, F.lit(lam).alias("lam"), F.col("pred")[0].alias("prediction")
    )
    return FinalFit(t, lam, model, scored)


def _one_row(spark: SparkSession, schema: str, values: list[tuple]) -> DataFrame:
    return spark.createDataFrame(values, schema)


def mean_model(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE of predicting every rating by the training mean."""
    s = split(spark, folder)
    model = fit_effects(part(s.table, "train"), [], [0.0])
    n, curves = model.rmse(part(s.table, "test"), [0])
    return _one_row(spark, "mu double, n bigint, rmse double", [(model.mu, n, curves[0][0])])


def _unshrunk(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    s = split(spark, folder)
    model = fit_effects(part(s.table, "train"), keys, [0.0])
    n, curves = model.rmse(part(s.table, "test"), [len(keys)])
    return _one_row(spark, "n bigint, rmse double", [(n, curves[len(keys)][0])])


def item_model(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE of the training mean plus an unshrunk item effect."""
    return _unshrunk(spark, folder, ["item_id"])


def item_user_model(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE of the training mean plus unshrunk item and user effects."""
    return _unshrunk(spark, folder, ["item_id", "user_id"])


def effect_at(spark: SparkSession, folder: str, position: int, lam: float = DEFAULT_LAM) -> DataFrame:
    """Step ``position`` of the six-effect model fitted on train at ``lam``."""
    s = split(spark, folder)
    model = fit_effects(part(s.table, "train"), SIX_KEYS[:position], [lam])
    return model.effect_table(position)


def item_effect(spark: SparkSession, folder: str, lam: float = DEFAULT_LAM) -> DataFrame:
    """Shrunken item effect, step 1 of the six-effect model."""
    return effect_at(spark, folder, 1, lam)


def user_effect(spark: SparkSession, folder: str, lam: float = DEFAULT_LAM) -> DataFrame:
    """Shrunken user effect, step 2."""
    return effect_at(spark, folder, 2, lam)


def genre_effect(spark: SparkSession, folder: str, lam: float = DEFAULT_LAM) -> DataFrame:
    """Shrunken effect of the whole tag string, step 3."""
    return effect_at(spark, folder, 3, lam)


def age_effect(spark: SparkSession, folder: str, lam: float = DEFAULT_LAM) -> DataFrame:
    """Shrunken item-age effect, step 4."""
    return effect_at(spark, folder, 4, lam)


def rate_effect(spark: SparkSession, folder: str, lam: float = DEFAULT_LAM) -> DataFrame:
    """Shrunken popularity-rate effect (a second item effect), step 5."""
    return effect_at(spark, folder, 5, lam)


def week_effect(spark: SparkSession, folder: str, lam: float = DEFAULT_LAM) -> DataFrame:
    """Shrunken rating-week effect, step 6."""
    return effect_at(spark, folder, 6, lam)


def predict_test(spark: SparkSession, folder: str, lam: float = DEFAULT_LAM, unseen: str = "zero") -> DataFrame:
    """Every test rating scored by the six-effect model fitted on train at ``lam``."""
    s = split(spark, folder)
    model = fit_effects(part(s.table, "train"), SIX_KEYS, [lam])
    scored = model.predictions(part(s.table, "test"), unseen=unseen)
    return scored.select(*KEY_COLUMNS, F.col("pred")[0].alias("prediction"))


def _curve(spark: SparkSession, lams: list[float], rmses: list[float], name: str) -> DataFrame:
    curve = _one_row(spark, "lam double, rmse double", list(zip(lams, rmses)))
    return write_table(curve, new_path(spark, name))


def tune_item_user(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE of the shrunken item + user model at each lambda of the grid."""
    s = split(spark, folder)
    model = fit_effects(part(s.table, "train"), ["item_id", "user_id"], LAMBDA_GRID)
    _, curves = model.rmse(part(s.table, "test"), [2])
    return _curve(spark, model.lams, curves[2], "tuning-item-user")


def tune_full_model(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE of the six-effect model at each lambda of the grid."""
    s = split(spark, folder)
    model = fit_effects(part(s.table, "train"), SIX_KEYS, LAMBDA_GRID)
    _, curves = model.rmse(part(s.table, "test"), [6])
    return _curve(spark, model.lams, curves[6], "tuning-six-effects")


def best_lambdas(spark: SparkSession, folder: str) -> DataFrame:
    """The tuned lambda and its test RMSE for the item + user and six-effect models."""
    t = tune(spark, folder)
    (l2, r2), (l6, r6) = t.item_user_lam, t.six_lam
    return _one_row(spark, "model string, lam double, rmse double", [("item+user", l2, r2), ("six effects", l6, r6)])


def validate_final_model(spark: SparkSession, folder: str) -> DataFrame:
    """Validation rows scored by the six-effect model refitted on dev; written as a table."""
    f = final_fit(spark, folder)
    return write_table(f.scored, new_path(spark, "scored-validation"))


def save_final_model(spark: SparkSession, folder: str, path: str, lam: float = DEFAULT_LAM) -> None:
    """Fit the six-effect model on dev at ``lam`` and save it at ``path``."""
    save_model(spark, fit_effects(dev(split(spark, folder).table), SIX_KEYS, [lam]), path)


def _rmse_of(scored: DataFrame) -> tuple[int, float]:
    row = scored.agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse")
    ).first()
    return row["n"], row["rmse"]


def improvement(spark: SparkSession, folder: str) -> DataFrame:
    """Percent RMSE reduction of the final model (validation) against the mean model (test)."""
    f = final_fit(spark, folder)
    _, final_rmse = _rmse_of(f.scored)
    mean_rmse = f.tuning.curves[0][0]
    gain = None if not mean_rmse else (1 - final_rmse / mean_rmse) * 100
    return _one_row(spark, "final_rmse double, mean_rmse double, improvement double", [(final_rmse, mean_rmse, gain)])


def prediction_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of final predictions with observed validation ratings."""
    f = final_fit(spark, folder)
    return pearson(f.scored, "rating", "prediction")


def prediction_sample(spark: SparkSession, folder: str, k: int = 10000) -> DataFrame:
    """The k validation rows first in row-key order, with their final predictions."""
    f = final_fit(spark, folder)
    return first_rows(f.scored.drop("lam"), KEY_COLUMNS, k)


def calibration_line(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of final predictions (y) on observed ratings (x) over validation."""
    f = final_fit(spark, folder)
    return calibration(f.scored, x="rating", y="prediction")


def unmatched_keys(spark: SparkSession, folder: str, holdout: str = "test") -> DataFrame:
    """Per effect of the six-effect model, holdout rows whose key value never occurs in training."""
    s = split(spark, folder)
    rows = part(s.table, holdout)
    training = part(s.table, "train") if holdout == "test" else dev(s.table)
    flags = rows
    names = []
    for i, key in enumerate(SIX_KEYS, start=1):
        seen = training.select(key).distinct().withColumn(f"_seen{i}", F.lit(True))
        flags = lookup(flags, seen, [key])
        names.append(f"_seen{i}")
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in names]
    row = flags.agg(*aggs).first()
    values = [(i, key, row[f"_seen{i}"], row["rows"]) for i, key in enumerate(SIX_KEYS, start=1)]
    return _one_row(spark, "position int, key string, missing bigint, rows bigint", values)


def leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The whole modelling job as one table: five test results and the final validation result."""
    f = final_fit(spark, folder)
    t = f.tuning
    n_val, final_rmse = _rmse_of(f.scored)
    (l2, r2), (l6, r6) = t.item_user_lam, t.six_lam
    rows = [
        (1, "mean", "test", t.n_test, 0.0, t.curves[0][0]),
        (2, "item", "test", t.n_test, 0.0, t.curves[1][0]),
        (3, "item+user", "test", t.n_test, 0.0, t.curves[2][0]),
        (4, "regularised item+user", "test", t.n_test, l2, r2),
        (5, "six effects", "test", t.n_test, l6, r6),
        (6, "final", "validation", n_val, f.lam, final_rmse),
    ]
    board = _one_row(spark, "step int, method string, split string, n bigint, lam double, rmse double", rows)
    return write_table(board, new_path(spark, "leaderboard"))



# --- Each result stated as SQL (DuckDB) ------------------------------------
# The sequential effects written out row by row for every lambda (a cross join
# with the grid), scored with unseen keys adding 0.  It states the model's
# definition plainly; the Spark jobs compute the same numbers without
# multiplying rows by the grid.

_SIX = ["item_id", "user_id", "genres", "age", "item_id", "week"]


def fit_sql(p: str, train: str, lams: str, keys: list[str]) -> str:
    parts = [
        f""",
{p}_mu AS (SELECT avg(rating) AS mu FROM {train}),
{p}_r0 AS (
  SELECT t.user_id, t.item_id, t.genres, t.age, t.week, l.lam, t.rating - m.mu AS res
  FROM {train} t CROSS JOIN {lams} l CROSS JOIN {p}_mu m
)"""
    ]
    for j, k in enumerate(keys, start=1):
        parts.append(
            f""",
{p}_b{j} AS (SELECT lam, {k}, sum(res) / (count(*) + lam) AS b FROM {p}_r{j - 1} GROUP BY lam, {k}),
{p}_r{j} AS (
  SELECT r.* REPLACE (r.res - b.b AS res) FROM {p}_r{j - 1} r
  JOIN {p}_b{j} b ON r.lam = b.lam AND r.{k} IS NOT DISTINCT FROM b.{k}
)"""
        )
    return "".join(parts)


def _score_sql(p: str, rows: str, lams: str, keys: list[str]) -> str:
    joins = "\n".join(
        f"  LEFT JOIN {p}_b{j} b{j} ON b{j}.lam = l.lam AND b{j}.{k} IS NOT DISTINCT FROM h.{k}"
        for j, k in enumerate(keys, start=1)
    )
    cols = ",\n".join(
        f"    m.mu + {' + '.join(f'coalesce(b{i}.b, 0)' for i in range(1, j + 1))} AS p{j}"
        for j in range(1, len(keys) + 1)
    )
    return f""",
{p}_score AS (
  SELECT h.user_id, h.item_id, h.ts, h.rating, l.lam, m.mu AS p0,
{cols}
  FROM {rows} h CROSS JOIN {lams} l CROSS JOIN {p}_mu m
{joins}
)"""


_GRID = """,
grid AS (SELECT CAST(range AS DOUBLE) * 0.25 AS lam FROM range(29))"""

_TUNED_CTE = (
    _GRID
    + fit_sql("t", "train", "grid", _SIX)
    + _score_sql("t", "test", "grid", _SIX)
    + """,
curve AS (
  SELECT lam, count(*) AS n,
         sqrt(avg(power(rating - p0, 2))) AS r0, sqrt(avg(power(rating - p1, 2))) AS r1,
         sqrt(avg(power(rating - p2, 2))) AS r2, sqrt(avg(power(rating - p6, 2))) AS r6
  FROM t_score GROUP BY lam
),
best2 AS (SELECT lam, r2 AS rmse FROM curve ORDER BY round(r2, 12 - CAST(ceil(log10(r2)) AS INTEGER)), lam LIMIT 1),
best6 AS (SELECT lam, r6 AS rmse FROM curve ORDER BY round(r6, 12 - CAST(ceil(log10(r6)) AS INTEGER)), lam LIMIT 1),
final_lam AS (SELECT lam FROM best6)"""
    + fit_sql("f", "dev", "final_lam", _SIX)
    + _score_sql("f", "validation", "final_lam", _SIX)
)

LEADERBOARD_SQL = (
    SPLIT_CTE
    + _TUNED_CTE
    + """
SELECT 1 AS step, 'mean' AS method, 'test' AS split, n, 0.0 AS lam, r0 AS rmse FROM curve WHERE lam = 0
UNION ALL SELECT 2, 'item', 'test', n, 0.0, r1 FROM curve WHERE lam = 0
UNION ALL SELECT 3, 'item+user', 'test', n, 0.0, r2 FROM curve WHERE lam = 0
UNION ALL SELECT 4, 'regularised item+user', 'test', (SELECT n FROM curve LIMIT 1), lam, rmse FROM best2
UNION ALL SELECT 5, 'six effects', 'test', (SELECT n FROM curve LIMIT 1), lam, rmse FROM best6
UNION ALL SELECT 6, 'final', 'validation', count(*), any_value(lam), sqrt(avg(power(rating - p6, 2))) FROM f_score"""
)

TUNE_ITEM_USER_SQL = SPLIT_CTE + _TUNED_CTE + "\nSELECT lam, r2 AS rmse FROM curve"

TUNE_FULL_MODEL_SQL = SPLIT_CTE + _TUNED_CTE + "\nSELECT lam, r6 AS rmse FROM curve"

BEST_LAMBDA_SQL = (
    SPLIT_CTE
    + _TUNED_CTE
    + "\nSELECT 'item+user' AS model, lam, rmse FROM best2 UNION ALL SELECT 'six effects', lam, rmse FROM best6"
)

MEAN_MODEL_SQL = SPLIT_CTE + _TUNED_CTE + "\nSELECT (SELECT mu FROM t_mu) AS mu, n, r0 AS rmse FROM curve WHERE lam = 0"

ITEM_MODEL_SQL = SPLIT_CTE + _TUNED_CTE + "\nSELECT n, r1 AS rmse FROM curve WHERE lam = 0"

ITEM_USER_MODEL_SQL = SPLIT_CTE + _TUNED_CTE + "\nSELECT n, r2 AS rmse FROM curve WHERE lam = 0"

VALIDATE_FINAL_MODEL_SQL = (
    SPLIT_CTE + _TUNED_CTE + "\nSELECT user_id, item_id, ts, rating, lam, p6 AS prediction FROM f_score"
)

IMPROVEMENT_SQL = (
    SPLIT_CTE
    + _TUNED_CTE
    + """,
fin AS (SELECT sqrt(avg(power(rating - p6, 2))) AS final_rmse FROM f_score),
mean_r AS (SELECT r0 AS mean_rmse FROM curve WHERE lam = 0)
SELECT final_rmse, mean_rmse, CASE WHEN mean_rmse <> 0 THEN (1 - final_rmse / mean_rmse) * 100 END AS improvement
FROM fin, mean_r"""
)

PREDICTION_CORRELATION_SQL = (
    SPLIT_CTE
    + _TUNED_CTE
    + """,
c AS (
  SELECT count(*) AS n,
         CASE WHEN stddev_samp(rating) > 0 AND stddev_samp(p6) > 0
              THEN covar_samp(rating, p6) / (stddev_samp(rating) * stddev_samp(p6)) END AS r
  FROM f_score
)
SELECT n, r, round_even(r, 3) AS r_3 FROM c"""
)

PREDICTION_SAMPLE_SQL = (
    SPLIT_CTE
    + _TUNED_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY user_id, item_id, ts, rating) AS INTEGER) AS position,
       user_id, item_id, ts, rating, p6 AS prediction
FROM f_score ORDER BY user_id, item_id, ts, rating LIMIT 10000"""
)


def _effect_sql(position: int) -> str:
    key = _SIX[position - 1]
    return (
        SPLIT_CTE
        + """,
lam55 AS (SELECT 5.5::DOUBLE AS lam)"""
        + fit_sql("e", "train", "lam55", _SIX[:position])
        + f""",
n_of AS (SELECT {key}, count(*) AS n FROM train GROUP BY {key})
SELECT b.{key}, n_of.n, b.b AS effect FROM e_b{position} b JOIN n_of ON b.{key} IS NOT DISTINCT FROM n_of.{key}"""
    )


ITEM_EFFECT_SQL = _effect_sql(1)
USER_EFFECT_SQL = _effect_sql(2)
GENRE_EFFECT_SQL = _effect_sql(3)
AGE_EFFECT_SQL = _effect_sql(4)
RATE_EFFECT_SQL = _effect_sql(5)
WEEK_EFFECT_SQL = _effect_sql(6)

PREDICT_TEST_SQL = (
    SPLIT_CTE
    + """,
lam55 AS (SELECT 5.5::DOUBLE AS lam)"""
    + fit_sql("e", "train", "lam55", _SIX)
    + _score_sql("e", "test", "lam55", _SIX)
    + "\nSELECT user_id, item_id, ts, rating, p6 AS prediction FROM e_score"
)

CALIBRATION_LINE_SQL = (
    SPLIT_CTE
    + _TUNED_CTE
    + """,
s AS (
  SELECT regr_count(p6, rating) AS n, regr_sxx(p6, rating) AS sxx, regr_sxy(p6, rating) AS sxy,
         regr_syy(p6, rating) AS syy, regr_avgx(p6, rating) AS mx, regr_avgy(p6, rating) AS my
  FROM f_score
)
SELECT n, sxy / nullif(sxx, 0) AS slope, my - sxy / nullif(sxx, 0) * mx AS intercept,
       CASE WHEN n > 2 THEN sqrt(greatest(syy - sxy * sxy / nullif(sxx, 0), 0) / (n - 2) / nullif(sxx, 0)) END AS se_slope,
       sxy * sxy / nullif(sxx * syy, 0) AS r2
FROM s"""
)

UNMATCHED_KEYS_SQL = (
    SPLIT_CTE
    + """
SELECT 1 AS position, 'item_id' AS key,
       count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM train)) AS missing, count(*) AS rows FROM test
UNION ALL SELECT 2, 'user_id', count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM train)), count(*) FROM test
UNION ALL SELECT 3, 'genres', count(*) FILTER (WHERE NOT EXISTS
    (SELECT 1 FROM train t WHERE t.genres IS NOT DISTINCT FROM test.genres)), count(*) FROM test
UNION ALL SELECT 4, 'age', count(*) FILTER (WHERE NOT EXISTS
    (SELECT 1 FROM train t WHERE t.age IS NOT DISTINCT FROM test.age)), count(*) FROM test
UNION ALL SELECT 5, 'item_id', count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM train)), count(*) FROM test
UNION ALL SELECT 6, 'week', count(*) FILTER (WHERE week NOT IN (SELECT week FROM train)), count(*) FROM test"""
)


def suggestions_from(rows: DataFrame, lam: float, k: int) -> DataFrame:
    """Per user of ``rows``, the k items with a catalogue entry that the user didn't rate there, best prediction first."""
    from ratecraft.operators.suggestions import top_unrated

    model = fit_effects(rows, SIX_KEYS, [lam])
    items = rows.filter(F.col("title").isNotNull()).select("item_id", "genres", "age").distinct()
    no_week = EffectModel(0.0, model.lams, [st for st in model.steps if st.key not in ("user_id", "week")])
    item_scores = no_week.predictions(items).select("item_id", F.col("pred")[0].alias("s"))
    user_eff = model.effect_table(2).select("user_id", (F.lit(model.mu) + F.col("effect")).alias("base"))
    rated = rows.select("user_id", "item_id").distinct()
    return top_unrated(rated, item_scores, user_eff, k)


def top_n_suggestions(spark: SparkSession, folder: str, lam: float = DEFAULT_LAM, k: int = 10) -> DataFrame:
    """Per dev user, the k catalogue items not rated in dev with the highest predicted rating.

    The six effects are fitted on dev; the week effect is left out (no time).
    Candidates are items with a dev row and a catalogue entry.
    """
    return suggestions_from(dev(split(spark, folder).table), lam, k)


def weekly_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Validation RMSE of the final model per rating week, to see drift over time."""
    f = final_fit(spark, folder)
    weeks = part(f.tuning.table, "validation").select(*KEY_COLUMNS, "week")
    scored = f.scored.join(weeks, KEY_COLUMNS)
    return scored.groupBy("week").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse")
    )


def activity_band_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Validation RMSE of the final model by the user's activity band, floor(log10(dev ratings))."""
    f = final_fit(spark, folder)
    activity = dev(f.tuning.table).groupBy("user_id").agg(F.count(F.lit(1)).alias("_m"))
    banded = f.scored.join(activity, "user_id", "left").withColumn(
        "band", F.floor(F.log10(F.coalesce(F.col("_m"), F.lit(1)).cast("double"))).cast("int")
    )
    return banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("user_id").alias("users"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
    )


def tag_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Validation error of the final model per tag: which genres the additive model predicts worst.

    ``rmse`` and ``mean_error`` (mean of prediction minus rating, the
    model's bias on the tag) count a rating once in each of its item's tags.
    Errors are summed per item before the tags are exploded, so rating rows
    are never multiplied.
    """
    from ratecraft.operators.tags import tag_array

    f = final_fit(spark, folder)
    validation = part(f.tuning.table, "validation").select(*KEY_COLUMNS, "genres", "age", "week")
    scored = f.model.predictions(validation).withColumn("_err", F.col("pred")[0] - F.col("rating"))
    per_item = scored.filter(F.col("genres").isNotNull()).groupBy("item_id", "genres").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("_err") * F.col("_err")).alias("sse"), F.sum("_err").alias("se")
    )
    tagged = per_item.select("item_id", "n", "sse", "se", F.explode(tag_array(distinct=True)).alias("tag"))
    return tagged.groupBy("tag").agg(
        F.sum("n").cast("long").alias("n"),
        F.count(F.lit(1)).alias("items"),
        F.sqrt(F.sum("sse") / F.sum("n")).alias("rmse"),
        (F.sum("se") / F.sum("n")).alias("mean_error"),
    )


WEEKLY_RMSE_SQL = (
    SPLIT_CTE
    + _TUNED_CTE
    + "\nSELECT v.week, count(*) AS n, sqrt(avg(power(f.rating - f.p6, 2))) AS rmse "
    + "FROM f_score f JOIN validation v USING (user_id, item_id, ts, rating) GROUP BY v.week"
)

ACTIVITY_BAND_RMSE_SQL = (
    SPLIT_CTE
    + _TUNED_CTE
    + """,
act AS (SELECT user_id, count(*) AS m FROM dev GROUP BY user_id)
SELECT CAST(floor(log10(CAST(coalesce(a.m, 1) AS DOUBLE))) AS INTEGER) AS band, count(*) AS n,
       count(DISTINCT f.user_id) AS users, sqrt(avg(power(f.rating - f.p6, 2))) AS rmse
FROM f_score f LEFT JOIN act a USING (user_id) GROUP BY 1"""
)

TAG_RMSE_SQL = (
    SPLIT_CTE
    + _TUNED_CTE
    + """,
vt_ AS (
  SELECT DISTINCT user_id, item_id, ts, rating, p6, tag FROM (
    SELECT f.user_id, f.item_id, f.ts, f.rating, f.p6, unnest(string_split(v.genres, '|')) AS tag
    FROM f_score f JOIN validation v USING (user_id, item_id, ts, rating)
    WHERE v.genres IS NOT NULL)
  WHERE tag <> '' AND tag <> '(no genres listed)'
)
SELECT tag, count(*) AS n, count(DISTINCT item_id) AS items, sqrt(avg(power(rating - p6, 2))) AS rmse,
       avg(p6 - rating) AS mean_error
FROM vt_ GROUP BY tag"""
)

TOP_N_SUGGESTIONS_SQL = (
    SPLIT_CTE
    + """,
lam55 AS (SELECT 5.5::DOUBLE AS lam)"""
    + fit_sql("s", "dev", "lam55", _SIX)
    + """,
cand AS (SELECT DISTINCT item_id, genres, age FROM dev WHERE title IS NOT NULL),
item_s AS (
  SELECT c.item_id, coalesce(b1.b, 0) + coalesce(b5.b, 0) + coalesce(b3.b, 0) + coalesce(b4.b, 0) AS s
  FROM cand c
  LEFT JOIN s_b1 b1 ON b1.item_id = c.item_id
  LEFT JOIN s_b3 b3 ON b3.genres IS NOT DISTINCT FROM c.genres
  LEFT JOIN s_b4 b4 ON b4.age IS NOT DISTINCT FROM c.age
  LEFT JOIN s_b5 b5 ON b5.item_id = c.item_id
),
users AS (SELECT b2.user_id, m.mu + b2.b AS base FROM s_b2 b2 CROSS JOIN s_mu m),
scored AS (
  SELECT u.user_id, i.item_id, i.s, u.base + i.s AS score
  FROM users u CROSS JOIN item_s i
  WHERE NOT EXISTS (SELECT 1 FROM dev d WHERE d.user_id = u.user_id AND d.item_id = i.item_id)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY s DESC, item_id) AS rank FROM scored)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM ranked WHERE rank <= 10"""
)
