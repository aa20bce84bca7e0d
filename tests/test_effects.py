"""The effects model on a nine-row fixture with exact fractions, and against brute force."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest

from ratecraft.operators import effects as fitting
from ratecraft.operators.effects import SIX_KEYS, best_lambda, fit_effects

# Nine ratings of three users on three items; the three marked test rows are
# user 1 / item 30, user 2 / item 20 and user 3 / item 30.
TRAIN = [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (2, 30, 2.0), (3, 10, 4.5), (3, 20, 2.5)]
TEST = [(1, 30, 3.0), (2, 20, 2.0), (3, 30, 2.5)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")


def effects(model, position, lam_index):
    t = model.effect_table(position, lam_index).collect()
    return {r[0]: r["effect"] for r in t}


@pytest.fixture(scope="module")
def fitted(spark):
    return fit_effects(frame(spark, TRAIN), ["item_id", "user_id"], [0.0, 1.0, 2.0])


def test_mean_and_item_effects(fitted):
    assert fitted.mu == pytest.approx(3.5)
    exp = {0: {10: 1.0, 20: -0.75, 30: -1.5}, 1: {10: 0.75, 20: -0.5, 30: -0.75}, 2: {10: 0.6, 20: -0.375, 30: -0.5}}
    for li, e in exp.items():
        got = effects(fitted, 1, li)
        for k, v in e.items():
            assert got[k] == pytest.approx(v)


def test_user_effects(fitted):
    exp = {0: {1: 3 / 8, 2: -1 / 4, 3: -1 / 8}, 1: {1: 1 / 4, 2: -1 / 3, 3: -1 / 12}, 2: {1: 31 / 160, 2: -11 / 40, 3: -9 / 160}}
    for li, e in exp.items():
        got = effects(fitted, 2, li)
        for k, v in e.items():
            assert got[k] == pytest.approx(v)


def test_predictions_and_rmse(spark, fitted):
    test = frame(spark, TEST)
    pred = {r["user_id"]: r["pred"] for r in fitted.predictions(test).collect()}
    assert pred[1] == pytest.approx([19 / 8, 3.0, 511 / 160])
    assert pred[2] == pytest.approx([5 / 2, 8 / 3, 57 / 20])
    assert pred[3] == pytest.approx([15 / 8, 8 / 3, 471 / 160])
    n, curves = fitted.rmse(test, [0, 1, 2])
    assert n == 3
    assert curves[0][0] == pytest.approx(1.080123, abs=1e-6)
    assert curves[1] == pytest.approx([0.777282, 0.612372, 0.710780], abs=1e-6)
    assert curves[2] == pytest.approx([0.586302, 0.396746, 0.564787], abs=1e-6)
    lam, r = best_lambda(fitted.lams, curves[2])
    assert lam == 1.0 and r == pytest.approx(0.396746, abs=1e-6)
    assert (1 - r / curves[0][0]) * 100 == pytest.approx(63.268456, abs=1e-5)


def test_sweep_equals_separate_fits(spark, fitted):
    for i, lam in enumerate([0.0, 1.0, 2.0]):
        single = fit_effects(frame(spark, TRAIN), ["item_id", "user_id"], [lam])
        assert effects(single, 2, 0) == pytest.approx(effects(fitted, 2, i))


def brute_force(train: pd.DataFrame, keys: list[str], lam: float) -> tuple[float, list[pd.DataFrame]]:
    """The sequential definition, one key at a time, on pandas rows."""
    mu = train["rating"].mean()
    res = train["rating"] - mu
    tables = []
    for k in keys:
        g = pd.DataFrame({"k": train[k], "res": res}).groupby("k", dropna=False)["res"].agg(["sum", "count"])
        eff = g["sum"] / (g["count"] + lam)
        mapped = train[k].map(lambda v: eff.get(v, 0.0) if not pd.isna(v) else eff[[i for i in eff.index if pd.isna(i)][0]])
        res = res - mapped
        tables.append(eff)
    return mu, tables


def test_item_level_path_matches_brute_force(spark):
    rng = random.Random(5)
    items = {i: (rng.choice(["A|B", "B", None, "C"]), rng.choice([3, 10, None, 40])) for i in range(1, 25)}
    rows = []
    for _ in range(600):
        u, i = rng.randint(1, 30), rng.randint(1, 24)
        g, a = items[i]
        rows.append((u, i, rng.choice([1.0, 2.5, 4.0, 5.0]), g, a, rng.randint(0, 8)))
    pdf = pd.DataFrame(rows, columns=["user_id", "item_id", "rating", "genres", "age", "week"])
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, genres string, age int, week int")
    model = fit_effects(df, SIX_KEYS, [0.0, 3.5])
    for li, lam in enumerate([0.0, 3.5]):
        mu, tables = brute_force(pdf, SIX_KEYS, lam)
        assert model.mu == pytest.approx(mu)
        for pos in range(1, 7):
            got = {r[0]: r["effect"] for r in model.effect_table(pos, li).collect()}
            want = tables[pos - 1]
            assert len(got) == len(want)
            for k, v in want.items():
                key = None if (isinstance(k, float) and math.isnan(k)) else (int(k) if not isinstance(k, str) else k)
                assert got[key] == pytest.approx(v, abs=1e-9)


def test_unseen_keys(spark):
    train = spark.createDataFrame([(1, 10, 4.0, 1), (2, 10, 2.0, 1)], "user_id bigint, item_id bigint, rating double, week int")
    hold = spark.createDataFrame([(1, 10, 3.0, 2)], "user_id bigint, item_id bigint, rating double, week int")
    model = fit_effects(train, ["item_id", "week"], [0.0])
    zero = model.predictions(hold).first()["pred"][0]
    assert zero == pytest.approx(3.0)
    assert model.predictions(hold, unseen="null").first()["pred"] is None


def test_shuffle_join_path_gives_same_effects(spark, fitted, monkeypatch):
    from ratecraft.operators import joins

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    again = fit_effects(frame(spark, TRAIN), ["item_id", "user_id"], [0.0, 1.0, 2.0])
    for i in range(3):
        assert effects(again, 2, i) == pytest.approx(effects(fitted, 2, i))
    n, curves = again.rmse(frame(spark, TEST), [2])
    assert curves[2] == pytest.approx([0.586302, 0.396746, 0.564787], abs=1e-6)


@pytest.mark.parametrize("from_values", [1, 10**9])
def test_keys_with_many_values_get_the_same_effects(spark, monkeypatch, from_values):
    rows = spark.range(600).selectExpr("id % 97 AS user_id", "id % 7 AS item_id", "(id * 13 % 10 + 1) / 2D AS rating").repartition(6)
    monkeypatch.setattr(fitting, "MANY_VALUES", from_values)
    pdf = rows.toPandas()
    pdf["left"] = pdf["rating"] - pdf["rating"].mean()
    pdf["left"] -= pdf.groupby("item_id")["left"].transform(lambda r: r.sum() / (len(r) + 2))
    want = pdf.groupby("user_id")["left"].agg(lambda r: r.sum() / (len(r) + 2))
    got = fit_effects(rows, ["item_id", "user_id"], [2.0]).effect_table(2).toPandas().set_index("user_id")["effect"]
    assert len(got) == 97 and abs(got - want).max() < 1e-12


def test_slots_with_equal_penalties_so_far_are_summed_once(spark, monkeypatch):
    rows = [(u, i, f"tag{i % 3}", u * i % 4, float((u * 7 + i * 5) % 9 + 1) / 2) for u in range(12) for i in range(9) if (u + i) % 4]
    df = spark.createDataFrame(rows, "user_id long, item_id long, genres string, week long, rating double")
    keys, none = ["item_id", "user_id", "genres", "week"], float("inf")
    choices = [[lam if s >> j & 1 else none for s in range(16)] for j, lam in enumerate((2.0, 3.0, 4.0, 5.0))]
    sums, widths = fitting._array_sums, []
    monkeypatch.setattr(fitting, "_array_sums", lambda c, size: widths.append((c, size)) or sums(c, size))
    together = fit_effects(df, keys, [0.0] * 16, step_lams=choices)
    assert [size for c, size in widths if c == "_res"] == [2, 4, 8]

    scored = together.predictions(df).orderBy("user_id", "item_id").collect()
    for s in (0, 5, 11, 15):
        alone = fit_effects(df, keys, [0.0], step_lams=[[lams[s]] for lams in choices])
        want = [r.pred[0] for r in alone.predictions(df).orderBy("user_id", "item_id").collect()]
        assert [r.pred[s] for r in scored] == pytest.approx(want)


def test_rating_rows_never_carry_the_effects_of_two_keys(spark, monkeypatch):
    rows = [(u, i, u * i % 4, float((u * 7 + i * 5) % 9 + 1) / 2) for u in range(8) for i in range(6) if (u + i) % 4]
    df = spark.createDataFrame(rows, "user_id long, item_id long, week long, rating double")
    attach, carried = fitting.lookup, []
    monkeypatch.setattr(fitting, "lookup", lambda r, *a, **k: carried.append(set(r.columns)) or attach(r, *a, **k))
    fit_effects(df, ["item_id", "user_id", "week"], [0.0, 2.0])
    of_ratings = [c for c in carried if "n" not in c]
    assert len(of_ratings) == 3 and all(c <= set(df.columns) for c in of_ratings)


def test_errors_count_unrated_rows_but_leave_them_out_of_the_mean(spark, fitted):
    test = frame(spark, [*TEST, (1, 30, None), (9, 99, 3.5)])
    n, curves = fitted.rmse(test, [0, 2])
    assert n == 5 and curves[0][0] == pytest.approx(math.sqrt(3 * 1.080123**2 / 4), abs=1e-6)
    assert curves[2][1] == pytest.approx(math.sqrt(3 * 0.396746**2 / 4), abs=1e-6)
    assert fitted.rmse(test.limit(0), [2]) == (0, {2: [None] * 3})
