"""Models fitted on all ratings at once, against dense algebra and plain sums over small made-up ratings."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecraft.operators.effects import fit_effects
from ratecraft.operators.joint_effects import fit_joint_effects
from ratecraft.operators.neighbour_votes import neighbour_votes
from ratecraft.operators.saved_model import load_model, save_model
from ratecraft.plans import whole_models
from ratecraft.session import new_path

from sqlcheck import assert_same_rows, duck


def test_joint_effects_match_the_dense_solution(spark):
    rng = random.Random(1)
    rows = [(u, i, None if i % 7 == 0 else f"tag{i % 3}", rng.choice([0.5, 2.0, 3.5, 5.0])) for u in range(25) for i in rng.sample(range(20), 8)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, genres string, rating double")
    model = fit_joint_effects(df, ["item_id", "user_id", "genres"], 2.0, tolerance=1e-8)

    values = [sorted({r[c] for r in rows}, key=str) for c in (1, 0, 2)]
    x = np.array([[float(r[c] == v) for c, vs in zip((1, 0, 2), values) for v in vs] for r in rows])
    y = np.array([r[3] for r in rows])
    b = np.linalg.solve(x.T @ x + 2.0 * np.eye(x.shape[1]), x.T @ (y - y.mean()))
    want = {(k, v): e for (k, v), e in zip(((k, v) for k, vs in zip(("item_id", "user_id", "genres"), values) for v in vs), b)}
    got = {(s.key, r[0]): r.eff[0] for s in model.steps for r in s.table.collect()}
    assert got == pytest.approx(want, abs=1e-6)

    # A saved model scores as before; values that it doesn't know add nothing.
    path = new_path(spark, "model")
    save_model(spark, model, path)
    new = spark.createDataFrame([(99, 3, None)], "user_id long, item_id long, genres string")
    prediction = load_model(spark, path).predictions(new).first().pred[0]
    assert prediction == pytest.approx(y.mean() + want["item_id", 3] + want["genres", None], abs=1e-6)


def test_joint_effects_settle_in_a_few_steps(spark):
    # Weakly penalised effects of items and of their tags and ages can stand in for each other.
    rng = random.Random(3)
    rows = [(u, i, f"tag{i % 5}", i % 4, rng.choice([0.5, 2.0, 3.5, 5.0])) for u in range(60) for i in rng.sample(range(40), 25)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, genres string, age int, rating double")
    keys = ["item_id", "user_id", "genres", "age"]
    model = fit_joint_effects(df, keys, 0.05, tolerance=0.0, most_steps=6)

    columns = [(c, v) for c in (1, 0, 2, 3) for v in sorted({r[c] for r in rows})]
    x = np.array([[float(r[c] == v) for c, v in columns] for r in rows])
    y = np.array([r[4] for r in rows])
    b = np.linalg.solve(x.T @ x + 0.05 * np.eye(x.shape[1]), x.T @ (y - y.mean()))
    got = {(s.key, r[0]): r.eff[0] for s in model.steps for r in s.table.collect()}
    assert got == pytest.approx({(("user_id", "item_id", "genres", "age")[c], v): e for (c, v), e in zip(columns, b)}, abs=1e-3)


def test_joint_effects_of_the_small_tables(spark, small):
    scored = whole_models.joint_effects_model(spark, small)
    n, error = scored.agg(F.count("prediction"), F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)))).first()
    assert n == scored.count() > 0 and error < 1.0


def test_neighbour_votes_match_plain_sums(spark):
    rng = random.Random(2)
    rated = {(u, i): rng.choice([0.5, 2.0, 3.5, 5.0]) for u in range(40) for i in rng.sample(range(15), 9)}
    wanted = [k for k in rated if rng.random() < 0.2]
    train = {k: v for k, v in rated.items() if k not in wanted}
    rows = [(u, i, 1, r) for (u, i), r in train.items()]
    # An earlier rating of a pair counts for the effects only.
    (u0, i0), r0 = next(iter(train.items()))
    rows.append((u0, i0, 0, 5.5 - r0))
    schema = "user_id long, item_id long, ts long, rating double"
    df = spark.createDataFrame(rows, schema)
    asked = spark.createDataFrame([(u, i, 2, rated[u, i]) for u, i in wanted] + [(77, 1, 2, 3.0)], schema)
    model = fit_effects(df, ["item_id", "user_id"], [5.5])
    got = {(r.user_id, r.item_id): (r.neighbours, r.prediction) for r in neighbour_votes(df, asked, model, k=3, min_common=4).collect()}

    base = {(r.user_id, r.item_id): r.pred[0] for r in model.predictions(df.select("user_id", "item_id").union(asked.select("user_id", "item_id"))).collect()}
    e = defaultdict(dict)
    for (u, i), r in train.items():
        e[i][u] = r - base[u, i]
    want = {(77, 1): (0, base[77, 1])}
    for u, i in wanted:
        found = []
        for j in e:
            both = e[i].keys() & e[j].keys()
            dot = sum(e[i][v] * e[j][v] for v in both)
            if j != i and u in e[j] and len(both) >= 4 and dot > 0:
                sim = dot / (sum(e[i][v] ** 2 for v in both) * sum(e[j][v] ** 2 for v in both)) ** 0.5
                found.append((-sim, j))
        top = sorted(found)[:3]
        vote = sum(-s * e[j][u] for s, j in top) / sum(-s for s, _ in top) if top else 0
        want[u, i] = (len(top), base[u, i] + vote)
    assert got.keys() == want.keys() and max(n for n, _ in want.values()) == 3
    for key, (n, prediction) in want.items():
        assert got[key] == (n, pytest.approx(prediction))


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_neighbour_model_matches_its_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(whole_models.neighbour_model(spark, folder).collect(), duck(folder).execute(whole_models.NEIGHBOUR_MODEL_SQL).fetchall())
