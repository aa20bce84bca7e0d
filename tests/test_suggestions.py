"""Top-N suggestions against a brute-force ranking of every user and candidate item."""

from __future__ import annotations

import pandas as pd
import pytest

from ratecraft.operators.effects import SIX_KEYS, fit_effects
from ratecraft.plans import common, modelling


def _lookup(table: pd.DataFrame, key: str) -> dict:
    return {(None if pd.isna(k) else k): e for k, e in zip(table[key], table["effect"])}


def test_top_n_matches_brute_force(spark, small):
    got = modelling.top_n_suggestions(spark, small).toPandas().sort_values(["user_id", "rank"]).reset_index(drop=True)
    rows = common.dev(common.split(spark, small).table)
    dev = rows.toPandas()
    model = fit_effects(rows, SIX_KEYS, [5.5])
    eff = [model.effect_table(p).toPandas() for p in range(1, 7)]
    b1, bu, b3, b4, b5 = (_lookup(eff[0], "item_id"), _lookup(eff[1], "user_id"), _lookup(eff[2], "genres"),
                          _lookup(eff[3], "age"), _lookup(eff[4], "item_id"))
    items = dev[dev.title.notna()][["item_id", "genres", "age"]].drop_duplicates()
    items["s"] = [
        b1.get(i, 0) + b5.get(i, 0) + b3.get(None if pd.isna(g) else g, 0) + b4.get(None if pd.isna(a) else int(a), 0)
        for i, g, a in zip(items.item_id, items.genres, items.age)
    ]
    order = items.sort_values(["s", "item_id"], ascending=[False, True])
    rated = dev.groupby("user_id").item_id.apply(set).to_dict()
    want = []
    for u in sorted(rated):
        r = 0
        for i, sc in zip(order.item_id, order.s):
            if i in rated[u]:
                continue
            r += 1
            want.append((u, r, int(i), model.mu + bu[u] + sc))
            if r == 10:
                break
    want = pd.DataFrame(want, columns=["user_id", "rank", "item_id", "score"])
    assert len(got) == len(want)
    assert (got[["user_id", "rank", "item_id"]].to_numpy() == want[["user_id", "rank", "item_id"]].to_numpy()).all()
    assert got.score.to_numpy() == pytest.approx(want.score.to_numpy())
