"""Regularised additive-effects rating models, fitted for a whole lambda grid at once.

Given ordered keys ``k1 .. km`` and a penalty ``lam``::

    mu      = mean training rating
    b_j[v]  = sum over training rows with k_j = v of
              (rating - mu - b_1 - ... - b_(j-1)) / (n_v + lam)
    predict = mu + b_1 + ... + b_m      (a key value unseen in training adds 0)

It is one sequential pass with one shared penalty, so key order matters.
NULL key values form one group and match each other in lookups.

Every effect is stored as ``(key, n, eff array<double>)`` with one slot per
lambda, so the number of Spark jobs does not depend on the grid size and no
rating row is multiplied by the grid.

Keys that are attributes of the item (the item id itself, its tag string,
its age) are fitted on a per-item table of counts and residual sums instead
of on rating rows.  A pass over the rating rows is needed only for a key that
is not an item attribute (user, week) and once after it to refresh the
per-item residuals; the six-effect model item, user, genres, age, item, week
therefore takes four passes over the training rows.

A key with very many values (usually the user) has few rows of each value in a
task, so sums made there would be as many as the rows, with a slot per lambda.
The narrow rows are then brought together by key before they get any slots.

Slots whose penalties have been equal in all steps so far have equal effects, so
passes over the rating rows compute them once.

A group's residuals add up to its ratings less the effects of its rows.  The effects
of each key are therefore summed apart, so that no rating row carries those of two
keys, and with a column per slot, which Spark sums much faster than array elements.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.operators.joins import lookup
from ratecraft.session import materialize

# The six-effect model: item, user, tag combination, item age, item again
# (the popularity-rate effect) and rating week.
SIX_KEYS = ["item_id", "user_id", "genres", "age", "item_id", "week"]
ITEM_ATTRIBUTES = ("genres", "age")
# From so many values on, rows are brought together by key before their residuals are summed.
MANY_VALUES = 50_000


def _zeros(size: int) -> Column:
    return F.array_repeat(F.lit(0.0), size)


def _add(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def _array_sums(c: str, size: int) -> Column:
    """Element-wise sum of an array column over the rows of a group."""
    return F.array(*[F.sum(F.col(c)[i]) for i in range(size)])


def _row_bytes(size: int) -> int:
    """Estimated bytes of one effect-table row: a key, a count and ``size`` doubles."""
    return 48 + 8 * size


def _shared(per_step: list[list[float]], steps: int) -> tuple[list[int], list[int]]:
    """The first slot of each group of slots with equal penalties in the first ``steps`` steps, and each slot's group."""
    seen: dict[tuple[float, ...], int] = {}
    groups = [seen.setdefault(lams, len(seen)) for lams in zip(*per_step[:steps])] if steps else [0] * len(per_step[0])
    return [groups.index(g) for g in range(max(groups) + 1)], groups


def _pick(values: Column, places: list[int], size: int) -> Column:
    """The elements of an array of ``size`` at ``places``."""
    return values if places == list(range(size)) else F.array(*[values[i] for i in places])


def _shrink(sums: str, n: str, lams: list[float]) -> Column:
    lam_arr = F.array(*[F.lit(float(v)) for v in lams])
    return F.zip_with(F.col(sums), lam_arr, lambda s, lam: s / (F.col(n).cast("double") + lam))


@dataclass
class EffectStep:
    """One fitted effect: the key column and its table ``(key, n, eff)``."""

    key: str
    table: DataFrame
    rows: int


@dataclass
class EffectModel:
    """The training mean and the ordered effect tables of a fit."""

    mu: float
    lams: list[float]
    steps: list[EffectStep] = field(default_factory=list)
    rating: str = "rating"

    @property
    def size(self) -> int:
        return len(self.lams)

    def effect_table(self, position: int, lam_index: int = 0) -> DataFrame:
        """Step ``position`` (1-based) as ``(key, n, effect)`` at one lambda."""
        s = self.steps[position - 1]
        return s.table.select(s.key, "n", F.col("eff")[lam_index].alias("effect"))

    def _merged(self, prefix: int) -> list[tuple[str, DataFrame, int]]:
        """Effects of the first ``prefix`` steps, summed per key column."""
        by_key: dict[str, list[EffectStep]] = {}
        for s in self.steps[:prefix]:
            by_key.setdefault(s.key, []).append(s)
        merged = []
        for key, steps in by_key.items():
            if len(steps) == 1:
                t = steps[0].table.select(key, "eff")
            else:
                t = steps[0].table.select(key, "eff")
                for other in steps[1:]:
                    t = t.unionByName(other.table.select(key, "eff"))
                t = t.groupBy(key).agg(_array_sums("eff", self.size).alias("eff"))
            merged.append((key, t, max(s.rows for s in steps)))
        # Join the largest tables first, while the rows are still narrow.
        merged.sort(key=lambda m: -m[2])
        return merged

    def predictions(self, rows: DataFrame, prefix: int | None = None, unseen: str = "zero") -> DataFrame:
        """Add ``pred`` (array<double>, one per lambda) to ``rows``.

        ``prefix`` uses only the first steps (0 gives the mean model).  With
        ``unseen='null'`` a row with any key value absent from training gets
        NULL predictions; with ``'zero'`` such an effect adds 0.
        """
        prefix = len(self.steps) if prefix is None else prefix
        out = rows
        total = F.array_repeat(F.lit(float(self.mu)), self.size)
        missing = F.lit(False)
        for i, (key, table, n) in enumerate(self._merged(prefix)):
            name = f"_eff{i}"
            out = lookup(out, table.withColumnRenamed("eff", name), [key], table_rows=n, row_bytes=_row_bytes(self.size))
            total = _add(total, F.coalesce(F.col(name), _zeros(self.size)))
            missing = missing | F.col(name).isNull()
        pred = total if unseen == "zero" else F.when(~missing, total)
        out = out.withColumn("pred", pred)
        return out.drop(*[c for c in out.columns if c.startswith("_eff")])

    def rmse(self, rows: DataFrame, prefixes: list[int]) -> tuple[int, dict[int, list[float]]]:
        """Root mean squared error per lambda for each model prefix, in one pass.

        Returns the row count and, per prefix, a list with one RMSE per lambda.
        """
        size, last = self.size, max(prefixes)
        wanted = sorted(set(prefixes))
        scored = rows.select(F.col(self.rating).alias("_rating"), *dict.fromkeys(s.key for s in self.steps[:last]))
        # The largest tables first, while the rows are still narrow.
        for j, s in sorted(enumerate(self.steps[:last], start=1), key=lambda step: -step[1].rows):
            effect = s.table.select(s.key, F.col("eff").alias(f"_eff{j}"))
            scored = lookup(scored, effect, [s.key], table_rows=s.rows, row_bytes=_row_bytes(size))
        scored = scored.select("_rating", *[F.coalesce(f"_eff{j}", _zeros(size)).alias(f"_eff{j}") for j in range(1, last + 1)])
        mu = self.mu

        def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n, rated, sums = 0, 0, np.zeros((len(wanted), size))
            for batch in batches:
                n += batch.num_rows
                batch = batch.filter(batch.column(0).is_valid())
                rated += batch.num_rows
                left = np.repeat(batch.column(0).to_numpy(zero_copy_only=False)[:, None] - mu, size, axis=1)
                for j in range(last + 1):
                    if j:
                        left -= batch.column(j).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                    if j in wanted:
                        sums[wanted.index(j)] += (left * left).sum(axis=0)
            yield pa.RecordBatch.from_pydict({"n": [n], "rated": [rated], "sums": [sums.ravel().tolist()]})

        parts = scored.mapInArrow(squares, "n long, rated long, sums array<double>")
        each = F.posexplode("sums").alias("place", "s")
        sums = parts.select("n", "rated", each).groupBy("place").agg(*[F.sum(c).alias(c) for c in ("n", "rated", "s")]).collect()
        found = {r["place"]: math.sqrt(r["s"] / r["rated"]) if r["rated"] else None for r in sums}
        n = sums[0]["n"] if sums else 0
        return n, {p: [found.get(i * size + k) for k in range(size)] for i, p in enumerate(wanted)}


def fit_effects(
    rows: DataFrame,
    keys: list[str],
    lams: list[float],
    item_key: str = "item_id",
    item_attributes: tuple[str, ...] = ITEM_ATTRIBUTES,
    rating: str = "rating",
    step_lams: list[list[float]] | None = None,
) -> EffectModel:
    """Fit the sequential shrunken effects of ``keys`` for every lambda in ``lams``.

    ``item_attributes`` name columns that are functions of ``item_key``
    (constant per item); their effects are fitted on the per-item table.
    ``step_lams`` optionally gives each step its own penalty per slot
    (``step_lams[j][s]`` for step j in slot s); by default every step uses
    ``lams``.  Pass a materialized ``rows``: it is read once per pass.
    """
    size = len(lams)
    per_step = step_lams if step_lams is not None else [lams] * len(keys)
    item_level = {item_key, *[a for a in item_attributes if a in keys]}
    attrs = [a for a in item_attributes if a in keys]
    needed = [rating, *sorted({*keys, item_key} if item_level & set(keys) else set(keys))]
    base = rows.select(*needed)
    row_keys = sorted(set(keys) - item_level)
    mu, *values = base.agg(F.avg(rating), *[F.approx_count_distinct(k) for k in row_keys]).first()
    many_values = {k for k, n in zip(row_keys, values) if n >= MANY_VALUES}
    model = EffectModel(float(mu), [float(v) for v in lams], rating=rating)

    item_tbl: DataFrame | None = None  # item_key, attrs, n, res, off
    item_rows = 0
    item_fresh = False
    row_steps: list[tuple[int, EffectStep]] = []  # with the number of steps up to each

    def residual_sums(group: list[str], slots: list[int], with_items: bool, together: str | None = None) -> DataFrame:
        """Per group ``n`` and ``sums``, those of rating - mu - effects fitted so far, for some slots."""
        tables = []
        for steps, s in row_steps:
            own, groups = _shared(per_step, steps)
            tables.append((s.key, s.table, "eff", s.rows, own, [groups[k] for k in slots]))
        if with_items and item_tbl is not None:
            tables.append((item_key, item_tbl, "off", item_rows, slots, list(range(len(slots)))))
        ratings = base.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.sum(rating).alias("_s"))
        parts = [ratings.select(*group, "n", F.array_repeat(F.col("_s") - F.col("n") * F.lit(mu), len(slots)).alias("_res"))]
        for key, t, effect, n, own, places in tables:
            columns = [f"_{i}" for i in range(len(own))]
            t = t.select(key, *[F.col(effect)[i].alias(c) for i, c in zip(own, columns)])
            r = base.select(*dict.fromkeys([*group, key]))
            r = lookup(r.repartition(together) if together else r, t, [key], table_rows=n, row_bytes=_row_bytes(len(own)))
            r = r.groupBy(*group).agg(*[F.sum(c).alias(c) for c in columns])
            parts.append(r.select(*group, F.lit(0).cast("long").alias("n"), F.array(*[-F.col(columns[i]) for i in places]).alias("_res")))
        every = reduce(DataFrame.unionByName, parts)
        return every.groupBy(*group).agg(F.sum("n").alias("n"), _array_sums("_res", len(slots)).alias("sums"))

    for step, key in enumerate(keys):
        step_lam = per_step[step]
        if key in item_level:
            if not item_fresh:
                group = [item_key, *attrs]
                if not row_steps:
                    agg = base.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.sum(rating).alias("_s"))
                    fresh = agg.select(
                        *group, "n", F.array_repeat(F.col("_s") - F.col("n") * F.lit(mu), size).alias("res")
                    )
                else:
                    slots, groups = _shared(per_step, row_steps[-1][0])
                    fresh = residual_sums(group, slots, with_items=False)
                    fresh = fresh.select(*group, "n", _pick(F.col("sums"), groups, len(slots)).alias("res"))
                if item_tbl is None:
                    fresh = fresh.withColumn("off", _zeros(size))
                else:
                    prev = item_tbl.select(item_key, F.col("off").alias("_off"))
                    fresh = lookup(fresh, prev, [item_key], table_rows=item_rows, row_bytes=_row_bytes(size))
                    fresh = fresh.withColumn("off", F.coalesce(F.col("_off"), _zeros(size))).withColumn(
                        "res", F.zip_with("res", "off", lambda s, o: s - o * F.col("n"))
                    ).drop("_off")
                item_tbl = materialize(fresh)
                item_rows = item_tbl.count()
                item_fresh = True
            eff = item_tbl.groupBy(key).agg(F.sum("n").alias("n"), _array_sums("res", size).alias("_sums"))
            eff = materialize(eff.select(key, "n", _shrink("_sums", "n", step_lam).alias("eff")))
            eff_rows = eff.count()
            model.steps.append(EffectStep(key, eff, eff_rows))
            upd = lookup(item_tbl, eff.select(key, F.col("eff").alias("_e")), [key], table_rows=eff_rows, row_bytes=_row_bytes(size))
            upd = upd.withColumn("res", F.zip_with("res", "_e", lambda s, e: s - e * F.col("n"))).withColumn(
                "off", _add(F.col("off"), F.col("_e"))
            )
            item_tbl = materialize(upd.drop("_e"))
        else:
            slots, groups = _shared(per_step, step)
            eff = residual_sums([key], slots, with_items=True, together=key if key in many_values else None)
            eff = eff.withColumn("_sums", _pick(F.col("sums"), groups, len(slots)))
            eff = materialize(eff.select(key, "n", _shrink("_sums", "n", step_lam).alias("eff")))
            fitted = EffectStep(key, eff, eff.count())
            model.steps.append(fitted)
            row_steps.append((step + 1, fitted))
            item_fresh = False
    return model


def best_lambda(lams: list[float], rmses: list[float]) -> tuple[float, float]:
    """The lambda with the least RMSE; the smallest lambda wins ties.

    RMSEs are compared after rounding to 12 significant digits, so summation
    order cannot break a true tie.
    """
    best = min(
        ((float(f"{r:.12g}"), lam, r) for lam, r in zip(lams, rmses) if r is not None),
        key=lambda t: (t[0], t[1]),
    )
    return best[1], best[2]
