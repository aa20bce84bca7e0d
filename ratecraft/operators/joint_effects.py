"""All effects of a rating model fitted together by penalised least squares.

The effects ``b`` minimise, over the training rows,

    sum of (rating - mu - the row's effects)^2 + lam * sum of all squared effects.

That is one linear equation per effect.  The equation of a user gives the user's
effect from the others, so users (of the keys that don't belong to the item, the one
with the most values) are taken out of the equations first.  Conjugate gradients solve the rest without ever
building their matrix: to multiply it by a direction, each row adds the direction's
values for its other keys, less the user's share, and these sums are grouped by
every other key.

The rows are written by user once and hold short numbers instead of key values:
one for the item with all its attributes, one for the week.  So a step reads them
once and shuffles only the grouped sums, combined before they are sent.  Dividing
by an effect's row count plus ``lam`` makes steps on rare and on very common values
equally useful.

An item's effect and those of its tags and age can stand in for each other, which
alone would take tens of steps to sort out.  So each step solves for these three
exactly, as if there were no other keys.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.operators.effects import ITEM_ATTRIBUTES, EffectModel, EffectStep
from ratecraft.operators.joins import lookup, sized_broadcast
from ratecraft.session import State, stash

JOINT_KEYS = ["item_id", "user_id", "genres", "age", "week"]
# An item attribute with more values is left to the steps alone: its equations would make a large matrix.
FEW_VALUES = 3000
ITEM_KEYS = ("item_id", *ITEM_ATTRIBUTES)


class _Layout:
    """Rows kept together by the key ``main``, with one number for each group of other keys."""

    def __init__(self, rows: DataFrame, main: str, main_values: int, groups: list[list[str]], value: Column):
        self.main, self.main_values, self.groups = main, main_values, groups
        self.numbers = [f"_number{i}" for i in range(len(groups))]
        self.values, self.sizes = [], []
        out = rows.withColumn("_y", value)
        for group, number in zip(groups, self.numbers):
            counted = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
            table = stash(counted.withColumn(number, F.monotonically_increasing_id()), "joint-effects-values")
            self.values.append(table)
            self.sizes.append(table.count())
            out = lookup(out, table.drop("n"), group, how="inner", table_rows=self.sizes[-1])
        out = out.select(main, "_y", *self.numbers)
        self.rows = stash(out.repartition(main), "joint-effects-rows")

    def kind(self, key: str) -> int:
        """Tells the effects of ``key`` from those of other keys, as ``by_key`` does."""
        i = next(i for i, group in enumerate(self.groups) if key in group)
        # grouping_id marks with 1 the keys that a row does not belong to, the first key in the highest bit.
        width = len(self.groups[i])
        return 1000 * i + (1 << width) - 1 - (1 << (width - 1 - self.groups[i].index(key)))

    def spread(self, effects: DataFrame, column: str, sizes: dict[int, int]) -> DataFrame:
        """The rows with ``_v``, the sum of ``column`` over the effects of their keys."""
        out, total = self.rows, F.lit(0.0)
        for i, (group, number) in enumerate(zip(self.groups, self.numbers)):
            table = self.values[i]
            for k in group:
                own = effects.where(F.col("kind") == self.kind(k)).select(k, F.col(column).alias(f"_of_{k}"))
                table = lookup(table, own, [k], table_rows=sizes[self.kind(k)])
            table = table.select(number, reduce(add, [F.col(f"_of_{k}") for k in group]).alias(f"_v{i}"))
            out = out.join(sized_broadcast(table, self.sizes[i]), number)
            total = total + F.col(f"_v{i}")
        return out.withColumn("_v", total)

    def sums(self, rows: DataFrame, column: str, lam: float) -> DataFrame:
        """Sums of ``column`` by the number of each group, less what an effect of ``main`` explains of it."""
        # Few rows leave a task for these averages, as it holds nearly all rows of its users.
        own = rows.groupBy(self.main).agg((F.sum(column) / (F.count(F.lit(1)) + lam)).alias("_own"))
        left = lookup(rows, own, [self.main], table_rows=self.main_values).withColumn("_left", F.col(column) - F.col("_own"))
        sets = left.select(*self.numbers, "_left").groupingSets([[c] for c in self.numbers], *self.numbers)
        return sets.agg(F.sum("_left").alias("total"))

    def by_key(self, sums: DataFrame) -> DataFrame:
        """Rows and total for each value of each key but ``main``; ``kind`` tells which key it is."""
        tables = []
        for i, (group, number) in enumerate(zip(self.groups, self.numbers)):
            own = sums.where(F.col(number).isNotNull()).select(number, "total")
            table = self.values[i].join(sized_broadcast(own, self.sizes[i]), number)
            tables.append(
                table.groupingSets([[k] for k in group], *group).agg(
                    (F.grouping_id() + 1000 * i).alias("kind"), F.sum("n").alias("n"), F.sum("total").alias("total")
                )
            )
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


class _ItemEquations:
    """The equations of items and their attributes without any other key, solved for a right-hand side ``r``.

    Items are taken out of them, which leaves one equation per attribute value.
    """

    def __init__(self, layout: _Layout, effects: DataFrame, sizes: dict[int, int], lam: float):
        self.layout, self.sizes, self.lam = layout, sizes, lam
        group = layout.groups[0]
        self.few = [k for k in group[1:] if group[0] == "item_id" and sizes[layout.kind(k)] <= FEW_VALUES]
        if not self.few:
            return
        self.items = layout.values[0].select("item_id", *self.few, F.col("n").alias("_rows"))
        self.kinds = {layout.kind(k): k for k in self.few}
        known = effects.where(F.col("kind").isin(list(self.kinds))).select("kind", *self.few)
        self.schema, self.known = known.schema.add("_x", "double"), known.collect()
        self.place = {(self.kinds[v["kind"]], v[self.kinds[v["kind"]]]): i for i, v in enumerate(self.known)}
        self.matrix = lam * np.eye(len(self.known))
        share = F.sum(F.col("_rows") * lam / (F.col("_rows") + lam))
        for k, other in combinations_with_replacement(self.few, 2):
            for v in self.items.groupBy(*dict.fromkeys([k, other])).agg(share.alias("_share")).collect():
                i, j = self.place[k, v[k]], self.place[other, v[other]]
                self.matrix[i, j] += v["_share"]
                self.matrix[j, i] = self.matrix[i, j]

    def solve(self, effects: DataFrame) -> DataFrame:
        """Add the solution ``z``; for other keys it is ``r`` divided by rows plus ``lam``."""
        alone = F.col("r") / (F.col("n") + self.lam)
        if not self.few:
            return effects.withColumn("z", alone)
        kind, item = F.col("kind"), self.layout.kind("item_id")
        of_items = effects.where(kind == item).select("item_id", alone.alias("_alone"))
        held = lookup(self.items, of_items, ["item_id"], table_rows=self.sizes[item])
        right = np.zeros(len(self.known))
        for k in self.few:
            for v in held.groupBy(k).agg(F.sum(F.col("_rows") * F.col("_alone")).alias("_held")).collect():
                right[self.place[k, v[k]]] -= v["_held"]
        for v in effects.where(kind.isin(list(self.kinds))).select("kind", *self.few, "r").collect():
            right[self.place[self.kinds[v["kind"]], v[self.kinds[v["kind"]]]]] += v["r"]
        found = [(*v, float(x)) for v, x in zip(self.known, np.linalg.solve(self.matrix, right))]
        solved = effects.sparkSession.createDataFrame(found, self.schema)
        each = self.items
        for k in self.few:
            own = solved.where(kind == self.layout.kind(k)).select(k, F.col("_x").alias(f"_x_{k}"))
            each = lookup(each, own, [k], table_rows=len(found))
        taken = F.sum(F.col("_rows") * reduce(add, [F.col(f"_x_{k}") for k in self.few]))
        each = each.groupBy("item_id").agg(taken.alias("_x")).withColumn("kind", F.lit(item))
        both = solved.unionByName(each, allowMissingColumns=True)
        out = lookup(effects, both, ["kind", "item_id", *self.few], table_rows=self.sizes[item] + len(found))
        z = F.when(kind == item, alone - F.col("_x") / (F.col("n") + self.lam)).otherwise(F.coalesce("_x", alone))
        return out.withColumn("z", z).drop("_x")


def fit_joint_effects(
    rows: DataFrame, keys: list[str], lam: float, tolerance: float = 5e-4, most_steps: int = 200, rating: str = "rating"
) -> EffectModel:
    """The effects of ``keys`` that minimise the penalised squared error together.

    A NULL key value has an effect like any other.  Steps end when the residual
    of the equations is at most ``tolerance`` of what it was at the start, or
    after ``most_steps``.  ``lam`` must be above 0, so the solution is unique.
    Pass a materialized ``rows``: it is read a few times before the first step.
    """
    mu, *values = rows.agg(F.avg(rating), *[F.approx_count_distinct(k) for k in keys]).first()
    found = dict(zip(keys, values))
    main = max([k for k in keys if k not in ITEM_KEYS] or keys, key=found.get)
    others = [k for k in keys if k != main]
    of_item = [k for k in ITEM_KEYS if k in others]
    groups = [g for g in (of_item, *[[k] for k in others if k not in of_item]) if g]
    layout = _Layout(rows.select(rating, *keys), main, found[main], groups, F.col(rating) - F.lit(float(mu)))
    steps = {}
    fitted = layout.rows.withColumn("_v", F.lit(0.0))
    if others:
        effects, sizes = _solve(layout, others, float(lam), tolerance, most_steps)
        fitted = layout.spread(effects, "b", sizes)
        for k in others:
            table = effects.where(F.col("kind") == layout.kind(k)).select(k, "n", F.array("b").alias("eff"))
            steps[k] = EffectStep(k, table, sizes[layout.kind(k)])
    own = fitted.groupBy(main).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("_y") - F.col("_v")).alias("_left"))
    own = stash(own.select(main, "n", F.array(F.col("_left") / (F.col("n") + F.lit(float(lam)))).alias("eff")), "joint-effects")
    steps[main] = EffectStep(main, own, own.count())
    return EffectModel(float(mu), [float(lam)], [steps[k] for k in keys], rating)


def _solve(layout: _Layout, keys: list[str], lam: float, tolerance: float, most_steps: int) -> tuple[DataFrame, dict[int, int]]:
    """The effects ``b`` of ``keys``, by kind, and the number of effects of each kind."""
    spark = layout.rows.sparkSession
    # Tables on disk, as checkpointed ones carry over the constraints of their plans, which double with every step.
    sums_on_disk, steps_on_disk = State(spark, "joint-effects-sums"), State(spark, "joint-effects-step")
    start = layout.by_key(sums_on_disk.write(layout.sums(layout.rows, "_y", lam)))
    state = steps_on_disk.write(start.select("kind", *keys, "n", F.lit(0.0).alias("b"), F.col("total").alias("r")))
    sizes = dict(state.groupBy("kind").count().collect())
    items = _ItemEquations(layout, state, sizes, lam)
    state = steps_on_disk.write(items.solve(state).withColumn("p", F.col("z")))
    first = error = state.agg(F.sum(F.col("r") * F.col("z"))).first()[0] or 0.0

    for _ in range(most_steps):
        if error <= tolerance**2 * first:
            break
        sums = sums_on_disk.write(layout.sums(layout.spread(state, "p", sizes), "_v", lam))
        product = layout.by_key(sums).select("kind", *keys, F.col("total").alias("q"))
        stepped = lookup(state.drop("z"), product, ["kind", *keys], how="inner", table_rows=sum(sizes.values()))
        stepped = steps_on_disk.write(stepped.withColumn("q", F.col("q") + lam * F.col("p")))

        length = error / stepped.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        moved = stepped.select(
            "kind", *keys, "n", (F.col("b") + length * F.col("p")).alias("b"), (F.col("r") - length * F.col("q")).alias("r"), "p"
        )
        state = steps_on_disk.write(items.solve(moved))
        left = state.agg(F.sum(F.col("r") * F.col("z"))).first()[0]
        state = state.withColumn("p", F.col("z") + left / error * F.col("p"))
        error = left
    return stash(state, "joint-effects"), sizes
