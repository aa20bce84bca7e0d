"""Physical plans: rating-row work stays in the JVM, scans are pruned, sweeps cost a fixed number of jobs."""

from __future__ import annotations

import contextlib
import io
import uuid


from ratecraft.functions.columns import LAMBDA_GRID
from ratecraft.operators.effects import SIX_KEYS, fit_effects
from ratecraft.plans import profile
from ratecraft.plans.common import part, split

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapCoGroupsInPandas")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_scans_prune_columns_and_split_partitions(spark, small):
    text = plan_of(profile.item_counts(spark, small))
    assert "ReadSchema: struct<item_id:bigint>" in text
    assert "PartitionFilters: [split" in text and "IN (train,test)]" in text


def _jobs(spark, run) -> int:
    sc = spark.sparkContext
    group = f"count-{uuid.uuid4().hex}"
    sc.setJobGroup(group, "count jobs")
    try:
        run()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_penalty_sweep_job_count_does_not_grow_with_the_grid(spark, small):
    s = split(spark, small)
    train, test = part(s.table, "train"), part(s.table, "test")

    def sweep(lams):
        return lambda: fit_effects(train, SIX_KEYS, lams).rmse(test, [6])

    assert _jobs(spark, sweep(LAMBDA_GRID[:2])) == _jobs(spark, sweep(LAMBDA_GRID))
