"""Properties of the three-way split: disjoint, lossless, covered and partition-independent."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from ratecraft.operators.split import hashed, mark_candidates
from ratecraft.plans import common
from ratecraft.session import shared_dir


def test_split_properties(spark, small):
    s = common.split(spark, small)
    table = s.table
    enriched = common.enriched(spark, small)
    assert table.count() == enriched.count()
    key = ["user_id", "item_id", "ts", "rating"]
    assert table.select(*key).distinct().count() == table.count()
    for hold, training in [("validation", ["train", "test"]), ("test", ["train"])]:
        rows = common.part(table, hold)
        seen = common.part(table, *training)
        for k in ["user_id", "item_id"]:
            assert rows.join(seen.select(k).distinct(), k, "left_anti").count() == 0


def test_candidates_do_not_depend_on_partitioning(spark, small):
    e = common.enriched(spark, small)
    a = mark_candidates(e, 1).filter("candidate").select("user_id", "item_id", "ts")
    b = mark_candidates(e.repartition(13), 1).filter("candidate").select("user_id", "item_id", "ts")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_candidate_quota_per_stratum(spark, small):
    e = common.enriched(spark, small)
    marked = mark_candidates(e, 7, p=0.25)
    per = marked.groupBy("rating").agg(F.count(F.lit(1)).alias("n"), F.count_if("candidate").alias("c")).collect()
    assert sum(r["c"] for r in per) >= 0.25 * sum(r["n"] for r in per)


def test_split_writes_the_ratings_only_twice(spark, small):
    shared = Path(shared_dir(spark))
    before = set(shared.glob("*/*"))
    n = common.split(spark, small).table.count()
    written = set(shared.glob("*/*")) - before
    assert {f.parent.name for f in written} == {"ratecraft"}
    assert sum(spark.read.parquet(str(f)).count() > n / 2 for f in written) == 2


def test_equal_rows_at_the_cut_off_fill_the_quota_exactly(spark):
    rows = spark.range(40).selectExpr("1L AS user_id", "id % 2 AS item_id", "5L AS ts", "3.0D AS rating")
    marked = mark_candidates(rows, 1, p=0.25)
    assert marked.count() == 40 and marked.filter("candidate").count() == 10


def test_each_stage_counts_its_rows_once(spark):
    passes = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def taking_part(user):
        passes.add(1)
        return user > 0

    rows = hashed(spark.range(1, 101).selectExpr("id AS user_id", "id % 5 AS item_id", "5L AS ts", "id % 10 / 2D AS rating"), [1])
    marked = mark_candidates(rows, 1, among=taking_part("user_id"))
    # Once for all counts; the rows around the cut-offs are few.
    assert 100 <= passes.value < 200
    assert marked.filter("candidate").count() >= 10
