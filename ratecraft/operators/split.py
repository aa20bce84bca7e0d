"""Seeded, exact, stratified holdouts whose users and items all occur in training.

One split stage (``split_stage``) works like this:

1. Cut points are the distinct values among the 0, 25, 50, 75 and 100%
   linearly interpolated quantiles of the rating.  A row's stratum is the
   number of interior cut points strictly below its rating.
2. Within each stratum rows are ordered by the lower-case hex md5 of
   ``'seed|user_id|item_id|ts'``, then by rating, and the first
   ``ceil(p * stratum size)`` rows become candidates.
3. A candidate whose user or whose item does not occur among the other
   (unmarked) rows returns to training.

A window over a whole stratum would run in at most four tasks.  Instead rows
are bucketed by a prefix of their hash, which is computed once and written
beside them; the bucket counts (a small table) give, per stratum, the one
bucket where the cut-off falls.  Rows of earlier buckets are candidates, rows
of later buckets are not, and only the rows of the boundary buckets are hashed
again and ranked, which gives the last candidate of each stratum.  The result
equals the plain window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.columns import row_key_hash
from ratecraft.operators.joins import lookup
from ratecraft.session import materialize, stash

QUANTILES = [0.0, 0.25, 0.5, 0.75, 1.0]

# Leading hash characters that name a bucket: of 4,096 buckets, the ranked one is small and all are counted quickly.
BUCKET_CHARS = 3
HASH_KEYS = ("user_id", "item_id", "ts")


@dataclass
class SplitStage:
    """The rows of one stage with ``candidate`` and ``holdout`` flags."""

    rows: DataFrame
    seed: int


def _bucket_name(seed: int) -> str:
    return f"_bucket_{seed}"


def hashed(rows: DataFrame, seeds: list[int], hash_keys: tuple[str, ...] = HASH_KEYS) -> DataFrame:
    """Write ``rows`` with the hash bucket that each seed gives them, so that later passes needn't hash them."""
    buckets = {_bucket_name(s): F.substring(row_key_hash(s, *hash_keys), 1, BUCKET_CHARS) for s in seeds}
    return stash(rows.withColumns(buckets), "hashed-rows")


def stratum_column(rating: str, cut_points: list[float]):
    """Number of interior cut points strictly below the rating."""
    interior = cut_points[1:-1]
    expr = F.lit(0)
    for c in interior:
        expr = expr + (F.col(rating) > F.lit(float(c))).cast("int")
    return expr


def mark_candidates(
    rows: DataFrame,
    seed: int,
    p: float = 0.1,
    rating: str = "rating",
    hash_keys: tuple[str, ...] = HASH_KEYS,
    among: Column | None = None,
) -> DataFrame:
    """Add ``candidate``: the first ``ceil(p * n)`` rows of each stratum in hash order.

    Rows that ``hashed`` has written for this seed are taken as they are.  Only
    rows with ``among`` take part; the others stay, and are no candidates.
    """
    among = F.lit(True) if among is None else among
    digest, bucket = row_key_hash(seed, *hash_keys), _bucket_name(seed)
    rows = rows if bucket in rows.columns else hashed(rows, [seed], hash_keys)
    # One pass over the rows counts them for the quantiles and for the buckets.
    values = rows.filter(among).groupBy(rating, F.col(bucket).alias("_bucket")).agg(F.count(F.lit(1)).alias("_n")).persist()
    summary = values.agg(F.percentile(rating, QUANTILES, F.col("_n")).alias("q"), F.sum("_n").alias("n")).first()
    if not summary["n"] or summary["q"] is None:
        values.unpersist()
        return rows.drop(bucket).withColumn("candidate", F.lit(False))
    cuts = sorted(set(float(v) for v in summary["q"]))
    marked = rows.withColumnRenamed(bucket, "_bucket").withColumn("_stratum", stratum_column(rating, cuts))
    counts = values.groupBy(stratum_column(rating, cuts).alias("_stratum"), "_bucket").agg(F.sum("_n").alias("_c"))
    ordered = Window.partitionBy("_stratum").orderBy("_bucket")
    counts = (
        counts.withColumn("_before", F.coalesce(F.sum("_c").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_total", F.sum("_c").over(Window.partitionBy("_stratum")))
        .withColumn("_quota", F.ceil(F.lit(float(p)) * F.col("_total")))
    )
    edges = (
        counts.filter((F.col("_before") < F.col("_quota")) & (F.col("_before") + F.col("_c") >= F.col("_quota")))
        .select("_stratum", "_bucket", (F.col("_quota") - F.col("_before")).alias("_need"))
        .collect()
    )
    values.unpersist()

    def of_stratum(found: list, name: str, kind: str):
        """The value ``name`` of the row's own stratum; one row of ``found`` per stratum, a fixed-size summary."""
        by_stratum = {e["_stratum"]: e[name] for e in found}
        return F.get(F.array(*[F.lit(by_stratum.get(i)).cast(kind) for i in range(len(QUANTILES))]), F.col("_stratum"))

    edge, need = of_stratum(edges, "_bucket", "string"), of_stratum(edges, "_need", "long")
    place = F.row_number().over(Window.partitionBy("_stratum").orderBy("_h", rating))
    ranked = marked.filter(among & (F.col("_bucket") == edge)).withColumn("_h", digest).withColumn("_place", place)
    around = ranked.filter(F.col("_place").between(need, need + 1)).select("_stratum", "_h", F.col(rating).alias("_r"), "_place")
    around = around.orderBy("_stratum", "_place").collect()
    if len({(r["_stratum"], r["_h"], r["_r"]) for r in around}) < len(around):
        # Equal rows on both sides of a cut-off: only their places tell them apart.
        outside = marked.filter(~F.coalesce(among & (F.col("_bucket") == edge), F.lit(False)))
        outside = outside.withColumn("candidate", F.coalesce(among & (F.col("_bucket") < edge), F.lit(False)))
        inside = ranked.withColumn("candidate", F.col("_place") <= need).drop("_h", "_place")
        return materialize(outside.unionByName(inside).drop("_stratum", "_bucket"))
    last = [r for r in around for e in edges if (r["_stratum"], r["_place"]) == (e["_stratum"], e["_need"])]
    last_hash, last_rating = of_stratum(last, "_h", "string"), of_stratum(last, "_r", "double")
    among_first = (digest < last_hash) | ((digest == last_hash) & (F.col(rating) <= last_rating))
    candidate = F.when(F.col("_bucket") == edge, among_first).otherwise(F.col("_bucket") < edge)
    return marked.withColumn("candidate", F.coalesce(among & candidate, F.lit(False))).drop("_stratum", "_bucket")


def cover_candidates(
    marked: DataFrame, cover_keys: tuple[str, ...] = ("user_id", "item_id"), among: Column | None = None
) -> DataFrame:
    """Add ``holdout``: candidates whose every cover key occurs among unmarked rows.

    Coverage is checked once, against the unmarked rows, before any candidate
    is returned; no row is lost.  The few keys of which every row is a candidate
    are looked up, not the many others.  Rows without ``among`` cover nothing.
    """
    counted = marked if among is None else marked.filter(among)
    out, keep = marked, F.col("candidate")
    for k in cover_keys:
        lost = counted.groupBy(k).agg(F.bool_and("candidate").alias(f"_lost_{k}")).filter(f"_lost_{k}")
        lost = stash(lost, f"uncovered-{k}")
        out = lookup(out, lost, [k], table_rows=lost.count(), row_bytes=24)
        keep = keep & F.col(k).isNotNull() & F.col(f"_lost_{k}").isNull()
    return out.withColumn("holdout", keep).drop(*[f"_lost_{k}" for k in cover_keys])


def split_stage(rows: DataFrame, seed: int, p: float = 0.1) -> SplitStage:
    """One covered, stratified holdout stage, written to the shared folder."""
    return SplitStage(stash(cover_candidates(mark_candidates(rows, seed, p)), f"split-stage-{seed}"), seed)


@dataclass
class ThreeWaySplit:
    """The enriched rows with their ``split`` and the two stages behind it."""

    table: DataFrame
    validation_stage: SplitStage
    test_stage: SplitStage


def three_way_split(enriched: DataFrame, validation_seed: int = 1, test_seed: int = 12, p: float = 0.1) -> ThreeWaySplit:
    """Validation from all rows, then test from the rest (dev); the remainder is train."""
    cols = enriched.columns
    rows = hashed(enriched, [validation_seed, test_seed])
    first = cover_candidates(mark_candidates(rows, validation_seed, p))
    left = first.withColumnsRenamed({"candidate": "_candidate", "holdout": "_validation"})
    in_dev = ~F.col("_validation")
    second = cover_candidates(mark_candidates(left, test_seed, p, among=in_dev), among=in_dev)
    name = F.when(F.col("_validation"), "validation").when(F.col("holdout"), "test").otherwise("train")
    return ThreeWaySplit(
        second.select(*cols, name.alias("split")), SplitStage(first, validation_seed), SplitStage(second.filter(in_dev), test_seed)
    )


def stage_summary(stage: SplitStage, name: str) -> DataFrame:
    """Row counts of one stage: input rows, candidates, kept, returned, users and items kept."""
    r = stage.rows
    return r.agg(
        F.lit(name).alias("stage"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("candidate")).alias("candidates"),
        F.count_if(F.col("holdout")).alias("kept"),
        (F.count_if(F.col("candidate")) - F.count_if(F.col("holdout"))).alias("returned"),
        F.count_distinct(F.when(F.col("holdout"), F.col("user_id"))).alias("users"),
        F.count_distinct(F.when(F.col("holdout"), F.col("item_id"))).alias("items"),
    )
