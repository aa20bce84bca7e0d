"""Near duplicates by bottom-k sketches of word shingles.

Every document keeps the smallest hashes of its shingle set.  Inverted lists
over runs of neighbouring retained values bring similar documents together:
two sets that share most of their values share such a run, while documents
that only quote one common passage rarely do.  The union of two sketches
estimates their similarity, and what passes is confirmed on the full sets.

Long lists (a page copied with small changes thousands of times, a very common
passage) would give a pair for each two members.  Their documents are joined by
their rarest shingles instead, which is exact: sets with Jaccard similarity t
share one of their ``n - t * n + 1`` rarest.  Where even those are common, all
members are compared with the most typical one, and only those that differ
from it with all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ratecraft.llm import rows
from ratecraft.llm.components import components
from ratecraft.llm.shingles import shingle_set
from ratecraft.session import stash

RETAINED = 34
RUN = 3
# Sets of four and of five values can be 0.8 similar and share no longer run than two, so sets up to this size have those too.
FEW = 5
# Members of a list whose pairs are all compared; longer lists go by their rarest shingles.
SHORT_LIST = 32
# The estimate from two sketches strays by 0.06 on average, so this misses nothing at 0.8 and above.
LEAST_ESTIMATE = 0.5


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t.as_py()) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([s[:RETAINED] for s in sets], pa.list_(pa.int64())),
            ],
            ["doc_id", "n", "signature", "sketch"],
        )


def _full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, len(batch), 200):
            part = batch.slice(k, 200)
            sets = pa.array([shingle_set(t.as_py()) for t in part.column(1)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column(0), sets], ["id", "shingles"])


def _pairs(left: DataFrame, right: DataFrame, percent: int, ordered: bool) -> DataFrame:
    """Members of one list as pairs (``a``, ``b``) that can be similar enough.

    If a list's key is the first that two sets share in a common order, they
    have at most as many values in common as the shorter rest behind ``place``.
    """
    x = left.select("key", F.col("id").alias("a"), F.col("n").alias("n_a"), (F.col("n") - F.col("place")).alias("rest_a"))
    y = right.select(
        F.col("key").alias("key_b"), F.col("id").alias("b"), F.col("n").alias("n_b"), (F.col("n") - F.col("place")).alias("rest_b")
    )
    other = F.col("a") < F.col("b") if ordered else F.col("a") != F.col("b")
    fits = (100 + percent) * (1 + F.least("rest_a", "rest_b")) >= percent * (F.col("n_a") + F.col("n_b"))
    found = x.join(y, (F.col("key") == F.col("key_b")) & other & fits)
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _attach(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    for end in ("a", "b"):
        side = table.select(F.col("id").alias(f"id_{end}"), F.col(value).alias(f"{value}_{end}"))
        pairs = pairs.join(side, F.col(end) == F.col(f"id_{end}"))
    return pairs


def _runs(length: int) -> Column:
    starts = F.sequence(F.lit(1), F.size("sketch") - length + 1)
    return F.transform(starts, lambda i: F.xxhash64(F.slice("sketch", i, length)))


def _likely(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs whose similarity may be high: the share of the union's smallest values that both sets have."""
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, RETAINED)
    both = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    return _attach(pairs, sketches, "sketch").where(both >= LEAST_ESTIMATE * F.size(union)).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - both
    return _attach(pairs, sets, "shingles").where(100 * both >= percent * union).select("a", "b")


def _members(lists: DataFrame) -> DataFrame:
    """List members (``key``, ``id``, ...) with the length of their list, without lists of one."""
    sizes = lists.groupBy(F.col("key").alias("k")).agg(F.count("*").alias("members")).where("members > 1")
    return lists.join(sizes, F.col("key") == F.col("k")).drop("k")


def _links_of_long_lists(sets: DataFrame, percent: int) -> DataFrame:
    """All links among ``sets`` (``id``, ``shingles``), joined by their rarest shingles.

    Sets that share an id are ranked each by itself, and repeated ones count once.
    """
    told_apart = sets.withColumn("set", F.xxhash64("shingles"))
    each = told_apart.select("id", "set", F.size("shingles").alias("n"), F.explode("shingles").alias("key"))
    common = each.groupBy(F.col("key").alias("k")).agg(F.count("*").alias("held_by"))
    ranked = each.join(common, F.col("key") == F.col("k")).drop("k")
    of_set = Window.partitionBy("id", "set")
    place = F.dense_rank().over(of_set.orderBy("held_by", "key"))
    rare = ranked.select("*", place.alias("place"), F.avg("held_by").over(of_set).alias("typical")).distinct()
    rare = rare.where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)
    members = stash(_members(rare.select("key", "id", "n", "place", "typical")), "rare")
    short, long = members.where(F.col("members") <= SHORT_LIST), members.where(F.col("members") > SHORT_LIST)
    links = _confirmed(_pairs(short, short, percent, True), sets, percent)

    centre = long.groupBy("key").agg(F.max(F.struct("typical", "id", "n", "place")).alias("c")).select("key", "c.*")
    direct = stash(_confirmed(_pairs(long, centre, percent, False), sets, percent), "centre-links")
    near = direct.unionByName(direct.toDF("b", "a")).toDF("near", "to")
    centres = centre.select(F.col("key").alias("k"), F.col("id").alias("centre"))
    apart = (
        long.join(centres, F.col("key") == F.col("k"))
        .where("id != centre")
        .join(near, (F.col("id") == F.col("near")) & (F.col("centre") == F.col("to")), "left_anti")
    )
    rest = _confirmed(_pairs(apart, long, percent, False), sets, percent)
    return links.unionByName(direct).unionByName(rest)


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the group of near copies that it belongs to.

    Documents are linked when their sets of five-word shingles have a Jaccard
    similarity of at least ``percent`` / 100.  Columns: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links) and
    ``kept`` (true for that document).  Null texts and texts without words are
    linked with nothing; rows that share an id are taken as one document.  A row
    without an id joins the group of a copy that has one, and is then not kept.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    sketched = stash(
        texts.mapInArrow(_sketch, f"doc_id {id_type}, n long, signature binary, sketch array<long>"), "sketches"
    )
    same = sketched.where("n > 0").groupBy("signature").agg(F.min("doc_id").alias("first_id"))
    joined = sketched.where("n > 0").join(same.withColumnRenamed("signature", "s"), F.col("signature") == F.col("s"))
    one_each = stash(joined.where("doc_id = first_id").select(F.col("doc_id").alias("id"), "n", "sketch"), "one-each")

    runs = F.when(F.col("n") <= FEW, F.concat(_runs(RUN), _runs(RUN - 1))).otherwise(_runs(RUN))
    lists = one_each.where(F.size("sketch") >= RUN).select("id", "n", F.lit(1).alias("place"), F.explode(runs).alias("key"))
    members = stash(_members(lists), "lists")
    short = members.where(F.col("members") <= SHORT_LIST)
    pairs = stash(_likely(_pairs(short, short, percent, True), one_each), "pairs")

    crowded = members.where(F.col("members") > SHORT_LIST).select("id").distinct()
    needed = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).unionByName(crowded)
    wanted = rows.pick(texts, needed.withColumnRenamed("id", "doc_id"), ["doc_id"], keep=True)
    sets = stash(wanted.mapInArrow(_full, f"id {id_type}, shingles array<long>"), "sets")

    links = _confirmed(pairs, sets, percent).unionByName(
        _links_of_long_lists(sets.join(crowded, "id", "left_semi"), percent)
    )
    # An id with several texts joins the groups of them all.
    firsts = joined.where("doc_id is not null").groupBy("doc_id").agg(F.collect_set("first_id").alias("firsts"))
    shared = firsts.where(F.size("firsts") > 1).select(F.col("doc_id").alias("a"), F.explode("firsts").alias("b"))
    groups = components(links.unionByName(shared))
    firsts = same.join(groups, F.col("first_id") == F.col("node"), "left").select(
        F.col("signature").alias("s"), F.coalesce("component", "first_id").alias("group_id")
    )
    component = F.coalesce("group_id", "doc_id")
    return sketched.join(firsts, (F.col("signature") == F.col("s")) & (F.col("n") > 0), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies: that with the smallest id.

    Rows are told apart by id and text, so texts without an id, or with the
    same one, stay or go each by itself.
    """
    key = rows.unused(docs, "row_key")
    keyed = docs.withColumn(key, rows.row_key(id_col, text_col))
    gone = near_duplicates(keyed, percent, key, text_col).where("not kept").select(F.col("doc_id").alias(key))
    return rows.pick(keyed, stash(gone, "near-copies"), [key], keep=False).select(*docs.columns)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all ``documents``."""
    return near_duplicates(rows.read(spark, folder, "documents"))
