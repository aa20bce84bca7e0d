"""Benchmark items inside documents, found by SimHash over item-sized windows.

A window can only resemble an item if it holds one of the item's five-word
shingles, so windows as long as the item are cut where such shingles lie: one that
lines up with the item, one that begins and one that ends with the shared words,
for passages that lack the item's beginning or end.  Windows and items get a 64-bit
SimHash of their words, split into BLOCKS blocks.  If two fingerprints differ in
at most RADIUS bits, they differ in at most FLIPS bits of some block.  So each
item is listed under its blocks with up to FLIPS bits flipped, and a join with
the plain blocks of the windows cut to its length finds all within the radius.
Those are then compared shingle by shingle, each weighing as many characters as
it has.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import rows
from ratecraft.session import stash

WIDTH = 5
BLOCKS = 5
FLIPS = 2
RADIUS = BLOCKS * (FLIPS + 1) - 1
SIMILARITY = 0.8


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case; null has none."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def shingle_hashes(w: str) -> Column:
    """Hashes of the ``WIDTH``-word shingles of the word array in column ``w``."""
    starts = F.when(F.size(w) >= WIDTH, F.sequence(F.lit(0), F.size(w) - WIDTH)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(F.col(w), i + k) for k in range(WIDTH)]))


def simhash(hashes: str) -> Column:
    """For each of 64 bits, whether most values of the long array in column ``hashes`` have it."""
    most = f"2 * size(filter({hashes}, h -> (shiftright(h, b) & 1L) = 1L)) > size({hashes})"
    return F.expr(f"aggregate(sequence(0, 63), 0L, (found, b) -> found | if({most}, shiftleft(1L, b), 0L))")


def blocks(fingerprint: str, flips: int = 0) -> Column:
    """The fingerprint's ``BLOCKS`` blocks, each marked with its number, with every choice of up to ``flips`` bits flipped."""
    cuts = [64 * k // BLOCKS for k in range(BLOCKS + 1)]
    parts = []
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        block = F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) + F.lit(k << 32)
        masks = [sum(1 << bit for bit in bits) for n in range(flips + 1) for bits in combinations(range(b - a), n)]
        parts += [block.bitwiseXOR(F.lit(mask).cast("long")) for mask in masks]
    return F.array(*parts)


def fingerprinted(texts: DataFrame, key: str) -> DataFrame:
    """``key``, ``n_words`` and, of the word array ``w``, the SimHash ``print`` and the distinct ``shingles``."""
    shingles = F.transform(F.sequence(F.lit(1), F.size("w") - WIDTH + 1), lambda i: F.array_join(F.slice("w", i, WIDTH), " "))
    hashed = texts.select(key, "n_words", "w", F.transform("w", lambda x: F.xxhash64(x)).alias("each"))
    # A word counts once for each shingle that holds it, so words at the ends, which a cut passage lacks, count less.
    in_shingles = F.flatten(F.array(*[F.slice("each", k + 1, F.size("each") - WIDTH + 1) for k in range(WIDTH)]))
    hashed = hashed.select(key, "n_words", "w", in_shingles.alias("hashes"))
    return hashed.select(key, "n_words", simhash("hashes").alias("print"), F.array_distinct(shingles).alias("shingles"))


def weight(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0), lambda n, s: n + F.length(s))


def similar_items(windows: DataFrame, items: DataFrame) -> DataFrame:
    """``window``, ``item_id`` and ``similarity`` of windows and items that are alike.

    Both have their words in ``w`` and the item's length in ``n_words``; only
    windows cut for an item's length are compared with it.
    """
    x = stash(fingerprinted(windows, "window"), "windows")
    y = stash(fingerprinted(items, "item_id"), "items")
    left = x.select("window", "n_words", "print", F.explode(blocks("print")).alias("block"))
    right = y.select("item_id", "n_words", F.col("print").alias("item_print"), F.explode(blocks("print", FLIPS)).alias("block"))
    within = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    near = left.join(right, ["n_words", "block"]).where(within).select("window", "item_id").distinct()
    both = near.join(x.select("window", "shingles"), "window").join(
        y.select("item_id", F.col("shingles").alias("item_shingles")), "item_id"
    )
    common, union = F.array_intersect("shingles", "item_shingles"), F.array_union("shingles", "item_shingles")
    return both.select("window", "item_id", (weight(common) / weight(union)).alias("similarity")).where(
        F.col("similarity") >= SIMILARITY
    )


def _held_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Windows of ``docs`` (``row_key`` and ``text``) that are like an item: ``start_word``, ``w``, ``item_id``, ``similarity``."""
    items = benchmark.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") >= WIDTH)
    items = stash(items.withColumn("n_words", F.size("w")), "benchmark")
    places = items.select("n_words", F.posexplode(shingle_hashes("w")).alias("at", "item_shingle")).distinct()

    texts = docs.select("row_key", words(F.col("text")).alias("w"))
    seen = texts.select("row_key", F.posexplode(shingle_hashes("w")).alias("place", "shingle"))
    aligned = F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("aligned")
    shared = seen.join(places, F.col("shingle") == F.col("item_shingle")).groupBy("row_key", "n_words", aligned).agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    to_last = F.greatest(F.col("last") + WIDTH - F.col("n_words"), F.lit(0))
    starts = F.explode(F.array_distinct(F.array("aligned", "first", to_last))).alias("start_word")
    found = stash(shared.select("row_key", "n_words", starts).distinct(), "places")

    holding = rows.pick(docs, found, ["row_key"], keep=True)
    cut = F.slice("words", F.col("start_word") + 1, F.col("n_words"))
    windows = found.join(holding.select("row_key", words(F.col("text")).alias("words")), "row_key").select(
        "row_key", "start_word", "n_words", cut.alias("w")
    )
    window = F.sha2(F.concat_ws(" ", "n_words", "w"), 256)
    windows = stash(windows.where(F.size("w") >= WIDTH).withColumn("window", window), "cuts")
    alike = similar_items(windows.select("window", "n_words", "w").dropDuplicates(["window"]), items)
    return windows.join(alike, "window")


def leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document and benchmark item (``item_id``, ``text``) that it holds.

    Columns: ``doc_id``, ``item_id``, ``similarity`` (0.8 to 1) and the place
    of the passage, ``start_word`` and ``n_words``, counting runs of letters
    and digits.  Case, punctuation and white space don't matter.  Items and
    documents that are null or have fewer than five words match nothing;
    repeated rows give one row, and different texts without an id one each.
    """
    found = _held_items(docs.select(rows.row_key(id_col, text_col).alias("row_key"), F.col(text_col).alias("text")), benchmark)
    best = F.max(F.struct("similarity", -F.col("start_word"), F.size("w").alias("n_words"))).alias("best")
    document = F.when(F.col("row_key.no_id"), F.col("row_key.text_hash")).alias("text_hash")
    return (
        found.groupBy(F.col("row_key.id").alias("doc_id"), document, "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.similarity", (-F.col("best.col2")).alias("start_word"), "best.n_words")
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    key = rows.unused(docs, "row_key")
    keyed = docs.withColumn(key, rows.row_key(id_col, text_col))
    found = _held_items(keyed.select(F.col(key).alias("row_key"), F.col(text_col).alias("text")), benchmark)
    return rows.pick(keyed, stash(found.select(F.col("row_key").alias(key)), "leaks"), [key], keep=False).select(*docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` found in all ``documents``."""
    return leaks(rows.read(spark, folder, "documents"), rows.read(spark, folder, "benchmark"))
