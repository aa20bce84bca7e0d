"""Reading the text tables, and picking rows by key without moving the other rows' texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.sources.tables import table_path

# ASCII white space: the blank, tab, line breaks, vertical tab and form feed.
BLANKS = r"[\x20\x09-\x0D]+"
WORDS = r"[^\x20\x09-\x0D]+"

# Bits of the bitmap that tells which keys may be in a set.  It is broadcast as
# at most SLOTS / 64 rows of two longs (32 MB), however large the set is.
SLOTS = 1 << 27


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def unused(table: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``table`` is called so."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_key(id_col: str, text_col: str) -> Column:
    """A key that two rows share only if both their ids and their texts are equal; it sorts by id, rows without one last."""
    return F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def bitmap(hashes: DataFrame) -> DataFrame:
    """A bitmap of fixed size over the long column ``h``: rows (``bm_word``, ``bm_mask``)."""
    slot = F.pmod(F.col("h"), F.lit(SLOTS))
    return hashes.groupBy(F.floor(slot / 64).alias("bm_word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(pmod(h, {SLOTS}L), 64) as int))")).alias("bm_mask")
    )


def marked(rows: DataFrame, bits: DataFrame, h: Column, name: str) -> DataFrame:
    """``rows`` with the boolean ``name``: false if hash ``h`` is surely not in the bitmap."""
    slot = F.pmod(h, F.lit(SLOTS))
    out = rows.withColumn("bm_slot", slot).join(
        F.broadcast(bits), F.floor(F.col("bm_slot") / 64) == F.col("bm_word"), "left"
    )
    hit = F.expr("coalesce((shiftright(bm_mask, cast(pmod(bm_slot, 64) as int)) & 1L) = 1L, false)")
    return out.withColumn(name, hit).drop("bm_slot", "bm_word", "bm_mask")


def pick(rows: DataFrame, keys: DataFrame, on: list[str], keep: bool) -> DataFrame:
    """Semi join (``keep``) or anti join of ``rows`` with ``keys`` on equal columns; nulls are equal.

    A broadcast bitmap of fixed size first tells which rows can match, so only
    those are shuffled.  When the keys are too many for the bitmap to tell
    rows apart, all rows go through the join, and the result is the same.
    """
    keys = keys.select(*on).distinct()
    flagged = marked(rows, bitmap(keys.select(F.xxhash64(*on).alias("h"))), F.xxhash64(*on), "bm_maybe")
    right = keys.select(*[F.col(c).alias(f"bm_key_{i}") for i, c in enumerate(on)])
    same = [F.col(c).eqNullSafe(F.col(f"bm_key_{i}")) for i, c in enumerate(on)]
    maybe = flagged.where("bm_maybe").join(right, same, "left_semi" if keep else "left_anti")
    return (maybe if keep else maybe.unionByName(flagged.where("not bm_maybe"))).drop("bm_maybe")
