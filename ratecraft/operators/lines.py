"""Parsing of raw '::' text lines from arriving rating and catalogue files.

Every line keeps its own output row with a ``valid`` flag, so bad lines can
be quarantined with their file and line number and good ones appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.columns import TS_FILES_END, TS_MIN, is_star_rating

_DIGITS = r"^[0-9]+\z"
_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
# Blanks, tabs, carriage returns and line feeds at either end of a line.
_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def _digits_bigint(s):
    """A plain decimal digit string that fits BIGINT, else NULL."""
    return F.when(s.rlike(_DIGITS), s.try_cast("bigint"))


def parse_rating_lines(lines: DataFrame, ts_end: int = TS_FILES_END, carried: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """``(file, line_no, line)`` to ``(file, line_no, user_id, item_id, rating, ts, valid)``.

    ``carried`` names the columns that are kept as they are.

    A line is valid when, after trimming white space at both ends, it has
    exactly four '::' fields: digit ids and time that fit BIGINT, a rating
    that is digits with an optional decimal part and one of the ten star
    values, and a time in the accepted range.  Invalid lines keep NULL fields.
    """
    trimmed = F.regexp_replace(F.col("line"), _EDGE_SPACE, "")
    f = F.split(trimmed, "::", -1)
    parsed = lines.select(
        *carried,
        F.size(f).alias("_k"),
        _digits_bigint(F.get(f, 0)).alias("_u"),
        _digits_bigint(F.get(f, 1)).alias("_i"),
        F.when(F.get(f, 2).rlike(_DECIMAL), F.get(f, 2).try_cast("double")).alias("_r"),
        _digits_bigint(F.get(f, 3)).alias("_t"),
    )
    ok = (
        (F.col("_k") == 4)
        & F.col("_u").isNotNull()
        & F.col("_i").isNotNull()
        & is_star_rating("_r")
        & F.col("_t").isNotNull()
        & (F.col("_t") >= TS_MIN)
        & (F.col("_t") < ts_end)
    )
    parsed = parsed.withColumn("valid", F.coalesce(ok, F.lit(False)))
    def keep(c: str):
        return F.when(F.col("valid"), F.col(c))

    return parsed.select(
        *carried,
        keep("_u").alias("user_id"),
        keep("_i").alias("item_id"),
        keep("_r").alias("rating"),
        keep("_t").alias("ts"),
        "valid",
    )


def parse_catalogue_lines(lines: DataFrame) -> DataFrame:
    """``(file, line_no, line)`` to ``(file, line_no, item_id, title, genres, valid)``.

    A leading byte-order mark and white space at both ends are dropped; the
    line is split at its first two '::' (later ones stay in genres) and a
    missing field is the empty string.  Valid lines have a digit id and a
    non-empty title.
    """
    cleaned = F.regexp_replace(F.regexp_replace(F.col("line"), "^\\x{FEFF}", ""), r"^\s+|\s+$", "")
    f = F.split(cleaned, "::", 3)
    out = lines.select(
        "file",
        "line_no",
        _digits_bigint(F.coalesce(F.get(f, 0), F.lit(""))).alias("item_id"),
        F.coalesce(F.get(f, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(f, 2), F.lit("")).alias("genres"),
    )
    return out.withColumn("valid", F.col("item_id").isNotNull() & (F.col("title") != ""))


def new_catalogue_rows(parsed: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Valid parsed lines to append: one row per new item id, from its smallest (file, line_no)."""
    first = (
        parsed.filter("valid")
        .groupBy("item_id")
        .agg(F.min(F.struct("file", "line_no", "title", "genres")).alias("m"))
        .select("item_id", F.col("m.title").alias("title"), F.col("m.genres").alias("genres"))
    )
    return first.join(catalogue.select("item_id"), "item_id", "left_anti")


def new_rating_rows(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Valid parsed ratings not yet in ``stored``: exact repeats once, so a rerun adds nothing."""
    cols = ["user_id", "item_id", "rating", "ts"]
    fresh = parsed.filter("valid").select(*cols).dropDuplicates(cols)
    return fresh.join(stored.select(*cols), cols, "left_anti")
