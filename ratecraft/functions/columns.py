"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The star values a rating may take: 0.5 to 5 in steps of 0.5.
RATING_VALUES = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# Accepted rating times, Unix seconds: 1995-01-01 up to the end of the dump
# (2009-01-05) for the rating dump, up to 2010-01-01 for arriving files.
TS_MIN = 788918400
TS_DUMP_END = 1231113600
TS_FILES_END = 1262304000

# Item age is measured at this year, not at rating time.
REF_YEAR = 2009

# The lambda grid of the tuning sweeps: 0, 0.25, ..., 7 (29 values).
LAMBDA_GRID = [i * 0.25 for i in range(29)]

# A Unix-seconds week starts on Thursday 1970-01-01; shifting by half a day and
# three days maps each instant to the nearest Sunday.
_HALF_DAY = 43200
_WEEK = 604800


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_star_rating(rating: str | Column) -> Column:
    """True when the rating is one of the ten star values (NULL and NaN are not)."""
    return F.coalesce(col(rating).isin(RATING_VALUES), F.lit(False))


def is_valid_rating_row(
    item_id: str | Column = "item_id",
    rating: str | Column = "rating",
    ts: str | Column = "ts",
    ts_end: int = TS_DUMP_END,
) -> Column:
    """The row rules of a clean rating: item and time present, star rating, time in range."""
    t = col(ts)
    return (
        col(item_id).isNotNull()
        & t.isNotNull()
        & is_star_rating(rating)
        & (t >= TS_MIN)
        & (t < ts_end)
    )


def release_year(title: str | Column) -> Column:
    """The four characters before the last one of the title, when they are four digits."""
    four = F.substring(col(title), -5, 4)
    return F.when(four.rlike(r"^[0-9]{4}$") & (F.length(col(title)) >= 5), four.cast("int"))


def item_age(year: str | Column, ref_year: int = REF_YEAR) -> Column:
    return (F.lit(ref_year) - col(year)).cast("int")


def yearly_rate(n: str | Column, age: str | Column) -> Column:
    """Ratings per year of age; NULL when the age is unknown or zero."""
    a = col(age)
    return F.when(a.isNotNull() & (a != 0), col(n).cast("double") / a.cast("double"))


def nearest_sunday(ts: str | Column) -> Column:
    """The Sunday (UTC) nearest to a Unix-seconds time; Wednesday noon rounds up.

    Works on integer seconds, so the session time zone does not matter.
    """
    weeks = F.floor((col(ts) + F.lit(_HALF_DAY)) / F.lit(_WEEK))
    return F.date_from_unix_date((weeks * 7 + 3).cast("int"))


def shortest_decimal(x: str | Column) -> Column:
    """Text of a double in its shortest form: 4.0 -> '4', 4.5 -> '4.5'."""
    c = col(x)
    return F.when(c == F.floor(c), F.floor(c).cast("string")).otherwise(c.cast("string"))


def normalized_op(op: str | Column) -> Column:
    """A feed operation compared after trimming blanks and ignoring case."""
    return F.lower(F.trim(col(op)))


def row_key_hash(seed: int, *cols: str) -> Column:
    """Lower-case hex md5 of 'seed|c1|c2|...', the same text in any engine."""
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols]))
