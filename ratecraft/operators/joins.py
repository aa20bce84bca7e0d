"""Join helpers: size-checked broadcasts and NULL-safe lookups.

A side is broadcast only after its row count has been checked against a
bound.  Beyond the bound the join is left to a shuffle (sort-merge) join,
where adaptive execution splits the partitions of hot keys such as a
blockbuster item or a very active user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest table, in estimated bytes, that is broadcast to every executor.
BROADCAST_BYTES = 64 * 1024 * 1024

# Estimated bytes per row when the caller gives no width (a key and a few numbers).
DEFAULT_ROW_BYTES = 64


def sized_broadcast(
    table: DataFrame, rows: int | None = None, row_bytes: int = DEFAULT_ROW_BYTES, max_bytes: int | None = None
) -> DataFrame:
    """``broadcast(table)`` when its known size (rows x row width) fits ``max_bytes``.

    ``rows`` is the row count of a materialized table.  Without it no hint is
    given: adaptive execution then measures the shuffled side at runtime and
    broadcasts it only if it is below ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
    Beyond the budget the join stays a shuffle join, whose hot partitions
    adaptive execution splits.
    """
    if rows is None:
        return table
    budget = BROADCAST_BYTES if max_bytes is None else max_bytes
    return F.broadcast(table) if rows * row_bytes <= budget else table


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "left",
    table_rows: int | None = None,
    row_bytes: int = DEFAULT_ROW_BYTES,
) -> DataFrame:
    """Attach ``table`` to ``rows`` on ``keys``, where NULL matches NULL.

    Only the table's non-key columns are added.  The table is broadcast when
    its checked size allows it (see ``sized_broadcast``).
    """
    right = table.select(*[F.col(k).alias(f"__k_{k}") for k in keys], *[c for c in table.columns if c not in keys])
    right = sized_broadcast(right, table_rows, row_bytes)
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(right[f"__k_{k}"])
        cond = c if cond is None else cond & c
    out = rows.join(right, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"__k_{k}" for k in keys])
