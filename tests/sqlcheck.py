"""Comparing a job's rows with those of a SQL statement that DuckDB runs on the same tables."""

from __future__ import annotations

import duckdb

TABLES = ["ratings", "panel_ratings", "catalogue", "rating_lines", "catalogue_lines", "rating_feed"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if v != v else round(v, 6) + 0.0
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def canonical(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(got, want, tol: float = 1e-6) -> None:
    a, b = canonical(got), canonical(want)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= tol * max(1.0, abs(u)), (x, y)
            else:
                assert u == v, (x, y)
