"""Ingest jobs: raw rating and catalogue lines, and the rating change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import feed as feed_ops
from ratecraft.operators.lines import new_catalogue_rows, new_rating_rows, parse_catalogue_lines, parse_rating_lines
from ratecraft.plans.common import valid
from ratecraft.plans.store import current_ratings, stored_or_empty, update_ratings
from ratecraft.session import new_path, stash, write_table
from ratecraft.sources import tables
from ratecraft.sources.text import read_numbered_lines

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]


def append_ratings(spark: SparkSession, parsed: DataFrame, path: str) -> None:
    """Append the valid parsed ratings that the table at ``path`` lacks, exact repeats once."""
    new_rating_rows(parsed, stored_or_empty(spark, path, parsed.select(*RATING_COLUMNS))).write.mode("append").parquet(path)


def ingest_rating_lines(
    spark: SparkSession, folder: str, ratings_path: str | None = None, rating_files: str | None = None
) -> DataFrame:
    """Every rating line parsed and flagged; invalid lines quarantined, valid ones appended.

    The lines come from the text files below ``rating_files``, or else from the
    table ``rating_lines`` in ``folder``.

    Valid ratings that the table at ``ratings_path`` lacks are appended to it,
    so a rerun adds nothing; without a path a new table is begun under the
    shared folder, where the quarantine (file, line_no, line) also goes.
    """
    root = new_path(spark, "ingest-ratings")
    lines = read_numbered_lines(spark, rating_files) if rating_files else tables.rating_lines(spark, folder)
    parsed = parse_rating_lines(lines, carried=("file", "line_no", "line"))
    out = write_table(parsed, f"{root}/parsed")
    write_table(out.filter(~F.col("valid")).select("file", "line_no", "line"), f"{root}/quarantine")
    append_ratings(spark, out, ratings_path or f"{root}/ratings")
    return out.drop("line")


def ingest_catalogue_lines(spark: SparkSession, folder: str, catalogue_path: str | None = None) -> DataFrame:
    """Every catalogue line parsed and flagged; invalid lines quarantined, new items appended.

    New items are appended to the catalogue stored at ``catalogue_path``, or
    without a path to a copy of the folder's catalogue under the shared folder.
    """
    root = new_path(spark, "ingest-catalogue")
    out = write_table(parse_catalogue_lines(tables.catalogue_lines(spark, folder)), f"{root}/parsed")
    write_table(out.filter(~F.col("valid")), f"{root}/quarantine")
    if catalogue_path is None:
        catalogue_path = f"{root}/catalogue"
        write_table(tables.catalogue(spark, folder), catalogue_path)
    new_catalogue_rows(out, spark.read.parquet(catalogue_path)).write.mode("append").parquet(catalogue_path)
    return out


def merge_rating_feed(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The current ratings after applying the dump and the change feed to the rating store.

    ``store`` names an existing store (see ``plans.store``); without one a new
    store is begun under the shared folder.  Rejected events are quarantined there.
    """
    store = store or new_path(spark, "rating-store")
    update_ratings(spark, store, ratings=valid(spark, folder), feed=tables.rating_feed(spark, folder))
    return current_ratings(spark, store)


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: events, replays, late events, rejected events and greatest lag."""
    return feed_ops.late_event_report(tables.rating_feed(spark, folder))


def feed_effect_refresh(spark: SparkSession, folder: str, lam: float = 5.5) -> DataFrame:
    """Shrunken item effects recomputed over the ratings after the feed; written as a table."""
    merged = stash(merge_rating_feed(spark, folder), "merged-ratings")
    mu = merged.agg(F.avg("rating")).first()[0]
    eff = merged.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating") - F.lit(mu)).alias("_s")
    )
    eff = eff.select("item_id", "n", (F.col("_s") / (F.col("n") + F.lit(float(lam)))).alias("effect"), F.lit(mu).alias("mu"))
    return write_table(eff, new_path(spark, "item-effects-refreshed"))


# --- Each result stated as SQL (DuckDB) ------------------------------------

INGEST_RATING_LINES_SQL = r"""
WITH t AS (
  SELECT file, line_no, string_split(regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '::') AS f
  FROM rating_lines
),
p AS (
  SELECT file, line_no, len(f) AS k,
         CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS u,
         CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS i,
         CASE WHEN regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[3] AS DOUBLE) END AS r,
         CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS ts_
  FROM t
),
v AS (
  SELECT *, coalesce(k = 4 AND u IS NOT NULL AND i IS NOT NULL
                     AND r IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
                     AND ts_ >= 788918400 AND ts_ < 1262304000, false) AS valid
  FROM p
)
SELECT file, line_no, CASE WHEN valid THEN u END AS user_id, CASE WHEN valid THEN i END AS item_id,
       CASE WHEN valid THEN r END AS rating, CASE WHEN valid THEN ts_ END AS ts, valid
FROM v"""

_FEED_CTE = """
WITH ev AS (SELECT * FROM rating_feed QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
st AS (
  SELECT *, lower(trim(op)) AS opn,
         coalesce(ts IS NOT NULL AND (lower(trim(op)) = 'delete' OR (lower(trim(op)) = 'upsert'
                  AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))), false) AS accepted
  FROM ev
)"""

LATE_EVENT_REPORT_SQL = (
    _FEED_CTE
    + """,
d AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS events FROM rating_feed GROUP BY 1),
x AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS de,
         count(*) FILTER (WHERE ts IS NOT NULL AND epoch_us(received_at) > (ts + 86400) * 1000000) AS late,
         count(*) FILTER (WHERE NOT accepted) AS rejected,
         CAST(max(floor(epoch_us(received_at) / 1000000) - ts) AS BIGINT) AS max_lag
  FROM st GROUP BY 1
)
SELECT d.day, d.events, d.events - x.de AS replays, x.late, x.rejected, x.max_lag FROM d JOIN x USING (day)"""
)

MERGE_RATING_FEED_SQL = (
    _FEED_CTE
    + """,
valid AS (
  SELECT DISTINCT user_id, item_id, rating, ts FROM ratings
  WHERE item_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND ts >= 788918400 AND ts < 1231113600
),
base AS (
  SELECT user_id, item_id, arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts FROM valid GROUP BY ALL
),
allr AS (
  SELECT user_id, item_id, ts, 0 AS src, NULL::TIMESTAMPTZ AS received_at, NULL::BIGINT AS event_id,
         false AS deleted, rating FROM base
  UNION ALL
  SELECT user_id, item_id, ts, 1, received_at, event_id, opn = 'delete',
         CASE WHEN opn = 'upsert' THEN rating END FROM st WHERE accepted
),
last AS (
  SELECT * FROM allr
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id
                             ORDER BY ts DESC, src DESC, received_at DESC NULLS LAST, event_id DESC NULLS LAST) = 1
)
SELECT user_id, item_id, rating, ts FROM last WHERE NOT deleted"""
)

INGEST_CATALOGUE_LINES_SQL = r"""
WITH c AS (
  SELECT file, line_no, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^\s+|\s+$', '', 'g') AS s FROM catalogue_lines
),
f AS (
  SELECT file, line_no,
         CASE WHEN strpos(s, '::') = 0 THEN s ELSE substr(s, 1, strpos(s, '::') - 1) END AS f1,
         CASE WHEN strpos(s, '::') = 0 THEN NULL ELSE substr(s, strpos(s, '::') + 2) END AS rest
  FROM c
),
g AS (
  SELECT file, line_no, f1,
         CASE WHEN rest IS NULL THEN '' WHEN strpos(rest, '::') = 0 THEN rest ELSE substr(rest, 1, strpos(rest, '::') - 1) END AS title,
         CASE WHEN rest IS NULL OR strpos(rest, '::') = 0 THEN '' ELSE substr(rest, strpos(rest, '::') + 2) END AS genres
  FROM f
)
SELECT file, line_no, CASE WHEN regexp_full_match(f1, '[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS item_id, title, genres,
       (regexp_full_match(f1, '[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL AND title <> '') AS valid
FROM g"""

FEED_EFFECT_REFRESH_SQL = (
    "WITH merged AS ("
    + MERGE_RATING_FEED_SQL
    + """),
mu AS (SELECT avg(rating) AS mu FROM merged)
SELECT item_id, count(*) AS n, sum(rating - mu) / (count(*) + 5.5) AS effect, any_value(mu) AS mu
FROM merged, mu GROUP BY item_id"""
)
