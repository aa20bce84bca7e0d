"""Shared steps of the jobs: read a folder's tables, clean, enrich and split them.

Every job takes the Spark session and the folder holding the input tables,
and recomputes what it needs from those tables, so its work grows with them.
Intermediate tables that are read several times are checkpointed in the
session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators.cleaning import valid_ratings
from ratecraft.operators.enrich import enrich
from ratecraft.operators.split import ThreeWaySplit, three_way_split
from ratecraft.session import new_path, stash, write_table
from ratecraft.sources import tables


def valid(spark: SparkSession, folder: str, source: str = "ratings") -> DataFrame:
    """Valid ratings of the dump, or of another table of ratings (exact repeats once)."""
    return valid_ratings(tables.read_table(spark, folder, source))


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched ratings, written as Parquet under the shared folder and read back.

    The de-duplicated ratings feed both the per-item counts and the join back
    to every rating; they are written once so the de-duplication shuffle runs
    once instead of once per branch.
    """
    clean = stash(valid(spark, folder), "valid-ratings")
    return write_table(enrich(clean, tables.catalogue(spark, folder)), new_path(spark, "enriched"))


def split(spark: SparkSession, folder: str, source: str = "ratings") -> ThreeWaySplit:
    """Validation, test and train rows of the enriched ratings of the table ``source``.

    The split table is written as Parquet partitioned by ``split``, so a job
    reading only train (or only validation) prunes the other partitions and
    reads only the columns it uses.  The stages mark rows of the four rating
    columns; titles, tags and rates are attached once, when the result is written.
    """
    s = three_way_split(valid(spark, folder, source))
    rows = enrich(s.table, tables.catalogue(spark, folder), counted=s.validation_stage.rows)
    s.table = write_table(rows, new_path(spark, "split"), partition_by=["split"])
    return s


def part(table: DataFrame, *names: str) -> DataFrame:
    """Rows of the split table whose split is one of ``names``, without the split column."""
    return table.filter(F.col("split").isin(list(names))).drop("split")


def dev(table: DataFrame) -> DataFrame:
    """Dev = train + test."""
    return part(table, "train", "test")


# --- The shared steps stated as SQL (DuckDB) --------------------------------
# Plain SQL with global windows, stating what the Spark jobs compute: the
# valid ratings, the enriched table and the three-way split, ending in the
# views train, test, dev and validation.

ENRICHED_CTE = """
WITH valid AS (
  SELECT DISTINCT user_id, item_id, rating, ts FROM ratings
  WHERE item_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND ts >= 788918400 AND ts < 1231113600
),
cat AS (
  SELECT item_id, title, genres,
         CASE WHEN length(title) >= 5 AND regexp_full_match(substr(title, length(title) - 4, 4), '[0-9]{4}')
              THEN CAST(substr(title, length(title) - 4, 4) AS INTEGER) END AS year
  FROM catalogue
),
item_n AS (SELECT item_id, count(*) AS n FROM valid GROUP BY item_id),
enriched AS (
  SELECT v.user_id, v.item_id, v.rating, v.ts, c.title, c.genres, c.year,
         CAST(2009 - c.year AS INTEGER) AS age,
         CAST(DATE '1970-01-01' + CAST(floor((v.ts + 43200) / 604800) * 7 + 3 AS INTEGER) AS DATE) AS week,
         CASE WHEN c.year IS NOT NULL AND 2009 - c.year <> 0
              THEN CAST(k.n AS DOUBLE) / (2009 - c.year) END AS rate
  FROM valid v LEFT JOIN cat c ON v.item_id = c.item_id JOIN item_n k ON v.item_id = k.item_id
)"""

_E_COLS = "user_id, item_id, rating, ts, title, genres, year, age, week, rate"


def _stage_sql(name: str, source: str, seed: int) -> str:
    return f""",
{name}_cut AS (SELECT DISTINCT unnest(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0])) AS c FROM {source}),
{name}_inner AS (
  SELECT c FROM {name}_cut
  WHERE c > (SELECT min(c) FROM {name}_cut) AND c < (SELECT max(c) FROM {name}_cut)
),
{name}_rows AS (
  SELECT s.*, (SELECT count(*) FROM {name}_inner i WHERE i.c < s.rating) AS stratum,
         md5('{seed}|' || s.user_id || '|' || s.item_id || '|' || s.ts) AS h
  FROM {source} s
),
{name}_mark AS (
  SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h, rating)
            <= ceil(0.1 * count(*) OVER (PARTITION BY stratum)) AS cand
  FROM {name}_rows
),
{name} AS (
  SELECT m.*, m.cand
         AND m.user_id IN (SELECT user_id FROM {name}_mark WHERE NOT cand)
         AND m.item_id IN (SELECT item_id FROM {name}_mark WHERE NOT cand) AS hold
  FROM {name}_mark m
)"""


SPLIT_CTE = (
    ENRICHED_CTE
    + _stage_sql("stage1", "enriched", 1)
    + f""",
dev_in AS (SELECT {_E_COLS} FROM stage1 WHERE NOT hold)"""
    + _stage_sql("stage2", "dev_in", 12)
    + f""",
split AS (
  SELECT {_E_COLS}, 'validation' AS split FROM stage1 WHERE hold
  UNION ALL
  SELECT {_E_COLS}, CASE WHEN hold THEN 'test' ELSE 'train' END AS split FROM stage2
),
train AS (SELECT {_E_COLS} FROM split WHERE split = 'train'),
test AS (SELECT {_E_COLS} FROM split WHERE split = 'test'),
dev AS (SELECT {_E_COLS} FROM split WHERE split IN ('train', 'test')),
validation AS (SELECT {_E_COLS} FROM split WHERE split = 'validation')"""
)

ENRICHED_SQL = ENRICHED_CTE + f"\nSELECT {_E_COLS} FROM enriched"

SPLIT_SQL = SPLIT_CTE + f"\nSELECT {_E_COLS}, split FROM split"

SPLIT_SUMMARY_SQL = (
    SPLIT_CTE
    + """
SELECT 'validation' AS stage, count(*) AS rows, count(*) FILTER (WHERE cand) AS candidates,
       count(*) FILTER (WHERE hold) AS kept, count(*) FILTER (WHERE cand AND NOT hold) AS returned,
       count(DISTINCT user_id) FILTER (WHERE hold) AS users, count(DISTINCT item_id) FILTER (WHERE hold) AS items
FROM stage1
UNION ALL
SELECT 'test', count(*), count(*) FILTER (WHERE cand), count(*) FILTER (WHERE hold),
       count(*) FILTER (WHERE cand AND NOT hold),
       count(DISTINCT user_id) FILTER (WHERE hold), count(DISTINCT item_id) FILTER (WHERE hold)
FROM stage2"""
)
