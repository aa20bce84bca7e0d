"""Profile jobs over dev (train + test): counts, means, rankings, tags, histograms.

``profile_ratings`` runs the whole profile and writes every result table; the
other functions return one table each.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import histograms, profile, tags, trends
from ratecraft.plans.common import SPLIT_CTE, dev, split
from ratecraft.session import new_path, write_table


def dev_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The dev rows of the three-way split (a partition-pruned read of the written split table)."""
    return dev(split(spark, folder).table)


def item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Dev ratings per item."""
    return profile.counts(dev_rows(spark, folder), "item_id")


def user_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Dev ratings per user."""
    return profile.counts(dev_rows(spark, folder), "user_id")


def _both_scopes(rows: DataFrame, key: str, k: int) -> DataFrame:
    return profile.means_with_min_count(rows, key, k, "table").unionByName(
        profile.means_with_min_count(rows, key, k, "group")
    )


def item_means(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Mean dev rating per item, with the minimum-count filter in table and group scope."""
    return _both_scopes(dev_rows(spark, folder), "item_id", k)


def user_means(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Mean dev rating per user, with the minimum-count filter in table and group scope."""
    return _both_scopes(dev_rows(spark, folder), "user_id", k)


def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, mean rating, distinct users, items and tag combinations of dev."""
    return profile.overview(dev_rows(spark, folder))


def column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Min, quartiles, mean, max and NULL count of each numeric dev column."""
    return profile.column_summary(dev_rows(spark, folder))


def mean_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Mean dev rating per item age beside the overall dev mean."""
    return profile.mean_by(dev_rows(spark, folder), "age")


def mean_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Mean dev rating per rating week beside the overall dev mean."""
    return profile.mean_by(dev_rows(spark, folder), "week")


def title_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per title: mean rate, mean rating and rows."""
    return profile.title_stats(dev_rows(spark, folder))


def most_rated(spark: SparkSession, folder: str, k: int = 25) -> DataFrame:
    """Top titles by yearly rating rate, ties kept."""
    return profile.most_rated(dev_rows(spark, folder), k)


def least_rated(spark: SparkSession, folder: str, k: int = 25) -> DataFrame:
    """Bottom titles by yearly rating rate, ties kept."""
    return profile.least_rated(dev_rows(spark, folder), k)


def top_vs_bottom(spark: SparkSession, folder: str, k: int = 25) -> DataFrame:
    """Mean ratings of the most and least rated titles in one row."""
    return profile.top_vs_bottom(dev_rows(spark, folder), k)


def rate_vs_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Per dev item: popularity rate against mean rating."""
    return profile.rate_vs_rating(dev_rows(spark, folder))


def tag_combination_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag string of dev: rows, items and mean rating."""
    return profile.tag_combination_stats(dev_rows(spark, folder))


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first six dev rows in row-key order."""
    return profile.preview(dev_rows(spark, folder))


def tag_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tags of dev with items and rows carrying them."""
    return tags.tag_vocabulary(dev_rows(spark, folder))


def rating_tags(spark: SparkSession, folder: str) -> DataFrame:
    """One row per dev rating and tag of its item."""
    return tags.rating_tags(dev_rows(spark, folder))


def filter_by_tag(spark: SparkSession, folder: str, tag: str = "War") -> DataFrame:
    """Dev rows carrying ``tag``, by exact piece and by regex, each row labelled with its mode."""
    rows = dev_rows(spark, folder)
    return tags.filter_by_tag(rows, tag, "exact").unionByName(tags.filter_by_tag(rows, tag, "regex"))


def tag_mean_ci(spark: SparkSession, folder: str) -> DataFrame:
    """Mean dev rating per tag with a 95% t interval."""
    return tags.tag_mean_ci(dev_rows(spark, folder))


def rank_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tags by ascending mean rating."""
    return tags.rank_tags(tags.tag_mean_ci(dev_rows(spark, folder)))


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty bins over dev ratings."""
    return histograms.histogram(dev_rows(spark, folder), "rating")


def _per_entity(parts: list[tuple[str, DataFrame]]) -> DataFrame:
    out = None
    for name, h in parts:
        h = h.select(F.lit(name).alias("entity"), *h.columns)
        out = h if out is None else out.unionByName(h)
    return out


def _activity_histogram(rows: DataFrame) -> DataFrame:
    return _per_entity([(e, histograms.log_histogram(profile.counts(rows, f"{e}_id"), "n")) for e in ("item", "user")])


def activity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty bins over log10 of ratings per item and per user."""
    return _activity_histogram(dev_rows(spark, folder))


def _mean_histogram(rows: DataFrame, k: int) -> DataFrame:
    means = {e: profile.means_with_min_count(rows, f"{e}_id", k, "table") for e in ("item", "user")}
    return _per_entity([(e, histograms.histogram(m, "mean")) for e, m in means.items()])


def mean_histogram(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Thirty bins over the mean rating of each item and each user (table scope, k)."""
    return _mean_histogram(dev_rows(spark, folder), k)


def loess_series(rows: DataFrame) -> DataFrame:
    """Mean rating by item age and by rating week, as ``series``, ``x`` and ``y``."""
    by_age = profile.means(rows, "age").filter(F.col("age").isNotNull()).select(
        F.lit("age").alias("series"), F.col("age").cast("double").alias("x"), F.col("mean").alias("y")
    )
    by_week = profile.means(rows, "week").select(
        F.lit("week").alias("series"), F.unix_date("week").cast("double").alias("x"), F.col("mean").alias("y")
    )
    return by_age.unionByName(by_week)


def spline_points(rows: DataFrame) -> DataFrame:
    """One point per item with a popularity rate: its ``rate`` and ``mean`` rating."""
    return profile.rate_vs_rating(rows).filter(F.col("rate").isNotNull())


# Profile tables built and written at the same time (driver threads).
PROFILE_THREADS = 8


def profile_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The whole exploratory profile of dev, each table written under the shared folder.

    The tables are independent, so each is built and written from its own
    driver thread and their jobs run side by side.  Returns one row per
    written table: its name, row count and path.
    """
    rows = dev_rows(spark, folder)
    ci = tags.tag_mean_ci(rows)
    tables = {
        "overview": lambda: profile.overview(rows),
        "column_summary": lambda: profile.column_summary(rows),
        "item_counts": lambda: profile.counts(rows, "item_id"),
        "user_counts": lambda: profile.counts(rows, "user_id"),
        "item_means": lambda: _both_scopes(rows, "item_id", 100),
        "user_means": lambda: _both_scopes(rows, "user_id", 100),
        "mean_by_age": lambda: profile.mean_by(rows, "age"),
        "mean_by_week": lambda: profile.mean_by(rows, "week"),
        "title_stats": lambda: profile.title_stats(rows),
        "most_rated": lambda: profile.most_rated(rows),
        "least_rated": lambda: profile.least_rated(rows),
        "top_vs_bottom": lambda: profile.top_vs_bottom(rows),
        "rate_vs_rating": lambda: profile.rate_vs_rating(rows),
        "tag_combination_stats": lambda: profile.tag_combination_stats(rows),
        "tag_vocabulary": lambda: tags.tag_vocabulary(rows),
        "tag_mean_ci": lambda: ci,
        "rank_tags": lambda: tags.rank_tags(ci),
        "rating_histogram": lambda: histograms.histogram(rows, "rating"),
        "activity_histogram": lambda: _activity_histogram(rows),
        "mean_histogram": lambda: _mean_histogram(rows, 100),
        "loess_trend": lambda: trends.loess(loess_series(rows)),
        "spline_trend": lambda: trends.pspline(spline_points(rows), x="rate", y="mean"),
        "preview": lambda: profile.preview(rows),
    }
    root = new_path(spark, "profile")

    def write(item):
        name, build = item
        path = f"{root}/{name}"
        return name, write_table(build(), path).count(), path

    with ThreadPoolExecutor(max_workers=PROFILE_THREADS) as pool:
        written = list(pool.map(write, tables.items()))
    return spark.createDataFrame(written, "name string, rows bigint, path string")


# --- Each result stated as SQL (DuckDB) ------------------------------------

ITEM_COUNTS_SQL = SPLIT_CTE + "\nSELECT item_id, count(*) AS n FROM dev GROUP BY item_id"

USER_COUNTS_SQL = SPLIT_CTE + "\nSELECT user_id, count(*) AS n FROM dev GROUP BY user_id"


def _means_sql(key: str) -> str:
    return (
        SPLIT_CTE
        + f""",
m AS (SELECT {key}, count(*) AS n, avg(rating) AS mean FROM dev GROUP BY {key})
SELECT 'table' AS scope, {key}, n, mean FROM m WHERE (SELECT count(*) FROM m) >= 100
UNION ALL
SELECT 'group', {key}, n, mean FROM m WHERE n >= 100"""
    )


ITEM_MEANS_SQL = _means_sql("item_id")

USER_MEANS_SQL = _means_sql("user_id")

DATASET_OVERVIEW_SQL = (
    SPLIT_CTE
    + """
SELECT count(*) AS n, avg(rating) AS mean, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items,
       count(DISTINCT genres) + max(CASE WHEN genres IS NULL THEN 1 ELSE 0 END) AS combinations
FROM dev"""
)


def _summary_sql(c: str) -> str:
    x = f"CAST({c} AS DOUBLE)"
    return (
        f"SELECT '{c}' AS column, min({x}) AS min, quantile_cont({x}, 0.25) AS q1, quantile_cont({x}, 0.5) AS median, "
        f"avg({x}) AS mean, quantile_cont({x}, 0.75) AS q3, max({x}) AS max, count(*) - count({c}) AS nulls FROM dev"
    )


COLUMN_SUMMARY_SQL = SPLIT_CTE + "\n" + "\nUNION ALL\n".join(_summary_sql(c) for c in profile.NUMERIC_COLUMNS)


def _mean_by_sql(key: str) -> str:
    return (
        SPLIT_CTE
        + f"\nSELECT {key}, count(*) AS n, avg(rating) AS mean, (SELECT avg(rating) FROM dev) AS global_mean "
        + f"FROM dev GROUP BY {key}"
    )


MEAN_BY_AGE_SQL = _mean_by_sql("age")

MEAN_BY_WEEK_SQL = _mean_by_sql("week")

_TITLE_STATS_CTE = """,
ts_ AS (SELECT title, avg(rate) AS mean_rate, avg(rating) AS mean_rating, count(*) AS n FROM dev GROUP BY title)"""

TITLE_STATS_SQL = SPLIT_CTE + _TITLE_STATS_CTE + "\nSELECT * FROM ts_"

_RANKED_CTE = (
    _TITLE_STATS_CTE
    + """,
top_ AS (
  SELECT *, CAST(rank() OVER (ORDER BY round(mean_rate, 9) DESC) AS INTEGER) AS rank
  FROM ts_ WHERE mean_rate IS NOT NULL QUALIFY rank <= 25
),
bottom_ AS (
  SELECT *, CAST(rank() OVER (ORDER BY round(mean_rate, 9) ASC) AS INTEGER) AS rank
  FROM ts_ WHERE mean_rate IS NOT NULL QUALIFY rank <= 25
)"""
)

MOST_RATED_SQL = SPLIT_CTE + _RANKED_CTE + "\nSELECT * FROM top_"

LEAST_RATED_SQL = SPLIT_CTE + _RANKED_CTE + "\nSELECT * FROM bottom_"

TOP_VS_BOTTOM_SQL = (
    SPLIT_CTE
    + _RANKED_CTE
    + """
SELECT (SELECT avg(mean_rating) FROM top_) AS top_mean, (SELECT avg(mean_rating) FROM bottom_) AS bottom_mean,
       (SELECT count(*) FROM top_) AS top_n, (SELECT count(*) FROM bottom_) AS bottom_n"""
)

RATE_VS_RATING_SQL = (
    SPLIT_CTE + "\nSELECT item_id, count(*) AS n, any_value(rate) AS rate, avg(rating) AS mean FROM dev GROUP BY item_id"
)

TAG_COMBINATION_STATS_SQL = (
    SPLIT_CTE
    + "\nSELECT genres, count(*) AS n, count(DISTINCT item_id) AS items, avg(rating) AS mean FROM dev GROUP BY genres"
)

PREVIEW_SQL = (
    SPLIT_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY user_id, item_id, ts, rating) AS INTEGER) AS position,
       user_id, item_id, rating, ts, title, genres, year, age, week, rate
FROM dev ORDER BY user_id, item_id, ts, rating LIMIT 6"""
)

_TAGS_CTE = """,
long_ AS (
  SELECT user_id, item_id, ts, rating, unnest(string_split(genres, '|')) AS tag FROM dev WHERE genres IS NOT NULL
),
tagged_ AS (SELECT * FROM long_ WHERE tag <> '' AND tag <> '(no genres listed)'),
carry_ AS (SELECT DISTINCT user_id, item_id, ts, rating, tag FROM tagged_),
stats_ AS (
  SELECT tag, count(*) AS n, avg(rating) AS mean, stddev_samp(rating) AS s, count(DISTINCT item_id) AS n_items
  FROM carry_ GROUP BY tag
)"""

RATING_TAGS_SQL = SPLIT_CTE + _TAGS_CTE + "\nSELECT user_id, item_id, ts, rating, tag FROM tagged_"

TAG_VOCABULARY_SQL = SPLIT_CTE + _TAGS_CTE + "\nSELECT tag, n_items, n FROM stats_"

FILTER_BY_TAG_SQL = (
    SPLIT_CTE
    + """
SELECT 'exact' AS mode, user_id, item_id, ts, rating, genres FROM dev WHERE list_contains(string_split(genres, '|'), 'War')
UNION ALL
SELECT 'regex', user_id, item_id, ts, rating, genres FROM dev WHERE regexp_matches(genres, 'War')"""
)

RATING_HISTOGRAM_SQL = (
    SPLIT_CTE
    + """,
mm AS (SELECT min(rating) AS lo, max(rating) AS hi FROM dev),
w AS (SELECT lo, CASE WHEN hi = lo THEN 0.1 ELSE (hi - lo) / 29 END AS w FROM mm),
o AS (SELECT w, w / 2 + floor((lo - w / 2) / w) * w AS origin FROM w),
b AS (
  SELECT CAST(greatest(0, ceil((rating - origin) / w - 1e-8) - 1) AS INTEGER) AS bin, count(*) AS n
  FROM dev, o GROUP BY 1
)
SELECT CAST(g.range AS INTEGER) AS bin, origin + g.range * w AS lo, origin + g.range * w + w AS hi, coalesce(b.n, 0) AS n
FROM range(30) g CROSS JOIN o LEFT JOIN b ON b.bin = g.range"""
)


def _bins_sql(source: str, x: str, entity: str, log: bool) -> str:
    value = f"log10({x})" if log else x
    lo = "power(10, origin + g.range * w)" if log else "origin + g.range * w"
    hi = "power(10, origin + g.range * w + w)" if log else "origin + g.range * w + w"
    return f"""(
  WITH xs AS (SELECT CAST({value} AS DOUBLE) AS x FROM {source} WHERE {x} IS NOT NULL),
  mm AS (SELECT min(x) AS lo, max(x) AS hi FROM xs),
  w AS (SELECT lo, CASE WHEN hi = lo THEN 0.1 ELSE (hi - lo) / 29 END AS w FROM mm WHERE lo IS NOT NULL),
  o AS (SELECT w, w / 2 + floor((lo - w / 2) / w) * w AS origin FROM w),
  b AS (SELECT CAST(greatest(0, ceil((x - origin) / w - 1e-8) - 1) AS INTEGER) AS bin, count(*) AS n FROM xs, o GROUP BY 1)
  SELECT '{entity}' AS entity, CAST(g.range AS INTEGER) AS bin, {lo} AS lo, {hi} AS hi, coalesce(b.n, 0) AS n
  FROM range(30) g CROSS JOIN o LEFT JOIN b ON b.bin = g.range
)"""


ACTIVITY_HISTOGRAM_SQL = (
    SPLIT_CTE
    + """,
ic AS (SELECT item_id, count(*) AS n FROM dev GROUP BY item_id),
uc AS (SELECT user_id, count(*) AS n FROM dev GROUP BY user_id)
SELECT * FROM """
    + _bins_sql("ic", "n", "item", True)
    + "\nUNION ALL SELECT * FROM "
    + _bins_sql("uc", "n", "user", True)
)

MEAN_HISTOGRAM_SQL = (
    SPLIT_CTE
    + """,
im AS (SELECT item_id, avg(rating) AS m FROM dev GROUP BY item_id),
um AS (SELECT user_id, avg(rating) AS m FROM dev GROUP BY user_id),
im_k AS (SELECT * FROM im WHERE (SELECT count(*) FROM im) >= 100),
um_k AS (SELECT * FROM um WHERE (SELECT count(*) FROM um) >= 100)
SELECT * FROM """
    + _bins_sql("im_k", "m", "item", False)
    + "\nUNION ALL SELECT * FROM "
    + _bins_sql("um_k", "m", "user", False)
)


def _t975_sql(dof: str) -> str:
    from ratecraft.functions.stats import T975, Z975

    x = Z975
    g = [
        (x**3 + x) / 4,
        (5 * x**5 + 16 * x**3 + 3 * x) / 96,
        (3 * x**7 + 19 * x**5 + 17 * x**3 - 15 * x) / 384,
        (79 * x**9 + 776 * x**7 + 1482 * x**5 - 1920 * x**3 - 945 * x) / 92160,
    ]
    table = ", ".join(repr(t) for t in T975)
    expansion = f"{x!r} + {g[0]!r} / {dof} + {g[1]!r} / power({dof}, 2) + {g[2]!r} / power({dof}, 3) + {g[3]!r} / power({dof}, 4)"
    return f"CASE WHEN {dof} < 1 THEN NULL WHEN {dof} <= 30 THEN list_extract([{table}], CAST({dof} AS INTEGER)) ELSE {expansion} END"


TAG_MEAN_CI_SQL = (
    SPLIT_CTE
    + _TAGS_CTE
    + f""",
ci_ AS (
  SELECT tag, n, mean, CASE WHEN n >= 2 THEN ({_t975_sql("CAST(n - 1 AS DOUBLE)")}) * s / sqrt(n) END AS half FROM stats_
)
SELECT tag, n, mean, mean - half AS ci_low, mean + half AS ci_high FROM ci_"""
)

RANK_TAGS_SQL = (
    SPLIT_CTE
    + _TAGS_CTE
    + "\nSELECT tag, mean, CAST(row_number() OVER (ORDER BY mean, tag) AS INTEGER) AS position FROM stats_"
)
