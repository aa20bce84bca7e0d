"""Readers for the rating tables stored as Parquet, one file or folder per table.

Each reader selects and casts the documented columns, so a scan reads only
those columns and later filters are pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns and Spark types of the input tables.
SCHEMAS = {
    "ratings": [("user_id", "bigint"), ("item_id", "bigint"), ("rating", "double"), ("ts", "bigint")],
    "panel_ratings": [("user_id", "bigint"), ("item_id", "bigint"), ("rating", "double"), ("ts", "bigint")],
    "catalogue": [("item_id", "bigint"), ("title", "string"), ("genres", "string")],
    "rating_lines": [("file", "string"), ("line_no", "bigint"), ("line", "string")],
    "catalogue_lines": [("file", "string"), ("line_no", "bigint"), ("line", "string")],
    "rating_feed": [
        ("event_id", "bigint"),
        ("user_id", "bigint"),
        ("item_id", "bigint"),
        ("rating", "double"),
        ("ts", "bigint"),
        ("received_at", "timestamp"),
        ("op", "string"),
    ],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its documented columns and types."""
    df = spark.read.parquet(table_path(folder, name))
    cols = SCHEMAS.get(name)
    if cols is None:
        return df
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in cols])


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings")


def catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalogue")


def rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_lines")


def catalogue_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalogue_lines")


def rating_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_feed")
