"""'::' delimited text files: rating files and catalogue files.

Rating files hold ``user_id::item_id::rating::ts`` per line, catalogue files
``item_id::title::genres``.  Writers emit ratings in their shortest decimal
form (``4`` and ``4.5``); readers take an explicit schema, never inferring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.functions.columns import shortest_decimal
from ratecraft.session import stash

RATINGS_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)


def ratings_line(user_id="user_id", item_id="item_id", rating="rating", ts="ts"):
    """The '::' text line of a rating row."""
    return F.concat_ws(
        "::",
        F.col(user_id).cast("string"),
        F.col(item_id).cast("string"),
        shortest_decimal(rating),
        F.col(ts).cast("string"),
    )


def write_ratings_text(rows: DataFrame, path: str) -> None:
    """Write rating rows as headerless '::' text lines into folder ``path``."""
    rows.select(ratings_line().alias("value")).write.mode("overwrite").text(path)


def read_ratings_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless '::' rating text with the fixed four-column schema."""
    return spark.read.schema(RATINGS_TEXT_SCHEMA).option("sep", "::").option("header", "false").csv(path)


LINES_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of all text files below ``path`` as ``(file, line)``; large files are read by several tasks."""
    reader = spark.read.schema(LINES_SCHEMA).option("lineSep", "\n").option("recursiveFileLookup", "true")
    return reader.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of all text files below ``path`` as ``(file, line_no, line)``, numbered from 1.

    Lines end at line feeds; nothing after the last one is no line.  Large
    files are read in blocks by several tasks.  What they read is written once,
    as the blocks of a second scan may be dealt out differently.
    """
    reader = spark.read.schema(LINES_SCHEMA).option("lineSep", "\n").option("recursiveFileLookup", "true")
    lines = lines_in_blocks(reader.text(path), F.col("_metadata.file_path"))
    return number_lines(stash(lines.withColumn("position", F.monotonically_increasing_id()), "lines"))


def lines_in_blocks(text: DataFrame, file: Column) -> DataFrame:
    """``(file, block, line)`` of a text scan, ``block`` being where the part of the file begins that a task read."""
    return text.select(file.alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def number_lines(placed: DataFrame) -> DataFrame:
    """``(file, line_no, line)`` of ``(file, block, position, line)``, from the line counts of each file's earlier blocks.

    Positions rise by one from line to line of a block, and must not change between scans of ``placed``.
    """
    blocks = placed.groupBy("file", "block").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("lines").over(earlier), F.lit(0))
    shifts = blocks.select("file", "block", (before - F.col("first") + 1).alias("shift"))
    return placed.join(shifts, ["file", "block"]).select("file", (F.col("position") + F.col("shift")).alias("line_no"), "line")
