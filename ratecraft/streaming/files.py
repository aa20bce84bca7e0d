"""Structured Streaming ingest of rating files as they land in a folder.

Each file is a micro-batch of its own, read in blocks by several tasks if it is
large.  Its lines are numbered and parsed with the same rules as the batch ingest.  Per micro-batch the
job writes the batch's quarantined lines and its valid ratings aggregated to
(user, item, rating, ts) with a line count and the smallest file name, each
into an epoch-keyed folder, so a replayed batch overwrites rather than
duplicates.  The file source checkpoint records which files were processed,
so a restart neither skips nor repeats a file.  The final table is one
aggregate over the per-batch contributions; no streaming state grows with
the number of distinct ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ratecraft.operators.lines import parse_rating_lines
from ratecraft.sources.text import lines_in_blocks, number_lines

RATING_KEY = ["user_id", "item_id", "rating", "ts"]

LANDING_SCHEMA = T.StructType([T.StructField("value", T.StringType()), T.StructField("file", T.StringType())])


def file_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Lines of the files under ``landing`` (folders ``file=<name>``), one file per micro-batch."""
    reader = spark.readStream.schema(LANDING_SCHEMA).option("lineSep", "\n").option("maxFilesPerTrigger", 1)
    return lines_in_blocks(reader.text(landing), F.col("file"))


def _sink(out: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        placed = batch.withColumn("position", F.monotonically_increasing_id()).persist()
        parsed = parse_rating_lines(number_lines(placed)).persist()
        parsed.filter(~F.col("valid")).select("file", "line_no").write.mode("overwrite").parquet(
            f"{out}/quarantine/epoch={epoch_id}"
        )
        good = parsed.filter("valid").groupBy(*RATING_KEY).agg(
            F.count(F.lit(1)).alias("lines"), F.min("file").alias("first_file")
        )
        good.write.mode("overwrite").parquet(f"{out}/ratings/epoch={epoch_id}")
        parsed.unpersist()
        placed.unpersist()

    return write


def start_ingest(spark: SparkSession, landing: str, checkpoint: str, out: str, available_now: bool = True) -> StreamingQuery:
    """Start ingesting the files of ``landing``; results go under ``out``."""
    writer = file_stream(spark, landing).writeStream.foreachBatch(_sink(out)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_ratings(spark: SparkSession, out: str) -> DataFrame:
    """One row per distinct valid rating: lines that gave it and the smallest file holding it."""
    t = spark.read.parquet(f"{out}/ratings")
    return t.groupBy(*RATING_KEY).agg(F.sum("lines").alias("lines"), F.min("first_file").alias("first_file"))


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    """(file, line_no) of every invalid line ingested so far."""
    return spark.read.parquet(f"{out}/quarantine").select("file", "line_no")
