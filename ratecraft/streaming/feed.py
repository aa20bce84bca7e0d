"""Structured Streaming over the rating feed.

Events land as files in a folder, in arrival order.  Replays are exact
copies of an event, so they are dropped by the event id, however long after
the original they arrive, and a file that lands late loses nothing.  The ids
seen so far are kept in RocksDB state stores, spread over the executors and
held on their disks.  Rating times (``ts``) are never used as event time, so
late events still count in their own week.

Results go through ``foreachBatch`` into an epoch-keyed table: each
micro-batch overwrites its own ``epoch=N`` folder, so a batch replayed after
a restart rewrites the same rows instead of adding them again.  The
checkpoint keeps the processed files, the offsets and the aggregation state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ratecraft.functions.columns import is_star_rating, nearest_sunday, normalized_op

FEED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("op", T.StringType()),
    ]
)

STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def feed_stream(spark: SparkSession, landing: str, files_per_batch: int = 7) -> DataFrame:
    """The feed files under ``landing`` as a stream, a few files per micro-batch."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event, whenever its replays arrive."""
    return events.dropDuplicates(["event_id"])


def accepted(events: DataFrame) -> DataFrame:
    """Events with ``op_norm`` and the acceptance rules of the feed."""
    op = normalized_op("op")
    ok = F.col("ts").isNotNull() & ((op == "delete") | ((op == "upsert") & is_star_rating("rating")))
    return events.withColumn("op_norm", op).filter(F.coalesce(ok, F.lit(False)))


def epoch_sink(path: str):
    """A ``foreachBatch`` function writing each batch into ``path/epoch=N`` (idempotent)."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")

    return write


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest row per key across the epochs of an epoch-keyed table."""
    table = spark.read.parquet(path)
    values = [c for c in table.columns if c not in keys and c != "epoch"]
    last = table.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("v"))
    return last.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def start_batches(rows: DataFrame, write: Callable[[DataFrame, int], None], mode: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream that hands each micro-batch to ``write``, with its state on the executors' disks."""
    writer = rows.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    spark = rows.sparkSession
    before = spark.conf.get(STORE_SETTING)
    spark.conf.set(STORE_SETTING, DISK_STORE)
    try:
        return writer.start()
    finally:
        spark.conf.set(STORE_SETTING, before)


def start_weekly_means(
    spark: SparkSession, landing: str, checkpoint: str, out: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the count and rating sum of accepted upserts per rating week."""
    events = accepted(distinct_events(feed_stream(spark, landing))).filter(F.col("op_norm") == "upsert")
    agg = events.groupBy(nearest_sunday("ts").alias("week")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )
    return start_batches(agg, epoch_sink(out), "update", checkpoint, available_now)


def weekly_means(spark: SparkSession, out: str) -> DataFrame:
    """The current ``week, n, mean`` table of a weekly-means stream."""
    t = latest_per_key(spark, out, ["week"])
    return t.select("week", "n", (F.col("total") / F.col("n")).alias("mean"))


def start_item_counts(
    spark: SparkSession, landing: str, checkpoint: str, out: str, available_now: bool = True
) -> StreamingQuery:
    """Keep per-item counts of accepted upserts and deletes and the upserts' rating sum."""
    events = accepted(distinct_events(feed_stream(spark, landing)))
    up = F.col("op_norm") == "upsert"
    agg = events.groupBy("item_id").agg(
        F.count_if(up).alias("upserts"),
        F.count_if(~up).alias("deletes"),
        F.sum(F.when(up, F.col("rating"))).alias("total"),
    )
    return start_batches(agg, epoch_sink(out), "update", checkpoint, available_now)


def item_counts(spark: SparkSession, out: str) -> DataFrame:
    """The current ``item_id, upserts, deletes, mean`` table of an item-count stream."""
    t = latest_per_key(spark, out, ["item_id"])
    mean = F.when(F.col("upserts") > 0, F.col("total") / F.col("upserts"))
    return t.select("item_id", "upserts", "deletes", mean.alias("mean"))
