"""Scoring new ratings with a saved model as they arrive, so that its error can be watched.

The stream keeps each accepted upsert once, looks up the item's tags and age, and
scores it with the model as it was saved.  Each micro-batch writes its own
folder, so a batch that is replayed after a restart replaces its rows instead of
adding them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratecraft.functions.columns import nearest_sunday
from ratecraft.operators.effects import EffectModel
from ratecraft.operators.enrich import catalogue_features
from ratecraft.operators.joins import lookup
from ratecraft.operators.saved_model import load_model
from ratecraft.streaming.feed import accepted, distinct_events, feed_stream, start_batches

SCORED = ["event_id", "user_id", "item_id", "rating", "prediction"]


def score_events(events: DataFrame, items: DataFrame, model: EffectModel) -> DataFrame:
    """Events with their ``prediction``; items absent from ``items`` have no tags and no age."""
    known = lookup(events, items, ["item_id"]).withColumn("week", nearest_sunday("ts"))
    return model.predictions(known).withColumn("prediction", F.col("pred")[0]).select(*SCORED)


def start_scoring(
    spark: SparkSession, landing: str, checkpoint: str, out: str, model_path: str, catalogue: DataFrame, available_now: bool = True
) -> StreamingQuery:
    """Score the feed files under ``landing`` with the model saved at ``model_path``; rows go under ``out``."""
    model = load_model(spark, model_path)
    items = catalogue_features(catalogue).select("item_id", "genres", "age")
    upserts = accepted(distinct_events(feed_stream(spark, landing))).where(F.col("op_norm") == "upsert")

    def write(batch: DataFrame, epoch_id: int) -> None:
        score_events(batch, items, model).write.mode("overwrite").parquet(f"{out}/epoch={epoch_id}")

    return start_batches(upserts, write, "append", checkpoint, available_now)


def scored_events(spark: SparkSession, out: str) -> DataFrame:
    """All events scored so far."""
    return spark.read.parquet(out).select(*SCORED)
