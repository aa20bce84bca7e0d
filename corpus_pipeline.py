"""The text corpus pipeline: from raw documents to a training mix.

Low-quality documents go first, then exact copies, near copies and documents
that hold benchmark items.  What remains is mixed by source.  Every stage takes
the session, the documents that the stage before kept, and the folder with the
other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import decontamination, exact_dedup, mixing, near_dedup, quality, rows
from ratecraft.session import stash

# A document stays if the classifier finds good quality at least this likely.
LEAST_QUALITY = 0.3
# Documents are near copies from this similarity on, in percent.
COPY_PERCENT = 80


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score, learned from the table ``labels``, is at least ``LEAST_QUALITY``.

    Rows are told apart by id and text, so one without an id stays or goes by its own text.
    """
    key = rows.unused(docs, "row_key")
    keyed = docs.withColumn(key, rows.row_key("doc_id", "text"))
    scores = quality.quality_scores(keyed, quality.train(docs, rows.read(spark, folder, "labels")), key)
    low = stash(scores.where(F.col("score") < LEAST_QUALITY).select(F.col("doc_id").alias(key)), "low-quality")
    return rows.pick(keyed, low, [key], keep=False).select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, that with the smallest id.  Null and blank texts count as texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id.  Texts without words all stay."""
    return near_dedup.drop_near_duplicates(docs, COPY_PERCENT)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``.  Null texts hold none."""
    return decontamination.drop_leaks(docs, rows.read(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix itself: each document as often as it is read, with the ``mix_epoch`` of each reading.

    A null source is a source of its own.  If ``docs`` has a column
    ``mix_epoch``, that stays and the new one gets an underscore more.
    """
    whole = docs.select("doc_id", "source", F.struct(*docs.columns).alias("document"))
    counted = mixing.with_copies(whole, stash(mixing.mixing_cuts(docs), "cuts")).where("mix_copies > 0")
    epoch = F.explode(F.sequence(F.lit(1).cast("long"), "mix_copies")).alias(rows.unused(docs, "mix_epoch"))
    return counted.select("document.*", epoch)


STAGES = [
    ("quality classifier", good_quality),
    ("exact deduplication", distinct_texts),
    ("near deduplication", one_of_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder before the next reads it."""
    docs = rows.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stash(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
