"""Effect models on disk: fitted once, loaded wherever ratings are scored.

A saved model is a folder with one Parquet table per step (its key, row count and
effects) and the table ``model`` with the mean, the penalties and the order of the
keys.  ``model`` is written last, so a folder without it holds no finished model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecraft.operators.effects import EffectModel, EffectStep
from ratecraft.session import write_table


def save_model(spark: SparkSession, model: EffectModel, path: str) -> None:
    for i, s in enumerate(model.steps, start=1):
        write_table(s.table, f"{path}/step={i}")
    keys, rows = [s.key for s in model.steps], [s.rows for s in model.steps]
    about = spark.createDataFrame(
        [(model.mu, model.lams, keys, rows, model.rating)], "mu double, lams array<double>, keys array<string>, n array<bigint>, rating string"
    )
    write_table(about, f"{path}/model")


def load_model(spark: SparkSession, path: str) -> EffectModel:
    about = spark.read.parquet(f"{path}/model").first()
    tables: list[DataFrame] = [spark.read.parquet(f"{path}/step={i}") for i in range(1, len(about["keys"]) + 1)]
    steps = [EffectStep(k, t, n) for k, t, n in zip(about["keys"], tables, about["n"])]
    return EffectModel(about.mu, list(about.lams), steps, about.rating)
