"""A quality classifier on learned subword vectors.

Every word is the mean of the vectors of the word itself and of its character
n-grams, all hashed into one table; a document is the mean of its words; a
softmax over two classes scores it.  The table and the output layer are learned
by stochastic gradient descent on labelled documents.  As everything up to the
softmax is linear, a trained model is one number for each hashed feature, and
a document's score needs only the mean of its words' numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from uuid import uuid4
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import rows

BUCKETS = 1 << 18
DIM = 8
# Labelled documents that the model is fitted on at most, and the longest of
# them in characters: together they bound what the one task that learns holds.
SAMPLE = 8_000
SAMPLE_CHARS = 60_000
# Words whose scores or features a worker remembers before it starts anew.
REMEMBERED = 500_000
# Longer words are cut into pieces of this size, which share OVERLAP characters so that no n-gram is lost.
PIECE = 40
OVERLAP = 3


def pieces(text: str) -> list[str]:
    """The words of a text; a long run without blanks, such as a Chinese sentence, gives several."""
    found = text.split()
    if max(map(len, found), default=0) <= PIECE:
        return found
    step = PIECE - OVERLAP
    return [w[i : i + PIECE] for w in found for i in range(0, max(1, len(w) - OVERLAP), step)]


def features(word: str) -> list[int]:
    """Table rows of the word and its n-grams of three and four characters."""
    w = f"<{word}>"
    grams = [w[i : i + n] for n in (3, 4) for i in range(len(w) - n + 1)]
    return [crc32(g.encode("utf-8", "replace")) % BUCKETS for g in [word, *grams]]


def fit(texts: list[str], labels: list[int], epochs: int = 8, rate: float = 4.0, seed: int = 0) -> np.ndarray:
    """Feature weights, the bias last: a document's logit is the mean of its words plus the bias."""
    rng = np.random.default_rng(seed)
    table = rng.uniform(-0.5, 0.5, (BUCKETS, DIM)).astype(np.float32) / DIM
    out, bias = np.zeros((DIM, 2), np.float32), np.zeros(2, np.float32)
    cache: dict[str, np.ndarray] = {}
    bags = []
    for text in texts:
        words = Counter(pieces(text))
        if not words:
            bags.append(None)
            continue
        if len(cache) >= REMEMBERED:
            cache.clear()
        for w in words:
            if w not in cache:
                cache[w] = np.array(features(w), np.int32)
        ids = [cache[w] for w in words]
        share = np.fromiter((n / len(x) for n, x in zip(words.values(), ids)), np.float32, len(ids)) / words.total()
        flat, place = np.unique(np.concatenate(ids), return_inverse=True)
        bags.append((flat, np.bincount(place, np.repeat(share, [len(x) for x in ids])).astype(np.float32)))
    steps, step = epochs * len(texts), 0
    for _ in range(epochs):
        for i in rng.permutation(len(texts)):
            lr, step = rate * (1 - step / steps), step + 1
            hidden = bags[i][1] @ table[bags[i][0]] if bags[i] else np.zeros(DIM, np.float32)
            logits = hidden @ out + bias
            p = np.exp(logits - logits.max())
            error = p / p.sum()
            error[labels[i]] -= 1
            if bags[i]:
                table[bags[i][0]] -= lr * np.outer(bags[i][1], out @ error)
                out -= 0.1 * lr * np.outer(hidden, error)
            bias -= 0.01 * lr * error
    return np.append(table @ (out[:, 1] - out[:, 0]), bias[1] - bias[0]).astype(np.float32)


class Scores(dict):
    """Mean feature weight by word."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights, self.bias = weights[:-1].tolist(), float(weights[-1])

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = features(word)
        s = self[word] = sum(map(self.weights.__getitem__, ids)) / len(ids)
        return s

    def score(self, text: str | None) -> float:
        words = pieces(text or "")
        logit = self.bias + (sum(map(self.__getitem__, words)) / len(words) if words else 0.0)
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


_scores: dict[str, Scores] = {}


def held_out(id_column: Column) -> Column:
    """A fifth of all documents, by their ids, from which nothing is learned."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Fit on at most ``sample`` labelled documents (``doc_id``, ``quality``), picked by the hash of their ids.

    Documents that are held out, have no label or text, or are longer than
    ``SAMPLE_CHARS`` are not used.  Without any labelled document every score is 0.5.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    known = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.where(F.length("text") <= SAMPLE_CHARS).select("doc_id", "text").join(F.broadcast(known), "doc_id")

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [f for f in frames if len(f)]
        if not held:
            return
        got = pd.concat(held).sort_values("doc_id")
        yield pd.DataFrame({"weights": [fit(got["text"].tolist(), got["quality"].astype(int).tolist()).tobytes()]})

    found = texts.repartition(1).mapInPandas(learn, "weights binary").first()
    return np.frombuffer(found[0], np.float32) if found else np.zeros(BUCKETS + 1, np.float32)


def quality_scores(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: good quality likelier) of every whole text.

    Null and empty texts get the score of the bias alone.  Repeated rows are
    scored each; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    run = uuid4().hex

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if run not in _scores:
            _scores.clear()
            _scores[run] = Scores(shared.value)
        scores = _scores[run]
        for batch in batches:
            found = pa.array([scores.score(t.as_py()) for t in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "score"])

    rows_in = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows_in.schema["doc_id"].dataType.simpleString()
    return rows_in.mapInArrow(score, f"doc_id {id_type}, score double")


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality scores of all ``documents``, learned from ``labels``."""
    docs = rows.read(spark, folder, "documents")
    weights = train(docs, rows.read(spark, folder, "labels"))
    return quality_scores(docs, weights).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
