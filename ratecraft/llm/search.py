"""Ranked lexical search by sequential reads of impact-sorted postings (NRA).

A posting's impact is what its term adds to its document's score.  Documents are
dealt into shards, and in each shard every search term has its postings sorted
by impact.  For one query, the lists of its terms are read from the top, deeper
step by step.  What was read of a document is a lower bound of its score.  Terms
not seen in it yet can add at most the impact that their list has reached, which
gives an upper bound.  Documents whose upper bound is below the k-th best lower
bound are out.  Reading goes on until both bounds agree for all others, so
membership, ties and scores are exact.  Each task carries the k-th best score
from shard to shard, and most later shards are left after the first reads.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.llm import rows
from ratecraft.session import stash

# Postings and documents of one shard at most.
SHARD_POSTINGS = 2_000_000
SHARD_DOCS = 20_000
# Postings read from each list at first; every further step reads GROWTH times as deep.
FIRST_READ = 64
GROWTH = 8
# Characters of all queries that are searched together; more queries go in blocks.
BLOCK_CHARS = 20_000_000

# ASCII characters that part terms become blanks, and A-Z lower case; all other bytes stay.
_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_BYTES).split()


def term_weight(n_docs: int, held_by: int) -> int:
    """The weight of a term that ``held_by`` of ``n_docs`` documents hold."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by + 1)))


def top_documents(
    postings: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int, least: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Documents (below ``n_docs``) that can be among the ``k`` best of one query, with their exact scores.

    ``postings`` holds, for each term of the query, documents and impacts, the
    greatest impact first.  Scores below ``least``, and 0, are left out; of
    documents that tie at the k-th place all are returned.
    """
    depth = FIRST_READ
    while True:
        read = [(docs[:depth], impacts[:depth]) for docs, impacts in postings]
        reached = np.array([impacts[depth] if len(impacts) > depth else 0 for _, impacts in postings], np.int64)
        docs = np.concatenate([d for d, _ in read])
        # Sums of integers below 2**53, which doubles hold exactly.
        lower = np.bincount(docs, np.concatenate([i for _, i in read]), n_docs)
        seen = np.bincount(docs, np.repeat(reached, [len(d) for d, _ in read]), n_docs)
        upper = lower + (reached.sum() - seen)
        bar = max(least, 1, np.partition(lower, n_docs - k)[n_docs - k] if n_docs > k else 0)
        left = np.flatnonzero(upper >= bar)
        if (upper[left] == lower[left]).all():
            return left, lower[left].astype(np.int64)
        depth *= GROWTH


class Best:
    """The k best documents of each query so far; equal scores go by the smaller id, no id last."""

    def __init__(self, k: int):
        self.k = k
        self.found: dict[int, list[tuple]] = {}

    def least(self, query: int) -> int:
        held = self.found.get(query, [])
        return -held[-1][0] if len(held) == self.k else 0

    def add(self, query: int, ids: list, scores: list[int]) -> None:
        new = [(-s, i is None, i) for i, s in zip(ids, scores)]
        self.found[query] = sorted(self.found.get(query, []) + new, key=lambda x: (x[0], x[1], x[2] or 0))[: self.k]


def _term_counts(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Per document its ``n_terms``, and the places ``held`` of its terms in the vocabulary with their ``times``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {t: i for i, t in enumerate(shared.value)}
        for batch in batches:
            n, held, times = [], [], []
            for text in batch.column("text"):
                found = terms(text.as_py())
                known = Counter(map(place.get, found))
                known.pop(None, None)
                n.append(len(found))
                held.append(list(known.keys()))
                times.append(list(known.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                ["doc_id", "n_terms", "held", "times"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(count, f"doc_id {id_type}, n_terms long, held array<int>, times array<long>")


def _search_block(queries: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """For each of ``queries`` (``item_id``, ``texts``), the ``k`` best documents of every task."""
    spark = texts.sparkSession
    asked = [(r.item_id, sorted({t for text in r.texts for t in terms(text)})) for r in queries.collect()]
    vocabulary = sorted({t for _, words in asked for t in words})
    place = {t: i for i, t in enumerate(vocabulary)}
    counted = stash(_term_counts(texts, vocabulary), "term-counts")

    total = counted.agg(F.count_if(F.col("n_terms") > 0).alias("docs"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    held_by = dict(counted.select(F.explode("held").alias("t")).groupBy("t").count().collect())
    weights = np.array([term_weight(total.docs, held_by.get(i, 0)) for i in range(len(vocabulary))], np.int64)
    wanted = [np.array([place[t] for t in words], np.int64) for _, words in asked]
    shared = spark.sparkContext.broadcast((weights, wanted))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, queries = shared.value
        best = Best(k)

        def search_shard(parts: list[pa.RecordBatch]) -> None:
            shard = pa.Table.from_batches(parts).combine_chunks()
            held, times = (shard.column(c).combine_chunks() for c in ("held", "times"))
            doc, term, tf = held.value_parent_indices().to_numpy(), held.flatten().to_numpy(), times.flatten().to_numpy()
            length = 50 + (50 * shard.column("n_terms").to_numpy() * total.docs) // max(1, total.terms)
            impact = weight[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * length[doc]))
            order = np.lexsort((-impact, term))
            doc, term, impact = doc[order], term[order], impact[order]
            starts = np.searchsorted(term, np.arange(len(weight) + 1))
            ids = shard.column("doc_id")
            for q, words in enumerate(queries):
                lists = [(doc[a:b], impact[a:b]) for a, b in zip(starts[words], starts[words + 1]) if a < b]
                if lists:
                    found, scores = top_documents(lists, len(ids), k, best.least(q))
                    if len(found):
                        best.add(q, ids.take(pa.array(found)).to_pylist(), scores.tolist())

        parts, postings, docs, id_kind = [], 0, 0, None
        for batch in batches:
            id_kind = batch.schema.field("doc_id").type
            parts.append(batch)
            postings, docs = postings + len(batch.column("held").flatten()), docs + len(batch)
            if postings >= SHARD_POSTINGS or docs >= SHARD_DOCS:
                search_shard(parts)
                parts, postings, docs = [], 0, 0
        if docs:
            search_shard(parts)
        for q, found in best.found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([q] * len(found), pa.int32()), pa.array([x[2] for x in found], id_kind), pa.array([-x[0] for x in found], pa.int64())],
                ["query", "doc_id", "score"],
            )

    id_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((texts, "doc_id"), (queries, "item_id")))
    found = counted.where(F.size("held") > 0).mapInArrow(search, f"query int, doc_id {id_type}, score long")
    names = spark.createDataFrame([(q, item) for q, (item, _) in enumerate(asked)], f"q int, item_id {item_type}")
    return found.join(F.broadcast(names), F.col("query") == F.col("q")).select("item_id", "doc_id", "score")


def search(
    docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The ``k`` documents that score highest for each query: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``queries`` has ``item_id`` and ``text``; rows that share an id are one
    query.  Its distinct terms count once each.  Rare terms weigh more, repeats
    in a document count less and less, and long documents need more of them.
    Scores are integers above 0, and equal ones go by the smaller ``doc_id``.
    Null texts have no terms.  Rows of ``docs`` that share an id are ranked
    each; one without an id comes after its equals.  Without documents or
    queries the result is empty.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    asked = queries.where("text is not null").groupBy("item_id").agg(F.collect_set("text").alias("texts"))
    chars = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // BLOCK_CHARS))
    found = None
    for b in range(blocks):
        part = _search_block(asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), texts, k)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """For each item of ``benchmark``, the 50 of all ``documents`` that score highest."""
    return search(rows.read(spark, folder, "documents"), rows.read(spark, folder, "benchmark"))
