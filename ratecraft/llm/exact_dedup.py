"""Exact duplicates: a compressed exchange of fingerprints, then a comparison of the suspects' texts.

Texts are equal when they are identical after each run of ASCII white space
became one blank.  Partitions send the sorted 40-bit fingerprints of their
documents to the owners of the fingerprint ranges, Golomb-Rice coded (the gap
between neighbours takes about half the bits of a plain value).  A text that
fills a partition is sent once from there, so hot texts cost nothing extra.
Owners answer with a bitmap of the fingerprints that they got more than once.
Only documents marked in it are compared by their bytes; all others are
unique, and their texts never leave the task that reads them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import rows
from ratecraft.session import stash

FINGERPRINT_BITS = 40
# Documents per owner of a fingerprint range: bounds what one task decodes.
OWNED = 1_000_000


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one blank; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), rows.BLANKS, " ")


def pack(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Golomb-Rice code of sorted values: remainder bits, unary quotients, remainders."""
    gaps = np.diff(values, prepend=0)
    k = max(0, int(math.log2(max(1.0, gaps.mean()))))
    ends = np.cumsum((gaps >> k) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, np.uint8)
    unary[ends] = 1
    low = (gaps[:, None] >> np.arange(k)) & 1
    return k, np.packbits(unary).tobytes(), np.packbits(low.astype(np.uint8)).tobytes()


def unpack(n: int, k: int, unary: bytes, low: bytes) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:n]
    high = np.diff(ends, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(low, np.uint8))[: n * k].reshape(n, k).astype(np.int64)
    return np.cumsum((high << k) + (bits << np.arange(k)).sum(axis=1))


def _sender(owners: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def messages() -> pa.RecordBatch:
            values, times = np.unique(np.concatenate(held), return_counts=True)
            out = []
            owner = (values * owners) >> FINGERPRINT_BITS
            for o in np.unique(owner):
                mine = owner == o
                k, unary, low = pack(values[mine])
                out.append((int(o), int(mine.sum()), k, unary, low, np.packbits(times[mine] > 1).tobytes()))
            names = ["owner", "n", "k", "unary", "low", "repeated"]
            return pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in out], schema=pa.schema(
                [("owner", pa.int64()), ("n", pa.int64()), ("k", pa.int64()), ("unary", pa.binary()), ("low", pa.binary()), ("repeated", pa.binary())]
            ))

        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False))
            count += len(batch)
            if count >= OWNED:
                yield messages()
                held, count = [], 0
        if count:
            yield messages()

    return send


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """The fingerprints that came from two senders, or twice from one."""
    values, twice = [], []
    for m in messages.itertuples():
        got = unpack(m.n, m.k, m.unary, m.low)
        values.append(got)
        twice.append(got[np.unpackbits(np.frombuffer(m.repeated, np.uint8))[: m.n] == 1])
    found, times = np.unique(np.concatenate(values), return_counts=True)
    return pd.DataFrame({"h": np.union1d(found[times > 1], np.concatenate(twice))})


def duplicate_bitmap(fingerprints: DataFrame, n: int) -> DataFrame:
    """Bitmap of the values of the long column ``f`` that occur more than once among ``n`` rows."""
    sent = fingerprints.select("f").mapInArrow(
        _sender(max(1, -(-n // OWNED))), "owner long, n long, k long, unary binary, low binary, repeated binary"
    )
    return rows.bitmap(sent.groupBy("owner").applyInPandas(_answer, "h long"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the document that stays for its text.

    Columns: ``doc_id``, ``keep_id`` (the smallest id with this text),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text).
    Null and blank texts count as texts like any other.  A null id stays only
    if all of its group's ids are null.  Repeated rows with one id and one text
    get the same answer; an empty table gives an empty result.  Other columns
    of ``docs`` are not read.
    """
    sha = F.sha2(F.col("norm"), 256)
    texts = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("norm"))
    fingerprint = F.pmod(F.xxhash64("text_sha256"), F.lit(1 << FINGERPRINT_BITS))
    prints = stash(texts.select("doc_id", sha.alias("text_sha256")), "prints")
    repeated = stash(duplicate_bitmap(prints.select(fingerprint.alias("f")), prints.count()), "duplicates")
    suspects = rows.marked(texts.withColumn("text_sha256", sha), repeated, fingerprint, "suspect").where("suspect")
    groups = (
        suspects.groupBy("norm", "text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .drop("norm")
    )
    alone = F.col("group_size").isNull()
    return prints.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each text: that with the smallest id."""
    groups = stash(exact_duplicates(docs, id_col, text_col).where("group_size > 1"), "copies")
    on = [rows.unused(docs, "copy_id"), rows.unused(docs, "copy_sha")]
    keyed = docs.withColumns(dict(zip(on, [F.col(id_col), F.sha2(normalised(F.col(text_col)), 256)])))
    groups = groups.select(F.col("doc_id").alias(on[0]), F.col("text_sha256").alias(on[1]), "kept")
    alone = rows.pick(keyed, groups, on, keep=False)
    stay = rows.pick(keyed, groups.where("kept"), on, keep=True).dropDuplicates(on)
    return alone.unionByName(stay).select(*docs.columns)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates of all ``documents``."""
    return exact_duplicates(rows.read(spark, folder, "documents"))
