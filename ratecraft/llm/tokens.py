"""Token counts of texts by a table of pre-token lengths.

A byte-pair encoder first splits a text into pre-tokens (words with their
leading blank, numbers, punctuation, white space) and encodes each on its own,
so a text has as many tokens as its pre-tokens have together.  The lengths of
the corpus's frequent words are looked up in a table that every task gets; a
worker encodes any other pre-token once and remembers it.  No pre-token is
ever shuffled.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratecraft.llm import rows

# The byte-level encoder's split: contractions, then letters, numbers and other
# characters with one leading blank, then white space.
PRE_TOKENS = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
FREQUENT = 10_000
# Pre-tokens that a worker remembers before it starts anew.
REMEMBERED = 1_000_000


class Lengths(dict):
    """Tokens by pre-token; what is missing is encoded and kept."""

    def __init__(self, model: bytes, known: dict[str, int]):
        self.known = known
        self.tokenizer = Tokenizer.from_buffer(model)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, self.specials)) or "(?!)")
        super().__init__(known)

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
            self.update(self.known)
        n = self[piece] = len(self.tokenizer.encode(piece, add_special_tokens=False))
        return n

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special token's string in it is one token."""
        if any(s in text for s in self.specials):
            return len(self.special.findall(text)) + sum(self.count(x) for x in self.special.split(text))
        return sum(map(self.__getitem__, PRE_TOKENS.findall(text)))


_lengths: dict[str, Lengths] = {}


def _common_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``FREQUENT`` most frequent words of a partition with their counts.

    Words that are rare so far are forgotten when too many are held, so a count
    may be too low.
    """
    held: Counter[str] = Counter()
    for batch in batches:
        found = pc.value_counts(pc.list_flatten(pc.split_pattern_regex(batch.column(0), r"[^\p{L}]+")))
        held.update(dict(zip(found.field(0).to_pylist(), found.field(1).to_pylist())))
        if len(held) > REMEMBERED:
            held = Counter(dict(held.most_common(10 * FREQUENT)))
    held.pop("", None)
    top = held.most_common(FREQUENT)
    yield pa.RecordBatch.from_arrays(
        [pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["word", "n"]
    )


def frequent_words(texts: DataFrame, k: int = FREQUENT) -> list[str]:
    """About the ``k`` most frequent words of the column ``text``.

    Partitions send only their own most frequent words, whose counts are added
    up.  A word that is missed costs time, not correctness: workers encode it.
    """
    counts = texts.select("text").mapInArrow(_common_words, "word string, n long")
    top = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(k)
    return [r.word for r in top.collect()]


def token_counts(
    docs: DataFrame, tokenizer_file: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Tokens are those of the ``tokenizers`` library for the byte-level BPE in
    ``tokenizer_file``, without begin or end tokens.  Null texts count as
    empty and have no tokens; repeated rows are counted each; an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    with open(tokenizer_file, "rb") as f:
        model = f.read()
    words = [" " + w for w in frequent_words(texts)]
    encoder = Tokenizer.from_buffer(model)
    table = {w: len(e) for w, e in zip(words, encoder.encode_batch(words, add_special_tokens=False))}
    shared = spark.sparkContext.broadcast((model, table))
    run = uuid4().hex

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if run not in _lengths:
            _lengths.clear()
            _lengths[run] = Lengths(*shared.value)
        lengths = _lengths[run]
        for batch in batches:
            n = [lengths.count(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    sized = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    counted = sized.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all ``documents`` by the 50k byte-level encoder in ``TOKENIZER_DIR``."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(rows.read(spark, folder, "documents"), file)
