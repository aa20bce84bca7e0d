"""Token ids in binary files: each document compressed alone, with one dictionary for all.

Most documents are too short to be compressed well by themselves.  So a
Zstandard dictionary is trained once on the serialised ids of some short
documents, and every block is compressed with it.  Files begin with the hash of
their dictionary, which lies beside them.  The index has one row per document
with its file, offset and length, so a single document is read without the rest
of its file.

A folder written here holds ``<hash>.dictionary`` and any number of ``*.ids``
files.  An ``*.ids`` file is ``MAGIC``, the dictionary's hash (32 bytes), and then
one Zstandard frame per document with its ids as little-endian unsigned 32-bit
integers.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.llm import rows
from ratecraft.llm.encoding import WordIds
from ratecraft.llm.warc import TASK_BYTES, grouped_ranges
from ratecraft.session import new_path, stash

MAGIC = b"TOKENS01"
DICTIONARY_BYTES = 64 << 10
# About how many short documents the dictionary is trained on; only sizes depend on it, never ids.
SAMPLE = 4_000
SAMPLE_CHARS = 4_000
LEVEL = 3

_encoders: dict[str, WordIds] = {}
_dictionaries: dict[str, zstandard.ZstdCompressionDict] = {}


def _encoder(key: str, model: bytes) -> WordIds:
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordIds(model)
    return _encoders[key]


def trained(samples: list[bytes]) -> bytes:
    """A dictionary for such samples; too few to learn from are taken as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _write_dictionary(short: DataFrame, n_short: int, folder: str, model: bytes, run: str) -> str:
    """Train on about ``SAMPLE`` of the short documents, picked by their hashes, and write the dictionary; returns its hash."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(run, model)
        data = trained([encoder.of(t) for batch in batches for t in batch.column(0).to_pylist()])
        yield pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["data"])

    picked = short.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(1, n_short // SAMPLE))) == 0)
    found = picked.select("text").repartition(1).mapInArrow(train, "data binary").first()
    data = bytes(found.data) if found else b""
    name = hashlib.sha256(data).hexdigest()
    store, path = FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{name}.dictionary", compression=None) as f:
        f.write(data)
    return name


def _dictionary(folder: str, name: str) -> zstandard.ZstdCompressionDict:
    if name not in _dictionaries:
        store, path = FileSystem.from_uri(folder)
        with store.open_input_stream(f"{path}/{name}.dictionary", compression=None) as f:
            data = f.read()
        if hashlib.sha256(data).hexdigest() != name:
            raise ValueError(f"the dictionary {name} in {folder} is damaged")
        _dictionaries.clear()
        _dictionaries[name] = zstandard.ZstdCompressionDict(data)
    return _dictionaries[name]


def write_tokens(
    docs: DataFrame, tokenizer_file: str, folder: str, end_id: int | None = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode all documents into files under ``folder``, in the order of their ids; returns the index.

    The index has ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``file``, ``offset`` and ``length``.  ``end_id`` follows each
    document (None: nothing does).  Special tokens' strings inside texts become
    those tokens.  Null texts are empty.  Documents without an id come first;
    those that share one are all written, in the order of their texts' hashes.
    An empty table gives an empty index.  A task that runs again writes new
    files, and the index names only those of the attempt that succeeded.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    with open(tokenizer_file, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())
    run = uuid4().hex
    is_short = F.length("text").between(1, SAMPLE_CHARS)
    n_short, size = texts.agg(F.count_if(is_short), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    name = _write_dictionary(texts.where(is_short), n_short, folder, shared.value, run)
    end = b"" if end_id is None else struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(run, shared.value)
        pack = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(folder, name)).compress
        store, path = FileSystem.from_uri(folder)
        file, before, out = f"{uuid4().hex}.ids", 0, None
        for batch in batches:
            if out is None:
                out = store.open_output_stream(f"{path}/{file}", compression=None)
                out.write(MAGIC + bytes.fromhex(name))
            found = []
            for text in batch.column("text"):
                ids = encoder.of(text.as_py()) + end
                block = pack(ids)
                found.append((before, len(ids) // 4, out.tell(), len(block)))
                out.write(block)
                before += len(ids) // 4
            places = [pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 4
            here = [pa.array([v] * len(found), t) for v, t in ((f"{folder}/{file}", pa.string()), (TaskContext.get().partitionId(), pa.int32()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *places, *here], ["doc_id", "before", "n_tokens", "offset", "length", "file", "part"]
            )
        if out:
            out.close()

    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // TASK_BYTES))
    order = [F.col("doc_id"), F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    index = stash(
        sorted_texts.mapInArrow(
            write, f"doc_id {id_type}, before long, n_tokens long, offset long, length long, file string, part int"
        ),
        "token-index",
    )
    # One row per written file.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy(F.col("file").alias("f"), "part").agg(F.sum("n_tokens").alias("n"))
    files = files.select("f", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    return index.join(F.broadcast(files), F.col("file") == F.col("f")).select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "file", "offset", "length"
    )


def read_tokens(index: DataFrame) -> DataFrame:
    """The documents that the rows of ``index`` select: ``doc_id``, ``start`` and ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))
            at = 0
            for group in grouped_ranges(places):
                file, first = group[0][0], group[0][1]
                store, path = FileSystem.from_uri(file)
                with store.open_input_file(path) as f:
                    head = f.read(len(MAGIC) + 32)
                    f.seek(first)
                    data = memoryview(f.read(sum(group[-1][1:]) - first))
                if not head.startswith(MAGIC):
                    raise ValueError(f"{file} is no file of token ids")
                shared = _dictionary(file.rpartition("/")[0], head[len(MAGIC) :].hex())
                unpack = zstandard.ZstdDecompressor(dict_data=shared).decompress
                ids = [unpack(data[o - first : o - first + n]) for _, o, n in group]
                part = batch.slice(at, len(group))
                at += len(group)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("start"), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"]
                )

    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // TASK_BYTES))
    places = index.select("doc_id", "start", "file", "offset", "length").repartitionByRange(tasks, "file", "offset")
    id_type = index.schema["doc_id"].dataType.simpleString()
    return places.sortWithinPartitions("file", "offset").mapInArrow(read, f"doc_id {id_type}, start long, ids binary")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` written as token ids under the shared folder and read back from there.

    One row per document: ``start``, ``n_tokens`` (with the end id) and the
    CRC-32 of its ids.
    """
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = stash(write_tokens(rows.read(spark, folder, "documents"), file, new_path(spark, "tokens")), "token-places")
    return read_tokens(index).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
