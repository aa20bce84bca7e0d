"""Secrets in texts: regular expressions behind a trigram index.

From each rule's expression follow the trigrams that a match must hold, as
alternatives of sets.  Every batch of documents gets an inverted index of these
trigrams; intersecting its postings gives the documents that a rule can match,
and only those are searched.  A rule without mandatory trigrams searches all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from re import _constants as op
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import rows


class Rule(NamedTuple):
    """A kind of secret: its expression, and the least length of a group for a match to count."""

    kind: str
    pattern: str
    flags: int = 0
    group: int = 0
    least: int = 0


# Values given to names of secrets, access key ids and long hex strings.
BASE_RULES = [
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
]
# Published formats of tokens and keys that name no variable.
FORMAT_RULES = [
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
]
GAP = "\n"
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_CHUNK = 1 << 20


def _literals(tree) -> list[str]:
    """The texts that a match can have, with GAP for what varies."""
    found = [""]
    for kind, arg in tree:
        if kind is op.LITERAL:
            parts = [chr(arg)]
        elif kind is op.SUBPATTERN:
            parts = _literals(arg[3])
        elif kind is op.BRANCH:
            parts = [t for branch in arg[1] for t in _literals(branch)]
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and arg[0]:
            parts = [t + GAP for t in _literals(arg[2])]
        else:
            parts = [GAP]
        found = [a + b for a in found for b in parts]
    return found


def trigram_query(rule: Rule) -> list[frozenset[bytes]]:
    """Alternatives: every match of the rule holds all trigrams (in lower case) of one of them.

    Empty if a match may hold none, so that all texts must be searched.
    """
    query = []
    for text in _literals(_parser.parse(rule.pattern, rule.flags)):
        runs = [_FOLD[np.frombuffer(x.encode(), np.uint8)].tobytes() for x in text.split(GAP)]
        query.append(frozenset(x[i : i + 3] for x in runs for i in range(len(x) - 2)))
    return query if all(query) else []


def postings(texts: pa.Array, trigrams: list[bytes]) -> dict[bytes, np.ndarray]:
    """For each trigram, which of the texts hold it, in either case of ASCII letters."""
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    place = np.zeros(1 << 24, np.uint8)
    for i, t in enumerate(trigrams, 1):
        place[int.from_bytes(t, "big")] = i
    found = np.zeros((len(trigrams) + 1, len(texts)), bool)
    for at in range(int(ends[0]), int(ends[-1]), _CHUNK):
        x = _FOLD[data[at : min(at + _CHUNK + 2, int(ends[-1]))]].astype(np.int32)
        which = place[x[:-2] << 16 | x[1:-1] << 8 | x[2:]]
        hits = np.flatnonzero(which)
        doc = np.searchsorted(ends, at + hits, "right") - 1
        whole = at + hits + 2 < ends[doc + 1]
        found[which[hits[whole]], doc[whole]] = True
    return dict(zip(trigrams, found[1:]))


def _matches(rule: Rule, pattern: re.Pattern, text: str) -> list[tuple[int, int, str]]:
    found = pattern.finditer(text)
    return [(m.start(), m.end(), rule.kind) for m in found if m.end(rule.group) - m.start(rule.group) >= rule.least]


def find_secrets(docs: DataFrame, rules: list[Rule], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``start``, ``end`` in code points) of every whole text.

    A kind's matches are leftmost and don't overlap; spans are ordered by
    start, then by the order of ``rules``.  Null and empty texts have none;
    repeated rows are searched each; an empty table gives an empty result.
    """
    queries = [trigram_query(r) for r in rules]
    trigrams = sorted({t for q in queries for alternative in q for t in alternative})
    order = {r.kind: i for i, r in enumerate(rules)}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [re.compile(r.pattern, r.flags) for r in rules]
        for batch in batches:
            texts = batch.column(1)
            index = postings(texts, trigrams)
            spans = [[] for _ in range(len(batch))]
            for rule, pattern, query in zip(rules, patterns, queries):
                can = np.any([np.all([index[t] for t in a], axis=0) for a in query], axis=0) if query else np.ones(len(batch), bool)
                for i in np.flatnonzero(can).tolist():
                    spans[i] += _matches(rule, pattern, texts[i].as_py())
            out = [[{"kind": k, "start": a, "end": b} for a, b, k in sorted(s, key=lambda x: (x[0], order[x[2]]))] for s in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, kind)], ["doc_id", "spans"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(search, f"doc_id {id_type}, spans array<struct<kind: string, start: long, end: long>>")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all ``documents``: counts and spans of the base kinds, and all spans."""
    found = find_secrets(rows.read(spark, folder, "documents"), BASE_RULES + FORMAT_RULES)

    def joined(spans):
        parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(parts, ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    kinds = [r.kind for r in BASE_RULES]
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id", *map(count, kinds), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )
