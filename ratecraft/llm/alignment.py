"""Aligning the tokens of two tokenizers over the same bytes, by pointer jumping.

Both tokenizers cut a text's bytes into tokens.  Where tokens of both end at the
same byte, a group ends; inside a group every token overlaps another one across
each inner boundary.  To find the groups, every token points to the token that
reaches farthest to the right among those that it overlaps, itself included.
Following the pointers leads to the last token of the group, and doubling them
(each token takes over its successor's pointer) gets there in a logarithmic
number of steps, for thousands of words at once.

Both tokenizers start anew at a blank between words, so a worker aligns each
distinct word once and puts documents together from what it remembers.

Two ids are linked where they share a group.  How many documents hold a link
tells how well the ids fit: a translation table between the vocabularies.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import rows
from ratecraft.llm.encoding import WordIds, byte_level_alphabet, words_of
from ratecraft.session import stash

# Characters of text that are aligned at once; a longer text is aligned alone.
CHARS_AT_ONCE = 1 << 20
# Characters of all words that a worker remembers before it starts anew.
REMEMBERED_CHARS = 3_000_000
# Links whose counts every task gets (24 bytes each); counts of rarer links are joined.
FREQUENT = 1_000_000


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B, where its group ends.

    ``a_ends`` and ``b_ends`` are the ascending end offsets of tokens that cover
    the same bytes.
    """
    ends = np.concatenate([a_ends, b_ends])
    n = len(a_ends)
    # The token of the other side that holds a token's last byte reaches at least as far as the token.
    to_b, to_a = n + np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    successor = np.concatenate([to_b, to_a])
    # Where both end together, the group is complete: A's token is its terminal one.
    closed = ends[successor] == ends
    successor[:n][closed[:n]] = np.flatnonzero(closed[:n])
    while True:
        further = successor[successor]
        if (further == successor).all():
            return ends[successor[:n]], ends[successor[n:]]
        successor = further


def _counts_by_group(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group, in the order of groups, and how often they occur there."""
    keys, times = np.unique((group << 32) | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


def links(a_group: np.ndarray, a: np.ndarray, b_group: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, linked ids (A's in the upper half) and how many pairs of occurrences they have there.

    Equal ids of one group are counted before they meet, so long runs of one character give few links.
    """
    ga, ia, na = _counts_by_group(a_group, a)
    gb, ib, nb = _counts_by_group(b_group, b)
    first, after = np.searchsorted(gb, ga), np.searchsorted(gb, ga, side="right")
    partners = after - first
    left = np.repeat(np.arange(len(ga)), partners)
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + first[left]
    return ga[left], (ia[left] << 32) | ib[right], na[left] * nb[right]


def _firsts(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])


def _expanded(firsts: np.ndarray, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of lists that lie behind each other: the places of all members of the ``picked`` lists, and which list each is from."""
    n = firsts[picked + 1] - firsts[picked]
    source = np.repeat(np.arange(len(picked)), n)
    return np.arange(len(source)) - np.repeat(_firsts(n)[:-1] - firsts[picked], n), source


class Aligner:
    """Both tokenizers, and the groups and links of the words seen so far."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.a = WordIds(byte_level, plain_specials=True, remembered=300_000)
        alphabet = {c: b for b, c in byte_level_alphabet().items()}
        vocabulary = self.a.tokenizer.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("the piece encoder has pieces that reach into the next word")
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)
        ]
        self.sizes = [np.array([len(x) for x in t], np.int64) for t in (self.a_bytes, self.b_bytes)]
        # Each id in writing, with each mark that can follow it.
        self.most_ids = max(len(self.a_bytes), len(self.b_bytes))
        self.marked = [f"{i}{c}" for c in ",|;" for i in range(self.most_ids)]
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.chars = 0
        self.written: list[str] = []
        # Per word: tokens of A and B, groups, pairs of tokens that share a group, and 1 if a tokenizer changes its bytes.
        self.numbers = np.empty((0, 5), np.int64)
        self.firsts, self.pair, self.times = np.zeros(1, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Align words, each with a blank before it."""
        coded = [self.a[w] for w in words], self.b.encode(words)
        a = np.frombuffer(b"".join(coded[0]), "<u4").astype(np.int64)
        b = np.fromiter(chain.from_iterable(coded[1]), np.int64)
        changed = np.zeros(len(words), np.int64)
        data = [(" " + w).encode() for w in words]
        whole, kept = b"".join(data), []
        for ids, table, n in ((a, self.a_bytes, [len(x) // 4 for x in coded[0]]), (b, self.b_bytes, list(map(len, coded[1])))):
            if b"".join(map(table.__getitem__, ids.tolist())) != whole:
                ends = _firsts(np.array(n))
                parts = (b"".join(map(table.__getitem__, ids[i:j].tolist())) for i, j in pairwise(ends.tolist()))
                changed |= np.array([x != y for x, y in zip(parts, data)])
            kept.append(np.repeat(np.arange(len(words)), n))
        a_word, b_word = kept
        if changed.any():
            a, a_word = a[changed[a_word] == 0], a_word[changed[a_word] == 0]
            b, b_word = b[changed[b_word] == 0], b_word[changed[b_word] == 0]

        # The words' bytes lie behind each other, so no group crosses from one to the next.
        a_last, b_last = last_of_group(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]))
        ends, first = np.unique(a_last, return_index=True)
        word = a_word[first]
        a_group, b_group = np.searchsorted(ends, a_last), np.searchsorted(ends, b_last)

        side = np.repeat([0, 1], [len(a), len(b)])
        group = np.concatenate([a_group, b_group])
        order = np.argsort(2 * group + side, kind="stable")
        group, side, ids = group[order], side[order], np.concatenate([a, b])[order]
        # What follows a token: one of its side, one of the other side, or the next group.
        mark = np.where(np.diff(group, append=-1) != 0, 2, np.diff(side, append=0) != 0)
        text = list(map(self.marked.__getitem__, (ids + mark * self.most_ids).tolist()))
        tokens = _firsts(np.bincount(word[group], minlength=len(words))).tolist()
        self.written += ["".join(text[i:j]) for i, j in pairwise(tokens)]

        held, pair, times = links(a_group, a, b_group, b)
        n = [np.bincount(x, minlength=len(words)) for x in (a_word, b_word, word)]
        of_word = word[held]
        pairs = np.bincount(of_word, times, len(words)).astype(np.int64)
        self.numbers = np.concatenate([self.numbers, np.stack([*n, pairs, changed], axis=1)])
        self.firsts = np.concatenate([self.firsts, self.firsts[-1] + np.cumsum(np.bincount(of_word, minlength=len(words)))])
        self.pair, self.times = np.concatenate([self.pair, pair]), np.concatenate([self.times, times])
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        self.chars += sum(map(len, words))

    def align(self, texts: list[str]) -> list[pa.Array]:
        """Columns of ``align`` for some texts."""
        split = [words_of(t) if t else [] for t in texts]
        words = set().union(*split)
        if self.chars > REMEMBERED_CHARS:
            self._forget()
        if new := list(words.difference(self.place)):
            self._learn(new)
        length = np.array(list(map(len, split)), np.int64)
        place = np.fromiter(map(self.place.__getitem__, chain.from_iterable(split)), np.int64, length.sum())
        text = np.repeat(np.arange(len(texts)), length)
        numbers = np.stack([np.bincount(text, self.numbers[place, i], len(texts)) for i in range(5)], axis=1).astype(np.int64)
        changed = numbers[:, 4] > 0
        numbers[changed] = 0
        written = ["" if c else "".join(map(self.written.__getitem__, place[i:j].tolist()))[:-1] for c, (i, j) in zip(changed, pairwise(_firsts(length).tolist()))]

        # Distinct words of each text, then distinct links.
        held, repeats = np.unique((text << 32) | place, return_counts=True)
        text, place = held >> 32, held & 0xFFFFFFFF
        text, place, repeats = (x[~changed[text]] for x in (text, place, repeats))
        at, source = _expanded(self.firsts, place)
        text, pair, times = text[source], self.pair[at], self.times[at] * repeats[source]
        order = np.lexsort((pair, text))
        text, pair, times = text[order], pair[order], times[order]
        new_link = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(pair, prepend=-1) != 0))
        times = np.add.reduceat(times, new_link) if len(new_link) else times
        firsts = pa.array(np.searchsorted(text[new_link], np.arange(len(texts) + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(firsts, pa.array(x)) for x in (pair[new_link], times)]
        return [*(pa.array(numbers[:, i]) for i in range(4)), pa.array(written, pa.string()), *lists]


_aligners: dict[str, Aligner] = {}
COLUMNS = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups": "string", "pairs": "array<long>", "times": "array<long>"}


def align(
    docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of tokens that cover the same bytes, per document.

    Columns: ``doc_id``; ``n_a`` and ``n_b``, the tokens of the byte-level and of
    the piece encoder; ``n_groups``; ``n_links``, the pairs of tokens that share
    a group; ``groups``, the ids in order, written as ``a1,a2|b1;a3|b2,b3``; and
    the distinct ``pairs`` of linked ids (A's in the upper half) with the
    ``times`` that each occurs.  Texts are encoded with a blank before them.
    Special tokens' strings are plain text.  Null and empty texts, and texts
    whose bytes a tokenizer doesn't keep, have no tokens.  Repeated rows are
    aligned each; an empty table gives an empty result.
    """
    with open(byte_level_file, "rb") as f, open(piece_file, "rb") as g:
        shared = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))
    run = uuid4().hex

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if run not in _aligners:
            _aligners.clear()
            _aligners[run] = Aligner(*shared.value)
        for batch in batches:
            sizes = np.cumsum(batch.column("size").to_numpy())
            start = 0
            while start < len(batch):
                before = sizes[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(sizes, before + CHARS_AT_ONCE, side="right")))
                part = batch.slice(start, stop - start)
                columns = _aligners[run].align(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", *COLUMNS])
                start = stop

    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.length(text).cast("long").alias("size"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(compute, ", ".join(f"{c} {t}" for c, t in ({"doc_id": id_type} | COLUMNS).items()))


def link_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``count`` (documents that hold the link) and ``best`` (no other link of its A id is in more)."""
    counts = stash(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count")), "links")
    a = F.shiftright("pair", 32)
    most = counts.groupBy(a.alias("a")).agg(F.max("count").alias("most"))
    return counts.join(most, a == F.col("a")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def link_scores(aligned: DataFrame, counts: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Per ``row`` of a stored alignment (``row``, ``pairs``, ``times``): ``n_best`` (links that are their A id's best) and ``count_sum`` over its links.

    The ``frequent`` most frequent links are looked up where the alignment is
    read, so only rare ones are shuffled, and none of those is held by many documents.
    """
    top = counts.orderBy(F.desc("count"), "pair").limit(frequent).toArrow()
    order = np.argsort(top["pair"].to_numpy())
    table = [top[c].to_numpy()[order] for c in ("pair", "count", "best")]
    shared = aligned.sparkSession.sparkContext.broadcast(table)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, count, best = shared.value
        for batch in batches:
            row = batch.column("pairs").value_parent_indices().to_numpy()
            pair, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            if len(pairs):
                at = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
                known = pairs[at] == pair
                scores = [times * known * count[at], times * known * best[at]]
            else:
                known, scores = np.zeros(len(pair), bool), [times * 0, times * 0]
            sums = [np.zeros(len(batch), np.int64) for _ in scores]
            for total, s in zip(sums, scores):
                np.add.at(total, row, s)
            rare = ~known
            firsts = np.searchsorted(row[rare], np.arange(len(batch) + 1)).astype(np.int32)
            rest = pa.StructArray.from_arrays([pa.array(pair[rare]), pa.array(times[rare])], ["pair", "times"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *map(pa.array, sums), pa.ListArray.from_arrays(pa.array(firsts), rest)],
                ["row", "count_sum", "n_best", "rare"],
            )

    found = stash(
        aligned.select("row", "pairs", "times").mapInArrow(
            look_up, "row long, count_sum long, n_best long, rare array<struct<pair: long, times: long>>"
        ),
        "link-sums",
    )
    rare = found.select("row", F.inline("rare")).join(counts.withColumnRenamed("pair", "p"), F.col("pair") == F.col("p"))
    rare = rare.select("row", (F.col("times") * F.col("count")).alias("count_sum"), (F.col("times") * F.col("best").cast("long")).alias("n_best"))
    both = found.select("row", "count_sum", "n_best").unionByName(rare)
    return both.groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` aligned between a byte-level and a piece encoder, with how well their tokens fit.

    ``groups_sha256`` digests the ids of all groups in order, written as
    ``a1,a2|b1;a3|b2,b3``; it is empty for a text without tokens.
    """
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align(rows.read(spark, folder, "documents"), *files).withColumn("groups", digest)
    # Written once, so the row numbers stay.
    aligned = stash(aligned.select(F.monotonically_increasing_id().alias("row"), "*"), "aligned")
    scores = link_scores(aligned, stash(link_counts(aligned), "link-counts"))
    return aligned.join(scores.withColumnRenamed("row", "r"), F.col("row") == F.col("r")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )
