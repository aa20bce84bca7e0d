"""Token files, token alignment and ranked search against the libraries and plain Python."""

from __future__ import annotations

import math
import os
import random
import re
import struct
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ratecraft.llm import alignment, encoding, search, token_store, warc
from ratecraft.session import new_path

BYTE_LEVEL, PIECES = (os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
DOCS = "doc_id long, text string"
TEXTS = ["It's  2 words,\n and more…", None, "", "<|endoftext|> a<|endoftext|>", "été 日本語 😀_x", " a \x1c's ", "x" * 5000, "It's  2 words,\n and more…", "-" * 300 + " end"]


def odd_texts(n: int) -> list[str]:
    """Made-up texts that mix words, white space of all kinds and special tokens."""
    rng = random.Random(n)
    parts = ["ab", "the", " ", " ", "  ", "\n", "\t", "\x1c", "'s", "<|endoftext|>", "é", "日", ".", "12"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(n)]


@pytest.mark.parametrize("plain_specials", [False, True])
def test_word_ids_are_those_of_whole_texts(plain_specials):
    with open(BYTE_LEVEL, "rb") as f:
        words = encoding.WordIds(f.read(), plain_specials, remembered=50)
    library = Tokenizer.from_file(BYTE_LEVEL)
    library.encode_special_tokens = plain_specials
    for text in odd_texts(3000):
        ids = library.encode(text, add_special_tokens=False).ids
        assert words.of(text) == struct.pack(f"<{len(ids)}I", *ids), text


def test_token_files_round_trip(spark):
    docs = spark.createDataFrame([(9 - i, t) for i, t in enumerate(TEXTS)], DOCS).withColumn("start", F.lit(7))
    index = token_store.write_tokens(docs, BYTE_LEVEL, new_path(spark, "tokens"))
    library, start = Tokenizer.from_file(BYTE_LEVEL), 0
    got = {r.doc_id: (r.start, bytes(r.ids)) for r in token_store.read_tokens(index).collect()}
    for i, t in reversed(list(enumerate(TEXTS))):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 0]
        assert got.pop(9 - i) == (start, struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)
    assert not got
    one = token_store.read_tokens(index.where("doc_id = 8")).collect()
    assert [bytes(r.ids) for r in one] == [b"\0" * 4]
    twice = docs.union(docs).withColumn("doc_id", F.when(F.col("doc_id") > 3, F.col("doc_id")))
    assert token_store.read_tokens(token_store.write_tokens(twice, BYTE_LEVEL, new_path(spark, "tokens"), None)).count() == 18
    assert token_store.read_tokens(token_store.write_tokens(docs.limit(0), BYTE_LEVEL, new_path(spark, "tokens"))).count() == 0


def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Token groups by walking over both token lists byte by byte."""
    if not text:
        return []
    library, pieces = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    library.encode_special_tokens = True
    byte = {c: b for b, c in encoding.byte_level_alphabet().items()}
    found = library.encode(" " + text, add_special_tokens=False)
    sides = [[(i, len(t)) for i, t in zip(found.ids, found.tokens)], []]
    assert bytes(byte[c] for t in found.tokens for c in t) == (" " + text).encode()
    for i in pieces.encode(text):
        sides[1].append((i, 1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode())))
    ends = []
    for side in sides:
        at, places = 0, []
        for i, n in side:
            at += n
            places.append((i, at))
        ends.append(places)
    common = sorted({e for _, e in ends[0]} & {e for _, e in ends[1]})
    return [tuple([i for i, e in side if a < e <= b] for side in ends) for a, b in zip([0, *common], common)]


@pytest.mark.parametrize("frequent", [0, 5, 1000])
def test_alignment_matches_a_plain_walk(spark, frequent):
    texts = TEXTS + odd_texts(40)
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumns({"pairs": F.lit(1), "groups": F.lit(2)})
    aligned = spark.createDataFrame(alignment.align(docs, BYTE_LEVEL, PIECES).withColumn("row", F.col("doc_id")).collect())
    groups = [plain_groups(t) for t in texts]
    linked = [[(a, b) for ga, gb in g for a in ga for b in gb] for g in groups]
    count = Counter(pair for held in linked for pair in set(held))
    best = Counter()
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    scores = {r.row: r for r in alignment.link_scores(aligned, alignment.link_counts(aligned), frequent).collect()}
    for r in aligned.collect():
        g, held = groups[r.doc_id], linked[r.doc_id]
        assert r.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(held))
        assert scores[r.doc_id].count_sum == sum(count[p] for p in held)
        assert scores[r.doc_id].n_best == sum(count[p] == best[p[0]] for p in held)
    assert alignment.align(docs.limit(0), BYTE_LEVEL, PIECES).count() == 0


@pytest.mark.parametrize("shard", [3, 20_000])
def test_search_matches_a_plain_ranking(spark, monkeypatch, shard):
    monkeypatch.setattr(search, "SHARD_DOCS", shard)
    monkeypatch.setattr(search, "FIRST_READ", 2)
    rng = random.Random(3)
    prose = lambda n: " ".join(f"{rng.choice('AaBbÉ')}{int(rng.expovariate(0.2))}" for _ in range(n))
    texts = [prose(rng.randrange(40)) for _ in range(120)] + [None, "", "-- !"]
    texts += texts[:15]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("score", F.lit(1)).repartition(4)
    queries = [(i, prose(12)) for i in range(6)] + [(6, None), (7, "unheard of"), (None, "a1 b2")]
    found = search.search(docs, spark.createDataFrame(queries, "item_id long, text string"), k=10)

    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = lambda t: [w.translate(lower) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    held = [Counter(words(t)) for t in texts]
    n_docs, total = sum(1 for h in held if h), sum(h.total() for h in held)
    want = set()
    for item, text in queries:
        scored = []
        for i, h in enumerate(held):
            m = 50 + 50 * h.total() * n_docs // total
            score = 0
            for t in set(words(text)) & h.keys():
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in x for x in held) + 1)))
                score += w * (10**9 * h[t] // (1000 * h[t] + 20 * m))
            scored += [(-score, i)] if score else []
        want |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:10], start=1)}
    assert {tuple(r) for r in found.collect()} == want and len(want) > 60
    assert search.search(docs.limit(0), spark.createDataFrame(queries, "item_id long, text string")).count() == 0


def test_archive_index_keeps_very_long_urls(spark):
    url, html = "http://a/" + "é" * 17_000, "y" * 2000
    pages = spark.createDataFrame([(1, url, html), (2, "http://b/", html)], "page_id long, url string, html string")
    revisit = warc.index_archives(warc.archive_pages(pages, new_path(spark, "warc"))).where("record_type = 'revisit'").first()
    assert revisit.refers_to == "<urn:record:2>" and len(revisit.digest) == 45 and len(revisit.url) == 9 + 6 * 17_000


def test_corpus_stages_keep_columns_with_names_of_their_own(spark, tmp_path):
    spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    names = ["row_key", "copy_id", "copy_sha", "mix_source", "mix_epoch", "mix_epochs", "mix_copies", "mix_cut_key"]
    docs = spark.createDataFrame([(i, f"text number {i} is short", "a") for i in range(5)], DOCS + ", source string")
    docs = docs.withColumns({c: F.concat(F.lit(c), "doc_id") for c in names})
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        rows = docs.collect()
        assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in names), name
