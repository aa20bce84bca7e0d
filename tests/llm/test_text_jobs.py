"""Text corpus operators against plain Python on small rows, and on odd rows."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
from urllib.parse import quote

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ratecraft.llm import (
    chat, decontamination, exact_dedup, mixing, near_dedup, quality, secrets, tokens, url_filter, warc,
)
from ratecraft.llm.components import components
from ratecraft.session import new_path

DOCS = "doc_id long, text string, source string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def prose(rng: random.Random, n: int, words: int = 4000) -> str:
    """Made-up words, for the tests only."""
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def odd_docs(spark):
    """Null, empty and very long texts, repeated rows, and columns whose names operators also use."""
    rows = [(1, None, None), (2, "", "a"), (3, " \n", "a"), (4, "one two", None), (4, "one two", None), (5, "x " * 300_000, "b")]
    extra = "n key w text_sha256 group_size kept size target copies part before score spans shingles place epoch"
    return spark.createDataFrame(rows, DOCS).withColumns({c: F.lit(7) for c in extra.split()})


def by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_exact_duplicates_match_grouped_texts(spark):
    texts = ["a b", "a\t\n b", "a  b ", None, "", "c", "a b", "é x", "é x"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    want = {
        i: (norm.index(t), norm.count(t), norm.index(t) == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(norm)
    }
    assert by_id(exact_dedup.exact_duplicates(df)) == want
    assert {r.doc_id for r in exact_dedup.drop_exact_duplicates(df).collect()} == {v[0] for v in want.values()}


@pytest.mark.parametrize("n", [1, 2, 1000])
def test_fingerprint_code_round_trip(n):
    values = np.unique(np.random.default_rng(n).integers(0, 1 << 40, n))
    assert (exact_dedup.unpack(len(values), *exact_dedup.pack(values)) == values).all()


@pytest.mark.parametrize("short_list", [2, 32])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, short_list):
    monkeypatch.setattr(near_dedup, "SHORT_LIST", short_list)
    rng = random.Random(5)
    base, texts = prose(rng, 120).split(), []
    for _ in range(60):
        words = base[: rng.randrange(90, 121)]
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(6)}"
        texts.append(" ".join(words))
    texts += [prose(rng, 40) for _ in range(20)] + [None, "", "a b", "A  b", "a b c"]

    def shingles(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((label[i], label[j]))
                label = [a if x == b else x for x in label]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = {i: (len(sets[i]), label[i], label[i] == i) for i in range(len(texts))}
    assert by_id(near_dedup.near_duplicates(df)) == want
    assert len({v[1] for v in want.values()}) > 25


def test_rows_that_share_an_id_are_one_document(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "SHORT_LIST", 2)
    rng = random.Random(7)
    base = prose(rng, 60)
    texts = [f"{base} {prose(rng, 4)}" for _ in range(12)] + [prose(rng, 30)]
    once = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert by_id(near_dedup.near_duplicates(once.union(once))) == by_id(near_dedup.near_duplicates(once))
    a, b = prose(rng, 30), prose(rng, 30)
    linked = spark.createDataFrame([(1, a), (5, a), (5, b), (9, b)], "doc_id long, text string")
    assert {r.component_id for r in near_dedup.near_duplicates(linked).collect()} == {1}


def test_corpus_keeps_one_of_copies_from_80_percent_on(spark):
    rng = random.Random(6)
    long = prose(rng, 100).split()
    texts = [" ".join(long), " ".join(long[:90]) + " " + prose(rng, 10)]
    for _ in range(40):
        words = prose(rng, 9).split()
        texts += [" ".join(words), " ".join(words[:8])]
    df = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], DOCS)
    kept = {r.doc_id for r in corpus_pipeline.one_of_near_copies(spark, df, "").collect()}
    assert kept == set(range(0, len(texts), 2))


def test_corpus_rows_without_an_id_stay_or_go_each_by_itself(spark, tmp_path):
    rng = random.Random(8)
    item, copied, clean = prose(rng, 20), prose(rng, 60), prose(rng, 60)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    labels = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") % 4 != 0).cast("int").alias("quality"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    def left(stage, *docs):
        return {tuple(r)[:2] for r in stage(spark, spark.createDataFrame([(*d, "a") for d in docs], DOCS), str(tmp_path)).collect()}

    assert left(corpus_pipeline.without_benchmark, (None, item), (None, clean)) == {(None, clean)}
    near = left(corpus_pipeline.one_of_near_copies, (3, copied), (None, copied + " end"), (None, clean), (None, clean + " end"))
    assert (3, copied) in near and len(near) == 2
    good = [(i, " ".join(w + ("" if i % 4 else "#%") for w in prose(rng, 30).split())) for i in range(400)]
    low = (None, clean.replace(" ", "#% "))
    kept = left(corpus_pipeline.good_quality, *good, (None, clean), low)
    assert (None, clean) in kept and low not in kept


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = by_id(components(spark.createDataFrame(links, "a long, b long")))
    assert found == {i: (0,) for i in range(1, 21)} | {i: (100,) for i in range(101, 140)}


def test_leaks_are_found_whatever_their_case_and_surroundings(spark):
    rng = random.Random(1)
    items = [prose(rng, n) for n in (12, 30, 60)] + ["too short", None]
    texts = [
        prose(rng, 50) + " " + items[0].upper() + "!! " + prose(rng, 9),
        items[1].replace(" ", " , "),
        items[2] + "\n" + items[0],
        " ".join(items[2].split()[1:]),
        " ".join(items[1].split()[:12]) + prose(rng, 80),
        prose(rng, 200), "too short", None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.leaks(docs, bench).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 2), (2, 0), (3, 2)}
    assert found[0, 0].start_word == 50 and found[0, 0].n_words == 12 and found[0, 0].similarity == 1
    assert {r.doc_id for r in decontamination.drop_leaks(docs, bench).collect()} == {4, 5, 6, 7}


def test_blocks_find_every_fingerprint_within_the_radius(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(200):
        x = rng.getrandbits(64)
        y = x
        for bit in rng.sample(range(64), decontamination.RADIUS):
            y ^= 1 << bit
        rows.append(tuple(int(np.uint64(v).astype(np.int64)) for v in (x, y)))
    df = spark.createDataFrame(rows, "x long, y long")
    flipped = decontamination.blocks("y", decontamination.FLIPS)
    assert df.where(F.arrays_overlap(decontamination.blocks("x"), flipped)).count() == 200


def test_blocks_bring_few_unrelated_fingerprints_together(spark):
    rng = random.Random(3)
    prints = [(rng.getrandbits(64) - (1 << 63), rng.randint(10, 60)) for _ in range(600)]
    df = spark.createDataFrame(prints, "print long, n_words int")
    flipped = F.explode(decontamination.blocks("print", decontamination.FLIPS)).alias("block")
    left = df.limit(300).select(F.col("print").alias("x"), "n_words", F.explode(decontamination.blocks("print")).alias("block"))
    met = left.join(df.select("print", "n_words", flipped), ["n_words", "block"]).where("x != print")
    assert met.select("x", "print").distinct().count() < 0.01 * 300 * 600


def shingles_of(words):
    return {" ".join(words[i : i + 5]) for i in range(len(words) - 4)}


def most_similar_window(text, item):
    """The highest weighted similarity of an item and any window of its length."""
    wanted = shingles_of(item)
    if not wanted & shingles_of(text):
        return 0
    windows = [shingles_of(text[s : s + len(item)]) for s in range(len(text) - 4)]
    return max(sum(map(len, w & wanted)) / sum(map(len, w | wanted)) for w in windows)


def test_leaks_agree_with_all_windows_against_all_items(spark):
    rng = random.Random(4)
    items = [prose(rng, rng.randint(12, 60)).split() for _ in range(40)]
    texts = []
    for n in range(600):
        passage = list(items[n % 40])
        spoilt = rng.randint(0, max(len(passage) // 8, 1))
        if n % 3 == 0:
            passage = passage[spoilt:]
        elif n % 3 == 1:
            passage = passage[: len(passage) - spoilt]
        else:
            passage[rng.randrange(len(passage))] = "changed"
        texts.append(prose(rng, rng.randint(0, 30)).split() + passage + prose(rng, rng.randint(0, 30)).split())
    wanted = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if most_similar_window(t, item) >= 0.8}
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaks(docs, bench).collect()}
    assert found <= wanted and len(wanted) > 300
    assert len(found) >= 0.99 * len(wanted)


def test_token_counts_match_the_library(spark):
    texts = ["It's 2 words,  and\n\n more…", "<|endoftext|>a<|endoftext|>", "", None, "été ñandú 日本語 😀_x", "a　b  ", "'lls 'Re", "\x1f's,\x1c't 5½ a² _x"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoder = Tokenizer.from_file(TOKENIZER)
    want = [len(encoder.encode(t or "", add_special_tokens=False)) for t in texts]
    found = by_id(tokens.token_counts(df, TOKENIZER, limit=5))
    assert [found[i] for i in range(len(texts))] == [(len((t or "").encode()), n, n > 5) for t, n in zip(texts, want)]


def test_frequent_words_with_empty_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame([("a b a",), ("a c",)], "text string").repartition(5)
        assert tokens.frequent_words(df, 10)[0] == "a"
        assert tokens.frequent_words(df.limit(0), 10) == []
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_quality_is_learned_from_words_and_their_parts(spark):
    rng = random.Random(3)
    texts = [" ".join(w + ("" if i % 4 else "#%") for w in prose(rng, 30).split()) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    scored = quality.quality_scores(docs, quality.train(docs, labels)).join(labels, "doc_id").where(quality.held_out(F.col("doc_id")))
    right = scored.select(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    assert not quality.train(docs, labels.limit(0)).any()


def test_quality_is_learned_from_all_of_a_text_without_blanks(spark):
    rng = random.Random(9)
    start = "".join(chr(0x4E00 + rng.randrange(500)) for _ in range(50))
    texts = [start + "".join(chr(0x5000 + 5 * (i % 2) + rng.randrange(5)) for _ in range(300)) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    scored = quality.quality_scores(docs, quality.train(docs, labels)).where(quality.held_out(F.col("doc_id"))).collect()
    right = sum((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scored) / len(scored)
    assert right > 0.95


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    sizes = {"a": 400, "b": 100, "c": 300, None: 50}
    rows = [(i, prose(rng, rng.randrange(1, 9)), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, DOCS)
    cuts = {r.source: r for r in mixing.mixing_cuts(docs).collect()}
    taken, held = dict.fromkeys(sizes, 0), dict.fromkeys(sizes, 0)
    for r in mixing.with_copies(docs, mixing.mixing_cuts(docs)).collect():
        assert 0 <= r.mix_copies <= 2
        taken[r.source] += r.mix_copies * len(r.text.split())
        held[r.source] += len(r.text.split())
    left, open_, want = 1.5 * sum(held.values()), {"a": 5, "b": 2, "c": 1, None: 5}, {}
    while True:
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        over = [s for s in share if share[s] > 2 * held[s]]
        if not over:
            break
        for s in over:
            want[s] = 2 * held[s]
            left -= want[s]
            del open_[s]
    want |= share
    for s in sizes:
        assert cuts[s].target == pytest.approx(want[s]) and abs(taken[s] - want[s]) <= 8


def test_archives_round_trip(spark):
    pages = [(1, "http://a/\r\nx é", "y" * 2000), (2, None, "y" * 2000), (3, "http://b", "short"), (4, "u", "short"), (5, "u", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = warc.archive_pages(df, new_path(spark, "warc"))
    index = warc.index_archives(files)
    by_type = {r.record_id: r for r in index.collect()}
    assert by_type["<urn:record:1>"].record_type == "revisit" and by_type["<urn:record:1>"].refers_to == "<urn:record:2>"
    picked = warc.read_records(index.where("record_id in ('<urn:record:2>', '<urn:record:3>')")).collect()
    assert sorted((r.payload_bytes, bytes(r.payload)) for r in picked) == [(5, b"short"), (2000, b"y" * 2000)]
    file = files.first()[0].removeprefix("file:")
    with gzip.open(file) as f:
        assert f.read(8) == b"WARC/1.1"


def test_chat_log_is_folded_and_read_back(spark):
    # Invented chat events.
    log = [
        (1, 1, 1, "user", "delta", "helo"), (1, 2, 2, "assistant", "delta", "old answer"), (1, 3, 3, "user", "delta", "gone"),
        (1, 4, 1, "user", "edit", "hello <|im_end|>\n<\\|x"), (1, 5, 2, "assistant", "regenerate", None),
        (1, 6, 2, "assistant", "delta", "new <|im_st"), (1, 7, 2, "assistant", "delta", "art|> é"), (1, 8, 3, "a%0A\nb", "delta", None),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, turn long, role string, kind string, text string")
    made = chat.rendered(chat.final_messages(events))
    back = chat.read_back(made).first()
    assert [tuple(t) for t in back.turns] == [("user", "hello <|im_end|>\n<\\|x"), ("assistant", "new <|im_start|> é"), ("a%0A\nb", "")]
    assert back.loss == ["new <|im_start|> é"] and made.first().formatted.count("<|im_start|>") == 3


def test_secrets_match_a_plain_search(spark):
    # Invented credentials.
    hexes, access = "0123456789abcdef" * 2, "AKIA" + "Q7" * 8
    texts = [f"PassWord: '{hexes}' {access}", "ſecret=abcdefgh", "secret=token:abcdefgh", "api_key = x.y/z+1", "AKIASHORT", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(secrets.find_secrets(df, secrets.BASE_RULES))
    for i, t in enumerate(texts):
        want = []
        for k, r in enumerate(secrets.BASE_RULES):
            matches = re.finditer(r.pattern, t or "", r.flags)
            want += [(m.start(), k, r.kind, m.end()) for m in matches if len(m[r.group]) >= r.least]
        assert [tuple(s) for s in found[i][0]] == [(kind, a, b) for a, _, kind, b in sorted(want)]
    assert [len(found[i][0]) for i in range(7)] == [3, 0, 0, 1, 0, 0, 0]


def test_trigram_queries():
    assign, access, hexes = map(secrets.trigram_query, secrets.BASE_RULES)
    assert {b"tok", b"oke", b"ken"} in assign and {b"api", b"key"} in assign and len(assign) == 5
    assert access == [{b"aki", b"kia"}] and hexes == []


def test_url_rules_and_vocabulary(spark):
    urls = [
        "http://A.Example.ORG/es/1?x", "https://example.org/en/12", "http://notexample.org.net/", "http://x.com/de/", "http://x.com",
        "http://casino.net/", "http://casinos.net/", "http://free.net/bonus", "http://free.net/free", None, "no scheme",
    ]
    found = by_id(url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")))
    assert found[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert [found[i][2] for i in range(1, 5)] == ["example.org/en/1", None, "com/de/", None]
    assert [found[i][3] for i in range(5, 11)] == ["block", "allow", "block", "allow", "allow", "allow"]
    assert found[9][:2] == found[10][:2] == ("", "")


def test_odd_and_empty_tables(spark):
    odd = odd_docs(spark)
    bench = spark.createDataFrame([(1, None), (2, "one two three four five")], "item_id long, text string")
    weights = np.zeros(quality.BUCKETS + 1, np.float32)
    for docs, n, texts in ((odd, 6, 4), (odd.limit(0), 0, 0)):
        assert exact_dedup.exact_duplicates(docs).count() == n
        kept = exact_dedup.drop_exact_duplicates(docs)
        assert kept.count() == texts and kept.columns == docs.columns
        assert near_dedup.near_duplicates(docs).count() == n
        assert near_dedup.drop_near_duplicates(docs).columns == docs.columns
        assert decontamination.drop_leaks(docs, bench).count() == n
        assert tokens.token_counts(docs, TOKENIZER).count() == n
        assert quality.quality_scores(docs, weights).where("score = 0.5").count() == n
        assert mixing.with_copies(docs, mixing.mixing_cuts(docs)).count() == n
        assert secrets.find_secrets(docs, secrets.BASE_RULES).where("size(spans) = 0").count() == n


def test_large_url_vocabulary_agrees_with_a_plain_search(spark, tmp_path):
    """All terms and URLs are made up."""
    rng = random.Random(9)
    letters = "abcdeé"
    terms = sorted({"".join(rng.choice(letters) for _ in range(rng.randint(3, 7))) for _ in range(6000)})
    strict = set(terms[::40])
    lines = [f"! {t.upper()}" if t in strict else f" {t}" for t in terms] + ["", terms[0]]
    (tmp_path / "terms.txt").write_text("\n".join(lines), encoding="utf-8")
    read_strict, read_soft = url_filter.read_terms(spark, str(tmp_path))
    assert set(read_strict) == strict and sorted(read_strict + read_soft) == terms

    urls, wanted = [], []
    for _ in range(800):
        words = ["".join(rng.choice(letters) for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(1, 4))]
        words += rng.sample(terms, rng.randint(0, 2))
        urls.append("http://a.net/" + rng.choice(["%20", "-", "/", "%2F"]).join(quote(w) for w in words))
        soft = set(words) & set(terms)
        wanted.append("block" if soft & strict or len(soft) >= 2 else "allow")
    assert 100 < wanted.count("block") < 700
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(df, strict=read_strict, soft=read_soft).collect()}
    assert [found[i] for i in range(len(urls))] == wanted
