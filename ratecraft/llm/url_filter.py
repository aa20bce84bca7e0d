"""URL filters: host rules first, then a weighted vocabulary.

The longest rule that fits a URL's host and path decides.  Other URLs are
searched for all terms of a vocabulary at once with an Aho-Corasick automaton,
after their percent signs are decoded.  A term counts where no letter or digit
touches it.  One strict term blocks the URL, and so do several different soft
ones.  The terms below are a start; ``read_terms`` loads a vocabulary from files.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import rows

# Terms that mark adult, gambling and pirated content on their own.
STRICT = ["porn", "xxx", "hentai", "camgirls", "casino", "sportsbook", "warez", "keygen", "torrent"]
# Terms that do so only together.
SOFT = ["adult", "sex", "nude", "escort", "dating", "bet", "poker", "slots", "bonus", "crack", "serial", "free", "download", "pills"]
SOFT_LEAST = 2
# A vocabulary goes to every task, so it must stay small: about 100 MB at this many terms.
MOST_TERMS = 1_000_000
# Hosts with paths, and what becomes of the URLs below them.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def rule_for(by_host: dict[str, list[str]], host: str, path: str) -> str | None:
    """The longest rule for the host or a domain above it whose path begins the URL's."""
    labels = host.split(".")
    domains = (".".join(labels[i:]) for i in range(len(labels)))
    fit = [d + p for d in domains for p in by_host.get(d, ()) if path.startswith(p)]
    return max(fit, key=len, default=None)


def blocked(automaton: ahocorasick.Automaton, url: str, soft_least: int) -> bool:
    url, soft = unquote(url).lower(), set()
    for end, (term, strict) in automaton.iter(url):
        before, after = url[end - len(term) : end - len(term) + 1] if end >= len(term) else "", url[end + 1 : end + 2]
        if before.isalnum() or after.isalnum():
            continue
        soft.add(term)
        if strict or len(soft) >= soft_least:
            return True
    return False


def read_terms(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """Strict and soft terms from the text files at ``path``, with one term a line and a ``!`` before strict ones.

    Case and blanks around a term don't matter; empty lines and repeats are
    skipped, and a term that is listed both ways is strict.  More than
    ``MOST_TERMS`` terms are an error.
    """
    line = F.lower(F.trim("value"))
    term = F.trim(F.regexp_replace(line, "^!", "")).alias("term")
    terms = spark.read.text(path).select(term, line.startswith("!").alias("strict")).where("term != ''")
    found = terms.groupBy("term").agg(F.max("strict").alias("strict")).limit(MOST_TERMS + 1).collect()
    if len(found) > MOST_TERMS:
        raise ValueError(f"more than {MOST_TERMS} terms in {path}")
    return [r.term for r in found if r.strict], [r.term for r in found if not r.strict]


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str] = RULES,
    strict: list[str] = STRICT,
    soft: list[str] = SOFT,
    soft_least: int = SOFT_LEAST,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """``page_id``, ``host``, ``path``, the deciding ``rule`` (or null) and the ``verdict``, allow or block.

    The host lies between the first ``://`` and the next ``/``, ``?`` or ``#``,
    the path from there up to ``?`` or ``#``.  A URL without ``://`` or a null
    has neither, and only the vocabulary judges it; a null is allowed.
    Repeated rows are judged each; an empty table gives an empty result.
    """
    by_host = defaultdict(list)
    for rule in rules:
        host, slash, path = rule.partition("/")
        by_host[host].append(slash + path)
    terms = [(t, False) for t in soft] + [(t, True) for t in strict]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for term, weight in terms:
            automaton.add_word(term, (term, weight))
        automaton.make_automaton()
        for batch in batches:
            ids, urls, hosts, paths = (batch.column(i) for i in range(4))
            found = [rule_for(by_host, h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
            verdicts = [
                rules[r] if r else "block" if blocked(automaton, u, soft_least) else "allow" for r, u in zip(found, urls.to_pylist())
            ]
            yield pa.RecordBatch.from_arrays(
                [ids, hosts, paths, pa.array(found, pa.string()), pa.array(verdicts, pa.string())],
                ["page_id", "host", "path", "rule", "verdict"],
            )

    def part(i: int):
        return F.regexp_extract("url", "://([^/?#]*)([^?#]*)", i)

    urls = pages.select(F.col(id_col).alias("page_id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"))
    host = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = urls.select("page_id", "url", host.alias("host"), part(2).alias("path"))
    id_type = urls.schema["page_id"].dataType.simpleString()
    return split.mapInArrow(judge, f"page_id {id_type}, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of all ``pages``."""
    return judge_urls(rows.read(spark, folder, "pages"))
