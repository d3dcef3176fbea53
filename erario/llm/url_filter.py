"""URL filter: host and path rules first, then a weighted vocabulary searched with Aho-Corasick.

A URL is blocked by one strict term, or by several different soft terms, standing between characters that
are neither letters nor digits.  One automaton finds all terms in a single pass over the URL, however large the
vocabulary is.  Each URL is judged on its own, so nothing is shuffled.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm.shared import corpus_table, lower_ascii


class UrlRule(NamedTuple):
    """``host`` and its subdomains, for paths that start with ``path``; ``verdict`` is ``allow`` or ``block``."""

    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
#: The vocabulary used unless another is given.
TERMS_FILE = Path(__file__).with_name("url_terms.csv")


class Terms(NamedTuple):
    """One of the ``strict`` terms blocks a URL, and so do several different ``soft`` ones."""

    strict: Sequence[str]
    soft: Sequence[str]


def default_terms() -> Terms:
    with TERMS_FILE.open(newline="") as f:
        rows = list(csv.DictReader(f))
    return Terms([r["term"] for r in rows if r["strict"] == "true"], [r["term"] for r in rows if r["strict"] != "true"])


def terms_from(table: DataFrame, most: int = 1_000_000) -> Terms:
    """The vocabulary in a table ``term, strict`` (boolean; NULL is soft).

    Every task holds the vocabulary, so more than ``most`` different terms are an error.  NULL and empty terms are ignored.
    """
    rows = (table.where("term <> ''").groupBy(F.lower("term").alias("term"))
            .agg(F.coalesce(F.bool_or("strict"), F.lit(False)).alias("strict")).limit(most + 1).collect())
    if len(rows) > most:
        raise ValueError(f"the vocabulary has more than {most} terms")
    return Terms([r.term for r in rows if r.strict], [r.term for r in rows if not r.strict])


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: dict[str, list[UrlRule]], host: str, path: str) -> UrlRule | None:
    """The longest rule that fits; of equally long ones, that with the longer host."""
    labels = host.split(".")
    fitting = (r for i in range(len(labels)) for r in rules.get(".".join(labels[i:]), ()) if path.startswith(r.path))
    return max(fitting, key=lambda r: (len(r.host) + len(r.path), len(r.host)), default=None)


def hits(automaton: ahocorasick.Automaton, url: str) -> tuple[int, int]:
    """Numbers of different strict and soft terms that stand alone in a lower-cased URL."""
    found = {True: set(), False: set()}
    for end, (term, strict) in automaton.iter(url):
        before, after = url[end - len(term):end - len(term) + 1] if end >= len(term) else "", url[end + 1:end + 2]
        if not before.isalnum() and not after.isalnum():
            found[strict].add(term)
    return len(found[True]), len(found[False])


def judge_urls(pages: DataFrame, url: str = "url", rules: Sequence[UrlRule] = RULES,
               vocabulary: Terms | None = None, min_soft: int = 2) -> DataFrame:
    """Add ``host, path, rule, strict_hits, soft_hits, verdict`` to ``pages``, replacing columns of those names.

    The longest fitting rule decides; without one, the vocabulary does (``default_terms`` if none is given).  A NULL URL, or one without ``://``, has an
    empty host and path, and a NULL or empty one is allowed.  Rows are kept as they are, repeated ones too.
    """
    by_host: dict[str, list[UrlRule]] = {}
    for r in rules:
        by_host.setdefault(r.host, []).append(r)
    strict, soft = vocabulary or default_terms()
    terms = {t.lower(): False for t in soft} | {t.lower(): True for t in strict}

    def judge(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for term, is_strict in terms.items():
            automaton.add_word(term, (term, is_strict))
        automaton.make_automaton()
        for urls, hosts, paths in batches:
            out = []
            for u, h, p in zip(urls, hosts, paths, strict=True):
                n_strict, n_soft = hits(automaton, u.lower()) if u and terms else (0, 0)
                r = longest_rule(by_host, h, p)
                verdict = r.verdict if r else "block" if n_strict or n_soft >= min_soft else "allow"
                out.append((r and r.host + r.path, n_strict, n_soft, verdict))
            yield pd.DataFrame(out, columns=["rule", "strict_hits", "soft_hits", "verdict"])

    judged = F.pandas_udf(judge, "rule string, strict_hits int, soft_hits int, verdict string")
    own = ["host", "path", "rule", "strict_hits", "soft_hits", "verdict"]
    rest = [c for c in pages.columns if c.lower() not in own]
    return (pages.select(*[F.col(f"`{c}`") for c in rest], host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
            .withColumn("_judged", judged(F.col(url), F.col("host"), F.col("path")))
            .select(*[F.col(f"`{c}`") for c in rest], "host", "path", "_judged.*"))


def run_url_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(corpus_table(spark, base_dir, "pages")).select(
        "page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits")
