"""Periodic runs against a search that compares all words at all lags."""

import hashlib
import random

from pyspark.sql import functions as F

from erario.llm.periodic_runs import periodic_runs, run_digests


def all_runs(words):
    """(start, length, period) of every run, by start and then period."""
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        start = 0
        while start < n - q:
            end = start
            while end < n - q and words[end] == words[end + q]:
                end += 1
            if end > start and end + q - start >= max(12, 2 * q):
                found.setdefault((start, end + q - start), q)  # the smallest period comes first
            start = max(end, start + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def made_texts():
    """Texts made up of few different words, most of which repeat a passage."""
    numbers = random.Random(7)
    texts = [None, "", " \t\n", "a " * 11, "a " * 12, "\x0bA a\x0c" * 40, "é b c " * 5 + "\x1c", "x " * 70_000]
    for _ in range(150):
        n, kinds = numbers.choice([5, 13, 40, 200]), numbers.choice([1, 2, 3, 50])
        words = [f"w{numbers.randrange(kinds)}" for _ in range(n)]
        a, p = numbers.randrange(n), numbers.randint(1, n)
        words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
        texts.append(numbers.choice([" ", "\n", " \r\n"]).join(words))
    return texts + texts[8:12]


def test_runs_match_brute_force(spark):
    texts = made_texts()
    rows = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r.found for r in rows.select("doc_id", periodic_runs(F.col("text")).alias("found")).collect()}
    digests = {r.doc_id: r for r in run_digests(rows).collect()}
    assert len(got) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, len(words), 1)] if len(words) == 70_000 else all_runs(words)
        assert [tuple(r) for r in got[i].runs] == runs
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        collapsed = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert got[i].collapsed == collapsed
        d = digests[i]
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert (d.n_runs, d.start, d.length, d.period) == (len(runs), *best)
        assert d.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert d.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert d.collapsed_sha256 == hashlib.sha256(collapsed.encode()).hexdigest()


def test_no_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert run_digests(none).count() == 0
