"""Corpus operators on small made-up rows, against brute force, exact round trips or held-out accuracy."""

import base64
import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from erario.llm import (bpe, chat, line_dedup, mixing, near_dedup, quality_classifier, quality_rules, top_k, url_filter,
                        warc)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, host string, size int, row string, kept string"
WORDS = [f"w{i}" for i in range(400)]


def docs(spark, texts, sources=None):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", sources[i] if sources else "a", len(t or ""), "h", 1, "r", "k")
                                  for i, t in enumerate(texts)], DOCS)


def test_measures_match_brute_force(spark):
    texts = [None, "", " \t\n", "a b c a b c", "a a a a", "x\n x\nx\n\n", "é#* $|<>\x0bz", " ".join(WORDS * 3), "a b"]
    out = {r.doc_id: r for r in quality_rules.judge_documents(docs(spark, texts), ["doc_id"])
           .select("carried.doc_id", *quality_rules.MEASURES, "kept").collect()}
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {j + k for j in range(len(w) - 2) if windows[tuple(w[j:j + 3])] > 1 for k in range(3)}
        lines = [x for x in (t or "").split("\n") if x.strip(" \t\x0b\x0c\r")]
        assert tuple(out[i][m] for m in quality_rules.MEASURES) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(covered))


def test_failing_host_is_rejected_as_a_whole(spark):
    good = " ".join(WORDS[:60])
    texts = [good if i % 20 == 0 else "short" for i in range(200)] + [good] * 200
    out = quality_rules.judge_documents(docs(spark, texts, ["bad"] * 200 + ["good"] * 200), ["doc_id"])
    assert {r.doc_id for r in out.where("kept").select("carried.doc_id").collect()} == set(range(200, 400))


def test_symbols_and_repeated_lines_fail_documents_and_hosts(spark):
    good = " ".join(WORDS[:60])
    # Made-up junk: long enough and without repeated passages, but full of symbols or of repeated short lines.
    symbols, lines = good.replace(" ", " # ", 10), good + "\nmore" * 5
    texts = [good, symbols, lines, good + "\nmore\nmore"] + [good] * 96 + [symbols] * 95 + [good] * 5
    out = quality_rules.judge_documents(docs(spark, texts, ["fine"] * 100 + ["junk"] * 100), ["doc_id"])
    assert out.where("base_failed").count() == 0
    assert {r.doc_id for r in out.where("kept").select("carried.doc_id").collect()} == {0, *range(3, 100)}


def test_boilerplate_lines_go(spark):
    texts = [f"menu\nown text {i}" for i in range(20)] + [None, "", "copied page"] + ["copied page"] * 30
    out = {r[0]: (r[1], r[2]) for r in line_dedup.drop_boilerplate(docs(spark, texts)).select("row.doc_id", "text", "n_dropped")
           .collect()}
    assert out[3] == ("own text 3", 1) and out[20] == (None, 0) and out[21] == ("", 0) and out[40] == ("copied page", 0)


def test_boilerplate_of_large_and_small_sites(spark):
    texts = [f"own text {i}" + "\nfooter" * (i < 12) + "\nrare" * (i < 9) for i in range(500)]
    small = [f"small {i}" + "\nmenu" * (i < 3) + "\ntwice" * (i < 2) for i in range(4)]
    out = line_dedup.drop_boilerplate(docs(spark, texts + small + ["a\nb", "a\nc"], ["large"] * 500 + ["small"] * 4 + ["two"] * 2))
    got = {r[0]: r[1] for r in out.select("row.doc_id", "text").collect()}
    assert got[0] == "own text 0\nrare" and got[11] == "own text 11"
    assert [got[i] for i in range(500, 506)] == ["small 0\ntwice", "small 1\ntwice", "small 2", "small 3", "a\nb", "a\nc"]


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_brute_force(spark, percent):
    numbers = np.random.default_rng(5)
    base = [list(numbers.choice(WORDS, 120)) for _ in range(4)]
    texts = [None, "", "one two", "One  two", "one two three"]
    for b in base:
        for _ in range(15):
            copy = list(b)
            for place in numbers.integers(0, 120, numbers.integers(0, 4)):
                copy[place] = "changed" + str(numbers.integers(1000))
            texts.append(" ".join(copy))
    sets = [set(map(int, near_dedup.shingles(t, 5))) for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs(spark, texts), percent).collect()}
    assert got == {i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}


def test_pipeline_drops_copies_at_similarity_0_8(spark):
    changed = [*WORDS[:27], "changed", *WORDS[28:54]]
    a, b = (set(map(int, near_dedup.shingles(" ".join(w), 5))) for w in (WORDS[:54], changed))
    assert 0.80 <= len(a & b) / len(a | b) < 0.85
    kept = corpus_pipeline.near_dedup(spark, docs(spark, [" ".join(WORDS[:54]), " ".join(changed), "other"]), "")
    assert {r.doc_id for r in kept.collect()} == {0, 2}


def test_groups_in_several_blocks_keep_their_links():
    hashes = np.random.default_rng(1).integers(0, 2**63, 1005, dtype=np.uint64)
    sets = [np.sort(hashes[k:1000 + k]) for k in range(6)]
    assert len(set(near_dedup.link_components(sets, np.zeros(6, int), 85, 1e-4))) == 1
    assert len(set(near_dedup.link_components(sets, np.array([0, 0, 0, 1, 1, 1]), 85, 1e-4))) == 1


def test_mix_comes_near_its_targets_and_repeats(spark):
    numbers = np.random.default_rng(3)
    texts = [" ".join(["w"] * int(n)) for n in numbers.integers(1, 200, 900)] + [None, ""]
    rows = docs(spark, texts, [["a", "b", None][i % 3] for i in range(902)])
    out = mixing.mix(rows).select("carried.doc_id", "carried.source", "size", "source_size", "target", "copies")
    assert sorted(map(tuple, out.select("doc_id", "copies").collect())) == sorted(map(tuple, out.select("doc_id", "copies").collect()))
    for r in out.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("copies") * F.col("size")).alias("s"),
                                       F.max("copies").alias("c")).collect():
        assert abs(r.s - r.t) <= 0.01 * r.t and r.c <= 3


def test_mix_draws_larger_documents_more_often(spark):
    sizes = [10] * 2000 + [40] * 2000
    out = mixing.mix(docs(spark, [" ".join(["w"] * n) for n in sizes], ["a", "b"] * 2000)).where("carried.source = 'b'")
    small, large = (out.where(F.col("size") == n).agg(F.avg("copies")).first()[0] for n in (10, 40))
    assert small > 0 and large == pytest.approx(4 * small, rel=0.25)


def test_mix_with_one_huge_document(spark):
    texts = [" ".join(["w"] * n) for n in [5000, *[20] * 400, *[20] * 400]]
    rows = docs(spark, texts, ["b", *["b"] * 400, *["a"] * 400])
    for seed in range(3):
        for r in mixing.mix(rows, seed=seed).groupBy("carried.source").agg(
                F.first("target").alias("t"), F.sum(F.col("copies") * F.col("size")).alias("s")).collect():
            assert abs(r.s - r.t) <= 10


def test_targets_stop_at_their_limit(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 500), (None, 490)], "source string, source_size long")
    out = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    assert out["a"] == 30 and out["b"] == pytest.approx(970 * 2 / 3) and out[None] == pytest.approx(970 / 3)


def test_bpe_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [None, "", "It's the ΟΔΟΣ, İstanbul!", "x<|endoftext|>y <|ENDOFTEXT|>", "é \x1c \x85   日本語 🎉", "a" * 5000]
    for r in bpe.encode_texts(docs(spark, texts), path, with_ids=True).select("text", "bpe.*").collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert list(r.ids) == ids and r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


@pytest.mark.parametrize("budget,history", [(2048, 256), (60, 20)])
def test_chat_windows_round_trip(spark, budget, history):
    # Made-up turns, some with control strings in their text or role.
    turns = [(1, 0, "system", "be brief"), *[(1, i, ["user", "assistant"][i % 2 == 0], f"turn {i} </s> \\( " * i) for i in range(1, 9)],
             (2, 0, "assistant", None), (2, 0, "assistant", ""), (3, None, "a\nb", "<s>\\)"), (None, 1, None, "x"), (4, 0, "system", "alone")]
    df = spark.createDataFrame([(*t, "w") for t in turns], "conv_id long, turn long, role string, text string, window string")
    windows = chat.chat_windows(df, budget, history)
    got = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    for conv in {t[0] for t in turns}:
        own = [t for t in turns if t[0] == conv]
        learned = "".join(t[3] or "" for t in own if t[2] == "assistant")
        text = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(own), hashlib.sha256(text.encode()).hexdigest())
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert all(r.formatted.startswith("<s>system\nbe brief</s>") for r in windows.where("conv_id = 1").collect())


def test_equal_turns_fill_their_windows(spark):
    turns = spark.range(400).selectExpr("1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "repeat('w ', 46) as text")
    windows = chat.read_windows(chat.chat_windows(turns)).orderBy("window").collect()
    assert sum(len(w.turns) for w in windows) == 400 and all(len(w.turns) >= 30 for w in windows[:-1])


def test_windows_keep_to_their_budget(spark):
    costs = [int(n) for n in np.random.default_rng(6).integers(1, 90, 300)]
    turns = spark.createDataFrame([(1, i, "user", "w " * n) for i, n in enumerate(costs)], "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(turns, budget=200, history=40).withColumn("pieces", F.size(F.split("formatted", "</s>")) - 1)
    for w in windows.withColumn("n", F.regexp_count("formatted", F.lit("w "))).collect():
        assert w.n + chat.TURN_OVERHEAD * w.pieces <= 200


def test_url_terms_match_brute_force(spark):
    numbers = np.random.default_rng(7)
    made = ["".join(numbers.choice(list("abc"), numbers.integers(2, 7))) for _ in range(3000)]
    table = spark.createDataFrame([(t, i % 3 == 0) for i, t in enumerate(made)] + [(None, True), ("", True)], "term string, strict boolean")
    strict = {t for i, t in enumerate(made) if i % 3 == 0}
    urls = ["http://x.org/" + "".join(numbers.choice(list("aBbc-/.1"), 30)) for _ in range(300)]
    out = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules=(), vocabulary=url_filter.terms_from(table))
    for r in out.collect():
        found = set(re.findall(r"[a-z0-9]+", r.url.lower())) & set(made)
        assert (r.strict_hits, r.soft_hits) == (len(found & strict), len(found - strict))
        assert r.verdict == ("block" if found & strict or len(found - strict) >= 2 else "allow")
    with pytest.raises(ValueError, match="more than 5"):
        url_filter.terms_from(table, 5)


def test_url_rules_and_terms(spark):
    urls = ["https://M.Example.NET/en/1?x", "http://a.net/en/", "http://example.com/de/x", "http://b.org/fr/", "http://b.org/casino",
            "http://free-bets.org/x", "http://freebets.org/casinos", "no scheme", None, "", "http://a.net"]
    out = url_filter.judge_urls(spark.createDataFrame([(u, "old") for u in urls], "url string, verdict string")).collect()
    assert [(r.rule, r.verdict) for r in out] == [
        ("example.net/en/", "allow"), ("net/", "block"), ("example.com/de/", "block"), ("org/fr/", "allow"), (None, "block"),
        (None, "block"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow")]
    assert (out[0].host, out[0].path) == ("m.example.net", "/en/1")


def test_warc_round_trip(spark, scratch):
    rows = [(3, "http://a/ b", "same"), (1, None, "same"), (2, "u", None), (5, "u", ""), (4, "u", "é\r\n\r\nWARC/1.1\r\n"), (None, "u", "same")]
    out = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch).collect()
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in out}
    first = {3: 1, None: 1, 5: 2}
    for i, _, html in rows:
        payload = (html or "").encode()
        assert got[i] == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                          "revisit" if i in first else "response", first.get(i))


def test_warc_work_is_spread_over_archives_and_parts(spark, scratch):
    pages = spark.range(60).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.repeat(F.lit("x"), F.col("id").cast("int")).alias("html"),
                                   F.lit(None).cast("long").alias("refers_to")).repartition(12)
    index = warc.normalise(warc.write_archives(pages, f"{scratch}/a"), f"{scratch}/b")
    assert index.select("path").distinct().count() == 12 and len(index.inputFiles()) >= 10
    read = warc.read_archives(index, part_bytes=500)
    assert read.rdd.getNumPartitions() >= 24
    assert {r.page_id: bytes(r.payload) for r in read.collect()} == {i: b"x" * i for i in range(60)}


def test_damaged_payload_is_an_error():
    record = warc.record_bytes(1, "u", b"payload", None)
    assert warc._parsed(record)[2] == 7
    with pytest.raises(ValueError, match="does not match"):
        warc._parsed(record.replace(b"payload\r\n", b"damaged\r\n"))


def test_top_k_matches_brute_force(spark):
    numbers = np.random.default_rng(2)
    vectors = numbers.normal(size=(300, 10))
    vectors[7] = vectors[8] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [float("nan")] * 10), (951, [None, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(256 * vectors)
    expected = {(q, n + 1, int(j), int(whole[q] @ whole[j])) for q in range(0, 300, 50) for n, j in enumerate(
        [j for j in np.lexsort((np.arange(300), -(whole @ whole[q]))) if j != q][:5])}
    for block_rows in (4096, 7):
        out = top_k.top_k(table, F.col("vec_id") % 50 == 0, block_rows=block_rows)
        assert {tuple(r) for r in out.collect()} == expected


def test_top_k_skips_blocks_below_the_cutoff(spark):
    lists = [(0, 0, b, [float(b), 0.0]) for b in range(50)] + [(0, 1, 7, [3.0])] + [(0, 2, b, [5.0]) for b in range(4)]
    table = spark.createDataFrame(lists, "q_block long, place int, block long, scores array<double>")
    visits = {r.block: dict(zip(r.places, r.cutoffs)) for r in top_k.blocks_to_visit(table, 2).collect()}
    assert visits == {49: {0: 48.0}, 48: {0: 48.0}, 7: {1: float("-inf")}, 0: {2: 5.0}, 1: {2: 5.0}, 2: {2: 5.0}, 3: {2: 5.0}}


def test_classifier_on_held_out_documents(spark):
    numbers = np.random.default_rng(4)
    good = [i % 2 == 0 for i in range(600)]
    texts = [" ".join([*numbers.choice(WORDS, 30), *([] if g else ["$$$ buy"])]) for g in good]
    labels = spark.createDataFrame([(i, g) for i, g in enumerate(good[:400])], "doc_id long, good boolean")
    out = quality_classifier.score_quality(docs(spark, [*texts, None]), labels).where("doc_id >= 400 and doc_id < 600").collect()
    assert sum(r.kept == good[r.doc_id] for r in out) >= 190
    unlabelled = quality_classifier.score_quality(docs(spark, texts[:3]), labels.limit(0)).collect()
    assert all(r.kept and r.score is None for r in unlabelled)


def test_words_of_few_unlabelled_documents_get_a_weight(spark):
    ids = [r.id for r in spark.range(7000).orderBy(F.xxhash64("id"), "id").collect()]
    rare = set(ids[-300:])
    texts = [" ".join([*WORDS[i % 50:i % 50 + 8], *(["rareword"] if i in rare else [])]) for i in range(7000)]
    sources = ["bad" if i in rare or i % 2 else "good" for i in range(7000)]
    rows = docs(spark, [*texts, "rareword", "unseen"], [*sources, "new", "new"])
    labels = spark.createDataFrame([(i, sources[i] == "good") for i in ids[:600]], "doc_id long, good boolean")
    score = {r.doc_id: r.score for r in quality_classifier.score_quality(rows, labels).where("doc_id >= 7000").collect()}
    assert score[7000] < score[7001] - 0.01


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], DOCS)
    assert near_dedup.drop_near_duplicates(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert line_dedup.drop_boilerplate(none).count() == 0
    assert quality_rules.judge_documents(none, none.columns).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(chat.chat_windows(turns)).count() == 0
    assert warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), scratch).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_k.top_k(vectors, F.col("vec_id") % 50 == 0).count() == 0
