"""The set join against a comparison of all pairs."""

import numpy as np
import pytest

from erario.llm import shingle_sets, similar_sets
from erario.llm.shingle_sets import shingles

SCHEMA = "doc_id long, text string, node string, `group` int"


def components(texts, percent):
    sets = [set(map(int, shingles(t, 3))) for t in texts]
    out = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((out[i], out[j]))
                out = [low if c == high else c for c in out]
    return {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, out, strict=True))}


def made_texts(numbers):
    """Texts made up of numbered words: near copies with a few changed words, and texts that share a passage."""
    passage = [f"p{i}" for i in range(60)]
    texts = [None, "", " \n", "one two", "One  two", "one two three", "a " * 30_000, "a " * 30_000 + "b"]
    for n in (9, 12, 18, 25, 60, 300, 2000):
        for _ in range(3):
            base = list(map(str, numbers.integers(0, 10**6, n)))
            texts.append(" ".join(base[:n // 2] + passage + base[n // 2:]))
            for _ in range(12):
                copy = list(base)
                for place in numbers.integers(0, n, numbers.integers(0, max(2, n // 40))):
                    copy[place:place + numbers.integers(0, 2)] = ["changed" + str(numbers.integers(1000))]
                texts.append(" ".join(copy))
    return [*texts, *texts[20:30]]


@pytest.mark.parametrize("percent,limits", [(90, None), (75, None), (90, (4000, 900))])
def test_components_match_brute_force(spark, monkeypatch, percent, limits):
    if limits:  # groups in several blocks
        monkeypatch.setattr(similar_sets, "BLOCK_BYTES", limits[0])
        monkeypatch.setattr(similar_sets, "BLOCK_SHINGLES", limits[1])
    texts = made_texts(np.random.default_rng(percent))
    rows = spark.createDataFrame([(i, t, "n", 1) for i, t in enumerate(texts)], SCHEMA)
    out = similar_sets.similar_sets(rows, percent).collect()
    assert len(out) == len(texts) and {r.doc_id: (r.n_shingles, r.component_id) for r in out} == components(texts, percent)


def test_sets_of_all_sizes_may_share_a_bucket(spark, monkeypatch):
    """Keys of two size bands can be equal by chance; here one key is the same for all sets."""
    keys = similar_sets.group_keys
    monkeypatch.setattr(similar_sets, "group_keys", lambda hashes, band, percent: np.r_[keys(hashes, band, percent), 7])
    texts = made_texts(np.random.default_rng(5))
    rows = spark.createDataFrame([(i, t, "n", 1) for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_sets(rows).collect()} == components(texts, 90)


def test_keys_of_two_bands_differ():
    """Two shingles that are alone in group 9 of one band and in group 8 of the next."""
    bands = similar_sets.size_bands(90)
    first, second = (m + 1 + -(-m // 4) for m in (10 * (int(bands[b + 1]) - 1) // 90 for b in (15, 16)))
    both = next(h for h in range(9, 10**6, first) if h % second == 8)
    pair = np.array([both, both + first * second], np.uint64)
    keys = [set(similar_sets.group_keys(pair, b, 90).tolist()) for b in (15, 16)]
    assert all(keys) and not keys[0] & keys[1]


def test_similar_sets_share_a_key():
    numbers = np.random.default_rng(1)
    for _ in range(3000):
        percent, n = int(numbers.choice([75, 80, 90, 95])), int(numbers.integers(5, 150))
        a = np.unique(numbers.integers(0, 2**63, n, dtype=np.uint64))
        shared = numbers.permutation(a)[int(numbers.integers(0, n // 8 + 1)):]
        b = np.unique(np.r_[shared, numbers.integers(0, 2**63, numbers.integers(0, n // 8 + 1), dtype=np.uint64)])
        if 100 * len(shared) >= percent * (len(a) + len(b) - len(shared)) and len(shared) < max(len(a), len(b)):
            bands = similar_sets.size_bands(percent)
            band = int(np.searchsorted(bands, max(len(a), len(b)), side="right")) - 1
            keys = [set(similar_sets.group_keys(x, band, percent).tolist()) for x in (a, b)]
            assert keys[0] & keys[1]


def test_tree_join_finds_what_all_pairs_find():
    numbers = np.random.default_rng(2)
    sets = []
    for _ in range(60):
        base = numbers.integers(0, 2**63, 120, dtype=np.uint64)
        sets += [np.unique(np.r_[base[k:], numbers.integers(0, 2**63, k, dtype=np.uint64)]) for k in numbers.integers(0, 12, 9)]
    found = similar_sets.link_sets(sets, np.zeros(len(sets), int), 90)
    whole = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if 100 * both >= 90 * (len(sets[i]) + len(sets[j]) - both):
                whole = [whole[j] if c == whole[i] else c for c in whole]
    assert len(set(zip(found.tolist(), whole))) == len(set(whole)) == len(set(found.tolist()))


def test_no_documents(spark):
    assert similar_sets.similar_sets(spark.createDataFrame([], SCHEMA)).count() == 0


def test_copies_send_each_link_once(spark):
    """Rows that repeat a node lead to the same groups as one row each."""
    rows = [(3, [1, 2, 5]), (4, [2, 7]), (9, [7]), (10, [8]), (11, None), (12, [])]
    for copies in (1, 50):
        members = spark.createDataFrame(rows * copies, "node long, keys array<long>").repartition(3)
        groups = {r.node: r.group for r in shingle_sets.bucket_groups(members).collect()}
        assert groups == {3: 3, 4: 3, 9: 3}
