"""Near-duplicate groups against all pairs of fingerprints."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from dailyvitals.llm import simhash
from dailyvitals.llm.components import connected_components


def plain_fingerprint(text, size=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    ones = Counter(bit for s in shingles for bit in range(64) if xxhash.xxh64_intdigest(s, 42) >> bit & 1)
    return sum(1 << bit for bit in range(64) if 2 * ones[bit] > len(shingles))


def groups(prints, max_bits):
    """Component of every key by comparing all pairs; named by the least key."""
    label = {k: k for k in prints}
    def root(k):
        while label[k] != k:
            k = label[k]
        return k
    keys = sorted(prints)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= max_bits:
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {k: root(k) for k in keys}


def test_golay_tables_cover_all_neighbours():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 2000)
    near = simhash.near_codewords(words)
    for bit in range(23):
        other = simhash.near_codewords(words ^ (1 << bit))
        assert (near[:, :1] == other).any(axis=1).all()


def test_documents_against_all_pairs(spark):
    random.seed(5)
    words = [f"w{i}" for i in range(50)]
    texts = [" ".join(random.choices(words, k=random.choice([1, 2, 3, 30, 80]))) for _ in range(150)]
    for text in texts[:60]:
        parts = text.split()
        parts[random.randrange(len(parts))] = "Changed"
        texts += [" ".join(parts), text.upper()]
    texts += [None, "", " \t\n", "one word ÉTÉ", "one word été", "long " * 70000]
    frame = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    got = simhash.near_duplicates(frame).collect()
    prints = {i: plain_fingerprint(t or "") for i, t in enumerate(texts)}
    want = groups(prints, 3)
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        i: (f"{prints[i]:016x}", want[i]) for i in prints}


@pytest.mark.parametrize("block", [4096, 16])
def test_links_among_dense_fingerprints(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "HOME_BLOCK", block)
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 500)
    rng = random.Random(2)
    prints = set()
    for centre in (rng.getrandbits(64) for _ in range(12)):
        for _ in range(40):
            value = centre
            for bit in rng.sample(range(64), rng.randint(0, 6)):
                value ^= 1 << bit
            prints.add(value - (1 << 64) if value >> 63 else value)
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    linked = connected_components(simhash.fingerprint_links(frame))
    got = {r["node"]: r["component"] for r in linked.collect()}
    want = groups({p: p & (1 << 64) - 1 for p in prints}, 3)
    assert {p: got.get(p, p) for p in prints} == want


def test_long_chain_and_odd_links(spark):
    rows = [(i, i + 1) for i in range(200)] + [(5, 5), (None, 3), (900, 901), (901, 900), (0, 1)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(201)}, 900: 900, 901: 900}


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty).count() == 0
