"""SimHash groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from lakeworks.llm import simhash


def plain_fingerprint(text, width):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").translate(
        {c: 32 for c in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    """Smallest id reachable for each (id, fingerprint), by comparing all pairs."""
    root = list(range(len(prints)))
    for _ in prints:
        for i, (_, x) in enumerate(prints):
            for j, (_, y) in enumerate(prints):
                if (x ^ y).bit_count() <= max_bits:
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in range(len(root))):
            break
    ids = {r: min((i for (i, _), q in zip(prints, root, strict=True) if q == r and i is not None), default=None)
           for r in root}
    return [ids[r] for r in root]


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.randint(40, 300))
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 3)):  # copies with one word changed
            words[rng.randrange(len(words))] = "changed"
            texts.append("\t".join(words))
    texts += [None, "", " \n", "One", "ONE", "two words", "ÀB c d e", "x " * 5000, "x " * 5001]
    rows = [(i * 7, t, "en") for i, t in enumerate(texts)] + [(None, texts[0], "en"), (0, texts[0], "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(5)
    got = sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()),
                 key=repr)
    prints = [(i, plain_fingerprint(t, 3)) for i, t, _ in rows]
    want = sorted(((i, f, g) for (i, f), g in zip(prints, plain_groups(prints, 3), strict=True)), key=repr)
    assert got == want
    assert len({g for _, _, g in got}) < len(texts) - 10


def test_trie_finds_every_pair():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**64, 20, dtype=np.uint64)
    flips = [x ^ np.uint64(sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 5)))) for x in base.repeat(30)]
    values = np.unique(np.array(flips, np.uint64))
    got = {tuple(sorted(p)) for f in simhash.trie_pairs(values, np.array([0]), np.array([len(values)]), 3) for p in f.T}
    want = {(i, j) for i in range(len(values)) for j in range(i + 1, len(values))
            if int(values[i] ^ values[j]).bit_count() <= 3}
    assert got == want and want


def test_one_large_group_meets_in_bounded_units(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK_ROWS", 10)
    chain = [0]
    for b in range(120):  # each differs from the one before in one or two bits
        chain.append(chain[-1] ^ (1 << (b * 5 % 61)) ^ (1 << (b * 3 % 7)))
    values = sorted(set(chain))
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 3)
    groups = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert set(groups) == set(values) and set(groups.values()) == {min(values)}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
