"""Digests of texts against a plain version, and their likeness for edited texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from lakeworks.llm import text_fingerprints as tf


def plain_level(window):
    shares = sum(round(c * math.log2(c) * 65536) for c in Counter(window).values())
    return (6 * 64 * 65536 - shares) * 1000 // (6 * 64 * 65536)


def plain_places(text, ranks):
    text = text.ljust(64, b"\0")
    order = [(int(ranks[plain_level(text[k:k + 64])]), k) for k in range(len(text) - 63)]
    times = Counter(min(order[k:k + 64])[1] for k in range(len(order) - 63))
    return sorted(k for k, n in times.items() if n >= 16) or [min(order)[1]]


def made_text(rng, size):
    """Made-up prose, with lines of one repeated letter."""
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 9))) for _ in range(size // 5)]
    return " ".join(words + ["=" * rng.randint(0, 200)] + words[:20])[:size]


@pytest.fixture(scope="module")
def ranks():
    return np.random.default_rng(1).permutation(tf.LEVELS + 1)


def test_features_match_plain_version(ranks):
    rng = random.Random(2)
    texts = [made_text(rng, n).encode() for n in (1, 5, 63, 64, 65, 127, 128, 129, 700, 3000)] + [b"a" * 500, b"ab" * 300, "é🙂".encode() * 90]
    data, firsts, ends = tf.joined(texts)
    places = tf.chosen_features(data, firsts, ends, ranks)
    for text, a, b in zip(texts, firsts, ends, strict=True):
        assert [p - a for p in places if a <= p < b] == plain_places(text, ranks)
    alone = [tf.digests([t], ranks)[0] for t in texts]
    assert tf.digests([b"", *texts, b""], ranks) == [b"", *alone, b""]


def test_likeness(ranks):
    rng = random.Random(4)
    one, two = made_text(rng, 60_000), made_text(rng, 60_000)
    a, b, half, part = tf.digests([t.encode() for t in (one, two, one[:30_000] + two[:30_000], one[20_000:30_000])], ranks)
    assert tf.likeness_of(a, a) == 1 and tf.likeness_of(a, b"") == 0 and tf.likeness_of(b"", b"") == 1
    assert tf.likeness_of(a, b) < 0.1 and 0.4 < tf.likeness_of(a, half) < 0.65 and tf.likeness_of(a, part) > 0.4
    for x, y in ((a, b), (a, half), (part, a)):
        assert tf.likeness_of(x, y) == tf.likeness_of(y, x)


def test_documents(spark):
    rng = random.Random(5)
    texts = [made_text(rng, n) for n in (40, 400, 4000)] + [None, "", "é", "x" * 70]
    docs = spark.createDataFrame([(t, "clash") for t in texts + texts[:3]], "text string, fingerprint string").repartition(3)
    ranks = tf.rarity_ranks(docs)
    windows = Counter()
    for t in texts + texts[:3]:
        data = (t or "").encode()
        padded = data.ljust(64, b"\0") if data else b""
        windows.update(plain_level(padded[k:k + 64]) for k in range(len(padded) - 63))
    order = sorted(range(tf.LEVELS + 1), key=lambda v: (v < tf.LEAST_LEVEL, windows[v], v))
    assert np.argsort(ranks).tolist() == order
    found = docs.withColumn("fingerprint", tf.fingerprint(ranks)("text"))
    got = {r.text: bytes(r.fingerprint) for r in found.collect()}
    assert got == dict(zip(texts, tf.digests([(t or "").encode() for t in texts], ranks), strict=True))
    assert {r[0] for r in found.select(tf.likeness("fingerprint", "fingerprint")).collect()} == {1.0}
    assert sorted(tf.rarity_ranks(docs.filter("text = 'no'")).tolist()) == list(range(tf.LEVELS + 1))
