"""Removal of repeated passages against a plain comparison of all windows."""

from __future__ import annotations

import hashlib
import random

from lakeworks.llm import repeated_passages as rp


def plain(rows, window):
    first = {}
    for i, t in rows:
        words = (t or "").split()
        for k in range(len(words) - window + 1 if i is not None else 0):
            w = tuple(words[k:k + window])
            first[w] = min(first.get(w, i), i)
    out = []
    for i, t in rows:
        words = (t or "").split()
        gone = [False] * len(words)
        for k in range(len(words) - window + 1 if i is not None else 0):
            if first[tuple(words[k:k + window])] < i:
                gone[k:k + window] = [True] * window
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        out.append((i, len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=repr)


def made_texts(rng, window):
    """Made-up documents that share passages around the window's length, with repeats, short cycles and copies."""
    vocabulary = [f"w{k}é" for k in range(400)]
    passages = [rng.choices(vocabulary, k=window + extra) for extra in (-1, 0, 1, 7, 3 * window)]
    texts = []
    for _ in range(120):
        words = rng.choices(vocabulary, k=rng.randint(0, 3 * window))
        for p in rng.choices(passages, k=rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = p
        texts.append(" ".join(words))
    texts += ["ab " * (5 * window), "ab " * (3 * window), "x y z " * (2 * window), "y z x " * window, "\n".join(passages[4])]
    return texts + texts[3:9] + [None, "", " "]


def test_removal_matches_plain_comparison(spark, monkeypatch):
    monkeypatch.setattr(rp, "SHARD_STRETCHES", 8)
    for window, seed in ((50, 1), (5, 2)):
        texts = made_texts(random.Random(seed), window)
        rows = [(k, t) for k, t in enumerate(texts)] + [(None, texts[0]), (7, texts[7]), (7, texts[8])]
        random.Random(0).shuffle(rows)
        docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_words string").repartition(5)
        got = sorted(((r.doc_id, r._n_words, r._n_removed, r._kept_sha256) for r in rp.remove_repeats(docs, window).collect()), key=repr)
        want = plain(rows, window)
        assert got == want
        assert sum(n for _, _, n, _ in want) > 1000


def test_empty_table(spark):
    assert rp.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
