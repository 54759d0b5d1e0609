"""Periodic runs against a plain search of every period."""

from __future__ import annotations

import random

import numpy as np

from lakeworks.llm import periodic_runs as pr


def plain(words):
    """All runs by their definition, and the kept words."""
    n, runs = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                runs.setdefault((i, j + q), q)
            i = j + 1
    out = sorted((a, q, b - a) for (a, b), q in runs.items())
    gone = {i for a, q, size in out for i in range(a + q, a + size)}
    return [(a, size, q) for a, q, size in out], [w for i, w in enumerate(words) if i not in gone]


def made_texts(rng):
    """Made-up word lists: few words, so runs of many periods touch, overlap and lie in one another."""
    yield from ([], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 1000, list("abab" * 2), list("abababa"), list("aab" * 4 + "a" * 9))
    for _ in range(400):
        letters = "ab" if rng.random() < 0.5 else "abcd"
        words = rng.choices(letters, k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            at, unit = rng.randint(0, len(words)), rng.choices(letters, k=rng.randint(1, 12))
            words[at:at] = (unit * 7)[:rng.randint(3 * len(unit), 7 * len(unit))]
        yield words
    unit = rng.choices("abcdefgh", k=300)
    yield rng.choices("xyz", k=77) + unit * 4 + unit[:9]
    yield (unit[:40] + ["a"] * 9) * 12
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 1500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    yield list(fibonacci[-1])


def test_runs_match_plain_search():
    texts = list(made_texts(random.Random(3)))
    found = pr.describe([[w.encode() for w in t] for t in texts])
    for words, (runs, collapsed) in zip(texts, found, strict=True):
        want, kept = plain(words)
        assert [(r["start"], r["length"], r["period"]) for r in runs] == want, " ".join(words)
        assert collapsed == " ".join(kept)


def test_long_text():
    words = np.tile(np.arange(70_000), 5)[:290_000]
    start, end, period = pr.find_runs(np.append(np.append(7, words), 7), np.array([290_002]))
    assert (start.tolist(), end.tolist(), period.tolist()) == ([1], [290_001], [70_000])


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(pr, "BATCH_WORDS", 20)
    rows = [(1, "no no\nno no\tno  no!"), (2, "\x0bé é é é é é"), (3, None), (3, ""), (None, "a b a b a b a b c"), (2, "\x0bé é é é é é"),
            (5, "x\x85y " * 30), (6, " \n ")]
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in rows], "doc_id long, text string, runs int, collapsed string")
    got = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in pr.periodic_runs(docs).collect()), key=repr)
    assert got == sorted([
        (1, 6, [], "no no no no no no!"), (2, 6, [(0, 6, 1)], "é"), (3, 0, [], ""), (3, 0, [], ""), (None, 9, [(0, 8, 2)], "a b c"),
        (2, 6, [(0, 6, 1)], "é"), (5, 30, [(0, 30, 1)], "x\x85y"), (6, 0, [], "")], key=repr)
    assert pr.periodic_runs(docs.filter("doc_id = 99")).collect() == []
