"""The mix: targets by plain water-filling, exact amounts, even schedule, reruns."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from lakeworks.llm import mixing


def plain_targets(sizes, weights, share, most):
    """Targets by sharing the excess again until none is left."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while left > 1e-6 and free:
        total, rest = sum(weight[s] for s in free), 0.0
        for s in list(free):
            target[s] += left * weight[s] / total
            if target[s] >= most * sizes[s]:
                rest += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                free.discard(s)
        left = rest
    return target


def made_documents():
    rng = random.Random(3)
    names = ["a", "b", "ü", "src10", "src2", None, "tiny"]
    rows = [(i, " \n".join(["wörd"] * rng.choice([0, 1, 30, 900, 2500])), rng.choices(names, [40, 9, 6, 5, 5, 5, 0])[0], "x")
            for i in range(600)]
    return [*rows, (600, None, "a", "x"), (601, "one two", "tiny", "x"), rows[4], (None, "three word text", "b", "x")]


def test_mix(spark):
    rows = made_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(7)
    placed, pieces = mixing.mix(docs, [5.0, 2.0, 1.0])
    placed, pieces = placed.collect(), pieces.collect()
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len(re.findall(r"\S+", text or ""))
    want = plain_targets(sizes, [5.0, 2.0, 1.0], 1.5, 2.0)
    assert len(placed) == len(rows)
    numbers = {n: s for n, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")), 1)}
    for p in placed:
        assert abs(p.target - want[numbers[p.source_no]]) < 1e-3 and p.source_size == sizes[numbers[p.source_no]]
    taken = Counter()
    for p in pieces:
        taken[p.source_no] += p.words
        assert 0 <= p.first_word and p.first_word + p.words <= p.size and p.copy in (0, 1)
    assert all(abs(taken[n] - want[s]) < 1 + 1e-3 for n, s in numbers.items())
    whole = Counter()
    for p in pieces:
        whole[p.source_no, p["at"]] += p.words
    assert all(whole[p.source_no, p["at"]] <= 2 * p.size for p in placed if p["size"])
    # Every tenth of the mix has the largest source in about its share.
    share, last = want["a"] / sum(want.values()), max(p.slot for p in pieces) + 1
    for k in range(10):
        part = [p for p in pieces if last * k <= 10 * p.slot < last * (k + 1)]
        assert abs(sum(p.words for p in part if numbers[p.source_no] == "a") / sum(p.words for p in part) - share) < 0.1


def test_mixed_documents_repeat_and_agree(spark):
    docs = spark.createDataFrame([r for r in made_documents()[:601]], "doc_id long, text string, source string, size string")
    first = [tuple(r) for r in mixing.mixed_documents(docs, [5.0, 2.0, 1.0]).collect()]
    again = [tuple(r) for r in mixing.mixed_documents(docs.repartition(3), [5.0, 2.0, 1.0]).collect()]
    assert sorted(first, key=repr) == sorted(again, key=repr)
    words = sum(len(t.split()) for _, t, _, _ in first)
    total = sum(len((t or "").split()) for _, t, _, _ in made_documents()[:601])
    assert abs(words - 1.5 * total) < 10


def test_empty_and_wordless_tables(spark):
    schema = "doc_id long, text string, source string"
    assert mixing.mixed_documents(spark.createDataFrame([], schema), [1.0]).collect() == []
    placed, pieces = mixing.mix(spark.createDataFrame([(1, None, None), (2, " ", "a")], schema), [1.0])
    assert placed.count() == 2 and pieces.count() == 0
