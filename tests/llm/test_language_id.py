"""The language network: gradients, held-out accuracy and odd rows."""

from __future__ import annotations

import os
import random

import numpy as np

from lakeworks.llm import language_id as lid


def test_gradients_match_differences(monkeypatch):
    monkeypatch.setattr(lid, "UNITS", 3)
    net = lid.Network.fresh(["x", "y"], 1)
    for name in ("output", "bias"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    rng = np.random.default_rng(0)
    text, label = rng.integers(97, 101, (6, 5)).astype(np.uint8), np.array([0, 1, 1, 0, 1])

    def loss():
        found, _ = lid.byte_probabilities(net, text)
        return -np.log(found[:, label, np.arange(5)]).mean()

    for w, g in zip(net.weights(), lid.gradients(net, text, label), strict=True):
        spot = np.unravel_index(np.abs(g).argmax(), g.shape)
        kept, step = w[spot], 1e-2
        w[spot] = kept + step
        up = loss()
        w[spot] = kept - step
        down = loss()
        w[spot] = kept
        assert abs((up - down) / (2 * step) - g[spot]) < 2e-3 + 0.02 * abs(g[spot])


def test_held_out_accuracy(spark, sf_dir):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).collect()}
    held = [r for r in lid.document_languages(spark, sf_dir).collect() if r.held_out and langs[r.doc_id]]
    right = sum(r.lang_pred == langs[r.doc_id] for r in held)
    assert len(held) > 150 and right >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in held)


def test_odd_rows(spark):
    rng = random.Random(1)
    made = [(k, "".join(rng.choices("abcd " if k % 2 else "wxyz ", k=rng.randint(1, 400))) + "a" * (k % 2) + "z" * (1 - k % 2),
             "north" if k % 2 else "south") for k in range(300)]
    docs = spark.createDataFrame([*made, (300, None, "north"), (None, "abc", None)], "doc_id long, text string, lang string")
    net = lid.fit_language_id(docs)
    odd = [(1, None), (2, ""), (3, "12 !?"), (4, "abcd" * 50_000), (5, "zyxw xxzy wzyx"), (5, "zyxw xxzy wzyx"), (None, "dcba abcd")]
    frame = spark.createDataFrame([(*r, "other") for r in odd], "doc_id long, text string, score string")
    got = sorted((r.doc_id or 0, r.lang_pred) for r in lid.identify(frame, net).collect())
    assert got == [(0, "north"), (1, "und"), (2, "und"), (3, "und"), (4, "north"), (5, "south"), (5, "south")]
    untaught = lid.fit_language_id(docs.filter("doc_id < 0"))
    assert {(r.lang_pred, r.score) for r in lid.identify(frame, untaught).collect()} == {("und", 0.0)}
    assert lid.identify(frame.filter("doc_id = 9"), net).collect() == []
