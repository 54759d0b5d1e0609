"""Byte-pair ids against the tiktoken library, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from lakeworks.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def odd_texts():
    rng = random.Random(8)
    letters = "aabcdeé ß\n\t'sS0159.,#🙂  ́क漢"
    return ["", " ", "a", "  two  spaces \n\n", "don't we'LL", "<|endoftext|>", "x" * 400, "🙂🙂 naïve",
            *("".join(rng.choices(letters, k=rng.randint(1, 300))) for _ in range(200)),
            "word " * 3000, "".join(rng.choices("abcdefgh", k=700))]


def test_ids_match_tiktoken(ranks):
    plain = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    codec = byte_pairs.Codec(ranks)
    texts = odd_texts()
    # Every assigned kind of character, between letters, to compare how texts are split.
    texts += ["".join(f"a{chr(c)}" for c in range(k, k + 512) if not 0xD800 <= c < 0xE000) for k in range(0, 0x3400, 512)]
    encoded = codec.encode(texts)
    for text, ids in zip(texts, encoded, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text), text[:80]
    assert codec.decode(encoded) == [t.encode() for t in texts]


def test_words_are_learned_anew_when_memory_is_full(ranks, monkeypatch):
    monkeypatch.setattr(byte_pairs, "KNOWN_WORDS", 40)
    codec = byte_pairs.Codec(ranks)
    texts = [f"alpha{k} beta{k % 7}" for k in range(60)]
    for k in range(0, 60, 12):
        assert codec.decode(codec.encode(texts[k:k + 12])) == [t.encode() for t in texts[k:k + 12]]


def test_texts_with_more_words_than_memory_holds(ranks, monkeypatch):
    monkeypatch.setattr(byte_pairs, "KNOWN_WORDS", 40)
    codec = byte_pairs.Codec(ranks)
    texts = [f"alpha{k} beta{k % 7}" for k in range(60)]
    for part in (texts[:10], texts, texts[5:15]):
        assert codec.decode(codec.encode(part)) == [t.encode() for t in part]
        assert len(codec.known) <= 40


def test_documents(spark, ranks):
    rows = [(1, "Hello world", 5), (2, None, 5), (None, "x", 5), (1, "Hello world", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = byte_pairs.encode_documents(docs, ranks).collect()
    assert sorted((r.doc_id or 0, bytes(r.decoded)) for r in got) == [(0, b"x"), (1, b"Hello world"), (1, b"Hello world"), (2, b"")]
    assert byte_pairs.token_digests(docs.filter("doc_id = 9"), ranks).collect() == []
