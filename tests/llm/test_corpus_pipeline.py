"""Stages of the corpus pipeline on a few made-up documents."""

from __future__ import annotations

import os

import numpy as np
import tiktoken

import corpus_pipeline
from lakeworks.llm import byte_pairs


def test_near_duplicates_with_null_and_repeated_ids(spark, small_dir):
    river = "The river rose in the night and by morning the lower road was gone"
    council = "Repairs will take until autumn the council says if the money is found"
    bakery = "A new bakery opens on Monday beside the old station with bread from rye"
    rows = [(7, river), (3, river), (None, river), (3, council), (3, council), (None, bakery), (None, bakery.upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, small_dir).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == [(0, bakery.lower()), (3, council.lower()), (3, river.lower())]


def test_last_stage_returns_token_ids(spark, small_dir):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    texts = {1: "The river rose in the night.", 2: "", 3: "Repairs will take until autumn, the council says."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).collect()
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows}
    assert got == {k: plain.encode_ordinary(t) for k, t in texts.items()}
    assert all(r.n_tokens == len(got[r.doc_id]) for r in rows)
