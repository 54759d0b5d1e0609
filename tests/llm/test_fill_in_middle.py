"""Infilling texts against a plain Python version, and exact round trips."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from lakeworks.llm import fill_in_middle as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain(doc_id, text, rate=50):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    n = len(units)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return doc_id, n, "plain", None, None, text
    if h[3] % 100 < 80:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infills_match_plain_version(spark):
    texts = ["", " ", None, "one", " one  two\n\nthree\t", "$1 \\2 $", "a<P>b", "< P> <M", "é🙂 漢字 x y \x0b\x0cz", "\x85 \x1f a",
             "ends in <", "<P", "S><S", "\n\n", "word " * 30_000, "x" * 200_000, " " * 50_000 + "y" + "\r\n" * 20_000]
    rows = [(100 * k + i, t) for k in range(12) for i, t in enumerate(texts)] + [(None, "a b c"), (3, "one"), (3, "one"), (-7, "a b")]
    docs = spark.createDataFrame([(i, t, "clash", 7) for i, t in rows], "doc_id long, text string, form string, n int")
    for rate in (50, 100):
        got = fim.rearrange(docs, rate=rate)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted((plain(i, t, rate) for i, t in rows), key=repr)
        back = got.select("doc_id", fim.restored("output", "form").alias("text")).collect()
        assert sorted(map(tuple, back), key=repr) == sorted(((i, t or "") for i, t in rows), key=repr)
    assert {r.form for r in got.select("form").distinct().collect()} == {"plain", "spm", "psm"}
    assert fim.rearrange(docs.filter(F.lit(False))).collect() == []
