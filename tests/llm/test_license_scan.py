"""Licence scan against a plain loop over words, stretches and templates."""

from __future__ import annotations

import random
import re

from lakeworks.llm import license_scan as scan


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, share):
    words = words_of(text)
    places = [(i, label) for p, label in scan.PHRASES.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
    best, labels = 0.0, {label for _, label in places}
    for label, template in scan.TEMPLATES:
        deciding = [f" {p} " for p in scan.DECIDING if f" {p} " in f" {template} "]
        reach, wanted = -(-len(template.split()) * 3 // 2), set(template.split())
        for k in range(len(words)):
            stretch = words[k:k + reach]
            part = len(set(stretch) & wanted) / len(wanted)
            if part >= share - 1e-9 and all(p in f" {' '.join(stretch)} " for p in deciding):
                best, labels = max(best, part), labels | {label}
    at = [i for i, _ in places]
    return (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places})),
            ",".join(sorted(labels)), 1.0 if at else best)


def test_scan_matches_plain_loop(spark):
    rng = random.Random(4)
    pool = sorted({w for _, t in scan.TEMPLATES for w in t.split()}) + ["wörd", "x9", "MIT", "License"]
    texts = [" ".join(rng.choices(pool, k=rng.randint(1, 40))) for _ in range(150)]
    for _, t in scan.TEMPLATES * 8:
        w = t.split()
        del w[rng.randrange(len(w))]
        texts.append("Intro line.\n" + " - ".join(w).title() + "\nend")
    texts += [None, "", "...", "MIT-License", "the mit\n\nlicense, MIT LICENSE mit license", "Licensed under CC BY-NC 4.0.", "cc  by cc by",
              "submit license", "ccby", "apache licensee", "GNU general_public*license!", "a " * 60_000 + "apache license"]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(None, texts[4], "x"), (3, texts[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string").repartition(4)
    got = sorted((tuple(r) for r in scan.scan_licenses(docs, scan.PHRASES, scan.TEMPLATES).collect()), key=repr)
    want = sorted(((k, *plain(t, 0.8)) for k, t, _ in rows), key=repr)
    for g, w in zip(got, want, strict=True):
        assert g[:-1] == w[:-1] and abs(g[-1] - w[-1]) < 1e-9, (g, w)
    assert scan.scan_licenses(docs.filter("doc_id = -1"), scan.PHRASES, scan.TEMPLATES).collect() == []


def test_wrapped_texts_and_near_misses(spark):
    scattered = "The band released it " + "and then some more words came " * 5 + "under a license. The end, by MIT."
    want = {
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that": "bsd",
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of": "mpl-2.0",
        "# Permission is hereby granted, free of charge, to any\n# person obtaining a copy\n# of this software and": "mit",
        "Licensed under the Apache License,\r\nVersion 2.0 (the License)": "apache,apache-2.0",
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc",
        "Licensed under CC BY 4.0": "cc-by",
        "Released under the Apache License": "apache",
        "Licensed under the Apache License, Version 1.0": "apache",
        "This work is licensed under the GNU General Public License version 2": "gpl",
        "This work is licensed under the GNU Lesser General Public License version 3": "",
        "Licensed under a Creative Commons Attribution 4.0 International License": "",
        scattered: "",
    }
    docs = spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in scan.scan_licenses(docs, scan.PHRASES, scan.TEMPLATES).collect()}
    assert got == dict(enumerate(want.values()))


def test_main_path_runs_in_the_engine(spark, small_dir):
    plan = scan.document_licenses(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan
