"""Vector links against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np

from lakeworks.llm import near_vectors


def made_vectors(rng, groups, copies, width, noise):
    """Made-up vectors: ``groups`` directions with ``copies`` noisy, scaled copies each."""
    base = rng.standard_normal((groups, width)).repeat(copies, axis=0)
    return (base + noise * rng.standard_normal(base.shape)) * rng.uniform(0.1, 9, (len(base), 1))


def plain(rows, least):
    good = [(i, np.array(v)) for i, v in rows if i is not None and v is not None and None not in v
            and np.isfinite(v).all() and np.any(v)]
    units = np.array([v / np.linalg.norm(v) for _, v in good])
    near = units @ units.T >= least
    np.fill_diagonal(near, False)
    root = [i for i, _ in good]
    changed = True
    while changed:
        changed = False
        for x, y in np.argwhere(near).tolist():
            if root[x] > root[y]:
                root[x], changed = root[y], True
    out = {i: (0, i) for i, _ in rows}
    return out | {i: (int(n), r) for (i, _), n, r in zip(good, near.sum(axis=1), root, strict=True)}


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CHUNK_ROWS", 16)
    rng = np.random.default_rng(2)
    values = [*made_vectors(rng, 300, 4, 32, 0.12).tolist(), *made_vectors(rng, 1, 80, 32, 0.1).tolist()]
    values += [values[5]] * 30 + [None, [], [0.0] * 32, [math.nan] + [1.0] * 31, [math.inf] * 32, [None] + [1.0] * 31]
    values += [(np.array(values[7]) * 3).tolist(), (np.array(values[8]) * -1).tolist()]
    rows = [(3 * i + 1, v) for i, v in enumerate(values)]
    df = spark.createDataFrame([(i, v, i) for i, v in rows] + [(None, values[0], 0)],
                               "vec_id long, embedding array<double>, node long").repartition(4)
    got = near_vectors.link_vectors(df).collect()
    assert len(got) == len(rows) + 1
    want = plain(rows, 0.95)
    found = {r.vec_id: (r.n_links, r.component_id) for r in got if r.vec_id is not None}
    expected = sum(n for n, _ in want.values())
    assert all(found[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in found.values()) >= 0.99 * expected > 0
    assert sum(found[i][1] == want[i][1] for i in want) >= 0.99 * len(want)
    assert all(r.kept == (r.vec_id is not None and r.vec_id == r.component_id) for r in got)


def test_decoding_lists_all_directions_above_the_height():
    codes = near_vectors.part_codes(10, 6, 1)
    units = near_vectors.unit_rows(np.random.default_rng(4).standard_normal((50, 10)))
    words = np.array([np.concatenate([codes[0][a], codes[1][b], codes[2][c]])
                      for a in range(6) for b in range(6) for c in range(6)])
    row, number = near_vectors.passed_caps(units, codes, 0.6, 1)
    got = set(zip(row.tolist(), number.tolist(), strict=True))
    above = {tuple(p) for p in np.argwhere(units @ words.T >= 0.6).tolist()}
    assert above <= got and len({r for r, _ in got}) == 50


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_vectors.link_vectors(empty).collect() == []
