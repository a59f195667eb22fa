"""Linked vectors against a comparison of all pairs, on made-up vectors."""

import numpy as np

from aidlake.llm import embedding_dedup as E


def _expected(rows, least=0.93):
    rng = range(len(rows))
    def unit(v):
        if v is None or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            return None
        return np.array(v, float) / np.linalg.norm(v)
    units = [unit(v) if label is not None else None for _, v, label in rows]
    root, links = list(rng), [0] * len(rows)
    for i in rng:
        for j in range(i):
            if units[i] is None or units[j] is None or rows[i][2] != rows[j][2] or len(units[i]) != len(units[j]):
                continue
            if units[i] @ units[j] >= least:
                links[i] += 1
                links[j] += 1
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return [(rows[i][0], links[i], min(rows[j][0] for j in rng if root[j] == root[i])) for i in rng]


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(E, "BLOCK", 40)  # several blocks a cell
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(25, 16))
    rows = []
    for i in range(900):
        v = centers[rng.integers(25)] + rng.normal(size=16) * rng.choice([0.02, 0.15, 0.3, 2])
        rows.append((i, [float(x) for x in v], int(rng.integers(3))))
    rows += [(1000 + i, rows[5][1], rows[5][2]) for i in range(120)]
    rows += [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [None] + [1.0] * 15, 1), (2003, [float("nan")] * 16, 1),
             (2004, rows[5][1], None), (2005, [float("inf")] + [1.0] * 15, 1), (2006, [], 1), (2007, [1.0, 2.0], 1),
             (2008, [2.0, 4.0], 1), (2009, [2 * x for x in rows[5][1]], rows[5][2])]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows],
                               "vec_id long, embedding array<double>, label int, cell int, point string")
    got = {r.vec_id: r for r in E.near_duplicate_vectors(df).collect()}
    expected = _expected(rows)
    wanted, found = sum(n for _, n, _ in expected), sum(r.n_links for r in got.values())
    assert len(got) == len(rows) and 0.99 * wanted <= found <= wanted
    same = sum(got[i].component_id == c for i, _, c in expected)
    assert same >= 0.99 * len(rows)
    assert all(got[i].n_links <= n for i, n, _ in expected)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_no_usable_vectors(spark):
    df = spark.createDataFrame([(1, None, 1), (None, [0.0], 1), (1, None, None)], "vec_id long, embedding array<float>, label int")
    assert sorted((r.vec_id or 0, r.n_links) for r in E.near_duplicate_vectors(df).collect()) == [(0, 0), (1, 0), (1, 0)]
    assert E.near_duplicate_vectors(df.limit(0)).count() == 0
