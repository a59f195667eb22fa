"""Mixing against targets shared out step by step, on made-up documents."""

import random
import re
from collections import defaultdict

from aidlake.llm import mixing as M


def _targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    open_, left, out = set(names), share * sum(sizes.values()), {}
    while open_:
        total = sum(weight[s] for s in open_)
        over = [s for s in open_ if left * weight[s] / total > most * sizes[s] + 1e-9]
        if not over:
            return out | {s: left * weight[s] / total for s in open_}
        for s in over:
            out[s] = most * sizes[s]
            open_.remove(s)
        left = share * sum(sizes.values()) - sum(out.values())
    return out


def _rows():
    rng = random.Random(2)
    rows = []
    for i in range(3000):
        source = rng.choice(["b", "a", "é", "c", "hot", "hot", "hot", "hot", None, "z"])
        rows.append((i, "w\t" * int(rng.paretovariate(1.2) * 3 % 900), source))
    return rows + [(5000, None, "a"), (5001, "", "only empty"), (5002, " \n\x0b", None), (5003, "one", "tiny"),
                   (5004, "same text", "a"), (5004, "same text", "a"), (None, "no id", "b"), (None, None, None)]


def test_targets_and_words_taken(spark):
    rows = _rows()
    df = spark.createDataFrame([(*r, 5, "x") for r in rows], "doc_id long, text string, source string, size int, key string")
    got = M.mix(df).collect()
    words = lambda t: len(re.findall("[^\x20\x09-\x0D]+", t or ""))
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, t, s in rows:
        sizes[s] += words(t)
    expected = _targets(sizes)
    assert sorted((r.doc_id or -1, r.size) for r in got) == sorted((i or -1, words(t)) for i, t, _ in rows)
    for r in got:
        taken[r.source] += r.taken
        assert r.source_size == sizes[r.source] and abs(r.target - expected[r.source]) < 1e-6 * (1 + r.target)
        assert r.taken in (0, r.size, 2 * r.size)
    largest = max(words(t) for _, t, _ in rows)
    assert all(abs(taken[s] - expected[s]) <= largest / 2 + 1 for s in sizes)
    again = M.mix(df.repartition(5)).collect()
    key = lambda r: (r.doc_id or -1, r.size, r.taken)
    assert sorted(map(key, got)) == sorted(map(key, again))


def test_no_documents(spark):
    assert M.mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
