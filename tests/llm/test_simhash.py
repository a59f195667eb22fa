"""SimHash groups against a plain comparison of all pairs, on made-up documents."""

import random

import numpy as np
import xxhash

from aidlake.llm import simhash as S


def _plain(text, size=3):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in __import__("re").split("[\x20\x09-\x0D]+", low) if w]
    runs = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64(r.encode(), 42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(values, radius):
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= radius and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice(["The", "cat", "Écu", "dog\t", "sat", "x%d" % rng.randrange(99)]) for _ in range(150))
            for _ in range(12)]
    texts = []
    for i in range(150):
        words = rng.choice(base).split(" ")
        if i % 3:
            words[rng.randrange(len(words))] = "new"
        texts.append(" ".join(words))
    texts += [None, "", " \n ", "one", "two words", "ONE", "a b c", "word " * 30_000]
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(i, t, 1, "z") for i, t in rows], "doc_id long, text string, fp int, component_id string")
    got = {r.doc_id: r for r in S.near_duplicates(df).collect()}
    values = [_plain(t) for t in texts]
    assert [int(got[i].fingerprint, 16) for i, _ in rows] == values
    assert [got[i].component_id for i, _ in rows] == _components(values, 2)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_large_bucket_and_repeated_rows(spark):
    rng = random.Random(4)
    center = [rng.getrandbits(64) for _ in range(3)]
    values = sorted({rng.choice(center) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(400)})
    a, b = S.large_forest(np.array(values, np.uint64), 2)
    assert len(a) < len(values)
    roots, linked = _components(values, 2), list(range(len(values)))
    for i, j in zip(a.tolist(), b.tolist()):
        old, new = max(linked[i], linked[j]), min(linked[i], linked[j])
        linked = [new if r == old else r for r in linked]
    assert linked == roots
    rows = [(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (7, "other words stand here"), (None, None)]
    got = S.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in got if r.doc_id) == [(7, 7, True)] * 3
    assert len(got) == 5
    assert S.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
