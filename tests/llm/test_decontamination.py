"""Benchmark passages against a plain sliding window, on made-up documents."""

import random
import re
from collections import Counter

from aidlake.llm import decontamination as D


def _shingles(text):
    words = [w for w in re.split(r"[^\w]+|_", (text or "").lower()) if w]
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]


def _best(doc, item):
    doc, item = _shingles(doc), _shingles(item)
    best = 0.0
    for s in range(max(1, len(doc) - len(item) + 1)):
        a, b = Counter(doc[s:s + len(item)]), Counter(item)
        common = sum((a & b).values())
        best = max(best, common / max(1, sum((a | b).values())))
    return best


def test_equals_sliding_window(spark):
    rng = random.Random(6)
    word = lambda: rng.choice(["été", "Cat", "dog", "the", "of"]) + str(rng.randrange(60))
    items = [(i, " ".join(word() for _ in range(rng.randrange(15, 70)))) for i in range(20)]
    items += [(50, None), (51, "too short here"), (52, ""), (3, items[3][1]), (None, " ".join(word() for _ in range(20)))]
    docs = []
    for i in range(200):
        body = [word() for _ in range(rng.randrange(120))]
        if i % 2:
            leak = rng.choice(items[:20])[1].split()
            for _ in range(i % 5):
                at = rng.randrange(len(leak))
                leak[at:at + 1] = rng.choice([[], [word()], [leak[at].upper() + "!!", ]])
            at = rng.randrange(len(body) + 1)
            body[at:at] = leak
        docs.append((i, " ".join(body)))
    for i, (_, item) in enumerate(items[:20]):  # the item's halves swapped, inside a longer document
        leak, body = item.split(), [word() for _ in range(150)]
        docs.append((400 + i, " ".join(body[:70] + leak[len(leak) // 2:] + leak[:len(leak) // 2] + body[70:])))
    docs += [(300, None), (301, ""), (302, "few words"), (303, items[0][1]), (303, items[0][1]), (None, items[1][1]),
             (304, "long words " * 20_000 + items[2][1])]
    df = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, start int, item string")
    got = {(r.doc_id, r.item_id): r.similarity
           for r in D.find_passages(df, spark.createDataFrame(items, "item_id long, text string")).collect()}
    expected = {}
    for i, text in docs:
        for k, item in items:
            if k not in (50, 51, 52) and len(_shingles(text)) < 30_000 and (s := _best(text, item)) >= 0.8:
                expected[i, k] = s
    expected[304, 2] = 1.0
    assert {k: round(v, 9) for k, v in got.items()} == {k: round(v, 9) for k, v in expected.items()}
    assert 20 < len(expected) < 180
    assert any(i is not None and i >= 400 for i, _ in expected)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    assert D.find_passages(none, items).count() == 0
    assert D.find_passages(some, items.limit(0)).count() == 0
