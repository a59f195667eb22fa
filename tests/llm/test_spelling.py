"""Spelling variants against all pairs of words."""

import random
import re
from collections import Counter

from aidlake.llm import spelling as S


def _near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def _plain(words):
    out = {}
    for w, n in words.items():
        near = sorted((-words[v], v) for v in words if _near(w, v))
        form = near[0][1] if near and -near[0][0] >= 10 * n else None
        out[w] = [form, n, len(near), -near[0][0] if form else None]
    root = lambda w: w if out[w][0] is None else root(out[w][0])
    return {(w, form, root(w), n, k, m) for w, (form, n, k, m) in out.items()}


def _words():
    rng = random.Random(5)
    letters = "aabcé"
    words = {"".join(rng.choice(letters) for _ in range(rng.choice([7, 8, 8, 9, 10, 11, 12]))) for _ in range(400)}
    for w in list(words):
        i = rng.randrange(len(w))
        words |= {w[:i] + w[i + 1:], w[:i] + rng.choice(letters) + w[i:], w[:i] + "ÿ" + w[i + 1:]}
    long = "".join(rng.choice(letters) for _ in range(3000))
    words |= {long, long[1:], long[:-1], long[:1500] + "z" + long[1500:], long[:2000] + "z" + long[2001:], "a" * 40, "a" * 41}
    return {w: rng.choice([2, 3, 20, 35, 200, 400, 5000, 100_000]) for w in words}


def test_equals_all_pairs(spark):
    words = _words()
    got = S.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert len(got) == len(words) and set(map(tuple, got)) == _plain(words)


def test_counted_words(spark):
    rng = random.Random(6)
    parts = ["Hospital", "HOSPITAL", "École-Normale", "naïveté", "ÀÉÎÕÜÝÞ", "short", "a" * 5000, "under_scored", "don't", "Ωmegaword", "12345678"]
    rows = [(i if i else None, " ".join(rng.choice(parts) for _ in range(20)), 1) for i in range(200)] + [(7, None, 1), (7, "", 1)]
    rows += rows[:5]
    want = Counter()
    for _, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            want[word] += 1
    got = S.frequent_words(S.word_runs(spark.createDataFrame(rows, "doc_id long, text string, word int")))
    assert {r.word: r.n for r in got.collect()} == {w: n for w, n in want.items() if len(w) >= 7 and n >= 2}


def test_no_words(spark):
    assert S.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
