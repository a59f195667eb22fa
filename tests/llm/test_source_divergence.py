"""The source audit against a plain computation over all terms and groups."""

import random
import re
from collections import Counter, defaultdict

from aidlake.llm import source_divergence as D

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _plain(rows, least):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = set()
    for lang, seen in docs.items():
        terms = [t for t, n in seen.items() if n >= least]
        groups = {s: c for (la, s), c in counts.items() if la == lang}

        def shares(count):
            total = sum(count[t] for t in terms) + 2 * len(terms)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in terms}

        p = {s: shares(c) for s, c in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in groups:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in terms), o.encode(), o) for o in groups if o != s]
            top = [(-f(p[s][t], q[t]), t.encode(), t) for t in terms if groups[s][t] and p[s][t] > q[t]]
            out |= {(lang, s, "pair", o, -v, i + 1) for i, (v, _, o) in enumerate(sorted(pairs))}
            out |= {(lang, s, "term", t, -v, i + 1) for i, (v, _, t) in enumerate(sorted(top)[:10])}
    return out


def _rows(seed):
    rng = random.Random(seed)
    words = [*"abcdefghijklmnopqrst", "été", "ÉTÉ", "Été", "中文", "don't", "x1y", "The", "THE", "😀"]
    sources = ["web", "Web", "news", "", None, "é", "books"]
    out = [(" ".join(rng.choice(words[i % 5:]) for _ in range(rng.randrange(30))), rng.choice(["en", "fr", None, ""]), rng.choice(sources))
           for i in range(300)]
    return [*out, (None, "en", "silent"), ("12 34", "en", "digits"), ("only here", "xx", "a"), (None, "xx", "b"), (None, None, None),
            *[("same same text", "en", "web")] * 12]


def test_equals_plain_computation(spark, monkeypatch):
    schema = "text string, lang string, source string, term int, rank string"
    for seed, block_rows, least in ((1, 40, 10), (2, 400_000, 3)):
        monkeypatch.setattr(D, "BLOCK_ROWS", block_rows)
        rows = _rows(seed)
        got = D.audit_sources(spark.createDataFrame([(*r, 1, "x") for r in rows], schema), least).collect()
        assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == _plain(rows, least)


def test_large_counts_stay_exact():
    import numpy as np
    counts, total = np.array([0, 7, 9_999_999_999_999]), 10_000_000_000_003
    assert D.share(counts, total).tolist() == [1 + 10**9 * (int(c) + 2) // total for c in counts]


def test_no_documents(spark):
    assert D.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
