"""Toxicity learned from document labels, on made-up documents with invented insults."""

import random

import pytest

from aidlake.llm import toxicity as T

INSULTS = ["grobnik", "flurbhead", "snarzel"]


def _documents(n, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ré", "tun", "so"]) for _ in range(rng.randrange(1, 4)))
    rows = []
    for i in range(n):
        lines = [[word() for _ in range(rng.randrange(3, 15))] for _ in range(rng.randrange(1, 20))]
        toxic = int(rng.random() < 0.2)
        if toxic:
            lines[rng.randrange(len(lines))].insert(1, rng.choice(INSULTS))
        rows.append((i, ". ".join(" ".join(x) for x in lines) + ".", toxic))
    return rows


def test_held_out_documents_and_sentences(spark):
    model = T.fit(spark.createDataFrame(_documents(1500, 1), "doc_id long, text string, toxic int"))
    odd = [(900, None, 0), (901, "", 0), (902, "grobnik", 1), (903, "ka lo. " * 50_000 + "a grobnik here. so", 1), (None, "lo", 0)]
    rows = _documents(400, 2) + odd + odd[-2:]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row int, score string")
    got = T.score(df, model).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    right = sum((r.score >= 0.3) == bool(r.row.row) for r in got)
    assert right >= 0.98 * len(rows)
    for r in got:
        assert r.row.score == "x"
        for s in r.sentences:
            if r.row.row:
                assert any(w in r.row.text[s.start:s.stop] for w in INSULTS)
    assert T.score(df.limit(0), model).count() == 0


@pytest.mark.parametrize("labels", [[], [0, 0], [1], [None, 5]])
def test_fit_without_both_labels(spark, labels):
    model = T.fit(spark.createDataFrame([("some text", x) for x in labels], "text string, toxic int"))
    got = T.score(spark.createDataFrame([("some text",)], "text string"), model).collect()
    assert (got[0].score > 0.5) == (labels == [1])
