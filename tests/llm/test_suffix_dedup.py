"""Passage removal against a plain search over all byte strings, on made-up documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aidlake.llm import suffix_dedup as S


def _expected(rows, width):
    first: dict[bytes, int] = {}
    key = lambda i: S.LAST if i is None else i
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for p in range(len(t) - width + 1):
            s = t[p:p + width]
            first[s] = min(first.get(s, S.LAST), key(i))
    out = []
    for i, t in texts:
        gone = [False] * len(t)
        for p in range(len(t) - width + 1):
            if first[t[p:p + width]] < key(i):
                gone[p:p + width] = [True] * width
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out, key=repr)


def _rows(seed):
    rng = random.Random(seed)
    words = ["ab", "be", "cé", "dog", "e", "fig."]
    passages = [" ".join(rng.choice(words) for _ in range(rng.randrange(10, 60))) for _ in range(8)]
    rows = []
    for i in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.4 else "".join(rng.choices("abcdefgh ", k=rng.randrange(80)))
                 for _ in range(rng.randrange(1, 7))]
        parts = [p[rng.randrange(5):len(p) - rng.randrange(5)] for p in parts]
        rows.append((i, " ".join(parts)))
    whole = rows[3][1]
    rows += [(200, whole), (201, whole), (202, "a" * 500), (203, "a" * 200), (204, None), (205, ""), (206, "short"),
             (None, whole), (3, whole), (3, "x" + whole), (207, "long " * 40_000 + whole)]
    return rows


@pytest.mark.parametrize("small_groups", [False, True])
def test_equals_search_over_all_strings(spark, monkeypatch, small_groups):
    if small_groups:  # many groups and buckets, and a suffix sort cut into several runs
        monkeypatch.setattr(S, "GROUP_BYTES", 9_000)
        monkeypatch.setattr(S, "SORT_ROWS", 40)
    rows = _rows(1)
    df = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, grp int, anchor string")
    got = S.remove_repeated_passages(df).collect()
    assert sorted([(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got], key=repr) \
        == _expected(rows, 50)


def _phrase_rows():
    """A common phrase, shorter and longer than a window, in every document between random letters."""
    rng = random.Random(3)
    rows = []
    for i in range(300):
        edge = lambda n: "".join(rng.choices("abcd", k=n))
        rows.append((i, edge(60) + "this phrase stands in every one of the texts" + edge(2) + "|" + edge(70)
                     + "and here is a longer one that alone fills a whole window of bytes" + edge(rng.randrange(3)) + edge(9)))
    return rows


def test_common_phrase_is_split_by_its_surroundings(spark, monkeypatch):
    rows = _phrase_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).checkpoint()
    monkeypatch.setattr(S, "GROUP_BYTES", 9_000)
    monkeypatch.setattr(S, "HOT", 32)
    got = S.remove_repeated_passages(df).collect()
    assert sorted([(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got], key=repr) \
        == _expected(rows, 50)


def test_rows_of_one_key_stay_few_for_a_phrase_in_every_document(monkeypatch):
    """Only anchors with less than twice HOT places keep their pieces together."""
    texts = pa.table({"id": pa.array(range(300), pa.int64()), "th": pa.array(range(300), pa.int64()),
                      "text": [t for _, t in _phrase_rows()]})
    none = pa.table({"id": pa.array([], pa.int64()), "th": pa.array([], pa.int64())})
    lists = S._gram_lists(50, 1)((pa.scalar(0),), texts, none)
    most = {}
    for hot in (32, 1 << 40):
        monkeypatch.setattr(S, "HOT", hot)
        shared = S._shared_grams(lists)
        notes = shared.append_column("id", pa.nulls(len(shared), pa.int64())).append_column("th", pa.nulls(len(shared), pa.int64()))
        rows = S._pieces(50)((pa.scalar(0),), texts, notes)
        keys = rows.filter(rows["bytes"].is_valid())["anchor"].to_numpy()
        most[hot] = np.unique(keys, return_counts=True)[1].max()
    assert most[32] < 64 < 200 < most[1 << 40]


def test_no_documents(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert S.remove_repeated_passages(df).count() == 0


def test_sort_survives_hash_collisions():
    """With base 1 every permutation of the same bytes has the same hash."""
    rng = np.random.default_rng(2)
    data = rng.integers(0, 2, 4000).astype(np.uint8)
    at = np.sort(rng.choice(3900, 1500, replace=False))
    start, size = np.zeros(1500, np.int64), np.full(1500, 1500)
    for base in (S.BASE, 1):
        order, new = S.Suffixes(data, 12, base).classes(at, start, size)
        strings = [data[p:p + 12].tobytes() for p in order]
        assert len(set(strings)) == new.sum()
        assert strings == sorted(strings)
        assert sorted(order.tolist()) == at.tolist()


def test_texts_without_an_id_are_spread_over_the_groups(spark):
    rows = spark.range(200).select(F.lit(S.LAST).alias("id"), F.xxhash64("id").alias("th"))
    assert rows.select(S.text_group(8)).distinct().count() == 8
