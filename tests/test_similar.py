"""Records that are alike, on made-up titles and amounts, against all pairs."""

import random

from pyspark.sql import functions as F

from aidlake.operators import similar as S


def _groups(rows):
    """Groups by comparing all pairs: one word differs at most on each side, and the steps of the amounts are near."""
    import math
    step = lambda a: math.floor(math.log(a) / math.log(S.AMOUNT_STEP)) if a and a > 0 else None

    def alike(a, b):
        (_, wa, ma, da), (_, wb, mb, db) = a, b
        common = len(wa & wb)
        words = wa == wb or (len(wa) - common <= 1 and len(wb) - common <= 1 and common >= S.LEAST_SHARED)
        sa, sb = step(ma), step(mb)
        return da == db and words and ((sa is None and sb is None) or (None not in (sa, sb) and abs(sa - sb) <= 1))
    parent = {r[0]: r[0] for r in rows}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for i, a in enumerate(rows):
        for b in rows[:i]:
            if a[1] and b[1] and alike(a, b):
                x, y = sorted((top(a[0]), top(b[0])))
                parent[y] = x
    members = {}
    for r in rows:
        members.setdefault(top(r[0]), []).append(r[0])
    return {(r, g) for g, m in members.items() if len(m) > 1 for r in m}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(9)
    words = ["water", "roads", "school", "health", "north", "south", "phase", "two"]
    rows = [(i, " ".join(rng.sample(words, rng.choice([1, 2, 3, 4, 5, 6, 6]))), rng.choice([None, 0.0, 995.0, 1004.0, 1100.0, 5e6]),
             rng.choice([None, "2026-01-01", "2026-02-02"])) for i in range(150)] + [(200, "", 5.0, None), (201, None, 5.0, None)]
    df = spark.createDataFrame(rows, "record_id long, title string, amount double, day string").withColumn("words", S.title_words("title"))
    got = {(r.record_id, r.group_id) for r in S.alike_groups(df, exact=("day",)).collect()}
    assert got == _groups([(i, set((t or "").split()), a, d) for i, t, a, d in rows])


def test_one_title_on_every_record(spark):
    df = spark.range(20_000).select(F.col("id").alias("record_id"), F.array(F.lit("project")).alias("words"), F.lit(None).cast("double").alias("amount"))
    got = S.alike_groups(df)
    assert got.count() == 20_000 and got.filter("group_id != 0").count() == 0
