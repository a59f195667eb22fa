"""The corpus pipeline on the small tables and on odd rows. Credentials and insults here are made up."""

import os

import corpus_pipeline as P

BASE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_whole_run(spark):
    docs = spark.read.parquet(f"{BASE}/documents.parquet")
    out = P.run(spark, BASE)
    assert 0 < out.count() < docs.count()
    assert set(out.columns) >= {*docs.columns, "copies", "taken"}


def test_each_stage_on_odd_rows(spark):
    leak = spark.read.parquet(f"{BASE}/benchmark.parquet").first()["text"]
    clean = "An ordinary line about rivers, bridges and the people who build them over many years."
    rows = [(1, clean, "en", "a", 5, "x"), (2, clean + " Really", None, None, None, None), (2, clean + " Really", None, None, None, None),
            (3, None, None, None, None, None), (4, "", "en", "a", 0, "y"), (None, "pear " * 50_000, "en", "b", 1, "z"),
            (5, f"Before that. {leak} And after.", "en", "b", 9, "k"), (6, "Here password = abcdefABCDEF123456 stands", "en", "b", 40, "k"),
            (None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")
    stages = dict(P.STAGES)
    for name in ("toxicity", "near_duplicates", "decontamination", "secrets"):
        out = stages[name](spark, docs, BASE)
        assert out.schema.simpleString() == docs.schema.simpleString()
        assert stages[name](spark, docs.limit(0), BASE).count() == 0
        got = out.collect()
        ids = sorted(r.doc_id or 0 for r in got)
        if name == "toxicity":
            assert len(got) == len(rows)
        if name == "near_duplicates":
            assert ids == [0, 1, 2, 3, 5, 6] and sum(r.text is None for r in got) == 1
        if name == "decontamination":
            assert len(got) == len(rows) - 1 and 5 not in ids
        if name == "secrets":
            assert len(got) == len(rows)
            assert [(r.text, r.n_chars) for r in got if r.doc_id == 6] == [("Here [secret] stands", 20)]
    mixed = P.mix_sources(spark, docs, BASE)
    assert mixed.columns == [*docs.columns, "size", "source_size", "target", "copies", "taken"]
    assert 0 < mixed.count() <= len(rows) and mixed.filter("copies not in (1, 2)").count() == 0
    assert P.mix_sources(spark, docs.limit(0), BASE).count() == 0
