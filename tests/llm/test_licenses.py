"""Licence lookup on rewritten copies of known licences; the copyright holders are made up."""

from aidlake.llm import licenses as L


def test_rewritten_copies_and_other_texts(spark):
    rows, expected = [], []
    for i, (name, text) in enumerate(L.KNOWN.items()):
        copies = [text, text.upper(), " ".join(text.split()), "Copyright (c) 1999-2024 Ann Example\n\n" + text,
                  "(C) 2001 Example Oy. All rights reserved.\r\n" + text.replace("\n", "\r\n").replace("license", "licence"),
                  "© Bo\nAll rights reserved.\n" + text.replace('"', "''").replace(",", " ,")]
        for k, copy in enumerate(copies):
            rows.append((10 * i + k, copy))
            expected.append((10 * i + k, name))
    mit = L.KNOWN["MIT"]
    rows += [(900, None), (901, ""), (902, "Released under the MIT License."), (903, mit[:-20]), (904, mit + " And more."),
             (905, mit.replace("free of charge", "for a fee")), (906, "copyright 2020 x"), (0, mit), (None, mit), (907, "a " * 200_000)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, license_id string, digest int")
    got = sorted(((r.doc_id, r.license_id) for r in L.find_licenses(df, L.known_licenses(spark)).collect()), key=repr)
    assert got == sorted([*expected, (0, "MIT"), (None, "MIT")], key=repr)
    assert L.find_licenses(df.limit(0), L.known_licenses(spark)).count() == 0


def test_documents_are_scanned_as_they_are(spark, tmp_path):
    """Made-up documents: a line that names a licence is not that licence."""
    rows = [(i, f"Some words.\nLicensed under the {name} License.") for i, name in enumerate(["Apache", "MIT"] * 20)]
    spark.createDataFrame([*rows, (99, L.KNOWN["MIT"])], "doc_id long, text string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    assert [(r.doc_id, r.license_id) for r in L.document_licenses(spark, str(tmp_path)).collect()] == [(99, "MIT")]


def test_usual_titles_and_long_licenses(spark):
    """Made-up holders. A title changes nothing, other words before the terms do."""
    holder, body = "Copyright (c) 2021 Ann Example\n\n", lambda name: L.KNOWN[name].removeprefix("MIT License\n\n").removeprefix("ISC License\n\n")
    found = [("MIT", "The MIT License (MIT)\n\n" + holder + body("MIT")), ("MIT", holder + body("MIT")), ("MIT", body("MIT")),
             ("BSD-3-Clause", "BSD 3-Clause License\n\n" + holder + body("BSD-3-Clause")), ("ISC", "The ISC License\n" + holder + body("ISC")),
             ("BSD-2-Clause", "BSD 2-Clause \"Simplified\" License\n" + holder + body("BSD-2-Clause")), ("Unlicense", L.KNOWN["Unlicense"])]
    missed = ["The MIT License (MIT)", "Not the MIT License\n\n" + body("MIT"), "MIT License\n\n" + body("MIT").replace("sublicense, ", ""),
              "BSD 3-Clause License\n\n" + body("BSD-3-Clause").replace("Neither", "Either")]
    df = spark.createDataFrame([*((i, t) for i, (_, t) in enumerate(found)), *((50 + i, t) for i, t in enumerate(missed))], "doc_id long, text string")
    got = {r.doc_id: r.license_id for r in L.find_licenses(df, L.known_licenses(spark)).collect()}
    assert got == {i: name for i, (name, _) in enumerate(found)}
    listed = {r.license_id for r in L.known_licenses(spark).collect()}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "Unlicense"} <= listed
