"""Cross-check on the sf0.01 tables against a plain Python reading of the XML."""

import os
import re
import xml.etree.ElementTree as ET

import duckdb
import pytest

from aidlake.plans import queries as Q

from .conftest import MEDIUM, rows

NUMBER = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")


def current_files():
    con = duckdb.connect()
    return con.execute(f"""
        SELECT file_path, content FROM (
          SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY snapshot_date DESC, fetched_at DESC,
                                       content DESC NULLS LAST) AS rn
          FROM (SELECT DISTINCT * FROM '{MEDIUM}/activity_files.parquet')) WHERE rn = 1 AND http_status = 200
          AND content IS NOT NULL ORDER BY file_path""").fetchall()


@pytest.fixture(scope="module")
def expected():
    records = []
    for path, content in current_files():
        try:
            root = ET.fromstring(content.encode())
        except ET.ParseError:
            continue
        for pos, rec in enumerate(root.findall("iati-activity")):
            txs = rec.findall("transaction")
            values = []
            for t in txs:
                v = t.find("value")
                text = (v.text or "").strip() if v is not None else ""
                values.append(float(text) if NUMBER.match(text) else None)
            records.append((path, pos, len(txs), sum(x for x in values if x is not None)))
    return records


def test_transactions_match(spark, expected):
    tx = Q.transaction_table(spark, MEDIUM)
    per = {r["_link_activity"]: (r["n"], r["s"]) for r in
           tx.groupBy("_link_activity").agg({"_link": "count", "value": "sum"})
           .withColumnRenamed("count(_link)", "n").withColumnRenamed("sum(value)", "s").collect()}
    for rid, (_, _, n, s) in enumerate(expected, start=1):
        got_n, got_s = per.get(str(rid), (0, None))
        assert got_n == n
        if n:
            assert abs((got_s or 0.0) - s) < 1e-6 * max(1.0, abs(s))
