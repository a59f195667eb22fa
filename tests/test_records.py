"""Loading, normalising and upgrading records, on small files built here.

All identifiers, names and amounts below are made up for the tests.
"""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from aidlake.plans import queries as Q
from aidlake.plans import reports as R
from aidlake.sources import records

from .conftest import activities, file_row, make_tables, rows

REC_1 = (
    '<iati-identifier> QZ-1 </iati-identifier><activity-status code="2"/>'
    '<transaction><transaction-date iso-date="2024-01-30"/><transaction-type code="3"/>'
    '<value currency="GBP" value-date="2024-01-30">2000000</value>'
    '<description><narrative>First</narrative></description></transaction>'
    '<title><narrative xml:lang="en">Title narrative</narrative><narrative/></title>'
    '<transaction><transaction-type code="ZZ"/><value currency="usd" value-date="2024-01-31">1,250.00</value></transaction>'
    '<activity-date type="1" iso-date="2020-01-01"/><activity-date type="1" iso-date="2020-02-01T10:00:00Z"/>'
    '<activity-date type="1" iso-date=""/><activity-date type="3" iso-date="2021-02-30"/>'
    '<sector code="00010" vocabulary="1" percentage="60"/><sector code="12345"/>'
    '<result><indicator><period><period-start iso-date="2020-01-01"/></period></indicator></result>'
    '<result><indicator/><indicator><period/><period><period-start iso-date="2021-01-01"/>'
    '<target value="10"/><target value="abc"/><actual value="5"/></period></indicator></result>'
)
REC_2 = '<iati-identifier>QZ-2</iati-identifier><title><narrative>Plain</narrative></title>'
V1 = (
    '<iati-identifier>QZ-OLD</iati-identifier><title xml:lang="fr">Titre</title><title>Second title</title>'
    '<participating-org role="Funding" ref="R1">Funder</participating-org>'
    '<participating-org role="Donor">Unknown role</participating-org>'
    '<activity-date type="start-planned" iso-date="2010-01-01"/>'
    '<sector vocabulary="DAC" code="111" percentage="50"/><sector vocabulary="XYZ" code="222" percentage="50"/>'
    '<transaction><transaction-type code="D"/><value value-date="2011-01-01">10</value>'
    '<description>Paid</description></transaction>'
    '<location><coordinates latitude="1.5" longitude="-2.25"/></location>'
    '<location><point srsName="x"><pos>3 4</pos></point></location>'
    '<activity-website> http://a.example </activity-website><activity-website>http://b.example</activity-website>'
    '<other-identifier owner-ref="O1" owner-name="Owner"> X-9 </other-identifier>'
)


@pytest.fixture(scope="module")
def folder():
    good = file_row("pub", "pub-1", activities(REC_1, REC_2))
    old = file_row("old", "old-1", activities(V1, version="1.03"))
    nover = file_row("old", "old-0", activities('<iati-identifier>QZ-NV</iati-identifier>', version=None))
    truncated = file_row("pub", "pub-2", activities(REC_2)[:-25])
    misspelt = file_row("pub", "pub-3", activities(REC_2).replace("</iati-activity>", "</iati-activty>"))
    failed = file_row("pub", "pub-4", None, status=404)
    empty = file_row("pub", "pub-5", '<iati-activities version="2.03"></iati-activities>')
    # An older fetch of pub-1 and an exact repeat of the current one.
    older = file_row("pub", "pub-1", activities(REC_2), snapshot=date(2026, 12, 1))
    late = file_row("pub", "pub-1", activities(REC_2), fetched=datetime(2026, 12, 9, 23, 0))
    late["snapshot_date"] = date(2026, 12, 9)
    return make_tables([good, good, old, nover, truncated, misspelt, failed, empty, older, late])


def test_latest_file_versions(spark, folder):
    got = {r["file_path"]: r for r in rows(Q.latest_file_versions(spark, folder))}
    assert got["pub/pub-1.xml"]["fetches"] == 3
    assert got["pub/pub-1.xml"]["snapshot_date"] == date(2026, 12, 10)
    assert "QZ-1" in got["pub/pub-1.xml"]["content"]


def test_quarantine_and_counts(spark, folder):
    q = {r["file_path"]: r["reason"] for r in rows(Q.quarantine_bad_files(spark, folder))}
    assert q == {"pub/pub-2.xml": "unparseable", "pub/pub-3.xml": "unparseable", "pub/pub-4.xml": "fetch_failed"}
    counts = {r["filetype"]: r["records"] for r in rows(Q.record_counts(spark, folder))}
    assert counts == {"activity": 4, "organisation": 0}


def test_activity_table(spark, folder):
    got = {r["_link"]: r for r in rows(Q.activity_table(spark, folder))}
    a = got["3"]
    assert a["title_narrative"] == "EN: Title narrative"
    assert a["activitystatus_code"] == "2" and a["activitystatus_codename"] is not None
    assert a["plannedstart"] == datetime(2020, 2, 1, 10, 0)
    assert a["plannedend"] is None
    assert got["4"]["title_narrative"] == "Plain"
    assert got["2"]["title_narrative"] == "FR: Titre, Second title"


def test_transaction_table(spark, folder):
    got = rows(Q.transaction_table(spark, folder), ["_link"])
    links = [r["_link"] for r in got]
    assert links == ["2.transaction.0", "3.transaction.0", "3.transaction.1"]
    t0, t1 = got[1], got[2]
    assert t0["value"] == 2000000.0 and t0["value_currency"] == "GBP"
    assert t0["description_narrative"] == "First" and t0["transactiontype_code"] == "3"
    assert t1["value"] is None and t1["transactiontype_codename"] is None
    assert got[0]["transactiontype_code"] == "3"


def test_deep_keys(spark, folder):
    got = rows(Q.result_indicator_period_table(spark, folder), ["_link"])
    assert [(r["_link"], r["_link_result"], r["_link_result_indicator"]) for r in got] == [
        ("3.result.0.indicator.0.period.0", "3.result.0", "3.result.0.indicator.0"),
        ("3.result.1.indicator.1.period.0", "3.result.1", "3.result.1.indicator.1"),
        ("3.result.1.indicator.1.period.1", "3.result.1", "3.result.1.indicator.1"),
    ]
    ach = {r["_link"]: r for r in rows(R.result_achievement(spark, folder))}
    last = ach["3.result.1.indicator.1.period.1"]
    assert (last["target"], last["actual"], last["achievement"]) == (10.0, 5.0, 0.5)


def test_sector_decoding_keeps_zeros(spark, folder):
    got = {r["_link"]: r for r in rows(Q.sector_table(spark, folder))}
    assert got["3.sector.0"]["code"] == "00010" and got["3.sector.0"]["percentage"] == 60.0
    assert got["3.sector.1"]["vocabulary"] is None


def test_v1_upgrade(spark, folder):
    codes = {(r["element"], r["position"]): (r["old_code"], r["new_code"]) for r in rows(R.v1_code_upgrade(spark, folder))}
    assert codes[("participating-org/@role", 0)] == ("Funding", "1")
    assert codes[("participating-org/@role", 1)] == ("Donor", None)
    assert codes[("sector/@vocabulary", 1)] == ("XYZ", None)
    assert codes[("transaction/transaction-type/@code", 0)] == ("D", "3")
    coords = {r["position"]: (r["srs_name"], r["pos"]) for r in rows(R.v1_coordinates(spark, folder))}
    assert coords == {0: ("http://www.opengis.net/def/crs/EPSG/0/4326", "1.5 -2.25"), 1: ("x", "3 4")}
    site = rows(R.v1_website_link(spark, folder))
    assert [(r["url"], r["category_code"]) for r in site] == [("http://a.example", "A12")]
    links = rows(Q.documentlink_table(spark, folder))
    assert [(r["_link"], r["url"], r["category_codes"]) for r in links] == [("2.documentlink.0", "http://a.example", ["A12"])]
    oi = rows(R.v1_other_identifier(spark, folder))
    assert [(r["ref"], r["type"], r["ownerorg_ref"], r["ownerorg_narrative"]) for r in oi] == [("X-9", "A9", "O1", "Owner")]
    orgs = {r["_link"]: r for r in rows(Q.participatingorg_table(spark, folder))}
    assert orgs["2.participatingorg.0"]["role"] == "1" and orgs["2.participatingorg.0"]["narrative"] == "Funder"
    assert orgs["2.participatingorg.1"]["role"] is None
    sectors = {r["_link"]: r["vocabulary"] for r in rows(Q.sector_table(spark, folder))}
    assert sectors["2.sector.0"] == "1" and sectors["2.sector.1"] is None


def test_split_child_tables(spark, folder):
    cells = rows(Q.split_child_tables(spark, folder))
    by = {}
    for c in cells:
        by.setdefault((c["table_name"], c["_link"]), {})[c["field"]] = c["value"]
    # A transaction array makes child rows; the emptied parent keeps its own fields only.
    assert by[("transaction", "3.transaction.0")]["value_currency"] == "GBP"
    assert by[("transaction", "3.transaction.0")]["_link_activity"] == "3"
    assert by[("activity", "3")]["iatiidentifier"].strip() == "QZ-1"
    assert by[("activity", "3")]["title_narrative"] == "EN: Title narrative"
    assert by[("activity", "3")]["activitystatus_code"] == "2"
    # Rows with no fields of their own emit nothing; their children stay.
    assert ("result_indicator", "3.result.1.indicator.0") not in by
    assert by[("result_indicator_period", "3.result.1.indicator.1.period.1")]["_link_result_indicator"] == \
        "3.result.1.indicator.1"


def test_canonical_order(spark, folder):
    got = rows(R.canonical_order(spark, folder).filter("record_id = 3"), ["new_position"])
    names = [r["name"] for r in got]
    assert names[:3] == ["iati-identifier", "title", "activity-status"]
    assert names.index("sector") < names.index("transaction") < names.index("result")


def test_unlisted_and_repeated_children_keep_their_order(spark):
    body = ("<zeta/><title/><activity-status code='2'/><alpha/><activity-status code='3'/><zeta/>"
            "<iati-identifier>QZ-9</iati-identifier>")
    got = rows(R.canonical_order(spark, make_tables([file_row("p", "p", activities(body))])), ["new_position"])
    assert [r["new_position"] for r in got] == list(range(7))
    assert [r["name"] for r in got] == ["iati-identifier", "title", "activity-status", "activity-status", "zeta", "alpha", "zeta"]


def test_validation(spark, folder):
    got = {r["record_id"]: r for r in rows(R.validate_activity_records(spark, folder))}
    lines = got[3]["errors"].split("\n")
    assert "not a date at activity-date/@iso-date" in lines
    assert "not a decimal at transaction/value" in lines
    assert got[3]["error_count"] == len(lines)


def test_numbering_leaves_records_in_place(spark, monkeypatch):
    """First record ids are sent to the files; only beyond a number of files are the files moved, with equal ids."""
    parsed = spark.createDataFrame([("activity", f"aa/{i}.xml", i % 3) for i in range(9)], "filetype string, file_path string, record_count long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sent = records.number_records(parsed)
        assert "SortMergeJoin" not in sent._jdf.queryExecution().toString()
        monkeypatch.setattr(records, "BROADCAST_FILES", 0)
        moved = records.number_records(parsed)
        assert "SortMergeJoin" in moved._jdf.queryExecution().toString()
        assert [(r["file_path"], r["first_id"]) for r in rows(sent, ["file_path"])] == [
            ("aa/1.xml", 1), ("aa/2.xml", 2), ("aa/4.xml", 4), ("aa/5.xml", 5), ("aa/7.xml", 7), ("aa/8.xml", 8)]
        assert rows(moved, ["file_path"]) == rows(sent, ["file_path"])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
