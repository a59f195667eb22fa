"""Currency conversion and allocation on made-up activities."""

import pytest

from aidlake.plans.model import AidModel
from aidlake.plans import queries as Q

from .conftest import activities, file_row, make_tables, rows

RATES = [
    ("2024-01-05", 0.4, "EUR", "D", "desk", "XX", "X"), ("2024-01-20", 0.5, "EUR", "D", "desk", "XX", "X"),
    ("2024-04-02", 0.8, "EUR", "D", "desk", "XX", "X"), ("2024-04-02", 0.8, "EUR", "D", "desk", "XX", "X"),
    ("2024-04-02", 0.0, "ZRO", "M", "desk", "XX", "X"), ("2024-04-31", 9.0, "EUR", "D", "desk", "XX", "X"),
    ("2024-04-03", None, "EUR", "D", "desk", "XX", "X"), ("2024-04-01", 1.0, "usd", "D", "desk", "XX", "X"),
]


def tx(value, currency=None, day="2024-01-10", extra=""):
    cur = f' currency="{currency}"' if currency else ""
    date = f' value-date="{day}"' if day else ""
    return f'<transaction><transaction-type code="3"/><value{cur}{date}>{value}</value>{extra}</transaction>'


def test_monthly_rates(spark):
    folder = make_tables([], rates=RATES)
    got = {(r["yearmonth"], r["currency"]): r["rate"] for r in rows(Q.monthly_rates(spark, folder))}
    assert got == {("2024-01", "EUR"): 0.5, ("2024-04", "EUR"): 0.8, ("2024-04", "ZRO"): 0.0, ("2024-04", "USD"): 1.0}


def test_conversion_floors_the_month(spark):
    recs = [
        "<iati-identifier>U</iati-identifier>" + tx(100, "USD"),
        "<iati-identifier>E1</iati-identifier>" + tx(100, "EUR"),
        "<iati-identifier>E2</iati-identifier>" + tx(100, "eur"),
        "<iati-identifier>E4</iati-identifier>" + tx(100, "EUR", day=None),
        "<iati-identifier>E5</iati-identifier>" + tx(100, "EUR", day="2024-06-01"),
        "<iati-identifier>Z</iati-identifier>" + tx(100, "ZRO"),
        "<iati-identifier>Q</iati-identifier>" + tx(100, "QQQ"),
    ]
    body = activities(*recs).replace("<iati-activity>", '<iati-activity default-currency="EUR">', 1)
    dflt = activities("<iati-identifier>E3</iati-identifier>" + tx(100)).replace(
        "<iati-activity>", '<iati-activity default-currency="EUR">')
    folder = make_tables([file_row("p", "a", body), file_row("p", "b", dflt)], rates=RATES)
    m = AidModel(spark, folder, as_of="2024-06-15")
    got = {r["iatiidentifier"]: r["value_usd"] for r in rows(m.augmented)}
    assert got == {"U": 100.0, "E1": 125.0, "E2": 125.0, "E3": 125.0, "E4": 125.0, "E5": None, "Z": None, "Q": None}


def _act(ident, sectors="", geo="", extra=""):
    return f"<iati-identifier>{ident}</iati-identifier>{sectors}{geo}" + tx(1000, "USD", extra=extra)


def sec(code, pct=None, vocab=None):
    p = f' percentage="{pct}"' if pct is not None else ""
    v = f' vocabulary="{vocab}"' if vocab is not None else ""
    return f'<sector code="{code}"{p}{v}/>'


def country(code, pct=None):
    p = f' percentage="{pct}"' if pct is not None else ""
    return f'<recipient-country code="{code}"{p}/>'


def region(code, pct=None):
    p = f' percentage="{pct}"' if pct is not None else ""
    return f'<recipient-region code="{code}"{p}/>'


CASES = {
    "C1": (_act("C1", sec("A", 60) + sec("B", 40), country("X", 50) + country("Y", 50) + region("R", 100)),
           {("A", "X", ""): 300, ("A", "Y", ""): 300, ("B", "X", ""): 200, ("B", "Y", ""): 200}),
    "C2": (_act("C2", sec("A", 30) + sec("B", 10)), {("A", None, None): 750, ("B", None, None): 250}),
    "C3": (_act("C3", sec("A") + sec("B"), country("X", 25) + region("R", 75)),
           {("A", "X", ""): 125, ("B", "X", ""): 125, ("A", "", "R"): 375, ("B", "", "R"): 375}),
    "C4": (_act("C4", sec("A", 0) + sec("B", 100, "2")), {(None, None, None): 1000}),
    "C5": (_act("C5", sec("A", 60) + sec("B", 40), country("X", 50) + country("Y", 50), '<sector code="C"/>'),
           {("C", "X", ""): 500, ("C", "Y", ""): 500}),
    "C6": (_act("C6", sec("A", 60) + sec("B", 40), country("X", 100), '<recipient-region code="R"/>'),
           {("A", None, "R"): 600, ("B", None, "R"): 400}),
    "C7": (_act("C7", sec("A", 50) + sec("B", -50)), {(None, None, None): 1000}),
}


@pytest.fixture(scope="module")
def allocation_folder():
    return make_tables([file_row("p", "alloc", activities(*[c[0] for c in CASES.values()]))], rates=RATES)


def test_allocation_cases(spark, allocation_folder):
    got = {}
    for r in rows(Q.transaction_breakdown(spark, allocation_folder)):
        key = (r["sector_code"], r["recipientcountry_code"], r["recipientregion_code"])
        got.setdefault(r["iatiidentifier"], {})[key] = round(r["value"], 6)
    for name, (_, expected) in CASES.items():
        assert got[name] == expected, name


def test_allocation_conserves_value(spark, allocation_folder):
    for r in rows(Q.allocation_conservation(spark, allocation_folder)):
        assert abs(r["allocated_value"] - r["value"]) < 1e-6
        assert abs(r["weight_sum"] - 1.0) < 1e-9


def test_near_duplicates_are_grouped(spark):
    from aidlake.plans import reports as R
    body = ('<title><narrative>Clean Water, for  villages</narrative></title>'
            '<activity-date type="1" iso-date="2020-01-01"/><budget><value>1000</value></budget>')
    same = ('<title><narrative>villages: clean water for</narrative></title>'
            '<activity-date type="1" iso-date="2020-01-01"/><budget><value>1001</value></budget>')
    other = ('<title><narrative>Roads</narrative></title>'
             '<activity-date type="1" iso-date="2020-01-01"/><budget><value>1000</value></budget>')
    folder = make_tables([file_row("p", "a", activities("<iati-identifier>A1</iati-identifier>" + body,
                                                          "<iati-identifier>R1</iati-identifier>" + other)),
                          file_row("q", "b", activities("<iati-identifier>B1</iati-identifier>" + same))],
                         rates=RATES)
    got = rows(R.near_duplicate_activities(spark, folder), ["iatiidentifier"])
    assert [(r["iatiidentifier"], r["group_size"], r["publishers"], r["group_id"]) for r in got] == [
        ("A1", 2, 2, "1"), ("B1", 2, 2, "1")]


def test_near_duplicates_without_a_start_date_are_grouped(spark):
    from aidlake.plans import reports as R
    body = "<title><narrative>Clean water</narrative></title><budget><value>1000</value></budget>"
    folder = make_tables([file_row("p", "a", activities("<iati-identifier>A1</iati-identifier>" + body)),
                          file_row("q", "b", activities("<iati-identifier>B1</iati-identifier>" + body))], rates=RATES)
    got = rows(R.near_duplicate_activities(spark, folder), ["iatiidentifier"])
    assert [(r["iatiidentifier"], r["start_date"], r["group_size"]) for r in got] == [("A1", None, 2), ("B1", None, 2)]
