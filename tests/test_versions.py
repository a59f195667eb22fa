"""Histories and repeated activities on made-up fetches."""

from datetime import date, datetime

from aidlake.plans import versions as V

from .conftest import activities, file_row, make_tables, rows

RATES = [(f"2026-{m:02d}-01", 1.0, "USD", "M", "x", "US", "x") for m in range(1, 13)]


def _activity(name, title, status="2", end=None):
    dates = f'<activity-date type="3" iso-date="{end}"/>' if end else ""
    return (f"<iati-identifier> {name} </iati-identifier><title><narrative>{title}</narrative></title>"
            f'<activity-status code="{status}"/>{dates}')


def test_history(spark):
    day = lambda d: date(2026, 12, d)
    a, b = _activity("A", "One"), _activity("B", "Bee", end="2027-01-01")
    fetches = [
        file_row("p", "f", activities(a, b, _activity("A", "Second of that name")), day(2)), file_row("p", "f", activities(b, a), day(4)),
        file_row("p", "f", activities(_activity("A", "One", "3")), day(6)), file_row("p", "f", activities(a)[:-8], day(7)),
        file_row("p", "f", activities(_activity("A", "One", "3"), b), day(8)), file_row("p", "f", activities(a), day(8), datetime(2026, 12, 1)),
        file_row("p", "f", activities(_activity(" ", "Nameless")), day(9)), file_row("p", "f", None, day(10), status=500),
        file_row("q", "g", activities(a), day(5)), file_row("q", "g", activities(a), day(5)),
    ]
    got = rows(V.activity_history(spark, make_tables(fetches)))
    end = datetime(2027, 1, 1)
    assert sorted((r["file_path"][0], r["iatiidentifier"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["title_narrative"],
                   r["activitystatus_code"], r["plannedend"]) for r in got) == [
        ("p", "A", 2, 6, "One", "2", None), ("p", "A", 6, 9, "One", "3", None),
        ("p", "B", 2, 6, "Bee", "2", end), ("p", "B", 8, 9, "Bee", "2", end), ("q", "A", 5, None, "One", "2", None)]


def test_history_parses_each_version_once(spark):
    """The plan that is left after the usable fetches were found calls the strict parser in one place."""
    history = V.activity_history(spark, make_tables([file_row("p", "f", activities(_activity("A", "One")))]))
    assert history._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_repeated_activities(spark):
    def record(name, updated, *values):
        money = "".join(f'<transaction><transaction-type code="{t}"/><value currency="USD" value-date="2026-12-01">{v}</value></transaction>'
                        for t, v in values)
        return f'<iati-activity last-updated-datetime="{updated}"><iati-identifier>{name}</iati-identifier>{money}</iati-activity>'
    body = activities("").replace("<iati-activity></iati-activity>", "".join([
        record("A", "2026-01-02T00:30:00+02:00", ("3", 5), ("4", 2), ("1", 100)), record(" A", "2026-01-01T23:00:00.5", ("3", 11)),
        record("A", "2027-01-01", ("3", 17)), record("a", "x"), record("B", "2026-01-01T00:00:00Z", ("3", 1), ("3", "bad")),
        record("B", "2026-01-01T01:00:00+01:00", ("4", 4)), record("", "2026-01-01T00:00:00Z", ("3", 1000))]))
    got = rows(V.resolve_repeated_activities(spark, make_tables([file_row("p", "f", body)], rates=RATES)), ["iatiidentifier"])
    assert [tuple(r.values()) for r in got] == [("A", 3, "2", 11.0, 24.0), ("B", 2, "5", 1.0, 4.0), ("a", 1, "4", None, None)]
