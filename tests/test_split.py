"""Cells of the output tables; the file is made up for the test."""

from aidlake.operators.split import is_coded, is_link
from aidlake.plans.model import AidModel, cells_of

from .conftest import activities, file_row, make_tables, rows


def test_cells_hold_only_what_is_there(spark):
    folder = make_tables([file_row("p", "a", activities(
        "<iati-identifier>N1</iati-identifier><budget/><budget type=\"1\"><value currency=\"EUR\">5</value></budget>"))])
    cells = AidModel(spark, folder).cells.filter("table_name = 'budget'")
    assert {(r["_link"], r["field"], r["value"]) for r in rows(cells)} == {
        ("1.budget.1", "type", "1"), ("1.budget.1", "typename", "Original"), ("1.budget.1", "value", "5"),
        ("1.budget.1", "value_currency", "EUR"), ("1.budget.1", "_link", "1.budget.1"),
        ("1.budget.1", "_link_activity", "1"), ("1.budget.1", "iatiidentifier", "N1"), ("1.budget.1", "dataset", "a"), ("1.budget.1", "prefix", "p")}
    # Cells are not first gathered in an array per row, absent ones included.
    assert "inline(" not in cells._jdf.queryExecution().optimizedPlan().toString()


def test_types_are_counted_by_alike_rows(spark):
    """Counts equal those of the single cells, without making these."""
    folder = make_tables([file_row("p", "a", activities(
        "<iati-identifier>N1</iati-identifier><title><narrative> 2020-01-01 </narrative></title><budget/>"
        "<budget type=\"1\"><value currency=\"EUR\">5</value></budget><budget type=\"99\"><value>many</value></budget>"
        "<budget><period-start iso-date=\"2020-01-01\"/><value> 7.5 </value></budget>"))])
    m = AidModel(spark, folder)
    found = {(r["table_name"], r["field"], r["value_type"]): r["count"] for r in rows(m.catalog_parts[5])}
    assert {k[1:]: n for k, n in found.items() if k[0] == "budget"} == {
        ("type", "string"): 2, ("typename", "string"): 1, ("value", "number"): 2, ("value_currency", "string"): 1,
        ("periodstart_isodate", "datetime"): 1, ("_link", "key"): 3, ("_link_activity", "key"): 3, ("iatiidentifier", "string"): 3,
        ("dataset", "key"): 3, ("prefix", "key"): 3}
    assert found["activity", "title_narrative", "datetime"] == 1
    typed = {(r["table_name"], r["field"]) for r in rows(m.cells) if not (r["table_name"], r["field"], r["value"]) == ("budget", "value", "many")}
    assert typed == {k[:2] for k in found}


def test_only_wanted_fields_are_read(spark):
    folder = make_tables([file_row("p", "a", activities(
        "<iati-identifier>N1</iati-identifier><budget type=\"99\"><value currency=\"EUR\">5</value></budget>"))])
    m = AidModel(spark, folder)
    links = rows(cells_of(m, is_link).filter("table_name = 'budget'"))
    assert {(r["field"], r["value"]) for r in links} == {("_link", "1.budget.0"), ("_link_activity", "1")}
    codes = rows(cells_of(m, is_coded).filter("table_name = 'budget'"))
    assert {(r["field"], r["value"], r["kind"]) for r in codes} == {("type", "99", "code_unlisted")}
