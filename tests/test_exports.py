"""The written tables of a run agree with its catalogs. All records are made up for the tests."""

import pytest
from aidlake.plans import reports as R

from .conftest import activities, file_row, make_tables, rows

PAID = (
    '<iati-identifier>QZ-1</iati-identifier><reporting-org ref="R"/><title><narrative>One</narrative></title>'
    '<recipient-country code="KE"/><sector code="11110" percentage="50"/><sector code="12110" percentage="50"/>'
    '<transaction><transaction-type code="3"/><transaction-date iso-date="2024-01-30"/>'
    '<value currency="USD" value-date="2024-01-30">100</value></transaction>'
    '<transaction><transaction-type code="3"/><value currency="USD" value-date="2024-01-30">50</value>'
    '<sector code="11110"/></transaction>'
)
UNPAID = '<iati-identifier>QZ-{}</iati-identifier><transaction><transaction-type code="3"/>{}</transaction>'


@pytest.fixture(scope="module")
def folder():
    return make_tables([file_row("pub", "pub-1", activities(PAID))])


def test_empty_values_are_problems(spark):
    values = ['<value currency="USD"/>', "<value/>", "<value></value>", "", "<value>1</value>"]
    folder = make_tables([
        file_row("new", "new", activities(*[UNPAID.format(i, v) for i, v in enumerate(values)])),
        file_row("old", "old", activities(*[UNPAID.format(i + 10, v) for i, v in enumerate(values)], version="1.03"))])
    found = {r["iatiidentifier"]: r["errors"] for r in rows(R.validate_activity_records(spark, folder))}
    assert found == {f"QZ-{i}": "not a decimal at transaction/value" for i in (0, 1, 2, 10, 11, 12)}
