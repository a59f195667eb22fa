"""Queries that SQL can state, compared with that SQL run by DuckDB on the same tables."""

import duckdb
import pytest

from aidlake.operators.catalog import FIELD_DICTIONARY_DUCKDB_SQL
from aidlake.operators.currency import MONTHLY_RATES_SQL
from aidlake.plans import queries as Q
from aidlake.sources.codelists import CODELIST_LOOKUP_SQL
from aidlake.sources.files import LATEST_FILE_VERSIONS_SQL

from .conftest import DATA

TABLES = ["activity_files", "organisation_files", "exchange_rates", "codelist_files", "codelist_mappings",
          "standard_elements", "registry_snapshots"]


def duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def norm(rows, cols):
    out = []
    for r in rows:
        out.append(tuple(round(r[c], 9) if isinstance(r[c], float) else r[c] for c in cols))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("monthly_rates", MONTHLY_RATES_SQL),
    ("codelist_lookup", CODELIST_LOOKUP_SQL),
    ("latest_file_versions", LATEST_FILE_VERSIONS_SQL),
    ("field_dictionary", FIELD_DICTIONARY_DUCKDB_SQL),
])
def test_against_sql(spark, scale, name, sql):
    folder = f"{DATA}/{scale}"
    got = [r.asDict() for r in getattr(Q, name)(spark, folder).collect()]
    want = duck(folder, sql)
    cols = list(want[0].keys()) if want else []
    assert norm(got, cols) == norm(want, cols)
