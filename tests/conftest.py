"""Shared fixtures: a local Spark session and builders of small input folders."""

from __future__ import annotations

import os
import shutil
import tempfile
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aidlake.session import build_session

DATA = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA, "sf0.001")
MEDIUM = os.path.join(DATA, "sf0.01")

FILE_SCHEMA = pa.schema([
    ("file_path", pa.string()), ("prefix", pa.string()), ("dataset", pa.string()),
    ("snapshot_date", pa.date32()), ("fetched_at", pa.timestamp("us")), ("http_status", pa.int32()),
    ("content", pa.large_string()),
])


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="aidlake-test-ckpt-")
    s = build_session("local[4]", shuffle_partitions=4, extra={"spark.checkpoint.dir": folder})
    yield s
    s.stop()


def file_row(prefix, name, content, snapshot=date(2026, 12, 10), fetched=None, status=200):
    return {
        "file_path": f"{prefix}/{name}.xml", "prefix": prefix, "dataset": name, "snapshot_date": snapshot,
        "fetched_at": fetched or datetime(snapshot.year, snapshot.month, snapshot.day, 2, 0, 0),
        "http_status": status, "content": content,
    }


def make_tables(activity_rows, organisation_rows=(), rates=None) -> str:
    """A folder of input tables: the given files, and the dictionaries of the small scale."""
    folder = tempfile.mkdtemp(prefix="aidlake-test-tables-")
    pq.write_table(pa.Table.from_pylist(list(activity_rows), FILE_SCHEMA), f"{folder}/activity_files.parquet")
    pq.write_table(pa.Table.from_pylist(list(organisation_rows), FILE_SCHEMA), f"{folder}/organisation_files.parquet")
    for name in ("codelist_files", "codelist_mappings", "standard_elements", "registry_snapshots"):
        shutil.copy(f"{SMALL}/{name}.parquet", f"{folder}/{name}.parquet")
    if rates is None:
        shutil.copy(f"{SMALL}/exchange_rates.parquet", f"{folder}/exchange_rates.parquet")
    else:
        cols = ["date", "rate", "currency", "frequency", "source", "country_code", "country"]
        schema = pa.schema([(c, pa.float64() if c == "rate" else pa.string()) for c in cols])
        pq.write_table(pa.Table.from_pylist([dict(zip(cols, r)) for r in rates], schema),
                       f"{folder}/exchange_rates.parquet")
    return folder


def activities(*records, version="2.03"):
    """An activity file holding the given record bodies."""
    v = f' version="{version}"' if version else ""
    return (f'<?xml version="1.0" encoding="UTF-8"?>\n<iati-activities{v}>'
            + "".join(f"<iati-activity>{r}</iati-activity>" for r in records) + "</iati-activities>")


def rows(df, order=None):
    out = [r.asDict(recursive=True) for r in df.collect()]
    if order:
        out.sort(key=lambda r: tuple((r[k] is None, r[k] if r[k] is not None else 0) for k in order))
    return out
