"""Every job that has reference SQL beside it returns the same rows as that SQL.

The SQL runs in DuckDB over the same Parquet tables, registered as views
under their names; rows are compared as multisets, floats to nine
significant digits, timestamps as UTC instants.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from platescope.plans import analysis, audits, history, laboratory, legacy, reports, results, stored, workbook_jobs
from platescope.streaming import monitor

MODULES = [analysis, audits, history, laboratory, legacy, reports, results, stored, workbook_jobs, monitor]
TABLES = ["well_channels", "plate_exports", "instruments", "plate_workbooks", "plate_controls"]


def cases():
    out = []
    for mod in MODULES:
        for name in sorted(dir(mod)):
            job = name[: -len("_SQL")].lower()
            if name.endswith("_SQL") and callable(getattr(mod, job, None)):
                out.append(pytest.param(mod, job, name, id=job))
    return out


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def canon(rows):
    rows = [tuple(norm(x) for x in r) for r in rows]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables_dir(request, tables_root):
    """The small tables with nulls, repeated rows and keys, and the smallest scale."""
    path = os.path.join(tables_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables in the test data folder")
    return path


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("mod,job,sql_name", cases())
def test_matches_reference_sql(spark, tables_dir, duck, mod, job, sql_name):
    df = getattr(mod, job)(spark, tables_dir)
    got = canon(df.collect())
    rel = duck.sql(getattr(mod, sql_name))
    want = canon(rel.fetchall())
    assert df.columns == list(rel.columns)
    assert len(got) == len(want)
    assert got == want
