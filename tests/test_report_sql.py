"""Reports against their SQL statements, run by DuckDB over the same tables."""

import datetime
import os

import duckdb
import pytest

from doccorpus.plans import reports
from doccorpus.plans.report_sql import report_sql

TABLES = ["odata_pages", "meta_pages", "raw_docs", "text_files", "quarantine_log", "error_log", "entity_counts"]


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


@pytest.mark.parametrize("name", sorted(report_sql()))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_its_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    cur = con.execute(report_sql()[name])
    cols = [d[0] for d in cur.description]
    want = sorted((tuple(_norm(v) for v in row) for row in cur.fetchall()), key=repr)
    df = getattr(reports, name)(spark, folder)
    assert df.columns == cols
    got = sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=repr)
    assert got == want
