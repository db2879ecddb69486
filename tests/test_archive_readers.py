"""On-disk forms of the archive read back into table shapes: pages, originals, texts and CSV logs."""

import os

import pyarrow as pa
import pytest
from doccorpus.operators.census import census
from doccorpus.sources import archive, tables


def test_census_source_filter(spark, sf001):
    rows = census(tables.odata_pages(spark, sf001), sources=["DocBill"]).select("source").distinct().collect()
    assert [r.source for r in rows] == ["DocBill"]


def test_csv_logs(spark, scratch):
    path = os.path.join(scratch, "error_log.csv")
    # A made-up error log: one record whose error text spans two lines.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('doc,error\n"{\'Id\': 1, \'FilePath\': \'x/a.doc\'}","first line\nsecond, line"\n')
    rows = archive.read_log_csv(spark, path, "doc string, error string").collect()
    assert [(r.doc, r.error) for r in rows] == [("{'Id': 1, 'FilePath': 'x/a.doc'}", "first line\nsecond, line")]
    assert archive.read_log_csv(spark, os.path.join(scratch, "missing.csv"), "doc_name string").count() == 0
