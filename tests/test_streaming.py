"""Streaming jobs over tables split into several files: results equal the batch reports, restarts included."""

import glob
import os

import pyarrow.parquet as pq
import pytest

from doccorpus.plans import reports
from doccorpus.sources import tables
from doccorpus.streaming import jobs


def _split(src_folder, dst_folder, table, n_parts, key, upto=None):
    """Write ``table`` sorted by ``key`` as ``n_parts`` files of a table folder (first ``upto`` parts only)."""
    t = pq.read_table(os.path.join(src_folder, f"{table}.parquet")).sort_by(key)
    out = os.path.join(dst_folder, f"{table}.parquet")
    os.makedirs(out, exist_ok=True)
    step = -(-t.num_rows // n_parts)
    for i in range(n_parts if upto is None else upto):
        pq.write_table(t.slice(i * step, step), os.path.join(out, f"part-{i:03d}.parquet"))


def _rows(df, key):
    return sorted(tuple(r) for r in df.select(*key).collect())


def test_census_stream_with_restart(spark, sf001, scratch):
    data = os.path.join(scratch, "data")
    _split(sf001, data, "odata_pages", 6, "page_id", upto=3)
    out = os.path.join(scratch, "out")
    jobs.census_stream(spark, data, out)
    _split(sf001, data, "odata_pages", 6, "page_id")
    got = jobs.census_stream(spark, data, out)
    cols = ["source", "term", "file_format", "n_docs"]
    assert _rows(got, cols) == _rows(reports.census_page_mode(spark, sf001), cols)


def test_listing_stream_with_restart(spark, sf001, scratch):
    data = os.path.join(scratch, "data")
    _split(sf001, data, "odata_pages", 4, "page_id", upto=2)
    out = os.path.join(scratch, "out")
    jobs.listing_stream(spark, data, out)
    _split(sf001, data, "odata_pages", 4, "page_id")
    got = jobs.listing_stream(spark, data, out)
    cols = ["page_id", "pos", "source", "doc_id", "file_path", "doc_name", "term", "file_format"]
    assert _rows(got, cols) == _rows(reports.listing_records(spark, sf001), cols)


def test_corpus_totals_stream(spark, sf001, scratch):
    data = os.path.join(scratch, "data")
    _split(sf001, data, "text_files", 5, "file_id", upto=2)
    out = os.path.join(scratch, "out")
    jobs.corpus_totals_stream(spark, data, out)
    _split(sf001, data, "text_files", 5, "file_id")
    got = jobs.corpus_totals_stream(spark, data, out)
    cols = ["source", "n_files", "n_bytes", "volume_mb", "n_words"]
    assert _rows(got, cols) == _rows(reports.corpus_totals(spark, sf001), cols)


@pytest.mark.parametrize(
    "report, table, key, written",
    [
        ("census_stream", "odata_pages", "page_id", "census/batch=*"),
        ("corpus_totals_stream", "text_files", "file_id", "totals/batch=*"),
        ("corpus_ingest_stream", "odata_pages", "page_id", "results/run_id=*"),
    ],
)
def test_small_files_share_a_micro_batch(spark, scratch, monkeypatch, report, table, key, written):
    source, data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), os.path.join(scratch, "data")
    _split(source, data, table, 6, key)
    if report == "corpus_ingest_stream":
        _ingest_tables(source, data)
    monkeypatch.setattr("doccorpus.session.work_dir", lambda spark, name: os.path.join(scratch, "out"))
    assert getattr(reports, report)(spark, data).count() > 0
    assert len(glob.glob(os.path.join(scratch, "out", written))) == 1


def test_extraction_stream(spark, sf001, scratch):
    data = os.path.join(scratch, "data")
    _split(sf001, data, "raw_docs", 3, "fetch_id")
    got = jobs.extraction_stream(spark, data, os.path.join(scratch, "out"))
    cols = ["fetch_id", "source", "doc_name", "text", "blank", "n_bytes", "n_words"]
    want = reports.docx_texts(spark, sf001).unionByName(reports.extract_doc_legacy(spark, sf001))
    assert _rows(got, cols) == _rows(want, cols)


def _ingest_tables(src, dst):
    for t in ("raw_docs", "text_files", "quarantine_log"):
        pq.write_table(pq.read_table(os.path.join(src, f"{t}.parquet")), os.path.join(dst, f"{t}.parquet"))
