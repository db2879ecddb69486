"""More reports against their plain-Python versions, on sf0.01 and on odd rows."""

import pytest

import brute
from doccorpus.plans import reports


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_crawl_chain_order_and_resume_cursors(spark, folder):
    want = brute.chains(folder)
    got = {(r.entity, r.cursor): (r.next_cursor, r.head_cursor, r.depth) for r in reports.crawl_chain_order(spark, folder).collect()}
    assert got == want
    chains = {}
    for (e, c), (n, head, depth) in want.items():
        chains.setdefault((e, head), []).append((depth, c, n))
    expect = {k: (len(v), max(v)[1], max(v)[2]) for k, v in chains.items()}
    got = {(r.entity, r.head_cursor): (r.n_pages, r.tail_cursor, r.resume_cursor) for r in reports.resume_cursors(spark, folder).collect()}
    assert got == expect


def test_entity_count_check(spark, folder):
    got = {(r.entity, r.request_url): (r.lo, r.hi, r.claimed, r.listed, r.gap) for r in reports.entity_count_check(spark, folder).collect()}
    assert got == brute.entity_count_check(folder)


def test_words_by_term_and_coverage(spark, folder):
    got = {(r.source, r.term): (r.n_files, r.n_bytes, r.n_words) for r in reports.words_by_term(spark, folder).collect()}
    assert got == brute.words_by_term(folder)
    got = {(r.source, r.term): (r.n_word_docs, r.n_done, r.coverage) for r in reports.ingest_coverage(spark, folder).collect()}
    assert got == brute.ingest_coverage(folder)


def test_page_retry_resolution(spark, folder):
    got = {r.request_url: (r.attempts, r.bad, r.first_ok_page_id, r.first_ok_at, r.resolved) for r in reports.page_retry_resolution(spark, folder).collect()}
    want = brute.retry_resolution(folder)
    assert {k: v[:3] + v[4:] for k, v in got.items()} == {k: v[:3] + v[4:] for k, v in want.items()}
    assert all((got[k][3] is None) == (want[k][3] is None) for k in want)


def test_listing_upsert_and_changes(spark, folder):
    got = {(r.source, r.doc_id): (r.file_path, r.last_updated, r.page_id, r.n_versions) for r in reports.listing_upsert(spark, folder).collect()}
    assert got == brute.upsert(folder)
    got = {(r.source, r.doc_id): (r.n_versions, r.n_paths) for r in reports.listing_changes(spark, folder).collect()}
    assert got == {k: v[:2] for k, v in brute.changes(folder).items()}


def test_record_audit(spark, folder):
    got = {r.source: (r.n_pages, r.n_records, r.n_no_path, r.n_dedup, r.n_doc_ids, r.max_page_records) for r in reports.record_audit(spark, folder).collect()}
    assert got == brute.record_audit(folder)


def test_error_log_parse(spark, folder):
    got = sorted((tuple(r) for r in reports.error_log_parse(spark, folder).collect()), key=repr)
    assert got == brute.error_log(folder)


def test_name_collisions(spark, folder):
    got = {r.doc_name: (r.n_paths, r.n_sources) for r in reports.name_collisions(spark, folder).collect()}
    assert got == brute.name_collisions(folder)


def test_census_summaries(spark, folder):
    census = brute.census(folder)
    exported = reports.census_export(spark, folder).collect()
    by_source = {}
    for (s, t, f), n in census.items():
        by_source.setdefault(s, []).append((t, f.encode("utf-8"), n))
    for r in exported:
        ordered = sorted(by_source[r.source])
        t, f, n = ordered[r.row_index]
        assert (r.term, r.file_format.encode("utf-8"), r.n_docs) == (t, f, n)
    assert len(exported) == len(census)
    total = sum(census.values())
    per_format = {}
    for (s, t, f), n in census.items():
        a = per_format.setdefault(f, [0, set()])
        a[0] += n
        a[1].add(s)
    got = {r.file_format: (r.n_docs, r.n_sources, round(r.share, 12)) for r in reports.census_all_sources(spark, folder).collect()}
    assert got == {f: (n, len(s), round(n / total, 12)) for f, (n, s) in per_format.items()}
