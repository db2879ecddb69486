"""The remaining reports against plain Python, on sf0.01 and on odd rows."""

import json
import os
import re
from collections import Counter, defaultdict

import pytest

import brute
from doccorpus.operators.wordfile import extract
from doccorpus.plans import reports

BASE = "https://api.example.org/odata/Info.svc/"


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _entity_of_url(url):
    rest = brute.after(url, "Info.svc/")
    return None if rest is None else rest.split("?", 1)[0]


def test_page_archive_next_requests_and_names(spark, folder):
    want, nexts, names = {}, {}, {}
    for r in brute.rows(folder, "odata_pages"):
        page = brute.parse(r["body"])
        link = page.get("odata.nextLink") if page else None
        entity = brute.after(page.get("odata.metadata"), "$metadata#") if page else _entity_of_url(r["request_url"])
        want[r["page_id"]] = (entity, brute.skiptoken(r["request_url"]), brute.skiptoken(link), len(page["value"]) if page else None, page is not None)
        if page:
            nexts[r["page_id"]] = None if link is None else BASE + link.split("?")[0] + "?$format=json&$" + link.split("?$", 1)[1]
            names[("odata_pages", r["page_id"])] = link.replace("?$skiptoken=", "_") if link else "last_json"
    for r in brute.rows(folder, "meta_pages"):
        page = brute.parse(r["body"])
        if page:
            link = page.get("odata.nextLink")
            names[("meta_pages", r["page_id"])] = link.replace("?$skiptoken=", "_") if link else "last_json"
    got = {r.page_id: (r.entity, r.request_cursor, r.next_cursor, r.n_records, r.valid) for r in reports.page_archive_load(spark, folder).collect()}
    assert got == want
    assert {r.page_id: r.next_url for r in reports.next_requests(spark, folder).collect()} == nexts
    assert {(r.table, r.page_id): r.page_name for r in reports.page_names(spark, folder).collect()} == names


def test_metadata_page_audit(spark, folder):
    acc = {}
    for r in brute.rows(folder, "meta_pages"):
        page = brute.parse(r["body"])
        entity = brute.after(page.get("odata.metadata"), "$metadata#") if page else _entity_of_url(r["request_url"])
        a = acc.setdefault(entity, [0, 0, 0, set(), 0])
        a[0] += 1
        if page is None:
            a[1] += 1
            continue
        a[2] += len(page["value"])
        a[3].update(x.get("Id") for x in page["value"] if x.get("Id") is not None)
        a[4] += "odata.nextLink" not in page
    got = {r.entity: (r.n_rows, r.n_bad, r.n_records, r.n_ids, r.n_last) for r in reports.metadata_page_audit(spark, folder).collect()}
    assert got == {e: (a[0], a[1], a[2], len(a[3]), a[4]) for e, a in acc.items()}


def test_shares(spark, folder):
    census = brute.census(folder)
    per = defaultdict(lambda: [0, 0, 0, 0, set()])
    for (s, t, f), n in census.items():
        a = per[s]
        a[0] += n
        a[1] += n if f == "doc" else 0
        a[2] += n if f == "docx" else 0
        a[3] += n if t == -1 else 0
        if t != -1:
            a[4].add(t)
    got = {r.source: (r.n_docs, r.n_doc, r.n_docx, r.word_share) for r in reports.word_format_share(spark, folder).collect()}
    assert got == {s: (a[0], a[1], a[2], (a[1] + a[2]) / a[0]) for s, a in per.items()}
    got = {r.source: (r.n_docs, r.n_unknown, r.unknown_share, r.n_terms) for r in reports.unknown_term_share(spark, folder).collect()}
    assert got == {s: (a[0], a[3], a[3] / a[0], len(a[4])) for s, a in per.items()}


def test_listing_dedup_copies_and_wide(spark, folder):
    flat = brute.listing(folder)
    fields = brute.all_fields(flat)
    copies = Counter(
        (x["source"], x["term"], x["file_format"], brute.record_key(x["record"], fields)) for x in flat if x["file_path"] is not None
    )
    got = Counter((r.source, r.doc_id, r.file_path, r.term, r.file_format, r.last_updated, r.n_copies) for r in reports.listing_dedup(spark, folder).collect())
    want = Counter()
    for (s, t, f, key), n in copies.items():
        rec = dict(zip(fields, json.loads(key)))
        want[(s, rec.get("Id"), rec.get("FilePath"), t, f, rec.get("LastUpdated"), n)] += 1
    assert got == want
    wide = {(r.page_id, r.pos): r.asDict() for r in reports.listing_wide(spark, folder).collect()}
    for x in flat:
        row = wide[(x["page_id"], x["pos"])]
        assert {k: row[k] for k in fields if k in row} == {k: x["record"].get(k) for k in fields if k in row}
    assert len(wide) == len(flat)


def test_record_path_parts(spark, folder):
    paths = {x["file_path"] for x in brute.listing(folder) if x["file_path"] is not None}
    want = {
        p: (p.split("/")[-1], p.split(".")[-1], brute.file_format(p), brute.path_term(p), p.split(".")[-1] in brute.WORD_SUFFIXES)
        for p in paths
    }
    got = {r.file_path: (r.doc_name, r.suffix, r.file_format, r.path_term, r.is_word) for r in reports.record_path_parts(spark, folder).collect()}
    assert got == want


def test_page_counters_and_refetch(spark, folder):
    decisions = brute.triage(folder)
    per_page = defaultdict(Counter)
    sizes = {}
    for r in brute.rows(folder, "odata_pages"):
        page = brute.parse(r["body"])
        if page is not None:
            sizes[r["page_id"]] = len(page["value"])
            per_page[r["page_id"]]
    for (pid, _), d in decisions.items():
        per_page[pid][d] += 1
    got = {r.page_id: (r.n_records, r.n_process, r.n_done, r.n_not_word, r.n_corrupt, r.n_duplicate, r.n_error) for r in reports.page_counters(spark, folder).collect()}
    names = ["process", "done", "not_word", "corrupt", "duplicate", "error"]
    assert got == {p: (sizes[p], *[c[n] for n in names]) for p, c in per_page.items()}

    fetches = defaultdict(list)
    for r in brute.rows(folder, "raw_docs"):
        fetches[(r["source"], r["file_path"])].append(r)
    flat = {(x["page_id"], x["pos"]): x for x in brute.listing(folder)}
    want = {}
    for k, d in decisions.items():
        x = flat[k]
        if d == "process" and (x["source"], x["file_path"]) in fetches:
            fs = fetches[(x["source"], x["file_path"])]
            last = max(fs, key=lambda r: (r["fetched_at"], r["fetch_id"]))
            want[(x["source"], x["doc_name"])] = (len(fs), sum(r["http_status"] == 200 for r in fs), last["http_status"], last["fetched_at"])
    got = {(r.source, r.doc_name): (r.n_prior, r.n_ok, r.last_status, r.last_fetched_at) for r in reports.refetch_candidates(spark, folder).collect()}
    assert {k: v[:3] for k, v in got.items()} == {k: v[:3] for k, v in want.items()}


def test_mark_words_and_clean_totals(spark, folder):
    texts = brute.rows(folder, "text_files")
    got = {r.file_id: r.mark_words for r in reports.word_counts_clean(spark, folder).collect()}
    assert got == {r["file_id"]: sum(1 for w in r["content"].split() if set(w) == {"\x07"}) for r in texts}
    acc = defaultdict(lambda: [0, 0])
    for s in brute.SOURCES:
        acc[s]
    for r in texts:
        acc[r["source"]][0] += len(r["content"].split())
        acc[r["source"]][1] += brute.words(r["content"], True)
    got = {r.source: (r.n_words, r.n_words_clean, r.mark_share) for r in reports.corpus_totals_clean(spark, folder).collect()}
    assert got == {s: (w, c, (w - c) / w if w else None) for s, (w, c) in acc.items()}


def _python_texts(folder):
    out = {}
    for r in brute.rows(folder, "raw_docs"):
        if r["http_status"] != 200:
            continue
        e = extract(r["content"])
        text = None
        if e.kind == "legacy":
            text = e.body
        elif e.kind == "package":
            kept = [b for b in e.text_boxes if b.split()]
            text = e.body + (" " + "\n".join(kept) if kept else "")
        out[r["fetch_id"]] = (r, e, text)
    return out


def test_extraction_reports_on_real_rows(spark, folder):
    py = _python_texts(folder)
    got = {r.fetch_id: (r.kind, r.text, r.blank, r.n_bytes, r.n_words) for r in reports.document_extraction(spark, folder).collect()}
    want = {
        i: (e.kind, t, None if t is None else not t.split(), None if t is None else len(t.encode()), None if t is None else len(t.split()))
        for i, (r, e, t) in py.items()
    }
    assert got == want
    boxes = {r.fetch_id: (list(r.text_boxes), r.n_boxes) for r in reports.extract_docx_text_boxes(spark, folder).collect()}
    assert boxes == {i: (e.text_boxes, len(e.text_boxes)) for i, (r, e, t) in py.items() if e.kind == "package"}
    body = {r.fetch_id: (r.body, r.n_paragraphs) for r in reports.extract_docx_body(spark, folder).collect()}
    assert body == {i: (e.body, e.n_paragraphs) for i, (r, e, t) in py.items() if e.kind == "package"}


def test_text_store_and_merge(spark, folder):
    py = _python_texts(folder)
    best = {}
    for i, (r, e, t) in py.items():
        if t is None or not t.split():
            continue
        key = (r["source"], r["file_path"].split("/")[-1])
        if key not in best or (best[key][0]["fetched_at"], best[key][0]["fetch_id"]) < (r["fetched_at"], r["fetch_id"]):
            best[key] = (r, t)
    got = {(r.source, r.doc_name): (r.file_name, r.fetch_id, r.text) for r in reports.text_store(spark, folder).collect()}
    assert got == {k: (k[1] + ".txt", r["fetch_id"], t) for k, (r, t) in best.items()}
    existing = {(r["source"], r["file_name"]): r["content"] for r in brute.rows(folder, "text_files")}
    incoming = {(s, n + ".txt"): t for (s, n), (r, t) in best.items()}
    want = {}
    for k in set(existing) | set(incoming):
        if k not in existing:
            want[k] = ("insert", len(incoming[k].encode()))
        elif k not in incoming:
            want[k] = ("keep", len(existing[k].encode()))
        elif existing[k] == incoming[k]:
            want[k] = ("same", len(existing[k].encode()))
        else:
            want[k] = ("update", len(incoming[k].encode()))
    got = {(r.source, r.file_name): (r.action, r.n_bytes) for r in reports.text_store_merge(spark, folder).collect()}
    assert got == want


def test_ingest_log_reports(spark, folder):
    decisions = brute.triage(folder)
    outcomes = brute.ingest_outcomes(folder, decisions)
    flat = {(x["page_id"], x["pos"]): x for x in brute.listing(folder)}
    latest = {}
    for r in brute.rows(folder, "raw_docs"):
        key = (r["source"], r["file_path"])
        if key not in latest or (latest[key]["fetched_at"], latest[key]["fetch_id"]) < (r["fetched_at"], r["fetch_id"]):
            latest[key] = r
    want_errors = {}
    for k, d in decisions.items():
        if d == "error":
            want_errors[k] = ("no_path", None)
        elif outcomes.get(k) == "error":
            want_errors[k] = ("fetch_raised", latest[(flat[k]["source"], flat[k]["file_path"])]["error"])
    got = {(r.page_id, r.pos): (r.reason, r.error) for r in reports.ingest_errors(spark, folder).collect()}
    assert got == want_errors
    got = {(r.page_id, r.pos): r.outcome for r in reports.download_log_rows(spark, folder).collect()}
    assert got == {k: o for k, o in outcomes.items() if o != "error"}
    blocked = {r["doc_name"] for r in brute.rows(folder, "quarantine_log")}
    corrupt = Counter(flat[k]["doc_name"] for k, o in outcomes.items() if o == "corrupt")
    got = {r.doc_name: r.n_records for r in reports.quarantine_append(spark, folder).collect()}
    assert got == {n: c for n, c in corrupt.items() if n not in blocked}


def test_ingest_outcome_summary(spark, folder):
    decisions = brute.triage(folder)
    outcomes = brute.ingest_outcomes(folder, decisions)
    flat = {(x["page_id"], x["pos"]): x for x in brute.listing(folder)}
    acc = defaultdict(lambda: [0, set()])
    for k, d in decisions.items():
        a = acc[(flat[k]["source"], d, outcomes.get(k))]
        a[0] += 1
        if flat[k]["doc_name"] is not None:
            a[1].add(flat[k]["doc_name"])
    got = {(r.source, r.decision, r.outcome): (r.n_records, r.n_docs) for r in reports.ingest_outcome_summary(spark, folder).collect()}
    assert got == {k: (n, len(names)) for k, (n, names) in acc.items()}


def test_text_store_drift(spark, folder):
    py = _python_texts(folder)
    latest = {}
    for i, (r, e, t) in py.items():
        if e.kind not in ("package", "legacy"):
            continue
        key = (r["source"], r["file_path"].split("/")[-1])
        if key not in latest or (latest[key][0]["fetched_at"], latest[key][0]["fetch_id"]) < (r["fetched_at"], r["fetch_id"]):
            latest[key] = (r, t)
    want = {}
    for f in brute.rows(folder, "text_files"):
        hit = latest.get((f["source"], brute.strip_txt(f["file_name"])))
        if hit is None:
            want[f["file_id"]] = (None, "no_fetch")
        else:
            r, t = hit
            state = "blank_now" if not t.split() else ("same" if t == f["content"] else "differs")
            want[f["file_id"]] = (r["fetch_id"], state)
    got = {r.file_id: (r.fetch_id, r.state) for r in reports.text_store_drift(spark, folder).collect()}
    assert got == want


def test_document_versions(spark, folder):
    import hashlib

    acc = defaultdict(list)
    for r in brute.rows(folder, "raw_docs"):
        if r["http_status"] == 200 and r["content"] is not None:
            acc[(r["source"], r["file_path"].split("/")[-1])].append(r)
    want = {}
    for k, fs in acc.items():
        digests = {hashlib.sha256(r["content"]).hexdigest() for r in fs}
        last = max(fs, key=lambda r: (r["fetched_at"], r["fetch_id"]))
        cur = hashlib.sha256(last["content"]).hexdigest()
        since = min(r["fetched_at"] for r in fs if hashlib.sha256(r["content"]).hexdigest() == cur)
        want[k] = (len(fs), len(digests), last["fetch_id"], since.replace(tzinfo=None))
    got = {(r.source, r.doc_name): (r.n_fetches, r.n_versions, r.current_fetch_id, r.current_since) for r in reports.document_versions(spark, folder).collect()}
    assert got == want


def test_census_csv_text(spark, folder, scratch):
    import csv

    from doccorpus.operators.census import census, census_export, write_census_csv
    from doccorpus.sources import tables

    exported = census_export(census(tables.odata_pages(spark, folder)))
    paths = write_census_csv(exported, os.path.join(scratch, "csv"))
    rows = {}
    for r in exported.collect():
        rows.setdefault(r.source, []).append(r)
    assert sorted(os.path.basename(p) for p in paths) == sorted(f"{s}_summary_per_term.csv" for s in rows)
    for s, rs in rows.items():
        with open(os.path.join(scratch, "csv", f"{s}_summary_per_term.csv"), encoding="utf-8", newline="") as fh:
            lines = list(csv.reader(fh))
        assert lines[0] == ["", "term", "file_format", "n_docs", "source"]
        body = [[str(r.row_index), str(r.term), r.file_format, str(r.n_docs), r.source] for r in sorted(rs, key=lambda r: r.row_index)]
        assert lines[1:] == body


def test_current_listing_counts_versions_of_records_without_id(spark):
    from doccorpus.operators.listing import current_listing, merge_listing

    # Made-up upsert rows: two versions of one document and one record without an Id.
    rows = [
        ("DocBill", 1, ("2026-01-01 00:00:00", 1, 0, "a.doc", "t1"), "v1"),
        ("DocBill", 1, ("2026-01-02 00:00:00", 2, 0, "a.doc", "t2"), "v2"),
        ("DocBill", None, ("2026-01-01 00:00:00", 1, 1, "b.doc", "t1"), "v3"),
    ]
    schema = (
        "source string, doc_id long, latest struct<fetched_at: string, page_id: long, pos: int, file_path: string, "
        "last_updated: string>, version string"
    )
    batch = spark.createDataFrame(rows, schema)
    latest, versions = merge_listing(None, None, batch)
    got = {(r.doc_id, r.last_updated, r.n_versions) for r in current_listing(latest, versions).collect()}
    assert got == {(1, "t2", 2), (None, "t1", 1)}
    again_latest, again_versions = merge_listing(latest, versions, batch)
    assert {tuple(r) for r in current_listing(again_latest, again_versions).collect()} == {
        tuple(r) for r in current_listing(latest, versions).collect()
    }


def test_term_document_growth(spark, folder):
    first = {}
    for x in brute.listing(folder):
        if x["doc_id"] is None:
            continue
        key = (x["source"], x["doc_id"])
        order = (x["fetched_at"], x["page_id"], x["pos"])
        if key not in first or order < first[key][0]:
            first[key] = (order, x["term"])
    per = Counter()
    for (s, _), ((at, _, _), term) in first.items():
        per[(s, term, (at.year, at.month))] += 1
    got = {(r.source, r.term, (r.month.year, r.month.month)): r.n_new_docs for r in reports.term_document_growth(spark, folder).collect()}
    assert got == dict(per)
