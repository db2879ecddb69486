"""Crawl plans, crawl overlap, repair of the text store and speeches against plain-Python versions."""

import re
from collections import defaultdict

import pytest

import brute
from doccorpus.operators.extraction import extracted_fetches, text_store
from doccorpus.operators.listing import listing
from doccorpus.operators.repair import repair_plan, repaired_texts
from doccorpus.plans import reports
from doccorpus.sources import tables


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def known_ids(folder):
    ids = defaultdict(set)
    for r in brute.listing(folder):
        if r["doc_id"] is not None:
            ids[r["source"]].add(r["doc_id"])
    return ids


def check_ranges(planned, ids):
    rows = defaultdict(list)
    for r in planned.collect():
        rows[r.source].append(r)
    assert rows.keys() == ids.keys()
    for source, found in rows.items():
        found.sort(key=lambda r: r.range_no)
        assert [r.range_no for r in found] == list(range(1, 17))
        assert found[0].lo is None and found[-1].hi is None
        assert all(a.hi == b.lo and (a.lo is None or a.lo <= a.hi) for a, b in zip(found, found[1:]))
        for r in found:
            n = sum((r.lo is None or i > r.lo) and (r.hi is None or i <= r.hi) for i in ids[source])
            assert r.n_docs == n <= -(-len(ids[source]) // 8)


def test_crawl_ranges(spark, folder):
    check_ranges(reports.crawl_ranges(spark, folder), known_ids(folder))


def test_repair_leaves_nothing_to_extract(spark, folder):
    texts, quarantine = tables.text_files(spark, folder), tables.quarantine_log(spark, folder)
    flat, extracted = listing(tables.odata_pages(spark, folder)), text_store(extracted_fetches(tables.raw_docs(spark, folder))).cache()
    plan = {(r.source, r.doc_name): tuple(r)[2:] for r in reports.corpus_repair(spark, folder).collect()}

    listed, usable = {}, defaultdict(bool)
    for r in sorted(brute.listing(folder), key=lambda r: (r["page_id"], r["pos"])):
        if r["file_path"] is not None and r["file_path"].split(".")[-1] in brute.WORD_SUFFIXES:
            listed.setdefault((r["source"], r["doc_name"]), r["file_path"])
    for r in brute.rows(folder, "text_files"):
        usable[r["source"], r["file_name"].removesuffix(".txt")] |= bool(r["content"].split())
    blocked = {r["doc_name"] for r in brute.rows(folder, "quarantine_log")}
    fetches = {(r.source, r.doc_name): r.fetch_id for r in extracted.collect()}
    want = {}
    for name in listed.keys() | usable.keys():
        if name not in listed:
            want[name] = ("stray", None, None)
        elif usable[name]:
            want[name] = ("keep", None, None)
        elif name[1] in blocked:
            want[name] = ("quarantined", None, None)
        else:
            want[name] = ("extract", fetches[name], None) if name in fetches else ("fetch", None, listed[name])
    assert plan == want

    repaired, stray = repaired_texts(repair_plan(flat, texts, quarantine, extracted), texts, extracted)
    again = {(r.source, r.doc_name): r.action for r in repair_plan(flat, repaired, quarantine, extracted).collect()}
    assert again == {k: "keep" if v[0] == "extract" else v[0] for k, v in want.items() if v[0] != "stray"}
    assert {(r.source, r.file_name.removesuffix(".txt")) for r in stray.collect()} == {k for k, v in want.items() if v[0] == "stray"}


def speeches(text):
    margin = "".join(map(chr, [*range(9, 14), *range(28, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0x200E, 0x200F, 0xFEFF]))
    found = [[None]]
    for line in filter(None, (p.strip(margin) for p in re.split("[\x07\n-\r]", text))):
        if 2 <= len(line) <= 60 and line.endswith(":"):
            found.append([line[:-1].strip(margin)])
        else:
            found[-1].append(line)
    return {k: (s[0], "\n".join(s[1:]), sum(len(x.split()) for x in s[1:])) for k, s in enumerate(found) if k or len(s) > 1}


def test_protocol_speeches(spark, folder):
    want = {(r["file_id"], k): (r["source"], *s) for r in brute.rows(folder, "text_files") for k, s in speeches(r["content"]).items()}
    assert {(r.file_id, r.speech_no): tuple(r)[2:] for r in reports.protocol_speeches(spark, folder).collect()} == want


def test_speeches_of_made_up_texts(spark):
    texts = ["", ":", "a:", "x\ra:\nb\n\n a :\x07c\x0bd:", "\ufeffA B:\u200f\n" + "y" * 60 + ":\n" + "y" * 59 + ":", "a\u2028:\n\u2028 b \u0085", "::\n:::"]
    rows = [(k, "s", f"{k}.txt", text, None) for k, text in enumerate(texts)]
    from doccorpus.operators.speeches import protocol_speeches

    found = protocol_speeches(spark.createDataFrame(rows, tables.TEXT_FILES_SCHEMA)).collect()
    want = {(k, n): s for k, text in enumerate(texts) for n, s in speeches(text).items()}
    assert {(r.file_id, r.speech_no): tuple(r)[3:] for r in found} == want
