"""Document history, word use and the released corpus against plain-Python versions, on sf0.01 and on odd rows."""

import json
import os
from collections import Counter, defaultdict
from datetime import datetime
from math import log

import pytest

import brute
from doccorpus.plans import reports
from doccorpus.sources import tables


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def history(folder):
    flat = brute.listing(folder)
    fields = sorted(brute.all_fields(flat))
    seen = defaultdict(list)
    for r in flat:
        if r["doc_id"] is not None:
            seen[r["source"], r["doc_id"]].append(((r["fetched_at"], r["page_id"], r["pos"]), r["record"]))
    out = {}
    for (source, doc), rows in seen.items():
        versions = []
        for (at, _, _), record in sorted(rows, key=lambda x: x[0]):
            last = versions[-1]["record"] if versions else {}
            changed = [f for f in fields if record.get(f) != last.get(f)]
            if versions and not changed:
                versions[-1]["n"] += 1
            else:
                versions.append({"from": at, "record": record, "n": 1, "changed": changed if versions else []})
        for k, v in enumerate(versions):
            until = versions[k + 1]["from"] if k + 1 < len(versions) else None
            out[source, doc, k + 1] = (v["from"], until, v["n"], v["changed"], v["record"].get("FilePath"), v["record"].get("LastUpdated"))
    return out


def rows_of(versions):
    return {(r.source, r.doc_id, r.version): tuple(r)[3:] for r in versions.collect()}


def naive(found):
    """Times as the tables' readers give them in Python: with or without a zone, compared alike."""
    return {k: tuple(x.replace(tzinfo=None) if hasattr(x, "tzinfo") else x for x in v) for k, v in found.items()}


def test_listing_history(spark, folder):
    want = naive(history(folder))
    assert naive(rows_of(reports.listing_history(spark, folder))) == want


def first_terms(folder):
    terms = {}
    for r in sorted(brute.listing(folder), key=lambda r: (r["page_id"], r["pos"])):
        terms.setdefault((r["source"], r["doc_name"]), r["term"])
    return terms


def frequencies(folder):
    terms, uses, files = first_terms(folder), defaultdict(Counter), defaultdict(Counter)
    for r in brute.rows(folder, "text_files"):
        key = r["source"], terms.get((r["source"], r["file_name"].removesuffix(".txt")))
        words = r["content"].replace("\x07", " ").split()
        uses[key].update(words)
        files[key].update(set(words))
    return uses, files


def test_word_frequencies(spark, folder):
    uses, files = frequencies(folder)
    want = {(*k, w): (n, files[k][w], n * 1_000_000 / sum(c.values())) for k, c in uses.items() for w, n in c.items()}
    got = {(r.source, r.term, r.word): (r.n_uses, r.n_files, r.per_million) for r in reports.word_frequencies(spark, folder).collect()}
    assert got == want


def test_distinctive_words(spark, sf001):
    uses, _ = frequencies(sf001)
    want = {}
    for (source, term), own in uses.items():
        others = sum((c for k, c in uses.items() if k[0] == source and k[1] != term), Counter())
        c, d, found = sum(own.values()), sum(others.values()), []
        for word, a in own.items():
            b = others[word]
            if d and a * d > b * c:
                q = (a + b) / (c + d)
                found.append((-2 * (a * log(a / (c * q)) + (b * log(b / (d * q)) if b else 0)), word, a, b))
        want |= {(source, term, k + 1): (s, w, a, b) for k, (s, w, a, b) in enumerate(sorted(found)[:100])}
    got = {(r.source, r.term, r.rank): r for r in reports.distinctive_words(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for key, (score, word, a, b) in want.items():
        r = got[key]
        assert r.score == pytest.approx(-score, rel=1e-9)
        assert (r.word, r.n_uses, r.n_other) == (word, a, b) or sum(abs(x[0] - score) < 1e-6 for x in want.values()) > 1


def test_corpus_release(spark, folder):
    latest = {}
    for r in brute.listing(folder):
        key, at = (r["source"], r["doc_name"]), (r["fetched_at"], r["page_id"], r["pos"])
        if r["doc_name"] is not None and (key not in latest or at > latest[key][0]):
            latest[key] = at, r
    sessions = {}
    for r in brute.rows(folder, "meta_pages"):
        page = brute.parse(r["body"])
        if page and page["odata.metadata"].endswith("$metadata#PlenumSession"):
            for pos, x in enumerate(page["value"]):
                at = r["fetched_at"], r["page_id"], pos
                if x.get("Id") is not None and (x["Id"] not in sessions or at > sessions[x["Id"]][0]):
                    sessions[x["Id"]] = at, x
    want = {}
    for t in brute.rows(folder, "text_files"):
        name = t["file_name"].removesuffix(".txt")
        if not t["content"].split() or (t["source"], name) not in latest:
            continue
        r = latest[t["source"], name][1]
        x = r["record"]
        parent = next((x[f] for f in ("BillId", "PlenumSessionId", "CommitteeSessionId") if x.get(f) is not None), None)
        session = sessions.get(x.get("PlenumSessionId"), (None, {}))[1]
        want[t["file_id"]] = (
            t["source"], name, r["doc_id"], r["file_path"], r["term"], x.get("GroupTypeDesc"), parent,
            session.get("Number"), session.get("StartDate"), len(t["content"].split()), t["content"],
        )
    assert {r.file_id: tuple(r)[1:] for r in reports.corpus_release(spark, folder).collect()} == want
