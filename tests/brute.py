"""Plain-Python versions of the reports, written straight from their definitions.

They read the tables with pyarrow and loop over rows with ``json`` and
``str.split``; slow, but independent of Spark, so the Spark results can be
checked against them row for row on small tables.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

PREFIX = "https://files.example.org//"
WORD_SUFFIXES = {"doc", "DOC", "docx", "DOCX"}
SOURCES = ("DocBill", "DocPlenumSession", "DocCommitteeSession")
def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def parse(body):
    try:
        page = json.loads(body)
    except (TypeError, ValueError):
        return None
    if isinstance(page, dict) and isinstance(page.get("value"), list):
        return page
    return None


def after(text, token):
    if text is None or token not in text:
        return None
    return text.split(token, 1)[1]


def path_term(path):
    rest = after(path, PREFIX)
    if rest is None:
        return None
    seg = rest.split("/", 1)[0]
    if re.fullmatch(r"[0-9]+", seg) and int(seg) < 50:
        return int(seg)
    return None


def file_format(path):
    s = path.split(".")[-1].lower()
    return "aspx" if "aspx" in s else s


def words(text: str, clean: bool = False) -> int:
    """Python's own split on white space; ``clean`` also splits on the table-cell mark."""
    return len((text.replace("\x07", " ") if clean else text).split())


def listing(folder: str) -> list[dict]:
    out = []
    for r in rows(folder, "odata_pages"):
        page = parse(r["body"])
        if page is None:
            continue
        source = after(page.get("odata.metadata"), "$metadata#")
        recs = page["value"]
        term = next((t for t in (path_term(x.get("FilePath")) for x in recs) if t is not None), -1)
        for pos, rec in enumerate(recs):
            fp = rec.get("FilePath")
            out.append(
                {
                    "page_id": r["page_id"],
                    "pos": pos,
                    "fetched_at": r["fetched_at"],
                    "source": source,
                    "doc_id": rec.get("Id"),
                    "file_path": fp,
                    "doc_name": fp.split("/")[-1] if fp is not None else None,
                    "term": term,
                    "row_term": -1 if fp is None or path_term(fp) is None else path_term(fp),
                    "file_format": file_format(fp) if fp is not None else None,
                    "record": rec,
                }
            )
    return out


def record_key(rec: dict, fields: list[str]) -> str:
    return json.dumps([rec.get(f) for f in fields])


def all_fields(flat: list[dict]) -> list[str]:
    return sorted({k for r in flat for k in r["record"]})


def census(folder: str, mode: str = "page") -> dict:
    flat = listing(folder)
    fields = all_fields(flat)
    seen = set()
    for r in flat:
        if r["file_path"] is None:
            continue
        term = r["term"] if mode == "page" else r["row_term"]
        seen.add((r["source"], term, r["file_format"], record_key(r["record"], fields)))
    return dict(Counter((s, t, f) for s, t, f, _ in seen))


def done_names(folder: str) -> set:
    return {(r["source"], re.sub(r"\.txt$", "", r["file_name"]) if r["file_name"].endswith(".txt") else r["file_name"]) for r in rows(folder, "text_files")}


def triage(folder: str) -> dict:
    flat = sorted(listing(folder), key=lambda r: (r["page_id"], r["pos"]))
    done = done_names(folder)
    blocked = {r["doc_name"] for r in rows(folder, "quarantine_log")}
    seen = set()
    out = {}
    for r in flat:
        fp = r["file_path"]
        if fp is None:
            d = "error"
        elif (r["source"], r["doc_name"]) in done:
            d = "done"
        elif fp.split(".")[-1] not in WORD_SUFFIXES:
            d = "not_word"
        elif r["doc_name"] in blocked:
            d = "corrupt"
        elif (r["source"], r["doc_name"]) in seen:
            d = "duplicate"
        else:
            d = "process"
            seen.add((r["source"], r["doc_name"]))
        out[(r["page_id"], r["pos"])] = d
    return out


def corpus_totals(folder: str) -> dict:
    acc = defaultdict(lambda: [0, 0, 0])
    for s in SOURCES:
        acc[s]
    for r in rows(folder, "text_files"):
        a = acc[r["source"]]
        a[0] += 1
        a[1] += len(r["content"].encode("utf-8"))
        a[2] += len(r["content"].split())
    return {s: (n, b, round(b / 1048576), w) for s, (n, b, w) in acc.items()}


def metadata(folder: str, entity: str) -> dict:
    best = {}
    for r in rows(folder, "meta_pages"):
        page = parse(r["body"])
        if page is None or not str(page.get("odata.metadata", "")).endswith(f"$metadata#{entity}"):
            continue
        for pos, rec in enumerate(page["value"]):
            key = (r["fetched_at"], r["page_id"], pos)
            if rec.get("Id") is not None and (rec["Id"] not in best or best[rec["Id"]][0] < key):
                best[rec["Id"]] = (key, rec)
    return {i: rec for i, (_, rec) in best.items()}


def ingest_outcomes(folder: str, decisions: dict) -> dict:
    """Outcome of every process record: the latest fetch of its path, opened in plain Python."""
    from doccorpus.operators.wordfile import extract

    latest = {}
    for r in rows(folder, "raw_docs"):
        key = (r["source"], r["file_path"])
        order = (r["fetched_at"], r["fetch_id"])
        if key not in latest or latest[key][0] < order:
            latest[key] = (order, r)
    out = {}
    for x in listing(folder):
        k = (x["page_id"], x["pos"])
        if decisions[k] != "process":
            continue
        hit = latest.get((x["source"], x["file_path"]))
        if hit is None:
            out[k] = "not_fetched"
            continue
        r = hit[1]
        if r["http_status"] is None:
            out[k] = "error"
        elif r["http_status"] != 200:
            out[k] = "http_error"
        else:
            e = extract(r["content"])
            if e.kind in ("empty", "other"):
                out[k] = "corrupt"
            else:
                text = e.body
                kept = [b for b in e.text_boxes if b.split()]
                if e.kind == "package" and kept:
                    text = e.body + " " + "\n".join(kept)
                out[k] = "extracted" if text.split() else "blank"
    return out


def skiptoken(text):
    m = re.search(r"\$skiptoken=([0-9]+)L", text or "")
    return int(m.group(1)) if m else None


def chains(folder: str) -> dict:
    """(entity, cursor) -> (next_cursor, head_cursor, depth) by walking next links backwards."""
    latest = {}
    for r in rows(folder, "odata_pages"):
        page = parse(r["body"])
        if page is None or r["request_url"] is None:
            continue
        key = (after(page.get("odata.metadata"), "$metadata#"), skiptoken(r["request_url"]))
        order = (r["fetched_at"], r["page_id"])
        if key not in latest or latest[key][0] < order:
            latest[key] = (order, skiptoken(page.get("odata.nextLink")))
    nxt = {k: v[1] for k, v in latest.items()}
    pred = {}
    for (e, c), n in sorted(nxt.items(), key=lambda kv: (kv[0][0], kv[0][1] is not None, kv[0][1] or 0)):
        if n is not None and (e, n) in nxt and (e, n) not in pred:
            pred[(e, n)] = c
    out = {}
    for (e, c), n in nxt.items():
        cur, depth = c, 0
        while (e, cur) in pred:
            cur, depth = pred[(e, cur)], depth + 1
        out[(e, c)] = (n, cur, depth)
    return out


def entity_count_check(folder: str) -> dict:
    ids = defaultdict(set)
    for x in listing(folder):
        if x["doc_id"] is not None:
            ids[x["source"]].add(x["doc_id"])
    best = {}
    for r in rows(folder, "entity_counts"):
        key = (r["entity"], r["request_url"])
        text = r["response"].lstrip("﻿").strip()
        claimed = int(text) if re.fullmatch(r"[0-9]+", text) else None
        lo = int(re.search(r"Id gt (-?[0-9]+)", r["request_url"]).group(1))
        hi = int(re.search(r"Id le (-?[0-9]+)", r["request_url"]).group(1))
        prev = best.get(key)
        if prev is None:
            best[key] = (lo, hi, None, None)
        if claimed is not None and (best[key][3] is None or best[key][3] < r["requested_at"]):
            best[key] = (lo, hi, claimed, r["requested_at"])
    out = {}
    for (e, url), (lo, hi, claimed, _) in best.items():
        listed = sum(1 for i in ids[e] if lo < i <= hi)
        out[(e, url)] = (lo, hi, claimed, listed, None if claimed is None else claimed - listed)
    return out


def first_terms(flat) -> dict:
    first = {}
    for x in sorted(flat, key=lambda r: (r["page_id"], r["pos"])):
        if x["doc_name"] is not None:
            first.setdefault((x["source"], x["doc_name"]), x["term"])
    return first


def strip_txt(name: str) -> str:
    return name[:-4] if name.endswith(".txt") else name


def words_by_term(folder: str) -> dict:
    terms = first_terms(listing(folder))
    acc = defaultdict(lambda: [0, 0, 0])
    for r in rows(folder, "text_files"):
        a = acc[(r["source"], terms.get((r["source"], strip_txt(r["file_name"]))))]
        a[0] += 1
        a[1] += len(r["content"].encode())
        a[2] += len(r["content"].split())
    return {k: tuple(v) for k, v in acc.items()}


def ingest_coverage(folder: str) -> dict:
    flat = [x for x in listing(folder) if x["file_path"] is not None and x["file_path"].split(".")[-1] in WORD_SUFFIXES]
    terms = first_terms(flat)
    done = {(r["source"], strip_txt(r["file_name"])) for r in rows(folder, "text_files")}
    acc = defaultdict(lambda: [0, 0])
    for key, term in terms.items():
        acc[(key[0], term)][0] += 1
        acc[(key[0], term)][1] += key in done
    return {k: (n, d, d / n) for k, (n, d) in acc.items()}


def retry_resolution(folder: str) -> dict:
    acc = {}
    for r in rows(folder, "odata_pages"):
        if r["request_url"] is None:
            continue
        a = acc.setdefault(r["request_url"], [0, 0, None, None])
        a[0] += 1
        if parse(r["body"]) is None:
            a[1] += 1
        else:
            a[2] = r["page_id"] if a[2] is None else min(a[2], r["page_id"])
            a[3] = r["fetched_at"] if a[3] is None else min(a[3], r["fetched_at"])
    return {u: (a[0], a[1], a[2], a[3], a[2] is not None) for u, a in acc.items()}


def upsert(folder: str) -> dict:
    flat = listing(folder)
    fields = all_fields(flat)
    best, versions = {}, defaultdict(set)
    for x in flat:
        key = (x["source"], x["doc_id"])
        order = (x["fetched_at"], x["page_id"], x["pos"])
        versions[key].add(record_key(x["record"], fields))
        if key not in best or best[key][0] < order:
            best[key] = (order, x)
    return {
        k: (x["record"].get("FilePath"), x["record"].get("LastUpdated"), x["page_id"], len(versions[k]))
        for k, (_, x) in best.items()
    }


def changes(folder: str) -> dict:
    flat = listing(folder)
    fields = all_fields(flat)
    acc = {}
    for x in flat:
        a = acc.setdefault((x["source"], x["doc_id"]), [set(), set(), None, None])
        a[0].add(record_key(x["record"], fields))
        if x["file_path"] is not None:
            a[1].add(x["file_path"])
        a[2] = x["fetched_at"] if a[2] is None else min(a[2], x["fetched_at"])
        a[3] = x["fetched_at"] if a[3] is None else max(a[3], x["fetched_at"])
    return {k: (len(a[0]), len(a[1]), a[2], a[3]) for k, a in acc.items() if len(a[0]) >= 2}


def record_audit(folder: str) -> dict:
    flat = listing(folder)
    fields = all_fields(flat)
    acc = {}
    for r in rows(folder, "odata_pages"):
        page = parse(r["body"])
        if page is None:
            continue
        a = acc.setdefault(after(page.get("odata.metadata"), "$metadata#"), [0, 0, 0, set(), set(), 0])
        a[0] += 1
        a[1] += len(page["value"])
        a[5] = max(a[5], len(page["value"]))
    for x in flat:
        a = acc[x["source"]]
        if x["file_path"] is None:
            a[2] += 1
        else:
            a[3].add((x["term"], x["file_format"], record_key(x["record"], fields)))
        if x["doc_id"] is not None:
            a[4].add(x["doc_id"])
    return {s: (a[0], a[1], a[2], len(a[3]), len(a[4]), a[5]) for s, a in acc.items()}


def error_log(folder: str) -> list:
    import ast

    out = []
    for r in rows(folder, "error_log"):
        doc = ast.literal_eval(r["doc"])
        fp = doc.get("FilePath")
        out.append(
            (doc.get("Id"), fp, fp.split("/")[-1] if fp is not None else None, r["error"].split("\n")[0], len(r["error"].split("\n")))
        )
    return sorted(out, key=repr)


def name_collisions(folder: str) -> dict:
    acc = defaultdict(lambda: (set(), set()))
    for x in listing(folder):
        if x["file_path"] is not None:
            acc[x["doc_name"]][0].add(x["file_path"])
            acc[x["doc_name"]][1].add(x["source"])
    return {n: (len(p), len(s)) for n, (p, s) in acc.items() if len(p) > 1 or len(s) > 1}
