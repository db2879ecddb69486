"""The download job over a folder of generated documents: fetch once, extract, rerun adds nothing."""

import json
import os

import wordgen
from doccorpus.plans.download import download_and_ingest

BASE = "https://api.example.org/odata/Info.svc/"
FILES = "https://files.example.org//"


def test_download_then_ingest(spark, scratch):
    served = os.path.join(scratch, "served")
    os.makedirs(served)
    # A made-up listing page and documents behind it.
    docs = {
        f"{FILES}16/bills/16_a_1.doc": (200, wordgen.package(["first text"])),
        f"{FILES}16/bills/16_a_2.DOC": (200, wordgen.legacy([("second\r", True)])),
        f"{FILES}16/bills/16_a_3.docx": (404, None),
        f"{FILES}16/bills/16_a_4.doc": (200, b"<html>broken</html>"),
    }
    index = {}
    for i, (url, (status, body)) in enumerate(docs.items()):
        name = None
        if body is not None:
            name = f"d{i}.bin"
            with open(os.path.join(served, name), "wb") as fh:
                fh.write(body)
        index[url] = [status, name]
    page = {
        "odata.metadata": f"{BASE}$metadata#DocBill",
        "value": [{"Id": i + 1, "FilePath": url} for i, url in enumerate(docs)] + [{"Id": 9, "FilePath": f"{FILES}16/bills/x.pdf"}],
    }
    with open(os.path.join(served, "index.json"), "w") as fh:
        json.dump(index, fh)
    pages = spark.createDataFrame(
        [(1, f"{BASE}DocBill?$format=json", None, 200, json.dumps(page))],
        "page_id long, request_url string, fetched_at timestamp, http_status int, body string",
    )
    store, raw = os.path.join(scratch, "store"), os.path.join(scratch, "raw")
    first = {r.doc_name: r.outcome for r in download_and_ingest(spark, store, raw, 1, pages, transport=f"folder:{served}").collect()}
    assert first == {"16_a_1.doc": "extracted", "16_a_2.DOC": "extracted", "16_a_3.docx": "http_error", "16_a_4.doc": "corrupt", "x.pdf": None}
    texts = {}
    for root, _, files in os.walk(os.path.join(store, "files")):
        for f in files:
            if not f.startswith("."):
                with open(os.path.join(root, f), "rb") as fh:
                    texts[f] = fh.read().decode("utf-8")
    assert texts == {"16_a_1.doc.txt": "first text\r", "16_a_2.DOC.txt": "second\r"}
    second = {r.doc_name: (r.decision, r.outcome) for r in download_and_ingest(spark, store, raw, 2, pages, transport=f"folder:{served}").collect()}
    assert second["16_a_1.doc"] == ("done", None) and second["16_a_4.doc"] == ("corrupt", None)
    assert second["16_a_3.docx"] == ("process", "http_error")
