"""Edge cases of the listing, census, triage and text assembly on small made-up pages."""

import json

from doccorpus.operators.census import census
from doccorpus.operators.extraction import assemble
from doccorpus.operators.listing import listing
from doccorpus.operators.triage import triage

BASE = "https://api.example.org/odata/Info.svc/"
FILES = "https://files.example.org//"
PAGES = "page_id long, request_url string, fetched_at timestamp, http_status int, body string"


def _pages(spark, pages):
    """Made-up listing pages: (page_id, entity, [records])."""
    rows = []
    for page_id, entity, records in pages:
        body = json.dumps({"odata.metadata": f"{BASE}$metadata#{entity}", "value": records})
        rows.append((page_id, None, None, 200, body))
    return spark.createDataFrame(rows, PAGES)


def test_one_record_on_pages_of_two_terms_counts_twice(spark):
    rec = {"Id": 1, "FilePath": f"{FILES}/MEDIA/1.wmv"}
    pages = _pages(
        spark,
        [
            (1, "DocBill", [{"Id": 2, "FilePath": f"{FILES}16/a/2.doc"}, rec]),
            (2, "DocBill", [{"Id": 3, "FilePath": f"{FILES}17/a/3.doc"}, rec]),
            (3, "DocBill", [{"Id": 3, "FilePath": f"{FILES}17/a/3.doc"}, rec]),
        ],
    )
    got = {(r.term, r.file_format): r.n_docs for r in census(pages).collect()}
    assert got == {(16, "doc"): 1, (16, "wmv"): 1, (17, "doc"): 1, (17, "wmv"): 1}


def test_null_path_drops_only_its_row(spark):
    pages = _pages(
        spark,
        [(1, "DocBill", [{"Id": 1, "FilePath": None}, {"Id": 2}, {"Id": 3, "FilePath": f"{FILES}05/a/3.DOC"}])],
    )
    rows = listing(pages).collect()
    assert [r.term for r in rows] == [5, 5, 5]
    assert {(r.term, r.file_format): r.n_docs for r in census(pages).collect()} == {(5, "doc"): 1}


def test_first_reason_wins_and_duplicates(spark):
    pages = _pages(
        spark,
        [
            (1, "DocBill", [
                {"Id": 1, "FilePath": f"{FILES}16/a/done.doc"},
                {"Id": 2, "FilePath": f"{FILES}16/a/blocked.pdf"},
                {"Id": 3, "FilePath": f"{FILES}16/a/twice.doc"},
                {"Id": 4, "FilePath": f"{FILES}16/b/twice.doc"},
                {"Id": 5, "FilePath": f"{FILES}16/a/odd.Doc"},
                {"Id": 6},
            ]),
            (2, "DocPlenumSession", [{"Id": 7, "FilePath": f"{FILES}16/p/twice.doc"}]),
        ],
    )
    done = spark.createDataFrame([("DocBill", "done.doc")], "source string, doc_name string")
    # The name is both done and quarantined: done wins; a quarantined pdf is not Word first.
    quarantine = spark.createDataFrame([("done.doc",), ("blocked.pdf",)], "doc_name string")
    got = {r.doc_id: r.decision for r in triage(listing(pages), done, quarantine).collect()}
    assert got == {1: "done", 2: "not_word", 3: "process", 4: "duplicate", 5: "not_word", 6: "error", 7: "process"}


def test_text_assembly_with_blank_boxes(spark):
    rows = [
        (1, "package", "a\r", [" ", " x", "y"]),
        (2, "package", "\r", []),
        (3, "package", "b\r", [" ", "\xa0"]),
        (4, "legacy", "c\x07\r", None),
    ]
    df = spark.createDataFrame(rows, "fetch_id long, kind string, body string, text_boxes array<string>")
    got = {r.fetch_id: (r.text, r.blank, r.n_words) for r in assemble(df).collect()}
    assert got == {
        1: ("a\r  x\ny", False, 3),
        2: ("\r", True, 0),
        3: ("b\r", False, 1),
        4: ("c\x07\r", False, 1),
    }
