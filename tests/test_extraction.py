"""Word extraction: generated packages and legacy documents read back exactly, bad bytes isolated."""

import datetime as dt
import io
import zipfile

import pytest

import wordgen
from doccorpus.operators import extraction as ex
from doccorpus.operators.wordfile import extract, legacy_text

CR = "\r"


def test_package_body_and_boxes():
    paras = ["שלום עולם a&b <x>", "", "tab\there\xa0nbsp‏"]
    boxes = [["box one", "second line"], [" "], ["  keep spaces "]]
    got = extract(wordgen.package(paras, boxes))
    assert got.kind == "package"
    assert got.body == "".join(p + CR for p in paras)
    assert got.n_paragraphs == 3
    assert got.text_boxes == ["box one" + CR + "second line", " ", "  keep spaces "]


def test_legacy_pieces_and_ccp_text():
    pieces = [("כותרת" + CR + "גוף", False), (" quote “x” ", True), ("footnote", False)]
    data = wordgen.legacy(pieces, ccp_text=len(pieces[0][0]) + len(pieces[1][0]))
    assert legacy_text(data) == pieces[0][0] + pieces[1][0]
    got = extract(data)
    assert got.kind == "legacy" and got.body == pieces[0][0] + pieces[1][0]


def test_legacy_with_prc_and_0table():
    data = wordgen.legacy([("abc" + CR, True)], table="0Table", grpprl=b"\x01\x02\x03")
    assert extract(data).body == "abc" + CR


def test_unreadable_bytes_are_reported_not_raised():
    # Truncated archives, an HTML page and a cut compound file, all made up for the test.
    good = wordgen.package(["x"])
    assert extract(None).kind == "empty"
    assert extract(b"").kind == "empty"
    assert extract(good[: len(good) // 2]).kind == "other"
    assert extract(b"<html><body>503</body></html>").kind == "other"
    cfb = wordgen.legacy([("x", True)])
    assert extract(cfb[:700]).kind == "other"
    broken = io.BytesIO()
    with zipfile.ZipFile(broken, "w") as zf:
        zf.writestr("word/document.xml", "<w:document><w:body>")
    assert extract(broken.getvalue()).kind == "other"


def _raw(spark, docs):
    ts = dt.datetime(2026, 1, 1)
    rows = [(i, "DocBill", path, 200, content, ts + dt.timedelta(minutes=i), None) for i, (path, content) in enumerate(docs)]
    schema = "fetch_id long, source string, file_path string, http_status int, content binary, fetched_at timestamp, error string"
    return spark.createDataFrame(rows, schema)


def test_extraction_job_round_trip(spark):
    # Documents generated for the test, with empty and junk bytes among them.
    text_a = ["פסקה ראשונה", "second cell", ""]
    docs = [
        ("https://files.example.org//16/a/16_a_1.doc", wordgen.package(text_a, [["box"], [" "]])),
        ("https://files.example.org//16/a/16_a_2.DOC", wordgen.legacy([("legacy" + CR + "text\x07" + CR, False)])),
        ("https://files.example.org//16/a/16_a_3.docx", wordgen.package(["   "], [[" "]])),
        ("https://files.example.org//16/a/16_a_4.doc", b""),
        ("https://files.example.org//16/a/16_a_5.doc", b"<html>error</html>"),
        ("https://files.example.org//16/a/16_a_6.doc", wordgen.legacy([("\t" + CR, True)])),
    ]
    out = {r.fetch_id: r for r in ex.extracted_fetches(_raw(spark, docs)).collect()}
    assert out[0].kind == "package"
    assert out[0].text == "".join(p + CR for p in text_a) + " " + "box"
    assert (out[0].blank, out[0].n_words) == (False, 5)
    assert out[1].kind == "legacy" and out[1].text == "legacy" + CR + "text\x07" + CR
    assert out[2].blank is True and out[2].text == "   " + CR
    assert out[3].kind == "empty" and out[3].text is None
    assert out[4].kind == "other" and out[4].blank is None
    assert out[5].kind == "legacy" and out[5].blank is True
    kinds = {r.fetch_id: (r.kind, r.suffix_agrees) for r in ex.content_kinds(ex.extracted_fetches(_raw(spark, docs))).collect()}
    assert kinds[0] == ("package", False) and kinds[1] == ("legacy", True) and kinds[2] == ("package", True)
    assert kinds[4] == ("other", None)
    outcomes = {r.fetch_id: r.outcome for r in ex.document_extraction(ex.extracted_fetches(_raw(spark, docs))).collect()}
    assert outcomes == {0: "extracted", 1: "extracted", 2: "blank", 3: "corrupt", 4: "corrupt", 5: "blank"}


def test_text_store_keeps_latest_non_blank(spark):
    docs = [
        ("https://files.example.org//16/a/x.doc", wordgen.package(["old"])),
        ("https://files.example.org//17/b/x.doc", wordgen.package(["new"])),
        ("https://files.example.org//17/b/x.doc", wordgen.package([" "])),
    ]
    store = ex.text_store(ex.extracted_fetches(_raw(spark, docs))).collect()
    assert [(r.doc_name, r.file_name, r.text, r.fetch_id) for r in store] == [("x.doc", "x.doc.txt", "new" + CR, 1)]


def test_merge_text_store(spark):
    existing = spark.createDataFrame(
        [("DocBill", "a.doc.txt", "same"), ("DocBill", "b.doc.txt", "old"), ("DocBill", "c.doc.txt", "kept")],
        "source string, file_name string, content string",
    )
    incoming = spark.createDataFrame(
        [("DocBill", "a.doc.txt", "same"), ("DocBill", "b.doc.txt", "newer"), ("DocBill", "A.doc.txt", "נוסף")],
        "source string, file_name string, text string",
    )
    got = {(r.file_name): (r.action, r.n_bytes) for r in ex.merge_text_store(existing, incoming).collect()}
    assert got == {"a.doc.txt": ("same", 4), "b.doc.txt": ("update", 5), "c.doc.txt": ("keep", 4), "A.doc.txt": ("insert", 8)}
