"""Page bodies must be one JSON object; printed records keep their special characters. All rows are made up."""

import json

from pyspark.sql import functions as F

from doccorpus.functions.odata import is_json_object, parse_page
from doccorpus.operators.listing import listing_changes, listing_dedup, record_audit
from doccorpus.operators.logs import error_log_parse
from doccorpus.operators.pages import page_validation

PAGE = '{"odata.metadata": "x$metadata#DocBill", "value": [{"Id": 1}]}'


def test_only_whole_json_pages_parse(spark):
    bodies = [PAGE, f" {PAGE}\n", PAGE + " trailing", PAGE + PAGE, PAGE + "," + PAGE, PAGE.replace('"', "'"), PAGE[:-5], "", "[]"]
    bodies += [PAGE + "] more", PAGE.replace(": 1", ": NaN"), PAGE + "]", "null"]
    rows = spark.createDataFrame(list(enumerate(bodies)), "k int, body string")
    found = rows.select(F.size(parse_page("body")["value"]) == 1, is_json_object("body")).collect()
    assert [bool(r[0]) for r in found] == [True, True] + [False] * 11
    assert [r[1] for r in found] == [True, True] + [False] * 11


def test_page_with_elements_of_any_kind_is_usable(spark):
    bodies = ['{"value": [1, 2]}', '{"value": []}', '{"value": {"Id": 1}}', '{"error": "busy"}', '{"value": [1, 2]}] x', "[1]"]
    pages = spark.createDataFrame([(k, 200, b) for k, b in enumerate(bodies)], "page_id long, http_status int, body string")
    found = {r["page_id"]: (r["status"], r["n_records"]) for r in page_validation(pages).collect()}
    bad = ("not_json", None)
    assert found == {0: ("ok", 2), 1: ("ok", 0), 2: ("no_value", None), 3: ("no_value", None), 4: bad, 5: bad}


def test_error_log_decodes_python_escapes(spark):
    paths = ["a/b\xa0c.doc", "x‏y.doc", "it's.doc", "back\\slash.doc", 'qu"ote.doc', "plain.doc"]
    rows = spark.createDataFrame([(repr({"Id": k, "FilePath": p}), "e") for k, p in enumerate(paths)], "doc string, error string")
    assert [r["file_path"] for r in error_log_parse(rows).collect()] == paths


def test_records_that_differ_in_any_field_stay_apart(spark):
    path = {"Id": 1, "FilePath": "a/1.doc"}
    records = [
        path | {"FormatId": 7}, path | {"FormatId": "7"}, {"FormatId": 7} | path, path | {"FormatId": 7, "Pages": None},
        path | {"FormatId": 7, "Pages": 3}, path | {"Note": 'says "x":null'}, path | {"Note": 'says "x":null', "FormatId": None},
        path | {"More": {"x": None}}, path | {"More": {}}, path | {"LastUpdated": "2020"},
    ]
    body = json.dumps({"odata.metadata": "x$metadata#DocBill", "value": [*records, 5, None]})
    pages = spark.createDataFrame([(1, None, None, 200, body)], "page_id long, request_url string, fetched_at timestamp, http_status int, body string")
    groups = listing_dedup(pages).collect()
    assert sorted(r.n_copies for r in groups) == [1, 1, 1, 1, 1, 2, 3]
    assert {(r.doc_id, r.file_path) for r in groups} == {(1, "a/1.doc")}
    assert sorted(r.last_updated or "" for r in groups) == [""] * 6 + ["2020"]
    assert [r.n_versions for r in listing_changes(pages).collect() if r.doc_id == 1] == [7]
    assert [tuple(r)[1:] for r in record_audit(pages).collect()] == [(1, 12, 2, 7, 1, 12)]
