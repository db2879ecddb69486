"""The live listing reader, remote counts and document fetches over a folder of archived responses."""

import json
import os

import pytest
from pyspark.errors import StreamingQueryException

from doccorpus.operators.census import census
from doccorpus.sources.odata import (
    entity_counts,
    fetch_documents,
    fetched_groups,
    follow_url,
    newest_url,
    read_listing,
    stream_listing,
    to_page_archive,
)

BASE = "https://api.example.org/odata/Info.svc/"


def _serve(folder, responses):
    """Write made-up responses and their index: url -> [status, body] or a list of them, served in turn."""
    index = {}
    for i, (url, answers) in enumerate(responses.items()):
        entries = []
        for j, (status, body) in enumerate(answers):
            name = None
            if body is not None:
                name = f"r{i}_{j}.bin"
                with open(os.path.join(folder, name), "wb") as fh:
                    fh.write(body if isinstance(body, bytes) else body.encode("utf-8"))
            entries.append([status, name])
        index[url] = entries
    with open(os.path.join(folder, "index.json"), "w") as fh:
        json.dump(index, fh)


def _page(entity, ids, next_id=None):
    page = {"odata.metadata": f"{BASE}$metadata#{entity}", "value": [{"Id": i, "FilePath": f"x/{i}.doc"} for i in ids]}
    if next_id is not None:
        page["odata.nextLink"] = f"{entity}?$skiptoken={next_id}L"
    return json.dumps(page)


def test_listing_follows_links_retries_and_keeps_last_page(spark, scratch):
    _serve(
        scratch,
        {
            f"{BASE}DocBill?$format=json": [(200, _page("DocBill", [1, 2], 2))],
            f"{BASE}DocBill?$format=json&$skiptoken=2L": [(503, "<html>503</html>"), (200, '{"odata.error":{}}'), (200, _page("DocBill", [3]))],
            f"{BASE}Broken?$format=json": [(200, "")],
        },
    )
    rows = read_listing(
        spark, ["DocBill", "Broken"], base=BASE, transport=f"folder:{scratch}", backoffSeconds=0, maxRetries=3
    ).collect()
    bill = sorted((r.seq, r.attempt, r.http_status, r.gave_up) for r in rows if r.entity == "DocBill")
    assert bill == [(0, 0, 200, False), (1, 0, 503, False), (1, 1, 200, False), (1, 2, 200, False)]
    assert '"Id": 3' in [r.body for r in rows if r.entity == "DocBill" and r.seq == 1 and r.attempt == 2][0]
    broken = [r for r in rows if r.entity == "Broken"]
    assert len(broken) == 4 and broken[-1].gave_up


def test_resume_from_saved_cursor(spark, scratch):
    _serve(scratch, {f"{BASE}DocBill?$format=json&$skiptoken=2L": [(200, _page("DocBill", [3]))]})
    rows = read_listing(
        spark, ["DocBill"], base=BASE, transport=f"folder:{scratch}", startTokens={"DocBill": "DocBill?$skiptoken=2L"}
    ).collect()
    assert [r.request_url for r in rows] == [f"{BASE}DocBill?$format=json&$skiptoken=2L"]
    assert follow_url(BASE, "DocBill?$skiptoken=3L") == f"{BASE}DocBill?$format=json&$skiptoken=3L"


def test_counts_and_fetches(spark, scratch):
    count = f"{BASE}DocBill/$count?$filter=Id gt 0 and Id le 10"
    _serve(
        scratch,
        {
            count: [(200, "﻿12\r\n")],
            "https://files.example.org//16/a/1.doc": [(200, b"\xd0\xcf\x11\xe0 bytes")],
            "https://files.example.org//16/a/2.doc": [(404, None)],
        },
    )
    got = entity_counts(spark, [("DocBill", 0, 10)], base=BASE, transport=f"folder:{scratch}").collect()
    assert [(r.request_url, r.response) for r in got] == [(count, "﻿12\r\n")]
    work = spark.createDataFrame(
        [("DocBill", f"https://files.example.org//16/a/{i}.doc") for i in (1, 2, 3)], "source string, file_path string"
    )
    fetched = {r.file_path.rsplit("/", 1)[1]: r for r in fetch_documents(work, f"folder:{scratch}", concurrency=2).collect()}
    assert fetched["1.doc"].http_status == 200 and fetched["1.doc"].content.startswith(b"\xd0\xcf")
    assert fetched["2.doc"].http_status == 404 and fetched["2.doc"].content is None
    assert fetched["3.doc"].http_status is None and fetched["3.doc"].error.startswith("ConnectionError")


def test_split_crawl_covers_the_chain_once_and_feeds_the_reports(spark, scratch):
    pages = {
        f"{BASE}DocBill?$format=json": _page("DocBill", [1, 2], 2),
        f"{BASE}DocBill?$format=json&$skiptoken=2L": _page("DocBill", [3, 4], 4),
        f"{BASE}DocBill?$format=json&$skiptoken=4L": _page("DocBill", [5, 6], 6),
        f"{BASE}DocBill?$format=json&$skiptoken=6L": _page("DocBill", [7]),
    }
    _serve(scratch, {url: [(200, body)] for url, body in pages.items()})
    crawl = read_listing(spark, ["DocBill"], base=BASE, transport=f"folder:{scratch}", splitIds={"DocBill": [4]}).collect()
    assert sorted(r.request_url for r in crawl) == sorted(pages)
    assert {r.split for r in crawl} == {0, 1}
    archive = to_page_archive(spark.createDataFrame(crawl))
    rows = census(archive).collect()
    assert sum(r.n_docs for r in rows) == 7
    more = to_page_archive(spark.createDataFrame(crawl), after=4).orderBy("page_id").collect()
    assert [r.page_id for r in more] == [5, 6, 7, 8] and not any(r.gave_up for r in more)
    assert [r.fetched_at for r in more] == sorted(r.fetched_at for r in crawl)


def test_restarted_stream_goes_on_at_its_cursor(spark, scratch):
    served, out = os.path.join(scratch, "served"), os.path.join(scratch, "out")
    os.mkdir(served)

    def run(bills, sessions, **more):
        """Serve made-up pages of two entities, given as the ids of each page, and let the stream read what is new."""
        answers = {}
        for entity, pages in (("DocBill", bills), ("DocPlenumSession", sessions)):
            answers[newest_url(BASE, entity)] = [(503, None), (200, _page(entity, pages[-1][-1:] if pages else []))]
            cursor = None
            for k, ids in enumerate(pages):
                url = f"{BASE}{entity}?$format=json" + (f"&$skiptoken={cursor}L" if cursor else "")
                cursor = ids[-1]
                answers[url] = [(200, _page(entity, ids, cursor if k < len(pages) - 1 else None))]
        _serve(served, answers | more.pop("answers", {}))
        feed = stream_listing(
            spark, ["DocBill", "DocPlenumSession"], base=BASE, transport=f"folder:{served}", backoffSeconds=0, maxRetries=1, **more
        )
        writer = feed.writeStream.format("parquet").option("checkpointLocation", os.path.join(scratch, "state"))
        writer.trigger(availableNow=True).start(out).awaitTermination()
        return sorted(r.request_url.replace(BASE, "") for r in spark.read.parquet(out).collect())

    first = run([[1, 2], [3, 4], [5]], [])
    assert first == ["DocBill?$format=json", "DocBill?$format=json&$skiptoken=2L", "DocBill?$format=json&$skiptoken=4L"]
    assert run([[1, 2], [3, 4], [5]], []) == first

    # The next page is out of order at first: the stream stops and loses nothing.
    broken = {f"{BASE}DocBill?$format=json&$skiptoken=5L": [(503, None)]}
    with pytest.raises(StreamingQueryException, match="no usable answer"):
        run([[1, 2], [3, 4, 5], [6, 7], [8, 9]], [[1]], answers=broken)
    grown = run([[1, 2], [3, 4, 5], [6, 7], [8, 9]], [[1]], splitIds={"DocBill": [2, 7]})
    new = ["DocBill?$format=json&$skiptoken=5L", "DocBill?$format=json&$skiptoken=7L", "DocPlenumSession?$format=json"]
    assert grown == sorted(first + new)


def test_fetched_documents_are_grouped_by_bytes():
    class Client:
        def get(self, path):
            return (200, b"x" * int(path), None) if path != "0" else (404, None, None)

    sizes = [5, 5, 0, 30, 1, 9, 2]
    groups = [batch.to_pydict() for batch in fetched_groups([("A", str(n)) for n in sizes], Client(), 10)]
    assert [g["file_path"] for g in groups] == [["5", "5"], ["0", "30"], ["1", "9"], ["2"]]
    assert [len(c or b"") for g in groups for c in g["content"]] == sizes
    assert list(fetched_groups([], Client(), 10)) == []
