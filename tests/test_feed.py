"""The listing feed against one that takes the responses one by one, whatever the portions."""

import json
import re
from collections import defaultdict

import pytest

from doccorpus.plans import reports
from doccorpus.plans.feed import ListingFeed
from doccorpus.sources import tables


def followed(pages):
    answers, cursors, unasked = defaultdict(list), defaultdict(set), []
    for p in pages:
        try:
            body = json.loads(p.body)
            records, entity = body["value"], body["odata.metadata"].split("$metadata#")[1]
        except (ValueError, TypeError, KeyError):
            continue
        link = re.search(r"skiptoken=(\d+)L", body.get("odata.nextLink", ""))
        answer = (p.page_id, link and int(link[1]), records)
        if link:
            cursors[entity].add(int(link[1]))
        if p.request_url:
            answers[entity, int((re.search(r"skiptoken=(\d+)L", p.request_url) or [0, -1])[1])].append(answer)
        elif records:
            unasked.append((entity, records[0]["Id"], answer))
    for entity, first, answer in unasked:
        answers[entity, max((c for c in cursors[entity] if c < first), default=-1)].append(answer)
    out = {}
    for entity in {e for e, _ in answers}:
        cursor, largest = -1, None
        while cursor is not None:
            after = None
            for page, after, records in sorted(answers[entity, cursor], key=lambda a: a[0]):
                ids = [r["Id"] for r in records if r.get("Id") is not None]
                for pos, r in enumerate(records):
                    if r.get("Id") is not None and (largest is None or r["Id"] > largest):
                        out.setdefault((entity, r["Id"]), (page, pos, r.get("FilePath"), r.get("LastUpdated")))
                largest = max([*ids, *([] if largest is None else [largest])], default=None)
                if after:
                    break
            cursor = after
    return out


def rows_of(documents):
    rows = documents.collect()
    found = {(r.source, r.doc_id): (r.page_id, r.pos, r.file_path, r.last_updated) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_feed_equals_a_walk(spark, name, request):
    folder = request.getfixturevalue(name)
    assert rows_of(reports.listing_feed(spark, folder)) == followed(tables.odata_pages(spark, folder).collect())


def page(entity, ids, link=None):
    body = {"odata.metadata": f"x/$metadata#{entity}", "value": [{"Id": i} for i in ids]}
    return json.dumps(body | ({"odata.nextLink": f"{entity}?$skiptoken={link}L"} if link else {}))


def test_feed_waits_at_the_last_page_and_goes_on_when_it_grows(spark, scratch):
    # A made-up archive: the last page of A grows twice and then names a next one; B comes later.
    url = "https://api.example.org/odata/Info.svc/{}?$format=json{}"
    a, after = url.format("A", ""), url.format("A", "&$skiptoken=2L")
    steps = [
        (a, page("A", [1, 2], 2)), (after, "busy"), (after, page("A", [3, 3, None])), (a, page("A", [1, 2, 9], 2)),
        (after, page("A", [3, 4])), (url.format("B", ""), page("B", [7])), (after, page("A", [3, 4, 5], 5)),
        (url.format("A", "&$skiptoken=5L"), page("A", [6])), (after, page("A", [3, 4, 5, 8], 8)),
    ]
    archive = [(k, u, None, 200, body) for k, (u, body) in enumerate(steps)]
    feed = ListingFeed(spark, scratch)
    got = []
    for upto in (3, 3, 6, 9):
        pages = spark.createDataFrame(archive[:upto], tables.PAGES_SCHEMA)
        got.append({(r.source, r.doc_id, r.page_id) for r in feed.advance(pages).collect()})
    assert got == [{("A", 1, 0), ("A", 2, 0), ("A", 3, 2)}, set(), {("A", 4, 4), ("B", 7, 5)}, {("A", 5, 6), ("A", 6, 7)}]
    assert rows_of(feed.delivered()) == followed(pages.collect())
    assert {r.entity: (r.cursor, r.page_id, r.largest) for r in feed.positions().collect()} == {"A": (5, 7, 6), "B": (-1, 5, 7)}
