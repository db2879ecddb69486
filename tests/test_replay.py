"""The replayed crawl against one that walks the pages one by one."""

import json
import re
from collections import defaultdict

import pytest

from doccorpus.operators.replay import crawl_replay
from doccorpus.sources import tables


def walk(pages, starts):
    answers, bad, cursors, unasked = defaultdict(list), defaultdict(list), defaultdict(set), []
    for p in pages:
        url = p.request_url
        asked = url and int((re.search(r"skiptoken=(\d+)L", url) or [0, -1])[1])
        try:
            body = json.loads(p.body)
            values = body["value"]
            entity = body["odata.metadata"].split("$metadata#")[1]
        except (ValueError, TypeError, KeyError):
            if url:
                bad[re.search(r"Info\.svc/([^?]*)", url)[1], asked].append(p.page_id)
            continue
        link = re.search(r"skiptoken=(\d+)L", body.get("odata.nextLink", ""))
        answer = (p.page_id, link and int(link[1]), len(values))
        if link:
            cursors[entity].add(int(link[1]))
        if url:
            answers[entity, asked].append(answer)
        elif values:
            unasked.append((entity, values[0]["Id"], answer))
    for entity, first, answer in unasked:
        answers[entity, max((c for c in cursors[entity] if c < first), default=-1)].append(answer)
    out = set()
    for entity in {e for e, _ in [*answers, *bad]}:
        cursor, step = starts.get(entity, -1), 0
        while cursor is not None:
            page, after, n = min(answers[entity, cursor], default=(None, None, None))
            retries = sum(page is None or b < page for b in bad[entity, cursor])
            outcome = "failed" if page is None else "next" if after else "last"
            out.add((entity, step, None if cursor == -1 else cursor, page, after, n, retries, outcome))
            cursor, step = after, step + 1
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_replay_equals_a_walk(spark, sf001, name):
    pages = tables.odata_pages(spark, sf001.replace("sf0.01", name))
    rows = pages.filter("page_id is not null").collect()
    assert {tuple(r) for r in crawl_replay(pages.filter("page_id is not null")).collect()} == walk(rows, {})


def test_replay_from_a_cursor_reports_the_failed_request(spark, sf001):
    pages = tables.odata_pages(spark, sf001)
    starts = {"DocBill": 5}  # no page was ever requested from there
    found = {tuple(r) for r in crawl_replay(pages, starts).collect()}
    assert found == walk(pages.collect(), starts)
    assert [r[-1] for r in found if r[0] == "DocBill"] == ["failed"]
