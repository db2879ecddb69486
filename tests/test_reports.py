"""Reports against their plain-Python versions on sf0.01 and on the copy with odd rows."""

import json

import pytest

import brute
from doccorpus.plans import reports

FOLDERS = ["sf001", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def test_census_both_modes(spark, folder):
    for mode, fn in (("page", reports.census_page_mode), ("row", reports.census_row_mode)):
        got = {(r.source, r.term, r.file_format): r.n_docs for r in fn(spark, folder).collect()}
        assert got == brute.census(folder, mode)


def test_listing_records(spark, folder):
    got = {(r.page_id, r.pos): tuple(r) for r in reports.listing_records(spark, folder).collect()}
    want = {
        (x["page_id"], x["pos"]): (
            x["page_id"], x["pos"], x["source"], x["doc_id"], x["file_path"], x["doc_name"], x["term"], x["file_format"]
        )
        for x in brute.listing(folder)
    }
    assert got == want


def test_triage_decisions(spark, folder):
    got = {(r.page_id, r.pos): r.decision for r in reports.triage_decisions(spark, folder).collect()}
    assert got == brute.triage(folder)


def test_triage_counts_add_up(spark, folder):
    for r in reports.triage_summary(spark, folder).collect():
        assert r.n_records == r.n_process + r.n_done + r.n_not_word + r.n_corrupt + r.n_duplicate + r.n_error
        assert r.n_pending_names == r.n_process
    for r in reports.page_counters(spark, folder).collect():
        assert r.n_records == r.n_process + r.n_done + r.n_not_word + r.n_corrupt + r.n_duplicate + r.n_error


def test_corpus_totals(spark, folder):
    got = {r.source: (r.n_files, r.n_bytes, r.volume_mb, r.n_words) for r in reports.corpus_totals(spark, folder).collect()}
    assert got == brute.corpus_totals(folder)


def test_word_counts(spark, folder):
    got = {r.file_id: (r.n_bytes, r.n_words) for r in reports.word_counts(spark, folder).collect()}
    want = {r["file_id"]: (len(r["content"].encode()), len(r["content"].split())) for r in brute.rows(folder, "text_files")}
    assert got == want
    clean = {r.file_id: r.n_words_clean for r in reports.word_counts_clean(spark, folder).collect()}
    assert clean == {r["file_id"]: brute.words(r["content"], True) for r in brute.rows(folder, "text_files")}


def test_page_validation(spark, folder):
    def status(body):
        try:
            page = json.loads(body)
        except (TypeError, ValueError):
            return "not_json"
        if not isinstance(page, dict):
            return "not_json"
        return "ok" if isinstance(page.get("value"), list) else "no_value"

    got = {r.page_id: r.status for r in reports.page_validation(spark, folder).collect()}
    assert got == {r["page_id"]: status(r["body"]) for r in brute.rows(folder, "odata_pages")}


@pytest.mark.parametrize("entity", ["PlenumSession", "Committee"])
def test_metadata_tables(spark, folder, entity):
    fn = reports.metadata_ingest_plenum if entity == "PlenumSession" else reports.metadata_ingest_committees
    df = fn(spark, folder)
    got = {r.Id: r.asDict() for r in df.collect()}
    want = brute.metadata(folder, entity)
    assert set(got) == set(want)
    for i, rec in want.items():
        assert got[i] == {c: rec.get(c) for c in df.columns}


def test_pending_docs_once_per_name(spark, folder):
    rows = reports.pending_docs(spark, folder).collect()
    keys = [(r.source, r.doc_name) for r in rows]
    assert len(keys) == len(set(keys))
    decisions = brute.triage(folder)
    assert {(r.page_id, r.pos) for r in rows} == {k for k, d in decisions.items() if d == "process"}


def test_approx_distinct_docs_within_bound(spark, folder):
    exact_ids, exact_paths = {}, {}
    for x in brute.listing(folder):
        exact_ids.setdefault(x["source"], set()).add(x["doc_id"])
        if x["file_path"] is not None:
            exact_paths.setdefault(x["source"], set()).add(x["file_path"])
    for r in reports.approx_distinct_docs(spark, folder).collect():
        assert abs(r.approx_ids - len(exact_ids[r.source])) <= 0.05 * len(exact_ids[r.source])
        assert abs(r.approx_paths - len(exact_paths[r.source])) <= 0.05 * len(exact_paths[r.source])


def test_running_totals(spark, folder):
    by_source = {}
    for r in brute.rows(folder, "text_files"):
        by_source.setdefault(r["source"], []).append(r)
    want = {}
    for s, files in by_source.items():
        files.sort(key=lambda r: r["file_name"])
        cum = [0, 0]
        for i, r in enumerate(files):
            cum[0] += len(r["content"].encode())
            cum[1] += len(r["content"].split())
            if i % 5000 == 0:
                want[(s, i)] = (r["file_name"], i + 1, cum[0], cum[1])
    got = {(r.source, r.file_index): (r.file_name, r.cum_files, r.cum_bytes, r.cum_words) for r in reports.running_totals(spark, folder).collect()}
    assert got == want


def test_running_sums_across_many_ranges(spark):
    from doccorpus.operators.prefix import running_sums

    rows = [("s" + str(i % 3), f"f{i:05d}", i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, k string, v long")
    got = {(r.g, r.k): (r.row_index, r.cum_v) for r in running_sums(df, ["g"], ["k"], ["v"], num_ranges=7).collect()}
    acc = {}
    for g, k, v in sorted(rows, key=lambda r: (r[0], r[1])):
        n, total = acc.get(g, (0, 0))
        acc[g] = (n + 1, total + v)
        assert got[(g, k)] == (n, total + v)


def test_running_sums_equal_a_window_on_many_rows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from doccorpus.operators.prefix import running_sums

    df = spark.range(300_000).select(
        (F.col("id") % 3).alias("g"), F.sha1(F.col("id").cast("string")).alias("k"), (F.col("id") % 11).alias("v"), F.lit("x").alias("more")
    )
    order = Window.partitionBy("g").orderBy("k")
    want = df.select("k", (F.row_number().over(order) - 1).alias("n"), F.sum("v").over(order).alias("s"))
    got = running_sums(df, ["g"], ["k"], ["v"], num_ranges=23)
    assert got.join(want, "k").filter("row_index = n and cum_v = s").count() == 300_000


def test_running_sums_keep_the_ranges_of_a_group_in_many_tasks(spark):
    from doccorpus.operators.prefix import running_sums

    df = spark.range(5000).selectExpr("'one' as g", "id as k", "1 as v")
    assert running_sums(df, ["g"], ["k"], ["v"], num_ranges=40).rdd.getNumPartitions() == 40
