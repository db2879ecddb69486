"""Shapes of the physical plans that the design relies on at scale."""

from doccorpus.operators import census as census_ops
from doccorpus.operators import listing as listing_ops
from doccorpus.operators import texts as text_ops
from doccorpus.operators.triage import triage
from doccorpus.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_census_stays_in_the_jvm_and_parses_once(spark, sf001):
    plan = _plan(census_ops.census(tables.odata_pages(spark, sf001)))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "Window" not in plan
    assert plan.count("from_json") == 1
    assert "ReadSchema: struct<body:string>" in plan


def test_page_term_needs_no_shuffle(spark, sf001):
    flat = listing_ops.listing(tables.odata_pages(spark, sf001))
    plan = _plan(flat)
    assert "Window" not in plan
    assert "hashpartitioning" not in plan


def test_totals_stay_in_the_jvm(spark, sf001):
    plan = _plan(text_ops.corpus_totals(tables.text_files(spark, sf001)))
    assert not any(node in plan for node in PYTHON_NODES)


def test_triage_has_no_window_or_sort_aggregate(spark, sf001):
    flat = listing_ops.listing(tables.odata_pages(spark, sf001))
    decided = triage(flat, text_ops.done_names(tables.text_files(spark, sf001)), tables.quarantine_log(spark, sf001))
    plan = _plan(decided)
    assert "Window" not in plan and "SortAggregate" not in plan


def test_triage_moves_whole_records_once(spark, sf001, scratch):
    flat = tables.store(listing_ops.listing(tables.odata_pages(spark, sf001)), scratch)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables of any size
    try:
        decided = triage(flat, text_ops.done_names(tables.text_files(spark, sf001)), tables.quarantine_log(spark, sf001))
        lines = _plan(decided.filter("doc_name is not null").select("page_id", "record", "decision")).splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scan = next(k for k, line in enumerate(lines) if "ReadSchema" in line and "record:struct" in line)
    depth = lines[scan].index("FileScan")
    above, moves = depth, 0  # walk up from the scan of whole records to the root
    for line in reversed(lines[:scan]):
        at = len(line) - len(line.lstrip(" :+-"))
        if at < above:
            above, moves = at, moves + ("Exchange" in line)
    assert moves == 1
