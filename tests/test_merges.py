"""Stores that take up one batch after another: late batches, repeated ones, and merges into what is already there."""

from pyspark.sql import functions as F

import brute
from doccorpus.operators import extraction as ex
from doccorpus.plans.current import upsert_into
from doccorpus.sources import tables


def test_current_listing_is_the_same_for_any_order_of_batches(spark, sf001, scratch):
    pages = tables.odata_pages(spark, sf001)
    for part in (1, 2, 0, 2, 1):  # late batches, and two of them again
        merged = upsert_into(spark, scratch, pages.filter(F.col("page_id") % 3 == part))
    got = {(r.source, r.doc_id): (r.file_path, r.last_updated, r.page_id, r.n_versions) for r in merged.collect()}
    assert got == brute.upsert(sf001)


def test_merging_texts_again_changes_nothing(spark, sf001, scratch):
    incoming = tables.store(ex.text_store(ex.extracted_fetches(tables.raw_docs(spark, sf001))), f"{scratch}/incoming")
    merged = tables.store(ex.merge_text_store(tables.text_files(spark, sf001), incoming), f"{scratch}/1", ["source"])
    again = ex.merge_text_store(merged.withColumnRenamed("text", "content"), incoming)
    assert {r["action"] for r in merged.select("action").distinct().collect()} >= {"insert", "keep"}
    assert {r["action"] for r in again.select("action").distinct().collect()} <= {"same", "keep"}
    held = ["source", "file_name", "text"]
    assert again.select(held).exceptAll(merged.select(held)).count() == 0 and again.count() == merged.count()
