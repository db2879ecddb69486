"""The download job: triage the listed documents, fetch each pending one once, then ingest.

Fetches are stored before anything reads them (every action on an unsaved
fetch would request again), as ``raw_docs/run_id=N`` under ``raw_root``, in
the shape of the ``raw_docs`` table; the ingest run then takes its fetch
results from everything stored there.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doccorpus.operators.listing import listing
from doccorpus.operators.triage import pending, triage
from doccorpus.plans.ingest import IngestStore, run_batch, state_snapshot
from doccorpus.sources import fs
from doccorpus.sources.odata import fetch_documents
from doccorpus.sources.tables import RAW_DOCS_SCHEMA


def stored_fetches(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every fetch stored under ``raw_root`` so far."""
    runs = [posixpath.join(raw_root, d) for d in fs.list_names(spark, raw_root) if d.startswith("run_id=")]
    if not runs:
        return spark.createDataFrame([], RAW_DOCS_SCHEMA)
    return spark.read.schema(RAW_DOCS_SCHEMA).parquet(*runs)


def download_pending(
    spark: SparkSession,
    store: IngestStore,
    run_id: int,
    pages: DataFrame,
    raw_root: str,
    given_texts: DataFrame | None = None,
    given_quarantine: DataFrame | None = None,
    transport: str = "http",
    concurrency: int = 4,
) -> DataFrame:
    """Fetch the documents the next ingest run must process; returns the stored fetches of this run.

    A run whose fetches are already stored is not fetched again.
    """
    out = posixpath.join(raw_root, f"run_id={run_id}")
    if not fs.exists(spark, posixpath.join(out, "_SUCCESS")):
        done, quarantine = state_snapshot(store, given_texts, given_quarantine)
        work = pending(triage(listing(pages), done, quarantine)).select("source", "file_path")
        fetched = fetch_documents(work, transport, concurrency)
        key = F.xxhash64(F.lit(run_id), "source", "file_path").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
        fetched.select(key.alias("fetch_id"), *[c for c in RAW_DOCS_SCHEMA.fieldNames() if c != "fetch_id"]).write.mode(
            "overwrite"
        ).parquet(out)
    return spark.read.schema(RAW_DOCS_SCHEMA).parquet(out)


def download_and_ingest(
    spark: SparkSession,
    store_root: str,
    raw_root: str,
    run_id: int,
    pages: DataFrame,
    given_texts: DataFrame | None = None,
    given_quarantine: DataFrame | None = None,
    transport: str = "http",
    concurrency: int = 4,
) -> DataFrame:
    """One full run: fetch what is pending, then ingest the pages against all stored fetches."""
    store = IngestStore(spark, store_root)
    download_pending(spark, store, run_id, pages, raw_root, given_texts, given_quarantine, transport, concurrency)
    return run_batch(store, run_id, pages, stored_fetches(spark, raw_root), given_texts, given_quarantine)
