"""The statistics job: census of listed documents, exported per source, and text totals.

Outputs under ``out``: ``census/`` (one CSV per source with a leading
unnamed index column), ``totals/`` (files, bytes, megabytes and words per
source) and ``audit/`` (records before and after de-duplication per source).
The census and the audit come from one flattened listing, written once, so
the page bodies are parsed a single time.
"""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doccorpus.operators.census import census_export, census_from_listing, write_census_csv
from doccorpus.operators.listing import dedup_groups, listing
from doccorpus.operators.texts import corpus_totals

log = logging.getLogger("doccorpus.statistics")


def run_statistics(spark: SparkSession, pages: DataFrame, texts: DataFrame, out: str) -> DataFrame:
    """Run the job and return the exported census rows."""
    flat_path = posixpath.join(out, "listing")
    listing(pages).select("source", "term", "file_format", "file_path", "record").write.parquet(flat_path)
    flat = spark.read.parquet(flat_path)

    exported = census_export(census_from_listing(flat))
    exported.write.parquet(posixpath.join(out, "census_table"))
    exported = spark.read.parquet(posixpath.join(out, "census_table"))
    write_census_csv(exported, posixpath.join(out, "census"))

    audit = flat.groupBy("source").agg(F.count(F.lit(1)).alias("n_records")).join(
        dedup_groups(flat).groupBy("source").agg(F.count(F.lit(1)).alias("n_dedup")), "source", "left"
    )
    audit.write.parquet(posixpath.join(out, "audit"))
    # One row per source: small enough to log from the driver.
    for row in spark.read.parquet(posixpath.join(out, "audit")).orderBy("source").collect():
        log.info("%s: %d records listed, %d after de-duplication", row.source, row.n_records, row.n_dedup or 0)
    corpus_totals(texts).write.parquet(posixpath.join(out, "totals"))
    return exported
