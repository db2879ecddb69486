"""The current listing table, kept by merging batches of listing pages.

The store holds two Parquet tables per version: ``latest`` (one row per
source and document with its latest record's ordering key and fields) and
``versions`` (the set of record digests seen per document). A merge reads the
newest version, folds the batch in and writes the next version; readers use
the newest complete version, so a failed merge leaves the last good one.
Merging is a max and a set union, so a replayed batch changes nothing.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from doccorpus.operators.listing import current_listing, merge_listing, upsert_rows
from doccorpus.sources import fs

_DONE = "_MERGED"


def _versions(spark: SparkSession, store: str) -> list[int]:
    out = []
    for name in fs.list_names(spark, store):
        if name.startswith("v") and name[1:].isdigit() and fs.exists(spark, posixpath.join(store, name, _DONE)):
            out.append(int(name[1:]))
    return sorted(out)


def read_current(spark: SparkSession, store: str) -> tuple[DataFrame | None, DataFrame | None]:
    """The newest complete (latest, versions) tables of the store, or (None, None)."""
    done = _versions(spark, store)
    if not done:
        return None, None
    base = posixpath.join(store, f"v{done[-1]}")
    return spark.read.parquet(posixpath.join(base, "latest")), spark.read.parquet(posixpath.join(base, "versions"))


def upsert_into(spark: SparkSession, store: str, pages: DataFrame) -> DataFrame:
    """Merge the records of ``pages`` into the current listing at ``store`` and return it."""
    cur_latest, cur_versions = read_current(spark, store)
    latest, versions = merge_listing(cur_latest, cur_versions, upsert_rows(pages))
    done = _versions(spark, store)
    base = posixpath.join(store, f"v{(done[-1] + 1) if done else 1}")
    latest.write.mode("overwrite").parquet(posixpath.join(base, "latest"))
    versions.write.mode("overwrite").parquet(posixpath.join(base, "versions"))
    fs.write_text(spark, posixpath.join(base, _DONE), "")
    new_latest, new_versions = read_current(spark, store)
    return current_listing(new_latest, new_versions)
