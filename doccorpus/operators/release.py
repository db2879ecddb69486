"""The corpus as readers get it: every usable text with what the listing and the sessions say about it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doccorpus.functions.paths import strip_txt
from doccorpus.functions.text import has_text, word_count
from doccorpus.operators.metadata import metadata_table

RELEASE_COLUMNS = [
    "file_id", "source", "doc_name", "doc_id", "file_path", "term", "group_desc", "parent_id",
    "session_number", "session_start", "n_words", "text",
]


def latest_records(flat: DataFrame) -> DataFrame:
    """One row per source and document name, from its latest fetched listing record."""
    r = F.col("record")
    about = F.struct(
        "fetched_at",
        "page_id",
        "pos",
        "doc_id",
        "file_path",
        "term",
        r["GroupTypeDesc"].alias("group_desc"),
        F.coalesce(r["BillId"], r["PlenumSessionId"], r["CommitteeSessionId"]).alias("parent_id"),
        r["PlenumSessionId"].alias("session_id"),
    )
    named = flat.filter(F.col("doc_name").isNotNull())
    latest = named.groupBy("source", "doc_name").agg(F.max(about).alias("l"))
    return latest.select("source", "doc_name", "l.doc_id", "l.file_path", "l.term", "l.group_desc", "l.parent_id", "l.session_id")


def corpus_release(texts: DataFrame, flat: DataFrame, meta_pages: DataFrame) -> DataFrame:
    """Listed texts that hold more than white space, with their latest record and plenum session.

    Everything about a document is put together first, on rows without texts; the
    texts take part in one join.
    """
    sessions = metadata_table(meta_pages, "PlenumSession").select(
        F.col("Id").alias("session_id"), F.col("Number").alias("session_number"), F.col("StartDate").alias("session_start")
    )
    records = latest_records(flat)
    # Documents of no session stay out of the join, where they would share one null key.
    held = records.filter(F.col("session_id").isNotNull()).join(sessions, "session_id", "left")
    described = held.unionByName(records.filter(F.col("session_id").isNull()), allowMissingColumns=True)
    usable = texts.filter(has_text("content")).select(
        "file_id",
        "source",
        strip_txt("file_name").alias("doc_name"),
        word_count("content").cast("bigint").alias("n_words"),
        F.col("content").alias("text"),
    )
    return usable.join(described, ["source", "doc_name"]).select(*RELEASE_COLUMNS)
