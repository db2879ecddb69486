"""Triage of listed records: skip what is done, not Word, quarantined or repeated; process the rest.

Decisions, first match winning: ``error`` (no path), ``done`` (the source
already has text under that base name), ``not_word`` (suffix not exactly one
of the Word suffixes), ``corrupt`` (the base name is quarantined, in any
source), ``duplicate`` (an earlier record by page_id then pos is still
undecided with the same source and name), else ``process``.

Whatever depends on the name alone is decided once per name: an aggregate (partial, so a
name repeated on a third of all pages costs one row per map task) finds each name's first
position, and the done set and the quarantine list are looked up on its small result.
The listing itself takes part in one join. A name with very many records makes that join
uneven; Spark splits it over several tasks (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doccorpus.config import WORD_SUFFIXES
from doccorpus.functions.paths import is_word

DECISIONS = ("process", "done", "not_word", "corrupt", "duplicate", "error")


def triage(
    flat: DataFrame,
    done: DataFrame,
    quarantine: DataFrame,
    suffixes: Iterable[str] = WORD_SUFFIXES,
) -> DataFrame:
    """Add ``decision`` to each listing row.

    ``done`` holds (source, doc_name) of documents with text; ``quarantine``
    holds doc_name of documents that could not be opened (shared by sources).
    """
    # Records without a path (null name) need no lookup; kept out of the joins,
    # where as null keys they would all meet in one task.
    named = flat.filter(F.col("doc_name").isNotNull())
    unnamed = flat.filter(F.col("doc_name").isNull()).withColumn("decision", F.lit("error"))
    done_keys = done.select("source", "doc_name").distinct().withColumn("_done", F.lit(True))
    blocked = quarantine.select("doc_name").distinct().withColumn("_blocked", F.lit(True))
    word = is_word(F.col("file_path"), suffixes)
    names = (
        named.groupBy("source", "doc_name")
        .agg(F.min(F.when(word, position_key("page_id", "pos"))).alias("_first"))
        .join(done_keys, ["source", "doc_name"], "left")
        .join(blocked, "doc_name", "left")
    )
    decision = (
        F.when(F.col("_done").isNotNull(), F.lit("done"))
        .when(~word, F.lit("not_word"))
        .when(F.col("_blocked").isNotNull(), F.lit("corrupt"))
        .when(F.col("_first") == position_key("page_id", "pos"), F.lit("process"))
        .otherwise(F.lit("duplicate"))
    )
    decided = named.join(names, ["source", "doc_name"]).withColumn("decision", decision)
    return decided.select(*flat.columns, "decision").unionByName(unnamed)


_POS_SPAN = 1 << 32


def position_key(page_id: str, pos: str):
    """(page_id, pos) as one ordered number, so a min over it is a hash aggregate.

    A ``min`` over a struct needs a sort-based aggregate; a ``decimal(38,0)``
    keeps a fixed-size buffer and the same order for any bigint page id and
    int position.
    """
    return F.col(page_id).cast("decimal(38,0)") * F.lit(_POS_SPAN).cast("decimal(38,0)") + F.col(pos).cast("decimal(38,0)")


def decision_counts() -> list:
    """``n_<decision>`` count columns for an aggregation over triaged rows.

    A page without records keeps one row with a null position; it counts
    towards no decision.
    """
    d = F.col("decision")
    return [F.count_if((d == name) & F.col("pos").isNotNull()).alias(f"n_{name}") for name in DECISIONS]


def page_counters(decided_with_empty: DataFrame) -> DataFrame:
    """Per valid page: records and their counts by decision (empty pages included)."""
    agg = decided_with_empty.groupBy("page_id", "source").agg(
        F.max("page_records").cast("int").alias("n_records"), *decision_counts()
    )
    return agg.select(
        "page_id", "source", "n_records", "n_process", "n_done", "n_not_word", "n_corrupt", "n_duplicate", "n_error"
    )


def triage_summary(decided: DataFrame) -> DataFrame:
    """Per source: records by decision and the distinct names to process."""
    agg = decided.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_records"),
        *decision_counts(),
        F.count_distinct(F.when(F.col("decision") == "process", F.col("doc_name"))).alias("n_pending_names"),
    )
    return agg.select(
        "source",
        "n_records",
        "n_process",
        "n_done",
        "n_not_word",
        "n_corrupt",
        "n_duplicate",
        "n_error",
        "n_pending_names",
    )


def pending(decided: DataFrame) -> DataFrame:
    """Documents the next run must fetch: one row per (source, doc_name)."""
    return decided.filter(F.col("decision") == "process").select(
        "source", "doc_name", "file_path", "doc_id", "page_id", "pos"
    )


def latest_fetch_by_path(raw: DataFrame) -> DataFrame:
    """Per (source, file_path): the latest fetch attempt (ties to the larger fetch_id) and attempt counts.

    One shuffle of the fetch keys: the max over a struct carrying status and
    error is a sort-based partial aggregate, which costs less than choosing
    by a packed key and joining the attempt back (a second shuffle).
    """
    return raw.groupBy("source", "file_path").agg(
        F.max(F.struct("fetched_at", "fetch_id", "http_status", "error")).alias("last"),
        F.count(F.lit(1)).alias("n_prior"),
        F.count_if(F.col("http_status") == 200).alias("n_ok"),
    )


def refetch_candidates(pending_docs: DataFrame, raw: DataFrame) -> DataFrame:
    """Pending documents already fetched before without leaving text."""
    fetched = latest_fetch_by_path(raw)
    return pending_docs.join(fetched, ["source", "file_path"]).select(
        "source",
        "doc_name",
        "n_prior",
        "n_ok",
        F.col("last.http_status").alias("last_status"),
        F.col("last.fetched_at").alias("last_fetched_at"),
    )
