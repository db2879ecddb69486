"""Replay of a fresh crawl from the archive: which requests it would make, and where it would stop.

A crawl follows next links, one page after the other. Here the pages that it reaches
are found by doubling: each round applies links that span twice as many pages, so a
chain of n pages takes about log2(n) joins. Each round's tables are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doccorpus.functions.odata import ID_RECORD, entity_of_url, skiptoken
from doccorpus.operators.pages import parse_pages
from doccorpus.operators.prefix import running_sums
from doccorpus.session import work_dir
from doccorpus.sources.tables import store

FIRST = -1  # stands for the missing cursor of an entity's first page


def _placed(rows: DataFrame) -> DataFrame:
    """Cursor that each page without a request URL answers: its entity's largest next cursor below its first record.

    Cursors and pages are sorted together and the cursors counted, so no page is
    compared with all cursors of its entity.
    """
    cursors = rows.filter("next_cursor is not null").select("entity", F.col("next_cursor").alias("key")).distinct()
    marks = cursors.selectExpr("entity", "key", "1 as kind", "0L as page_id", "1L as w").unionByName(
        rows.filter("valid and not asked and first_id is not null").selectExpr("entity", "first_id as key", "0 as kind", "page_id", "0L as w")
    )
    counted = running_sums(marks, ["entity"], ["key", "kind", "page_id"], ["w"])
    at = counted.filter("kind = 1").select("entity", "cum_w", F.col("key").alias("cursor"))
    return counted.filter("kind = 0").join(at, ["entity", "cum_w"], "left").select("entity", "page_id", F.coalesce("cursor", F.lit(FIRST)).alias("cursor"))


def archived_answers(pages: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """All responses, and the usable ones with the entity and cursor of the request that each answers."""
    rows = parse_pages(pages.select("page_id", "request_url", "body"), ID_RECORD).select(
        "page_id",
        F.coalesce("entity", entity_of_url("request_url")).alias("entity"),
        "valid",
        F.col("request_url").isNotNull().alias("asked"),
        F.coalesce(skiptoken("request_url"), F.lit(FIRST)).cast("long").alias("cursor"),
        "next_cursor",
        "n_records",
        F.get(F.col("page.value.Id"), F.lit(0)).alias("first_id"),
    )
    rows = store(rows.filter("entity is not null"), f"{folder}/rows")
    return rows, rows.filter("valid and asked").unionByName(rows.drop("cursor").join(_placed(rows), ["entity", "page_id"]))


def reached_from(starts: DataFrame, nodes: DataFrame, folder: str) -> DataFrame:
    """The requests (entity, cursor) that crawls from ``starts`` make, by the next cursors of ``nodes``."""
    reached = store(starts.select("entity", "cursor"), f"{folder}/reached")
    links = nodes.filter("next_cursor > cursor").select("entity", "cursor", F.col("next_cursor").alias("to"))
    turn = 0
    while True:
        more = store(reached.join(links, ["entity", "cursor"]).select("entity", F.col("to").alias("cursor")), f"{folder}/more{turn}")
        if more.isEmpty():
            return reached
        reached = reached.unionByName(more)
        onward = links.select("entity", F.col("cursor").alias("to"), F.col("to").alias("beyond"))
        links = store(links.join(onward, ["entity", "to"]).select("entity", "cursor", F.col("beyond").alias("to")), f"{folder}/links{turn}")
        turn += 1


def crawl_replay(pages: DataFrame, starts: dict[str, int] | None = None) -> DataFrame:
    """One row per request that a crawl of the archived service makes.

    Each entity starts at its first page, or at its cursor in ``starts``. A request is
    answered by the usable response with the smallest page id. ``outcome`` is ``next``,
    ``last`` (no further link) or ``failed`` (no usable response: the crawl ends there).
    """
    folder = work_dir(pages.sparkSession, "crawl-replay")
    rows, answers = archived_answers(pages, folder)
    nodes = answers.groupBy("entity", "cursor").agg(F.min(F.struct("page_id", "next_cursor", "n_records")).alias("taken"))
    nodes = store(nodes.select("entity", "cursor", "taken.*"), f"{folder}/nodes")

    start = F.lit(FIRST)
    for entity, cursor in (starts or {}).items():
        start = F.when(F.col("entity") == entity, F.lit(cursor)).otherwise(start)
    reached = reached_from(rows.select("entity").distinct().withColumn("cursor", start.cast("long")), nodes, folder)
    made = reached.join(nodes, ["entity", "cursor"], "left")
    bad = rows.filter("asked and not valid").select("entity", "cursor", F.col("page_id").alias("bad_id"))
    retries = bad.join(made, ["entity", "cursor"]).filter("page_id is null or bad_id < page_id").groupBy("entity", "cursor").agg(F.count("*").alias("n"))
    steps = running_sums(made.join(retries, ["entity", "cursor"], "left"), ["entity"], ["cursor"], [])
    return steps.select(
        "entity",
        F.col("row_index").alias("step"),
        F.when(F.col("cursor") != FIRST, F.col("cursor")).alias("cursor"),
        "page_id",
        "next_cursor",
        "n_records",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_retries"),
        F.when(F.col("page_id").isNull(), "failed").when(F.col("next_cursor").isNull(), "last").otherwise("next").alias("outcome"),
    )
