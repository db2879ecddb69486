"""Crawl chains: listing pages linked by their next links, rebuilt from the archive.

A node is a distinct (entity, cursor) among valid archived requests (the
cursor is the request's skiptoken, null for an entity's first page); its next
cursor comes from the latest response to that request. Heads and depths are
found by pointer jumping: every node repeatedly jumps to its ancestor's
ancestor, so a chain of n pages is resolved in about log2(n) rounds of one
join each, instead of n rounds of walking. Each round's state is checkpointed
to the shared folder to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doccorpus.functions.odata import ID_RECORD, skiptoken
from doccorpus.operators.pages import valid_pages
from doccorpus.session import shared_dir


def chain_nodes(pages: DataFrame) -> DataFrame:
    """Distinct (entity, cursor) requests with the next cursor of their latest valid response."""
    requests = valid_pages(pages, ID_RECORD).filter(F.col("request_url").isNotNull())
    return (
        requests.select(
            "entity", skiptoken("request_url").alias("cursor"), "next_cursor", "fetched_at", "page_id"
        )
        .groupBy("entity", "cursor")
        .agg(F.max(F.struct("fetched_at", "page_id", "next_cursor")).alias("latest"))
        .select("entity", "cursor", F.col("latest.next_cursor").alias("next_cursor"))
    )


def chain_order(nodes: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Head cursor and depth of every node of ``nodes`` (entity, cursor, next_cursor)."""
    spark = nodes.sparkSession
    shared_dir(spark)
    x = nodes.alias("x")
    y = nodes.alias("y")
    preds = (
        x.join(y, (F.col("x.entity") == F.col("y.entity")) & (F.col("x.next_cursor") == F.col("y.cursor")))
        .groupBy(F.col("y.entity").alias("entity"), F.col("y.cursor").alias("cursor"))
        .agg(F.min(F.struct(F.col("x.cursor").isNotNull().alias("known"), F.col("x.cursor").alias("cursor"))).alias("p"))
        .select("entity", "cursor", F.col("p.cursor").alias("pred"), F.lit(True).alias("has_pred"))
    )
    state = (
        nodes.alias("n")
        .join(preds.alias("p"), (F.col("n.entity") == F.col("p.entity")) & F.col("n.cursor").eqNullSafe(F.col("p.cursor")), "left")
        .select(
            F.col("n.entity").alias("entity"),
            F.col("n.cursor").alias("cursor"),
            F.col("n.next_cursor").alias("next_cursor"),
            F.when(F.col("p.has_pred").isNotNull(), F.col("p.pred")).otherwise(F.col("n.cursor")).alias("anc"),
            F.when(F.col("p.has_pred").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("dist"),
            F.col("p.has_pred").isNull().alias("done"),
        )
        .checkpoint()
    )
    for _ in range(max_rounds):
        todo = state.filter(~F.col("done"))
        if todo.limit(1).count() == 0:
            break
        # Only unfinished nodes are joined: their ancestors are distinct, while
        # every finished node of a chain points at the same head (a hot key).
        t = state.select(
            F.col("entity").alias("t_entity"),
            F.col("cursor").alias("t_cursor"),
            F.col("anc").alias("t_anc"),
            F.col("dist").alias("t_dist"),
            F.col("done").alias("t_done"),
        )
        jumped = todo.alias("s").join(
            t, (F.col("s.entity") == F.col("t_entity")) & F.col("s.anc").eqNullSafe(F.col("t_cursor"))
        ).select(
            F.col("s.entity").alias("entity"),
            F.col("s.cursor").alias("cursor"),
            F.col("s.next_cursor").alias("next_cursor"),
            F.col("t_anc").alias("anc"),
            (F.col("s.dist") + F.col("t_dist")).alias("dist"),
            F.col("t_done").alias("done"),
        )
        state = state.filter(F.col("done")).unionByName(jumped).checkpoint()
    else:  # each round doubles the distance covered, so only links that lead in a circle get here
        raise ValueError("next links lead in a circle: their pages have no first one")
    return state.select(
        "entity", "cursor", "next_cursor", F.col("anc").alias("head_cursor"), F.col("dist").alias("depth")
    )


def resume_cursors(order: DataFrame) -> DataFrame:
    """Per chain: pages, deepest cursor and where a restarted crawl must continue."""
    chains = order.groupBy("entity", "head_cursor").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.max(F.struct("depth", "cursor", "next_cursor")).alias("tail"),
    )
    return chains.select(
        "entity",
        "head_cursor",
        "n_pages",
        F.col("tail.cursor").alias("tail_cursor"),
        F.col("tail.next_cursor").alias("resume_cursor"),
    )
