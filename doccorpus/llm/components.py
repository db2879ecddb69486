"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doccorpus.session import work_dir
from doccorpus.sources.tables import store


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node in the columns ``a`` and ``b`` of ``edges``, the smallest node it is connected with.

    Each round points every node to its smallest neighbour, follows the pointers once
    more, and merges nodes that now share one; merged nodes leave the edge table, which
    so shrinks until it is empty. Tables are written each round, so nothing is computed
    twice and a lost executor costs one round at most. Returns ``node`` and ``label``.
    """
    folder = work_dir(edges.sparkSession, "components")
    edges = store(edges.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), f"{folder}/e")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    labels = store(nodes.withColumn("label", F.col("node")), f"{folder}/l")
    turn = 0
    while not edges.isEmpty():
        turn += 1
        up = edges.select(F.col("b").alias("label"), F.col("a").alias("to")).groupBy("label").agg(F.min("to").alias("to"))
        up = store(up, f"{folder}/u{turn}")
        further = up.select(F.col("label").alias("to"), F.col("to").alias("beyond"))
        jump = store(up.join(further, "to", "left").select("label", F.coalesce("beyond", "to").alias("to")), f"{folder}/j{turn}")

        def moved(table: DataFrame, name: str) -> DataFrame:
            there = jump.select(F.col("label").alias(name), "to")
            rest = [c for c in table.columns if c != name]
            return table.join(there, name, "left").select(*rest, F.coalesce("to", name).alias(name))

        labels = store(moved(labels, "label"), f"{folder}/l{turn}")
        ends = moved(moved(edges, "a"), "b").filter("a <> b")
        edges = store(ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), f"{folder}/e{turn}")
    return labels.select("node", "label")
