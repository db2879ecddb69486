"""Find documents that a crawl lost, when the server tells no more than how many it has in a range of ids.

Ranges are the nodes of a tree over all ids, 16 to a node. Where the server counts as many
documents as were listed, nothing is missing and the node is left; where nothing was
listed, all is missing; any other node is split, all nodes of a level in one round. The
smallest and largest missing id of each gap are found by going down the tree once more.
So a gap costs a few questions a level, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doccorpus.operators.prefix import running_sums
from doccorpus.session import work_dir
from doccorpus.sources.tables import store

PARTS = 16
LEVELS = 15  # ids below 16**15

# Takes rows of (source, lo, hi) and adds n, the number of documents with lo < id <= hi.
Counter = Callable[[DataFrame], DataFrame]


def bounds(node: Column, level: int) -> list[Column]:
    """The ids of a node as a range above ``lo`` up to ``hi``."""
    width = PARTS**level
    return [(node * width - 1).cast("long").alias("lo"), ((node + 1) * width - 1).cast("long").alias("hi")]


def asked(nodes: DataFrame, level: int, count: Counter) -> DataFrame:
    """``nodes`` with ``n``, the server's number of documents in each."""
    kept = [c for c in nodes.columns if c not in ("source", "node")]
    answers = count(nodes.select("source", *bounds(F.col("node"), level)).distinct())
    node = F.floor((F.col("lo") + 1) / PARTS**level).cast("long")
    return nodes.join(answers.select("source", node.alias("node"), "n"), ["source", "node"]).select("source", "node", "n", *kept)


def children(nodes: DataFrame) -> DataFrame:
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    return nodes.select("*", parts.alias("part")).withColumn("node", F.col("node") * PARTS + F.col("part")).drop("part", "n")


def missing_documents(listed: DataFrame, sources: DataFrame, count: Counter) -> DataFrame:
    """One row per unbroken run of documents that the server has and ``listed`` lacks.

    ``listed`` holds (source, doc_id), without repeats or negative ids, and ``sources`` the
    names of all sources. Ids that the server does not know do not end a run.
    """
    folder = work_dir(listed.sparkSession, "missing")
    # The level at which a single node holds all of a source's ids, from one round of questions.
    tops = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    ranges = sources.select("source", tops).select(
        "source",
        F.when(F.col("level") == 0, -1).otherwise(F.pow(F.lit(PARTS), F.col("level") - 1) - 1).cast("long").alias("lo"),
        (F.pow(F.lit(PARTS), "level") - 1).cast("long").alias("hi"),
    )
    largest = count(ranges).filter("n > 0").agg(F.max("hi")).first()[0] or 0
    top = next(level for level in range(LEVELS + 1) if PARTS**level > largest)

    nodes, blocks = sources.select("source", F.lit(0).cast("long").alias("node")), []
    for level in range(top, -1, -1):
        here = listed.groupBy("source", F.floor(F.col("doc_id") / PARTS**level).cast("long").alias("node")).agg(F.count("*").alias("here"))
        counted = asked(nodes, level, count).join(here, ["source", "node"], "left").fillna(0, ["here"])
        counted = store(counted.filter("n > here"), f"{folder}/level={level}")
        blocks.append(counted.filter("here = 0").select("source", "node", "n", F.lit(level).alias("level"), *bounds(F.col("node"), level)))
        nodes = children(counted.filter("here > 0").select("source", "node", "n"))
    lost = blocks[0]
    for block in blocks[1:]:
        lost = lost.unionByName(block)

    # Blocks with the same number of listed documents below them belong to one gap.
    marks = lost.select("source", (F.col("lo") + 1).alias("at"), F.lit(0).cast("long").alias("listed"), "node", "n", "level").unionByName(
        listed.select("source", F.col("doc_id").alias("at"), F.lit(1).cast("long").alias("listed")), allowMissingColumns=True
    )
    placed = running_sums(marks, ["source"], ["at", "listed"], ["listed"]).filter("listed = 0")
    gaps = placed.groupBy("source", F.col("cum_listed").alias("gap")).agg(
        F.sum("n").alias("n_missing"), F.min_by(F.struct("node", "level"), "at").alias("first"), F.max_by(F.struct("node", "level"), "at").alias("last")
    )
    gaps = store(gaps, f"{folder}/gaps")

    ends = gaps.select("source", "gap", F.inline(F.array(F.struct(F.lit(True).alias("first"), "first.*"), F.struct(F.lit(False).alias("first"), "last.*"))))
    ends = ends.toDF("source", "gap", "first", "node", "level")
    for level in range(top, 0, -1):
        below = asked(children(ends.filter(F.col("level") == level)), level - 1, count).filter("n > 0")
        chosen = F.when(F.col("first"), F.min("node")).otherwise(F.max("node")).cast("long")
        down = below.groupBy("source", "gap", "first").agg(chosen.alias("node"), F.lit(level - 1).alias("level"))
        ends = store(ends.filter(F.col("level") < level).unionByName(down), f"{folder}/ends={level}")
    found = ends.groupBy("source", "gap").agg(F.min("node").alias("first_id"), F.max("node").alias("last_id"))
    return gaps.join(found, ["source", "gap"]).select("source", "first_id", "last_id", F.col("n_missing").cast("long").alias("n_missing"))
