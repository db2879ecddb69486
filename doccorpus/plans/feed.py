"""Each entity's listing as an endless feed: every new document once, from where the last portion ended.

The feed keeps one position per entity: the request it stands at, the last response it
took there and the largest id it has seen. A portion starts from these positions, follows
the next links of the archived responses as far as it may, and is delivered once its own
positions are written. Repeating a portion that failed gives the same rows.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doccorpus.operators.listing import listing
from doccorpus.operators.prefix import running_sums
from doccorpus.operators.replay import FIRST, archived_answers, reached_from
from doccorpus.sources import fs
from doccorpus.sources.tables import store

POSITIONS = "entity string, cursor long, page_id long, largest long"
FEED = "source string, doc_id long, page_id long, pos int, file_path string, last_updated string"


class ListingFeed:
    """A feed whose portions and positions are kept under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _portions(self) -> list[str]:
        names = fs.list_names(self.spark, posixpath.join(self.root, "positions"))
        done = [n for n in names if fs.exists(self.spark, posixpath.join(self.root, "positions", n, "_SUCCESS"))]
        return sorted(done)

    def positions(self) -> DataFrame:
        """Where each entity's feed stands; none before the first portion."""
        done = self._portions()
        if not done:
            return self.spark.createDataFrame([], POSITIONS)
        return self.spark.read.schema(POSITIONS).parquet(posixpath.join(self.root, "positions", done[-1]))

    def delivered(self) -> DataFrame:
        """The documents of all portions."""
        paths = [posixpath.join(self.root, "documents", name) for name in self._portions()]
        return self.spark.read.schema(FEED).parquet(*paths) if paths else self.spark.createDataFrame([], FEED)

    def advance(self, pages: DataFrame, most_requests: int | None = None) -> DataFrame:
        """Deliver what ``pages`` holds beyond the saved positions, of ``most_requests`` requests per entity at most.

        A request's responses are taken in the order of their page ids, up to the first
        that names a next request. While none does, the feed waits there for more.
        """
        name = f"{len(self._portions()):012d}"
        folder = posixpath.join(self.root, "work", name)
        rows, answers = archived_answers(pages, folder)
        before = self.positions()
        at = before.select("entity", "cursor", F.col("page_id").alias("taken"))
        fresh = answers.join(at, ["entity", "cursor"], "left").filter("taken is null or page_id > taken")
        linked = F.when(F.col("next_cursor").isNotNull(), F.struct("page_id", "next_cursor"))
        nodes = fresh.groupBy("entity", "cursor").agg(F.min(linked).alias("onward"))
        nodes = store(nodes.select("entity", "cursor", F.col("onward.page_id").alias("last"), "onward.next_cursor"), f"{folder}/nodes")

        starts = rows.select("entity").distinct().join(before, "entity", "left").select("entity", F.coalesce("cursor", F.lit(FIRST)).alias("cursor"))
        made = running_sums(reached_from(starts, nodes, folder), ["entity"], ["cursor"], []).filter(F.col("row_index") < (most_requests or 2**62))
        turns = made.join(nodes, ["entity", "cursor"])
        taken = fresh.select("entity", "cursor", "page_id").join(turns, ["entity", "cursor"]).filter("last is null or page_id <= last")
        taken = store(taken.select("entity", "cursor", "page_id", "next_cursor", "last"), f"{folder}/taken")

        listed = listing(pages).filter("doc_id is not null").select(
            F.col("source").alias("entity"), "page_id", "doc_id", "pos", "file_path", F.col("record.LastUpdated").alias("last_updated")
        )
        listed = store(listed.join(taken.select("entity", "page_id", "cursor"), ["entity", "page_id"]), f"{folder}/listed")
        largest = listed.groupBy("entity", "cursor", "page_id").agg(F.max("doc_id").alias("largest"))
        seen = running_sums(largest, ["entity"], ["cursor", "page_id"], [], max_cols=["largest"]).select("page_id", "before_largest")
        known = before.select("entity", F.col("largest").alias("known"))
        new = listed.join(seen, "page_id").join(known, "entity", "left")
        new = new.filter(F.col("doc_id") > F.coalesce(F.greatest("before_largest", "known"), F.lit(-(2**63))))
        first = new.groupBy(F.col("entity").alias("source"), "doc_id", "page_id").agg(F.min(F.struct("pos", "file_path", "last_updated")).alias("r"))
        first.select("source", "doc_id", "page_id", "r.*").write.mode("overwrite").parquet(posixpath.join(self.root, "documents", name))

        # The feed stands at the request after the last one that named it, or still at the last one.
        end = taken.groupBy("entity").agg(F.max(F.struct("cursor", "page_id", "next_cursor")).alias("end"))
        moved = F.col("end.next_cursor").isNotNull()
        tops = largest.groupBy("entity").agg(F.max("largest").alias("top"))
        after = starts.select("entity").join(end, "entity", "left").join(tops, "entity", "left").join(before, "entity", "left").select(
            "entity",
            F.coalesce("end.next_cursor", "end.cursor", "cursor", F.lit(FIRST)).alias("cursor"),
            F.when(F.col("end").isNull(), F.col("page_id")).when(~moved, F.col("end.page_id")).alias("page_id"),
            F.greatest("top", "largest").alias("largest"),
        )
        after.write.mode("overwrite").parquet(posixpath.join(self.root, "positions", name))
        return self.spark.read.schema(FEED).parquet(posixpath.join(self.root, "documents", name))
