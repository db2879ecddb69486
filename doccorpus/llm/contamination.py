"""Find benchmark passages in documents, with DataFrame operations only.

Windows as long as a benchmark item are fingerprinted with SimHash, so similar
windows differ in few bits. An index over blocks of the fingerprint's bits finds
every item within the allowed number of differing bits, since with more blocks
than differing bits one block must agree. A weighted similarity of the five-word
shingles then decides. Only windows that share a shingle with an item are
fingerprinted: the others cannot reach any similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doccorpus.llm.common import col
from doccorpus.session import work_dir
from doccorpus.sources.tables import store

WORDS = 5
RADIUS = 19  # differing bits; texts at the least similarity differ in about ten of 64
BROADCAST_ROWS = 1_000_000  # item shingles up to this many (16 MB) go to every executor; more are joined by a shuffle
SPACES = "[ \\t-\\r]+"


def words_of(text: Column) -> Column:
    """Words of the text, A-Z in lower case."""
    plain = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(plain, SPACES), lambda w: w != "")


def shingles_of(words: Column) -> Column:
    """A hash for each five words in a row; none for fewer than five words."""
    starts = F.when(F.size(words) >= WORDS, F.sequence(F.lit(0), F.size(words) - WORDS)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WORDS))))


def simhash(shingles: Column) -> Column:
    """64 bits: each is set if it is set in more than half of the hashes."""
    bits = F.sequence(F.lit(0), F.lit(63))

    def votes(bit: Column) -> Column:
        return F.aggregate(shingles, F.lit(0), lambda sofar, h: sofar + 2 * F.getbit(h, bit).cast("int") - 1)

    winners = F.filter(bits, lambda bit: votes(bit) > 0)
    made = F.aggregate(
        winners, F.lit(0).cast("long"), lambda sofar, bit: sofar.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    )
    return F.coalesce(made, F.lit(0).cast("long"))  # never null, or joins would derive null checks that compute it again


def blocks_of(fingerprint: Column) -> Column:
    """One more block than ``RADIUS`` allows differing bits, as structs of block number and the block's bits."""
    count = RADIUS + 1
    edges = [64 * k // count for k in range(count + 1)]
    return F.array(
        *(
            F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
            for k, (a, b) in enumerate(zip(edges, edges[1:]))
        )
    )


def find_passages(
    docs: DataFrame, items: DataFrame, least: float = 0.75, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds a near copy.

    ``items`` has ``item_id`` and ``text``. Returned are the document's id, ``item_id``,
    ``similarity`` (weighted share of common shingles, ``least`` or more) and
    ``first_word``, where the best window starts. Rare shingles among the items weigh
    more than common ones. Null texts and items under five words match nothing;
    items or documents with equal ids are matched text by text and reported once.
    """
    parts = items.select("item_id", words_of(F.col("text")).alias("words")).distinct()
    parts = parts.select("item_id", F.size("words").alias("length"), shingles_of(F.col("words")).alias("shingles"))
    known = parts.select("item_id", "length", F.posexplode_outer("shingles").alias("item_at", "hash"))
    few = known.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    small = F.broadcast if few else (lambda table: table)

    # Windows aligned with an item through a common shingle. The outer form of explode keeps the optimizer from
    # deriving a filter on the array's size, for which it would split the text anew for every shingle.
    words = docs.select(col(id_col).alias("id"), words_of(col(text_col)).alias("words"))
    aligned = words.select("id", "words", F.posexplode_outer(shingles_of(F.col("words"))).alias("at", "hash")).join(small(known), "hash")
    start = F.greatest(F.col("at") - F.col("item_at"), F.lit(0))
    windows = (
        aligned.select("id", "item_id", start.alias("first_word"), F.slice("words", start + 1, F.col("length")).alias("words"))
        .select("id", "item_id", "first_word", F.array_join("words", " ").alias("window"))
        .distinct()
    )
    windows = store(windows, work_dir(docs.sparkSession, "windows"))

    # Each distinct window is compared once, however many documents hold it.
    weights = known.groupBy("hash").agg(F.countDistinct("item_id").alias("in_items"))
    total = F.lit(float(max(parts.count(), 1)))
    weighted = (
        known.select("item_id", "hash")
        .distinct()
        .join(small(weights), "hash")
        .groupBy("item_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("hash", F.log1p(total / F.col("in_items"))))).alias("weights"))
    )
    index = (
        parts.join(weighted, "item_id")
        .select("item_id", "weights", simhash(F.col("shingles")).alias("item_print"))
        .select("item_id", "weights", "item_print", F.explode_outer(blocks_of(F.col("item_print"))).alias("part"))
    )
    prints = (
        windows.select("item_id", "window")
        .distinct()
        .withColumn("found", shingles_of(F.split("window", " ")))
        .withColumn("print", simhash(F.col("found")))
        .withColumn("part", F.explode_outer(blocks_of(F.col("print"))))
    )
    near = (
        prints.join(index, ["item_id", "part"])
        .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .withColumn("similarity", weighted_similarity(F.array_distinct("found"), F.col("weights"), F.log1p(total)))
        .filter(F.col("similarity") >= least)
        .groupBy("item_id", "window")
        .agg(F.max("similarity").alias("similarity"))
    )
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("earliest"))).alias("best")
    return (
        windows.join(near, ["item_id", "window"])
        .groupBy(F.col("id").alias(id_col), "item_id")
        .agg(best)
        .select(col(id_col), "item_id", "best.similarity", (-F.col("best.earliest")).alias("first_word"))
    )


def weighted_similarity(found: Column, weights: Column, foreign: Column) -> Column:
    """Weight of the common shingles over the weight of all; shingles outside the item weigh ``foreign``."""

    def add(total: Column, weight: Column) -> Column:
        return total + weight

    zero = F.lit(0.0)
    common = F.aggregate(F.transform(found, lambda h: F.coalesce(F.try_element_at(weights, h), zero)), zero, add)
    others = F.size(F.filter(found, lambda h: ~F.map_contains_key(weights, h)))
    return F.coalesce(common / (F.aggregate(F.map_values(weights), zero, add) + foreign * others), zero)


def without_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no near copy of a benchmark item; rows without an id are kept."""
    held = find_passages(docs, items, id_col=id_col, text_col=text_col).select(col(id_col)).distinct()
    return docs.join(held, id_col, "left_anti").select(*map(col, docs.columns))
