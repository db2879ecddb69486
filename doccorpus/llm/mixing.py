"""Mix sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0 (all
sources alike) and 1 (as they are). The exponent is searched so that the weights
meet a target entropy, or so that the smallest source is repeated no more often than
allowed. The weights are then realised as passes over each source: a source is dealt
into blocks, its documents are permuted within them, and it is read block by block,
as many times as its budget asks, the last time in part.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doccorpus.llm.common import col
from doccorpus.llm.contamination import words_of
from doccorpus.session import work_dir
from doccorpus.sources.tables import store

BLOCK_DOCS = 1000
STEPS = 32  # exponents tried at once; each round narrows the range by that factor


def source_tokens(docs: DataFrame, source_col: str, tokens: Column) -> DataFrame:
    """Documents and tokens of each source, saved so that the search does not read the documents again."""
    table = docs.groupBy(col(source_col).alias("mixed")).agg(
        F.sum(tokens).cast("double").alias("size"), F.count("*").alias("docs")
    )
    return store(table, work_dir(docs.sparkSession, "mixing"))


def find_exponent(sources: DataFrame, entropy: float | None, repeats: float) -> float:
    """The exponent whose weights have the target ``entropy`` (in nats), or else the least that keeps to ``repeats``.

    With a growing exponent the entropy falls, and so does the repetition of small
    sources. Each round cuts the range into equal steps and keeps the one where the
    aim is crossed; one small aggregate evaluates them, so no source table comes to
    the driver. An entropy out of reach gives the nearest end of the range.
    """
    sizes = sources.filter("size > 0")
    total, largest, least = sizes.agg(F.sum("size"), F.max("size"), F.min("size")).first()
    if not total or largest == least:
        return 1.0

    def entropies(exponents: list[float]) -> list[float]:
        share = F.col("size") / total
        sums = sizes.agg(*(F.sum(share**a) for a in exponents), *(F.sum(share**a * F.log(share)) for a in exponents)).first()
        return [log(w) - a * logs / w for a, w, logs in zip(exponents, sums, sums[len(exponents) :])]

    low, high = 0.0, 1.0
    while high - low > 1e-7:
        tries = [low + (high - low) * k / STEPS for k in range(STEPS + 1)]
        if entropy is None:
            enough = [(largest / least) ** (1 - a) <= repeats for a in tries]
        else:
            enough = [h <= entropy for h in entropies(tries)]
        first = enough.index(True) if True in enough else STEPS
        if first == 0:
            return low
        low, high = tries[first - 1], tries[first]
    return high


def mix_sources(
    docs: DataFrame,
    repeats: float = 4.0,
    entropy: float | None = None,
    budget: float | None = None,
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with the columns ``weight``, ``copies`` and ``places``, which say how to read the mixture.

    ``weight`` is the target share of the document's source, ``copies`` how often the
    document is used, and ``places`` where in the mixture each use stands, 0 to 1;
    sorted by place, every stretch of the mixture has the target weights. ``budget`` is
    the mixture's size in words; by default it is the least that uses every document at
    least once. A smaller budget leaves documents with 0 copies. Null is a source of its
    own. A source without any words is read once. Columns of ``docs`` with the names of
    the new ones are replaced.
    """
    new = ("weight", "copies", "places")
    kept = [name for name in docs.columns if name not in new]
    tokens = F.size(words_of(col(text_col)))
    sources = source_tokens(docs, source_col, tokens)
    exponent = find_exponent(sources, entropy, repeats)
    total = sources.agg(F.sum("size")).first()[0] or 1.0
    powers = sources.withColumn("power", F.when(F.col("size") > 0, (F.col("size") / total) ** exponent).otherwise(0.0))
    power_sum, rarest = powers.agg(F.sum("power"), F.min(F.when(F.col("size") > 0, F.col("power") / F.col("size")))).first()
    words = budget if budget is not None else (power_sum or 1.0) / (rarest or 1.0)
    weight = F.col("power") / F.lit(power_sum or 1.0)
    plan = powers.select(
        "mixed",
        weight.alias("weight"),
        F.when(F.col("size") > 0, weight * words / F.col("size")).otherwise(1.0).alias("passes"),
        F.ceil(F.col("docs") / BLOCK_DOCS).alias("blocks"),
    )

    rows = docs.select(F.struct(*map(col, kept)).alias("doc"), col(source_col).alias("from"), tokens.alias("tokens"))
    mixed = rows.join(plan, F.col("from").eqNullSafe(F.col("mixed")))
    chance = F.xxhash64(*(F.col("doc")[name] for name in kept if name != text_col and _hashable(docs, name)), F.lit(7))
    mixed = mixed.withColumn("chance", chance).withColumn("block", F.pmod("chance", "blocks"))
    block = Window.partitionBy("mixed", "block")
    read = F.sum("tokens").over(block.orderBy("chance").rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens") / 2
    inside = F.coalesce(read / F.nullif(F.sum("tokens").over(block), F.lit(0)), F.lit(0.5))
    at = (F.col("block") + inside) / F.col("blocks")  # where in one pass over its source the document stands
    mixed = mixed.withColumn("at", at).withColumn("copies", F.greatest(F.ceil(F.round(F.col("passes") - F.col("at"), 9)), F.lit(0)))
    turns = F.when(F.col("copies") > 0, F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).otherwise(F.array().cast("array<long>"))
    places = F.transform(turns, lambda k: (k + F.col("at")) / F.col("passes"))
    return mixed.select("doc.*", "weight", F.col("copies").cast("int").alias("copies"), places.alias("places"))


def _hashable(docs: DataFrame, name: str) -> bool:
    return "map" not in docs.schema[name].dataType.simpleString()
