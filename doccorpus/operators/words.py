"""How often words are used, by source and term, and which words set a term apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doccorpus.functions.paths import strip_txt
from doccorpus.functions.text import WORD_CLEAN
from doccorpus.operators.listing import first_term_by_name

GROUP = ["source", "term"]


def word_frequencies(texts: DataFrame, flat: DataFrame) -> DataFrame:
    """Uses of every word per source and term, the files that hold it, and its uses per million words.

    Words are parted by white space and table-cell marks and compared exactly. A file's
    term is that of its document's first listing record; files that are not listed form
    a term of their own, null. Uses and files are added up in one aggregate, to which
    each file contributes its words and, once each, its distinct words.
    """
    terms = first_term_by_name(flat)
    files = texts.select("source", strip_txt("file_name").alias("doc_name"), "content")
    words = F.regexp_extract_all("content", F.lit(WORD_CLEAN), F.lit(0))
    listed = files.join(terms, ["source", "doc_name"], "left").select(*GROUP, words.alias("words"))
    used = F.transform("words", lambda w: F.struct(w.alias("word"), F.lit(1).alias("use"), F.lit(0).alias("file")))
    held = F.transform(F.array_distinct("words"), lambda w: F.struct(w.alias("word"), F.lit(0).alias("use"), F.lit(1).alias("file")))
    counted = (
        listed.select(*GROUP, F.inline(F.concat(used, held)))
        .groupBy(*GROUP, "word")
        .agg(F.sum("use").alias("n_uses"), F.sum("file").alias("n_files"))
    )
    return with_totals(counted).select(
        *GROUP, "word", "n_uses", "n_files", (F.col("n_uses") * 1_000_000 / F.col("term_uses")).alias("per_million")
    )


def with_totals(counted: DataFrame) -> DataFrame:
    """Add ``term_uses``, all words used in the row's source and term."""
    totals = counted.groupBy(*GROUP).agg(F.sum("n_uses").alias("term_uses"))
    totals = totals.select(F.col("source").alias("of_source"), F.col("term").alias("of_term"), "term_uses")
    same = F.col("source").eqNullSafe(F.col("of_source")) & F.col("term").eqNullSafe(F.col("of_term"))
    return counted.join(F.broadcast(totals), same).drop("of_source", "of_term")  # a source has 51 terms at most


def distinctive_words(frequencies: DataFrame, top: int = 100) -> DataFrame:
    """The words that each term uses more than its source's other terms, by log-likelihood ratio.

    Equal scores go by word. Each task keeps only its own ``top`` words of a term
    before they are ranked together.
    """
    counted = with_totals(frequencies.select(*GROUP, "word", "n_uses"))
    everywhere = Window.partitionBy("source", "word")  # one row per term
    totals = counted.select(*GROUP, "term_uses").distinct().groupBy("source").agg(F.sum("term_uses").alias("source_uses"))
    totals = totals.withColumnRenamed("source", "of_source")
    both = counted.withColumn("n_other", F.sum("n_uses").over(everywhere) - F.col("n_uses")).join(
        F.broadcast(totals), F.col("source").eqNullSafe(F.col("of_source"))
    )
    a, b, c = F.col("n_uses"), F.col("n_other"), F.col("term_uses")
    d = F.col("source_uses") - c
    wide = [x.cast("decimal(19,0)") for x in (a, b, c, d)]
    share = (a + b) / (c + d)
    elsewhere = F.when(b > 0, b * F.log(b / (d * share))).otherwise(0.0)
    scored = both.filter((d > 0) & (wide[0] * wide[3] > wide[1] * wide[2])).select(
        *GROUP, "word", "n_uses", "n_other", (2 * (a * F.log(a / (c * share)) + elsewhere)).alias("score")
    )
    order = Window.partitionBy(*GROUP).orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select(*GROUP, "rank", "word", "n_uses", "n_other", "score")
