"""Statistics of the extracted-text store: words, bytes, totals and store checks.

All measures are native column expressions (``regexp_count``,
``octet_length``), so the text never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doccorpus.config import DOCUMENT_SOURCES, PROGRESS_EVERY
from doccorpus.functions.paths import strip_txt
from doccorpus.functions.text import has_text, mark_word_count, utf8_bytes, whole_mb, word_count
from doccorpus.operators.prefix import running_sums


def word_counts(texts: DataFrame) -> DataFrame:
    """Bytes and words of every text file."""
    return texts.select(
        "file_id",
        "source",
        "file_name",
        utf8_bytes("content").alias("n_bytes"),
        word_count("content").cast("bigint").alias("n_words"),
    )


def word_counts_clean(texts: DataFrame) -> DataFrame:
    """Plain and mark-as-space word counts per file, with the words made only of marks."""
    return texts.select(
        "file_id",
        "source",
        word_count("content").cast("bigint").alias("n_words"),
        word_count("content", clean=True).cast("bigint").alias("n_words_clean"),
        mark_word_count("content").cast("bigint").alias("mark_words"),
    )


def _with_configured(per_source: DataFrame, sources: Iterable[str], zero_cols: list[str]) -> DataFrame:
    """Add a zero row for each configured source missing from ``per_source``."""
    spark = per_source.sparkSession
    zeros = spark.createDataFrame([(s,) for s in sources], "source string").select(
        "source", *[F.lit(0).cast("bigint").alias(c) for c in zero_cols]
    )
    return per_source.unionByName(zeros).groupBy("source").agg(*[F.sum(c).cast("bigint").alias(c) for c in zero_cols])


def corpus_totals(texts: DataFrame, sources: Iterable[str] = DOCUMENT_SOURCES) -> DataFrame:
    """Files, bytes, whole megabytes and words per source; configured sources always appear."""
    per_source = texts.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum(utf8_bytes("content")).alias("n_bytes"),
        F.sum(word_count("content")).alias("n_words"),
    )
    out = _with_configured(per_source, sources, ["n_files", "n_bytes", "n_words"])
    return out.select("source", "n_files", "n_bytes", whole_mb("n_bytes").alias("volume_mb"), "n_words")


def corpus_totals_clean(texts: DataFrame, sources: Iterable[str] = DOCUMENT_SOURCES) -> DataFrame:
    """Corpus totals with the mark-as-space word figure beside the plain one."""
    per_source = texts.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum(utf8_bytes("content")).alias("n_bytes"),
        F.sum(word_count("content")).alias("n_words"),
        F.sum(word_count("content", clean=True)).alias("n_words_clean"),
    )
    out = _with_configured(per_source, sources, ["n_files", "n_bytes", "n_words", "n_words_clean"])
    return out.select(
        "source",
        "n_files",
        "n_bytes",
        "n_words",
        "n_words_clean",
        F.when(F.col("n_words") != 0, (F.col("n_words") - F.col("n_words_clean")) / F.col("n_words"))
        .cast("double")
        .alias("mark_share"),
    )


def running_totals(texts: DataFrame, every: int = PROGRESS_EVERY) -> DataFrame:
    """Running totals per source in file-name order, one row every ``every`` files."""
    per_file = texts.select(
        "source",
        "file_name",
        F.lit(1).cast("bigint").alias("files"),
        utf8_bytes("content").alias("bytes"),
        word_count("content").cast("bigint").alias("words"),
    )
    cum = running_sums(per_file, ["source"], ["file_name"], ["files", "bytes", "words"])
    return cum.filter(F.col("row_index") % every == 0).select(
        "source",
        F.col("row_index").alias("file_index"),
        "file_name",
        F.col("cum_files").cast("bigint").alias("cum_files"),
        F.col("cum_bytes").cast("bigint").alias("cum_bytes"),
        whole_mb("cum_bytes").alias("cum_mb"),
        F.col("cum_words").cast("bigint").alias("cum_words"),
    )


def text_file_checks(texts: DataFrame) -> DataFrame:
    """Per source: empty, blank, stray, BOM-led, CR-holding and mark-holding files."""
    c = F.col("content")
    return texts.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(c == "").alias("n_empty"),
        F.count_if((c != "") & ~has_text(c)).alias("n_blank"),
        F.count_if(~F.col("file_name").endswith(".txt")).alias("n_stray"),
        F.count_if(c.startswith("\ufeff")).alias("n_bom"),
        F.count_if(c.contains("\r")).alias("n_with_cr"),
        F.count_if(c.contains("\u0007")).alias("n_with_mark"),
    )


def done_names(texts: DataFrame) -> DataFrame:
    """(source, doc_name) of every text file: the name with one trailing ``.txt`` removed."""
    return texts.select("source", strip_txt("file_name").alias("doc_name"))


def done_set(texts: DataFrame) -> DataFrame:
    """Distinct document names that already have text, per source, with their file count."""
    return done_names(texts).groupBy("source", "doc_name").agg(F.count(F.lit(1)).alias("n_files"))
