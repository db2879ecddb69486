"""Census of listed documents per source, term and file format, and its summaries.

The census counts distinct records: repeated records (re-read pages, retries,
overlapping crawls) count once, while one record listed on pages with
different terms counts once per term. Counting runs in two aggregations:
first over the whole record (well spread, copies collapsed map-side), then
over the few (source, term, format) keys with a partial aggregate, so no hot
key ever reaches one task with all its rows.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doccorpus.config import UNKNOWN_TERM
from doccorpus.operators.listing import dedup_groups, listing
from doccorpus.operators.prefix import running_sums


def census_from_listing(flat: DataFrame, term_col: str = "term") -> DataFrame:
    """Distinct records per (source, term, file_format) of a flattened listing."""
    return (
        dedup_groups(flat, term_col)
        .groupBy("source", "term", "file_format")
        .agg(F.count(F.lit(1)).alias("n_docs"))
    )


def census(pages: DataFrame, term_mode: str = "page", sources=None, **kw) -> DataFrame:
    """The census; ``term_mode`` is ``page`` (a page's term on all its rows) or ``row``.

    ``sources``, when given, keeps only those listing entities.
    """
    if term_mode not in ("page", "row"):
        raise ValueError(f"term_mode must be 'page' or 'row', not {term_mode!r}")
    flat = listing(pages, **kw)
    if sources is not None:
        flat = flat.filter(F.col("source").isin(list(sources)))
    return census_from_listing(flat, "term" if term_mode == "page" else "row_term")


def census_export(census_df: DataFrame) -> DataFrame:
    """The census numbered per source from 0, by term (numeric) then format (binary order).

    Numbering uses range-partitioned running counts, so a source with very
    many (term, format) rows is not numbered in one task.
    """
    numbered = running_sums(census_df, ["source"], ["term", "file_format"], [])
    return numbered.select(
        "source",
        F.col("row_index").cast("int").alias("row_index"),
        "term",
        "file_format",
        "n_docs",
    )


def write_census_csv(exported: DataFrame, root: str, name_pattern: str = "{source}_summary_per_term.csv") -> list[str]:
    """Write one CSV per source, ``root/{source}_summary_per_term.csv``; returns the paths.

    Spark's CSV writer streams each source's rows, sorted by row index, from
    one task into one part file (nothing is gathered into a single row), and
    the part file is then renamed to the summary name. The header's first
    cell is empty, as in the summary files.
    """
    from doccorpus.sources import fs

    spark = exported.sparkSession
    staging = f"{root}/_parts"
    (
        exported.repartition("source")
        .sortWithinPartitions("source", "row_index")
        .select(F.col("row_index").alias(""), "term", "file_format", "n_docs", "source", F.col("source").alias("_part"))
        .write.mode("overwrite")
        .partitionBy("_part")
        .option("header", True)
        .option("maxRecordsPerFile", 0)  # one file per source, whatever the session's setting
        .option("emptyValue", "")
        .csv(staging)
    )
    written = []
    for folder in fs.list_names(spark, staging):
        if not folder.startswith("_part="):
            continue
        source = unquote(folder[len("_part=") :])
        parts = [n for n in fs.list_names(spark, f"{staging}/{folder}") if n.startswith("part-")]
        target = f"{root}/{name_pattern.format(source=source)}"
        fs.rename(spark, f"{staging}/{folder}/{parts[0]}", target)
        written.append(target)
    return written


def census_all_sources(census_df: DataFrame) -> DataFrame:
    """Per file format: documents over all sources, sources holding any, and share of all."""
    per_format = census_df.groupBy("file_format").agg(
        F.sum("n_docs").cast("bigint").alias("n_docs"),
        F.count_distinct("source").alias("n_sources"),
    )
    # The grand total is one row: broadcasting it keeps every format row where it is.
    total = census_df.agg(F.sum("n_docs").alias("_total")).withColumn("_k", F.lit(1))
    joined = per_format.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return joined.select("file_format", "n_docs", "n_sources", (F.col("n_docs") / F.col("_total")).cast("double").alias("share"))


def word_format_share(census_df: DataFrame) -> DataFrame:
    """Per source: documents, those listed as doc and docx, and the Word share."""
    fmt = F.col("file_format")
    agg = census_df.groupBy("source").agg(
        F.sum("n_docs").cast("bigint").alias("n_docs"),
        F.coalesce(F.sum(F.when(fmt == "doc", F.col("n_docs"))), F.lit(0)).cast("bigint").alias("n_doc"),
        F.coalesce(F.sum(F.when(fmt == "docx", F.col("n_docs"))), F.lit(0)).cast("bigint").alias("n_docx"),
    )
    return agg.withColumn("word_share", ((F.col("n_doc") + F.col("n_docx")) / F.col("n_docs")).cast("double"))


def unknown_term_share(census_df: DataFrame) -> DataFrame:
    """Per source: documents whose page carries no term, their share, and known terms."""
    unknown = F.col("term") == UNKNOWN_TERM
    agg = census_df.groupBy("source").agg(
        F.sum("n_docs").cast("bigint").alias("n_docs"),
        F.coalesce(F.sum(F.when(unknown, F.col("n_docs"))), F.lit(0)).cast("bigint").alias("n_unknown"),
        F.count_distinct(F.when(~unknown, F.col("term"))).alias("n_terms"),
    )
    return agg.select(
        "source",
        "n_docs",
        "n_unknown",
        (F.col("n_unknown") / F.col("n_docs")).cast("double").alias("unknown_share"),
        "n_terms",
    )
