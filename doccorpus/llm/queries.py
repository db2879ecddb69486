"""The document operators applied to whole tables: each function takes a session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doccorpus.llm.common import read
from doccorpus.session import work_dir


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per kind, the spans, and a digest of the fixed-pattern ones."""
    from doccorpus.llm.secrets import find_secrets, span_report

    return span_report(find_secrets(read(spark, folder, "documents")))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, whether it exceeds 2048, and how much of it to keep to fit."""
    from doccorpus.llm.tokens import cut_for_budget, prefix_tokens, total_tokens

    table = prefix_tokens(read(spark, folder, "documents"))
    return table.select(
        "doc_id",
        "n_bytes",
        total_tokens().alias("n_tokens"),
        (total_tokens() > 2048).alias("over_limit"),
        cut_for_budget(2048).alias("fitting_chars"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited version, with how alike they and the next document's are."""
    from doccorpus.llm.fingerprints import compare_with_next

    return compare_with_next(read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    from doccorpus.llm.html_text import extract_main_text

    pages = read(spark, folder, "pages")
    return extract_main_text(pages, also=["url"]).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether its language's limit allows it."""
    from doccorpus.llm.quality import classify, fit

    docs = read(spark, folder, "documents")
    return classify(docs, fit(docs, read(spark, folder, "labels")))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a near copy of a benchmark item."""
    from doccorpus.llm.contamination import find_passages

    return find_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often and where each document stands in a mixture that repeats no source more than four times."""
    from doccorpus.llm.mixing import mix_sources

    return mix_sources(read(spark, folder, "documents")).drop("text")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    from doccorpus.llm.similar import near_copies

    return near_copies(read(spark, folder, "documents"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What removing every repeated 100-byte string leaves of each document."""
    from doccorpus.llm.repeats import remove_repeats

    return remove_repeats(read(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster after three rounds over 16 centroids, with its distance and its cluster's figures."""
    from doccorpus.llm.clusters import cluster_vectors

    return cluster_vectors(read(spark, folder, "embeddings"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, size and checksum of every document's token ids, as read back from the files that hold them."""
    from doccorpus.llm.token_files import checksums, read_tokens, write_tokens

    path = work_dir(spark, "tokens")
    write_tokens(read(spark, folder, "documents"), path)
    return checksums(read_tokens(spark, path)).withColumnRenamed("id", "doc_id")


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is drawn into the twentieth most like them."""
    from doccorpus.llm.importance import resample

    return resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
