"""From raw documents to a training mixture: five stages, each on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doccorpus.llm.common import read
from doccorpus.llm.contamination import without_passages
from doccorpus.llm.mixing import mix_sources
from doccorpus.llm.quality import fit, keep_good
from doccorpus.llm.secrets import redact_secrets
from doccorpus.llm.similar import keep_one_of_each
from doccorpus.session import work_dir
from doccorpus.sources.tables import store


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like the trusted ones."""
    return keep_good(docs, fit(docs, read(spark, folder, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_passages(docs, read(spark, folder, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents with their secrets blanked out."""
    return redact_secrets(docs)


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with how often and where each is used in the training mixture."""
    return mix_sources(docs)


STAGES = [
    ("quality", good_documents),
    ("near copies", distinct_documents),
    ("benchmark passages", unseen_by_benchmarks),
    ("secrets", without_secrets),
    ("mixture", mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written, and read again by the next stage."""
    folder = work_dir(spark, "pipeline")
    docs = read(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, sf_dir), f"{folder}/{k}")
    return docs
