"""Readers of the crawl's tables, each with a declared schema.

Tables live as Parquet under one folder, ``{folder}/{name}.parquet`` (a file
or a folder of part files). Declaring the schema skips inference and keeps the
column types fixed whatever the files hold; projections and filters applied
afterwards reach the Parquet scan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Archived responses of the listing service, one per request attempt.
PAGES_SCHEMA = StructType(
    [
        StructField("page_id", LongType()),
        StructField("request_url", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

# One document fetch attempt per row.
RAW_DOCS_SCHEMA = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("source", StringType()),
        StructField("file_path", StringType()),
        StructField("http_status", IntegerType()),
        StructField("content", BinaryType()),
        StructField("fetched_at", TimestampType()),
        StructField("error", StringType()),
    ]
)

# The extracted-text folders, one file per row.
TEXT_FILES_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("source", StringType()),
        StructField("file_name", StringType()),
        StructField("content", StringType()),
        StructField("modified_at", TimestampType()),
    ]
)

QUARANTINE_SCHEMA = StructType([StructField("doc_name", StringType())])

ERROR_LOG_SCHEMA = StructType([StructField("doc", StringType()), StructField("error", StringType())])

ENTITY_COUNTS_SCHEMA = StructType(
    [
        StructField("entity", StringType()),
        StructField("request_url", StringType()),
        StructField("requested_at", TimestampType()),
        StructField("response", StringType()),
    ]
)

SCHEMAS = {
    "odata_pages": PAGES_SCHEMA,
    "meta_pages": PAGES_SCHEMA,
    "raw_docs": RAW_DOCS_SCHEMA,
    "text_files": TEXT_FILES_SCHEMA,
    "quarantine_log": QUARANTINE_SCHEMA,
    "error_log": ERROR_LOG_SCHEMA,
    "entity_counts": ENTITY_COUNTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


# Tables whose rows carry heavy per-row work (JSON bodies, document bytes, texts).
HEAVY = {"odata_pages", "meta_pages", "raw_docs", "text_files"}


# Session setting: deal the rows of heavy tables out to this many tasks after the scan. Unset by default.
SPREAD_KEY = "spark.doccorpus.spreadRows"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one crawl table with its declared schema.

    Rows are worked on where they are read. Only a table stored as a few huge
    row groups, which one task each must read, gains from ``SPREAD_KEY``.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    tasks = spark.conf.get(SPREAD_KEY, None)
    return df.repartition(int(tasks)) if tasks and name in HEAVY else df


def odata_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "odata_pages")


def meta_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "meta_pages")


def raw_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_docs")


def text_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_files")


def quarantine_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quarantine_log")


def error_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "error_log")


def entity_counts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "entity_counts")


# Size of a micro-batch that is worth the fixed cost of one: its jobs, its state commits and its complete output.
PORTION = str(1 << 30)


def stream_table(spark: SparkSession, folder: str, name: str, files_per_trigger: int | str | None = 1) -> DataFrame:
    """Read table ``name`` as a stream of its Parquet files, ``files_per_trigger`` per micro-batch, or all that are new.

    Given as text, such as ``PORTION``, it is the number of bytes of the files that a micro-batch takes, one at least.
    A table stored as a folder of part files streams file by file as the
    crawl adds them; a table stored as one file is one micro-batch.
    """
    from doccorpus.sources import fs

    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        limit = "maxBytesPerTrigger" if isinstance(files_per_trigger, str) else "maxFilesPerTrigger"
        reader = reader.option(limit, files_per_trigger)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def store(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return it read back.

    The read uses the written schema, so partition columns keep their types
    instead of being inferred from folder names.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def store_bucketed(df: DataFrame, path: str, keys: list[str], buckets: int) -> DataFrame:
    """Write ``df`` at the new folder ``path`` in hash buckets of ``keys`` and return it read back.

    Joins and groupings on ``keys`` then start from the buckets: the stored rows
    are not shuffled again, only what they are joined with. The catalog entry that
    Spark needs to write buckets is dropped at once; the files stay.
    """
    spark = df.sparkSession
    name = f"bucketed_{uuid.uuid4().hex}"
    rows = df.repartition(buckets, *keys)
    rows.write.option("path", path).bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(name)
    stored = spark.table(name)
    stored.schema  # resolved while the entry exists
    spark.sql(f"DROP TABLE {name}")
    return stored
