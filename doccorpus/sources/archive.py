"""Readers of the crawl's on-disk forms, giving the same shapes as the tables.

* ``read_page_files``: a folder of archived JSON pages (one response per file,
  as the page export writes them) as rows shaped like ``odata_pages``.
* ``read_stored_documents``: stored originals ``{root}/{source}/{name}`` through
  ``binaryFile``, shaped like ``raw_docs`` (status 200, the bytes on disk).
* ``read_text_folder``: extracted-text folders ``{root}/{source}/{name}.txt``
  shaped like ``text_files``, the content decoded as UTF-8.
* ``read_log_csv``: the crawl's CSV logs (quarantine list, error log, download
  log) with a declared schema; a log that does not exist yet is an empty frame.

Folders are scanned as a whole by Spark's file sources: files are listed and
split across tasks, and only the columns used are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doccorpus.operators.prefix import running_sums
from doccorpus.sources import fs


def _source_of(path_col):
    """The folder a file sits in: its source."""
    return F.element_at(F.split(path_col, "/"), -2)


def read_page_files(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """Archived JSON pages as (page_id, request_url, fetched_at, http_status, body, page_name).

    The fetch time is the file's modification time, and page ids follow it
    (then the path). The request is not stored in the file, so request_url and
    http_status are null.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    numbered = running_sums(files.select("path", "modificationTime", "content"), [], ["modificationTime", "path"], [])
    return numbered.select(
        (F.col("row_index") + 1).alias("page_id"),
        F.lit(None).cast("string").alias("request_url"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(None).cast("int").alias("http_status"),
        F.when(F.is_valid_utf8("content"), F.decode("content", "UTF-8")).alias("body"),
        F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"\.json$", "").alias("page_name"),
    )


def read_stored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Stored originals under ``{root}/{source}/`` shaped like ``raw_docs``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(
        F.xxhash64("path").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).alias("fetch_id"),
        _source_of(F.col("path")).alias("source"),
        F.col("path").alias("file_path"),
        F.lit(200).alias("http_status"),
        "content",
        F.col("modificationTime").alias("fetched_at"),
        F.lit(None).cast("string").alias("error"),
    )


def read_text_folder(spark: SparkSession, root: str) -> DataFrame:
    """Extracted texts under ``{root}/{source}/`` shaped like ``text_files``.

    Every file counts, stray ones included; a file that is not valid UTF-8
    keeps a null content rather than failing the scan.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(
        F.xxhash64("path").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).alias("file_id"),
        _source_of(F.col("path")).alias("source"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.when(F.is_valid_utf8("content"), F.decode("content", "UTF-8")).alias("content"),
        F.col("modificationTime").alias("modified_at"),
    )


def read_log_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A CSV log with a header; multi-line quoted cells (error texts) are kept whole."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )
