"""Structured Streaming versions of the census, listing, totals, extraction and ingest.

Each job reads a crawl table as a stream of its Parquet files (as the crawl
adds them), keeps its progress and state in a checkpoint folder, and writes
its output so that a restart from the checkpoint neither loses nor repeats
anything. ``run`` starts a job with ``availableNow``: it processes what is
there, in as many micro-batches as the source hands out, and stops; running
it again resumes from the checkpoint.

State stores grow with distinct records; on a cluster, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider so
that state lives on local disk rather than on the JVM heap.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from doccorpus.config import DOCUMENT_SOURCES
from doccorpus.functions.text import utf8_bytes, whole_mb, word_count
from doccorpus.operators.extraction import TEXT_COLUMNS, assemble, ok_fetches, read_documents
from doccorpus.operators.listing import LISTING_COLUMNS, listing
from doccorpus.sources.tables import stream_table


def run(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start a stream over everything available, wait for it to finish, and raise on failure."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _overwrite_to(path: str, finish: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch sink that replaces the table at ``path`` with the batch's complete result."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        out.write.mode("overwrite").parquet(posixpath.join(path, f"batch={batch_id:012d}"))

    return write


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete output of a ``_overwrite_to`` sink."""
    from doccorpus.sources import fs

    batches = sorted(n for n in fs.list_names(spark, path) if n.startswith("batch="))
    return spark.read.parquet(posixpath.join(path, batches[-1]))


# -- census ---------------------------------------------------------------------------------------


def census_stream(spark: SparkSession, folder: str, out: str, files_per_trigger: int | str = 1) -> DataFrame:
    """The page-mode census kept current while listing pages arrive.

    Distinct records are tracked in the stream's state (``dropDuplicates``
    over source, term, format and a SHA-256 digest of the record's JSON, in
    which missing fields and nulls are both left out), so a record repeated
    in a later micro-batch is not counted again while the state holds 32
    bytes per record instead of the record; the complete census is written
    after each micro-batch.
    """
    pages = stream_table(spark, folder, "odata_pages", files_per_trigger)
    records = (
        listing(pages)
        .filter(F.col("file_path").isNotNull())
        .select("source", "term", "file_format", F.sha2(F.to_json("record"), 256).alias("record_digest"))
        .dropDuplicates(["source", "term", "file_format", "record_digest"])
    )
    census = records.groupBy("source", "term", "file_format").agg(F.count(F.lit(1)).alias("n_docs"))
    table = posixpath.join(out, "census")
    run(census.writeStream.outputMode("complete").foreachBatch(_overwrite_to(table)), posixpath.join(out, "checkpoint"))
    return latest_batch(spark, table).select("source", "term", "file_format", "n_docs")


# -- listing --------------------------------------------------------------------------------------


def listing_stream(spark: SparkSession, folder: str, out: str, files_per_trigger: int | str = 1) -> DataFrame:
    """The flattened listing appended while pages arrive; the file sink commits each batch once."""
    pages = stream_table(spark, folder, "odata_pages", files_per_trigger)
    table = posixpath.join(out, "listing")
    writer = listing(pages).select(*LISTING_COLUMNS).writeStream.format("parquet").partitionBy("source").option("path", table)
    run(writer.outputMode("append"), posixpath.join(out, "checkpoint"))
    return spark.read.parquet(table).select(*LISTING_COLUMNS)


# -- corpus totals --------------------------------------------------------------------------------


def _totals_finish(sources: Iterable[str]):
    def finish(batch: DataFrame) -> DataFrame:
        spark = batch.sparkSession
        zeros = spark.createDataFrame([(s, 0, 0, 0) for s in sources], "source string, n_files long, n_bytes long, n_words long")
        merged = batch.unionByName(zeros).groupBy("source").agg(
            F.sum("n_files").cast("bigint").alias("n_files"),
            F.sum("n_bytes").cast("bigint").alias("n_bytes"),
            F.sum("n_words").cast("bigint").alias("n_words"),
        )
        return merged.select("source", "n_files", "n_bytes", whole_mb("n_bytes").alias("volume_mb"), "n_words")

    return finish


def corpus_totals_stream(
    spark: SparkSession,
    folder: str,
    out: str,
    sources: Iterable[str] = DOCUMENT_SOURCES,
    files_per_trigger: int | str = 1,
) -> DataFrame:
    """Corpus totals per source kept current as text files arrive (running sums in state)."""
    texts = stream_table(spark, folder, "text_files", files_per_trigger)
    sums = texts.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.sum(utf8_bytes("content")).cast("bigint").alias("n_bytes"),
        F.sum(word_count("content")).cast("bigint").alias("n_words"),
    )
    table = posixpath.join(out, "totals")
    writer = sums.writeStream.outputMode("complete").foreachBatch(_overwrite_to(table, _totals_finish(tuple(sources))))
    run(writer, posixpath.join(out, "checkpoint"))
    return latest_batch(spark, table)


# -- extraction -----------------------------------------------------------------------------------


def extraction_stream(spark: SparkSession, folder: str, out: str, files_per_trigger: int | str = 1) -> DataFrame:
    """Texts of fetched Word documents extracted as fetches arrive.

    Each micro-batch writes its texts and the names of unreadable documents
    (quarantine) into partitions keyed by the batch id, so a replayed batch
    overwrites its own output and a restart neither loses nor repeats rows.
    """
    raw = stream_table(spark, folder, "raw_docs", files_per_trigger)
    extracted = assemble(read_documents(ok_fetches(raw))).withColumn(
        "doc_name", F.substring_index("file_path", "/", -1)
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        # Both outputs come from one extraction of the batch.
        batch = batch.select(*TEXT_COLUMNS, "kind").persist()
        part = f"batch={batch_id:012d}"
        try:
            batch.filter(F.col("kind").isin("package", "legacy")).select(*TEXT_COLUMNS).write.mode(
                "overwrite"
            ).parquet(posixpath.join(out, "texts", part))
            batch.filter(F.col("kind").isin("empty", "other")).select("doc_name").write.mode("overwrite").parquet(
                posixpath.join(out, "quarantine", part)
            )
        finally:
            batch.unpersist()

    run(extracted.writeStream.foreachBatch(write), posixpath.join(out, "checkpoint"))
    return spark.read.parquet(posixpath.join(out, "texts")).select(*TEXT_COLUMNS)


# -- ingest ---------------------------------------------------------------------------------------


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def ingest_stream(spark: SparkSession, folder: str, out: str, files_per_trigger: int | str = 1) -> DataFrame:
    """The corpus ingest, run once per micro-batch of archived pages.

    What was fetched is opened first. Each micro-batch of pages is then decided against
    the state that earlier ones left, and its rows are written as ``run_id`` of the
    table ``results``; a micro-batch that is repeated replaces its own rows.
    ``ingested_texts`` gives the texts that all of them extracted.
    """
    from doccorpus.plans.ingest import RESULT_COLUMNS
    from doccorpus.session import ship_package
    from doccorpus.streaming.ingest_state import DECIDED, decisions, ingest_events, take_up_fetches

    ship_package(spark)
    take_up_fetches(spark, folder, out, files_per_trigger)
    results = posixpath.join(out, "results")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(posixpath.join(results, f"run_id={batch_id + 1}"))

    configured = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # keyed state of any shape needs this store
    try:
        decided = decisions(ingest_events(spark, folder, out, files_per_trigger))
        run(decided.writeStream.foreachBatch(write), posixpath.join(out, "checkpoint"))
    finally:
        spark.conf.set(STATE_STORE, configured)
    return spark.read.schema(f"{DECIDED}, run_id int").parquet(results).select(*RESULT_COLUMNS, "run_id")


def ingested_texts(spark: SparkSession, out: str) -> DataFrame:
    """Source, name and text of every document that the ingest stream at ``out`` has extracted."""
    from doccorpus.plans.contents import ContentStore

    contents = ContentStore(spark, posixpath.join(out, "contents"))
    extracted = spark.read.parquet(posixpath.join(out, "results")).filter(F.col("outcome") == "extracted")
    digests = contents.fetches().groupBy("fetch_id").agg(F.min("digest").alias("digest"))
    named = extracted.select("source", "doc_name", "fetch_id").join(digests, "fetch_id")
    return named.join(contents.contents().select("digest", "text"), "digest").select("source", "doc_name", "text")
