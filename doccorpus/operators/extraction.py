"""Distributed extraction of fetched Word documents, and the reports built on it.

The document bytes enter Python through ``mapInArrow`` on the scan's own
partitions, with a few key columns passed through, so the bytes are never
shuffled; each document is read by ``wordfile.extract`` and never fails the
task. Everything after that, the
text assembly, blank test, byte and word counts, runs as native expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doccorpus.functions.paths import base_name, suffix, text_file_name
from doccorpus.functions.text import has_text, is_blank, utf8_bytes, word_count

# Columns passed through the reader untouched, beside the document bytes.
PASS_THROUGH = [
    ("fetch_id", "bigint", pa.int64()),
    ("source", "string", pa.string()),
    ("file_path", "string", pa.string()),
    ("fetched_at", "timestamp", pa.timestamp("us", tz="UTC")),
]

READ_FIELDS = [
    ("kind", "string", pa.string()),
    ("body", "string", pa.string()),
    ("text_boxes", "array<string>", pa.list_(pa.string())),
    ("n_paragraphs", "int", pa.int32()),
    ("read_error", "string", pa.string()),
]

EXTRACT_SCHEMA = ", ".join(f"{n} {t}" for n, t, _ in PASS_THROUGH + READ_FIELDS)

# Documents read and returned at a time. Input batches are already capped in
# bytes by spark.sql.execution.arrow.maxBytesPerBatch (64 MB by default), so a
# worker holds at most one input batch and one slice of extracted texts.
BATCH_ROWS = 64


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from doccorpus.operators.wordfile import extract

    names = [n for n, _, _ in PASS_THROUGH + READ_FIELDS]
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            part = batch.slice(start, BATCH_ROWS)
            rows = [extract(c) for c in part.column("content").to_pylist()]
            passed = [part.column(n).cast(at) for n, _, at in PASS_THROUGH]
            read = [
                pa.array([r.kind for r in rows], pa.string()),
                pa.array([r.body for r in rows], pa.string()),
                pa.array([r.text_boxes if r.kind == "package" else None for r in rows], pa.list_(pa.string())),
                pa.array([r.n_paragraphs for r in rows], pa.int32()),
                pa.array([r.error for r in rows], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(passed + read, names=names)


def read_documents(docs: DataFrame) -> DataFrame:
    """Kind and raw text parts of every row of ``docs``.

    ``docs`` needs fetch_id, source, file_path, fetched_at and content; the
    first four pass through. Added: kind (empty, package, legacy, other),
    body (package body with a CR after each paragraph, or the legacy main
    text), text_boxes (packages only), n_paragraphs and read_error.
    """
    from doccorpus.session import ship_package

    ship_package(docs.sparkSession)
    cols = [n for n, _, _ in PASS_THROUGH] + ["content"]
    return docs.select(*cols).mapInArrow(_extract_batches, EXTRACT_SCHEMA)


def assemble(read: DataFrame) -> DataFrame:
    """Stored text of each readable document, with blank flag, bytes and words.

    Package text is the body, then one space and the non-blank text boxes
    (untrimmed) joined by LF when any remain; legacy text is the main text.
    """
    kept = F.filter("text_boxes", lambda b: has_text(b))
    text = (
        F.when(F.col("kind") == "legacy", F.col("body"))
        .when(
            F.col("kind") == "package",
            F.when(F.size(kept) > 0, F.concat(F.col("body"), F.lit(" "), F.array_join(kept, "\n"))).otherwise(
                F.col("body")
            ),
        )
    )
    return read.withColumn("text", text).select(
        "*",
        F.when(F.col("text").isNotNull(), is_blank("text")).alias("blank"),
        utf8_bytes("text").alias("n_bytes"),
        word_count("text").cast("bigint").alias("n_words"),
    )


def ok_fetches(raw: DataFrame) -> DataFrame:
    """Fetches with status 200, the only ones worth opening."""
    return raw.filter(F.col("http_status") == 200)


def extracted_fetches(raw: DataFrame) -> DataFrame:
    """Every status-200 fetch with its kind, assembled text and measures.

    Columns: fetch_id, source, file_path, doc_name, fetched_at, kind, body,
    text_boxes, n_paragraphs, text, blank, n_bytes, n_words, read_error.
    The bytes are read where the scan put them: no shuffle, no join back.
    """
    read = assemble(read_documents(ok_fetches(raw)))
    return read.withColumn("doc_name", base_name("file_path"))


def content_kinds(extracted: DataFrame) -> DataFrame:
    """Kind of each successful fetch and whether its suffix agrees with it."""
    sfx = F.lower(suffix("file_path"))
    agrees = (
        F.when(F.col("kind") == "package", sfx == "docx").when(F.col("kind") == "legacy", sfx == "doc")
    )
    return extracted.select("fetch_id", "source", "doc_name", "kind", agrees.alias("suffix_agrees"))


def docx_body(extracted: DataFrame) -> DataFrame:
    return extracted.filter(F.col("kind") == "package").select(
        "fetch_id", "source", "file_path", "body", "n_paragraphs"
    )


def docx_text_boxes(extracted: DataFrame) -> DataFrame:
    return extracted.filter(F.col("kind") == "package").select(
        "fetch_id", "text_boxes", F.size("text_boxes").cast("int").alias("n_boxes")
    )


TEXT_COLUMNS = ["fetch_id", "source", "doc_name", "text", "blank", "n_bytes", "n_words"]


def docx_texts(extracted: DataFrame) -> DataFrame:
    return extracted.filter(F.col("kind") == "package").select(*TEXT_COLUMNS)


def legacy_texts(extracted: DataFrame) -> DataFrame:
    return extracted.filter(F.col("kind") == "legacy").select(*TEXT_COLUMNS)


def outcome_of(kind, blank):
    """``corrupt`` for unreadable bytes, ``blank`` for no text, else ``extracted``."""
    return (
        F.when(kind.isin("empty", "other"), F.lit("corrupt"))
        .when(blank, F.lit("blank"))
        .otherwise(F.lit("extracted"))
    )


def document_extraction(extracted: DataFrame) -> DataFrame:
    """The texts table of every successful fetch, with its outcome."""
    return extracted.select(
        "fetch_id",
        "source",
        "doc_name",
        "kind",
        outcome_of(F.col("kind"), F.col("blank")).alias("outcome"),
        "text",
        "blank",
        "n_bytes",
        "n_words",
    )


def text_store(extracted: DataFrame) -> DataFrame:
    """One current text per (source, doc_name): the latest fetch that yields text."""
    good = extracted.filter(F.col("kind").isin("package", "legacy") & ~F.col("blank"))
    latest = good.groupBy("source", "doc_name").agg(
        F.max(F.struct("fetched_at", "fetch_id", "text", "n_bytes", "n_words")).alias("t")
    )
    return latest.select(
        "source",
        "doc_name",
        text_file_name("doc_name").alias("file_name"),
        F.col("t.fetch_id").alias("fetch_id"),
        F.col("t.text").alias("text"),
        F.col("t.n_bytes").alias("n_bytes"),
        F.col("t.n_words").alias("n_words"),
    )


def text_files_out(store: DataFrame) -> DataFrame:
    """Named-file rows for the text folders: ``{source}/{file_name}`` holding the text, unchanged."""
    return store.select(F.concat_ws("/", "source", "file_name").alias("rel_path"), F.col("text").alias("content"))


def merge_text_store(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming texts into the stored ones by (source, file_name).

    ``action`` is insert, update (texts differ), same or keep; ``text`` is
    what the store holds afterwards.
    """
    old = existing.select("source", "file_name", F.col("content").alias("old_text"))
    new = incoming.select("source", "file_name", F.col("text").alias("new_text"))
    both = old.join(new, ["source", "file_name"], "full_outer")
    action = (
        F.when(F.col("old_text").isNull(), F.lit("insert"))
        .when(F.col("new_text").isNull(), F.lit("keep"))
        .when(F.col("old_text") == F.col("new_text"), F.lit("same"))
        .otherwise(F.lit("update"))
    )
    merged = both.select("source", "file_name", action.alias("action"), F.coalesce("new_text", "old_text").alias("text"))
    return merged.select("source", "file_name", "action", utf8_bytes("text").alias("n_bytes"), "text")
