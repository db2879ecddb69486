"""Listing records: pages flattened to one row per document record, and views of them.

The page-mode term is worked out on the page's record array before it is
exploded (``filter``/``transform`` on the array), so stamping one term on all
records of a page needs no shuffle and does not depend on batch boundaries.
Records are compared as whole structs: a missing field and a JSON null are both
null, and nulls compare equal. Reports about differing records read them with every
field they have (``WHOLE_RECORD``), the others with the declared fields.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from doccorpus.config import FILES_PREFIX, TERM_BOUND, UNKNOWN_TERM, WORD_SUFFIXES
from doccorpus.functions.odata import ID_PATH_RECORD, LISTING_RECORD, WHOLE_RECORD, record_path, whole_record
from doccorpus.functions.paths import base_name, file_format, is_word, path_term, suffix
from doccorpus.operators.pages import valid_pages


def page_term(paths: Column | str = "page.value.FilePath", prefix: str = FILES_PREFIX, bound: int = TERM_BOUND):
    """Term of a page, given its records' paths: the first path term among them, else -1."""
    terms = F.transform(paths, lambda path: path_term(path, prefix, bound))
    return F.coalesce(F.get(F.filter(terms, lambda t: t.isNotNull()), 0), F.lit(UNKNOWN_TERM))


def listing(
    pages: DataFrame,
    prefix: str = FILES_PREFIX,
    bound: int = TERM_BOUND,
    record: DataType = LISTING_RECORD,
    keep_empty_pages: bool = False,
) -> DataFrame:
    """One row per record of every valid page, re-read and retried pages included.

    Columns: page_id, pos (0-based), source, fetched_at, record (struct),
    doc_id, file_path, doc_name, term (page mode), row_term (the record's own
    path term, -1 when none), file_format and page_records (size of the
    page). With ``keep_empty_pages`` a page without records keeps one row
    whose pos and record are null. With ``WHOLE_RECORD`` the struct holds
    Id, FilePath and the record's whole content as text.
    """
    whole = record == WHOLE_RECORD
    paths = F.transform("page.value", record_path) if whole else F.col("page.value.FilePath")
    pages = valid_pages(pages, record).select(
        "page_id",
        "fetched_at",
        F.col("entity").alias("source"),
        page_term(paths, prefix, bound).alias("term"),
        F.col("page.value").alias("value"),
        F.col("n_records").alias("page_records"),
    )
    explode = F.posexplode_outer if keep_empty_pages else F.posexplode
    flat = pages.select(
        "page_id", "fetched_at", "source", "term", "page_records", explode("value").alias("pos", "record")
    )
    if whole:
        # An outer generator keeps the content from being worked out again for filters and derived columns.
        flat = flat.withColumn("records", F.array(whole_record(F.col("record")))).select(
            *[c for c in flat.columns if c != "record"], F.explode_outer("records").alias("record")
        )
    fp = F.col("record.FilePath")
    return flat.select(
        "page_id",
        F.col("pos").cast("int").alias("pos"),
        "source",
        "fetched_at",
        "record",
        F.col("record.Id").alias("doc_id"),
        fp.alias("file_path"),
        base_name(fp).alias("doc_name"),
        F.col("term").cast("int").alias("term"),
        F.coalesce(path_term(fp, prefix, bound), F.lit(UNKNOWN_TERM)).alias("row_term"),
        file_format(fp).alias("file_format"),
        "page_records",
    )


LISTING_COLUMNS = ["page_id", "pos", "source", "doc_id", "file_path", "doc_name", "term", "file_format"]


def listing_records(pages: DataFrame, **kw) -> DataFrame:
    """The flattened listing as stored: page-mode term, base name and file format."""
    return listing(pages, **kw).select(*LISTING_COLUMNS)


def listing_row_term(pages: DataFrame, **kw) -> DataFrame:
    """The flattened listing with each record's own path term instead of its page's."""
    return listing(pages, **kw).select(
        "page_id", "pos", "source", "doc_id", "file_path", F.col("row_term").alias("term"), "file_format"
    )


def dedup_groups(flat: DataFrame, term_col: str = "term") -> DataFrame:
    """Groups of equal records: same source, term, file format and record struct.

    Records without a path are left out. ``n_copies`` counts the group's rows.
    The grouping key includes the whole record, so a hot document spreads
    over its versions and the partial aggregate collapses copies map-side.
    """
    return (
        flat.filter(F.col("file_path").isNotNull())
        .groupBy("source", F.col(term_col).alias("term"), "file_format", "record")
        .agg(F.count(F.lit(1)).alias("n_copies"))
    )


def listing_dedup(pages: DataFrame, **kw) -> DataFrame:
    """Repeated listing records removed; records differing in any field or term stay apart."""
    return dedup_groups(listing(pages, record=WHOLE_RECORD, **kw)).select(
        "source",
        F.col("record.Id").alias("doc_id"),
        F.col("record.FilePath").alias("file_path"),
        "term",
        "file_format",
        F.get_json_object("record.content", "$.LastUpdated").alias("last_updated"),
        "n_copies",
    )


WIDE_FIELDS = [
    "Id",
    "BillId",
    "PlenumSessionId",
    "CommitteeSessionId",
    "GroupTypeId",
    "GroupTypeDesc",
    "FormatId",
    "FormatDesc",
    "FilePath",
    "LastUpdated",
    "IsDeleted",
]


def listing_wide(pages: DataFrame, fields: Iterable[str] = WIDE_FIELDS) -> DataFrame:
    """Records of all listing entities in one typed table, fields by name, missing ones null."""
    flat = listing(pages)
    return flat.select("page_id", "pos", "source", *[F.col("record").getField(f).alias(f) for f in fields])


def record_path_parts(
    pages: DataFrame,
    prefix: str = FILES_PREFIX,
    bound: int = TERM_BOUND,
    suffixes: Iterable[str] = WORD_SUFFIXES,
) -> DataFrame:
    """Every distinct listed file path split into name, suffix, format and term."""
    paths = (
        valid_pages(pages, ID_PATH_RECORD)
        .select(F.explode("page.value.FilePath").alias("file_path"))
        .filter(F.col("file_path").isNotNull())
        .distinct()
    )
    fp = F.col("file_path")
    return paths.select(
        "file_path",
        base_name(fp).alias("doc_name"),
        suffix(fp).alias("suffix"),
        file_format(fp).alias("file_format"),
        path_term(fp, prefix, bound).alias("path_term"),
        is_word(fp, suffixes).alias("is_word"),
    )


def listing_changes(pages: DataFrame) -> DataFrame:
    """Documents whose listed record changed between crawls (two or more versions)."""
    versions = (
        listing(pages, record=WHOLE_RECORD)
        .groupBy("source", "doc_id", "record")
        .agg(F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
    )
    return (
        versions.groupBy("source", "doc_id")
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.count_distinct(F.col("record.FilePath")).alias("n_paths"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .filter(F.col("n_versions") >= 2)
    )


def name_collisions(pages: DataFrame) -> DataFrame:
    """Base names shared by several paths or sources."""
    pairs = (
        listing(pages)
        .filter(F.col("file_path").isNotNull())
        .select("doc_name", "file_path", "source")
        .distinct()
    )
    return (
        pairs.groupBy("doc_name")
        .agg(F.count_distinct("file_path").alias("n_paths"), F.count_distinct("source").alias("n_sources"))
        .filter((F.col("n_paths") > 1) | (F.col("n_sources") > 1))
    )


def approx_distinct_docs(pages: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Sketch estimates of distinct document ids and paths per source.

    One HyperLogLog sketch (Apache DataSketches, ``2**lg_config_k`` buckets)
    per source and column: its relative standard error is about
    ``1.04 / sqrt(2**lg_config_k)``, 0.4% at the default, so estimates stay
    well inside 5% of the exact counts; only the sketches, a few tens of
    kilobytes each, are shuffled, never the records.
    """
    flat = valid_pages(pages, ID_PATH_RECORD).select(F.col("entity").alias("source"), F.explode("page.value").alias("r"))
    return flat.groupBy("source").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("r.Id", lg_config_k)).alias("approx_ids"),
        F.hll_sketch_estimate(F.hll_sketch_agg("r.FilePath", lg_config_k)).alias("approx_paths"),
    )


def record_audit(pages: DataFrame) -> DataFrame:
    """Per source: pages, records, records without a path, de-duplicated records and ids.

    Page and record counts come from one pass over the flattened pages (an
    empty page keeps one row with a null position); de-duplication is a
    second aggregation keyed by the whole record.
    """
    return audit_listing(listing(pages, record=WHOLE_RECORD, keep_empty_pages=True))


def audit_listing(flat: DataFrame) -> DataFrame:
    """``record_audit`` over a flattened listing that kept empty pages."""
    per_source = flat.groupBy("source").agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("n_pages"),
        F.count("pos").alias("n_records"),
        F.count_if(F.col("pos").isNotNull() & F.col("file_path").isNull()).alias("n_no_path"),
        F.count_distinct("doc_id").alias("n_doc_ids"),
        F.max("page_records").cast("int").alias("max_page_records"),
    )
    dedup = dedup_groups(flat.filter(F.col("pos").isNotNull())).groupBy("source").agg(
        F.count(F.lit(1)).alias("n_dedup")
    )
    return per_source.join(dedup, "source", "left").select(
        "source",
        "n_pages",
        "n_records",
        "n_no_path",
        F.coalesce("n_dedup", F.lit(0)).cast("bigint").alias("n_dedup"),
        "n_doc_ids",
        "max_page_records",
    )


def upsert_rows(pages: DataFrame) -> DataFrame:
    """Per (source, doc_id): the latest record and the set of record versions seen.

    The latest record comes from the page with the latest fetched_at, ties to
    the larger page_id and then pos. Versions are SHA-256 digests of the
    record's JSON, so the version set can be stored and merged across runs.
    """
    flat = listing(pages).select(
        "source",
        "doc_id",
        F.struct(
            "fetched_at",
            "page_id",
            "pos",
            F.col("record.FilePath").alias("file_path"),
            F.col("record.LastUpdated").alias("last_updated"),
        ).alias("latest"),
        F.sha2(F.to_json("record"), 256).alias("version"),
    )
    return flat


def merge_listing(current_latest: DataFrame | None, current_versions: DataFrame | None, batch: DataFrame):
    """Merge a batch of upsert rows into the current table; returns (latest, versions).

    Replaying the same batch leaves both tables unchanged: the latest record
    is a max over an ordering key and versions are a set.
    """
    latest = batch.groupBy("source", "doc_id").agg(F.max("latest").alias("latest"))
    versions = batch.select("source", "doc_id", "version").distinct()
    if current_latest is not None:
        latest = latest.unionByName(current_latest).groupBy("source", "doc_id").agg(F.max("latest").alias("latest"))
    if current_versions is not None:
        versions = versions.unionByName(current_versions).distinct()
    return latest, versions


def current_listing(latest: DataFrame, versions: DataFrame) -> DataFrame:
    """The current listing table: latest record per document with its version count."""
    counts = versions.groupBy("source", "doc_id").agg(F.count(F.lit(1)).alias("n_versions")).select(
        F.col("source").alias("_s"), F.col("doc_id").alias("_d"), "n_versions"
    )
    # A record without an Id still has its versions counted: compare ids null-safely.
    cond = (F.col("source") == F.col("_s")) & F.col("doc_id").eqNullSafe(F.col("_d"))
    return latest.join(counts, cond, "left").select(
        "source",
        "doc_id",
        F.col("latest.file_path").alias("file_path"),
        F.col("latest.last_updated").alias("last_updated"),
        F.col("latest.page_id").alias("page_id"),
        F.coalesce("n_versions", F.lit(0)).cast("bigint").alias("n_versions"),
    )


def word_records(flat: DataFrame, suffixes: Iterable[str] = WORD_SUFFIXES) -> DataFrame:
    """Listing rows whose path suffix is exactly one of the Word suffixes."""
    return flat.filter(is_word(F.col("file_path"), suffixes))


def first_term_by_name(flat: DataFrame) -> DataFrame:
    """Per (source, doc_name): the page-mode term of its first record by page_id then pos."""
    from doccorpus.operators.triage import position_key

    return (
        flat.filter(F.col("doc_name").isNotNull())
        .groupBy("source", "doc_name")
        .agg(F.min_by("term", position_key("page_id", "pos")).alias("term"))
    )
