"""Archived OData responses: parsing, validation, retries, names and next requests.

Each archived response is parsed once with a declared envelope schema. A page
is *valid* when its body is a JSON object holding an array ``value``; bad
responses (error objects, HTML pages, empty or cut-off bodies) stay in the
table, flagged, so retries and gaps can be audited.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from doccorpus.config import API_BASE
from doccorpus.functions.odata import (
    ID_RECORD,
    LISTING_RECORD,
    META_KEY,
    NEXT_KEY,
    entity_of_metadata,
    entity_of_url,
    is_json_object,
    next_url,
    page_name,
    parse_page,
    skiptoken,
)


def parse_pages(pages: DataFrame, record: DataType = LISTING_RECORD, keep_body: bool = False) -> DataFrame:
    """Add the parsed envelope and its derived page columns.

    Adds ``page`` (the envelope struct), ``valid``, ``entity`` (from
    ``odata.metadata`` on valid pages), ``next_link``, ``next_cursor`` and
    ``n_records`` (null unless valid).
    """
    cols = [c for c in pages.columns if keep_body or c != "body"]
    # The body is parsed inside a generator: filters on the parsed fields stay
    # above it, so Catalyst cannot push them down by inlining a second parse.
    envelope = pages.select(*cols, F.inline_outer(F.array(parse_page("body", record))))
    parsed = envelope.select(
        *cols,
        F.struct(
            F.col(f"`{META_KEY}`").alias(META_KEY), F.col("value"), F.col(f"`{NEXT_KEY}`").alias(NEXT_KEY)
        ).alias("page"),
    )
    valid = F.col("page.value").isNotNull()
    return parsed.select(
        *cols,
        "page",
        valid.alias("valid"),
        F.when(valid, entity_of_metadata(F.col("page").getField(META_KEY))).alias("entity"),
        F.when(valid, F.col("page").getField(NEXT_KEY)).alias("next_link"),
        F.when(valid, skiptoken(F.col("page").getField(NEXT_KEY))).alias("next_cursor"),
        F.size(F.col("page.value")).alias("_size"),
    ).withColumn("n_records", F.when(F.col("valid"), F.col("_size").cast("int"))).drop("_size")


def valid_pages(pages: DataFrame, record: DataType = LISTING_RECORD) -> DataFrame:
    """Only the usable pages, parsed."""
    return parse_pages(pages, record).filter(F.col("valid"))


def page_status(body: Column, value: Column) -> Column:
    """``ok``, ``no_value`` (a JSON object without an array ``value``) or ``not_json``."""
    return (
        F.when(value.isNotNull(), F.lit("ok"))
        .when(is_json_object(body), F.lit("no_value"))
        .otherwise(F.lit("not_json"))
    )


def page_validation(pages: DataFrame) -> DataFrame:
    """Classify every archived response as usable or bad, with the reason."""
    # Elements of any kind make a usable page, so they are read as plain text here.
    parsed = parse_pages(pages.select("page_id", "http_status", "body"), StringType(), keep_body=True)
    return parsed.select(
        "page_id",
        "http_status",
        page_status(F.col("body"), F.col("page.value")).alias("status"),
        "n_records",
    )


def page_archive(pages: DataFrame) -> DataFrame:
    """The typed page table: entity, request and next cursors, size and validity.

    Invalid pages keep an entity taken from their request URL, so a bad
    response still lands in its entity's partition. The raw body is kept.
    """
    parsed = parse_pages(pages, ID_RECORD, keep_body=True)
    return parsed.select(
        "page_id",
        F.coalesce(F.col("entity"), entity_of_url("request_url")).alias("entity"),
        skiptoken("request_url").alias("request_cursor"),
        F.col("next_cursor"),
        F.col("n_records"),
        F.col("valid"),
        "fetched_at",
        "request_url",
        "http_status",
        "body",
    )


def retry_resolution(pages: DataFrame) -> DataFrame:
    """Per request URL: attempts, bad responses and the first usable response."""
    valid = parse_page("body", ID_RECORD).getField("value").isNotNull()
    return (
        pages.filter(F.col("request_url").isNotNull())
        .select("request_url", "page_id", "fetched_at", valid.alias("ok"))
        .groupBy("request_url")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(~F.col("ok")).alias("bad"),
            F.min(F.when(F.col("ok"), F.col("page_id"))).alias("first_ok_page_id"),
            F.min(F.when(F.col("ok"), F.col("fetched_at"))).alias("first_ok_at"),
            F.max(F.col("ok")).alias("resolved"),
        )
    )


def page_names(tables: dict[str, DataFrame]) -> DataFrame:
    """Archive file name of every valid page of the given page tables."""
    out = None
    for name, pages in tables.items():
        named = valid_pages(pages, ID_RECORD).select(
            F.lit(name).alias("table"),
            "page_id",
            page_name(F.col("next_link")).alias("page_name"),
            "entity",
            "fetched_at",
        )
        out = named if out is None else out.unionByName(named)
    return out


def export_pages(pages: DataFrame, table: str, root: str) -> DataFrame:
    """Files of the page export: one JSON body per entity and page name, latest fetch winning.

    Returns ``(rel_path, content)`` rows ready for the named-file writer; one
    row per name, so rewriting is idempotent.
    """
    parsed = parse_pages(pages, ID_RECORD, keep_body=True).filter("valid")
    latest = parsed.groupBy("entity", page_name(F.col("next_link")).alias("page_name")).agg(
        F.max_by("body", F.struct("fetched_at", "page_id")).alias("body")
    )
    return latest.select(
        F.concat_ws("/", F.lit(table), F.col("entity"), F.concat(F.col("page_name"), F.lit(".json"))).alias("rel_path"),
        F.col("body").alias("content"),
    )


def next_requests(pages: DataFrame, api_base: str = API_BASE) -> DataFrame:
    """Request URL of the page following each valid page; null after a last page."""
    return valid_pages(pages, ID_RECORD).select("page_id", next_url(F.col("next_link"), api_base).alias("next_url"))


def metadata_page_audit(pages: DataFrame) -> DataFrame:
    """Per metadata entity: responses, bad ones, records, distinct ids and last pages.

    One pass: each page's records are exploded (a bad or empty page keeps one
    row with a null position), page counts are taken on its first row.
    """
    parsed = parse_pages(pages, ID_RECORD).select(
        F.coalesce(F.col("entity"), entity_of_url("request_url")).alias("entity"),
        "valid",
        "n_records",
        "next_link",
        F.posexplode_outer("page.value.Id").alias("pos", "Id"),
    )
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return parsed.groupBy("entity").agg(
        F.count_if(first).alias("n_rows"),
        F.count_if(first & ~F.col("valid")).alias("n_bad"),
        F.coalesce(F.sum(F.when(first, F.col("n_records"))), F.lit(0)).cast("bigint").alias("n_records"),
        F.count_distinct("Id").alias("n_ids"),
        F.count_if(first & F.col("valid") & F.col("next_link").isNull()).alias("n_last"),
    )
