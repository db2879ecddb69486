"""Reports over the crawl tables: one function per report, taking a session and the table folder.

Each function reads the tables it needs from ``folder`` (``{folder}/{name}.parquet``)
and returns a lazy DataFrame; nothing is collected. Functions that also have a
side output (exported files, logs, stored tables) write it under a fresh
folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doccorpus.functions.odata import WHOLE_RECORD
from doccorpus.operators import census as census_ops
from doccorpus.operators import listing as listing_ops
from doccorpus.operators import pages as page_ops
from doccorpus.operators import texts as text_ops
from doccorpus.sources import tables

# -- listing pages --------------------------------------------------------------------------------


def page_archive_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed page table of the listing archive, bad responses flagged; stored partitioned by entity."""
    from doccorpus.session import work_dir

    archive = page_ops.page_archive(tables.odata_pages(spark, folder))
    stored = tables.store(archive, work_dir(spark, "page_archive"), ["entity"])
    return stored.select("page_id", "entity", "request_cursor", "next_cursor", "n_records", "valid", "fetched_at")


def page_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived listing response classified as ok, no_value or not_json."""
    return page_ops.page_validation(tables.odata_pages(spark, folder))


def page_retry_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts, bad responses and first usable response per listing request."""
    return page_ops.retry_resolution(tables.odata_pages(spark, folder))


def next_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Request URL of the page after each valid listing page."""
    return page_ops.next_requests(tables.odata_pages(spark, folder))


def page_names(spark: SparkSession, folder: str) -> DataFrame:
    """Export file name of every valid listing and metadata page; the export is written too."""
    from doccorpus.session import work_dir
    from doccorpus.sources.files import write_named_files

    listing_pages = tables.odata_pages(spark, folder)
    meta = tables.meta_pages(spark, folder)
    out = work_dir(spark, "page_export")
    write_named_files(page_ops.export_pages(listing_pages, "odata_pages", out), out)
    write_named_files(page_ops.export_pages(meta, "meta_pages", out), out)
    names = page_ops.page_names({"odata_pages": listing_pages, "meta_pages": meta})
    return names.select("table", "page_id", "page_name")


def metadata_page_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Responses, bad responses, records, distinct ids and last pages per metadata entity."""
    return page_ops.metadata_page_audit(tables.meta_pages(spark, folder))


# -- listing records ------------------------------------------------------------------------------


def listing_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed record with source, page-mode term, base name and format; stored by source."""
    from doccorpus.session import work_dir

    flat = listing_ops.listing_records(tables.odata_pages(spark, folder))
    return tables.store(flat, work_dir(spark, "listing"), ["source"])


def listing_row_term(spark: SparkSession, folder: str) -> DataFrame:
    """The listing with each record's own path term."""
    return listing_ops.listing_row_term(tables.odata_pages(spark, folder))


def listing_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listing records with their copy counts."""
    return listing_ops.listing_dedup(tables.odata_pages(spark, folder))


def listing_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all listing entities unioned by field name."""
    return listing_ops.listing_wide(tables.odata_pages(spark, folder))


def record_path_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct listed path split into name, suffix, format and term."""
    return listing_ops.record_path_parts(tables.odata_pages(spark, folder))


def record_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per source audit of pages, records, missing paths, de-duplicated records and ids."""
    return listing_ops.audit_listing(_stored_listing(spark, folder, keep_empty_pages=True, record=WHOLE_RECORD))


def listing_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose listed record changed between crawls."""
    return listing_ops.listing_changes(tables.odata_pages(spark, folder))


def name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Base names shared by several paths or sources."""
    return listing_ops.name_collisions(tables.odata_pages(spark, folder))


def approx_distinct_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct document ids and paths per source."""
    return listing_ops.approx_distinct_docs(tables.odata_pages(spark, folder))


def listing_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current listing: each document's latest record, merged into a stored current table."""
    from doccorpus.plans.current import upsert_into

    from doccorpus.session import work_dir

    store = work_dir(spark, "current_listing")
    return upsert_into(spark, store, tables.odata_pages(spark, folder))


def listing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every listed document, from a history to which the archive is merged in two batches."""
    from doccorpus.plans.history import HistoryStore
    from doccorpus.session import work_dir

    pages = tables.odata_pages(spark, folder)
    middle = pages.select(F.percentile_approx("page_id", 0.5)).first()[0] or 0
    history = HistoryStore(spark, work_dir(spark, "history"))
    history.merge(pages.filter(F.col("page_id") <= middle))
    history.merge(pages.filter(F.col("page_id") > middle))
    return history.versions()


def crawl_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Id ranges of similar size for a parallel crawl of each source."""
    from doccorpus.operators import crawls
    from doccorpus.session import work_dir

    ids = tables.store(crawls.listed_ids(tables.odata_pages(spark, folder)), work_dir(spark, "listed_ids"))
    return crawls.crawl_ranges(ids)


def listing_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed document as an endless feed delivers it, stopped after three requests and continued."""
    from doccorpus.plans.feed import ListingFeed
    from doccorpus.session import work_dir

    pages = tables.odata_pages(spark, folder)
    feed = ListingFeed(spark, work_dir(spark, "feed"))
    feed.advance(pages, most_requests=3)
    feed.advance(pages)
    return feed.delivered()


def crawl_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What each month's crawl shares with the one before, from stored summaries of both."""
    from doccorpus.operators import crawls
    from doccorpus.session import work_dir

    summaries = crawls.crawl_summaries(tables.odata_pages(spark, folder))
    return crawls.crawl_overlap(tables.store(summaries, work_dir(spark, "crawl_summaries")))


# -- census ---------------------------------------------------------------------------------------


def census_page_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listed records per source, page-mode term and format."""
    return census_ops.census(tables.odata_pages(spark, folder), "page")


def census_row_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listed records per source, the record's own term and format."""
    return census_ops.census(tables.odata_pages(spark, folder), "row")


def census_export(spark: SparkSession, folder: str) -> DataFrame:
    """The page-mode census numbered per source; one summary CSV per source is written."""
    from doccorpus.session import work_dir

    out = work_dir(spark, "census_export")
    exported = tables.store(census_ops.census_export(census_ops.census(tables.odata_pages(spark, folder), "page")), f"{out}/table")
    census_ops.write_census_csv(exported, out)
    return exported


def census_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Census totals per file format over all sources, with each format's share."""
    return census_ops.census_all_sources(census_ops.census(tables.odata_pages(spark, folder), "page"))


def word_format_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per source share of listed documents that are Word files."""
    return census_ops.word_format_share(census_ops.census(tables.odata_pages(spark, folder), "page"))


def unknown_term_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per source share of listed documents whose page has no term."""
    return census_ops.unknown_term_share(census_ops.census(tables.odata_pages(spark, folder), "page"))


# -- text store -----------------------------------------------------------------------------------


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and words of every extracted text file."""
    return text_ops.word_counts(tables.text_files(spark, folder))


def word_counts_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts with table-cell marks as white space, beside the plain count."""
    return text_ops.word_counts_clean(tables.text_files(spark, folder))


def corpus_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bytes, megabytes and words of extracted text per source."""
    return text_ops.corpus_totals(tables.text_files(spark, folder))


def corpus_totals_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus totals with the mark-as-space word figure."""
    return text_ops.corpus_totals_clean(tables.text_files(spark, folder))


def running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals per source every 5000 files in name order."""
    return text_ops.running_totals(tables.text_files(spark, folder))


def text_file_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Empty, blank, stray and marked files per source of the text store."""
    return text_ops.text_file_checks(tables.text_files(spark, folder))


def done_set(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that already have extracted text, per source."""
    return text_ops.done_set(tables.text_files(spark, folder))


def quarantine_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct quarantined names with their entry counts."""
    from doccorpus.operators.logs import quarantine_names as names

    return names(tables.quarantine_log(spark, folder))


def error_log_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed id, path, name and first error line of every error-log row."""
    from doccorpus.operators.logs import error_log_parse as parse

    return parse(tables.error_log(spark, folder))


def entity_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Server row counts per id range against the distinct ids listed in the archive."""
    from doccorpus.operators.logs import entity_count_check as check

    return check(tables.entity_counts(spark, folder), tables.odata_pages(spark, folder))


def word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Uses of every word per source and term."""
    from doccorpus.operators.words import word_frequencies as frequencies

    return frequencies(tables.text_files(spark, folder), listing_ops.listing(tables.odata_pages(spark, folder)))


def distinctive_words(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred words that most set each term apart from the others of its source."""
    from doccorpus.operators.words import distinctive_words as distinctive
    from doccorpus.session import work_dir

    return distinctive(tables.store(word_frequencies(spark, folder), work_dir(spark, "words")))


def corpus_release(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable text with its listing record and plenum session; the corpus is written per source."""
    from doccorpus.operators.release import corpus_release as release
    from doccorpus.session import work_dir

    flat = listing_ops.listing(tables.odata_pages(spark, folder))
    corpus = release(tables.text_files(spark, folder), flat, tables.meta_pages(spark, folder))
    return tables.store(corpus, work_dir(spark, "release"), ["source"])


def words_by_term(spark: SparkSession, folder: str) -> DataFrame:
    """Words and bytes of extracted text per source and the term of the listing record it came from."""
    from doccorpus.functions.paths import strip_txt
    from doccorpus.functions.text import utf8_bytes, word_count

    terms = listing_ops.first_term_by_name(listing_ops.listing(tables.odata_pages(spark, folder)))
    texts = tables.text_files(spark, folder).select(
        "source",
        strip_txt("file_name").alias("doc_name"),
        utf8_bytes("content").alias("n_bytes"),
        word_count("content").cast("bigint").alias("n_words"),
    )
    return (
        texts.join(terms, ["source", "doc_name"], "left")
        .groupBy("source", "term")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("n_bytes").cast("bigint").alias("n_bytes"),
            F.sum("n_words").cast("bigint").alias("n_words"),
        )
    )


def ingest_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Listed Word documents per source and term, and how many already have text."""
    flat = listing_ops.word_records(listing_ops.listing(tables.odata_pages(spark, folder)))
    docs = listing_ops.first_term_by_name(flat)
    done = text_ops.done_names(tables.text_files(spark, folder)).distinct().withColumn("_done", F.lit(1))
    joined = docs.join(done, ["source", "doc_name"], "left")
    agg = joined.groupBy("source", "term").agg(
        F.count(F.lit(1)).alias("n_word_docs"), F.count("_done").alias("n_done")
    )
    return agg.withColumn("coverage", (F.col("n_done") / F.col("n_word_docs")).cast("double"))


# -- triage ---------------------------------------------------------------------------------------


def _stored_listing(spark: SparkSession, folder: str, **options) -> DataFrame:
    """The flattened listing, written once to the shared folder and read back.

    Reports that read the listing along two plan branches (an aggregate
    joined back to the rows) would otherwise parse every page body twice.
    """
    from doccorpus.session import work_dir

    flat = listing_ops.listing(tables.odata_pages(spark, folder), **options)
    return tables.store(flat, work_dir(spark, "listing"))


def _decided(spark: SparkSession, folder: str, keep_empty_pages: bool = False) -> DataFrame:
    from doccorpus.operators.triage import triage

    flat = _stored_listing(spark, folder, keep_empty_pages=keep_empty_pages)
    done = text_ops.done_names(tables.text_files(spark, folder))
    return triage(flat, done, tables.quarantine_log(spark, folder))


def triage_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Skip-or-process decision of every listed record, first matching reason winning."""
    return _decided(spark, folder).select("page_id", "pos", "source", "doc_name", "decision")


def pending_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Documents the next ingest run must fetch, once each."""
    from doccorpus.operators.triage import pending

    return pending(_decided(spark, folder))


def page_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Records per decision on each valid listing page."""
    from doccorpus.operators.triage import page_counters as counters

    return counters(_decided(spark, folder, keep_empty_pages=True))


def triage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Records per decision for each source over the whole archive."""
    from doccorpus.operators.triage import triage_summary as summary

    return summary(_decided(spark, folder))


def refetch_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Pending documents that were fetched before without leaving text."""
    from doccorpus.operators.triage import pending, refetch_candidates as candidates

    return candidates(pending(_decided(spark, folder)), tables.raw_docs(spark, folder))


# -- fetches and extraction -----------------------------------------------------------------------


def fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Transport result of every fetch attempt."""
    from doccorpus.operators.logs import fetch_outcomes as outcomes

    return outcomes(tables.raw_docs(spark, folder))


def latest_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Stored original per source and base name; the originals are written by base name too."""
    from doccorpus.operators.logs import latest_fetch as latest
    from doccorpus.session import work_dir
    from doccorpus.sources.files import write_named_files

    raw = tables.raw_docs(spark, folder)
    out = work_dir(spark, "originals")
    chosen = tables.store(latest(raw), f"{out}/table")
    originals = raw.join(chosen.select("fetch_id"), "fetch_id", "left_semi").select(
        F.concat_ws("/", "source", F.substring_index("file_path", "/", -1)).alias("rel_path"), "content"
    )
    write_named_files(originals, f"{out}/files")
    return chosen


def _extracted(spark: SparkSession, folder: str) -> DataFrame:
    from doccorpus.operators.extraction import extracted_fetches

    return extracted_fetches(tables.raw_docs(spark, folder))


def content_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Kind of the bytes of each successful fetch; unreadable names are quarantined."""
    from doccorpus.operators import extraction as ex
    from doccorpus.session import work_dir

    out = work_dir(spark, "content_kinds")
    kinds = tables.store(ex.content_kinds(_extracted(spark, folder)), f"{out}/kinds")
    kinds.filter(F.col("kind").isin("empty", "other")).select("doc_name").distinct().write.parquet(f"{out}/quarantine")
    return kinds


def extract_docx_body(spark: SparkSession, folder: str) -> DataFrame:
    """Body text of every fetched Word package, paragraph by paragraph."""
    from doccorpus.operators.extraction import docx_body

    return docx_body(_extracted(spark, folder))


def extract_docx_text_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Text boxes of every fetched Word package."""
    from doccorpus.operators.extraction import docx_text_boxes

    return docx_text_boxes(_extracted(spark, folder))


def docx_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Assembled text of every fetched Word package, with its blank flag and measures."""
    from doccorpus.operators.extraction import docx_texts as texts

    return texts(_extracted(spark, folder))


def extract_doc_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every fetched legacy binary Word document."""
    from doccorpus.operators.extraction import legacy_texts

    return legacy_texts(_extracted(spark, folder))


def document_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Texts table of every successful fetch; each document's latest text and quarantine names are written."""
    from doccorpus.operators import extraction as ex
    from doccorpus.session import work_dir
    from doccorpus.sources.files import write_named_files

    out = work_dir(spark, "document_extraction")
    result = tables.store(ex.document_extraction(_extracted(spark, folder)), f"{out}/texts")
    fetched = tables.raw_docs(spark, folder).select("fetch_id", "fetched_at")
    write_named_files(ex.text_files_out(ex.text_store(result.join(fetched, "fetch_id"))), f"{out}/files")
    result.filter(F.col("outcome") == "corrupt").select("doc_name").distinct().write.parquet(f"{out}/quarantine")
    return result


def text_store(spark: SparkSession, folder: str) -> DataFrame:
    """One current text per source and document name, written as text files."""
    from doccorpus.operators import extraction as ex
    from doccorpus.session import work_dir
    from doccorpus.sources.files import write_named_files

    out = work_dir(spark, "text_store")
    store = tables.store(ex.text_store(_extracted(spark, folder)), f"{out}/table")
    write_named_files(ex.text_files_out(store), f"{out}/files")
    return store


def corpus_repair(spark: SparkSession, folder: str) -> DataFrame:
    """One action per document name that brings the text store in line with the listing; the repaired store is written."""
    from doccorpus.operators import extraction as ex
    from doccorpus.operators.repair import repair_plan, repaired_texts
    from doccorpus.session import work_dir

    out = work_dir(spark, "repair")
    texts = tables.text_files(spark, folder)
    extracted = tables.store(ex.text_store(_extracted(spark, folder)), f"{out}/extracted")
    flat = listing_ops.listing(tables.odata_pages(spark, folder))
    plan = tables.store(repair_plan(flat, texts, tables.quarantine_log(spark, folder), extracted), f"{out}/plan")
    repaired, stray = repaired_texts(plan, texts, extracted)
    tables.store(repaired, f"{out}/texts", ["source"])
    tables.store(stray, f"{out}/set_aside", ["source"])
    return plan


def protocol_speeches(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored protocol split into speeches with their speakers."""
    from doccorpus.operators.speeches import protocol_speeches as speeches

    return speeches(tables.text_files(spark, folder))


def text_store_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Newly extracted texts merged into the existing text store."""
    from doccorpus.operators import extraction as ex
    from doccorpus.session import work_dir

    out = work_dir(spark, "text_store_merge")
    merged = ex.merge_text_store(tables.text_files(spark, folder), ex.text_store(_extracted(spark, folder)))
    return tables.store(merged, f"{out}/merged", ["source"]).select("source", "file_name", "action", "n_bytes")


# -- crawl chains and metadata --------------------------------------------------------------------


def crawl_chain_order(spark: SparkSession, folder: str) -> DataFrame:
    """Head and depth of every requested listing page in its crawl chain."""
    from doccorpus.operators.chains import chain_nodes, chain_order

    return chain_order(chain_nodes(tables.odata_pages(spark, folder)))


def crawl_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Every request a fresh crawl of the archived listings makes, and where it would fail."""
    from doccorpus.operators.replay import crawl_replay as replay

    return replay(tables.odata_pages(spark, folder))


def resume_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """Where each crawl chain must restart; saved for the next crawl."""
    from doccorpus.operators.chains import chain_nodes, chain_order, resume_cursors as resume
    from doccorpus.session import work_dir

    return tables.store(resume(chain_order(chain_nodes(tables.odata_pages(spark, folder)))), work_dir(spark, "resume_cursors"))


def _metadata(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    from doccorpus.operators.metadata import metadata_table
    from doccorpus.session import work_dir
    from doccorpus.sources.files import write_named_files

    pages = tables.meta_pages(spark, folder)
    out = work_dir(spark, f"metadata_{entity}")
    write_named_files(page_ops.export_pages(pages, "meta_pages", out), f"{out}/pages")
    return tables.store(metadata_table(pages, entity), f"{out}/{entity}")


def metadata_ingest_plenum(spark: SparkSession, folder: str) -> DataFrame:
    """Current table of plenum sessions from the metadata archive."""
    return _metadata(spark, folder, "PlenumSession")


def metadata_ingest_committees(spark: SparkSession, folder: str) -> DataFrame:
    """Current table of committees from the metadata archive."""
    return _metadata(spark, folder, "Committee")


# -- corpus ingest --------------------------------------------------------------------------------


def _ingest_inputs(spark: SparkSession, folder: str):
    return (
        tables.odata_pages(spark, folder),
        tables.raw_docs(spark, folder),
        tables.text_files(spark, folder),
        tables.quarantine_log(spark, folder),
    )


def _first_run(spark: SparkSession, folder: str):
    from doccorpus.plans.ingest import IngestStore, run_batch
    from doccorpus.session import work_dir

    pages, raw, texts, quarantine = _ingest_inputs(spark, folder)
    store = IngestStore(spark, work_dir(spark, "ingest"))
    return store, run_batch(store, 1, pages, raw, texts, quarantine)


def corpus_ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """One whole ingest run over the page archive, with its texts and logs written."""
    from doccorpus.plans.ingest import RESULT_COLUMNS

    _, result = _first_run(spark, folder)
    return result.select(*RESULT_COLUMNS)


def corpus_ingest_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """The second ingest run over the same pages, after the first wrote its state."""
    from doccorpus.plans.ingest import RESULT_COLUMNS, run_batch

    pages, raw, texts, quarantine = _ingest_inputs(spark, folder)
    store, _ = _first_run(spark, folder)
    return run_batch(store, 2, pages, raw, texts, quarantine).select(*RESULT_COLUMNS)


def corpus_ingest_resume(spark: SparkSession, folder: str) -> DataFrame:
    """An ingest stopped half-way through the archive and resumed from its saved position."""
    from doccorpus.plans.ingest import ingest_resumed
    from doccorpus.session import work_dir

    pages, raw, texts, quarantine = _ingest_inputs(spark, folder)
    stop = page_ops.valid_pages(pages).agg(F.percentile_approx("page_id", 0.5)).first()[0]
    return ingest_resumed(spark, work_dir(spark, "ingest"), pages, raw, texts, quarantine, stop or 0)


def ingest_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Error-log rows of an ingest run: records without a path and fetches that raised."""
    store, _ = _first_run(spark, folder)
    return spark.read.parquet(store.path("errors", 1))


def download_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Download-log rows of an ingest run: processed records whose handling did not raise."""
    store, _ = _first_run(spark, folder)
    log = store.log("download_log")
    return log.select("page_id", "pos", "source", "doc_id", "file_path", "outcome")


def quarantine_append(spark: SparkSession, folder: str) -> DataFrame:
    """Names an ingest run adds to the quarantine list, with the records behind each."""
    store, result = _first_run(spark, folder)
    added = spark.read.parquet(store.path("quarantine", 1))
    counts = result.filter(F.col("outcome") == "corrupt").groupBy("doc_name").agg(F.count(F.lit(1)).alias("n_records"))
    return counts.join(added, "doc_name", "left_semi")


# -- streaming ------------------------------------------------------------------------------------


def census_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The page-mode census kept current by a streaming aggregation over the archive."""
    from doccorpus.session import work_dir
    from doccorpus.streaming.jobs import census_stream as job

    return job(spark, folder, work_dir(spark, "census_stream"), files_per_trigger=tables.PORTION)


def listing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The flattened listing maintained by a stream over the archive."""
    from doccorpus.session import work_dir
    from doccorpus.streaming.jobs import listing_stream as job

    return job(spark, folder, work_dir(spark, "listing_stream"), files_per_trigger=tables.PORTION)


def corpus_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus totals kept current by a streaming aggregation over the text files."""
    from doccorpus.session import work_dir
    from doccorpus.streaming.jobs import corpus_totals_stream as job

    return job(spark, folder, work_dir(spark, "totals_stream"), files_per_trigger=tables.PORTION)


def extraction_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Texts extracted from fetched documents as a checkpointed stream."""
    from doccorpus.session import work_dir
    from doccorpus.streaming.jobs import extraction_stream as job

    return job(spark, folder, work_dir(spark, "extraction_stream"), files_per_trigger=tables.PORTION)


def corpus_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest run per micro-batch of archived pages, with checkpointed state."""
    from doccorpus.session import work_dir
    from doccorpus.streaming.jobs import ingest_stream

    return ingest_stream(spark, folder, work_dir(spark, "ingest_stream"), files_per_trigger=tables.PORTION)


# -- statistics job -------------------------------------------------------------------------------


def corpus_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics job: census exported per source, corpus totals, dedup audit."""
    from doccorpus.plans.statistics import run_statistics
    from doccorpus.session import work_dir

    return run_statistics(spark, tables.odata_pages(spark, folder), tables.text_files(spark, folder), work_dir(spark, "statistics"))


# -- further audits -------------------------------------------------------------------------------


def ingest_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Records of one ingest run per source, decision and outcome, with distinct documents."""
    _, result = _first_run(spark, folder)
    return result.groupBy("source", "decision", "outcome").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("doc_name").alias("n_docs"),
    )


def text_store_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored text file against the text its document's latest fetch yields today.

    ``state``: ``same`` (identical), ``differs``, ``blank_now`` (the fetch
    yields no text) or ``no_fetch`` (no readable fetch of that name).
    """
    from doccorpus.operators import extraction as ex

    extracted = ex.extracted_fetches(tables.raw_docs(spark, folder)).filter(F.col("kind").isin("package", "legacy"))
    latest = extracted.groupBy("source", "doc_name").agg(
        F.max(F.struct("fetched_at", "fetch_id", "text", "blank")).alias("t")
    )
    files = tables.text_files(spark, folder).select(
        "file_id", "source", "file_name", F.regexp_replace("file_name", r"\.txt\z", "").alias("doc_name"), "content"
    )
    joined = files.join(latest, ["source", "doc_name"], "left")
    state = (
        F.when(F.col("t").isNull(), F.lit("no_fetch"))
        .when(F.col("t.blank"), F.lit("blank_now"))
        .when(F.col("t.text") == F.col("content"), F.lit("same"))
        .otherwise(F.lit("differs"))
    )
    return joined.select(
        "file_id", "source", "file_name", F.col("t.fetch_id").alias("fetch_id"), state.alias("state")
    )


def document_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and base name: successful fetches, distinct contents and since when the current one is stored.

    Contents are compared by SHA-256 digest, computed where the bytes are
    read; two aggregations (per content, then per document) need no window.
    """
    raw = tables.raw_docs(spark, folder).filter((F.col("http_status") == 200) & F.col("content").isNotNull())
    per_content = raw.select(
        "source",
        F.substring_index("file_path", "/", -1).alias("doc_name"),
        F.sha2("content", 256).alias("digest"),
        "fetched_at",
        "fetch_id",
    ).groupBy("source", "doc_name", "digest").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("fetched_at").alias("first_at"),
        F.max(F.struct("fetched_at", "fetch_id")).alias("last"),
    )
    per_doc = per_content.groupBy("source", "doc_name").agg(
        F.sum("n").cast("bigint").alias("n_fetches"),
        F.count(F.lit(1)).alias("n_versions"),
        F.max(F.struct(F.col("last"), F.col("first_at"), F.col("digest"))).alias("current"),
    )
    return per_doc.select(
        "source",
        "doc_name",
        "n_fetches",
        "n_versions",
        F.col("current.last.fetch_id").alias("current_fetch_id"),
        F.col("current.first_at").alias("current_since"),
    )


def term_document_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Listed documents per source and term by the month they were first listed.

    A document is a (source, Id); its first listing is the earliest fetch
    (ties to the smaller page id and position) and its term the page-mode
    term there. ``cum_docs`` totals the months up to and including this one.
    """
    from pyspark.sql import Window

    from doccorpus.operators.triage import position_key

    flat = listing_ops.listing(tables.odata_pages(spark, folder)).filter(F.col("doc_id").isNotNull())
    order = F.struct(F.col("fetched_at"), position_key("page_id", "pos").alias("k"))
    first = flat.groupBy("source", "doc_id").agg(F.min(F.struct(order.alias("o"), F.col("term"))).alias("f"))
    months = first.select(
        "source", F.col("f.term").alias("term"), F.date_trunc("month", F.col("f.o.fetched_at")).alias("month")
    )
    per_month = months.groupBy("source", "term", "month").agg(F.count(F.lit(1)).alias("n_new_docs"))
    # One row per (source, term, month): a term's months are few.
    w = Window.partitionBy("source", "term").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.select("source", "term", "month", "n_new_docs", F.sum("n_new_docs").over(w).cast("bigint").alias("cum_docs"))
