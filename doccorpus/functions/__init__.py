"""Column helpers: paths, words and OData envelopes, all native Spark expressions."""

from doccorpus.functions.odata import (
    COMMITTEE_RECORD,
    LISTING_RECORD,
    PLENUM_SESSION_RECORD,
    entity_of_metadata,
    entity_of_url,
    is_json_object,
    next_url,
    page_name,
    page_schema,
    parse_page,
    skiptoken,
)
from doccorpus.functions.paths import (
    after_first,
    base_name,
    file_format,
    is_word,
    path_term,
    strip_txt,
    suffix,
    text_file_name,
)
from doccorpus.functions.text import (
    has_text,
    is_blank,
    mark_word_count,
    utf8_bytes,
    whole_mb,
    word_count,
)

__all__ = [
    "COMMITTEE_RECORD",
    "LISTING_RECORD",
    "PLENUM_SESSION_RECORD",
    "after_first",
    "base_name",
    "entity_of_metadata",
    "entity_of_url",
    "file_format",
    "has_text",
    "is_blank",
    "is_json_object",
    "is_word",
    "mark_word_count",
    "next_url",
    "page_name",
    "page_schema",
    "parse_page",
    "path_term",
    "skiptoken",
    "strip_txt",
    "suffix",
    "text_file_name",
    "utf8_bytes",
    "whole_mb",
    "word_count",
]
