"""Defaults of the crawl being processed.

Every library function takes these as parameters, so the package is not tied to
one site; the values below describe the open-data service whose archive the
tables hold.
"""

from __future__ import annotations

# Prefix of document file paths; the path segment right after it is the term.
FILES_PREFIX = "https://files.example.org//"

# Base of the OData listing service; a next link is appended to it.
API_BASE = "https://api.example.org/odata/Info.svc/"

# Largest term plus one: a path segment is a term only when below this bound.
TERM_BOUND = 50

# Term given to records whose page (or path) carries no recognisable term.
UNKNOWN_TERM = -1

# Listing entities whose documents are ingested and reported.
DOCUMENT_SOURCES = ("DocBill", "DocPlenumSession", "DocCommitteeSession")

# Metadata entities archived beside the listings.
METADATA_SOURCES = ("PlenumSession", "Committee")

# Suffixes the ingest treats as Word documents; compared case-sensitively, so
# `Doc` is not among them.
WORD_SUFFIXES = ("doc", "DOC", "docx", "DOCX")

# The census and totals report every this many files while they run.
PROGRESS_EVERY = 5000

BYTES_PER_MB = 1024 * 1024
