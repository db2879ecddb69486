"""Whole jobs (ingest, statistics, metadata) and report entry points over the crawl tables."""
