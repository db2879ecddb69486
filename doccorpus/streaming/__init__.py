"""The census, listing, totals, extraction and ingest kept current with Structured Streaming."""
