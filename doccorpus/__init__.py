"""Incremental ingest and analytics of a crawled parliament document corpus on Spark.

Subpackages:

* ``functions``: column helpers (paths, word counts, OData envelopes).
* ``sources``: readers of the crawl tables and writers of named files.
* ``operators``: DataFrame-to-DataFrame steps (listing, census, triage,
  extraction, text statistics, crawl chains, logs).
* ``plans``: whole jobs (corpus ingest, statistics, metadata ingest) and one
  entry per report, taking a SparkSession and the folder of the tables.
* ``streaming``: the same jobs kept current with Structured Streaming.
"""

__version__ = "0.1.0"
