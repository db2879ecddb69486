"""DataFrame-to-DataFrame steps: pages, listing, census, triage, extraction, texts, chains, logs."""
