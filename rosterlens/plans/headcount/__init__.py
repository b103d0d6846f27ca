"""Weekly headcount pipeline: ingest site reports into the history table, then build the snapshot and summaries."""
