"""Table readers with fixed schemas, and ingest jobs that validate, quarantine and store rows."""
