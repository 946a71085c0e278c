"""Grid frequency jobs: ingestion, data quality checks and dispatch calculation."""
