"""File-based batch jobs: ingestion, rankings, exports and backfills."""
