"""Raw feed ingestion, and data quality checks on content, offsets and timing."""
