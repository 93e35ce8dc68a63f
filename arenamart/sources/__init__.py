"""Event readers, upload ingestion and table storage."""
