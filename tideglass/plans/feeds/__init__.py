"""Feed ingestion and monitoring."""
