"""Input tables: declared schemas, loading, and ingestion into a clean swipe table."""
