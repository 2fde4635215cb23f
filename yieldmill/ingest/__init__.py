"""Fund table ingestion: database extraction, validation and incremental updates."""
