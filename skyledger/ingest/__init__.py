"""Ingestion of API responses into raw rows: validation, audit metadata, discovery and flattening."""
