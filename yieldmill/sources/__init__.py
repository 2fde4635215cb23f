"""Data sources: Parquet folders, and SQL databases accessed through JDBC or the Python DB-API."""
