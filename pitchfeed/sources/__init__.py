"""Data sources for posts: Parquet tables, CSV exports and topics."""
