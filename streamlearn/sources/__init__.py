"""Data sources: Parquet tables, message topics, watched folders and sockets."""
