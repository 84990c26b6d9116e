"""End-to-end jobs and per-table reports over a directory of Parquet tables."""
