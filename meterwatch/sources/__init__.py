"""Readers and writers: CSV exports, landing directories, wide meter files and Parquet tables."""
