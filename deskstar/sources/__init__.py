"""Readers: CSV, Parquet lake folders, saved API documents, topics and catalog views."""
