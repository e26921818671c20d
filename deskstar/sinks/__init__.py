"""Writers: Parquet lake folders, snapshots, catalog tables, CSV, message topics and databases."""
