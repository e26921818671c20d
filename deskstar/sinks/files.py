"""File sinks: Parquet datasets, monthly snapshots, CSV exports and clustered layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskstar.schemas import LAKE_PRODUCT_SCHEMA


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the dataset at ``path`` (Snappy Parquet)."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, cols: list[str], max_records_per_file: int = 5_000_000) -> None:
    """Replace the dataset at ``path``, one folder per value of ``cols`` (NULL in its own folder).

    Rows are not shuffled by the partition columns: a value holding a large share of the rows
    would then be written by one task. Each task writes its own file per value it holds, and
    files are capped at ``max_records_per_file`` rows.
    """
    (df.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(*cols).parquet(path))


def append_snapshot(df: DataFrame, path: str, schema=LAKE_PRODUCT_SCHEMA, month_col: str = "snapshot_month") -> None:
    """Append rows under ``<month_col>=<month>`` with the lake's fixed column types.

    Empty input writes no files: Spark only creates files for tasks that hold rows.
    """
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    typed.write.mode("append").partitionBy(month_col).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header; fields holding quotes, commas or newlines are quoted, quotes doubled."""
    (df.write.mode("overwrite")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("encoding", "UTF-8").option("nullValue", "").option("emptyValue", '""')
     .csv(path))


def write_clustered(df: DataFrame, path: str, partition_col: str, sort_cols: list[str],
                    tie_breaker: str | None = None, max_records_per_file: int = 5_000_000) -> None:
    """Partition files by ``partition_col`` and sort rows within each file by ``sort_cols``.

    Rows are range-partitioned on (partition column, sort columns, ``tie_breaker``): Spark samples
    the keys to cut balanced ranges, so a month or a product holding a large share of the rows is
    spread over many tasks (the high-cardinality tie-breaker splits even a single hot key), while
    each task still writes few files, each sorted for min/max pruning on the sort keys. Readers
    filtering on ``partition_col`` touch only that folder.
    """
    keys = [partition_col, *sort_cols] + ([tie_breaker] if tie_breaker else [])
    (df.repartitionByRange(*keys)
     .sortWithinPartitions(*keys)
     .write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(partition_col).parquet(path))
