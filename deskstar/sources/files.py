"""File readers: ticket CSV exports, Parquet lake folders, monthly snapshots and saved API documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from deskstar.operators.nested import records_from_document


def read_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with every column as text."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def read_csv_multiline(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """CSV with a declared schema, quoted newlines, doubled quotes; malformed rows are kept.

    Multi-line files cannot be split, so each file is one task: land large exports as many files
    and convert them to Parquet once.
    """
    return (spark.read.schema(schema)
            .option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"')
            .option("mode", "PERMISSIVE").option("encoding", "UTF-8")
            .csv(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with inferred column types; short rows are padded with NULL."""
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("mode", "PERMISSIVE").csv(path))


def read_parquet(spark: SparkSession, *paths: str, schema: StructType | None = None) -> DataFrame:
    """A Parquet file, folder or glob (or several)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)


def read_snapshot(spark: SparkSession, path: str, month: str, month_col: str = "snapshot_month") -> DataFrame:
    """One month of a month-partitioned dataset; the filter prunes the other month folders."""
    return spark.read.parquet(path).where(F.col(month_col) == month)


def read_api_json(spark: SparkSession, path: str, schema: StructType, envelope: str | None = None,
                  multi_line: bool = True) -> DataFrame:
    """One row per record of saved API responses: bare JSON arrays, or documents whose
    ``envelope`` field holds the list (e.g. ``{"products": [...], "total": 194}``).

    ``multi_line`` reads one (pretty-printed) response per file, one task per file; responses
    saved one per line are split across tasks like any text file.
    """
    if envelope is None:
        return spark.read.schema(schema).option("multiLine", multi_line).json(path)
    doc_schema = StructType().add(envelope, ArrayType(schema))
    doc = spark.read.schema(doc_schema).option("multiLine", multi_line).json(path)
    return records_from_document(doc, envelope)


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as view ``name`` and run ``sql`` over it (quoted names with spaces work)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def cache_table(df: DataFrame) -> DataFrame:
    """Cache and materialise eagerly, for frames queried many times in one session."""
    df = df.cache()
    df.count()
    return df
