"""Generic cleaning steps for landed files: names, blanks, repeats, padding and load stamps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from deskstar.functions.columns import blank_to_null, month_text, strip_whitespace


def normalized_name(name: str) -> str:
    """Lower-case, strip, spaces to ``_``; punctuation stays (``resolution_time_(hrs)``)."""
    return name.strip().lower().replace(" ", "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalized_name`; two columns mapping to one name is an error."""
    names = [normalized_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"normalized column names collide: {names}")
    return df.toDF(*names)


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Empty text values become NULL."""
    text = set(_string_columns(df))
    return df.select(*[blank_to_null(c).alias(c) if c in text else F.col(c) for c in df.columns])


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip leading and trailing Unicode white space from every text column."""
    text = set(_string_columns(df))
    return df.select(*[strip_whitespace(c).alias(c) if c in text else F.col(c) for c in df.columns])


def drop_blank_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every column is NULL."""
    return df.dropna(how="all")


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every column is NULL or empty text."""
    return df.where(F.concat_ws("", *[F.col(f"`{c}`").cast("string") for c in df.columns]) != "")


def dedup_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Remove exact repeated rows (one shuffle on the whole row; repeats combine map-side).

    ``columns`` names the ones to return, if not all. Rows are still compared whole, but the texts left
    out are shuffled as one SHA-256 digest of their lengths and contents.
    """
    if columns is None:
        return df.dropDuplicates()
    texts = [c for c in _string_columns(df) if c not in columns]
    others = [c for c in df.columns if c not in columns and c not in texts]
    lengths = F.concat_ws(",", *[F.coalesce(F.octet_length(c), F.lit(-1)).cast("string") for c in texts])
    digest = F.unhex(F.sha2(F.concat(lengths, F.lit(":"), F.concat_ws("", *texts)), 256))
    return df.select(*columns, *others, digest.alias("_texts")).dropDuplicates().select(*columns)


def dedup_keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per key by an explicit order (``dropDuplicates`` would keep any row)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def parse_timestamps(df: DataFrame, cols: list[str], fmt: str | None = None) -> DataFrame:
    """Parse text columns to timestamps; bad values become NULL and absent columns are skipped."""
    present = [c for c in cols if c in df.columns]
    for c in present:
        parsed = F.try_to_timestamp(F.col(c), F.lit(fmt)) if fmt else F.try_to_timestamp(F.col(c))
        df = df.withColumn(c, parsed)
    return df


def stamp_load(df: DataFrame, as_of, month_col: str = "snapshot_month", loaded_col: str | None = None) -> DataFrame:
    """Set the load month (``yyyy-MM`` of ``as_of``) and optionally a load timestamp column."""
    ts = F.lit(as_of).cast("timestamp")
    df = df.withColumn(month_col, month_text(ts))
    if loaded_col:
        df = df.withColumn(loaded_col, ts)
    return df


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate by column name, keeping duplicates; missing columns are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def clean_tickets(raw: DataFrame, as_of, keep_month: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Clean one ticket export into the load-ready file.

    Rows without any text are removed; then, in this order: empty text is NULL; headers are
    normalised; exact repeats are removed; text is stripped of Unicode white space (a value left empty stays empty);
    the load month of ``as_of`` is stamped on every row, unless ``keep_month`` keeps each row's
    own month. Repeats are removed before stripping, so rows that differed only in padding all
    survive. ``columns`` are the normalised names of those to return, ``snapshot_month`` among them, if
    not all; the rows are the same.
    """
    # Empty rows go first, while the columns are as they were read: over a filter on the converted columns,
    # the optimizer would derive a condition for every subset of them.
    df = normalize_columns(blanks_to_null(drop_empty_rows(raw)))
    df = trim_strings(dedup_rows(df, columns))
    return df if keep_month else stamp_load(df, as_of).select(*df.columns)


def union_snapshots(*dfs: DataFrame) -> DataFrame:
    """Concatenate snapshot frames by column name, keeping duplicates (see :func:`union_all`)."""
    return union_all(*dfs)
