"""Personal-data masking: salted SHA-256 and unsalted MD5 email hashes, batch, stream or SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskstar.functions.columns import ColumnOrName, _col


def salted_sha256(c: ColumnOrName, salt: str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text followed directly by ``salt``; NULL stays NULL."""
    if not salt:
        raise ValueError("a non-empty salt is required")
    return F.sha2(F.concat(_col(c), F.lit(salt)), 256)


def mask_email(df: DataFrame, col: str, salt: str) -> DataFrame:
    """Replace ``col`` by its salted hash in place; works on batch and streaming frames alike."""
    return df.withColumn(col, salted_sha256(col, salt))


def hash_email_md5(df: DataFrame, col: str, out: str = "customer_email_hash") -> DataFrame:
    """Replace ``col`` by an unsalted lower-case hex MD5 named ``out``."""
    cols = [F.md5(F.col(col)).alias(out) if c == col else F.col(c) for c in df.columns]
    return df.select(*cols)


def register_mask_function(spark: SparkSession, salt: str, name: str = "mask_email") -> str:
    """Register ``name(email)`` as a SQL function computing the salted hash, evaluated in the JVM.

    The salt is bound into a SQL function body, so the function is as fast as ``sha2`` itself and
    can be used from ``spark.sql`` on any table or streaming view of the session.
    """
    if not salt:
        raise ValueError("a non-empty salt is required")
    quoted = salt.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(email STRING) RETURNS STRING "
        f"RETURN sha2(concat(email, '{quoted}'), 256)"
    )
    return name
