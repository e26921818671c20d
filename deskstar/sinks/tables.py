"""Catalog-table sinks: full rebuilds, first-load-wins, month replacement, keyed upserts,
bucketed tables and layer publication."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskstar.session import path_exists, run_dir


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if absent, optionally with its managed tables under ``location``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def replace_table(df: DataFrame, table: str) -> None:
    """Idempotent full rebuild of a catalog table."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)


def create_table_if_absent(df: DataFrame, table: str) -> bool:
    """Create the table from ``df`` only when it does not exist; return whether it was created.

    ``mode("ignore")`` writes nothing at all when the table exists, so a later load cannot change
    the first one.
    """
    existed = table_exists(df.sparkSession, table)
    df.write.mode("ignore").format("parquet").saveAsTable(table)
    return not existed


def write_bucketed(df: DataFrame, table: str, key: str, n: int = 4) -> None:
    """Save as a table bucketed (and sorted) by ``key`` into ``n`` buckets, replacing it.

    Later joins and aggregations on ``key`` between tables bucketed alike skip the shuffle.
    """
    (df.write.mode("overwrite").format("parquet")
     .bucketBy(n, key).sortBy(key).saveAsTable(table))


def replace_snapshot(df: DataFrame, table: str, months: list[str], month_col: str = "snapshot_month") -> None:
    """Replace exactly the given months of a month-partitioned table; other months stay.

    Rows outside ``months`` are ignored. The new rows are stored once first. Months with new rows are
    overwritten in one write, which replaces their files only once all new ones are complete; then
    months that reload empty are dropped. A failed write leaves the old months readable, and loading
    the same months twice equals loading once. Assumes one writer per table at a time.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, "new_months")
    rows = df.where(F.col(month_col).isin(*months))
    if not table_exists(spark, table):
        rows.write.format("parquet").partitionBy(month_col).saveAsTable(table)
        return
    rows.write.parquet(path)
    filled = {r[0] for r in spark.read.schema(df.schema).parquet(path).select(month_col).distinct().collect()}
    # Inserts into catalog tables take this mode from the session only, so they get a session of their own.
    writer = spark.newSession()
    writer.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    writer.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    writer.read.schema(df.schema).parquet(path).select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)
    for m in set(months) - filled:
        quoted = m.replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({month_col} = '{quoted}')")


class DuplicateKeyError(ValueError):
    """Raised when an upsert batch holds the same key twice."""


def _merged(current: DataFrame | None, updates: DataFrame, keys: list[str]) -> DataFrame:
    """``current`` rows whose key is not updated, plus all updates; a repeated key is an error."""
    dup = updates.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError("update batch repeats " + ", ".join(f"{k} {dup[0][k]!r}" for k in keys))
    if current is None:
        return updates
    return current.join(updates.select(*keys), keys, "left_anti").unionByName(updates.select(*current.columns))


def upsert_by_key(spark: SparkSession, current: str | None, updates: DataFrame, key: str, target: str) -> DataFrame:
    """Write ``current`` rows whose key is not updated, plus all updates, to the new location ``target``.

    The stored table is never overwritten in place: the merged result goes to a new folder and
    the caller switches readers to it (a pointer table or path). A batch with a repeated key is
    rejected, so the merge result is well defined. The anti join shuffles both sides by key once.
    """
    old = None if current is None else spark.read.parquet(current)
    _merged(old, updates, [key]).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


#: Key buckets of a new store: about one for each file's worth of rows that it should grow to.
STORE_BUCKETS = 64


def store_parts(spark: SparkSession, store: str) -> dict[str, tuple[int, str | None]]:
    """For every part of a store, the load that wrote it last and its folder (None if it is empty now)."""
    if not path_exists(spark, f"{store}/versions/_SUCCESS"):
        return {}
    newest = spark.read.parquet(f"{store}/versions").groupBy("part").agg(F.max(F.struct("version", "folder")).alias("v"))
    return {r["part"]: (r["v"]["version"], r["v"]["folder"] and f"{store}/{r['v']['folder']}") for r in newest.collect()}


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The current rows of a store."""
    return spark.read.parquet(*sorted(folder for _, folder in store_parts(spark, store).values() if folder))


def replace_parts(rows: DataFrame, part: Column, parts: list[str], store: str, spread: str) -> None:
    """Make ``rows`` the whole content of the given parts of a store; the files of all others stay.

    ``part`` names the part of a row by letters, digits and hyphens; a large part is written by many tasks, by ranges
    of the column ``spread``. New files go to a folder of their own. Then one entry for each part, all in
    one file of the store's ``versions`` table, makes them current together: a load that fails before
    that leaves the store as it was and can be run again. Assumes one writer per store at a time.
    """
    spark = rows.sparkSession
    version = max((v for v, _ in store_parts(spark, store).values()), default=0) + 1
    folder = f"data/{version}-{uuid.uuid4().hex[:10]}"
    (rows.withColumn("_part", part).repartitionByRange("_part", spread)
     .write.partitionBy("_part").parquet(f"{store}/{folder}"))
    written = [p for p in parts if path_exists(spark, f"{store}/{folder}/_part={p}")]
    entries = [(version, p, f"{folder}/_part={p}" if p in written else None) for p in parts]
    spark.createDataFrame(entries, "version long, part string, folder string").coalesce(1).write.mode("append").parquet(f"{store}/versions")


def upsert_store(updates: DataFrame, key: str | list[str], store: str, buckets: int = STORE_BUCKETS,
                 part: Column | None = None) -> DataFrame:
    """Upsert into a store that is split by key into buckets, and return its current rows.

    A load rewrites only the buckets that its keys fall into (see :func:`replace_parts`); all others are
    not even read. The first load fixes the number of buckets. Where new keys lie close together, such as
    times, ``part`` can name the part of a row instead; it must follow from the key alone, and be the same
    for every load. ``updates`` is read more than once, so pass a stored table.
    """
    spark, known = updates.sparkSession, store_parts(updates.sparkSession, store)
    keys = [key] if isinstance(key, str) else key
    if part is None:
        if known:
            buckets = int(next(iter(known)).split("-")[1])
        part = F.concat(F.pmod(F.xxhash64(*keys), F.lit(buckets)), F.lit(f"-{buckets}"))
    touched = sorted(r[0] for r in updates.select(part.alias("p")).distinct().collect())
    if touched:
        old = [known[p][1] for p in touched if p in known]
        replace_parts(_merged(spark.read.parquet(*old) if old else None, updates, keys), part, touched, store, keys[0])
    return read_store(spark, store) if touched or known else updates


def publish_layer(df: DataFrame, layer: str, name: str, database: str | None = None) -> str:
    """Expose a silver model as a temporary view, or store a gold model as a table; return its name."""
    if layer == "silver":
        df.createOrReplaceTempView(name)
        return name
    if layer == "gold":
        table = f"`{database}`.`{name}`" if database else name
        replace_table(df, table)
        return table
    raise ValueError(f"unknown layer {layer!r}")
