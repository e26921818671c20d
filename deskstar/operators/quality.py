"""Data-quality checks. Each returns its violations as a DataFrame; an empty result passes."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

from deskstar.functions.columns import round_half_up


def check_not_null(df: DataFrame, cols: list[str], key: str) -> DataFrame:
    """One row per (row, column) holding NULL: ``column_name`` and the row's ``key``."""
    parts = [df.where(F.col(c).isNull()).select(F.lit(c).alias("column_name"), F.col(key)) for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(df: DataFrame, cols: list[str] | str, count_name: str = "n_rows",
                 skip_null: bool = False) -> DataFrame:
    """Key values (or composite keys) held by two or more rows, with their counts."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    src = df.where(F.col(cols[0]).isNotNull()) if skip_null else df
    return src.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def check_unique_combination(df: DataFrame, cols: list[str], count_name: str = "n_rows") -> DataFrame:
    """Composite keys held by two or more rows; NULLs compare equal to each other."""
    return check_unique(df, list(cols), count_name)


def check_accepted_values(df: DataFrame, col: str, values, count_name: str = "n_rows") -> DataFrame:
    """Non-NULL values outside the accepted list (exact comparison), with their row counts."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
            .groupBy(col).agg(F.count(F.lit(1)).alias(count_name)))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (a left anti join)."""
    keys = parent.select(F.col(key).alias("_k")).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_k"), "left_anti")


def check_positive(df: DataFrame, col: str) -> DataFrame:
    """Distinct NULL, NaN, zero or negative values with their row counts."""
    v = F.col(col)
    return (df.where(v.isNull() | F.isnan(v) | (v <= 0))
            .groupBy(v.alias("failing_value")).agg(F.count(F.lit(1)).alias("n_rows")))


def check_range(df: DataFrame, col: str, lo=1, hi=5) -> DataFrame:
    """Distinct NULL values or values outside ``[lo, hi]`` with their row counts."""
    v = F.col(col)
    return (df.where(v.isNull() | ~v.between(lo, hi))
            .groupBy(v.alias("failing_value")).agg(F.count(F.lit(1)).alias("n_rows")))


def check_orphans(fact: DataFrame, dim_prod: DataFrame, dim_cat: DataFrame) -> DataFrame:
    """Fact rows missing their product or category dimension row, product reported first."""
    p = dim_prod.select(F.col("product_id").alias("_p")).distinct()
    c = dim_cat.select(F.col("category_id").alias("_c")).distinct()
    j = (fact.join(p, fact.product_id == p._p, "left").join(c, fact.category_id == c._c, "left"))
    reason = (F.when(F.col("_p").isNull(), "missing dim_product")
              .when(F.col("_c").isNull(), "missing dim_category"))
    return j.select("ticket_id", "product_id", "category_id", "snapshot_month",
                    reason.alias("orphan_reason")).where(F.col("orphan_reason").isNotNull())


def count_orphans(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """One row: fact rows whose key is NULL or absent from the dimension (NULL keys count)."""
    keys = dim.select(F.col(key).alias("_k")).distinct()
    orphans = fact.join(keys, fact[key] == keys._k, "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("orphan_facts"))


def check_members_present(df: DataFrame, col: str, expected) -> DataFrame:
    """Expected values that no row holds (exact comparison), one row each."""
    spark = df.sparkSession
    exp = spark.createDataFrame([(v,) for v in dict.fromkeys(expected)], "missing_category string")
    have = df.select(F.col(col).alias("_v")).distinct()
    return exp.join(have, exp.missing_category == have._v, "left_anti")


def check_row_count(df: DataFrame, expected: int) -> DataFrame:
    """One row with the actual and expected counts when they differ."""
    return (df.agg(F.count(F.lit(1)).alias("actual_count"))
            .withColumn("expected_count", F.lit(expected).cast("long"))
            .where(F.col("actual_count") != F.col("expected_count")))


def check_not_empty(df: DataFrame, name: str = "table") -> DataFrame:
    """One row when the table is empty (reads at most one row)."""
    return (df.limit(1).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") == 0).select(F.lit(f"{name} is empty").alias("reason")))


def check_written(spark: SparkSession, path: str, required: str = "id") -> DataFrame:
    """Reread a written dataset: one row per problem (missing, empty, or lacking ``required``)."""
    from deskstar.session import path_exists

    problems = []
    if not path_exists(spark, path):
        problems.append(f"{path} was not written")
    else:
        stored = spark.read.parquet(path)
        if required not in stored.columns:
            problems.append(f"{path} lacks column {required}")
        elif check_not_empty(stored).count():
            problems.append(f"{path} is empty")
    return spark.createDataFrame([(p,) for p in problems], "reason string")


def check_no_future_dates(df: DataFrame, col: str, as_of, key: str = "ticket_id") -> DataFrame:
    """Rows whose date lies after the UTC date of ``as_of`` (NULL dates pass)."""
    today = F.to_date(F.lit(as_of).cast("timestamp"))
    return df.where(F.col(col) > today).select(
        key, col, today.alias("today"), F.lit(f"{col} is in the future").alias("reason"))


def check_mean_between(df: DataFrame, col: str, lo: float = 1.5, hi: float = 4.9) -> DataFrame:
    """One row when the unrounded mean lies outside ``[lo, hi]``; all-NULL or empty passes."""
    m = F.avg(col)
    return (df.agg(m.alias("_m"))
            .where((F.col("_m") < lo) | (F.col("_m") > hi))
            .select(round_half_up("_m", 2).alias("avg_score"),
                    F.lit(f"avg satisfaction out of expected range [{lo}, {hi}]").alias("reason")))


def check_rule(df: DataFrame, violation, rule: str, subject, value) -> DataFrame:
    """Rows breaking a row rule, as ``rule``, ``subject``, ``value``. NULL never violates."""
    return df.where(F.coalesce(violation, F.lit(False))).select(
        F.lit(rule).alias("rule"), subject.cast("string").alias("subject"), value.cast("double").alias("value"))


def check_group_total(df: DataFrame, keys: list[str], col: str, out: str = "total") -> DataFrame:
    """Groups whose sum of ``col`` (NULLs ignored) is negative; all-NULL groups pass."""
    return df.groupBy(*keys).agg(F.sum(col).alias(out)).where(F.col(out) < 0)


def check_freshness(spark: SparkSession, newest: dict[str, DataFrame], as_of, warn_hours: float = 12,
                    error_hours: float = 24, overrides: dict | None = None) -> DataFrame:
    """Grade the age of each source's newest load: ``pass``, ``warn`` or ``error``.

    ``newest`` maps a table name to a one-column frame of load times; ``overrides`` maps a name to
    ``(warn, error)`` hours, or to ``None`` to opt the table out.
    """
    overrides = overrides or {}
    now = F.lit(as_of).cast("timestamp")
    parts = []
    for name, loads in newest.items():
        if name in overrides and overrides[name] is None:
            continue
        warn, err = overrides.get(name, (warn_hours, error_hours))
        col = loads.columns[0]
        one = loads.agg(F.max(col).alias("newest_load"))
        age = (F.unix_micros(now) - F.unix_micros("newest_load")) / F.lit(3_600_000_000.0)
        status = (F.when(F.col("newest_load").isNull() | (F.col("age_hours") > err), "error")
                  .when(F.col("age_hours") > warn, "warn").otherwise("pass"))
        parts.append(one.select(F.lit(name).alias("table_name"), "newest_load", age.alias("age_hours"))
                     .withColumn("status", status))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_contract(df: DataFrame, schema: StructType, required: tuple[str, ...]) -> DataFrame:
    """Contract violations: missing or extra columns, type mismatches, NULLs in required columns.

    Names and types are compared on the schema (no data read); all NULL counts come from one
    aggregate pass.
    """
    spark = df.sparkSession
    actual: dict[str, DataType] = {f.name: f.dataType for f in df.schema.fields}
    declared: dict[str, DataType] = {f.name: f.dataType for f in schema.fields}
    rows = [("missing_column", n, None) for n in declared if n not in actual]
    rows += [("extra_column", n, None) for n in actual if n not in declared]
    rows += [("type_mismatch", n, None) for n, t in declared.items() if n in actual and actual[n] != t]
    out_schema = StructType([StructField("kind", StringType()), StructField("column_name", StringType()),
                             StructField("n_rows", LongType())])
    static = spark.createDataFrame(rows, out_schema)
    present = [n for n in required if n in actual]
    if not present:
        return static
    counts = df.agg(*[F.count_if(F.col(n).isNull()).alias(n) for n in present])
    stack = F.expr("stack({}, {})".format(len(present), ", ".join(f"'{n}', `{n}`" for n in present)))
    nulls = (counts.select(stack.alias("column_name", "n_rows"))
             .where(F.col("n_rows") > 0)
             .select(F.lit("null_violation").alias("kind"), "column_name", F.col("n_rows").cast("long")))
    return static.unionByName(nulls)


@dataclass
class Check:
    """A named check of one layer; ``run`` returns the failing rows."""

    name: str
    layer: str
    run: Callable[[], DataFrame]


def quality_report(checks: list[Check], store: str | None = None, parallelism: int = 4) -> DataFrame:
    """Run checks and grade them: ``pass`` at 0 failures, else ``warn`` (staging) or ``fail`` (mart).

    With ``store``, each check's failing rows are written to ``<store>/<check name>`` first, with
    up to ``parallelism`` checks running as concurrent Spark jobs, and the counts are read back
    from those files, so no check runs twice.
    """
    from concurrent.futures import ThreadPoolExecutor

    frames = {chk.name: chk.run() for chk in checks}
    spark = next(iter(frames.values())).sparkSession
    if store:
        def save(name: str) -> None:
            frames[name].write.mode("overwrite").parquet(f"{store}/{name}")

        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            list(pool.map(save, frames))
        frames = {name: spark.read.parquet(f"{store}/{name}") for name in frames}
    parts = []
    for chk in checks:
        rows = frames[chk.name]
        failed = rows.agg(F.count(F.lit(1)).alias("failures"))
        status = F.when(F.col("failures") == 0, "pass").otherwise("warn" if chk.layer == "staging" else "fail")
        parts.append(failed.select(F.lit(chk.name).alias("check_name"), F.lit(chk.layer).alias("layer"),
                                   "failures", status.alias("status")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class QualityError(RuntimeError):
    """Raised when a mart-level check fails and the run must stop."""


def enforce(report: DataFrame) -> DataFrame:
    """Raise :class:`QualityError` when any check has status ``fail``; return the report otherwise."""
    failed = [r["check_name"] for r in report.where(F.col("status") == "fail").select("check_name").collect()]
    if failed:
        raise QualityError(f"mart checks failed: {', '.join(failed)}")
    return report
