"""Data-quality checks of the product star and the quality report that grades them.

Each check returns its failing rows; an empty result passes. Staging checks warn, mart checks
fail the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskstar.functions.columns import is_valid_email
from deskstar.operators import dimensions as dims
from deskstar.operators import facts, metrics, quality
from deskstar.plans.product_star import PRODUCT_STAR_CTES_SQL, ProductStar
from deskstar.schemas import LAKE_PRODUCT_REQUIRED, LAKE_PRODUCT_SCHEMA
from deskstar.session import DEFAULT_AS_OF, materialize, run_dir
from deskstar.sources.tables import Tables

#: Ticket statuses the fact accepts, compared exactly.
ACCEPTED_STATUSES = ("Open", "Pending", "Closed", "Resolved", "Escalated")

#: The shop's product categories, as the category dimension names them.
SHOP_CATEGORIES = (
    "audio gear", "garden tools", "kids' toys", "kitchen & dining", "office supplies", "outdoor sports",
    "pet care", "skin care", "smart home", "travel bags", "video games", "wall art",
)

#: Product count the catalogue is expected to hold (the flat store catalogue has 20 products).
EXPECTED_PRODUCTS = 20

#: Satisfaction bounds: scores 1 to 5; the mean should lie in [1.5, 4.9].
RATING_LO, RATING_HI = 1, 5
MEAN_LO, MEAN_HI = 1.5, 4.9


def accepted_status_rows(star: ProductStar) -> DataFrame:
    return quality.check_accepted_values(star.fact, "ticket_status", ACCEPTED_STATUSES)


def duplicate_ticket_rows(star: ProductStar) -> DataFrame:
    return quality.check_unique(star.stg_tickets, "ticket_id", skip_null=True)


def duplicate_product_snapshot_rows(star: ProductStar) -> DataFrame:
    return quality.check_unique(star.stg_products, ["product_id", "snapshot_month"])


def satisfaction_range_rows(star: ProductStar) -> DataFrame:
    return quality.check_range(star.stg_tickets, "satisfaction_score", RATING_LO, RATING_HI)


def positive_price_rows(star: ProductStar) -> DataFrame:
    return quality.check_positive(star.bronze_products, "price")


def ticket_product_rows(star: ProductStar) -> DataFrame:
    rows = quality.check_relationship(star.stg_tickets, "product_id", star.dim_product, "product_id")
    return rows.select("ticket_id", "product_id")


def not_null_rows(star: ProductStar) -> DataFrame:
    return quality.check_not_null(star.dim_product, ["product_id", "product_name", "category", "price_usd"],
                                  "product_id")


def orphan_rows(star: ProductStar) -> DataFrame:
    return quality.check_orphans(star.fact, star.dim_product, star.dim_category)


def future_date_rows(star: ProductStar) -> DataFrame:
    return quality.check_no_future_dates(star.fact, "purchase_date", star.as_of)


def satisfaction_mean_rows(star: ProductStar) -> DataFrame:
    return quality.check_mean_between(star.fact, "satisfaction_score", MEAN_LO, MEAN_HI)


def product_star_checks(star: ProductStar) -> list[quality.Check]:
    """The staging and mart checks of the product star, in report order."""
    return [
        quality.Check("duplicate_ticket_ids", "staging", lambda: duplicate_ticket_rows(star)),
        quality.Check("satisfaction_range_check", "staging", lambda: satisfaction_range_rows(star)),
        quality.Check("positive_price_check", "staging", lambda: positive_price_rows(star)),
        quality.Check("ticket_product_relationship", "staging", lambda: ticket_product_rows(star)),
        quality.Check("duplicate_product_snapshots", "staging", lambda: duplicate_product_snapshot_rows(star)),
        quality.Check("not_null_checks", "mart", lambda: not_null_rows(star)),
        quality.Check("accepted_status_check", "mart", lambda: accepted_status_rows(star)),
        quality.Check("orphan_fact_rows", "mart", lambda: orphan_rows(star)),
        quality.Check("future_dates_check", "mart", lambda: future_date_rows(star)),
        quality.Check("satisfaction_mean_check", "mart", lambda: satisfaction_mean_rows(star)),
    ]


def accepted_status_check(spark: SparkSession, root: str) -> DataFrame:
    """Fact statuses outside the accepted list."""
    return accepted_status_rows(ProductStar(spark, root))


def duplicate_ticket_ids_check(spark: SparkSession, root: str) -> DataFrame:
    """Staged ticket ids occurring more than once."""
    return duplicate_ticket_rows(ProductStar(spark, root))


def duplicate_product_snapshots_check(spark: SparkSession, root: str) -> DataFrame:
    """Repeated (product, snapshot month) pairs in staged products."""
    return duplicate_product_snapshot_rows(ProductStar(spark, root))


def satisfaction_range_check(spark: SparkSession, root: str) -> DataFrame:
    """Staged satisfaction scores that are NULL or outside 1 to 5."""
    return satisfaction_range_rows(ProductStar(spark, root))


def positive_price_check(spark: SparkSession, root: str) -> DataFrame:
    """Lake prices that are NULL, NaN, zero or negative."""
    return positive_price_rows(ProductStar(spark, root))


def ticket_product_relationship_check(spark: SparkSession, root: str) -> DataFrame:
    """Staged tickets naming a product the dimension lacks."""
    return ticket_product_rows(ProductStar(spark, root))


def not_null_checks(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension rows with a NULL in a required column."""
    return not_null_rows(ProductStar(spark, root))


def orphan_fact_rows_check(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows missing their product or category dimension row."""
    return orphan_rows(ProductStar(spark, root))


def future_dates_check(spark: SparkSession, root: str) -> DataFrame:
    """Fact tickets purchased after the run date."""
    return future_date_rows(ProductStar(spark, root))


def satisfaction_mean_check(spark: SparkSession, root: str) -> DataFrame:
    """One row when the fact's mean satisfaction leaves [1.5, 4.9]."""
    return satisfaction_mean_rows(ProductStar(spark, root))


def categories_present_check(spark: SparkSession, root: str) -> DataFrame:
    """Shop categories absent from the category dimension."""
    return quality.check_members_present(ProductStar(spark, root).dim_category, "category_name", SHOP_CATEGORIES)


def row_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension size against the expected catalogue size."""
    return quality.check_row_count(ProductStar(spark, root).dim_product, EXPECTED_PRODUCTS)


def orphan_fact_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Price-fact rows with no basic product dimension row (NULL keys count)."""
    lake = Tables(spark, root).product_snapshots
    return quality.count_orphans(facts.fact_price_events(lake, DEFAULT_AS_OF),
                                 dims.dim_product_basic(lake, DEFAULT_AS_OF), "product_id")


def email_validity_check(spark: SparkSession, root: str) -> DataFrame:
    """Each API user email flagged well-formed or not."""
    users = Tables(spark, root).api_users
    return users.select("id", "email", is_valid_email("email").alias("is_valid"))


def business_rule_checks(spark: SparkSession, root: str) -> DataFrame:
    """Negative customer ROI and categories averaging over 48 resolution hours."""
    star = ProductStar(spark, root)
    perf = metrics.customer_performance(star.tables.service_tickets)
    monthly = metrics.monthly_category_performance(star.stg_tickets, star.dim_product)
    roi = quality.check_rule(perf, F.col("roi_ratio") < 0, "negative_roi",
                             F.col("customer_id").cast("string"), F.col("roi_ratio"))
    subject = F.concat(F.col("snapshot_month"), F.lit(" "), F.coalesce(F.col("category"), F.lit("")))
    slow = quality.check_rule(monthly, F.col("avg_resolution_time") > 48, "slow_resolution",
                              subject, F.col("avg_resolution_time"))
    return roi.unionByName(slow)


#: A date and time with an offset from UTC.
ISO_WITH_OFFSET = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"


def freshness_check(spark: SparkSession, root: str) -> DataFrame:
    """Age of the newest load of the lake table and of the product topic."""
    t = Tables(spark, root)
    lake = t.product_snapshots.select(F.when(F.col("ingested_at").rlike(ISO_WITH_OFFSET), F.try_to_timestamp("ingested_at")).alias("loaded"))
    topic = t.product_messages.select(F.col("timestamp").alias("loaded"))
    return quality.check_freshness(spark, {"product_snapshots": lake, "product_messages": topic},
                                   DEFAULT_AS_OF, warn_hours=12, error_hours=24)


def contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Lake products against the declared lake contract."""
    return quality.check_contract(Tables(spark, root).product_snapshots, LAKE_PRODUCT_SCHEMA, LAKE_PRODUCT_REQUIRED)


class ContractViolation(RuntimeError):
    """Raised instead of writing a frame that breaks its contract."""


def write_under_contract(df: DataFrame, path: str, schema=LAKE_PRODUCT_SCHEMA,
                         required=LAKE_PRODUCT_REQUIRED, partition_by: str | None = "snapshot_month") -> None:
    """Write ``df`` only when it meets the contract; otherwise raise and write nothing."""
    violations = quality.check_contract(df, schema, required).collect()
    if violations:
        raise ContractViolation("; ".join(f"{r['kind']} {r['column_name']}" for r in violations))
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def materialized_star(star: ProductStar) -> ProductStar:
    """The same star with staging, dimensions and fact each computed once and stored.

    Every quality check reads one of these models; without this each check would rebuild them.
    The bronze table is read as it is.
    """
    models = {name: materialize(getattr(star, name), name)
              for name in ("stg_products", "stg_tickets", "dim_product", "dim_category")}
    models["bronze_products"] = star.bronze_products
    staged = ProductStar(star.spark, star.root, star.as_of, **models)
    return ProductStar(star.spark, star.root, star.as_of, fact=materialize(staged.fact, "fact"), **models)


def quality_report_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                       store: str | None = None, fail_on_mart: bool = True) -> DataFrame:
    """Run every product-star check, store each one's failing rows and grade them by layer.

    The report is read back from storage. Unless ``fail_on_mart`` is off, a failing mart check raises
    :class:`deskstar.operators.quality.QualityError` after the failing rows are stored.
    """
    store = store or run_dir(spark, "quality_report")
    star = materialized_star(ProductStar(spark, root, as_of))
    report = quality.quality_report(product_star_checks(star), store=f"{store}/failures")
    report.write.mode("overwrite").parquet(f"{store}/report")
    out = spark.read.parquet(f"{store}/report")
    return quality.enforce(out) if fail_on_mart else out


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The graded quality report of the product star, with failing rows stored."""
    return quality_report_job(spark, root, fail_on_mart=False)


# ---------------------------------------------------------------------------------------------
# DuckDB statements of the same checks.

ACCEPTED_STATUS_CHECK_SQL = PRODUCT_STAR_CTES_SQL + """
SELECT ticket_status, count(*) AS n_rows FROM fact_sales_support
WHERE ticket_status IS NOT NULL AND ticket_status NOT IN ('Open', 'Pending', 'Closed', 'Resolved', 'Escalated')
GROUP BY ticket_status
"""
DUPLICATE_TICKET_IDS_SQL = PRODUCT_STAR_CTES_SQL + """
SELECT ticket_id, count(*) AS n_rows FROM stg_tickets GROUP BY ticket_id HAVING count(*) > 1
"""
DUPLICATE_PRODUCT_SNAPSHOTS_SQL = PRODUCT_STAR_CTES_SQL + """
SELECT product_id, snapshot_month, count(*) AS n_rows FROM stg_products
GROUP BY product_id, snapshot_month HAVING count(*) > 1
"""
SATISFACTION_RANGE_SQL = PRODUCT_STAR_CTES_SQL + """
SELECT satisfaction_score AS failing_value, count(*) AS n_rows FROM stg_tickets
WHERE satisfaction_score IS NULL OR satisfaction_score NOT BETWEEN 1 AND 5 GROUP BY 1
"""
POSITIVE_PRICE_SQL = """
SELECT price AS failing_value, count(*) AS n_rows FROM product_snapshots
WHERE price IS NULL OR isnan(price) OR price <= 0 GROUP BY 1
"""
TICKET_PRODUCT_RELATIONSHIP_SQL = PRODUCT_STAR_CTES_SQL + """
SELECT ticket_id, product_id FROM stg_tickets t
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = t.product_id)
"""
NOT_NULL_CHECKS_SQL = PRODUCT_STAR_CTES_SQL + """
SELECT 'product_id' AS column_name, product_id FROM dim_product WHERE product_id IS NULL
UNION ALL SELECT 'product_name', product_id FROM dim_product WHERE product_name IS NULL
UNION ALL SELECT 'category', product_id FROM dim_product WHERE category IS NULL
UNION ALL SELECT 'price_usd', product_id FROM dim_product WHERE price_usd IS NULL
"""
ORPHAN_FACT_ROWS_SQL = PRODUCT_STAR_CTES_SQL + """
SELECT f.ticket_id, f.product_id, f.category_id, f.snapshot_month,
       CASE WHEN p.product_id IS NULL THEN 'missing dim_product' ELSE 'missing dim_category' END AS orphan_reason
FROM fact_sales_support f
LEFT JOIN (SELECT DISTINCT product_id FROM dim_product) p ON f.product_id = p.product_id
LEFT JOIN (SELECT DISTINCT category_id FROM dim_category) c ON f.category_id = c.category_id
WHERE p.product_id IS NULL OR c.category_id IS NULL
"""
FUTURE_DATES_SQL = PRODUCT_STAR_CTES_SQL + """
SELECT ticket_id, purchase_date, DATE '2024-07-01' AS today, 'purchase_date is in the future' AS reason
FROM fact_sales_support WHERE purchase_date > DATE '2024-07-01'
"""
SATISFACTION_MEAN_SQL = PRODUCT_STAR_CTES_SQL + """
SELECT CAST(round(CAST(m AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_score,
       'avg satisfaction out of expected range [1.5, 4.9]' AS reason
FROM (SELECT avg(satisfaction_score) AS m FROM fact_sales_support) WHERE m < 1.5 OR m > 4.9
"""
CATEGORIES_PRESENT_SQL = PRODUCT_STAR_CTES_SQL + """
SELECT e.missing_category FROM (VALUES ('audio gear'), ('garden tools'), ('kids'' toys'), ('kitchen & dining'),
  ('office supplies'), ('outdoor sports'), ('pet care'), ('skin care'), ('smart home'), ('travel bags'),
  ('video games'), ('wall art')) AS e(missing_category)
WHERE e.missing_category NOT IN (SELECT category_name FROM dim_category)
"""
ROW_COUNT_SQL = PRODUCT_STAR_CTES_SQL + """
SELECT count(*) AS actual_count, CAST(20 AS BIGINT) AS expected_count FROM dim_product HAVING count(*) != 20
"""
ORPHAN_FACT_COUNT_SQL = """
SELECT count(*) AS orphan_facts FROM product_snapshots f
WHERE f.price > 0 AND NOT isnan(f.price)
  AND (f.id IS NULL OR CAST(f.id AS INTEGER) NOT IN (SELECT CAST(id AS INTEGER) FROM product_snapshots WHERE id IS NOT NULL))
"""
EMAIL_VALIDITY_SQL = r"""
SELECT id, email, regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') AS is_valid
FROM api_users
"""
BUSINESS_RULE_CHECKS_SQL = PRODUCT_STAR_CTES_SQL + """
, perf AS (
  SELECT customer_id, sum(revenue_generated) / nullif(sum(cost_of_acquisition), 0) AS roi_ratio
  FROM service_tickets GROUP BY customer_id
), monthly AS (
  SELECT t.snapshot_month, p.category, avg(t.resolution_time_hrs) AS avg_resolution_time
  FROM stg_tickets t LEFT JOIN dim_product p ON t.product_id = p.product_id GROUP BY 1, 2
)
SELECT 'negative_roi' AS rule, CAST(customer_id AS VARCHAR) AS subject, roi_ratio AS value FROM perf WHERE roi_ratio < 0
UNION ALL
SELECT 'slow_resolution', snapshot_month || ' ' || coalesce(category, ''), avg_resolution_time
FROM monthly WHERE avg_resolution_time > 48
"""
FRESHNESS_SQL = """
WITH loads AS (
  SELECT 'product_snapshots' AS table_name,
         max(try_strptime(ingested_at, '%Y-%m-%dT%H:%M:%S%z'))::TIMESTAMP AS newest_load FROM product_snapshots
  UNION ALL
  SELECT 'product_messages', max(timestamp)::TIMESTAMP FROM product_messages
)
SELECT table_name, newest_load,
       (epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(newest_load)) / 3600000000.0 AS age_hours,
       CASE WHEN newest_load IS NULL OR (epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(newest_load)) / 3600000000.0 > 24 THEN 'error'
            WHEN (epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(newest_load)) / 3600000000.0 > 12 THEN 'warn'
            ELSE 'pass' END AS status
FROM loads
"""

CONTRACT_CHECK_SQL = """
SELECT 'null_violation' AS kind, column_name, n_rows FROM (
  SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS n_rows FROM product_snapshots
  UNION ALL
  SELECT 'snapshot_month', count(*) FILTER (WHERE snapshot_month IS NULL) FROM product_snapshots
) WHERE n_rows > 0
"""

_REPORT_CHECKS = [
    ("duplicate_ticket_ids", "staging", DUPLICATE_TICKET_IDS_SQL),
    ("satisfaction_range_check", "staging", SATISFACTION_RANGE_SQL),
    ("positive_price_check", "staging", POSITIVE_PRICE_SQL),
    ("ticket_product_relationship", "staging", TICKET_PRODUCT_RELATIONSHIP_SQL),
    ("duplicate_product_snapshots", "staging", DUPLICATE_PRODUCT_SNAPSHOTS_SQL),
    ("not_null_checks", "mart", NOT_NULL_CHECKS_SQL),
    ("accepted_status_check", "mart", ACCEPTED_STATUS_CHECK_SQL),
    ("orphan_fact_rows", "mart", ORPHAN_FACT_ROWS_SQL),
    ("future_dates_check", "mart", FUTURE_DATES_SQL),
    ("satisfaction_mean_check", "mart", SATISFACTION_MEAN_SQL),
]

QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, '{layer}' AS layer, failures, "
    f"CASE WHEN failures = 0 THEN 'pass' ELSE '{'warn' if layer == 'staging' else 'fail'}' END AS status "
    f"FROM (SELECT count(*) AS failures FROM ({sql}))"
    for name, layer, sql in _REPORT_CHECKS)
