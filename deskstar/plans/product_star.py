"""The product star: staged products and tickets, product and category dimensions, the ticket
fact, and the dashboard and quality reports built on it.

``*_SQL`` constants state the same results in DuckDB SQL over the raw tables; they serve as
independent checks of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskstar.operators import dimensions as dims
from deskstar.operators import facts, metrics, staging
from deskstar.session import DEFAULT_AS_OF, run_dir
from deskstar.sources.tables import Tables


class ProductStar:
    """Lazily built product-star models over one folder of tables, sharing one ``as_of``.

    Models already built elsewhere (e.g. stored tables) can be passed by name and are used as given.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, **given: DataFrame):
        self.spark, self.root, self.as_of = spark, root, as_of
        self.tables = Tables(spark, root)
        self._given = given

    def _model(self, name: str, build) -> DataFrame:
        return self._given[name] if name in self._given else build()

    @property
    def bronze_products(self) -> DataFrame:
        return self._model("bronze_products", lambda: self.tables.product_snapshots)

    @property
    def stg_products(self) -> DataFrame:
        return self._model("stg_products", lambda: staging.stg_products(self.bronze_products, self.as_of))

    @property
    def stg_tickets(self) -> DataFrame:
        return self._model("stg_tickets", lambda: staging.stg_tickets(self.tables.ticket_export, self.as_of))

    @property
    def dim_product(self) -> DataFrame:
        return self._model("dim_product", lambda: dims.dim_product(self.stg_products, self.as_of))

    @property
    def dim_category(self) -> DataFrame:
        return self._model("dim_category", lambda: dims.dim_category(self.stg_products, self.as_of))

    @property
    def fact(self) -> DataFrame:
        return self._model("fact", lambda: facts.fact_sales_support(
            self.stg_tickets, self.dim_product, self.dim_category, self.as_of))


def stg_products_view(spark: SparkSession, root: str) -> DataFrame:
    """Silver products of the lake table."""
    return ProductStar(spark, root).stg_products


def stg_tickets_view(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Silver tickets of the export; rows whose values fail their types are written to the
    quarantine folder (with the reason) instead of being returned."""
    good, rejects = staging.stg_tickets_split(Tables(spark, root).ticket_export, DEFAULT_AS_OF)
    rejects.write.mode("overwrite").parquet(quarantine or run_dir(spark, "ticket_quarantine"))
    return good


def recovered_tickets_table(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The quarantined tickets with all their readable values, stored apart from the quarantine."""
    store = store or run_dir(spark, "recovered_tickets")
    staging.recover_tickets(Tables(spark, root).ticket_export, DEFAULT_AS_OF).write.mode("overwrite").parquet(store)
    return spark.read.parquet(store)


def stg_tickets_hashed_view(spark: SparkSession, root: str) -> DataFrame:
    """Silver tickets with product ids derived from product names (for exports without ids)."""
    return staging.stg_tickets_hashed(Tables(spark, root).ticket_export, DEFAULT_AS_OF, n=20)


def dim_product_table(spark: SparkSession, root: str) -> DataFrame:
    """Type-1 product dimension."""
    return ProductStar(spark, root).dim_product


def dim_product_versions_table(spark: SparkSession, root: str) -> DataFrame:
    """Literal product dimension: one row per distinct attribute combination."""
    star = ProductStar(spark, root)
    return dims.dim_product_versions(star.stg_products, star.as_of)


def dim_category_table(spark: SparkSession, root: str) -> DataFrame:
    """Category dimension."""
    return ProductStar(spark, root).dim_category


def dim_product_basic_table(spark: SparkSession, root: str) -> DataFrame:
    """Minimal product dimension straight from the lake rows."""
    return dims.dim_product_basic(Tables(spark, root).product_snapshots, DEFAULT_AS_OF)


def product_price_history_table(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 product history by runs of unchanged name, category and price."""
    return dims.product_price_history(ProductStar(spark, root).stg_products)


def fact_sales_support_table(spark: SparkSession, root: str) -> DataFrame:
    """Central ticket fact."""
    return ProductStar(spark, root).fact


def fact_sales_support_imputed_table(spark: SparkSession, root: str) -> DataFrame:
    """Ticket fact with real and imputed hours and an exact ``Closed`` flag."""
    star = ProductStar(spark, root)
    return facts.fact_sales_support_imputed(star.stg_tickets, star.dim_product, star.dim_category, star.as_of)


def fact_price_events_table(spark: SparkSession, root: str) -> DataFrame:
    """Price observation fact of the lake rows."""
    return facts.fact_price_events(Tables(spark, root).product_snapshots, DEFAULT_AS_OF)


def category_kpis_report(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard headline per product category: tickets, mean satisfaction, mean price."""
    return metrics.category_kpis(ProductStar(spark, root).fact)


def monthly_category_performance_report(spark: SparkSession, root: str) -> DataFrame:
    """Per ticket month and category, keeping tickets of unknown products."""
    star = ProductStar(spark, root)
    return metrics.monthly_category_performance(star.stg_tickets, star.dim_product)


def headline_kpis_report(spark: SparkSession, root: str) -> DataFrame:
    """Mean hours, mean satisfaction and SLA breaches over the staged tickets."""
    return metrics.headline_kpis(ProductStar(spark, root).stg_tickets, sla_hours=48)


def table_counts_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the basic product dimension and of the price fact, side by side."""
    t = Tables(spark, root)
    return metrics.table_counts(dim=dims.dim_product_basic(t.product_snapshots, DEFAULT_AS_OF),
                                fact=facts.fact_price_events(t.product_snapshots, DEFAULT_AS_OF))


def snapshot_counts_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows per snapshot month of the lake product table."""
    return metrics.snapshot_counts(Tables(spark, root).product_snapshots)


def distinct_categories_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw category values of the lake products and their number."""
    return metrics.distinct_values(Tables(spark, root).product_snapshots, "category")


def join_products_tickets_report(spark: SparkSession, root: str) -> DataFrame:
    """Every lake product row joined to the cleaned tickets naming it."""
    from deskstar.operators.cleaning import clean_tickets

    t = Tables(spark, root)
    tickets = clean_tickets(t.ticket_export, DEFAULT_AS_OF, columns=facts.JOINED_TICKET_COLUMNS)
    return facts.join_products_tickets(t.product_snapshots, tickets)


def ticket_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """Category and status frequencies and the mean rating of the export, in one scan."""
    from deskstar.operators.cleaning import drop_blank_rows

    return metrics.ticket_profile(drop_blank_rows(Tables(spark, root).ticket_export))


#: Statuses the support tool exports for open, closed and waiting tickets.
VALID_STATUSES = ("Open", "Closed", "Pending Customer Response")


def tickets_by_valid_status_report(spark: SparkSession, root: str) -> DataFrame:
    """Export ticket counts for the valid statuses (exact match), busiest first."""
    return metrics.tickets_by_valid_status(Tables(spark, root).ticket_export, VALID_STATUSES)


# ---------------------------------------------------------------------------------------------
# The same models in DuckDB SQL, over views named like the tables.

#: Staging, dimensions and fact of the product star as DuckDB common table expressions.
PRODUCT_STAR_CTES_SQL = r"""
WITH
stg_products AS (
  SELECT CAST(id AS INTEGER) AS product_id,
         trim(title, ' ' || chr(160)) AS product_name,
         price AS price_usd,
         lower(trim(category, ' ' || chr(160))) AS category,
         trim(description, ' ' || chr(160)) AS description,
         image AS image_url,
         snapshot_month,
         TIMESTAMP '2024-07-01 00:00:00' AS updated_at
  FROM product_snapshots
  WHERE id IS NOT NULL AND price > 0 AND NOT isnan(price)
),
t0 AS (
  SELECT nullif(trim(ticket_id, ' ' || chr(160)), '') AS ticket_id,
         nullif(trim(product_purchased, ' ' || chr(160)), '') AS product_purchased,
         nullif(trim(product_id, ' ' || chr(160)), '') AS product_id,
         nullif(trim(date_of_purchase, ' ' || chr(160)), '') AS date_of_purchase,
         nullif(trim(ticket_type, ' ' || chr(160)), '') AS ticket_type,
         nullif(trim(ticket_status, ' ' || chr(160)), '') AS ticket_status,
         nullif(trim(customer_satisfaction_rating, ' ' || chr(160)), '') AS rating,
         nullif(trim(resolution_time_hrs, ' ' || chr(160)), '') AS hours,
         nullif(trim(snapshot_month, ' ' || chr(160)), '') AS snapshot_month
  FROM ticket_export
),
stg_tickets AS (
  SELECT ticket_id,
         TRY_CAST(product_id AS INTEGER) AS product_id,
         product_purchased AS product_name_raw,
         CAST(try_strptime(date_of_purchase, '%Y-%m-%d') AS DATE) AS purchase_date,
         lower(ticket_type) AS issue_type,
         ticket_status,
         TRY_CAST(rating AS DOUBLE) AS satisfaction_score,
         TRY_CAST(hours AS DOUBLE) AS resolution_time_hrs,
         snapshot_month,
         TIMESTAMP '2024-07-01 00:00:00' AS updated_at
  FROM t0
  WHERE ticket_id IS NOT NULL
    AND (product_id IS NULL OR (regexp_full_match(product_id, '-?[0-9]+')
                                AND try_cast(product_id AS INTEGER) IS NOT NULL))
    AND (date_of_purchase IS NULL OR (regexp_full_match(date_of_purchase, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                      AND try_strptime(date_of_purchase, '%Y-%m-%d') IS NOT NULL))
    AND (rating IS NULL OR regexp_full_match(rating, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
    AND (hours IS NULL OR regexp_full_match(hours, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
),
dim_product AS (
  SELECT product_id, product_name, price_usd, category, description, image_url,
         CASE WHEN price_usd < 20 THEN 'economy' WHEN price_usd < 100 THEN 'mid-range' ELSE 'premium' END
           AS price_segment,
         snapshot_month AS last_seen_month,
         updated_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id
                                 ORDER BY snapshot_month DESC NULLS LAST, price_usd DESC NULLS LAST,
                                          product_name ASC NULLS LAST, category ASC NULLS LAST,
                                          description ASC NULLS LAST, image_url ASC NULLS LAST) AS rn
    FROM stg_products)
  WHERE rn = 1
),
dim_category AS (
  SELECT CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS category_id,
         category AS category_name,
         replace(category, ' ', '_') AS category_slug,
         count(*) AS total_products,
         CAST(round(CAST(avg(price_usd) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_price_usd,
         TIMESTAMP '2024-07-01 00:00:00' AS updated_at
  FROM stg_products WHERE category IS NOT NULL GROUP BY category
),
fact_sales_support AS (
  SELECT t.ticket_id, t.product_id, c.category_id, t.purchase_date,
         CAST(date_trunc('month', t.purchase_date) AS DATE) AS purchase_month,
         p.product_name, p.category, p.price_usd, p.price_segment, t.issue_type, t.ticket_status,
         t.satisfaction_score,
         CASE WHEN lower(t.ticket_status) = 'closed' THEN 1 ELSE 0 END AS is_resolved,
         CAST(1.0 AS DOUBLE) AS resolution_time_hrs,
         t.snapshot_month,
         TIMESTAMP '2024-07-01 00:00:00' AS updated_at
  FROM stg_tickets t
  JOIN dim_product p ON t.product_id = p.product_id
  JOIN dim_category c ON p.category = c.category_name
)
"""

STG_PRODUCTS_SQL = PRODUCT_STAR_CTES_SQL + "SELECT * FROM stg_products"
STG_TICKETS_SQL = PRODUCT_STAR_CTES_SQL + "SELECT * FROM stg_tickets"
DIM_PRODUCT_SQL = PRODUCT_STAR_CTES_SQL + "SELECT * FROM dim_product"
DIM_CATEGORY_SQL = PRODUCT_STAR_CTES_SQL + "SELECT * FROM dim_category"
FACT_SALES_SUPPORT_SQL = PRODUCT_STAR_CTES_SQL + "SELECT * FROM fact_sales_support"

CATEGORY_KPIS_SQL = PRODUCT_STAR_CTES_SQL + """
SELECT category, count(*) AS tickets,
       CAST(round(CAST(avg(satisfaction_score) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_satisfaction,
       CAST(round(CAST(avg(price_usd) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_price
FROM fact_sales_support GROUP BY category ORDER BY tickets DESC, category ASC
"""

DIM_PRODUCT_VERSIONS_SQL = PRODUCT_STAR_CTES_SQL + """
SELECT product_id, product_name, price_usd, category, description, image_url,
       CASE WHEN price_usd < 20 THEN 'economy' WHEN price_usd < 100 THEN 'mid-range' ELSE 'premium' END
         AS price_segment,
       max(snapshot_month) AS last_seen_month, TIMESTAMP '2024-07-01 00:00:00' AS updated_at
FROM stg_products GROUP BY ALL
"""

FACT_SALES_SUPPORT_IMPUTED_SQL = PRODUCT_STAR_CTES_SQL + """
SELECT t.ticket_id, t.product_id, c.category_id, t.purchase_date,
       CAST(date_trunc('month', t.purchase_date) AS DATE) AS purchase_month,
       p.product_name, p.category, p.price_usd, p.price_segment, t.issue_type, t.ticket_status,
       t.satisfaction_score,
       CASE WHEN t.ticket_status = 'Closed' THEN 1 ELSE 0 END AS is_resolved,
       t.resolution_time_hrs, t.snapshot_month, TIMESTAMP '2024-07-01 00:00:00' AS updated_at,
       coalesce(t.resolution_time_hrs, 1.0) AS resolution_time_hrs_imputed
FROM stg_tickets t
JOIN dim_product p ON t.product_id = p.product_id
JOIN dim_category c ON p.category = c.category_name
"""

MONTHLY_CATEGORY_PERFORMANCE_SQL = PRODUCT_STAR_CTES_SQL + """
SELECT t.snapshot_month, p.category, avg(t.resolution_time_hrs) AS avg_resolution_time,
       avg(t.satisfaction_score) AS avg_satisfaction, count(*) AS total_tickets
FROM stg_tickets t LEFT JOIN dim_product p ON t.product_id = p.product_id
GROUP BY t.snapshot_month, p.category
"""

HEADLINE_KPIS_SQL = PRODUCT_STAR_CTES_SQL + """
SELECT avg(resolution_time_hrs) AS avg_resolution_hrs, avg(satisfaction_score) AS avg_satisfaction,
       count(*) FILTER (WHERE resolution_time_hrs > 48) AS sla_breaches, count(*) AS n_tickets
FROM stg_tickets
"""

DIM_PRODUCT_BASIC_SQL = """
SELECT DISTINCT CAST(id AS INTEGER) AS product_id, title AS product_name, lower(category) AS category,
       TIMESTAMP '2024-07-01 00:00:00' AS loaded_at
FROM product_snapshots WHERE id IS NOT NULL
"""

FACT_PRICE_EVENTS_SQL = """
SELECT CAST(id AS INTEGER) AS product_id, price AS price_usd,
       TIMESTAMP '2024-07-01 00:00:00' AS event_time, TIMESTAMP '2024-07-01 00:00:00' AS event_date
FROM product_snapshots WHERE price > 0 AND NOT isnan(price)
"""

TABLE_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM ({DIM_PRODUCT_BASIC_SQL})) AS dim_count,
       (SELECT count(*) FROM ({FACT_PRICE_EVENTS_SQL})) AS fact_count
"""

SNAPSHOT_COUNTS_SQL = "SELECT snapshot_month, count(*) AS n FROM product_snapshots GROUP BY snapshot_month"

DISTINCT_CATEGORIES_SQL = """
SELECT category, (SELECT count(DISTINCT category) FROM product_snapshots) AS n_distinct
FROM (SELECT DISTINCT category FROM product_snapshots WHERE category IS NOT NULL)
"""

TICKET_PROFILE_SQL = r"""
WITH t AS (
  SELECT category, ticket_status,
         CASE WHEN regexp_full_match(customer_satisfaction_rating, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
              THEN TRY_CAST(trim(customer_satisfaction_rating) AS DOUBLE) END AS rating
  FROM ticket_export
  WHERE NOT (ticket_id IS NULL AND customer_name IS NULL AND customer_email IS NULL AND customer_age IS NULL
             AND customer_gender IS NULL AND product_purchased IS NULL AND product_id IS NULL AND category IS NULL
             AND price_usd IS NULL AND date_of_purchase IS NULL AND ticket_type IS NULL AND ticket_subject IS NULL
             AND ticket_description IS NULL AND ticket_status IS NULL AND resolution IS NULL
             AND resolution_time_hrs IS NULL AND customer_satisfaction_rating IS NULL AND channel IS NULL
             AND order_id IS NULL AND snapshot_month IS NULL)
)
SELECT 'category' AS dimension, category AS value, count(*) AS n_rows, CAST(NULL AS DOUBLE) AS mean_satisfaction
FROM t GROUP BY category
UNION ALL
SELECT 'status', ticket_status, count(*), NULL FROM t GROUP BY ticket_status
UNION ALL
SELECT 'overall', NULL, count(*), avg(rating) FROM t
"""

TICKETS_BY_VALID_STATUS_SQL = """
SELECT ticket_status AS status, count(*) AS total FROM ticket_export
WHERE ticket_status IN ('Open', 'Closed', 'Pending Customer Response')
GROUP BY ticket_status ORDER BY total DESC, status
"""

STG_TICKETS_HASHED_SQL = r"""
WITH t AS (
  SELECT *, regexp_replace(customer_satisfaction_rating, '^\s+|\s+$', '', 'g') AS r FROM ticket_export
  WHERE ticket_id IS NOT NULL
)
SELECT regexp_replace(ticket_id, '^\s+|\s+$', '', 'g') AS ticket_id,
       CASE WHEN product_purchased IS NOT NULL THEN CAST(1 + (CAST(('0x' || substr(md5(lower(
         regexp_replace(product_purchased, '^\s+|\s+$', '', 'g'))), 1, 8)) AS BIGINT) % 20) AS INTEGER) END AS product_id,
       regexp_replace(product_purchased, '^\s+|\s+$', '', 'g') AS product_name_raw,
       CAST(CASE WHEN regexp_full_match(regexp_replace(date_of_purchase, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(regexp_replace(date_of_purchase, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') END AS DATE) AS purchase_date,
       lower(regexp_replace(ticket_type, '^\s+|\s+$', '', 'g')) AS issue_type,
       regexp_replace(ticket_status, '^\s+|\s+$', '', 'g') AS ticket_status,
       CASE WHEN regexp_full_match(r, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(r AS DOUBLE) END AS satisfaction_score,
       CAST(NULL AS DOUBLE) AS resolution_time_hrs,
       snapshot_month,
       TIMESTAMP '2024-07-01 00:00:00' AS updated_at
FROM t
"""

PRODUCT_PRICE_HISTORY_SQL = PRODUCT_STAR_CTES_SQL + """
, monthly AS (
  SELECT * FROM (
    SELECT product_id, snapshot_month, product_name, category, price_usd,
           row_number() OVER (PARTITION BY product_id, snapshot_month
                              ORDER BY price_usd DESC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST,
                                       description ASC NULLS LAST, image_url ASC NULLS LAST) AS rn
    FROM stg_products) WHERE rn = 1
), marked AS (
  SELECT *, row_number() OVER w = 1
            OR product_name IS DISTINCT FROM lag(product_name) OVER w
            OR category IS DISTINCT FROM lag(category) OVER w
            OR price_usd IS DISTINCT FROM lag(price_usd) OVER w AS is_start
  FROM monthly WINDOW w AS (PARTITION BY product_id ORDER BY snapshot_month ASC NULLS FIRST)
), starts AS (SELECT * FROM marked WHERE is_start)
SELECT product_id, product_name, category, price_usd, snapshot_month AS valid_from,
       lead(snapshot_month) OVER (PARTITION BY product_id ORDER BY snapshot_month ASC NULLS FIRST) AS valid_to,
       lead(snapshot_month) OVER (PARTITION BY product_id ORDER BY snapshot_month ASC NULLS FIRST) IS NULL AS is_current
FROM starts
"""

RECOVERED_TICKETS_SQL = PRODUCT_STAR_CTES_SQL.rstrip().rstrip(",") + r""",
checked AS (
  SELECT *, regexp_replace(product_id, '^(-?[0-9]+)\.0+$', '\1') AS whole,
         product_id IS NULL OR regexp_full_match(product_id, '-?[0-9]+') AND try_cast(product_id AS INTEGER) IS NOT NULL AS id_ok,
         date_of_purchase IS NULL OR regexp_full_match(date_of_purchase, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(date_of_purchase, '%Y-%m-%d') IS NOT NULL AS date_ok,
         regexp_full_match(rating, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AS rating_ok,
         regexp_full_match(hours, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AS hours_ok
  FROM t0 WHERE ticket_id IS NOT NULL
)
SELECT ticket_id, CASE WHEN regexp_full_match(whole, '-?[0-9]+') THEN try_cast(whole AS INTEGER) END AS product_id,
       product_purchased AS product_name_raw,
       CASE WHEN date_ok THEN CAST(try_strptime(date_of_purchase, '%Y-%m-%d') AS DATE) END AS purchase_date,
       lower(ticket_type) AS issue_type, ticket_status,
       CASE WHEN rating_ok THEN CAST(rating AS DOUBLE) END AS satisfaction_score,
       CASE WHEN hours_ok THEN CAST(hours AS DOUBLE) END AS resolution_time_hrs,
       snapshot_month, TIMESTAMP '2024-07-01 00:00:00' AS updated_at,
       [x FOR x IN [CASE WHEN NOT id_ok THEN 'product_id' END, CASE WHEN NOT date_ok THEN 'purchase_date' END,
                    CASE WHEN NOT rating_ok THEN 'satisfaction_score' END,
                    CASE WHEN NOT hours_ok THEN 'resolution_time_hrs' END] IF x IS NOT NULL] AS failed_columns
FROM checked WHERE NOT (coalesce(id_ok, true) AND coalesce(date_ok, true) AND coalesce(rating_ok, true) AND coalesce(hours_ok, true))
"""
