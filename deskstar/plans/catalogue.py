"""Reports on the product catalogue: its changes, its sources and its stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskstar.operators import catalogue
from deskstar.operators.nested import decode_products
from deskstar.plans.api_feeds import DECODE_PRODUCT_MESSAGES_SQL
from deskstar.plans.product_star import PRODUCT_STAR_CTES_SQL, ProductStar
from deskstar.session import DEFAULT_AS_OF
from deskstar.sources.tables import Tables


def product_snapshot_changes_report(spark: SparkSession, root: str) -> DataFrame:
    """Products added, removed and changed from each monthly snapshot to the next."""
    return catalogue.snapshot_changes(ProductStar(spark, root).stg_products)


def catalogue_reconciliation_report(spark: SparkSession, root: str) -> DataFrame:
    """Which sources hold each product, and whether their prices agree."""
    t = Tables(spark, root)
    return catalogue.reconcile_catalogue(t.product_snapshots, decode_products(t.product_messages, DEFAULT_AS_OF), t.api_products)


def stock_shortfalls_report(spark: SparkSession, root: str) -> DataFrame:
    """Stock of each product against carts and open support tickets."""
    t = Tables(spark, root)
    return catalogue.stock_shortfalls(t.api_products, t.api_carts, t.service_tickets)


PRODUCT_SNAPSHOT_CHANGES_SQL = PRODUCT_STAR_CTES_SQL.rstrip().rstrip(",") + r""",
one AS (
  SELECT * FROM stg_products WHERE snapshot_month IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, snapshot_month ORDER BY price_usd DESC NULLS LAST,
    product_name ASC NULLS LAST, category ASC NULLS LAST, description ASC NULLS LAST, image_url ASC NULLS LAST) = 1
), months AS (
  SELECT m AS previous_month, lead(m) OVER (ORDER BY m) AS month FROM (SELECT DISTINCT snapshot_month AS m FROM one)
), ids AS (SELECT DISTINCT product_id FROM one),
compared AS (
  SELECT i.product_id, previous_month, month,
         CASE WHEN o.product_id IS NULL THEN 'added' WHEN n.product_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
         CASE WHEN o.product_id IS NULL OR n.product_id IS NULL THEN CAST([] AS VARCHAR[]) ELSE [x FOR x IN [
           CASE WHEN o.product_name IS DISTINCT FROM n.product_name THEN 'product_name' END,
           CASE WHEN o.price_usd IS DISTINCT FROM n.price_usd THEN 'price_usd' END,
           CASE WHEN o.category IS DISTINCT FROM n.category THEN 'category' END,
           CASE WHEN o.description IS DISTINCT FROM n.description THEN 'description' END,
           CASE WHEN o.image_url IS DISTINCT FROM n.image_url THEN 'image_url' END] IF x IS NOT NULL] END AS changed_columns
  FROM ids i CROSS JOIN months m
  LEFT JOIN one o ON o.product_id = i.product_id AND o.snapshot_month = previous_month
  LEFT JOIN one n ON n.product_id = i.product_id AND n.snapshot_month = month
  WHERE month IS NOT NULL AND (o.product_id IS NOT NULL OR n.product_id IS NOT NULL)
)
SELECT * FROM compared WHERE change <> 'changed' OR len(changed_columns) > 0
"""

CATALOGUE_RECONCILIATION_SQL = f"""
WITH lake AS (
  SELECT id, price FROM product_snapshots WHERE id IS NOT NULL AND price > 0 AND NOT isnan(price)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_month DESC NULLS LAST, price DESC) = 1
), topic AS (
  SELECT id, price FROM ({DECODE_PRODUCT_MESSAGES_SQL}) WHERE id <> 0 AND price > 0
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) = 1
), api AS (SELECT DISTINCT id, price FROM api_products WHERE price > 0 AND NOT isnan(price)),
ids AS (SELECT id FROM lake UNION SELECT id FROM topic UNION SELECT id FROM api)
SELECT id AS product_id, l.price AS lake_price, t.price AS topic_price, a.price AS api_price,
       CAST((l.price IS NOT NULL)::INT + (t.price IS NOT NULL)::INT + (a.price IS NOT NULL)::INT AS INTEGER) AS n_sources,
       len(list_distinct([x FOR x IN [l.price, t.price, a.price] IF x IS NOT NULL])) = 1 AS prices_agree
FROM ids LEFT JOIN lake l USING (id) LEFT JOIN topic t USING (id) LEFT JOIN api a USING (id)
"""

STOCK_SHORTFALLS_SQL = """
WITH items AS (SELECT unnest(products) AS i FROM api_carts),
carts AS (SELECT i.id AS id, sum(i.quantity) AS n FROM items GROUP BY 1),
waiting AS (
  SELECT product_id AS id, count(DISTINCT ticket_id) AS n FROM service_tickets
  WHERE ticket_id NOT IN (SELECT ticket_id FROM service_tickets WHERE status IN ('Closed', 'Resolved')) GROUP BY 1
)
SELECT id AS product_id, title, category, stock, CAST(coalesce(c.n, 0) AS BIGINT) AS cart_quantity,
       CAST(CASE WHEN stock IS NOT NULL THEN greatest(coalesce(c.n, 0) - stock, 0) END AS BIGINT) AS shortfall,
       coalesce(w.n, 0) AS open_tickets
FROM api_products LEFT JOIN carts c USING (id) LEFT JOIN waiting w USING (id)
"""
