"""The ticket fact kept up to date with the catalogue: only what a new catalogue month changes is rebuilt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskstar.functions.columns import date_bucket
from deskstar.operators import dimensions as dims
from deskstar.operators import facts, staging
from deskstar.plans.product_star import PRODUCT_STAR_CTES_SQL
from deskstar.session import DEFAULT_AS_OF, materialize, run_dir
from deskstar.sinks.tables import read_store, replace_parts, store_parts
from deskstar.sources.tables import Tables

#: What the fact takes from a product and its category.
FACT_ATTRS = ["product_name", "category", "price_usd", "price_segment", "category_id"]


def _part(month: Column) -> Column:
    """The name of the stored part that holds a purchase month."""
    return F.coalesce(month.cast("string"), F.lit("none"))


def _star(products: DataFrame, as_of) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Product and category dimension, and per product what the fact takes from them."""
    stg = staging.stg_products(products, as_of)
    product, category = materialize(dims.dim_product(stg, as_of), "dim_product"), materialize(dims.dim_category(stg, as_of), "dim_category")
    joined = product.where("category is not null").join(category, product["category"] == category["category_name"])
    return product, category, joined.select("product_id", F.struct(*FACT_ATTRS).alias("attrs"))


def refresh_fact(products: DataFrame, tickets: DataFrame, month: str, store: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Add catalogue month ``month`` to the star and bring the fact in ``store`` up to date.

    ``products`` are lake rows up to and including the month, ``tickets`` silver tickets. Products are
    compared in what the fact takes from them before and after, and only the purchase months with tickets
    of changed products are rebuilt; an empty store is first filled with the fact as it was before.
    Returns per purchase month the rows before and after, removed and added, and whether it was rebuilt.
    The tickets are counted per month and product first, so the comparison does not grow with them.
    """
    tickets = materialize(tickets, "stg_tickets")
    earlier = products.where(F.col("snapshot_month").isNull() | (F.col("snapshot_month") < month))
    old_product, old_category, old = _star(earlier, as_of)
    product, category, new = _star(products, as_of)
    by_month = date_bucket("purchase_date", "month")
    if not store_parts(tickets.sparkSession, store):
        parts = [r[0] for r in tickets.select(_part(by_month)).distinct().collect()]
        replace_parts(facts.fact_sales_support(tickets, old_product, old_category, as_of), _part(F.col("purchase_month")), parts, store, "ticket_id")

    both = old.withColumnRenamed("attrs", "old").join(new.withColumnRenamed("attrs", "new"), "product_id", "full")
    changed, was, stays = ~F.col("old").eqNullSafe(F.col("new")), F.col("old").isNotNull(), F.col("new").isNotNull()
    counts = tickets.where("product_id is not null").groupBy(by_month.alias("purchase_month"), "product_id").agg(F.count("*").alias("n"))
    total = lambda when: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0))
    report = materialize(counts.join(both, "product_id").groupBy("purchase_month").agg(
        total(was).alias("rows_before"), total(stays).alias("rows_after"),
        total(was & changed).alias("rows_removed"), total(stays & changed).alias("rows_added"))
        .withColumn("rebuilt", (F.col("rows_removed") > 0) | (F.col("rows_added") > 0)), "refresh_report")

    parts = [r[0] for r in report.where("rebuilt").select(_part(F.col("purchase_month"))).collect()]
    if parts:
        affected = tickets.where(_part(by_month).isin(parts))
        replace_parts(facts.fact_sales_support(affected, product, category, as_of), _part(F.col("purchase_month")), parts, store, "ticket_id")
    return report


def catalogue_load_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The effect of the newest catalogue month on the ticket fact, which is stored by purchase month."""
    t = Tables(spark, root)
    newest = t.product_snapshots.agg(F.max("snapshot_month")).first()[0]
    return refresh_fact(t.product_snapshots, staging.stg_tickets(t.ticket_export, DEFAULT_AS_OF), newest, store or run_dir(spark, "ticket_fact"))


def _fact_sql(products: str) -> str:
    star = PRODUCT_STAR_CTES_SQL.rstrip().rstrip(",").replace("FROM product_snapshots", f"FROM {products}")
    columns = """t.ticket_id, t.product_id, c.category_id, t.purchase_date, CAST(date_trunc('month', t.purchase_date) AS DATE) AS purchase_month,
       p.product_name, p.category, p.price_usd, p.price_segment, t.issue_type, t.ticket_status, t.satisfaction_score, t.snapshot_month"""
    return f"{star} SELECT {columns} FROM stg_tickets t JOIN dim_product p USING (product_id) JOIN dim_category c ON c.category_name = p.category"


CATALOGUE_LOAD_REFRESH_SQL = f"""
WITH earlier AS (SELECT * FROM product_snapshots WHERE snapshot_month IS NULL
                 OR snapshot_month < (SELECT max(snapshot_month) FROM product_snapshots)),
old_fact AS ({_fact_sql("earlier")}), new_fact AS ({_fact_sql("product_snapshots")}),
removed AS (SELECT * FROM old_fact EXCEPT ALL SELECT * FROM new_fact),
added AS (SELECT * FROM new_fact EXCEPT ALL SELECT * FROM old_fact),
counted AS (
  SELECT purchase_month, 1 AS b, 0 AS a, 0 AS r, 0 AS d FROM old_fact UNION ALL SELECT purchase_month, 0, 1, 0, 0 FROM new_fact
  UNION ALL SELECT purchase_month, 0, 0, 1, 0 FROM removed UNION ALL SELECT purchase_month, 0, 0, 0, 1 FROM added
)
SELECT purchase_month, sum(b) AS rows_before, sum(a) AS rows_after, sum(r) AS rows_removed, sum(d) AS rows_added,
       sum(r) + sum(d) > 0 AS rebuilt
FROM counted GROUP BY purchase_month
"""
