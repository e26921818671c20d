"""Sampling reports: weighted product draws and a synthetic load-test ticket table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskstar.operators import sampling
from deskstar.plans.product_star import ProductStar

#: Seed of the registered sampling reports.
SEED = 42


def _draw_count(star: ProductStar) -> int:
    """As many draws as the ticket export has rows, so the load test matches the real volume."""
    return star.tables.ticket_export.count()


def weighted_product_sample_report(spark: SparkSession, root: str) -> DataFrame:
    """Products drawn with replacement, weighted by 1 / price^0.3, one draw per export row."""
    star = ProductStar(spark, root)
    prods = star.dim_product.select("product_id", "product_name", "price_usd", "category")
    drawn = sampling.weighted_sample(spark, prods, "product_id", sampling.price_weight(F.col("price_usd")),
                                     _draw_count(star), SEED)
    return drawn.select("draw", "product_id", "product_name", "price_usd", "category")


def synthesize_tickets_report(spark: SparkSession, root: str) -> DataFrame:
    """A synthetic ticket table, one ticket per export row, drawn from the product dimension."""
    star = ProductStar(spark, root)
    return sampling.synthesize_tickets(spark, star.dim_product, _draw_count(star), SEED, star.as_of)
