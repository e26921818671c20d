"""Gold dimensions of the product star and the service-desk star."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskstar.functions.columns import date_parts, price_segment, round_half_up, slug

PRODUCT_ATTRS = ["product_id", "product_name", "price_usd", "category", "description", "image_url"]


def latest_row_order() -> list[F.Column]:
    """Order choosing one row of a product's latest month: highest price, then smallest text values."""
    return [
        F.col("snapshot_month").desc_nulls_last(),
        F.col("price_usd").desc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
        F.col("category").asc_nulls_last(),
        F.col("description").asc_nulls_last(),
        F.col("image_url").asc_nulls_last(),
    ]


def _as_of(as_of) -> F.Column:
    return F.lit(as_of).cast("timestamp")


def dim_product_versions(stg: DataFrame, as_of) -> DataFrame:
    """Literal product dimension: one row per distinct attribute combination across snapshots.

    A price change gives the product a second row; ``last_seen_month`` is the newest month of each
    combination. The aggregate combines map-side, so repeated snapshot rows cost one partial row.
    """
    return (
        stg.groupBy(*PRODUCT_ATTRS)
        .agg(F.max("snapshot_month").alias("last_seen_month"))
        .select(*PRODUCT_ATTRS, price_segment("price_usd").alias("price_segment"),
                "last_seen_month", _as_of(as_of).alias("updated_at"))
    )


def latest_product_rows(stg: DataFrame) -> DataFrame:
    """One staged row per product: a row of its greatest month, by :func:`latest_row_order`.

    The window is partitioned by product, and a product has one row per snapshot month (plus
    repeats), so no partition grows with the ticket volume.
    """
    w = Window.partitionBy("product_id").orderBy(*latest_row_order())
    return stg.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dim_product(stg: DataFrame, as_of) -> DataFrame:
    """Type-1 product dimension: one row per product with the attributes of its latest snapshot."""
    return latest_product_rows(stg).select(
        *PRODUCT_ATTRS,
        price_segment("price_usd").alias("price_segment"),
        F.col("snapshot_month").alias("last_seen_month"),
        _as_of(as_of).alias("updated_at"),
    )


def dim_category(stg: DataFrame, as_of) -> DataFrame:
    """Category dimension: surrogate id by name order, slug, product-row count and mean price.

    Rows are aggregated first (map-side combine, one row per category), and only that small
    result goes through the single-partition numbering window.
    """
    per_category = (
        stg.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("total_products"), F.avg("price_usd").alias("_avg"))
    )
    w = Window.orderBy(F.col("category").asc())
    return per_category.select(
        F.row_number().over(w).cast("int").alias("category_id"),
        F.col("category").alias("category_name"),
        slug("category").alias("category_slug"),
        "total_products",
        round_half_up("_avg", 2).alias("avg_price_usd"),
        _as_of(as_of).alias("updated_at"),
    )


def dim_category_keys(stg: DataFrame) -> DataFrame:
    """Distinct non-NULL categories numbered from 1 in name order, with their slugs."""
    cats = stg.where(F.col("category").isNotNull()).select("category").distinct()
    w = Window.orderBy("category")
    return cats.select(F.row_number().over(w).cast("int").alias("category_id"),
                       F.col("category").alias("category_name"), slug("category").alias("category_slug"))


def dim_product_basic(products: DataFrame, as_of) -> DataFrame:
    """Minimal product dimension: distinct id, title and lower-cased category (no trimming)."""
    return (
        products.where(F.col("id").isNotNull())
        .select(F.col("id").cast("int").alias("product_id"), F.col("title").alias("product_name"),
                F.lower("category").alias("category"))
        .distinct()
        .withColumn("loaded_at", _as_of(as_of))
    )


def product_price_history(stg: DataFrame) -> DataFrame:
    """Type-2 product history: one row per run of unchanged name, category and price.

    Each product is first reduced to one row per month with the type-1 tie rule; a version starts
    at the first month and whenever an attribute differs from the previous month's (NULL equals
    NULL). ``valid_to`` is the month the next version starts. Windows are per product and hold one
    row per month, so they stay small however many tickets exist.
    """
    w_month = Window.partitionBy("product_id", "snapshot_month").orderBy(*latest_row_order()[1:])
    monthly = (stg.withColumn("_rn", F.row_number().over(w_month)).where(F.col("_rn") == 1)
               .select("product_id", "snapshot_month", "product_name", "category", "price_usd"))
    w = Window.partitionBy("product_id").orderBy(F.col("snapshot_month").asc_nulls_first())
    changed = F.lit(False)
    for c in ("product_name", "category", "price_usd"):
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = (monthly.withColumn("_start", (F.row_number().over(w) == 1) | changed)
              .where(F.col("_start")))
    return starts.select(
        "product_id", "product_name", "category", "price_usd",
        F.col("snapshot_month").alias("valid_from"),
        F.lead("snapshot_month").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def dim_customers(silver: DataFrame) -> DataFrame:
    """Distinct customer id, name, email, age and gender over rows with a customer."""
    return (silver.where(F.col("customer_id").isNotNull())
            .select("customer_id", "customer_name", "customer_email", "customer_age", "gender").distinct())


def dim_agents(silver: DataFrame) -> DataFrame:
    """Distinct agent, team and role over rows with an agent."""
    return silver.where(F.col("agent").isNotNull()).select("agent", "agent_team", "agent_role").distinct()


def dim_purchased_products(service: DataFrame) -> DataFrame:
    """Distinct product id, name and purchase date as named on tickets (not unique per product)."""
    return (service.where(F.col("product_id").isNotNull())
            .select("product_id", "product_name", "purchase_date").distinct())


def dim_date(service: DataFrame, grain: str = "day") -> DataFrame:
    """Calendar days on which a ticket was created or resolved, with calendar parts.

    ``grain="timestamp"`` keeps the distinct full timestamps instead of days. The distinct runs
    as a partial aggregate, so each task ships at most one row per day.
    """
    to_key = F.to_date if grain == "day" else (lambda c: F.col(c))
    created = service.select(to_key("created_at").alias("full_date"))
    resolved = service.select(to_key("resolved_at").alias("full_date"))
    days = created.union(resolved).where(F.col("full_date").isNotNull()).distinct()
    return days.select("full_date", *date_parts("full_date"))


def dim_users(stg_users_df: DataFrame, salt: str) -> DataFrame:
    """User dimension with the email replaced by a salted SHA-256; no clear email remains."""
    from deskstar.functions.privacy import salted_sha256

    return stg_users_df.select("user_id", salted_sha256("email", salt).alias("hashed_email"),
                               "country", "customer_tier")
