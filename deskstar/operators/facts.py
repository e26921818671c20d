"""Gold facts: the product-star ticket fact, price events and the service-desk ticket facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskstar.functions.columns import date_bucket, duration, flag

FACT_COLUMNS = [
    "ticket_id", "product_id", "category_id", "purchase_date", "purchase_month", "product_name",
    "category", "price_usd", "price_segment", "issue_type", "ticket_status", "satisfaction_score",
    "is_resolved", "resolution_time_hrs", "snapshot_month", "updated_at",
]


def _as_of(as_of) -> F.Column:
    return F.lit(as_of).cast("timestamp")


def _ticket_product_category(tickets: DataFrame, dim_prod: DataFrame, dim_cat: DataFrame) -> DataFrame:
    """Inner joins ticket -> product -> category.

    The ticket side is the large, skewed one (a single product may hold a large share of tickets).
    The plan is left to adaptive execution: a dimension measured below the broadcast threshold at
    run time is broadcast (no shuffle of tickets at all), otherwise the sort-merge join has its
    skewed partitions split. The category dimension holds one row per category.
    """
    t = tickets.where(F.col("product_id").isNotNull()).alias("t")
    p = dim_prod.select("product_id", "product_name", "category", "price_usd", "price_segment").alias("p")
    c = dim_cat.select("category_id", "category_name").alias("c")
    # NULL keys match nothing; left in, they would all be shuffled to one task.
    p = p.where(F.col("p.category").isNotNull())
    return t.join(p, F.col("t.product_id") == F.col("p.product_id"), "inner").join(
        c, F.col("p.category") == F.col("c.category_name"), "inner")


def _fact_columns(is_resolved: F.Column, hours: F.Column, as_of) -> list[F.Column]:
    return [
        F.col("t.ticket_id").alias("ticket_id"),
        F.col("t.product_id").alias("product_id"),
        F.col("c.category_id").alias("category_id"),
        F.col("t.purchase_date").alias("purchase_date"),
        date_bucket("t.purchase_date", "month").alias("purchase_month"),
        F.col("p.product_name").alias("product_name"),
        F.col("p.category").alias("category"),
        F.col("p.price_usd").alias("price_usd"),
        F.col("p.price_segment").alias("price_segment"),
        F.col("t.issue_type").alias("issue_type"),
        F.col("t.ticket_status").alias("ticket_status"),
        F.col("t.satisfaction_score").alias("satisfaction_score"),
        is_resolved.alias("is_resolved"),
        hours.alias("resolution_time_hrs"),
        F.col("t.snapshot_month").alias("snapshot_month"),
        _as_of(as_of).alias("updated_at"),
    ]


def fact_sales_support(tickets: DataFrame, dim_prod: DataFrame, dim_cat: DataFrame, as_of,
                       resolved_statuses: tuple[str, ...] = ("closed",)) -> DataFrame:
    """Central ticket fact: one row per staged ticket whose product and category exist.

    ``is_resolved`` is 1 when the lower-cased status is in ``resolved_statuses``; the hours column
    is the constant 1.0 of the published model (see :func:`fact_sales_support_imputed` for real hours).
    """
    j = _ticket_product_category(tickets, dim_prod, dim_cat)
    resolved = flag(F.lower("t.ticket_status").isin(*resolved_statuses))
    return j.select(*_fact_columns(resolved, F.lit(1.0), as_of))


def fact_sales_support_imputed(tickets: DataFrame, dim_prod: DataFrame, dim_cat: DataFrame, as_of) -> DataFrame:
    """Ticket fact keeping the real hours, with imputed hours (NULL -> 1.0) and an exact ``Closed`` flag."""
    j = _ticket_product_category(tickets, dim_prod, dim_cat)
    resolved = flag(F.col("t.ticket_status") == "Closed")
    return j.select(*_fact_columns(resolved, F.col("t.resolution_time_hrs"), as_of),
                    F.coalesce(F.col("t.resolution_time_hrs"), F.lit(1.0)).alias("resolution_time_hrs_imputed"))


#: Ticket columns that :func:`join_products_tickets` reads.
JOINED_TICKET_COLUMNS = ["ticket_id", "product_id", "category", "snapshot_month", "ticket_status"]


def join_products_tickets(products: DataFrame, tickets: DataFrame) -> DataFrame:
    """Every lake product row joined to the cleaned tickets naming it (no dedup on either side).

    Ticket product ids are text; only an optional sign and digits match. Clashing names take
    ``_x`` (ticket side) and ``_y`` (product side).
    """
    pid = F.when(F.col("product_id").rlike(r"^[+-]?[0-9]+\z"), F.col("product_id").try_cast("long"))
    t = tickets.select("ticket_id", pid.alias("product_id"), F.col("category").alias("category_x"),
                       F.col("snapshot_month").alias("snapshot_month_x"), "ticket_status")
    p = products.select(F.col("id"), "title", "price", F.col("category").alias("category_y"),
                        F.col("snapshot_month").alias("snapshot_month_y"))
    t, p = t.where(F.col("product_id").isNotNull()), p.where(F.col("id").isNotNull())
    return t.join(p, t.product_id == p.id, "inner").select(
        "ticket_id", "product_id", "title", "price", "category_x", "category_y",
        "snapshot_month_x", "snapshot_month_y", "ticket_status")


def fact_price_events(products: DataFrame, as_of) -> DataFrame:
    """One price observation per lake row with a positive price; NULL ids kept, no dedup."""
    price = F.col("price")
    ts = _as_of(as_of)
    return products.where((price > 0) & ~F.isnan(price)).select(
        F.col("id").cast("int").alias("product_id"), price.alias("price_usd"),
        ts.alias("event_time"), F.date_trunc("day", ts).alias("event_date"))


def service_silver(service: DataFrame) -> DataFrame:
    """Service tickets without exact repeated rows; later versions of a ticket are kept."""
    return service.distinct()


def fact_tickets(silver: DataFrame) -> DataFrame:
    """Ticket-grain service fact; ``agent`` becomes ``agent_id``."""
    return silver.select(
        "ticket_id", "customer_id", F.col("agent").alias("agent_id"), "product_id", "created_at",
        "resolved_at", "first_response_time", "time_to_resolution", "customer_satisfaction_rating",
        "status", "priority")


def fct_ticket_times(service: DataFrame) -> DataFrame:
    """Per ticket version: whole minutes to close and to first interaction (toward zero)."""
    return service.select(
        "ticket_id", "user_id", "created_at", "closed_at", "status",
        duration("created_at", "closed_at", "minute", "whole").alias("ttr_minutes"),
        duration("created_at", "first_interaction_at", "minute", "whole").alias("frt_minutes"))


def latest_ticket_versions(service: DataFrame) -> DataFrame:
    """One row per ticket id: the version with a close time, else a resolve time, latest first.

    A ticket id has a handful of versions, so the per-ticket window stays small.
    """
    order = [
        F.col("closed_at").isNotNull().desc(),
        F.coalesce("closed_at", "resolved_at").desc_nulls_last(),
        F.col("created_at").desc_nulls_last(),
    ]
    # Remaining columns break full ties deterministically (exact repeats are one version).
    rest = [F.col(c).asc_nulls_last() for c in service.columns if c != "ticket_id"]
    w = Window.partitionBy("ticket_id").orderBy(*order, *rest)
    return service.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def fct_ticket_metrics(service: DataFrame, customers: DataFrame) -> DataFrame:
    """Ticket metrics with the customer's lifetime value, one row per ticket id.

    Rows first inner-join the accounts on ``customer_id`` (NULL or unknown customers drop out; the
    account table is unique per customer), then the winning version of each ticket is kept.
    ``resolution_time_sec`` counts whole seconds from creation to close.
    """
    acc = customers.select("customer_id", "customer_lifetime_value")
    known = service.where(F.col("customer_id").isNotNull()).join(acc, "customer_id", "inner")
    return latest_ticket_versions(known).select(
        "ticket_id", "customer_id", "status",
        duration("created_at", "closed_at", "second", "whole").alias("resolution_time_sec"),
        flag(F.col("total_interactions") > 3).alias("is_complex_issue"),
        "customer_lifetime_value")
