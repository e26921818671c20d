"""The product catalogue compared over time, between its sources, and with demand for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskstar.operators.dimensions import PRODUCT_ATTRS, latest_row_order

#: Attributes whose changes are reported, in this order.
COMPARED = [c for c in ("product_name", "price_usd", "category", "description", "image_url") if c in PRODUCT_ATTRS]


def snapshot_changes(stg: DataFrame) -> DataFrame:
    """Products that were added, removed or changed from each monthly snapshot to the next one present.

    Staged rows without a month are left out, and a product's repeated rows of a month count as the one
    that the product dimension would take. Every row meets its own past and future by product and month
    alone, so no product's whole history is gathered.
    """
    one = F.row_number().over(Window.partitionBy("product_id", "snapshot_month").orderBy(*latest_row_order()))
    rows = (stg.where("snapshot_month is not null").withColumn("_rn", one).where("_rn = 1")
            .select("product_id", "snapshot_month", F.struct(*COMPARED).alias("attrs")))
    in_order = Window.orderBy("snapshot_month")
    months = stg.where("snapshot_month is not null").select("snapshot_month").distinct().select(
        "snapshot_month", F.lag("snapshot_month").over(in_order).alias("before"), F.lead("snapshot_month").over(in_order).alias("after"))
    dated = rows.join(months, "snapshot_month")
    no_attrs = F.lit(None).cast(rows.schema["attrs"].dataType)
    sides = F.array(
        F.struct(F.col("before").alias("previous_month"), F.col("snapshot_month").alias("month"), no_attrs.alias("old"), F.col("attrs").alias("new")),
        F.struct(F.col("snapshot_month").alias("previous_month"), F.col("after").alias("month"), F.col("attrs").alias("old"), no_attrs.alias("new")))
    pairs = (dated.select("product_id", F.inline(sides)).where("previous_month is not null and month is not null")
             .groupBy("product_id", "previous_month", "month").agg(F.max("old").alias("old"), F.max("new").alias("new")))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in COMPARED]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (pairs.select("product_id", "previous_month", "month", change.alias("change"),
                         F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
            .where((F.col("change") != "changed") | (F.size("changed_columns") > 0)))


def reconcile_catalogue(lake: DataFrame, messages: DataFrame, api: DataFrame) -> DataFrame:
    """Which of the lake, the topic and the API hold each product, at what price, and whether they agree.

    ``lake`` has ``id, price, snapshot_month``, ``messages`` decoded messages with their place in the
    topic, ``api`` ``id, price``. A source's latest entry counts; entries without an id or a price above
    zero do not, nor do messages whose id was missing. One aggregation matches all three sources.
    """
    def entries(df: DataFrame, name: str, order: list[str]) -> DataFrame:
        valid = F.col("id").isNotNull() & (F.col("price") > 0) & ~F.isnan("price")
        return df.where(valid).select(F.col("id").cast("long").alias("product_id"), F.struct(*order, "price").alias(name))

    sources = {"lake": (lake, ["snapshot_month"]), "api": (api, []),
               "topic": (messages.where("id != 0"), ["timestamp", "topic", "partition", "offset"])}
    rows = None
    for name, (df, order) in sources.items():
        found = entries(df, name, order)
        rows = found if rows is None else rows.unionByName(found, allowMissingColumns=True)
    prices = [f"{name}_price" for name in ("lake", "topic", "api")]
    latest = rows.groupBy("product_id").agg(*[F.max(name).alias(name) for name in sources])
    held = latest.select("product_id", *[F.col(f"{p.removesuffix('_price')}.price").alias(p) for p in prices])
    return held.select("*", sum(F.col(p).isNotNull().cast("int") for p in prices).alias("n_sources"),
                       (F.least(*prices) == F.greatest(*prices)).alias("prices_agree"))


def stock_shortfalls(products: DataFrame, carts: DataFrame, service: DataFrame, closed: tuple[str, ...] = ("Closed", "Resolved")) -> DataFrame:
    """Per catalogue product the units in stock and in carts, how many are missing, and the support
    tickets about it that none of their versions calls ``closed``.

    Items and tickets are added up per product before they meet the catalogue, so a product that most
    of them name reaches the join as one row.
    """
    demand = (carts.select(F.explode("products").alias("item")).where("item.id is not null")
              .groupBy(F.col("item.id").alias("id")).agg(F.sum(F.col("item.quantity").cast("long")).alias("cart_quantity")))
    done = F.coalesce(F.col("status").isin(*closed), F.lit(False))
    per_ticket = (service.groupBy("ticket_id", "product_id").agg(F.max(done).alias("done"))
                  .groupBy("ticket_id").agg(F.max("done").alias("done"), F.collect_set("product_id").alias("ids")))
    waiting = per_ticket.where("not done").select(F.explode("ids").alias("id")).groupBy("id").agg(F.count("*").alias("open_tickets"))
    quantity = F.coalesce("cart_quantity", F.lit(0))
    return products.join(demand, "id", "left").join(waiting, "id", "left").select(
        F.col("id").alias("product_id"), "title", "category", "stock", quantity.alias("cart_quantity"),
        F.when(F.col("stock").isNotNull(), F.greatest(quantity - F.col("stock"), F.lit(0))).alias("shortfall"),
        F.coalesce("open_tickets", F.lit(0)).alias("open_tickets"))
