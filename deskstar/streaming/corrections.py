"""Price windows as published in time, and corrected by the messages that came too late for them.

Windows are kept as counts and sums of prices, so late messages are added to them without reading
again what they already count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskstar.operators.nested import window_payload
from deskstar.streaming.late import BATCH_SCHEMA, land_late_messages, read_late_messages, stored

WINDOW = ["category", "window_start", "window_end"]
SUMS_SCHEMA = "category string, window_start timestamp, window_end timestamp, products long, prices double"


def _added_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*WINDOW).agg(F.sum("products").alias("products"), F.sum("prices").alias("prices"))


def land_windows(batch: DataFrame, batch_id: int, folder: str, size: str = "1 minute", delay: str = "5 seconds") -> None:
    """Take in one batch of product messages: store the late ones, publish the windows that the watermark
    has closed, and keep the sums of those still open.

    Everything follows from the batch and from what the batch before it left open, so a replayed batch
    writes the same files again.
    """
    spark = batch.sparkSession
    land_late_messages(batch, batch_id, folder, size, delay)
    log = stored(spark, f"{folder}/batches", BATCH_SCHEMA)
    last = log.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
    closed_until = F.timestamp_micros(F.lit(log.where(F.col("batch_id") == batch_id).select(F.unix_micros("watermark")).first()[0]).cast("long"))
    closed = F.coalesce(F.col("window_end") <= closed_until, F.lit(False))

    priced = window_payload(batch).where("price is not null").withColumn("w", F.window("ts", size)).select(
        "category", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        F.lit(1).cast("long").alias("products"), F.col("price").alias("prices"))
    before = stored(spark, f"{folder}/open/{last}", SUMS_SCHEMA)
    before.where(closed).write.mode("overwrite").parquet(f"{folder}/published/batch={batch_id}")
    _added_up(before.unionByName(priced).where(~closed)).write.mode("overwrite").parquet(f"{folder}/open/{batch_id}")


def corrected_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every window with its published figures, its late messages and both together. Windows that are
    still open stand with what they have so far."""
    last = stored(spark, f"{folder}/batches", BATCH_SCHEMA).agg(F.max("batch_id")).first()[0]
    published = stored(spark, f"{folder}/published", SUMS_SCHEMA).drop("batch").unionByName(stored(spark, f"{folder}/open/{last}", SUMS_SCHEMA))
    late = read_late_messages(spark, folder).groupBy(*WINDOW).agg(F.count("*").alias("late"), F.sum("price").alias("late_prices"))
    both = published.join(late, WINDOW, "full").na.fill(0, ["products", "prices", "late", "late_prices"])
    total = F.col("products") + F.col("late")
    return both.select(
        *WINDOW, F.col("products").alias("published_products"), F.try_divide("prices", "products").alias("published_avg_price"),
        F.col("late").alias("late_products"), total.alias("total_products"), ((F.col("prices") + F.col("late_prices")) / total).alias("avg_price"))
