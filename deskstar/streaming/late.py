"""Product messages that arrive too late for their price window, stored one by one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskstar.operators.nested import window_payload
from deskstar.session import path_exists
from deskstar.streaming.landing import MESSAGE_KEYS

LATE_SCHEMA = ("topic string, partition int, offset long, timestamp timestamp, category string, price double, "
               "window_start timestamp, window_end timestamp, batch_id long")
BATCH_SCHEMA = "batch_id long, input_rows long, latest long, watermark timestamp"


def stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a folder holds; nothing if it doesn't exist yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.range(0).select(F.from_json(F.lit("{}"), schema).alias("r")).select("r.*")


def read_late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every late message stored under ``folder``, with its window and the batch that brought it."""
    return stored(spark, f"{folder}/messages", LATE_SCHEMA)


def late_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: messages read, those stored as late, and the watermark in force."""
    late = read_late_messages(spark, folder).groupBy("batch_id").agg(F.count("*").alias("n"))
    return (stored(spark, f"{folder}/batches", BATCH_SCHEMA).join(late, "batch_id", "left")
            .select("batch_id", "input_rows", F.coalesce("n", F.lit(0)).alias("dropped_rows"), "watermark"))


def land_late_messages(batch: DataFrame, batch_id: int, folder: str, size: str = "1 minute", delay: str = "5 seconds") -> None:
    """Store the priced messages of one batch whose window the watermark had closed before.

    The watermark is the latest broker time of all earlier batches less ``delay``. It is kept with
    the results, so a replayed batch finds the same messages late and stores only those missing.
    """
    spark = batch.sparkSession
    latest, again = stored(spark, f"{folder}/batches", BATCH_SCHEMA).agg(
        F.max(F.when(F.col("batch_id") < batch_id, F.col("latest"))), F.count_if(F.col("batch_id") == batch_id)).first()
    watermark = F.timestamp_micros(F.lit(latest).cast("long")) - F.expr(f"INTERVAL {delay}")
    number = F.lit(batch_id).cast("long").alias("batch_id")
    if latest is not None:
        late = (window_payload(batch).where("price is not null").withColumn("w", F.window("ts", size))
                .where(F.col("w.end") <= watermark).dropDuplicates(MESSAGE_KEYS))
        if path_exists(spark, f"{folder}/messages/batch_id={batch_id}"):
            known = read_late_messages(spark, folder).where(F.col("batch_id") == batch_id).select(*MESSAGE_KEYS)
            late = late.join(known, MESSAGE_KEYS, "left_anti")
        (late.select(*MESSAGE_KEYS, F.col("ts").alias("timestamp"), "category", "price", F.col("w.start").alias("window_start"),
                     F.col("w.end").alias("window_end"), number)
         .write.mode("append").partitionBy("batch_id").parquet(f"{folder}/messages"))
    if not again:
        (batch.agg(F.count("*").alias("input_rows"), F.max(F.unix_micros("timestamp")).alias("latest"))
         .select(number, "input_rows", "latest", watermark.alias("watermark"))
         .write.mode("append").parquet(f"{folder}/batches"))


def drain_messages(messages: DataFrame, land: Callable[..., None], folder: str, checkpoint: str, size: str = "1 minute",
                   delay: str = "5 seconds") -> None:
    """Drain a stream of product messages, hand each batch to ``land`` with ``folder``, and stop; a later
    run goes on from ``checkpoint``."""
    query = (messages.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(lambda batch, batch_id: land(batch, batch_id, folder, size, delay))
             .trigger(availableNow=True).start())
    query.awaitTermination()
