"""Publishing rows as JSON messages to a topic (a Kafka cluster or a folder standing in for one)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def product_messages_frame(products: DataFrame, month: str, topic: str) -> DataFrame:
    """One message per row: every column under its own name plus ``snapshot_month``, NULLs kept.

    ``value`` is the JSON text, ``key`` is NULL (messages are spread over partitions by the
    broker), and ``id`` is kept beside the message for tracing.
    """
    body = products.withColumn("snapshot_month", F.lit(month))
    value = F.to_json(F.struct(*[F.col(c) for c in body.columns]), JSON_OPTIONS)
    return body.select("id", F.lit(None).cast("binary").alias("key"), value.alias("value"),
                       F.lit(topic).alias("topic"))


@dataclass
class KafkaTopic:
    """A Kafka topic to publish to; sends wait for all in-sync replicas and retry three times."""

    bootstrap_servers: str
    topic: str
    retries: int = 3


def publish(messages: DataFrame, sink) -> None:
    """Send ``key``/``value`` messages; the job fails if any message is not acknowledged.

    ``sink`` is a :class:`KafkaTopic`, or a folder path that stands in for a topic (one Parquet
    dataset of messages, written atomically by the job commit). A Kafka write is one Spark job:
    each task flushes its producer and fails on any unacknowledged send, so a lost message fails
    the job rather than vanishing.
    """
    payload = messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("string").alias("value"))
    if isinstance(sink, KafkaTopic):
        (payload.write.format("kafka")
         .option("kafka.bootstrap.servers", sink.bootstrap_servers)
         .option("topic", sink.topic)
         .option("kafka.acks", "all")
         .option("kafka.retries", str(sink.retries))
         .option("kafka.enable.idempotence", "true")
         .save())
    else:
        messages.write.mode("append").parquet(sink)


def publish_json(df: DataFrame, sink, month: str, topic: str = "products") -> None:
    """Publish each row as one month-tagged JSON message (see :func:`product_messages_frame`)."""
    publish(product_messages_frame(df, month, topic), sink)
