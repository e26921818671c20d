"""Event-time tumbling windows of product prices per category, upserted into a keyed sink."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from deskstar.operators.nested import window_payload
from deskstar.session import materialize
from deskstar.sinks import jdbc
from deskstar.sinks.tables import read_store, store_parts, upsert_store

WINDOW_KEYS = ["category_hash", "window_start", "window_end"]
WINDOW_SCHEMA = "category string, window_start timestamp, window_end timestamp, total_products long, avg_price double"


def with_event_time(stream: DataFrame, col: str = "ts", delay: str = "5 seconds") -> DataFrame:
    """Watermark on the broker time: rows for windows the watermark has closed are dropped."""
    return stream.withWatermark(col, delay)


def category_price_windows(messages: DataFrame, size: str = "1 minute", delay: str = "5 seconds") -> DataFrame:
    """Per category and tumbling window on broker time: message count and mean price.

    Works on a stream (append mode emits each window once the watermark passes its end) or on a
    batch (every window at once). Messages without a usable price are left out of the counts
    inside the aggregate rather than filtered before it, so every message still advances event
    time (a filter would be pushed below the watermark); windows holding no priced message are
    not emitted.
    """
    rows = with_event_time(window_payload(messages), "ts", delay)
    priced = F.col("price").isNotNull()
    return (rows.groupBy("category", F.window("ts", size).alias("w"))
            .agg(F.count_if(priced).alias("total_products"), F.avg("price").alias("avg_price"))
            .where(F.col("total_products") > 0)
            .select("category", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "total_products", "avg_price"))


def create_window_table(spark: SparkSession, url: str, table: str) -> None:
    """The keyed sink table of window results (idempotent to call once per database)."""
    jdbc.execute(spark, url, [
        f"CREATE TABLE {table} (category_hash VARCHAR(64) NOT NULL, category CLOB, window_start TIMESTAMP NOT NULL, "
        "window_end TIMESTAMP NOT NULL, total_products BIGINT, avg_price DOUBLE, "
        "PRIMARY KEY (category_hash, window_start, window_end))"])


def upsert_windows(url: str | None, table: str):
    """A ``foreachBatch`` function merging each batch of closed windows into ``table``.

    Without a database ``url``, ``table`` is the folder of a keyed store, with a part for each day: a batch
    rewrites only the days of its windows. A replayed micro-batch merges the same keys to the same values,
    so restarts are idempotent.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if url is None:
            day = F.expr("string(unix_seconds(window_start) div 86400)")
            upsert_store(materialize(batch, "closed_windows"), ["category", "window_start", "window_end"], table, part=day)
            return
        keyed = batch.select(F.sha2("category", 256).alias("category_hash"), "category", "window_start", "window_end",
                             "total_products", "avg_price")
        jdbc.merge_upsert(keyed, url, table, WINDOW_KEYS, batch_size=100, long_text=("category",))

    return write


def run_checkpointed(stream: DataFrame, write_batch, checkpoint: str, interval: str | None = "10 seconds",
                     once: bool = False, output_mode: str = "append") -> StreamingQuery:
    """Start ``stream`` into a ``foreachBatch`` sink with a checkpoint.

    ``interval`` is the trigger period (offsets and state are checkpointed every batch); ``once``
    drains what is available now and stops, and a later start resumes after the last batch.
    """
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


@dataclass
class ProgressLog(StreamingQueryListener):
    """Collects the per-batch progress of one query: input rows, rows dropped by the watermark."""

    query_name: str
    rows: list = field(default_factory=list)

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        p = event.progress
        if p.name != self.query_name:
            return
        dropped = sum(op.numRowsDroppedByWatermark for op in p.stateOperators)
        wm = p.eventTime.get("watermark") if p.eventTime else None
        self.rows.append((p.batchId, p.numInputRows, dropped, wm))

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spilling to local disk, checkpointed to the shared
    folder) unless the session already chose a provider: window state then grows with the number
    of open windows without pressure on executor heaps."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def price_windows_job(spark: SparkSession, messages: DataFrame, url: str | None, table: str, checkpoint: str,
                      once: bool = True, create: bool = True, query_name: str = "product_price_windows",
                      size: str = "1 minute", delay: str = "5 seconds",
                      state_partitions: int | None = None) -> tuple[StreamingQuery, ProgressLog]:
    """Window the product topic stream and upsert closed windows into ``table`` (see :func:`upsert_windows`); checkpointed.

    Returns the query and a progress log whose rows count the messages the watermark dropped.
    With ``once`` the query drains what is available and stops; otherwise it keeps running with a
    10-second trigger (offsets and state are checkpointed on every batch). ``state_partitions``
    fixes the number of state partitions when the checkpoint is first created (default: the
    cluster's default parallelism); a restart keeps the number recorded in the checkpoint.
    """
    if create and url is not None:
        create_window_table(spark, url, table)
    use_rocksdb_state(spark)
    log = ProgressLog(query_name)
    spark.streams.addListener(log)
    stream = category_price_windows(messages, size, delay)
    query = (stream.writeStream.queryName(query_name).outputMode("append")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(upsert_windows(url, table)))
    parts = state_partitions or spark.sparkContext.defaultParallelism
    trigger = {"processingTime": "10 seconds"} if not once else {"processingTime": "0 seconds"}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        # The query copies the session settings when it starts.
        running = query.trigger(**trigger).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    if not once:
        return running, log
    # A bounded drain: run back to back until the source is exhausted, including the batch without
    # new data that emits the windows closed by the last watermark advance, then stop.
    running.processAllAvailable()
    running.stop()
    return running, log


def read_windows(spark: SparkSession, url: str | None, table: str) -> DataFrame:
    """The keyed sink's contents in the window result schema."""
    if url is None:
        return read_store(spark, table) if store_parts(spark, table) else spark.createDataFrame([], WINDOW_SCHEMA)
    t = jdbc.read_table(spark, url, table)
    return t.select(F.col("CATEGORY").cast("string").alias("category"),
                    F.col("WINDOW_START").cast("timestamp").alias("window_start"),
                    F.col("WINDOW_END").cast("timestamp").alias("window_end"),
                    F.col("TOTAL_PRODUCTS").cast("long").alias("total_products"),
                    F.col("AVG_PRICE").cast("double").alias("avg_price"))


def jdbc_upsert(stream: DataFrame, url: str, table: str, keys: list[str], checkpoint: str,
                interval: str = "10 seconds", batch_size: int = 100) -> StreamingQuery:
    """Continuously upsert a stream's rows into a database table keyed by ``keys``.

    Each micro-batch is loaded into a staging table and merged in one database statement, so a
    replayed batch after a restart rewrites the same rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        jdbc.merge_upsert(batch, url, table, keys, batch_size=batch_size)

    return run_checkpointed(stream, write, checkpoint, interval=interval)
