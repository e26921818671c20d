"""Alerts for service tickets that are not resolved in time, raised while the tickets stream in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskstar.session import materialize
from deskstar.sinks.tables import read_store, store_parts, upsert_store

ALERT_SCHEMA = "ticket_id string, agent_team string, created_at timestamp, due_at timestamp, resolved_at timestamp, state string"


def ticket_times(tickets: DataFrame) -> DataFrame:
    """What a stream of ticket versions has told of each ticket so far, for output mode ``update``.

    A ticket was created at the earliest and resolved at the latest time that its versions name, in
    whatever order they come. Versions without a ticket id are left out. The state is one small row for
    each ticket.
    """
    return (tickets.where("ticket_id is not null").groupBy("ticket_id")
            .agg(F.min("agent_team").alias("agent_team"), F.min("created_at").alias("created_at"), F.max("resolved_at").alias("resolved_at")))


def with_clock(stream: DataFrame) -> DataFrame:
    """The same stream, but with something new at every trigger, so that alerts also come due after a
    restart and while no messages come."""
    ticks = stream.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).option("numPartitions", 1).load()
    return stream.unionByName(ticks.where("value < 0").select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in stream.schema]))


def alert_states(tickets: DataFrame, now: dt.datetime, hours: int) -> DataFrame:
    """The alert of each ticket at the time ``now`` (``ALERT_SCHEMA``): ``open`` if it was not resolved within
    ``hours``, ``cleared`` once it is, ``waiting`` while it has time left, and ``withdrawn`` if it needs none."""
    late = F.col("resolved_at").isNull() | (F.col("resolved_at") > F.col("due_at"))
    state = (F.when(F.col("due_at").isNull() | ~late, "withdrawn").when(F.col("due_at") >= F.lit(now), "waiting")
             .when(F.col("resolved_at").isNull(), "open").otherwise("cleared"))
    due = tickets.withColumn("due_at", F.col("created_at") + F.make_dt_interval(hours=F.lit(hours)))
    return due.select("ticket_id", "agent_team", "created_at", "due_at", "resolved_at", state.alias("state"))


def store_alerts(store: str, as_of: str | None = None, hours: int = 48):
    """A ``foreachBatch`` function for :func:`ticket_times` that keeps one row in ``store`` for each ticket that
    has an alert or may still get one.

    Each batch updates the tickets that it names, and raises the alerts of waiting tickets whose time has
    come, without another message of theirs. The clock stands still at ``as_of`` (UTC) if that is given. A
    batch that is replayed after a failure stores the same tickets again.
    """
    end = None if as_of is None else dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc)

    def write(tickets: DataFrame, batch_id: int) -> None:
        spark, now = tickets.sparkSession, dt.datetime.now(dt.timezone.utc)
        now = now if end is None else min(now, end)
        changes = alert_states(tickets, now, hours)
        if not store_parts(spark, store):
            changes = changes.where("state != 'withdrawn'")
        else:
            stored, news = read_store(spark, store), materialize(changes, "ticket_news")
            known = stored.select("ticket_id", F.lit(True).alias("known"))
            waited = stored.where("state = 'waiting'").where(F.col("due_at") < F.lit(now)).join(news, "ticket_id", "left_anti")
            changes = (news.join(known, "ticket_id", "left").where("known or state != 'withdrawn'").drop("known")
                       .unionByName(alert_states(waited, now, hours)))
        upsert_store(materialize(changes, "alert_changes"), "ticket_id", store)

    return write


def read_alerts(spark: SparkSession, store: str) -> DataFrame:
    """The alerts that stand, open and cleared."""
    if not store_parts(spark, store):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return read_store(spark, store).where("state in ('open', 'cleared')")
