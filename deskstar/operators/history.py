"""What was known of a ticket's customer and product when it was created."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskstar.session import materialize


def running_totals(events: DataFrame, group: str, order: list[str], sums: list[str], latest: list[str]) -> DataFrame:
    """Replace the columns ``sums`` by their running sums and ``latest`` by their running maxima, within
    each group in the given order, the row itself included.

    A window would put a whole group into one task. Here rows are range-partitioned by group and order,
    so a large group spreads over many tasks, and each task totals its own part. Only the group that goes
    on from one partition into the next needs the totals before it: the driver gets one row for each
    partition. Rows that are equal in ``order`` should not depend on each other.
    """
    keys = [group, *order]
    stored = materialize(events.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()), "running_totals")
    totals = [*[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in latest]]
    runs = stored.groupBy("_part", F.col(group).alias("_group")).agg(*totals)
    ends = runs.groupBy("_part").agg(F.min("_group").alias("first"), F.max(F.struct("_group", *sums, *latest)).alias("last")).collect()

    carried, before = [], None
    for part, first, last in sorted(ends, key=lambda r: r["_part"]):
        total = last.asDict()
        if before and before["_group"] == first:
            carried.append((part, *[before[c] for c in ("_group", *sums, *latest)]))
            if last["_group"] == first:
                total |= {c: before[c] + last[c] for c in sums}
                total |= {c: max((x for x in (before[c], last[c]) if x is not None), default=None) for c in latest}
        before = total
    kinds = {f.name: f.dataType.simpleString() for f in stored.schema}
    schema = f"_part int, _group {kinds[group]}, " + ", ".join(f"_{c} {'long' if c in sums else kinds[c]}" for c in (*sums, *latest))
    handed = events.sparkSession.createDataFrame(carried, schema)

    run = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here = stored.withColumns({**{c: F.sum(c).over(run) for c in sums}, **{c: F.max(c).over(run) for c in latest}})
    joined = here.join(F.broadcast(handed.withColumnRenamed("_part", "_p")), (F.col("_part") == F.col("_p")) & (F.col(group) == F.col("_group")), "left")
    return joined.withColumns({**{c: F.col(c) + F.coalesce(f"_{c}", F.lit(0)) for c in sums},
                               **{c: F.greatest(c, f"_{c}") for c in latest}}).select(*events.columns)


def _sweep(tickets: DataFrame, late_days: int) -> DataFrame:
    """Everything that happens to the customer or product of a ticket, as changes of their counts.

    Of events at one time, what ended by then comes first (phase 0), then the new tickets look at the
    counts (phase 1), and only then do they count themselves (phase 2).
    """
    created, resolved = F.col("created_at"), F.col("resolved_at")
    at_once = resolved <= created

    def event(kind: str, at: Column, phase, n: int = 0, n_open: int = 0, last: Column | None = None) -> Column:
        subject = F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id"))
        return F.struct(subject.alias("subject"), at.alias("at"), F.lit(phase).alias("phase") if isinstance(phase, int) else phase.alias("phase"),
                        "ticket_id", F.lit(n).cast("long").alias("n"), F.lit(n_open).cast("long").alias("n_open"),
                        (last if last is not None else F.lit(None).cast("timestamp")).alias("last"))

    events = F.array(
        event("customer", created, 1), event("customer", created, 2, 1, 1, created),
        event("customer", F.greatest(created, resolved), F.when(at_once, 2).otherwise(0), 0, -1),
        event("product", created, 1), event("product", created, 2, 1),
        event("product", created + F.expr(f"INTERVAL {late_days * 24} HOURS"), 2, -1))
    rows = tickets.select(F.explode(F.filter(events, lambda e: e["subject"]["id"].isNotNull())).alias("e"), resolved.alias("resolved")).select("e.*", "resolved")
    # A ticket that was never resolved stays open.
    return rows.where(~((F.col("n_open") < 0) & F.col("resolved").isNull())).drop("resolved")


def ticket_history_at_creation(service: DataFrame, days: int = 30, late_hours: int = 48) -> DataFrame:
    """One row per ticket with the history of its customer and product up to its creation, and whether
    it took more than ``late_hours`` to resolve.

    All versions of a ticket make one ticket: its first creation, last resolution and smallest customer
    and product. Tickets without a creation time are left out. The history is a single sweep over all
    creations and resolutions in order of time, so its cost does not depend on how many tickets a
    customer or product has.
    """
    tickets = materialize(service.groupBy("ticket_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("product_id").alias("product_id"),
        F.min("created_at").alias("created_at"), F.max("resolved_at").alias("resolved_at")).where("created_at is not null"), "tickets")
    known = running_totals(_sweep(tickets, days), "subject", ["at", "phase", "ticket_id"], ["n", "n_open"], ["last"]).where("phase = 1")
    of = lambda kind, column: F.max(F.when(F.col("subject.kind") == kind, F.col(column)))
    seen = known.groupBy("ticket_id").agg(
        of("customer", "n").alias("customer_tickets"), of("customer", "n_open").alias("customer_open_tickets"),
        of("customer", "last").alias("last"), of("product", "n").alias("product_tickets"))
    hours = lambda start, end: (F.unix_micros(end) - F.unix_micros(start)) / 3_600_000_000
    return tickets.join(seen, "ticket_id", "left").select(
        "ticket_id", "customer_id", "product_id", "created_at",
        F.coalesce("customer_tickets", F.lit(0)).alias("customer_tickets"),
        F.coalesce("customer_open_tickets", F.lit(0)).alias("customer_open_tickets"),
        hours(F.col("last"), F.col("created_at")).alias("hours_since_last"),
        F.coalesce("product_tickets", F.lit(0)).alias(f"product_tickets_{days}d"),
        (hours(F.col("created_at"), F.col("resolved_at")) > late_hours).cast("int").alias("resolved_late"))
