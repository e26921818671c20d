"""Dashboard and business KPIs over the ticket facts, plus summaries and profiles.

Every aggregate here combines map-side before the shuffle (sums, counts and means; mergeable
sketches for approximate distincts and quantiles; exact distinct counts, which Spark splits into
two aggregation phases), so a hot product, customer or agent costs one partial row per task, not
a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskstar.functions.columns import date_bucket, duration, round_half_up, safe_ratio

#: Statuses that count as resolved in the service-desk KPIs (exact case).
RESOLVED_STATUSES = ("Closed", "Resolved")


def category_kpis(fact: DataFrame) -> DataFrame:
    """Per category: tickets, mean satisfaction and mean product price (2 places), busiest first."""
    return (
        fact.groupBy("category")
        .agg(F.count(F.lit(1)).alias("tickets"),
             round_half_up(F.avg("satisfaction_score"), 2).alias("avg_satisfaction"),
             round_half_up(F.avg("price_usd"), 2).alias("avg_price"))
        .orderBy(F.col("tickets").desc(), F.col("category").asc())
    )


def monthly_category_performance(tickets: DataFrame, products: DataFrame) -> DataFrame:
    """Per ticket month and product category: mean hours, mean satisfaction, ticket count.

    Tickets left-join the product dimension (one row per product), so unknown products form the
    NULL category instead of vanishing. Because the dimension is unique per product, tickets are
    first reduced to sums and counts per (month, product), map-side; only that reduced table is
    joined and rolled up to categories, so a product holding a large share of tickets is one row
    per month by the time it reaches the join.
    """
    per_product = tickets.groupBy("snapshot_month", "product_id").agg(
        F.sum("resolution_time_hrs").alias("_h_sum"), F.count("resolution_time_hrs").alias("_h_n"),
        F.sum("satisfaction_score").alias("_s_sum"), F.count("satisfaction_score").alias("_s_n"),
        F.count(F.lit(1)).alias("_n"))
    p = products.select("product_id", "category")
    return (
        per_product.join(p, "product_id", "left")
        .groupBy("snapshot_month", "category")
        .agg((F.sum("_h_sum") / F.nullif(F.sum("_h_n"), F.lit(0))).alias("avg_resolution_time"),
             (F.sum("_s_sum") / F.nullif(F.sum("_s_n"), F.lit(0))).alias("avg_satisfaction"),
             F.sum("_n").alias("total_tickets"))
    )


def customer_performance(service: DataFrame) -> DataFrame:
    """Per customer: revenue over cost (NULL at zero cost), mean cost, mean NPS, mean hours crossed."""
    trt = duration("created_at", "closed_at", "hour", "boundaries")
    return service.groupBy("customer_id").agg(
        safe_ratio(F.sum("revenue_generated"), F.sum("cost_of_acquisition")).alias("roi_ratio"),
        F.avg("cost_of_acquisition").alias("avg_cac"),
        F.avg("nps_score").alias("avg_nps"),
        F.avg(trt).alias("avg_trt"),
    )


def category_roi(service: DataFrame) -> DataFrame:
    """Per ticket category: mean fractional hours to close, mean cost, mean per-ticket ROI, NPS, count."""
    hours = duration("created_at", "closed_at", "hour", "fraction")
    roi = safe_ratio(F.col("revenue_generated") - F.col("cost_of_acquisition"), "cost_of_acquisition")
    return service.groupBy("category").agg(
        F.avg(hours).alias("avg_resolution_time"),
        F.avg("cost_of_acquisition").alias("avg_cac"),
        F.avg(roi).alias("avg_roi"),
        F.avg("nps_score").alias("nps_index"),
        F.count("ticket_id").alias("total_tickets"),
    )


def count_by(df: DataFrame, key: Column | str, name: str, count_name: str = "total_tickets") -> DataFrame:
    """Rows per value of ``key`` (NULL its own group)."""
    k = F.col(key) if isinstance(key, str) else key
    return df.groupBy(k.alias(name)).agg(F.count(F.lit(1)).alias(count_name))


def tickets_by_status(tickets: DataFrame, col: str = "ticket_status") -> DataFrame:
    """Ticket count per status value as stored."""
    return count_by(tickets, col, "status", "total")


def tickets_by_valid_status(tickets: DataFrame, allowed=("Open", "Closed", "Pending Customer Response"),
                            col: str = "ticket_status") -> DataFrame:
    """Ticket counts for statuses in an allowed list (exact match), busiest first."""
    return (tickets.where(F.col(col).isin(*allowed))
            .groupBy(F.col(col).alias("status")).agg(F.count(F.lit(1)).alias("total"))
            .orderBy(F.col("total").desc(), F.col("status").asc()))


def ticket_volume(fact: DataFrame, unit: str = "day") -> DataFrame:
    """Tickets created per UTC ``day`` or per ``week`` (Monday start); empty periods are absent.

    Rows without a creation time belong to no period and are not counted.
    """
    name = "day" if unit == "day" else "week_start"
    out = count_by(fact.where(F.col("created_at").isNotNull()), date_bucket("created_at", unit), name)
    return out.orderBy(name) if unit == "day" else out


def tickets_by_priority(fact: DataFrame) -> DataFrame:
    """Ticket count per priority value as stored (NULL its own row)."""
    return count_by(fact, "priority", "priority")


def tickets_by_agent(fact: DataFrame) -> DataFrame:
    """Ticket count per agent, unassigned tickets as the NULL row."""
    return count_by(fact, "agent", "agent_id")


def ticket_volume_daily(fact: DataFrame) -> DataFrame:
    """Tickets created per UTC day, by day."""
    return ticket_volume(fact, "day")


def ticket_volume_weekly(fact: DataFrame) -> DataFrame:
    """Tickets created per Monday-started week."""
    return ticket_volume(fact, "week")


def avg_resolution_time(fact: DataFrame) -> DataFrame:
    """Mean seconds (with fractions) from creation to resolution over rows with both times."""
    secs = duration("created_at", "resolved_at", "second", "fraction")
    return fact.agg(F.avg(secs).alias("avg_resolution_seconds"))


def headline_kpis(tickets: DataFrame, sla_hours: float = 48) -> DataFrame:
    """Mean hours, mean satisfaction, tickets above the SLA hours and the ticket count."""
    return tickets.agg(
        F.avg("resolution_time_hrs").alias("avg_resolution_hrs"),
        F.avg("satisfaction_score").alias("avg_satisfaction"),
        F.count_if(F.col("resolution_time_hrs") > F.lit(sla_hours)).alias("sla_breaches"),
        F.count(F.lit(1)).alias("n_tickets"),
    )


def snapshot_counts(bronze: DataFrame) -> DataFrame:
    """Rows per snapshot month."""
    return count_by(bronze, "snapshot_month", "snapshot_month", "n")


def table_counts(**tables: DataFrame) -> DataFrame:
    """Row counts side by side, one column ``<name>_count`` per table, in one row.

    The tables are tagged and unioned (no columns besides the tag are read), and one global
    aggregate counts each tag, so the result comes from a single job.
    """
    tagged = None
    for name, df in tables.items():
        one = df.select(F.lit(name).alias("_table"))
        tagged = one if tagged is None else tagged.unionByName(one)
    return tagged.agg(*[F.count_if(F.col("_table") == name).alias(f"{name}_count") for name in tables])


def dominant_value(df: DataFrame, col: str, count_name: str = "n_rows") -> DataFrame:
    """The most frequent value of ``col`` and its count; the smallest value wins a tie."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    best = counts.agg(F.min_by(F.struct(F.col(col), F.col(count_name)),
                               F.struct((-F.col(count_name)).alias("k"), F.col(col).alias("v"))).alias("b"))
    return best.select(F.col(f"b.{col}").alias(col), F.col(f"b.{count_name}").alias(count_name))


def dominant_snapshot(decoded: DataFrame) -> DataFrame:
    """The most frequent snapshot month of a batch of decoded messages, earliest winning a tie."""
    return dominant_value(decoded, "snapshot_month")


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of ``col``, each with the number of such values.

    The number comes from an aggregate of one row, so the values themselves stay spread over tasks.
    """
    vals = df.where(F.col(col).isNotNull()).select(col).distinct()
    return vals.withColumn("n_distinct", vals.agg(F.count(F.lit(1))).scalar())


def ticket_profile(tickets: DataFrame) -> DataFrame:
    """Category and status frequencies plus the overall count and mean rating, in one scan.

    One grouping-sets aggregate computes all three levels from a single pass over the export.
    """
    rating = F.col("customer_satisfaction_rating")
    num = F.when(rating.rlike(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"), rating.try_cast("double"))
    rows = tickets.select("category", "ticket_status", num.alias("_rating"))
    agg = rows.groupingSets([["category"], ["ticket_status"], []], "category", "ticket_status").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("n_rows"), F.avg("_rating").alias("mean_rating"))
    dimension = F.when(F.col("gid") == 1, "category").when(F.col("gid") == 2, "status").otherwise("overall")
    value = F.when(F.col("gid") == 1, F.col("category")).when(F.col("gid") == 2, F.col("ticket_status"))
    return agg.select(
        dimension.alias("dimension"), value.alias("value"), "n_rows",
        F.when(F.col("gid") == 3, F.col("mean_rating")).alias("mean_satisfaction"))


def agent_team_kpis(fact: DataFrame) -> DataFrame:
    """Per agent team and role: tickets, resolved share, mean hours, satisfaction and first response."""
    return fact.groupBy("agent_team", "agent_role").agg(
        F.count(F.lit(1)).alias("n_tickets"),
        (F.count_if(F.col("status").isin(*RESOLVED_STATUSES)) / F.count(F.lit(1))).alias("resolved_share"),
        F.avg("time_to_resolution").alias("avg_ttr_hours"),
        F.avg("customer_satisfaction_rating").alias("avg_satisfaction"),
        F.avg("first_response_time").alias("avg_first_response_hours"),
    )


def approx_customers_per_team(service: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact tickets and HyperLogLog++ distinct customers per agent team (mergeable, map-side)."""
    return service.groupBy("agent_team").agg(
        F.count(F.lit(1)).alias("n_tickets"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))


def resolution_time_quantiles(service: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and p90 of resolution hours per category.

    ``percentile_approx`` keeps a mergeable quantile sketch per group with rank error about
    ``1 / accuracy``, so no group is ever sorted whole in one task.
    """
    ttr = F.col("time_to_resolution")
    return service.where(ttr.isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("n_resolved"),
        F.percentile_approx(ttr, [0.5, 0.9], accuracy).alias("_q"),
    ).select("category", "n_resolved", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))


def cart_value_by_category(cart_items: DataFrame, products: DataFrame) -> DataFrame:
    """Cart item value, quantity and distinct carts per product category (unknown products: NULL)."""
    p = products.select(F.col("id").alias("product_id"), "category")
    return (cart_items.join(p, "product_id", "left")
            .groupBy("category").agg(
                F.count(F.lit(1)).alias("n_items"),
                F.sum("quantity").cast("long").alias("total_quantity"),
                F.sum("total").alias("gross_value"),
                F.count_distinct("cart_id").alias("n_carts"),
                F.avg("discount_pct").alias("avg_discount_pct")))


def product_review_ticket_rates(products: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per API product: review score and count beside its ticket count and mean ticket rating.

    Tickets are aggregated per product first (map-side), so the join sees one row per product.
    """
    per_product = tickets.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_tickets"), F.avg("satisfaction_score").alias("avg_ticket_satisfaction"))
    p = products.select("id", "avg_review_rating", "review_count")
    j = p.join(per_product, p.id == per_product.product_id, "left")
    return j.select("id", "avg_review_rating", "review_count",
                    F.coalesce("n_tickets", F.lit(0)).cast("long").alias("n_tickets"),
                    "avg_ticket_satisfaction")


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    spread_col: str, spread: int = 32) -> DataFrame:
    """The first ``n`` rows of each group by ``order``, safe for very large groups.

    Stage one ranks within ``(group, hash(spread_col) % spread)``, so one hot group is split over
    ``spread`` tasks; stage two ranks the at most ``n * spread`` survivors per group. The result
    has a ``rank`` column from 1.
    """
    salt = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(spread))
    staged = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    first = staged.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= n).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return first.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= n)


def customer_context(customers: DataFrame, service: DataFrame, n: int = 5) -> DataFrame:
    """Label each customer new or returning, with the ids of their ``n`` latest tickets.

    A ticket's time is its latest ``created_at``; ties go to the larger ticket id. History is
    reduced per (customer, ticket) map-side, and the top ``n`` per customer is found in two
    salted stages, so a customer holding a large share of tickets never lands whole in one task.
    """
    hist = (service.where(F.col("customer_id").isNotNull() & F.col("ticket_id").isNotNull())
            .groupBy("customer_id", "ticket_id").agg(F.max("created_at").alias("created_at")))
    counts = hist.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_tickets"))
    top = top_n_per_group(hist, ["customer_id"], [F.col("created_at").desc_nulls_last(),
                                                   F.col("ticket_id").desc()], n, "ticket_id")
    lists = top.groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "ticket_id"))).alias("_l"))
    lists = lists.select("customer_id", F.transform("_l", lambda x: x["ticket_id"]).alias("last_ticket_ids"))
    return (customers.select("customer_id")
            .join(counts, "customer_id", "left").join(lists, "customer_id", "left")
            .select("customer_id",
                    F.when(F.col("n_tickets").isNull(), "new").otherwise("returning").alias("context"),
                    F.coalesce("n_tickets", F.lit(0)).cast("long").alias("n_tickets"),
                    F.coalesce("last_ticket_ids", F.array().cast("array<string>")).alias("last_ticket_ids")))


def sorted_counts(df: DataFrame, key: str, by: str = "count", count_col: str = "total") -> DataFrame:
    """A count summary ordered by count descending (ties by key) or by key ascending (``by="key"``)."""
    if by == "count":
        return df.orderBy(F.col(count_col).desc(), F.col(key).asc_nulls_first())
    return df.orderBy(F.col(key).asc_nulls_first())


def preview(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows by ``order`` (a top-k: each task keeps only its own best ``n``)."""
    return df.orderBy(*order).limit(n)


def newest_rows(df: DataFrame, time: str, n: int) -> DataFrame:
    """All rows that have one of the ``n`` newest distinct times (NULL is the oldest). They include
    the ``n`` newest rows, also after exact repeats are removed."""
    times = df.select(F.col(time).alias("_time")).distinct().orderBy(F.col("_time").desc_nulls_last()).limit(n)
    return df.join(F.broadcast(times), F.col(time).eqNullSafe(F.col("_time")), "left_semi")


def latest_tickets(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently created tickets, newest first."""
    cols = fact.select("ticket_id", "created_at", "status", "priority", "agent")
    return preview(cols, n, [F.col("created_at").desc_nulls_last(), F.col("ticket_id").desc_nulls_last(),
                             F.col("status").asc_nulls_first()])


def ticket_volume_anomalies(fact: DataFrame, history_days: int = 28, min_history: int = 7,
                            threshold: float = 3.0) -> DataFrame:
    """Days whose ticket volume departs from the trailing ``history_days`` by over ``threshold`` sigmas.

    Daily counts are aggregated map-side first; the trailing window then runs over one row per
    day, which stays small however many tickets a day holds. Days with no tickets
    are absent from the baseline, as they are from the daily volume report.
    """
    daily = count_by(fact, F.to_date("created_at"), "day").where(F.col("day").isNotNull())
    day_no = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    w = Window.orderBy(day_no).rangeBetween(-history_days, -1)
    with_base = daily.select(
        "day", "total_tickets",
        F.count("total_tickets").over(w).alias("history_days"),
        F.avg("total_tickets").over(w).alias("baseline_mean"),
        F.stddev_samp("total_tickets").over(w).alias("baseline_std"),
    )
    # Counts are at least Poisson-noisy: the spread never drops below sqrt(mean), nor below 1.
    spread = F.greatest(F.coalesce("baseline_std", F.lit(0.0)), F.sqrt("baseline_mean"), F.lit(1.0))
    z = (F.col("total_tickets") - F.col("baseline_mean")) / spread
    return with_base.withColumn("z_score", z).withColumn(
        "is_anomaly", (F.col("history_days") >= min_history) & (F.abs(F.coalesce("z_score", F.lit(0.0))) > threshold)
    ).orderBy("day")


def sla_attainment_weekly(fact: DataFrame, sla_hours: float = 48) -> DataFrame:
    """Per Monday-started week of resolution and priority: resolved tickets, those resolved
    within ``sla_hours`` of creation, and the attained share."""
    resolved = fact.where(F.col("status").isin(*RESOLVED_STATUSES) & F.col("resolved_at").isNotNull()
                          & F.col("created_at").isNotNull())
    hours = duration("created_at", "resolved_at", "hour", "fraction")
    return (resolved.groupBy(date_bucket("resolved_at", "week").alias("week_start"), "priority")
            .agg(F.count(F.lit(1)).alias("resolved_tickets"),
                 F.count_if(hours <= F.lit(sla_hours)).alias("within_sla"))
            .withColumn("attainment", F.col("within_sla") / F.col("resolved_tickets")))


def sla_targets_by_priority(service: DataFrame, targets: DataFrame) -> DataFrame:
    """Per priority in lower case: resolved tickets, those resolved within the priority's target
    hours, and their share; the last two are NULL without a target.

    Each ticket counts once, by its last resolution. Targets are one row per priority.
    """
    priority = F.lower("priority")
    last = F.struct("resolved_at", "created_at")
    versions = service.where(F.col("created_at").isNotNull() & F.col("resolved_at").isNotNull()).select(
        "ticket_id", last.alias("last"), F.struct(priority.isNull().alias("none"), priority.alias("name")).alias("priority"))
    order = Window.partitionBy("ticket_id").orderBy(F.desc("last"), "priority")
    once = versions.withColumn("_n", F.row_number().over(order)).where("_n = 1").select("last.*", F.col("priority.name").alias("priority"))
    limits = targets.groupBy(priority.alias("target_priority")).agg(F.min("target_hours").alias("target_hours"))
    taken = F.unix_micros("resolved_at") - F.unix_micros("created_at")
    met = F.count_if(taken <= F.col("target_hours").cast("long") * 3_600_000_000)
    return (once.join(limits, F.col("priority") == F.col("target_priority"), "left")
            .groupBy("priority", "target_hours").agg(F.count("*").alias("resolved_tickets"), met.alias("met"))
            .withColumn("within_target", F.when(F.col("target_hours").isNotNull(), F.col("met"))).drop("met")
            .withColumn("attained_share", F.col("within_target") / F.col("resolved_tickets")))


def agent_backlog_daily(fact: DataFrame) -> DataFrame:
    """Open tickets per agent team at the end of each UTC day on which its backlog changed.

    Each ticket adds +1 on its creation day and -1 on its close day; events are summed per
    (team, day) map-side, and a running total per team over those days gives the backlog. No
    ticket is paired with days, so the work grows with tickets plus days, not their product.
    """
    opened = fact.where(F.col("created_at").isNotNull()).select(
        "agent_team", F.to_date("created_at").alias("day"), F.lit(1).alias("delta"))
    closed = fact.where(F.col("created_at").isNotNull() & F.col("closed_at").isNotNull()).select(
        "agent_team", F.to_date("closed_at").alias("day"), F.lit(-1).alias("delta"))
    per_day = opened.unionByName(closed).groupBy("agent_team", "day").agg(
        F.sum("delta").alias("net_change"), F.count_if(F.col("delta") > 0).alias("opened"),
        F.count_if(F.col("delta") < 0).alias("closed"))
    w = Window.partitionBy("agent_team").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("open_backlog", F.sum("net_change").over(w)).drop("net_change")
