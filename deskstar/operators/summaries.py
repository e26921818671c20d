"""Daily summaries of the support desk that add up to any longer period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the customer sketches (0.8 % standard error) and of the sketches of hours (under 0.4 % rank error).
CUSTOMER_SKETCH, HOURS_SKETCH = 14, 1000


def daily_summaries(silver: DataFrame) -> DataFrame:
    """One mergeable row per creation day and team: counts, the sum of hours to resolve, and sketches of
    the customers and of the hours. Rows without a creation time are left out."""
    hours = (F.unix_micros("resolved_at") - F.unix_micros("created_at")) / 3_600_000_000
    return (silver.where("created_at is not null").withColumn("hours", hours)
            .groupBy(F.to_date("created_at").alias("day"), "agent_team").agg(
                F.count("*").alias("tickets"), F.hll_sketch_agg("customer_id", CUSTOMER_SKETCH).alias("customers"),
                F.count("hours").alias("resolved"), F.sum("hours").alias("hours"),
                F.kll_sketch_agg_double("hours", HOURS_SKETCH).alias("hours_sketch")))


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Store summaries by day. A day that is loaded again replaces its earlier summary; others stay."""
    (summaries.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def period_figures(summaries: DataFrame, periods: tuple[str, ...] = ("week", "month")) -> DataFrame:
    """Tickets, customers and hours to resolve per period and team, from daily summaries alone.

    Counts and the mean are exact, customers and percentiles are estimates; hours are NULL where nothing
    was resolved. Weeks begin on Monday.
    """
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in periods])
    merged = (summaries.select("*", F.inline(starts)).groupBy("period", "period_start", "agent_team").agg(
        F.sum("tickets").alias("tickets"), F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
        F.sum("resolved").alias("resolved"), F.sum("hours").alias("hours"), F.kll_merge_agg_double("hours_sketch").alias("sketch")))
    any_resolved = F.col("resolved") > 0
    percentile = lambda p: F.when(any_resolved, F.kll_sketch_get_quantile_double("sketch", F.lit(p)))
    return merged.select("period", "period_start", "agent_team", "tickets", "customers", "resolved",
                         F.when(any_resolved, F.col("hours") / F.col("resolved")).alias("avg_hours"),
                         percentile(0.5).alias("p50_hours"), percentile(0.9).alias("p90_hours"))
