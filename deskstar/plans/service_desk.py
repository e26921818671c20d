"""The service-desk star and its reports, over the typed service extract and customer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskstar.functions.privacy import hash_email_md5, mask_email, register_mask_function
from deskstar.operators import dimensions as dims
from deskstar.operators import facts, history, metrics, summaries
from deskstar.operators.quality import check_group_total
from deskstar.session import run_dir
from deskstar.sources.tables import Tables

#: Salt of the email hashes in the registered reports (a deployment passes its own secret).
REPORT_SALT = "deskstar-demo-salt"


def _service(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).service_tickets


def _service_fact(spark: SparkSession, root: str) -> DataFrame:
    """Service tickets without exact repeats: the ticket-grain fact the dashboards count."""
    return facts.service_silver(_service(spark, root))


def tickets_by_priority_report(spark: SparkSession, root: str) -> DataFrame:
    """Ticket count per priority as stored."""
    return metrics.tickets_by_priority(_service_fact(spark, root))


def tickets_by_agent_report(spark: SparkSession, root: str) -> DataFrame:
    """Ticket count per agent; unassigned tickets form the NULL row."""
    return metrics.tickets_by_agent(_service_fact(spark, root))


def ticket_volume_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Tickets created per UTC day, by day."""
    return metrics.ticket_volume_daily(_service_fact(spark, root))


def ticket_volume_weekly_report(spark: SparkSession, root: str) -> DataFrame:
    """Tickets created per Monday-started week."""
    return metrics.ticket_volume_weekly(_service_fact(spark, root))


def ticket_volume_anomalies_report(spark: SparkSession, root: str) -> DataFrame:
    """Days whose ticket volume departs from the trailing four weeks by more than three sigmas."""
    return metrics.ticket_volume_anomalies(_service_fact(spark, root))


def avg_resolution_time_report(spark: SparkSession, root: str) -> DataFrame:
    """Mean seconds from creation to resolution."""
    return metrics.avg_resolution_time(_service_fact(spark, root))


def agent_team_kpis_report(spark: SparkSession, root: str) -> DataFrame:
    """Service KPIs per agent team and role."""
    return metrics.agent_team_kpis(_service_fact(spark, root))


def approx_customers_per_team_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact tickets and approximate distinct customers per agent team."""
    return metrics.approx_customers_per_team(_service(spark, root))


def resolution_time_quantiles_report(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and p90 resolution hours per category."""
    return metrics.resolution_time_quantiles(_service(spark, root))


def customer_performance_report(spark: SparkSession, root: str) -> DataFrame:
    """Per customer ROI, mean acquisition cost, NPS and hours to close."""
    return metrics.customer_performance(_service(spark, root))


def category_roi_report(spark: SparkSession, root: str) -> DataFrame:
    """Per ticket category hours, cost, per-ticket ROI, NPS and count."""
    return metrics.category_roi(_service(spark, root))


def negative_group_totals_check(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose total generated revenue is negative."""
    return check_group_total(_service(spark, root), ["customer_id"], "revenue_generated", "total_revenue")


def dim_date_table(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days with ticket creation or resolution."""
    return dims.dim_date(_service(spark, root))


def dim_purchased_products_table(spark: SparkSession, root: str) -> DataFrame:
    """Products as named on tickets, per purchase date."""
    return dims.dim_purchased_products(_service(spark, root))


def fct_ticket_times_table(spark: SparkSession, root: str) -> DataFrame:
    """Per ticket version: minutes to close and to first response."""
    return facts.fct_ticket_times(_service(spark, root))


def latest_tickets_report(spark: SparkSession, root: str) -> DataFrame:
    """The ten most recently created tickets."""
    newest = metrics.newest_rows(_service(spark, root), "created_at", 10)
    return metrics.latest_tickets(facts.service_silver(newest), n=10)


def customer_context_report(spark: SparkSession, root: str) -> DataFrame:
    """Each customer labelled new or returning with their five latest tickets."""
    t = Tables(spark, root)
    return metrics.customer_context(t.customer_accounts, t.service_tickets, n=5)


def mask_customer_emails_report(spark: SparkSession, root: str) -> DataFrame:
    """Service tickets with the email replaced by a salted hash, computed through the SQL function."""
    name = register_mask_function(spark, REPORT_SALT)
    service = _service(spark, root)
    cols = [F.expr(f"{name}(customer_email)").alias(c) if c == "customer_email" else F.col(c)
            for c in service.columns]
    return service.select(*cols)


def mask_customer_emails_frame(service: DataFrame, salt: str) -> DataFrame:
    """Batch or streaming frame with ``customer_email`` replaced by the salted hash."""
    return mask_email(service, "customer_email", salt)


def hash_customer_emails_report(spark: SparkSession, root: str) -> DataFrame:
    """Customers with an unsalted MD5 of the email in place of the email."""
    acc = Tables(spark, root).customer_accounts.select("customer_id", "customer_name", "customer_email")
    return hash_email_md5(acc, "customer_email")


def sla_attainment_weekly_report(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share of resolved tickets per priority resolved within 48 hours."""
    return metrics.sla_attainment_weekly(facts.latest_ticket_versions(_service(spark, root)), sla_hours=48)


def agent_backlog_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Open tickets per agent team at the end of each day its backlog changed."""
    return metrics.agent_backlog_daily(facts.latest_ticket_versions(_service(spark, root)))


def sla_targets_by_priority_report(spark: SparkSession, root: str) -> DataFrame:
    """Share of resolved tickets that met the resolution target of their priority."""
    t = Tables(spark, root)
    return metrics.sla_targets_by_priority(t.service_tickets, t.sla_targets)


def ticket_history_table(spark: SparkSession, root: str) -> DataFrame:
    """Per ticket what was known of its customer and product at creation, and whether it ran late."""
    return history.ticket_history_at_creation(_service(spark, root))


def support_period_figures_report(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Weekly and monthly figures per team, from stored daily summaries of the tickets."""
    store = store or run_dir(spark, "daily_summaries")
    summaries.store_summaries(summaries.daily_summaries(_service_fact(spark, root)), store)
    return summaries.period_figures(spark.read.parquet(store))


# ---------------------------------------------------------------------------------------------
# DuckDB statements of the same reports.

SERVICE_FACT_SQL = "(SELECT DISTINCT * FROM service_tickets)"

TICKETS_BY_PRIORITY_SQL = f"SELECT priority, count(*) AS total_tickets FROM {SERVICE_FACT_SQL} GROUP BY priority"
TICKETS_BY_AGENT_SQL = f"SELECT agent AS agent_id, count(*) AS total_tickets FROM {SERVICE_FACT_SQL} GROUP BY agent"
TICKET_VOLUME_DAILY_SQL = f"""
SELECT CAST(created_at AS DATE) AS day, count(*) AS total_tickets FROM {SERVICE_FACT_SQL}
WHERE created_at IS NOT NULL GROUP BY 1 ORDER BY 1
"""
TICKET_VOLUME_WEEKLY_SQL = f"""
SELECT CAST(date_trunc('week', CAST(created_at AS DATE)) AS DATE) AS week_start, count(*) AS total_tickets
FROM {SERVICE_FACT_SQL} WHERE created_at IS NOT NULL GROUP BY 1
"""
AVG_RESOLUTION_TIME_SQL = f"""
SELECT avg((epoch_us(resolved_at) - epoch_us(created_at)) / 1e6) AS avg_resolution_seconds
FROM {SERVICE_FACT_SQL}
"""
AGENT_TEAM_KPIS_SQL = f"""
SELECT agent_team, agent_role, count(*) AS n_tickets,
       count(*) FILTER (WHERE status IN ('Closed', 'Resolved')) / count(*) AS resolved_share,
       avg(time_to_resolution) AS avg_ttr_hours, avg(customer_satisfaction_rating) AS avg_satisfaction,
       avg(first_response_time) AS avg_first_response_hours
FROM {SERVICE_FACT_SQL} GROUP BY agent_team, agent_role
"""
CUSTOMER_PERFORMANCE_SQL = """
SELECT customer_id,
       sum(revenue_generated) / nullif(sum(cost_of_acquisition), 0) AS roi_ratio,
       avg(cost_of_acquisition) AS avg_cac, avg(nps_score) AS avg_nps,
       avg(CAST((epoch_us(date_trunc('hour', closed_at)) - epoch_us(date_trunc('hour', created_at)))
                / 3600000000 AS BIGINT)) AS avg_trt
FROM service_tickets GROUP BY customer_id
"""
CATEGORY_ROI_SQL = """
SELECT category,
       avg((epoch_us(closed_at) - epoch_us(created_at)) / 3600000000.0) AS avg_resolution_time,
       avg(cost_of_acquisition) AS avg_cac,
       avg((revenue_generated - cost_of_acquisition) / nullif(cost_of_acquisition, 0)) AS avg_roi,
       avg(nps_score) AS nps_index, count(ticket_id) AS total_tickets
FROM service_tickets GROUP BY category
"""
NEGATIVE_GROUP_TOTALS_SQL = """
SELECT customer_id, sum(revenue_generated) AS total_revenue FROM service_tickets
GROUP BY customer_id HAVING sum(revenue_generated) < 0
"""
DIM_DATE_SQL = """
SELECT full_date, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       CAST(day(full_date) AS INTEGER) AS day, CAST(dayofweek(full_date) AS INTEGER) AS day_of_week,
       CAST(quarter(full_date) AS INTEGER) AS quarter
FROM (SELECT CAST(created_at AS DATE) AS full_date FROM service_tickets
      UNION SELECT CAST(resolved_at AS DATE) FROM service_tickets)
WHERE full_date IS NOT NULL
"""
DIM_PURCHASED_PRODUCTS_SQL = """
SELECT DISTINCT product_id, product_name, purchase_date FROM service_tickets WHERE product_id IS NOT NULL
"""
FCT_TICKET_TIMES_SQL = """
SELECT ticket_id, user_id, created_at, closed_at, status,
       CAST(trunc((epoch_us(closed_at) - epoch_us(created_at)) / 60000000) AS BIGINT) AS ttr_minutes,
       CAST(trunc((epoch_us(first_interaction_at) - epoch_us(created_at)) / 60000000) AS BIGINT) AS frt_minutes
FROM service_tickets
"""
LATEST_TICKETS_SQL = f"""
SELECT ticket_id, created_at, status, priority, agent FROM {SERVICE_FACT_SQL}
ORDER BY created_at DESC NULLS LAST, ticket_id DESC NULLS LAST, status ASC NULLS FIRST LIMIT 10
"""
CUSTOMER_CONTEXT_SQL = """
WITH hist AS (
  SELECT customer_id, ticket_id, max(created_at) AS created_at FROM service_tickets
  WHERE customer_id IS NOT NULL AND ticket_id IS NOT NULL GROUP BY customer_id, ticket_id
), agg AS (
  SELECT customer_id, count(*) AS n_tickets,
         list(ticket_id ORDER BY created_at DESC NULLS LAST, ticket_id DESC)[1:5] AS last_ticket_ids
  FROM hist GROUP BY customer_id
)
SELECT a.customer_id, CASE WHEN g.n_tickets IS NULL THEN 'new' ELSE 'returning' END AS context,
       coalesce(g.n_tickets, 0) AS n_tickets, coalesce(g.last_ticket_ids, []) AS last_ticket_ids
FROM customer_accounts a LEFT JOIN agg g USING (customer_id)
"""
MASK_CUSTOMER_EMAILS_SQL = f"""
SELECT * REPLACE (sha256(customer_email || '{REPORT_SALT}') AS customer_email) FROM service_tickets
"""
HASH_CUSTOMER_EMAILS_SQL = """
SELECT customer_id, customer_name, md5(customer_email) AS customer_email_hash FROM customer_accounts
"""

#: One version per ticket: the last closed one, else the last resolved one.
LATEST_VERSIONS_SQL = """(
SELECT * FROM service_tickets
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY closed_at IS NOT NULL DESC,
        coalesce(closed_at, resolved_at) DESC NULLS LAST, created_at DESC NULLS LAST, {rest}) = 1)""".format(
    rest=", ".join(f"{c} ASC NULLS LAST" for c in (
        "customer_id", "agent", "agent_team", "agent_role", "product_id", "product_name", "category", "purchase_date",
        "created_at", "first_interaction_at", "resolved_at", "closed_at", "first_response_time", "time_to_resolution",
        "customer_satisfaction_rating", "status", "priority")))

SLA_TARGETS_BY_PRIORITY_SQL = """
WITH t AS (
  SELECT lower(priority) AS priority, created_at, resolved_at FROM service_tickets
  WHERE created_at IS NOT NULL AND resolved_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY resolved_at DESC, created_at DESC, lower(priority) ASC NULLS LAST) = 1
), s AS (SELECT lower(priority) AS priority, min(target_hours) AS target_hours FROM sla_targets GROUP BY 1)
SELECT t.priority, any_value(target_hours) AS target_hours, count(*) AS resolved_tickets,
       CASE WHEN any_value(target_hours) IS NOT NULL
            THEN count(*) FILTER (WHERE epoch_us(resolved_at) - epoch_us(created_at) <= target_hours * 3600000000) END AS within_target,
       within_target / resolved_tickets AS attained_share
FROM t LEFT JOIN s ON t.priority = s.priority GROUP BY t.priority
"""
SLA_ATTAINMENT_WEEKLY_SQL = f"""
SELECT CAST(date_trunc('week', CAST(resolved_at AS DATE)) AS DATE) AS week_start, priority,
       count(*) AS resolved_tickets,
       count(*) FILTER (WHERE (epoch_us(resolved_at) - epoch_us(created_at)) / 3600000000.0 <= 48) AS within_sla,
       count(*) FILTER (WHERE (epoch_us(resolved_at) - epoch_us(created_at)) / 3600000000.0 <= 48) / count(*) AS attainment
FROM {LATEST_VERSIONS_SQL}
WHERE status IN ('Closed', 'Resolved') AND resolved_at IS NOT NULL AND created_at IS NOT NULL
GROUP BY 1, 2
"""
AGENT_BACKLOG_DAILY_SQL = f"""
WITH ev AS (
  SELECT agent_team, CAST(created_at AS DATE) AS day, 1 AS delta FROM {LATEST_VERSIONS_SQL} WHERE created_at IS NOT NULL
  UNION ALL
  SELECT agent_team, CAST(closed_at AS DATE), -1 FROM {LATEST_VERSIONS_SQL}
  WHERE created_at IS NOT NULL AND closed_at IS NOT NULL
), d AS (
  SELECT agent_team, day, sum(delta) AS net, count(*) FILTER (WHERE delta > 0) AS opened,
         count(*) FILTER (WHERE delta < 0) AS closed
  FROM ev GROUP BY agent_team, day
)
SELECT agent_team, day, opened, closed,
       sum(net) OVER (PARTITION BY agent_team ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS open_backlog
FROM d
"""

TICKET_VOLUME_ANOMALIES_SQL = f"""
WITH daily AS (
  SELECT CAST(created_at AS DATE) AS day, count(*) AS total_tickets FROM {SERVICE_FACT_SQL}
  WHERE created_at IS NOT NULL GROUP BY 1
), base AS (
  SELECT day, total_tickets,
         count(total_tickets) OVER w AS history_days,
         avg(total_tickets) OVER w AS baseline_mean,
         stddev_samp(total_tickets) OVER w AS baseline_std
  FROM daily
  WINDOW w AS (ORDER BY day RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
), z AS (
  SELECT *, (total_tickets - baseline_mean)
            / greatest(coalesce(baseline_std, 0.0), sqrt(baseline_mean), 1.0) AS z_score FROM base
)
SELECT day, total_tickets, history_days, baseline_mean, baseline_std, z_score,
       history_days >= 7 AND abs(coalesce(z_score, 0.0)) > 3.0 AS is_anomaly
FROM z ORDER BY day
"""

TICKET_HISTORY_SQL = """
WITH t AS (
  SELECT ticket_id, min(customer_id) AS customer_id, min(product_id) AS product_id, min(created_at) AS created_at,
         max(resolved_at) AS resolved_at
  FROM service_tickets GROUP BY ticket_id HAVING min(created_at) IS NOT NULL
), c AS (
  SELECT a.ticket_id, count(*) AS n, count(*) FILTER (WHERE b.resolved_at IS NULL OR b.resolved_at > a.created_at) AS n_open,
         max(b.created_at) AS last
  FROM t a JOIN t b ON a.customer_id = b.customer_id AND b.created_at < a.created_at GROUP BY 1
), p AS (
  SELECT a.ticket_id, count(*) AS n FROM t a JOIN t b ON a.product_id = b.product_id
   AND b.created_at < a.created_at AND b.created_at >= a.created_at - INTERVAL 720 HOURS GROUP BY 1
)
SELECT ticket_id, customer_id, product_id, created_at, coalesce(c.n, 0) AS customer_tickets, coalesce(c.n_open, 0) AS customer_open_tickets,
       (epoch_us(created_at) - epoch_us(c.last)) / 3600000000.0 AS hours_since_last, coalesce(p.n, 0) AS product_tickets_30d,
       CAST(epoch_us(resolved_at) - epoch_us(created_at) > 48 * 3600000000 AS INTEGER) AS resolved_late
FROM t LEFT JOIN c USING (ticket_id) LEFT JOIN p USING (ticket_id)
"""
