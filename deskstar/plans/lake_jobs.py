"""Batch jobs that land, clean, reshape and publish data: the ticket lake, the service-desk star,
the product warehouse refresh and the exports. Each writes its outputs and returns what it stored,
read back from storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskstar.functions.columns import parse_iso_date
from deskstar.operators import cleaning, dimensions as dims, facts, metrics, quality, staging
from deskstar.plans.product_star import DIM_PRODUCT_BASIC_SQL, FACT_SALES_SUPPORT_SQL, ProductStar
from deskstar.plans.quality_checks import materialized_star, product_star_checks
from deskstar.schemas import TICKET_EXPORT_SCHEMA
from deskstar.session import DEFAULT_AS_OF, materialize, run_dir
from deskstar.sinks import files as fsink
from deskstar.sinks import jdbc
from deskstar.sinks import tables as tsink
from deskstar.sources import files as fsrc
from deskstar.sources.tables import Tables


class EmptyInputError(RuntimeError):
    """Raised when a job would publish an empty table."""


def scratch_database(spark: SparkSession, name: str) -> str:
    """A new catalog database for one run, with its managed tables under the shared scratch folder."""
    db = f"deskstar_{name}_{uuid.uuid4().hex[:10]}"
    tsink.ensure_database(spark, db, run_dir(spark, f"{name}_db"))
    return db


# --- ticket cleaning --------------------------------------------------------------------------

def clean_and_store_tickets(raw: DataFrame, as_of, target: str) -> DataFrame:
    """Clean a ticket export (:func:`deskstar.operators.cleaning.clean_tickets`) and write it.

    An empty result fails the job before anything is written. Cleaning leaves no row only when the
    export has no row with a non-empty value, so the gate is a scan that stops at the first such
    row instead of a second run of the cleaning plan.
    """
    probe = cleaning.drop_empty_rows(raw)
    if quality.check_not_empty(probe, "cleaned tickets").count():
        raise EmptyInputError("no ticket rows remain after cleaning; nothing written")
    fsink.write_parquet(cleaning.clean_tickets(raw, as_of), target)
    return raw.sparkSession.read.parquet(target)


def ticket_cleaning_job(spark: SparkSession, root: str) -> DataFrame:
    """The load-ready ticket file of the export, written and read back."""
    return clean_and_store_tickets(Tables(spark, root).ticket_export, DEFAULT_AS_OF,
                                   run_dir(spark, "clean_tickets"))


# --- CSV export -------------------------------------------------------------------------------

def csv_round_trip(tickets: DataFrame, path: str) -> DataFrame:
    """Export tickets as UTF-8 CSV with a header and read them back with the declared schema.

    Rows that are entirely NULL have no CSV form and are not exported. Values keep their padding;
    quoted newlines, commas and doubled quotes survive; empty text reads back as NULL.
    """
    rows = cleaning.drop_blank_rows(tickets.select(*TICKET_EXPORT_SCHEMA.fieldNames()))
    (rows.write.mode("overwrite")
     .option("header", True).option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", "").option("nullValue", "")
     .csv(path))
    return fsrc.read_csv_multiline(tickets.sparkSession, path, TICKET_EXPORT_SCHEMA)


def ticket_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """The ticket export after a trip through CSV."""
    return csv_round_trip(Tables(spark, root).ticket_export, run_dir(spark, "ticket_csv"))


# --- ticket lake ------------------------------------------------------------------------------

def typed_ticket_copy(raw: DataFrame) -> DataFrame:
    """Normalised names; ``date_of_purchase`` as midnight UTC of a valid date, else NULL; rest text."""
    df = cleaning.normalize_columns(raw)
    return df.withColumn("date_of_purchase", parse_iso_date("date_of_purchase").cast("timestamp"))


def ticket_lake_job_at(spark: SparkSession, source: str, root: str, fmt: str = "parquet") -> DataFrame:
    """Land a ticket export as raw Parquet, write the typed copy and store the count per status.

    The export is read with the declared 20-column text schema (``fmt`` is ``parquet`` or ``csv``).
    """
    if fmt == "csv":
        raw = fsrc.read_csv_multiline(spark, source, TICKET_EXPORT_SCHEMA)
    else:
        raw = spark.read.schema(TICKET_EXPORT_SCHEMA).parquet(source)
    fsink.write_parquet(raw, f"{root}/raw")
    landed = spark.read.parquet(f"{root}/raw")
    fsink.write_parquet(typed_ticket_copy(landed), f"{root}/typed")
    typed = spark.read.parquet(f"{root}/typed")
    summary = metrics.tickets_by_status(typed)
    fsink.write_parquet(summary, f"{root}/status_summary")
    return spark.read.parquet(f"{root}/status_summary")


def ticket_lake_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored ticket count per status after landing the export."""
    return ticket_lake_job_at(spark, f"{root}/ticket_export.parquet", run_dir(spark, "ticket_lake"))


def tickets_partitioned_by_status(spark: SparkSession, root: str) -> DataFrame:
    """The typed ticket copy written partitioned by status (overwriting), read back."""
    typed = typed_ticket_copy(Tables(spark, root).ticket_export)
    path = run_dir(spark, "tickets_by_status")
    # A folder name cannot tell an empty status from NULL, so the files keep the status as well.
    fsink.write_partitioned(typed.withColumn("_status", F.col("ticket_status")), path, ["ticket_status"])
    stored = spark.read.parquet(path).drop("ticket_status").withColumnRenamed("_status", "ticket_status")
    return stored.select(*typed.columns)


def read_partitioned_as(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a partitioned dataset with the schema it was written with, columns in their order.

    Declaring the schema keeps partition values as text (no type inference on folder names).
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


# --- product star publication -----------------------------------------------------------------

def clustered_ticket_fact(spark: SparkSession, root: str) -> DataFrame:
    """The ticket fact partitioned by purchase month and sorted by category and product."""
    fact = ProductStar(spark, root).fact
    path = run_dir(spark, "clustered_fact")
    fsink.write_clustered(fact, path, "purchase_month", ["category_id", "product_id"], tie_breaker="ticket_id")
    return read_partitioned_as(spark, path, fact.schema)


def create_products_if_absent(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Create the basic product dimension table only if absent; a second load changes nothing."""
    table = table or f"{scratch_database(spark, 'products')}.dim_product_basic"
    lake = Tables(spark, root).product_snapshots
    tsink.create_table_if_absent(dims.dim_product_basic(lake, DEFAULT_AS_OF), table)
    tsink.create_table_if_absent(dims.dim_product_basic(lake, "2024-08-01 00:00:00"), table)
    return spark.table(table)


def warehouse_export(spark: SparkSession, root: str, url: str | None = None,
                     table: str = "FACT_SALES_SUPPORT", loads: int = 1) -> DataFrame:
    """Truncate and reload an external warehouse table with the full ticket fact; read it back.

    By default the warehouse is an embedded Derby database in the shared scratch folder (no server);
    its text columns are CLOBs, the type Spark binds text parameters to for Derby.
    """
    fact = materialize(ProductStar(spark, root).fact, "exported_fact")
    if url is None:
        url = jdbc.embedded_derby_url(spark, run_dir(spark, "warehouse"))
        jdbc.execute(spark, url, [
            f"CREATE TABLE {table} (ticket_id CLOB, product_id INT, category_id INT, purchase_date DATE, "
            "purchase_month DATE, product_name CLOB, category CLOB, price_usd DOUBLE, "
            "price_segment CLOB, issue_type CLOB, ticket_status CLOB, "
            "satisfaction_score DOUBLE, is_resolved INT, resolution_time_hrs DOUBLE, snapshot_month CLOB, "
            "updated_at TIMESTAMP)"])
    for _ in range(loads):
        jdbc.export_truncate_load(fact, url, table)
    parts = jdbc.range_conditions(fact, ["product_id", "purchase_date"], spark.sparkContext.defaultParallelism)
    back = jdbc.read_table(spark, url, table, conditions=parts)
    return back.select(*[F.col(c.upper()).cast(f.dataType).alias(c) for c, f in zip(fact.columns, fact.schema.fields)])


# --- service-desk star --------------------------------------------------------------------------

def service_star_job_at(spark: SparkSession, service: DataFrame, root: str) -> DataFrame:
    """Bronze copy, silver without repeats, customer and agent dimensions, ticket fact; return the fact."""
    fsink.write_parquet(service, f"{root}/bronze_service_tickets")
    bronze = spark.read.parquet(f"{root}/bronze_service_tickets")
    fsink.write_parquet(facts.service_silver(bronze), f"{root}/silver_service_tickets")
    silver = spark.read.parquet(f"{root}/silver_service_tickets")
    fsink.write_parquet(dims.dim_customers(silver), f"{root}/dim_customers")
    fsink.write_parquet(dims.dim_agents(silver), f"{root}/dim_agents")
    fsink.write_parquet(facts.fact_tickets(silver), f"{root}/fact_tickets")
    return spark.read.parquet(f"{root}/fact_tickets")


def service_star_job(spark: SparkSession, root: str) -> DataFrame:
    """The ticket-grain service fact after building the service-desk star."""
    return service_star_job_at(spark, Tables(spark, root).service_tickets, run_dir(spark, "service_star"))


def bucketed_service_tickets(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Service tickets saved as a table bucketed on customer id into 4 buckets, read back."""
    table = table or f"{scratch_database(spark, 'service')}.service_tickets_bucketed"
    tsink.write_bucketed(Tables(spark, root).service_tickets, table, "customer_id", 4)
    return spark.table(table)


def fct_ticket_metrics_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Incremental ticket metrics: upsert the latest version of each ticket by ticket id.

    Each load into ``store`` writes a new version, which becomes current; loading the same rows
    twice leaves the same table.
    """
    t = Tables(spark, root)
    batch = materialize(facts.fct_ticket_metrics(t.service_tickets, t.customer_accounts), "ticket_metrics_batch")
    return tsink.upsert_store(batch, "ticket_id", store or run_dir(spark, "ticket_metrics"))


# --- warehouse refresh ----------------------------------------------------------------------------

def warehouse_refresh_at(spark: SparkSession, products: DataFrame, tickets: DataFrame, database: str,
                         months: list[str], as_of=DEFAULT_AS_OF, fail_on_mart: bool = True,
                         report_store: str | None = None) -> DataFrame:
    """Reload ``months`` of bronze products and tickets, rebuild the product star, check it.

    Only the given months are replaced in the bronze tables (a month that reloads empty is
    removed); other months stay, so several months make a backfill and reruns are idempotent.
    Staging is published as views, dimensions and fact as tables of ``database``. The quality
    report is stored beside them; a failing mart check raises after storing it.
    """
    tsink.ensure_database(spark, database)
    tsink.replace_snapshot(products, f"`{database}`.bronze_products", months)
    tsink.replace_snapshot(cleaning.clean_tickets(tickets, as_of, keep_month=True),
                           f"`{database}`.bronze_tickets", months)
    stg_t = staging.stg_tickets(spark.table(f"`{database}`.bronze_tickets"), as_of)
    return publish_product_star(spark.table(f"`{database}`.bronze_products"), stg_t, database, as_of, fail_on_mart, report_store)


def publish_product_star(products: DataFrame, stg_t: DataFrame, database: str, as_of=DEFAULT_AS_OF, fail_on_mart: bool = True,
                         report_store: str | None = None) -> DataFrame:
    """Build the product star from lake rows and silver tickets, and check it; return the fact.

    Staging is published as views, dimensions and fact as tables of ``database``. The quality report is
    stored in ``report_store``; a failing mart check raises after that.
    """
    spark = products.sparkSession
    stg_p = staging.stg_products(products, as_of)
    tsink.publish_layer(stg_p, "silver", f"{database}_stg_products")
    # The staging views feed dimensions, fact and several checks: compute them once.
    stg_p, stg_t = materialize(stg_p, "stg_products"), materialize(stg_t, "stg_tickets")
    tsink.publish_layer(stg_t, "silver", f"{database}_stg_tickets")
    tsink.publish_layer(dims.dim_product(stg_p, as_of), "gold", "dim_product", database)
    tsink.publish_layer(dims.dim_category(stg_p, as_of), "gold", "dim_category", database)
    dp, dc = spark.table(f"`{database}`.dim_product"), spark.table(f"`{database}`.dim_category")
    tsink.publish_layer(facts.fact_sales_support(stg_t, dp, dc, as_of), "gold", "fact_sales_support", database)
    fact = spark.table(f"`{database}`.fact_sales_support")
    star = ProductStar(spark, "", as_of, bronze_products=products, stg_products=stg_p, stg_tickets=stg_t, dim_product=dp,
                       dim_category=dc, fact=fact)
    report = quality.quality_report(product_star_checks(star), store=report_store)
    if report_store:
        report.write.mode("overwrite").parquet(f"{report_store}/report")
        report = spark.read.parquet(f"{report_store}/report")
    if fail_on_mart:
        quality.enforce(report)
    return fact


#: Months the registered refresh loads: the six months of the sample data.
REFRESH_MONTHS = ["2024-01", "2024-02", "2024-03", "2024-04", "2024-05", "2024-06"]


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Backfill the six sample months into a new warehouse database and return the fact.

    The quality report and failing rows are stored beside the tables; mart failures are recorded
    in the report rather than stopping this demonstration run (the sample export holds known
    status-case and future-date defects).
    """
    t = Tables(spark, root)
    db = scratch_database(spark, "warehouse")
    store = run_dir(spark, "warehouse_quality")
    return warehouse_refresh_at(spark, t.product_snapshots, t.ticket_export, db, REFRESH_MONTHS,
                                DEFAULT_AS_OF, fail_on_mart=False, report_store=store)


# --- nested API load ------------------------------------------------------------------------------

def nested_elt_job_at(spark: SparkSession, products: DataFrame, users: DataFrame, carts: DataFrame,
                      tickets: DataFrame, database: str, month: str, as_of=DEFAULT_AS_OF,
                      report_store: str | None = None) -> DataFrame:
    """Load API products, users and carts plus the ticket export into four bronze tables of one
    month (full rebuilds), stage them, run the quality report; return the bronze row counts.
    """
    from deskstar.operators import metrics, nested

    tsink.ensure_database(spark, database)
    bronze = {
        "bronze_products": nested.flatten_products(products, month),
        "bronze_users": nested.flatten_users(users, month),
        "bronze_carts": nested.explode_carts(carts, month),
        "bronze_tickets": cleaning.drop_blank_rows(tickets).withColumn("snapshot_month", F.lit(month)),
    }
    for name, df in bronze.items():
        tsink.replace_table(df, f"`{database}`.{name}")
    stored = {name: spark.table(f"`{database}`.{name}") for name in bronze}
    stg_p = staging.stg_products(stored["bronze_products"], as_of)
    stg_u = staging.stg_users(stored["bronze_users"], month, as_of)
    stg_t = staging.stg_tickets(stored["bronze_tickets"], as_of)
    for name, df in (("stg_products", stg_p), ("stg_users", stg_u), ("stg_tickets", stg_t)):
        tsink.publish_layer(df, "silver", f"{database}_{name}")
    star = materialized_star(ProductStar(spark, "", as_of, bronze_products=stored["bronze_products"],
                                         stg_products=stg_p, stg_tickets=stg_t))
    report = quality.quality_report(product_star_checks(star), store=report_store)
    if report_store:
        report.write.mode("overwrite").parquet(f"{report_store}/report")
    counts = metrics.table_counts(**{name: df for name, df in stored.items()})
    stack = "stack(4, " + ", ".join(f"'{n}', `{n}_count`" for n in stored) + ") AS (table_name, n_rows)"
    return counts.select(F.expr(stack))


# ---------------------------------------------------------------------------------------------
# DuckDB statements of the stored results.


#: The 20 export columns.
_EXPORT_COLS = (
    "ticket_id, customer_name, customer_email, customer_age, customer_gender, product_purchased, product_id, "
    "category, price_usd, date_of_purchase, ticket_type, ticket_subject, ticket_description, ticket_status, "
    "resolution, resolution_time_hrs, customer_satisfaction_rating, channel, order_id, snapshot_month")
_COLS = [c.strip() for c in _EXPORT_COLS.split(",")]
_NOT_BLANK = "NOT (" + " AND ".join(f"{c} IS NULL" for c in _COLS) + ")"
#: Unicode white space, as Python's str.strip removes it.
_WS = r"[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

TICKET_LAKE_JOB_SQL = "SELECT ticket_status AS status, count(*) AS total FROM ticket_export GROUP BY ticket_status"

TICKETS_PARTITIONED_BY_STATUS_SQL = f"""
SELECT * REPLACE (CAST(CASE WHEN regexp_full_match(date_of_purchase, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                            THEN try_strptime(date_of_purchase, '%Y-%m-%d') END AS TIMESTAMP) AS date_of_purchase)
FROM ticket_export
"""

TICKET_CSV_ROUND_TRIP_SQL = ("SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in _COLS)
                             + f" FROM ticket_export WHERE {_NOT_BLANK}")

TICKET_CLEANING_JOB_SQL = ("SELECT " + ", ".join(
    f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g') AS {c}" for c in _COLS[:-1])
    + ", '2024-07' AS snapshot_month FROM (SELECT DISTINCT "
    + ", ".join(f"nullif({c}, '') AS {c}" for c in _COLS) + f" FROM ticket_export) WHERE {_NOT_BLANK}")

SERVICE_STAR_JOB_SQL = """
SELECT ticket_id, customer_id, agent AS agent_id, product_id, created_at, resolved_at, first_response_time,
       time_to_resolution, customer_satisfaction_rating, status, priority
FROM (SELECT DISTINCT * FROM service_tickets)
"""

BUCKETED_SERVICE_TICKETS_SQL = "SELECT * FROM service_tickets"
CLUSTERED_TICKET_FACT_SQL = FACT_SALES_SUPPORT_SQL
WAREHOUSE_EXPORT_SQL = FACT_SALES_SUPPORT_SQL
CREATE_PRODUCTS_IF_ABSENT_SQL = DIM_PRODUCT_BASIC_SQL

JOIN_PRODUCTS_TICKETS_SQL = f"""
WITH tickets AS ({TICKET_CLEANING_JOB_SQL})
SELECT t.ticket_id, CAST(t.product_id AS BIGINT) AS product_id, p.title, p.price, t.category AS category_x,
       p.category AS category_y, t.snapshot_month AS snapshot_month_x, p.snapshot_month AS snapshot_month_y,
       t.ticket_status
FROM tickets t JOIN product_snapshots p
  ON regexp_full_match(t.product_id, '[+-]?[0-9]+') AND TRY_CAST(t.product_id AS BIGINT) = p.id
"""

_SERVICE_REST = [
    "customer_id", "agent", "agent_team", "agent_role", "product_id", "product_name", "category", "purchase_date",
    "created_at", "first_interaction_at", "resolved_at", "closed_at", "first_response_time", "time_to_resolution",
    "customer_satisfaction_rating", "status", "priority", "customer_name", "customer_email", "customer_age", "gender",
    "cost_of_acquisition", "revenue_generated", "nps_score", "total_interactions", "user_id", "customer_lifetime_value",
]

FCT_TICKET_METRICS_SQL = f"""
SELECT ticket_id, customer_id, status,
       CAST(trunc((epoch_us(closed_at) - epoch_us(created_at)) / 1000000) AS BIGINT) AS resolution_time_sec,
       CASE WHEN total_interactions > 3 THEN 1 ELSE 0 END AS is_complex_issue, customer_lifetime_value
FROM (
  SELECT k.*, row_number() OVER (
           PARTITION BY ticket_id
           ORDER BY closed_at IS NOT NULL DESC,
                    coalesce(closed_at, resolved_at) DESC NULLS LAST, created_at DESC NULLS LAST,
                    {", ".join(f"{c} ASC NULLS LAST" for c in _SERVICE_REST)}) AS rn
  FROM (SELECT s.*, a.customer_lifetime_value
        FROM service_tickets s JOIN customer_accounts a ON s.customer_id = a.customer_id) k
) WHERE rn = 1
"""

_MONTH_LIST = ", ".join(f"'{m}'" for m in REFRESH_MONTHS)

#: Export rows cleaned as by the cleaning job, but keeping each row's own (stripped) month.
CLEANED_TICKETS_OWN_MONTH_SQL = ("SELECT " + ", ".join(
    f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g') AS {c}" for c in _COLS)
    + " FROM (SELECT DISTINCT " + ", ".join(f"nullif({c}, '') AS {c}" for c in _COLS)
    + f" FROM ticket_export) WHERE {_NOT_BLANK}")

WAREHOUSE_REFRESH_SQL = (FACT_SALES_SUPPORT_SQL
    .replace("FROM product_snapshots",
             f"FROM (SELECT * FROM product_snapshots WHERE snapshot_month IN ({_MONTH_LIST}))")
    .replace("FROM ticket_export",
             f"FROM ({CLEANED_TICKETS_OWN_MONTH_SQL}) WHERE snapshot_month IN ({_MONTH_LIST})"))
