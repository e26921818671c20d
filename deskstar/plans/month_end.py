"""The month-end load: from the product topic and the ticket export to the checked star and its figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskstar.operators import metrics, staging
from deskstar.plans.lake_jobs import TICKET_CLEANING_JOB_SQL, clean_and_store_tickets, publish_product_star, scratch_database
from deskstar.plans.product_star import CATEGORY_KPIS_SQL
from deskstar.plans.streams import TOPIC_TO_LAKE_SQL, topic_to_lake_at
from deskstar.session import DEFAULT_AS_OF, run_dir
from deskstar.sinks.files import write_parquet
from deskstar.sinks.tables import ensure_database
from deskstar.sources.tables import Tables


def monthly_full_load_at(spark: SparkSession, topic: str, tickets: DataFrame, folder: str, database: str,
                         as_of: str = DEFAULT_AS_OF, fail_on_mart: bool = True) -> DataFrame:
    """Load everything that has arrived by ``as_of`` and return the figures per category.

    In this order: the product topic is drained into ``folder/lake`` (messages that cannot be read go to
    ``folder/rejects``), the ticket export is cleaned into ``folder/tickets`` (tickets with values that fail
    their type go to ``folder/quarantine``), the star is published in ``database``, and its quality report is
    stored in ``folder/quality``. A stage that fails ends the load, and so does a failing mart check unless
    ``fail_on_mart`` is off. The load can be run again after a failure; with the same input it changes nothing.
    """
    lake = topic_to_lake_at(spark, topic, folder, as_of)
    good, failed = staging.stg_tickets_split(clean_and_store_tickets(tickets, as_of, f"{folder}/tickets"), as_of)
    write_parquet(failed, f"{folder}/quarantine")
    ensure_database(spark, database)
    return metrics.category_kpis(publish_product_star(lake, good, database, as_of, fail_on_mart, f"{folder}/quality"))


def monthly_full_load(spark: SparkSession, root: str) -> DataFrame:
    """Figures per category after a first month-end load. Failing checks are reported and don't end it."""
    return monthly_full_load_at(spark, f"{root}/product_messages.parquet", Tables(spark, root).ticket_export,
                                run_dir(spark, "month_end"), scratch_database(spark, "month_end"), fail_on_mart=False)


MONTHLY_FULL_LOAD_SQL = (CATEGORY_KPIS_SQL.replace("FROM ticket_export", f"FROM ({TICKET_CLEANING_JOB_SQL})")
                         .replace("FROM product_snapshots", f"FROM ({TOPIC_TO_LAKE_SQL})"))
