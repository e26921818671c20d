"""The month-end load against SQL, run twice, and stopped by a stage that fails."""

import pytest
from pyspark.sql import functions as F

from deskstar.operators.quality import QualityError
from deskstar.plans import month_end
from deskstar.plans.lake_jobs import EmptyInputError, scratch_database
from deskstar.sources.tables import Tables
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_figures_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert not assert_same(month_end.monthly_full_load(spark, root), root, month_end.MONTHLY_FULL_LOAD_SQL, ordered=True).empty


def test_a_second_run_changes_nothing(spark, odd, tmp_path):
    topic, folder, database = str(tmp_path / "topic"), str(tmp_path / "load"), scratch_database(spark, "twice")
    messages, tickets = Tables(spark, odd).product_messages, Tables(spark, odd).ticket_export
    messages.write.parquet(topic)
    stored = lambda: [{tuple(map(str, r)): r["count"] for r in df.groupBy(*df.columns).count().collect()} for df in [
        *[spark.read.parquet(f"{folder}/{name}") for name in ("lake", "rejects", "tickets", "quarantine", "quality/report")],
        *[spark.table(f"{database}.{name}") for name in ("dim_product", "dim_category", "fact_sales_support")]]]
    load = lambda export: month_end.monthly_full_load_at(spark, topic, export, folder, database, fail_on_mart=False).collect()
    first, before = load(tickets), stored()
    # The same products sent again later, and repeated ticket rows.
    late = F.col("timestamp") + F.expr("INTERVAL 1 HOUR")
    messages.where(F.get_json_object(F.col("value").cast("string"), "$.id").isNotNull()).withColumns(
        {"offset": F.col("offset") + 1_000_000, "timestamp": late}).write.mode("append").parquet(topic)
    assert load(tickets.union(tickets)) == first and stored() == before


def test_a_failed_stage_stops_the_load(spark, odd, tmp_path):
    topic, tickets = f"{odd}/product_messages.parquet", Tables(spark, odd).ticket_export
    database = scratch_database(spark, "stopped")
    with pytest.raises(EmptyInputError):
        month_end.monthly_full_load_at(spark, topic, tickets.limit(0), str(tmp_path / "a"), database)
    assert not spark.catalog.tableExists(f"{database}.dim_product") and not (tmp_path / "a" / "tickets").exists()
    with pytest.raises(QualityError):
        month_end.monthly_full_load_at(spark, topic, tickets, str(tmp_path / "b"), database)
    assert not spark.read.parquet(str(tmp_path / "b" / "quality" / "report")).isEmpty()
