"""The product star against DuckDB statements of the same models."""

import pytest

from deskstar.plans import product_star as ps
from tests.oracle import assert_same

CASES = [
    (ps.stg_products_view, ps.STG_PRODUCTS_SQL),
    (ps.stg_tickets_view, ps.STG_TICKETS_SQL),
    (ps.dim_product_table, ps.DIM_PRODUCT_SQL),
    (ps.dim_category_table, ps.DIM_CATEGORY_SQL),
    (ps.dim_product_versions_table, ps.DIM_PRODUCT_VERSIONS_SQL),
    (ps.fact_sales_support_table, ps.FACT_SALES_SUPPORT_SQL),
    (ps.fact_sales_support_imputed_table, ps.FACT_SALES_SUPPORT_IMPUTED_SQL),
    (ps.monthly_category_performance_report, ps.MONTHLY_CATEGORY_PERFORMANCE_SQL),
    (ps.headline_kpis_report, ps.HEADLINE_KPIS_SQL),
    (ps.dim_product_basic_table, ps.DIM_PRODUCT_BASIC_SQL),
    (ps.fact_price_events_table, ps.FACT_PRICE_EVENTS_SQL),
    (ps.table_counts_report, ps.TABLE_COUNTS_SQL),
    (ps.snapshot_counts_report, ps.SNAPSHOT_COUNTS_SQL),
    (ps.distinct_categories_report, ps.DISTINCT_CATEGORIES_SQL),
    (ps.ticket_profile_report, ps.TICKET_PROFILE_SQL),
    (ps.stg_tickets_hashed_view, ps.STG_TICKETS_HASHED_SQL),
    (ps.product_price_history_table, ps.PRODUCT_PRICE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_category_kpis_ordered(spark, request, which):
    root = request.getfixturevalue(which)
    out = assert_same(ps.category_kpis_report(spark, root), root, ps.CATEGORY_KPIS_SQL, ordered=True)
    assert len(out) > 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_tickets_by_valid_status_ordered(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(ps.tickets_by_valid_status_report(spark, root), root, ps.TICKETS_BY_VALID_STATUS_SQL, ordered=True)


def test_quarantine_holds_the_rejected_rows(spark, sf001, tmp_path):
    good = ps.stg_tickets_view(spark, sf001, quarantine=str(tmp_path / "q"))
    bad = spark.read.parquet(str(tmp_path / "q"))
    with_id = spark.read.parquet(f"{sf001}/ticket_export.parquet").where(
        "nullif(trim(BOTH '  ' FROM ticket_id), '') IS NOT NULL")
    assert good.count() + bad.count() == with_id.count()
    assert bad.count() > 0 and bad.where("reject_reason IS NULL").count() == 0
