"""Quality checks against DuckDB statements, plus pass/fail behaviour on small built inputs."""

import pytest
from pyspark.sql import functions as F

from deskstar.operators import quality
from deskstar.plans import quality_checks as qc
from tests.oracle import assert_same

CASES = [
    (qc.accepted_status_check, qc.ACCEPTED_STATUS_CHECK_SQL),
    (qc.duplicate_ticket_ids_check, qc.DUPLICATE_TICKET_IDS_SQL),
    (qc.duplicate_product_snapshots_check, qc.DUPLICATE_PRODUCT_SNAPSHOTS_SQL),
    (qc.satisfaction_range_check, qc.SATISFACTION_RANGE_SQL),
    (qc.positive_price_check, qc.POSITIVE_PRICE_SQL),
    (qc.ticket_product_relationship_check, qc.TICKET_PRODUCT_RELATIONSHIP_SQL),
    (qc.not_null_checks, qc.NOT_NULL_CHECKS_SQL),
    (qc.orphan_fact_rows_check, qc.ORPHAN_FACT_ROWS_SQL),
    (qc.future_dates_check, qc.FUTURE_DATES_SQL),
    (qc.satisfaction_mean_check, qc.SATISFACTION_MEAN_SQL),
    (qc.categories_present_check, qc.CATEGORIES_PRESENT_SQL),
    (qc.row_count_check, qc.ROW_COUNT_SQL),
    (qc.orphan_fact_count_check, qc.ORPHAN_FACT_COUNT_SQL),
    (qc.email_validity_check, qc.EMAIL_VALIDITY_SQL),
    (qc.business_rule_checks, qc.BUSINESS_RULE_CHECKS_SQL),
    (qc.freshness_check, qc.FRESHNESS_SQL),
    (qc.contract_check, qc.CONTRACT_CHECK_SQL),
    (qc.quality_report, qc.QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_email_examples(spark):
    df = spark.createDataFrame([("a@example.com",), ("example.com",), ("a@examplecom",), ("A.B@X.ORG",),
                                ("a@example.com\n",), ("a@example.com ",), (None,)], "email string")
    got = [r[0] for r in df.select(qc.is_valid_email("email")).collect()]
    assert got == [True, False, False, True, False, False, None]


def test_null_handling_of_checks(spark):
    df = spark.createDataFrame([(None,), (2.0,), (0.0,), (6.0,), (float("nan"),)], "v double")
    assert quality.check_accepted_values(df.select(F.col("v").cast("string")), "v", ["2.0"]).count() == 3
    assert {r["failing_value"] for r in quality.check_positive(df, "v").collect()} >= {None, 0.0}
    ranged = {r["failing_value"] for r in quality.check_range(df, "v", 1, 5).collect()}
    assert None in ranged and 6.0 in ranged and 2.0 not in ranged


def test_relationship_and_orphan_count_treat_null_differently(spark):
    child = spark.createDataFrame([(1,), (None,), (9,)], "k int")
    parent = spark.createDataFrame([(1,)], "k int")
    assert quality.check_relationship(child, "k", parent, "k").count() == 1
    assert quality.count_orphans(child, parent, "k").first()["orphan_facts"] == 2


def test_quality_report_grades_and_stores(spark, sf001, tmp_path):
    store = str(tmp_path / "q")
    report = {r["check_name"]: r for r in qc.quality_report_job(spark, sf001, store=store, fail_on_mart=False).collect()}
    assert len(report) == 10
    for name, row in report.items():
        stored = spark.read.parquet(f"{store}/failures/{name}").count()
        assert stored == row["failures"]
        expected = "pass" if stored == 0 else ("warn" if row["layer"] == "staging" else "fail")
        assert row["status"] == expected
    assert report["orphan_fact_rows"]["failures"] == 0
    with pytest.raises(quality.QualityError):
        qc.quality_report_job(spark, sf001, store=str(tmp_path / "q2"))
