"""Physical plans: no Python evaluation, pruned scans, pushed filters and month pruning."""

import re

import pytest
from pyspark.sql import functions as F

from deskstar.plans import product_star, sampling, service_desk
from deskstar.sources.files import read_snapshot


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_scan_is_pruned(spark, sf0001):
    plan = product_star.category_kpis_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>\n]*)", plan)
    ticket_schema = [s for s in schemas if "ticket_id" in s][0]
    assert ticket_schema.count(":") <= 5
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(id\), GreaterThan\(price,0.0\)\]", plan)


def test_month_snapshot_prunes_partitions(spark, sf0001, tmp_path):
    lake = str(tmp_path / "lake")
    spark.read.parquet(f"{sf0001}/product_snapshots.parquet").write.partitionBy("snapshot_month").parquet(lake)
    df = read_snapshot(spark, lake, "2024-02")
    plan = _plan(df)
    assert "PartitionFilters" in plan and "2024-02" in plan
    assert df.select("snapshot_month").distinct().collect() == [("2024-02",)]
    assert df.count() == spark.read.parquet(f"{sf0001}/product_snapshots.parquet").where(
        F.col("snapshot_month") == "2024-02").count()


@pytest.mark.parametrize("job", [product_star.category_kpis_report, product_star.dim_category_table,
                                 service_desk.customer_context_report, sampling.weighted_product_sample_report],
                         ids=lambda j: j.__name__)
def test_results_ignore_partition_count(spark, sf0001, job):
    def rows():
        return sorted(map(repr, job(spark, sf0001).collect()))

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
