"""Batch jobs: cleaning against a plain-Python version, round trips, partitioned and bucketed
layouts, first-load-wins tables, truncate-and-load exports, upserts and month replacement."""

import collections
import os
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deskstar.operators import cleaning, facts, quality, staging
from deskstar.operators import dimensions as dims
from deskstar.plans import lake_jobs as lj
from deskstar.plans import product_star as star_plans
from deskstar.plans.product_star import ProductStar
from deskstar.sinks import tables as tsink
from tests.oracle import _rows, duck


def _multiset(df):
    return collections.Counter(_rows(df.toPandas()))


def _clean_by_hand(rows, month):
    """The cleaning rules written out in plain Python."""
    out, seen = [], set()
    for r in rows:
        r = tuple(None if v == "" else v for v in r)
        if r in seen:
            continue
        seen.add(r)
        if all(v is None for v in r):
            continue
        out.append(r)
    cleaned = []
    for r in out:
        vals = [None if v is None else v.strip() for v in r]
        vals[-1] = month
        cleaned.append(tuple(vals))
    return collections.Counter(cleaned)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ticket_cleaning_matches_hand_version(spark, request, which):
    root = request.getfixturevalue(which)
    got = lj.ticket_cleaning_job(spark, root)
    rows = [tuple(r.values()) for r in pq.read_table(f"{root}/ticket_export.parquet").to_pylist()]
    assert collections.Counter(tuple(r) for r in got.collect()) == _clean_by_hand(rows, "2024-07")


def test_cleaning_order_keeps_padding_variants(spark):
    df = spark.createDataFrame([("a", "m"), ("a", "m"), (" a", "m"), (None, None), ("", "")],
                               "`Some Col` string, snapshot_month string")
    out = cleaning.clean_tickets(df, "2024-01-01").collect()
    assert sorted(r[0] for r in out) == ["a", "a"]
    assert {r[1] for r in out} == {"2024-01"}


def test_repeats_are_told_by_columns_that_are_not_returned(spark):
    rows = [("k", "ab", "c", 1.0), ("k", "ab", "c", 1.0), ("k", "a", "bc", 1.0), ("k", "abc", None, 1.0), ("k", "abc", "", 1.0),
            ("k", None, "abc", 1.0), ("k", "1,2:", "", 1.0), ("k", "é", "", 1.0), ("k", "ab", "c", None), ("k", "ab", "c", float("nan")),
            ("k", "ab", "c", float("nan")), ("k", "ab", "c", 0.0), ("k", "ab", "c", -0.0), (None, None, None, None), (None, None, None, None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d double")
    for columns in (["a"], ["d", "a"], ["c", "b", "a"], ["a", "b", "c", "d"]):
        got, want = cleaning.dedup_rows(df, columns), df.dropDuplicates().select(*columns)
        assert got.columns == columns
        assert collections.Counter(map(str, got.collect())) == collections.Counter(map(str, want.collect()))


def test_product_ticket_join_shuffles_no_unused_texts(spark, sf001):
    plan = star_plans.join_products_tickets_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    keys = [line for line in plan.splitlines() if "Aggregate(keys=" in line]
    assert keys and not [line for line in keys if "ticket_description" in line or "customer_email" in line]


def test_cleaning_fails_on_empty(spark, tmp_path):
    empty = spark.createDataFrame([(None, None)], "`Ticket ID` string, snapshot_month string")
    with pytest.raises(lj.EmptyInputError):
        lj.clean_and_store_tickets(empty, "2024-01-01", str(tmp_path / "out"))
    assert not os.path.exists(tmp_path / "out")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_csv_round_trip(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    src = spark.read.parquet(f"{root}/ticket_export.parquet")
    got = lj.csv_round_trip(src, str(tmp_path / "csv"))
    want = pd.read_parquet(f"{root}/ticket_export.parquet")
    want = want[~want.isna().all(axis=1)].replace({"": None})
    assert _multiset(got) == collections.Counter(_rows(want))
    assert got.where(F.col("ticket_description").contains("\n")).count() == int(
        want["ticket_description"].fillna("").str.contains("\n").sum())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ticket_lake_job_status_summary(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r["status"]: r["total"] for r in lj.ticket_lake_job(spark, root).collect()}
    want = pd.read_parquet(f"{root}/ticket_export.parquet")["ticket_status"].value_counts(dropna=False)
    assert got == {(None if pd.isna(k) else k): v for k, v in want.items()}


def test_partitioned_by_status_round_trip(spark, sf001):
    got = lj.tickets_partitioned_by_status(spark, sf001)
    want = lj.typed_ticket_copy(spark.read.parquet(f"{sf001}/ticket_export.parquet"))
    assert got.columns == want.columns
    assert _multiset(got) == _multiset(want)


def test_clustered_fact_prunes_months(spark, sf001):
    got = lj.clustered_ticket_fact(spark, sf001)
    want = ProductStar(spark, sf001).fact
    assert _multiset(got) == _multiset(want)
    plan = got.where(F.col("purchase_month") == F.lit("2024-01-01").cast("date"))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "purchase_month" in plan
    files = {r[0] for r in got.select(F.input_file_name()).distinct().collect()}
    assert len(files) > 1
    for f in files:
        t = pq.ParquetFile(f.replace("file://", "")).read(columns=["category_id", "product_id"]).to_pylist()
        keys = [(r["category_id"], r["product_id"]) for r in t]
        assert keys == sorted(keys)


def test_create_products_if_absent_keeps_first_load(spark, sf001):
    got = lj.create_products_if_absent(spark, sf001)
    assert {r[0] for r in got.select("loaded_at").distinct().collect()} == {pd.Timestamp("2024-07-01").to_pydatetime()}
    want = duck(sf001, "SELECT DISTINCT CAST(id AS INT), title, lower(category) FROM product_snapshots WHERE id IS NOT NULL")
    assert got.count() == len(want)


def test_warehouse_export_equals_fact(spark, sf0001):
    got = lj.warehouse_export(spark, sf0001, loads=2)
    want = ProductStar(spark, sf0001).fact
    assert got.columns == want.columns
    assert _multiset(got) == _multiset(want)


def test_service_star(spark, sf001):
    got = lj.service_star_job(spark, sf001)
    want = facts.fact_tickets(spark.read.parquet(f"{sf001}/service_tickets.parquet").distinct())
    assert _multiset(got) == _multiset(want)


def test_bucketed_table(spark, sf001):
    got = lj.bucketed_service_tickets(spark, sf001)
    src = spark.read.parquet(f"{sf001}/service_tickets.parquet")
    assert _multiset(got) == _multiset(src)
    files = got.select("customer_id", F.input_file_name().alias("f")).collect()
    buckets = collections.defaultdict(set)
    for r in files:
        buckets[r["customer_id"]].add(re.search(r"_(\d{5})", os.path.basename(r["f"])).group(1))
    assert all(len(b) == 1 for b in buckets.values())
    assert len({b for s in buckets.values() for b in s}) <= 4


FCT_TICKET_METRICS_SQL = """
SELECT ticket_id, customer_id, status,
       CAST(trunc((epoch_us(closed_at) - epoch_us(created_at)) / 1000000) AS BIGINT) AS resolution_time_sec,
       CASE WHEN total_interactions > 3 THEN 1 ELSE 0 END AS is_complex_issue, customer_lifetime_value
FROM (
  SELECT s.*, a.customer_lifetime_value, row_number() OVER (PARTITION BY ticket_id ORDER BY closed_at IS NOT NULL DESC,
         coalesce(closed_at, resolved_at) DESC NULLS LAST,
         created_at DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM service_tickets) s JOIN customer_accounts a USING (customer_id)
) v
WHERE rn = 1
"""


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ticket_metrics_upsert(spark, request, which):
    root = request.getfixturevalue(which)
    got = lj.fct_ticket_metrics_job(spark, root)
    assert got.count() == got.select("ticket_id").distinct().count()
    want = duck(root, FCT_TICKET_METRICS_SQL)
    assert sorted(r["ticket_id"] for r in got.collect()) == sorted(want["ticket_id"])


def test_upsert_rejects_repeated_keys(spark, tmp_path):
    batch = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    with pytest.raises(tsink.DuplicateKeyError):
        tsink.upsert_by_key(spark, None, batch, "k", str(tmp_path / "v1"))


def test_upsert_replaces_by_key(spark, tmp_path):
    v1 = tsink.upsert_by_key(spark, None, spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"),
                             "k", str(tmp_path / "v1"))
    assert v1.count() == 2
    v2 = tsink.upsert_by_key(spark, str(tmp_path / "v1"), spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string"),
                             "k", str(tmp_path / "v2"))
    assert sorted(map(tuple, v2.collect())) == [(1, "a"), (2, "c"), (3, "d")]


def test_upsert_store_across_loads(spark, tmp_path):
    store = str(tmp_path / "store")
    load = lambda rows: tsink.upsert_store(spark.createDataFrame(rows, "k int, v string"), "k", store)
    load([(1, "a"), (2, "b")])
    with pytest.raises(tsink.DuplicateKeyError):
        load([(3, "x"), (3, "y")])
    for _ in range(2):
        load([(2, "c"), (3, "d")])
    assert max(version for version, _ in tsink.store_parts(spark, store).values()) == 3
    assert sorted(map(tuple, tsink.read_store(spark, store).collect())) == [(1, "a"), (2, "c"), (3, "d")]


def test_a_load_rewrites_only_its_buckets(spark, tmp_path):
    store = str(tmp_path / "store")
    rows = lambda keys, v: spark.createDataFrame([(k, v) for k in keys], "k int, v string")
    tsink.upsert_store(rows(range(500), "old"), "k", store, buckets=8)
    files = lambda: set(tsink.read_store(spark, store).inputFiles())
    before, n_before = files(), len(tsink.store_parts(spark, store))
    got = tsink.upsert_store(rows([7], "new"), "k", store, buckets=3)
    assert n_before == 8 and len(before - files()) == len(files() - before) == 1
    assert sorted(map(tuple, got.collect())) == [(k, "new" if k == 7 else "old") for k in range(500)]

    broken = rows([7, 8], "x").withColumn("v", F.when(F.col("k") == 8, F.raise_error(F.lit("made up for the test"))).otherwise("lost"))
    now = files()
    with pytest.raises(Exception, match="made up for the test"):
        tsink.upsert_store(broken, "k", store)
    assert files() == now and tsink.upsert_store(rows([], ""), "k", store).count() == 500


def test_ticket_metrics_second_load(spark, sf001, tmp_path):
    first = lj.fct_ticket_metrics_job(spark, sf001, str(tmp_path / "store"))
    second = lj.fct_ticket_metrics_job(spark, sf001, str(tmp_path / "store"))
    assert second.count() == first.count() and second.exceptAll(first).isEmpty()


def test_failed_replacement_keeps_old_months(spark):
    table = f"test_failed_{os.getpid()}.t"
    tsink.ensure_database(spark, table.split(".")[0])
    rows = spark.createDataFrame([(1, "2024-01"), (2, "2024-02")], "id int, snapshot_month string")
    tsink.replace_snapshot(rows, table, ["2024-01", "2024-02"])
    broken = rows.withColumn("id", F.when(F.col("id") == 2, F.raise_error(F.lit("made up for the test")).cast("int")).otherwise(7))
    with pytest.raises(Exception, match="made up for the test"):
        tsink.replace_snapshot(broken, table, ["2024-01", "2024-02"])
    assert sorted(map(tuple, spark.table(table).collect())) == [(1, "2024-01"), (2, "2024-02")]


def test_replace_snapshot_months(spark):
    db = f"test_snap_{os.getpid()}"
    tsink.ensure_database(spark, db)
    table = f"{db}.t"
    rows = spark.createDataFrame([(1, "2024-01"), (2, "2024-02"), (3, "2024-02")], "id int, snapshot_month string")
    tsink.replace_snapshot(rows, table, ["2024-01", "2024-02"])
    tsink.replace_snapshot(rows, table, ["2024-02"])
    assert sorted(map(tuple, spark.table(table).collect())) == [(1, "2024-01"), (2, "2024-02"), (3, "2024-02")]
    tsink.replace_snapshot(rows.where("snapshot_month = '2024-01'"), table, ["2024-02"])
    assert sorted(map(tuple, spark.table(table).collect())) == [(1, "2024-01")]


def _expected_refresh(t, months):
    as_of = "2024-07-01 00:00:00"
    cleaned = cleaning.clean_tickets(t.ticket_export, as_of, keep_month=True)
    stg_p = staging.stg_products(t.product_snapshots.where(F.col("snapshot_month").isin(*months)), as_of)
    stg_t = staging.stg_tickets(cleaned.where(F.col("snapshot_month").isin(*months)), as_of)
    return facts.fact_sales_support(stg_t, dims.dim_product(stg_p, as_of), dims.dim_category(stg_p, as_of), as_of)


def test_warehouse_refresh_backfill(spark, sf001):
    db = f"test_refresh_{os.getpid()}"
    t = ProductStar(spark, sf001).tables
    out1 = lj.warehouse_refresh_at(spark, t.product_snapshots, t.ticket_export, db, ["2024-01"], fail_on_mart=False)
    assert _multiset(out1) == _multiset(_expected_refresh(t, ["2024-01"]))
    out2 = lj.warehouse_refresh_at(spark, t.product_snapshots, t.ticket_export, db, ["2024-02"], fail_on_mart=False)
    both = _multiset(out2)
    assert both == _multiset(_expected_refresh(t, ["2024-01", "2024-02"]))
    again = lj.warehouse_refresh_at(spark, t.product_snapshots, t.ticket_export, db, ["2024-01", "2024-02"],
                                    fail_on_mart=False)
    assert _multiset(again) == both
    empty_feb = t.product_snapshots.where(F.col("snapshot_month") != "2024-02")
    lj.warehouse_refresh_at(spark, empty_feb, t.ticket_export, db, ["2024-02"], fail_on_mart=False)
    months = {r[0] for r in spark.table(f"{db}.bronze_products").select("snapshot_month").distinct().collect()}
    assert months == {"2024-01"}
    with pytest.raises(quality.QualityError):
        lj.warehouse_refresh_at(spark, t.product_snapshots, t.ticket_export, db, ["2024-01"], fail_on_mart=True)


SQL_CASES = [
    (lj.ticket_lake_job, lj.TICKET_LAKE_JOB_SQL),
    (lj.tickets_partitioned_by_status, lj.TICKETS_PARTITIONED_BY_STATUS_SQL),
    (lj.ticket_csv_round_trip, lj.TICKET_CSV_ROUND_TRIP_SQL),
    (lj.ticket_cleaning_job, lj.TICKET_CLEANING_JOB_SQL),
    (lj.service_star_job, lj.SERVICE_STAR_JOB_SQL),
    (lj.bucketed_service_tickets, lj.BUCKETED_SERVICE_TICKETS_SQL),
    (lj.clustered_ticket_fact, lj.CLUSTERED_TICKET_FACT_SQL),
    (lj.create_products_if_absent, lj.CREATE_PRODUCTS_IF_ABSENT_SQL),
    (star_plans.join_products_tickets_report, lj.JOIN_PRODUCTS_TICKETS_SQL),
    (lj.fct_ticket_metrics_job, lj.FCT_TICKET_METRICS_SQL),
    (lj.warehouse_refresh, lj.WAREHOUSE_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_jobs_match_sql(spark, request, which, job, sql):
    from tests.oracle import assert_same

    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
