"""Edge cases of the column functions and small operators, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deskstar.functions import columns as C
from deskstar.functions.privacy import register_mask_function, salted_sha256
from deskstar.operators import dimensions as dims
from deskstar.operators import facts, metrics, nested, staging


def test_price_segments(spark):
    df = spark.createDataFrame([(19.99,), (20.0,), (99.99,), (100.0,), (None,)], "p double")
    assert [r[0] for r in df.select(C.price_segment("p")).collect()] == [
        "economy", "mid-range", "mid-range", "premium", "premium"]


def test_sunday_is_zero_and_durations(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 10, 59), dt.datetime(2024, 1, 7, 11, 1))], "s timestamp, e timestamp")
    r = df.select(*C.date_parts(F.to_date("s")),
                  C.duration("s", "e", "hour", "boundaries").alias("b"),
                  C.duration("s", "e", "hour", "whole").alias("w"),
                  C.duration("s", "e", "hour", "fraction").alias("f"),
                  C.duration("e", "s", "minute", "whole").alias("neg")).first()
    assert r["day_of_week"] == 0 and r["quarter"] == 1
    assert (r["b"], r["w"], r["neg"]) == (1, 0, -2)
    assert r["f"] == pytest.approx(1 / 30)


def test_staging_products_drops_bad_rows(spark):
    # Made-up lake rows: NULL id, zero, negative, NULL and NaN prices, one good padded row.
    rows = [(None, "a", 1.0, "x"), (1, "a", 0.0, "x"), (2, "a", -1.0, "x"), (3, "a", None, "x"),
            (4, "a", float("nan"), "x"), (5, " \\u00a0Lamp\\t ", 5.0, " Wall Art ")]
    df = spark.createDataFrame([(i, t.encode().decode("unicode_escape") if t else t, p, c) for i, t, p, c in rows],
                               "id long, title string, price double, category string")
    out = staging.stg_products(df, "2024-01-01").collect()
    assert [(r["product_id"], r["product_name"], r["category"]) for r in out] == [(5, "Lamp\t", "wall art")]


def test_latest_product_version(spark):
    df = spark.createDataFrame([(1, "a", 10.0, "c", "d", "i", "2024-01"), (1, "a", 25.0, "c", "d", "i", "2024-02")],
                               "product_id int, product_name string, price_usd double, category string, "
                               "description string, image_url string, snapshot_month string")
    assert dims.dim_product_versions(df, "2024-03-01").count() == 2
    one = dims.dim_product(df, "2024-03-01").collect()
    assert len(one) == 1 and one[0]["price_usd"] == 25.0 and one[0]["last_seen_month"] == "2024-02"
    hist = dims.product_price_history(df.union(df.limit(1).withColumn("snapshot_month", F.lit("2024-03")))).collect()
    assert [(r["valid_from"], r["valid_to"], r["price_usd"]) for r in sorted(hist, key=lambda r: r["valid_from"])] == [
        ("2024-01", "2024-02", 10.0), ("2024-02", "2024-03", 25.0), ("2024-03", None, 10.0)]


def test_resolved_flags_and_unknown_products(spark):
    tickets = spark.createDataFrame(
        [("T1", 1, "Closed"), ("T2", 1, "closed"), ("T3", 1, "Resolved"), ("T4", 1, None), ("T5", 9, "Closed")],
        "ticket_id string, product_id int, ticket_status string").select(
        "*", F.lit(None).cast("date").alias("purchase_date"), F.lit("x").alias("issue_type"),
        F.lit(3.0).alias("satisfaction_score"), F.lit(None).cast("double").alias("resolution_time_hrs"),
        F.lit("2024-01").alias("snapshot_month"))
    prod = spark.createDataFrame([(1, "p", 5.0, "c", "economy")],
                                 "product_id int, product_name string, price_usd double, category string, price_segment string")
    cat = spark.createDataFrame([(1, "c")], "category_id int, category_name string")
    j1 = {r["ticket_id"]: r["is_resolved"] for r in facts.fact_sales_support(tickets, prod, cat, "2024-02-01").collect()}
    j2 = {r["ticket_id"]: r["is_resolved"] for r in facts.fact_sales_support_imputed(tickets, prod, cat, "2024-02-01").collect()}
    assert j1 == {"T1": 1, "T2": 1, "T3": 0, "T4": 0}
    assert j2 == {"T1": 1, "T2": 0, "T3": 0, "T4": 0}
    monthly = metrics.monthly_category_performance(tickets, prod).collect()
    assert {(r["category"], r["total_tickets"]) for r in monthly} == {("c", 4), (None, 1)}


def test_zero_cost_gives_null_roi(spark):
    df = spark.createDataFrame([(1, 0.0, 10.0), (1, 0.0, 5.0), (2, 10.0, -30.0)],
                               "customer_id long, cost_of_acquisition double, revenue_generated double").select(
        "*", F.lit(None).cast("timestamp").alias("created_at"), F.lit(None).cast("timestamp").alias("closed_at"),
        F.lit(5).alias("nps_score"))
    got = {r["customer_id"]: r["roi_ratio"] for r in metrics.customer_performance(df).collect()}
    assert got == {1: None, 2: -3.0}


def test_name_hash_ignores_case_and_padding(spark):
    df = spark.createDataFrame([("Lamp A",), ("  lamp a\t",), ("LAMP A",), (None,), ("Other",)], "n string")
    ids = [r[0] for r in df.select(C.hash_bucket("n", 20)).collect()]
    assert ids[0] == ids[1] == ids[2] and ids[3] is None and all(1 <= i <= 20 for i in ids if i is not None)


def test_masking_and_sql_function(spark):
    df = spark.createDataFrame([("a@x.com",), ("A@x.com",), (None,)], "e string")
    hashed = [r[0] for r in df.select(salted_sha256("e", "pepper")).collect()]
    import hashlib
    assert hashed[0] == hashlib.sha256(b"a@x.compepper").hexdigest() and hashed[0] != hashed[1] and hashed[2] is None
    name = register_mask_function(spark, "pepper", "mask_test")
    assert spark.sql(f"SELECT {name}('a@x.com')").first()[0] == hashed[0]


def test_flatten_json_and_labels(spark):
    df = spark.createDataFrame([(1, ("c", ("x", "y")), [1, 2])], "id int, a struct<b:string, c:struct<d:string,e:string>>, l array<int>")
    assert nested.flatten_json(df).columns == ["id", "a.b", "a.c.d", "a.c.e", "l"]
    r = spark.range(1).select(*C.ticket_labels(F.lit(7), F.lit("Ana"), F.lit("Lopez"), F.lit("x" * 60))).first()
    assert (r["ticket_id"], r["customer_email"], len(r["title_30"]), len(r["title_50"])) == (
        "TKT-000007", "ana.lopez@example.com", 30, 50)


def test_sorted_counts_and_preview(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5)], "status string, total long")
    assert [r[0] for r in metrics.sorted_counts(df, "status").collect()] == ["c", "a", "b"]
    assert [r[0] for r in metrics.sorted_counts(df, "status", by="key").collect()] == ["a", "b", "c"]
    assert [r[0] for r in metrics.preview(df, 1, [F.col("total").desc()]).collect()] == ["c"]


def test_dim_date_grains(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 1), dt.datetime(2024, 1, 7, 5)), (dt.datetime(2024, 1, 8), None)],
                               "created_at timestamp, resolved_at timestamp")
    assert dims.dim_date(df).count() == 2
    assert dims.dim_date(df, grain="timestamp").count() == 3


def test_inventory_helpers(spark, tmp_path):
    df = spark.createDataFrame([(19.0, "CLOSED", 4), (150.0, None, None)], "p double, s string, i int")
    rows = df.select(*C.business_flags("p", "s", "i")).collect()
    assert [tuple(r) for r in rows] == [("economy", 1, 1), ("premium", 0, 0)]
    from deskstar.operators import quality
    dup = spark.createDataFrame([(1, None), (1, None), (2, "a")], "a int, b string")
    assert [tuple(r) for r in quality.check_unique_combination(dup, ["a", "b"]).collect()] == [(1, None, 2)]
    assert quality.check_written(spark, str(tmp_path / "nothing")).count() == 1
    dup.write.parquet(str(tmp_path / "w"))
    assert quality.check_written(spark, str(tmp_path / "w"), "a").count() == 0
    assert quality.check_written(spark, str(tmp_path / "w"), "id").count() == 1


def test_cleaning_steps(spark):
    import pytest as _pytest

    from deskstar.operators import cleaning

    df = spark.createDataFrame([(1, "2024-01-01 10:00:00", 3), (1, "bad", 1), (2, None, 2)],
                               "k int, ts string, o int")
    first = cleaning.dedup_keep_first(df, ["k"], [F.col("o").asc()]).collect()
    assert sorted((r["k"], r["o"]) for r in first) == [(1, 1), (2, 2)]
    parsed = cleaning.parse_timestamps(df, ["ts", "absent"]).collect()
    assert [r["ts"] is None for r in parsed] == [False, True, True]
    stamped = cleaning.stamp_load(df, "2024-03-15 12:00:00", loaded_col="loaded_at").first()
    assert stamped["snapshot_month"] == "2024-03" and stamped["loaded_at"].month == 3
    with _pytest.raises(ValueError):
        cleaning.normalize_columns(spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int"))
    assert cleaning.normalize_columns(spark.createDataFrame([(1,)], "` Resolution Time (hrs) ` int")).columns == [
        "resolution_time_(hrs)"]


def test_freshness_overrides(spark):
    from deskstar.operators import quality

    loads = {
        "recent": spark.createDataFrame([(dt.datetime(2024, 6, 30, 20),)], "t timestamp"),
        "stale": spark.createDataFrame([(dt.datetime(2024, 6, 29, 0),)], "t timestamp"),
        "empty": spark.createDataFrame([], "t timestamp"),
        "skipped": spark.createDataFrame([(dt.datetime(2020, 1, 1),)], "t timestamp"),
    }
    out = {r["table_name"]: r for r in quality.check_freshness(
        spark, loads, "2024-07-01 00:00:00", overrides={"skipped": None, "stale": (100, 200)}).collect()}
    assert set(out) == {"recent", "stale", "empty"}
    assert (out["recent"]["status"], out["stale"]["status"], out["empty"]["status"]) == ("pass", "pass", "error")
    assert out["recent"]["age_hours"] == pytest.approx(4.0)


def test_text_casts_and_payloads(spark):
    df = spark.createDataFrame([(" Men's Clothing ", "7"), (None, "x7")], "name string, n string")
    got = df.select(C.normalize_text("name"), C.normalize_text("name", slug=True), C.typed_cast("n", "int"), C.json_payload("name", "n")).collect()
    assert [tuple(r) for r in got] == [("men's clothing", "men's_clothing", 7, '{"name":" Men\'s Clothing ","n":"7"}'),
                                       (None, None, None, '{"name":null,"n":"x7"}')]
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        df.select(C.typed_cast("n", "int", strict=True)).collect()


def test_customers_agents_and_category_keys(spark):
    # Made-up tickets: repeated customers and agents, one of each missing.
    tickets = spark.createDataFrame(
        [(1, "Ann", "a@x.org", 30, "f", "Kim", "A", "lead"), (1, "Ann", "a@x.org", 30, "f", "Kim", "A", "lead"),
         (2, "Bo", None, None, None, None, None, None), (None, "Cy", None, 5, None, "Lee", None, None)],
        "customer_id long, customer_name string, customer_email string, customer_age int, gender string, agent string, agent_team string, agent_role string")
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    assert rows(dims.dim_customers(tickets)) == [(1, "Ann", "a@x.org", 30, "f"), (2, "Bo", None, None, None)]
    assert rows(dims.dim_agents(tickets)) == [("Kim", "A", "lead"), ("Lee", None, None)]
    categories = spark.createDataFrame([("toys",), ("home decor",), ("toys",), (None,)], "category string")
    assert rows(dims.dim_category_keys(categories)) == [(1, "home decor", "home_decor"), (2, "toys", "toys")]
