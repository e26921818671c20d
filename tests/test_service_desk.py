"""Service-desk reports against DuckDB statements, and the approximate reports against exact answers."""

import pytest
from pyspark.sql import functions as F

from deskstar.operators import facts, summaries
from deskstar.plans import service_desk as sd
from tests.oracle import assert_same, duck

CASES = [
    (sd.tickets_by_priority_report, sd.TICKETS_BY_PRIORITY_SQL),
    (sd.tickets_by_agent_report, sd.TICKETS_BY_AGENT_SQL),
    (sd.ticket_volume_weekly_report, sd.TICKET_VOLUME_WEEKLY_SQL),
    (sd.avg_resolution_time_report, sd.AVG_RESOLUTION_TIME_SQL),
    (sd.agent_team_kpis_report, sd.AGENT_TEAM_KPIS_SQL),
    (sd.customer_performance_report, sd.CUSTOMER_PERFORMANCE_SQL),
    (sd.category_roi_report, sd.CATEGORY_ROI_SQL),
    (sd.negative_group_totals_check, sd.NEGATIVE_GROUP_TOTALS_SQL),
    (sd.dim_date_table, sd.DIM_DATE_SQL),
    (sd.dim_purchased_products_table, sd.DIM_PURCHASED_PRODUCTS_SQL),
    (sd.fct_ticket_times_table, sd.FCT_TICKET_TIMES_SQL),
    (sd.customer_context_report, sd.CUSTOMER_CONTEXT_SQL),
    (sd.mask_customer_emails_report, sd.MASK_CUSTOMER_EMAILS_SQL),
    (sd.hash_customer_emails_report, sd.HASH_CUSTOMER_EMAILS_SQL),
    (sd.sla_attainment_weekly_report, sd.SLA_ATTAINMENT_WEEKLY_SQL),
    (sd.agent_backlog_daily_report, sd.AGENT_BACKLOG_DAILY_SQL),
]
ORDERED = [
    (sd.ticket_volume_daily_report, sd.TICKET_VOLUME_DAILY_SQL),
    (sd.ticket_volume_anomalies_report, sd.TICKET_VOLUME_ANOMALIES_SQL),
    (sd.latest_tickets_report, sd.LATEST_TICKETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql_ordered(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql, ordered=True)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_customers_within_5_percent(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r["agent_team"]: r for r in sd.approx_customers_per_team_report(spark, root).collect()}
    want = duck(root, "SELECT agent_team, count(*) n, count(DISTINCT customer_id) d FROM service_tickets GROUP BY 1")
    assert len(got) == len(want)
    for _, w in want.iterrows():
        key = None if w["agent_team"] is None else w["agent_team"]
        g = got[key]
        assert g["n_tickets"] == w["n"]
        assert abs(g["approx_customers"] - w["d"]) <= 0.05 * w["d"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quantiles_rank_error(spark, request, which):
    root = request.getfixturevalue(which)
    out = sd.resolution_time_quantiles_report(spark, root).collect()
    svc = spark.read.parquet(f"{root}/service_tickets.parquet").where(F.col("time_to_resolution").isNotNull())
    groups = {}
    for r in svc.select("category", "time_to_resolution").collect():
        groups.setdefault(r[0], []).append(r[1])
    assert len(out) == len(groups)
    for r in out:
        vals = sorted(groups[r["category"]])
        n = len(vals)
        assert r["n_resolved"] == n
        for q, v in ((0.5, r["p50_hours"]), (0.9, r["p90_hours"])):
            assert v in vals
            lo = sum(1 for x in vals if x < v) / n
            hi = sum(1 for x in vals if x <= v) / n
            assert lo - 0.01 - 1 / n <= q <= hi + 0.01 + 1 / n


def test_anomalies_flag_a_spike(spark):
    # Made-up daily volumes: four quiet weeks of 10 tickets a day, then one day of 60.
    rows = [(f"T{d}-{i}", f"2024-01-{d + 1:02d}") for d in range(28) for i in range(10)]
    rows += [(f"S-{i}", "2024-01-29") for i in range(60)]
    df = spark.createDataFrame(rows, "ticket_id string, d string").select(
        "ticket_id", F.to_timestamp("d").alias("created_at"))
    out = {r["day"].isoformat(): r["is_anomaly"] for r in sd.metrics.ticket_volume_anomalies(df).collect()}
    assert out["2024-01-29"] is True
    assert not any(v for k, v in out.items() if k != "2024-01-29")


def test_masking_works_on_a_stream(spark, sf0001):
    src = spark.read.parquet(f"{sf0001}/service_tickets.parquet")
    stream = spark.readStream.schema(src.schema).option("pathGlobFilter", "service_tickets.parquet").parquet(sf0001)
    q = (sd.mask_customer_emails_frame(stream, "pepper").writeStream.format("memory").queryName("masked_stream")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.table("masked_stream")
    want = sd.mask_customer_emails_frame(src, "pepper")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.where(F.col("customer_email").contains("@")).count() == 0


def test_customer_context_with_a_hot_customer(spark):
    import datetime as dt
    import random

    # Made-up history: customer 1 holds most tickets, with repeated ids and tied times.
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        cust = 1 if i % 10 else 2 + i % 7
        t = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rnd.randrange(2000))
        rows.append((f"T{rnd.randrange(2500):05d}", cust, t))
    service = spark.createDataFrame(rows, "ticket_id string, customer_id long, created_at timestamp")
    customers = spark.createDataFrame([(c,) for c in range(1, 12)], "customer_id long")
    got = {r["customer_id"]: (r["context"], r["n_tickets"], r["last_ticket_ids"])
           for r in sd.metrics.customer_context(customers, service, n=5).collect()}
    latest = {}
    for tid, cust, t in rows:
        key = (cust, tid)
        latest[key] = max(latest.get(key, t), t)
    for c in range(1, 12):
        hist = sorted(((t, tid) for (cc, tid), t in latest.items() if cc == c), reverse=True)
        if not hist:
            assert got[c] == ("new", 0, [])
        else:
            assert got[c] == ("returning", len(hist), [tid for _, tid in hist[:5]])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_period_figures_from_daily_summaries(spark, request, which, tmp_path):
    root, store = request.getfixturevalue(which), str(tmp_path / "daily")
    got = sd.support_period_figures_report(spark, root, store).collect()
    rows = duck(root, f"""
        SELECT p AS period, CAST(date_trunc(p, CAST(created_at AS DATE)) AS DATE) AS start, agent_team, count(*) AS n, count(DISTINCT customer_id) AS customers,
               list((epoch_us(resolved_at) - epoch_us(created_at)) / 3600000000.0) FILTER (WHERE resolved_at IS NOT NULL) AS hours
        FROM {sd.SERVICE_FACT_SQL}, (VALUES ('week'), ('month')) v(p) WHERE created_at IS NOT NULL GROUP BY ALL""")
    want = {(r.period, r.start.date(), r.agent_team if isinstance(r.agent_team, str) else None): r for r in rows.itertuples()}
    assert len(got) == len(want)
    for r in got:
        w = want[r.period, r.period_start, r.agent_team]
        hours = sorted(w.hours) if w.hours is not None and hasattr(w.hours, "__len__") else []
        assert (r.tickets, r.resolved) == (w.n, len(hours)) and abs(r.customers - w.customers) <= 0.05 * w.customers
        if not hours:
            assert r.avg_hours is r.p50_hours is r.p90_hours is None
            continue
        assert r.avg_hours == pytest.approx(sum(hours) / len(hours))
        for share, value in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            slack = max(1, 0.01 * len(hours))
            assert value in hours
            assert hours.index(value) - slack <= share * len(hours) <= len(hours) - hours[::-1].index(value) + slack

    # Loading one day again replaces its summary and no other.
    stored = spark.read.parquet(store)
    day = stored.agg(F.min("day")).first()[0]
    again = facts.service_silver(spark.read.parquet(f"{root}/service_tickets.parquet")).where(F.to_date("created_at") == F.lit(day))
    files = set(stored.where(F.col("day") != F.lit(day)).inputFiles())
    before = stored.agg(F.count("*"), F.sum("tickets")).first()
    summaries.store_summaries(summaries.daily_summaries(again), store)
    after = spark.read.parquet(store)
    assert after.agg(F.count("*"), F.sum("tickets")).first() == before
    assert sum(f in set(after.inputFiles()) for f in files) >= len(files) - 1
